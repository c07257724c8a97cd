"""Repeated runs, shuffled shards and spelling variants against plain Python on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import repeats, sharding, spelling

TEXTS = [
    (1, "a b c " * 8), (2, "start " + "x y z q r s t u v w " * 3 + "x"), (3, "one two three"), (4, None), (5, ""), (6, " \t\n"),
    (7, "w " * 5000), (8, "no  repeats\there"), (8, "a b c " * 8), (None, "a b c " * 8), (9, " ".join("é日😀") + " k" * 24),
]


def brute_runs(codes):
    """Try every period at every place."""
    found = {}
    for q in range(1, len(codes) // 3 + 1):
        i = 0
        while i + q < len(codes):
            start = i
            while i + q < len(codes) and codes[i] == codes[i + q]:
                i += 1
            if i > start and i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(4)
    for _ in range(150):
        codes = []
        while len(codes) < draw.choice([0, 1, 30, 300]):
            word = [draw.randrange(draw.choice([1, 2, 60])) for _ in range(draw.choice([1, 2, 7, 8, 9, 16, 31, 50]))]
            codes += word * draw.choice([1, 2, 3, 7]) + word[: draw.randrange(len(word) + 1)]
        assert repeats.find_runs(np.array(codes, np.int64)) == brute_runs(codes)


def test_convolution_is_exact():
    draw = np.random.default_rng(1)
    left, right = (draw.integers(0, repeats.PRIME, (3, 16), np.uint64) for _ in range(2))
    want = [[sum(int(a[i]) * int(b[(k - i) % 16]) for i in range(16)) % repeats.PRIME for k in range(16)] for a, b in zip(left, right)]
    assert repeats.convolve(left.copy(), right.copy()).tolist() == want


def test_runs_of_texts(spark):
    df = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("best", F.lit(0))
    got = repeats.run_digests(df).collect()
    assert len(got) == len(TEXTS)
    by_id = {r.doc_id: r for r in got if r.doc_id != 8}
    assert tuple(by_id[1])[1:6] == tuple(by_id[None])[1:6] == (1, 0, 24, 3, 8000)
    assert tuple(by_id[2])[1:6] == (1, 1, 31, 10, 3100) and tuple(by_id[7])[1:6] == (1, 0, 5000, 1, 5000000)
    assert tuple(by_id[9])[1:6] == (1, 1, 24, 1, 24000)
    empty = hashlib.sha256(b"").hexdigest()
    assert all(tuple(by_id[i])[1:] == (0, None, None, None, None, empty, empty) for i in (4, 5, 6))
    assert by_id[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert by_id[1].runs_sha256 == hashlib.sha256(b"0,24,3\n").hexdigest()
    assert sorted(r.n_runs for r in got if r.doc_id == 8) == [0, 1]
    assert repeats.run_digests(df.limit(0)).count() == 0


def check_shards(rows, shards, df):
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in df.collect())
    slots = {s: sorted(r.slot for r in rows if r["shard"] == s) for s in range(shards)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_hold_every_row_once(spark):
    df = spark.range(1000).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text", "id as slot", "'own' as bucket", "id as `a.b`")
    first, again = (sharding.shuffle_into_shards(df, 7, bucket_bytes=3000) for _ in range(2))
    rows = first.collect()
    check_shards(rows, 7, df)
    assert set(rows[0].asDict()) == {"doc_id", "text", "shard", "slot", "bucket", "a.b"}
    order = {r.doc_id: (r["shard"], r.slot) for r in rows}
    assert order == {r.doc_id: (r["shard"], r.slot) for r in again.collect()}
    # In random order, neighbours are a third of all rows apart on average.
    ids = sorted(order, key=order.get)
    assert 280 < np.abs(np.diff(ids)).mean() < 390


def test_repeated_and_missing_ids_spread_over_shards(spark):
    df = spark.range(600).selectExpr("case when id % 3 = 0 then 5 when id % 3 = 1 then id end as doc_id", "case when id % 3 = 0 then 'same' end as text")
    rows = sharding.shuffle_into_shards(df, 4, bucket_bytes=100).collect()
    check_shards(rows, 4, df)
    assert all(20 < n < 80 for n in Counter(r["shard"] for r in rows if r.text).values())
    assert sharding.shuffle_into_shards(df.limit(0), 4).count() == 0
    assert sharding.shuffle_into_shards(df.limit(2), 4).count() == 2


def brute_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 5])
def test_near_words_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # a small one cuts groups into slices
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(150)} | {"z" * 300, "z" * 301, "z" * 303, "y" * 127, "y" * 128}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = spelling.near_words(df).collect()
    assert {(r.word, r.near) for r in got} == {(a, b) for a in words for b in words if brute_near(a, b)}
    assert len(got) == len({(r.word, r.near) for r in got}) and all(r.near_n == len(r.near) for r in got)


def test_forms_lead_to_the_commonest_spelling(spark):
    counts = {"separate": 5000, "seperate": 400, "seperat": 30, "seperatx": 2, "separated": 4000, "unrelated": 9, None: 7}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in got.items()} == {
        "separate": (None, "separate", 2, None), "separated": (None, "separated", 1, None), "seperate": ("separate", "separate", 3, 5000),
        "seperat": ("seperate", "separate", 2, 400), "seperatx": ("seperate", "separate", 2, 400), "unrelated": (None, "unrelated", 0, None),
    }


def test_words_of_texts(spark):
    df = spark.createDataFrame([("Größere größere, GRößERE", 1), ("straße9straße short", 2), (None, 3), ("", 4), ("longword", 5)], "text string, word int")
    assert {r.word: r.n for r in spelling.count_words(df).collect()} == {"größere": 3}
    assert {r.word: r.n for r in spelling.count_words(df, shortest=6).collect()} == {"größere": 3, "straße": 2}
    assert spelling.group_variants(spelling.count_words(df.limit(0))).count() == 0
