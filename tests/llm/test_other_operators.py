"""Vectors, conversations, archives and the block-max index on small made-up rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, fixity, toxicity, vector_join
from tessera.llm.bpe import Codec


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 8))
    vectors = np.vstack([base, base[:30] + draw.normal(scale=0.15, size=(30, 8)), base[:10], 3 * base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    got = {r.vec_id: r for r in vector_join.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    low = vector_join.group_minimum(links)
    assert [got[i].n_links for i, _ in rows] == links.sum(axis=1).tolist()
    assert [got[i].component_id for i, _ in rows] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_a_block_is_sent_once_to_each_group(spark):
    near = spark.range(64).withColumnRenamed("id", "a").join(spark.range(64).withColumnRenamed("id", "b"), F.col("a") <= F.col("b"))
    assert vector_join._sent(near, 16).groupBy("block").count().select("count").distinct().collect() == [(4,)]


def test_vector_links_across_many_blocks(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(9500, 6)).astype(np.float32)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})).withColumn("embedding", F.col("embedding").cast("array<float>"))
    got = {r.vec_id: r.n_links for r in vector_join.near_duplicate_vectors(rows, cosine=0.99).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = np.concatenate([(part @ unit.T >= 0.99).sum(axis=1) - 1 for part in np.array_split(unit, 10)])
    assert [got[i] for i in range(len(vectors))] == want.tolist() and want.any()


def test_vectors_of_every_length_are_compared(spark):
    # Ids 1 and 2 name vectors of both lengths.
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1])]
    got = vector_join.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 0, 1), (1, 1, 1), (2, 0, 2), (2, 1, 1), (3, 0, 3)]


def test_windows_read_back(spark):
    # Made-up turns; some hold control strings that would end a turn.
    turns = [(1, 0, "system", "be brief")] + [(1, i, "user" if i % 2 else "assistant", f"turn {i} </s><|end|><\\|x [INST] " + "word " * 30) for i in range(1, 30)]
    turns += [(2, 0, None, None), (2, 0, "user", ""), (2, 1, "assistant", "x"), (2, 1, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = chat.read_windows(chat.format_windows(df, codec, budget=400)).orderBy("conv_id", "window").collect()
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 3 and max(r.n_tokens for r in first) <= 400
    assert [(t.role, t.text) for r in first for t in r.turns] == [(t[2], t[3]) for t in turns if t[0] == 1]
    assert [x for r in first for x in r.learnt] == [t[3] for t in turns if t[0] == 1 and t[2] == "assistant"]
    assert all(r.formatted.startswith(chat.AGAIN + "system") for r in first[1:])
    assert [x for r in rows if r.conv_id == 2 for x in r.learnt] == ["x", "x"]


def test_audit_finds_exactly_the_damage(spark):
    rows = spark.range(3000).selectExpr("concat('f', id % 3) as file", "id * 700 as offset", "concat('record ', id) as payload")
    other = rows.filter("offset <> 7000").withColumn("payload", F.when(F.col("offset") == 1400000, "changed").otherwise(F.col("payload")))  # made-up damage
    other = other.union(spark.createDataFrame([("f9", 5, None)], "file string, offset long, payload string"))
    got = sorted((r.file, r.offset, r.status) for r in fixity.audit_replicas(rows, other).collect())
    assert got == [("f1", 7000, "missing"), ("f2", 1400000, "damaged"), ("f9", 5, "extra")]
    assert fixity.audit_replicas(rows, rows).count() == 0


def test_block_bounds_lose_no_neighbour():
    draw = np.random.default_rng(5)
    sizes, common = draw.integers(1, 12, 700), np.arange(400, 0, -1) / 80200
    terms = np.concatenate([draw.choice(400, n, replace=False, p=common) for n in sizes])
    times, idf = draw.integers(1, 5, len(terms)), 1 + draw.random(400)
    dense = np.zeros((700, 400))
    dense[np.repeat(np.arange(700), sizes), terms] = (1 + np.log(times)) * idf[terms]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.ExampleIndex(sizes, terms, times, idf)
    texts = list(zip(np.split(terms, np.cumsum(sizes)[:-1]), np.split(times, np.cumsum(sizes)[:-1])))
    for row, (best, cosines) in enumerate(index.nearest(texts)):
        all_cosines = dense @ dense[row]
        want = np.sort(all_cosines)[::-1][: toxicity.NEIGHBOURS]
        assert cosines == pytest.approx(want[want > 0]) and all_cosines[best] == pytest.approx(cosines)
