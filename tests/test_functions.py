import hashlib
import itertools

from pyspark.sql import functions as F

from tessera.functions.density import gamma_for
from tessera.functions.hashing import draws, keyed_hash
from tessera.operators.domains import best_runs


def test_keyed_hash_known_answer(spark):
    df = spark.createDataFrame([(7,)], "v long")
    h = df.select(keyed_hash("example", F.col("v").cast("string"), "0").alias("h")).first().h
    assert h == 619978060
    assert h == int(hashlib.sha256(b"example70").hexdigest()[56:64], 16)


def test_draws_match_hashlib(spark):
    df = spark.createDataFrame([("TXN-01-abc",), ("-5",)], "v string")
    rows = df.select("v", *[c.alias(f"r{i}") for i, c in enumerate(draws("k", F.col("v"), 1))]).collect()
    for r in rows:
        d = hashlib.sha256(f"k{r.v}1".encode()).hexdigest()
        assert (r.r0, r.r1, r.r2) == (int(d[0:15], 16), int(d[15:30], 16), int(d[30:45], 16))


def test_gamma_known_answers():
    assert gamma_for(1000, 1) == 12
    assert gamma_for(1000, 5) == 60
    assert gamma_for(999, 1) == 2
    assert gamma_for(999, 5) == 7


def _brute_runs(xs):
    n = len(xs)
    best = None
    for k in range(1, n + 1):
        for lengths in itertools.product((2, 3), repeat=k):
            if sum(lengths) != n:
                continue
            cost, i = 0.0, 0
            for length in lengths:
                cost += xs[i + length - 1] - xs[i]
                i += length
            key = (round(cost, 9), list(lengths))
            if best is None or key < best:
                best = key
    return best[1]


def test_best_runs_known_answer():
    assert best_runs([1000, 1001, 1002, 1008, 1009]) == [3, 2]
    assert best_runs([5.0]) == [1]


def test_best_runs_matches_brute_force():
    import random

    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(2, 11)
        xs = sorted({round(rng.uniform(0, 100), 1) for _ in range(n)})
        if len(xs) < 2:
            continue
        assert best_runs(xs) == _brute_runs(xs)
