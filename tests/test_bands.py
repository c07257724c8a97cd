import random

from pyspark.sql import functions as F

from tessera.operators.bands import best_runs, cut_bands
from tessera.operators.domains import relative_bands


def _expected(rows):
    by_band = {}
    for col, v in rows:
        by_band.setdefault(col, []).append(v)
    out = {}
    for col, values in by_band.items():
        values = sorted(set(values))
        i = 0
        for length in best_runs(values):
            members = values[i:i + length]
            for slot, v in enumerate(members):
                out[(col, v)] = (members, slot, length)
            i += length
    return out


def test_crowded_band_cut_across_partitions_matches_one_task(spark):
    rng = random.Random(11)
    # Made-up carrier values: one crowded band (all values in [1000, 1010)), many small bands,
    # a zero, negatives and values repeated in several rows.
    crowded = [round(1000 + rng.random() * 9.99, 2) for _ in range(4000)]
    spread = [round(rng.uniform(-500, 5000), 1) for _ in range(1500)]
    rows = [("c", v) for v in crowded + spread + [0.0, 0.0, 1000.5, 1000.5]]
    df = spark.createDataFrame(rows, "column_name string, value double").distinct()
    banded = relative_bands(df, 0.01)
    got = {(r.column_name, r.value): (list(r.members), r.slot, r.group_size) for r in cut_bands(banded, partitions=16).collect()}
    # The one-task cut runs per band; bands are identified by (sign, band).
    keyed = [((r.column_name, r.sign, r.band), r.value) for r in banded.collect()]
    expected_by_band = _expected(keyed)
    expected = {(k[0], v): res for (k, v), res in expected_by_band.items()}
    assert len(got) == len(expected) == df.count()
    assert got == expected


def test_cut_is_independent_of_partition_count(spark):
    rng = random.Random(5)
    rows = [("x", float(rng.randint(10000, 10500))) for _ in range(3000)]
    banded = relative_bands(spark.createDataFrame(rows, "column_name string, value double").distinct(), 0.01)
    a = cut_bands(banded, partitions=3)
    b = cut_bands(banded, partitions=23)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Every value sits in exactly one run of its own band, and runs have two or three members.
    assert a.filter((F.col("group_size") < 2) | (F.col("group_size") > 3)).count() == 0


def test_runs_do_not_depend_on_magnitude():
    values = [10.0, 11.0, 12.0, 20.0, 21.0]
    assert best_runs([v + 1e10 for v in values]) == best_runs(values) == [3, 2]
