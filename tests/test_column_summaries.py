"""Columns that tell about each other, and profiles that grow with deliveries."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.jobs import profiling
from tessera.operators.profile import column_stats
from tessera.operators.running_profile import add_delivery, running_profile
from tessera.operators.selection import telltale_columns

NAN = float("nan")


def _bins(values, bins=16):
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    return [-1 if v is None or math.isnan(v) else bins * sum(k < v for k in known) // len(known) for v in values]


def _entropy(counts, n):
    return -sum(c / n * math.log(c / n) for c in counts.values())


def test_information_equals_plain_python(spark):
    rows = [(float(i * 7919 % 101), float(i % 5), None if i % 9 == 0 else float(i % 13) - 6, 3.0 if i % 4 else NAN, None) for i in range(300)]
    rows += [(1e300, -0.0, 0.0, -1e300, None)] * 3
    df = spark.createDataFrame(rows, "e double, b double, c double, d double, a double")
    binned = {name: _bins([r[i] for r in rows]) for i, name in enumerate("ebcd")} | {"a": [-1] * len(rows)}
    found = {(r.x, r.y): r for r in telltale_columns(df, df.columns).collect()}
    assert set(found) == {(x, y) for x in "abcde" for y in "abcde" if x < y}
    for (x, y), r in found.items():
        hx, hy = (_entropy(Counter(binned[c]), len(rows)) for c in (x, y))
        mi = hx + hy - _entropy(Counter(zip(binned[x], binned[y])), len(rows))
        assert r.mi == pytest.approx(mi, abs=1e-9)
        assert r.share == pytest.approx(mi / min(hx, hy) if min(hx, hy) else 0, abs=1e-9)


def test_a_rescaled_copy_gives_its_column_away(spark):
    # A few huge values would leave all others in one bin of equal width.
    df = spark.range(1000).select(F.exp(F.col("id") / 20).alias("x"), (F.col("id") % 7).alias("z")).withColumn("y", F.log("x"))
    share = {(r.x, r.y): r.share for r in telltale_columns(df, ["x", "y", "z"]).collect()}
    assert share["x", "y"] == pytest.approx(1) and share["x", "z"] < 0.1
    assert telltale_columns(df, ["x"]).count() == 0 and telltale_columns(df.limit(0), ["x", "y"]).count() == 0


def test_profiles_add_up_over_deliveries(spark, tmp_path):
    folder = str(tmp_path / "summaries")
    assert running_profile(spark, folder).count() == 0
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 2500).alias("n"), F.when(F.col("id") % 10 > 0, F.lit(0.5)).otherwise(NAN).alias("d"),
        F.concat(F.lit("A "), F.col("id") % 40).alias("t"), F.array("id").alias("list"), "id")
    parts = {"a": rows.filter("id < 1000"), "b": rows.filter("id between 1000 and 3999"), "c": rows.filter("id >= 4000")}
    assert all(add_delivery(part, folder, name) for name, part in parts.items())
    assert not add_delivery(parts["b"], folder, "b") and not add_delivery(rows.limit(0), folder, "d")
    got = {(r.delivery, r.column_name): r for r in running_profile(spark, folder).collect()}
    assert len(got) == 15
    for name, upto in (("a", 1000), ("b", 4000), ("c", 6000)):
        for want in column_stats(rows.filter(F.col("id") < upto)).collect():
            r = got[name, want.column_name]
            assert (r.total_rows, r.nulls) == (want["rows"], want.nulls)
            assert r.distinct_values == pytest.approx(want.distinct_values, rel=0.05)


def test_monthly_profile_ends_with_the_whole_table(spark, sf001):
    rows = profiling.running_column_profile(spark, sf001).collect()
    last = {r.column_name: r for r in rows if r.month == max(x.month for x in rows)}
    for want in column_stats(spark.read.parquet(f"{sf001}/sensor_readings.parquet")).collect():
        r = last[want.column_name]
        assert (r.total_rows, r.nulls) == (want["rows"], want.nulls) and r.distinct_values == pytest.approx(want.distinct_values, rel=0.05)
