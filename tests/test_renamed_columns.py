"""Columns recognised by their values, on small made-up tables."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.jobs import marking
from tessera.jobs.robustness import trace_renamed_copy
from tessera.operators.linking import match_columns
from tessera.plans.plan import DEFAULT_KEY

NAN = float("nan")


def test_columns_match_by_distinct_values(spark):
    original = spark.createDataFrame(
        [(1, 1, 0.5, "a", None), (2, 2, -0.0, "b", None), (3, 3, NAN, "B", None), (3, 4, None, "b ", None)], "n long, m long, d double, t string, none string")
    copy = spark.createDataFrame(
        [(3, 0.0, "b", "x", 1), (4, NAN, "a", None, 2), (1, NAN, None, "y", 3), (2, 7.0, "b", "x", 3)], "c1 long, c2 double, c3 string, c4 string, c5 int")
    got = {name: (match, similarity) for name, match, similarity in match_columns(copy, original)}
    assert got["c1"] == ("m", 1.0)
    assert got["c2"] == ("d", pytest.approx(2 / 4)) and got["c3"] == ("t", pytest.approx(2 / 4))
    assert got["c4"] == (None, 0.0) and got["c5"] == (None, 0.0)  # nothing shared; another type
    twins = original.selectExpr("m as z", "m as a")
    assert match_columns(copy.select("c1"), twins) == [("c1", "a", 1.0)]
    assert match_columns(copy.limit(0), original)[0] == ("c1", None, 0.0)


def test_the_mark_is_found_under_other_names(spark, sf01, tmp_path):
    run = marking.mark_readings(spark, sf01, 1)
    names = {f"x{i}": c for i, c in enumerate(reversed(run.marked.columns))}
    leaked = run.marked.selectExpr(*[f"{c} as {x}" for x, c in names.items()])
    rows = trace_renamed_copy(leaked, run.original, run.plan, DEFAULT_KEY, run.domain, str(tmp_path)).collect()
    needed = {*run.plan.locators, *run.plan.carriers}
    assert {r.matched_column for r in rows if names[r.leaked_column] in needed} == needed
    (verdict,) = [json.loads(line) for f in (tmp_path / "verdict").glob("*.json") for line in f.read_text().splitlines()]
    assert verdict["passed"] and verdict["bits_matched"] == run.plan.n_bits


def test_more_columns_than_one_number_has_bits(spark):
    original = spark.range(5).select(*[(F.col("id") + 100 * i).alias(f"c{i:02}") for i in range(40)])
    leaked = original.toDF(*[f"x{i:02}" for i in range(40)])
    assert match_columns(leaked, original) == [(f"x{i:02}", f"c{i:02}", 1.0) for i in range(40)]
