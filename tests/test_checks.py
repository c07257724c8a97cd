from pyspark.sql import functions as F

from tessera.operators import constraints as K
from tessera.operators import profile as prof
from tessera.operators.ordering import first_n_by_hash, hash_threshold, row_index


def _scores(spark):
    # Made-up five-row scores table; one score moves from 85.5 to 86.0.
    original = spark.createDataFrame(
        [(1, "a", 30, 85.5), (2, "b", 40, 90.0), (3, "c", 50, 70.0), (4, "d", 60, None), (5, "e", 70, 60.0)],
        "id long, name string, age long, score double",
    )
    marked = original.withColumn("score", F.when(F.col("id") == 1, F.lit(86.0)).otherwise(F.col("score")))
    return original, marked


def test_local_constraints_known_deviation(spark):
    original, marked = _scores(spark)
    rows = {r.column_name: r for r in K.local_constraints(original, marked, ["id"], 0.1).collect()}
    assert abs(rows["score"].max_deviation - 0.005848) < 1e-6
    assert rows["score"].passed and rows["score"].rows == 5


def test_global_constraints_on_the_limit(spark):
    original, marked = _scores(spark)
    assert K.global_constraints(original, marked, ["id"], 0.2).first().passed
    assert not K.global_constraints(original, marked, ["id"], 0.1).first().passed


def test_changed_rows_equal_a_comparison_by_value(spark):
    nan = float("nan")
    old = (5, None, 1.5, "a", True, [None, 1], 7)
    # Made-up rows: what each row becomes, and whether that counts as a change.
    cases = [
        (old, old, False), (old, (None, 5, *old[2:]), True), (old, (6, *old[1:]), True), (old, (*old[:3], None, *old[4:]), True),
        ((*old[:3], None, *old[4:]), (*old[:3], "", *old[4:]), True), (old, (*old[:4], None, *old[5:]), True),
        ((1, 1, nan, *old[3:]), (1, 1, nan, *old[3:]), False), ((1, 1, 0.0, *old[3:]), (1, 1, -0.0, *old[3:]), False),
        ((1, 1, nan, *old[3:]), (1, 1, None, *old[3:]), True), (old, (*old[:5], [1, None], 7), True), (old, (*old[:6], 8), True),
        ((None,) * 7, (None,) * 7, False), ((None,) * 7, (0, *(None,) * 6), True),
    ]
    columns = "id int, a long, b long, c double, d string, e boolean, f array<int>"
    original = spark.createDataFrame([(i, *x) for i, (x, _, _) in enumerate(cases)] + [(None, *old), (0, *old)], f"{columns}, g int")
    marked = spark.createDataFrame([(i, *y) for i, (_, y, _) in enumerate(cases)] + [(None, *old)], f"{columns}, g long")
    got = sorted(map(tuple, K.changed_flag(original, marked, ["id"]).collect()))
    assert got == sorted([(i, changed) for i, (_, _, changed) in enumerate(cases)] + [(0, False)])


def test_adaptive_tolerance_known(spark):
    df = spark.range(1).select(K.adaptive_tolerance(12, 1, F.lit(100000)).alias("t"))
    assert abs(df.first().t - 0.15) < 1e-9


def test_revert_excess_keeps_first_allowed(spark):
    original = spark.createDataFrame([(i, i * 1.0) for i in range(100)], "id long, v double")
    marked = original.withColumn("v", F.when(F.col("id") % 3 == 0, F.col("v") + 1).otherwise(F.col("v")))
    fixed = K.revert_excess_changes(original, marked, "id", 0.05)
    changed = fixed.join(original.withColumnRenamed("v", "o"), "id").filter("v != o")
    assert sorted(r.id for r in changed.collect()) == [0, 3, 6, 9, 12]


def test_revert_local_violations(spark):
    original, marked = _scores(spark)
    fixed = K.revert_local_violations(original, marked, ["id"], 0.001)
    assert fixed.filter("id = 1").first().score == 85.5


def test_detect_categories_bounds(spark):
    cols = {"two": 2, "three": 3, "fortynine": 49, "fifty": 50}
    rows = [tuple(f"v{i % n}" for n in cols.values()) for i in range(100)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: r.is_category for r in prof.detect_categories(df).collect()}
    assert got == {"two": False, "three": True, "fortynine": True, "fifty": False}


def test_row_index_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "a long, b long").repartition(5)
    out = row_index(df, ["a", "b"]).orderBy("row_id").collect()
    assert [r.row_id for r in out] == list(range(500))
    assert [(r.a, r.b) for r in out] == sorted((r.a, r.b) for r in out)


def test_first_n_and_threshold_exact(spark):
    df = spark.range(10000).withColumn("h", F.xxhash64("id"))
    expected = sorted(r.h for r in df.collect())[:1234]
    assert sorted(r.h for r in first_n_by_hash(df, "h", 1234).collect()) == expected
    assert df.filter(hash_threshold(df, "h", 1234)).count() == 1234


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, y string")
    got = {r.column_name: (r.rows, r.nulls) for r in prof.null_profile(df).collect()}
    assert got == {"x": (3, 2), "y": (3, 1), "__all__": (6, 3)}


def _brute_mutual_information(rows, names, numeric):
    """Mutual information in nats of ten equal-width bins (numbers) or values (text), null its own bin."""
    import math
    from collections import Counter

    def bins(k):
        col = [r[k] for r in rows]
        if not numeric[k]:
            return ["null" if v is None else f"v{v}" for v in col]
        ok = [v for v in col if v is not None and not math.isnan(v)]
        lo, hi = (min(ok), max(ok)) if ok else (None, None)
        out = []
        for v in col:
            if v is None or math.isnan(v):
                out.append("null")
            elif lo is None or hi == lo:
                out.append("b0")
            else:
                out.append(f"b{min(9, math.floor(10 * (v - lo) / (hi - lo)))}")
        return out

    binned = [bins(k) for k in range(len(names))]
    n = len(rows)
    out = {}
    for i in range(len(names)):
        for j in range(len(names)):
            if i == j or n == 0:
                out[(names[i], names[j])] = 0.0
                continue
            joint = Counter(zip(binned[i], binned[j]))
            cx, cy = Counter(binned[i]), Counter(binned[j])
            mi = sum(c / n * math.log(c * n / (cx[x] * cy[y])) for (x, y), c in joint.items())
            out[(names[i], names[j])] = max(mi, 0.0)
    return out


def test_mutual_information_matches_plain_python(spark):
    from tessera.operators.selection import mutual_information

    # Made-up rows: nulls, a NaN, a repeated row and a constant column.
    rows = [
        (1.0, "a", 5.0), (2.0, "a", 5.0), (2.0, "a", 5.0), (3.5, "b", 5.0), (None, "b", 5.0),
        (float("nan"), None, 5.0), (10.0, "c", 5.0), (7.25, "c", None), (9.0, "a", 5.0),
    ]
    names, numeric = ["x", "t", "k"], [True, False, True]
    df = spark.createDataFrame(rows, "x double, t string, k double")
    for cols in (names, names[:1], names[:2]):
        idx = [names.index(c) for c in cols]
        sub = [tuple(r[k] for k in idx) for r in rows]
        expected = _brute_mutual_information(sub, cols, [numeric[k] for k in idx])
        got = {(r.x, r.y): r.mi for r in mutual_information(df, cols).collect()}
        assert set(got) == set(expected)
        for pair, v in expected.items():
            assert abs(got[pair] - v) < 1e-12, pair
    empty = {(r.x, r.y): r.mi for r in mutual_information(df.limit(0), names).collect()}
    assert empty == {(a, b): 0.0 for a in names for b in names}
