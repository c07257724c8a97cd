"""Distortion checks between an original table and its marked copy, and their repairs.

The two tables are aligned by an explicit key with one equi-join (never by
position), and every check is one aggregate over the joined rows, so only
one row per column, or one row in all, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, FloatType, NumericType, StringType, StructType, TimestampNTZType, TimestampType

from tessera.operators.ordering import hash_threshold

# Relative deviation guards against division by zero with this offset.
DEVIATION_EPS = 1e-8
# Adaptive global tolerance: scale, floor, cap without tiers, and caps by table size.
ADAPTIVE_SCALE = 1.8
ADAPTIVE_FLOOR = 0.01
ADAPTIVE_CAP = 0.25
TIER_CAPS = ((1000, 0.35), (10000, 0.25), (None, 0.20))
# Besides plain text, the types whose equal values have equal hashes and whose nulls a flag tells apart.
HASHED_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def _numeric_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in key]


def aligned(original: DataFrame, marked: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Original and marked values side by side: ``o_<c>`` and ``m_<c>`` per column."""
    o = original.select(*key, *[F.col(f"`{c}`").alias(f"o_{c}") for c in columns])
    m = marked.select(*key, *[F.col(f"`{c}`").alias(f"m_{c}") for c in columns])
    return o.join(m, list(key))


def _deviation(old: Column, new: Column, floating: bool) -> Column:
    ok = old.isNotNull() & new.isNotNull()
    if floating:
        ok = ok & ~F.isnan(old) & ~F.isnan(new)
    dev = F.abs(new.cast("double") - old.cast("double")) / (F.abs(old.cast("double")) + F.lit(DEVIATION_EPS))
    return F.when(ok, dev)


def local_constraints(original: DataFrame, marked: DataFrame, key: Sequence[str], tolerance: float = 0.1) -> DataFrame:
    """Per numeric column: rows, largest relative deviation, violations over the tolerance."""
    cols = _numeric_columns(original, key)
    floating = {f.name: isinstance(f.dataType, (DoubleType, FloatType)) for f in original.schema.fields}
    j = aligned(original, marked, key, cols)
    devs = {c: _deviation(F.col(f"o_{c}"), F.col(f"m_{c}"), floating[c]) for c in cols}
    agg = j.agg(
        F.count("*").alias("rows"),
        *[F.max(devs[c]).alias(f"x{i}") for i, c in enumerate(cols)],
        *[F.count_if(devs[c] > tolerance).alias(f"v{i}") for i, c in enumerate(cols)],
    )
    per = agg.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"x{i}").alias("mx"), F.col(f"v{i}").alias("violations"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("c"),
    )
    return per.select(
        F.col("c.column_name").alias("column_name"),
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("c.mx"), F.lit(0.0)).alias("max_deviation"),
        F.col("c.violations").cast("long").alias("violations"),
        F.when(F.col("rows") > 0, F.col("c.violations") / F.col("rows")).otherwise(F.lit(0.0)).alias("violation_share"),
        (F.col("c.violations") == 0).alias("passed"),
    )


def _hashed_alike(c: str, old: StructType, new: StructType) -> bool:
    kind = old[c].dataType
    return kind == new[c].dataType and (isinstance(kind, HASHED_TYPES) or kind == StringType())


def changed_flag(original: DataFrame, marked: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key plus ``changed``: any shared column (not named ``Index*``) differs, null-safe.

    Columns of plain types are compared by one 64-bit hash per row, so the join
    moves that instead of the whole rows of both tables; a changed row keeps its
    hash with odds of one in 2^64.  Nested columns, and those whose types differ
    between the tables, are compared by value.
    """
    shared = [c for c in original.columns if c in marked.columns and c not in key and not c.startswith("Index")]
    hashed = [c for c in shared if _hashed_alike(c, original.schema, marked.schema)]
    cells = [F.col(f"`{c}`") for c in hashed]
    # The hash passes over nulls, so flags say where they are.
    row_hash = F.xxhash64(F.lit(len(cells)), *cells, *[c.isNull() for c in cells])
    compared = [c for c in shared if c not in hashed] + ["__hash"]
    j = aligned(original.withColumn("__hash", row_hash), marked.withColumn("__hash", row_hash), key, compared)
    diff = F.lit(False)
    for c in compared:
        diff = diff | ~F.col(f"o_{c}").eqNullSafe(F.col(f"m_{c}"))
    return j.select(*key, diff.alias("changed"))


def _global_row(stats: DataFrame, tolerance: Column) -> DataFrame:
    rate = F.when(F.col("total_rows") > 0, F.col("modified_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    return stats.select(
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("modified_rows").cast("long").alias("modified_rows"),
        rate.alias("modification_rate"),
        F.floor(F.col("total_rows") * tolerance).cast("long").alias("allowed_modifications"),
        (rate <= tolerance).alias("passed"),
        tolerance.alias("tolerance"),
    )


def global_constraints(original: DataFrame, marked: DataFrame, key: Sequence[str], tolerance: float = 0.05) -> DataFrame:
    """Share of rows changed in any shared column, passed against a fixed tolerance."""
    flags = changed_flag(original, marked, key)
    stats = flags.agg(F.count("*").alias("total_rows"), F.count_if("changed").alias("modified_rows"))
    return _global_row(stats, F.lit(float(tolerance))).drop("tolerance")


def adaptive_tolerance(gamma: int, locators: int, rows: Column, tiers: bool = True) -> Column:
    """1.8 * (1 - (1 - 1/gamma)^m), clamped to [0.01, cap]; the cap depends on table size with tiers."""
    raw = ADAPTIVE_SCALE * (1.0 - (1.0 - 1.0 / gamma) ** locators)
    if tiers:
        cap = F.when(rows < TIER_CAPS[0][0], F.lit(TIER_CAPS[0][1])).when(
            rows < TIER_CAPS[1][0], F.lit(TIER_CAPS[1][1])
        ).otherwise(F.lit(TIER_CAPS[2][1]))
    else:
        cap = F.lit(ADAPTIVE_CAP)
    return F.least(cap, F.greatest(F.lit(ADAPTIVE_FLOOR), F.lit(raw)))


def adaptive_global_constraints(
    original: DataFrame, marked: DataFrame, key: Sequence[str], gamma: int, locators: int, tiers: bool = True
) -> DataFrame:
    """Global check with the tolerance derived from the plan's gamma and locator count."""
    flags = changed_flag(original, marked, key)
    stats = flags.agg(F.count("*").alias("total_rows"), F.count_if("changed").alias("modified_rows"))
    tol = adaptive_tolerance(gamma, locators, F.col("total_rows"), tiers)
    return _global_row(stats, tol).select(
        "tolerance", "total_rows", "modified_rows", "modification_rate", "allowed_modifications", "passed"
    )


def revert_local_violations(
    original: DataFrame, marked: DataFrame, key: Sequence[str], tolerance: float
) -> DataFrame:
    """The marked table with every numeric cell deviating beyond the tolerance restored."""
    cols = _numeric_columns(original, key)
    floating = {f.name: isinstance(f.dataType, (DoubleType, FloatType)) for f in original.schema.fields}
    o = original.select(*key, *[F.col(f"`{c}`").alias(f"o_{c}") for c in cols])
    j = marked.join(o, list(key), "left")
    out = []
    for f in marked.schema.fields:
        c = f.name
        if c in cols:
            dev = _deviation(F.col(f"o_{c}"), F.col(f"`{c}`"), floating[c])
            out.append(F.when(dev > tolerance, F.col(f"o_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return j.select(*out)


def revert_excess_changes(
    original: DataFrame, marked: DataFrame, key: str, tolerance: float
) -> DataFrame:
    """Keep the first floor(N * tolerance) changed rows (by ``key``) and restore the rest.

    The cut-off key comes from a distributed radix selection over the changed
    rows, so no single task orders them all.  ``key`` is a unique integer.
    """
    shared = [c for c in original.columns if c in marked.columns and c != key and not c.startswith("Index")]
    o = original.select(key, *[F.col(f"`{c}`").alias(f"o_{c}") for c in shared])
    j = marked.join(o, key, "left")
    diff = F.lit(False)
    for c in shared:
        diff = diff | ~F.col(f"o_{c}").eqNullSafe(F.col(f"`{c}`"))
    flagged = j.withColumn("__changed", diff).withColumn("__k", F.col(key).cast("long"))
    total = original.count()
    allowed = math.floor(total * tolerance)
    keep = hash_threshold(flagged.filter("__changed"), "__k", allowed)
    restore = F.col("__changed") & ~keep
    with_kept = flagged
    out = []
    for f in marked.schema.fields:
        c = f.name
        if c in shared:
            out.append(F.when(restore, F.col(f"o_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return with_kept.select(*out)
