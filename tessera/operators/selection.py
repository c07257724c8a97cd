"""Choosing locator and carrier columns from table statistics.

All rankings work on one-row-per-column profile tables, so ordering them is
cheap and bounded by the schema width; the heavy part (distinct counts, pair
counts for mutual information) is a map-side-combined aggregation over the data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.operators.common import col_ref, column_type, is_missing
from tessera.operators.profile import (
    CATEGORY_MAX_EXCLUSIVE,
    CATEGORY_MIN,
    column_stats,
    column_stats_nan_as_value,
    parses_as_number,
)

# Mutual information: numbers fall into this many equal-width bins (plus one for null/NaN).
MI_BINS = 10
# Carriers: at most this many; numeric carriers may be at most this null.
MAX_CARRIERS = 10
CARRIER_MAX_NULL_SHARE = 0.3
# Locators: cardinality candidates must be at most this null.
LOCATOR_MIN_DISTINCT_SHARE = 0.5
LOCATOR_MAX_NULL_SHARE = 0.2


def eligible_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``(position, column_name, role)``: categories first, then numerics, in table order."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    texts = [f for f in fields if isinstance(f.dataType, StringType)]
    nums = [f for f in fields if isinstance(f.dataType, NumericType)]
    distinct = {}
    if texts:
        distinct = {r.column_name: r.distinct_values for r in column_stats(df, [(f.name, f.dataType) for f in texts]).collect()}
    cats = [f.name for f in texts if CATEGORY_MIN <= distinct.get(f.name, 0) < CATEGORY_MAX_EXCLUSIVE]
    rows = [(c, "category") for c in cats] + [(f.name, "numeric") for f in nums]
    if not rows and texts:
        flags = df.agg(*[F.max(parses_as_number(F.col(f"`{f.name}`")).cast("int")).alias(f"p{i}") for i, f in enumerate(texts)]).collect()[0]
        rows = [(f.name, "parsed_numeric") for i, f in enumerate(texts) if flags[f"p{i}"] == 1]
    return df.sparkSession.createDataFrame(
        [(i, c, r) for i, (c, r) in enumerate(rows)], "position int, column_name string, role string"
    )


def rank_by_cardinality(df: DataFrame, share: float | int = 0.5) -> DataFrame:
    """Columns more than half filled, ranked by distinct count (desc, then name); keep the top share.

    A float ``share`` keeps max(1, floor(share * eligible)); an int keeps max(1, share).
    NaN counts as a value here.
    """
    fields = list(df.schema.fields)
    agg = df.agg(F.count("*").alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]).collect()[0]
    rows = agg["__rows"]
    filled = [f for i, f in enumerate(fields) if rows and agg[f"c{i}"] / rows > 0.5]
    if not filled:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint, rank int")
    stats = column_stats_nan_as_value(df, filled)
    keep = max(1, share) if isinstance(share, int) else max(1, math.floor(share * len(filled)))
    ranked = stats.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("distinct_values"), F.asc("column_name"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= keep).select("column_name", F.col("distinct_values").cast("long"), "rank")


def _bin_expr(df: DataFrame, name: str, bounds: dict) -> F.Column:
    """A cell's bin as a whole number: equal-width bins of numbers, a hash of other values, -1 for nulls."""
    c = col_ref(name)
    dt = column_type(df, name)
    if isinstance(dt, NumericType):
        lo, hi = bounds[name]
        v = c.cast("double")
        missing = is_missing(c, dt)
        if lo is None or hi is None or hi == lo:
            b = F.lit(0)
        else:
            b = F.least(F.lit(MI_BINS - 1), F.floor(F.lit(MI_BINS) * (v - F.lit(lo)) / F.lit(hi - lo)))
        return F.when(missing, F.lit(-1)).otherwise(b).cast("long")
    return F.when(c.isNull(), F.lit(-1)).otherwise(F.xxhash64(c.cast("string")))


def _joint_counts(binned: DataFrame, pairs: Sequence[tuple[int, int]], width: int) -> DataFrame:
    """How often two bins meet (``n``), with both bins' own counts and the row count; ``pair`` is ``i * width + j``."""
    cells = binned.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i * width + j).alias("pair"), F.col(f"b{i}").alias("bx"), F.col(f"b{j}").alias("by"))
                    for i, j in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    joint = cells.groupBy("pair", "bx", "by").agg(F.count("*").alias("n"))
    # joint holds at most (bins_x * bins_y) rows per pair: windows over it are small.
    # Each pair's counts sum to the row count, so no separate count of the table is needed.
    return (
        joint.withColumn("nx", F.sum("n").over(Window.partitionBy("pair", "bx")))
        .withColumn("ny", F.sum("n").over(Window.partitionBy("pair", "by")))
        .withColumn("nt", F.sum("n").over(Window.partitionBy("pair")))
    )


def equal_share_bounds(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, list[float]]:
    """Exact bounds that cut each numeric column into ``bins`` parts of nearly equal frequency.

    A value lies in the part whose number is the count of bounds below it.  Values are
    compared as doubles; nulls and NaN are left out, and a column without values has no
    bounds.  Repeated values are counted before the shuffle and dealt out by range;
    then only the ranges that hold a bound are searched, so no column is sorted in one task.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), col_ref(c).cast("double").alias("value")) for c in columns])).alias("c")).select("c.*")
    counts = cells.filter("value is not null and not isnan(value)").groupBy("name", "value").agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    # One row for each column and partition.
    in_order = Window.partitionBy("name").orderBy("part")
    sums = ranges.groupBy("name", "part").agg(F.sum("n").alias("inside")).withColumn("upto", F.sum("inside").over(in_order))
    sums = sums.withColumn("total", F.sum("inside").over(Window.partitionBy("name")))
    rank = F.ceil(F.col("k") * F.col("total") / bins)
    wanted = (
        sums.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(bins - 1)))).withColumn("rank", rank)
        .filter((F.col("rank") > F.col("upto") - F.col("inside")) & (F.col("rank") <= F.col("upto")))
        .groupBy("name", "part").agg(F.collect_list(F.struct("k", (F.col("rank") - F.col("upto") + F.col("inside")).alias("rank"))).alias("wanted"))
    )
    seen = F.sum("n").over(Window.partitionBy("name", "part").orderBy("value"))
    found = (
        ranges.join(F.broadcast(wanted), ["name", "part"]).withColumn("seen", seen)
        .select("name", "value", "seen", F.explode("wanted").alias("w")).filter("seen >= w.rank")
        .groupBy("name", "w.k").agg(F.min("value").alias("bound")).collect()
    )
    return {c: sorted(r.bound for r in found if r.name == c) for c in columns}


def telltale_columns(df: DataFrame, columns: Sequence[str], bins: int = 16) -> DataFrame:
    """How much each two numeric columns tell about each other: ``(x, y, mi, share)``, x before y by name.

    Columns are cut into bins of equal frequency, so a column says the same about others
    after any strictly increasing function, and a few huge values do not hide the rest.
    Nulls and NaN share one more bin.  ``mi`` is the mutual information in nats; ``share``
    divides it by the smaller entropy: 1 means that one column gives the other's bin away.
    """
    cols = sorted(columns)
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "x string, y string, mi double, share double")
    bounds = equal_share_bounds(df, cols, bins)

    def part(name: str) -> Column:
        value = col_ref(name).cast("double")
        below = reduce(lambda a, b: a + b, [(value > b).cast("int") for b in bounds[name]], F.lit(0))
        return F.when(value.isNull() | F.isnan(value), F.lit(-1)).otherwise(below)

    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    counts = _joint_counts(df.select(*[part(c).alias(f"b{i}") for i, c in enumerate(cols)]), pairs, len(cols))
    p, px, py = (F.col(n) / F.col("nt") for n in ("n", "nx", "ny"))
    sums = counts.groupBy("pair").agg(
        F.greatest(F.sum(p * F.log(p / (px * py))), F.lit(0.0)).alias("mi"), F.least(-F.sum(p * F.log(px)), -F.sum(p * F.log(py))).alias("entropy"))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.element_at(names, F.floor(F.col("pair") / len(cols)).cast("int") + 1).alias("x"),
        F.element_at(names, (F.col("pair") % len(cols)).cast("int") + 1).alias("y"),
        "mi", F.when(F.col("entropy") > 0, F.least(F.col("mi") / F.col("entropy"), F.lit(1.0))).otherwise(F.lit(0.0)).alias("share"),
    )


def mutual_information(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Symmetric pairwise mutual information (nats) of binned columns, all ordered pairs.

    Each row emits one record per unordered pair; counts are combined
    map-side, so only (pair, bin, bin) counts are shuffled.
    """
    cols = list(columns)
    nums = [c for c in cols if isinstance(column_type(df, c), NumericType)]
    bounds = {}
    if nums:
        mm = df.agg(
            *[
                x
                for i, c in enumerate(nums)
                for x in (
                    F.min(F.when(~is_missing(col_ref(c), column_type(df, c)), col_ref(c).cast("double"))).alias(f"lo{i}"),
                    F.max(F.when(~is_missing(col_ref(c), column_type(df, c)), col_ref(c).cast("double"))).alias(f"hi{i}"),
                )
            ]
        ).collect()[0]
        bounds = {c: (mm[f"lo{i}"], mm[f"hi{i}"]) for i, c in enumerate(nums)}
    binned = df.select(*[_bin_expr(df, c, bounds).alias(f"b{i}") for i, c in enumerate(cols)])
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, name string")
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    every = list(range(len(cols)))
    # Every ordered pair of column positions: columns squared rows, bounded by the schema width.
    grid = names.select("i", F.explode(F.array(*[F.lit(j) for j in every])).alias("j"))
    if pairs:
        scored = _joint_counts(binned, pairs, len(cols))
        term = (F.col("n") / F.col("nt")) * F.log(F.col("n") * F.col("nt") / (F.col("nx") * F.col("ny")))
        mi = scored.groupBy("pair").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi")).select(
            F.floor(F.col("pair") / len(cols)).cast("int").alias("i"), (F.col("pair") % len(cols)).alias("j"), "mi"
        )
        both = mi.unionByName(mi.select(F.col("j").alias("i"), F.col("i").alias("j"), "mi"))
        grid = grid.join(both, ["i", "j"], "left")
    else:
        grid = grid.withColumn("mi", F.lit(None).cast("double"))
    full = grid.select("i", "j", F.coalesce(F.col("mi"), F.lit(0.0)).alias("mi"))
    return (
        full.join(F.broadcast(names.withColumnRenamed("name", "x")), "i")
        .join(F.broadcast(names.select(F.col("i").alias("j"), F.col("name").alias("y"))), "j")
        .select("x", "y", "mi")
    )


def rank_by_information(df: DataFrame, columns: Sequence[str], share: float | int = 0.5) -> DataFrame:
    """Columns more than half filled, ranked by summed mutual information with the others.

    Needs two such columns, else no rows.  A float ``share`` keeps
    floor(share * kept), possibly none; an int keeps that many.
    """
    fields = [(c, column_type(df, c)) for c in columns]
    agg = df.agg(F.count("*").alias("__rows"), *[F.count_if(~is_missing(col_ref(c), t)).alias(f"c{i}") for i, (c, t) in enumerate(fields)]).collect()[0]
    rows = agg["__rows"]
    kept = [c for i, (c, _) in enumerate(fields) if rows and agg[f"c{i}"] / rows > 0.5]
    empty = df.sparkSession.createDataFrame([], "column_name string, score double, rank int")
    if len(kept) < 2:
        return empty
    keep = share if isinstance(share, int) else math.floor(share * len(kept))
    mi = mutual_information(df, kept)
    scores = mi.filter(F.col("x") != F.col("y")).groupBy(F.col("x").alias("column_name")).agg(F.sum("mi").alias("score"))
    ranked = scores.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("column_name"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= keep)


def key_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Numeric columns that identify rows and so must never change.

    Those named as an id or key, and those whose whole numbers never repeat and leave few gaps.
    """
    if not columns:
        return []
    stats = {r.column_name: r for r in column_stats(df, [(c, column_type(df, c)) for c in columns]).collect()}
    shape = df.agg(
        *[
            F.struct(
                (F.max(f"`{c}`") - F.min(f"`{c}`")).cast("double").alias("span"),
                F.count_if(F.col(f"`{c}`") != F.floor(f"`{c}`")).alias("fractions"),
            ).alias(f"s{i}")
            for i, c in enumerate(columns)
        ]
    ).first()

    def serial(i: int, c: str) -> bool:
        n = stats[c].rows - stats[c].nulls
        return n > 1 and stats[c].distinct_values == n and not shape[i].fractions and shape[i].span < 2 * n

    return [c for i, c in enumerate(columns) if re.search(r"(^|[^a-z])(id|key)$", c.lower()) or serial(i, c)]


def choose_carriers(df: DataFrame, locators: Sequence[str] = (), limit: int = MAX_CARRIERS) -> DataFrame:
    """Up to ``limit`` carriers: numerics with most distinct values, padded with categories.

    Numeric choices more than 30% null (NaN counted) are then dropped.
    """
    eligible = eligible_columns(df, exclude=locators).collect()
    numerics = [r.column_name for r in eligible if r.role in ("numeric", "parsed_numeric")]
    cats = [r.column_name for r in eligible if r.role == "category"]
    stats = {
        r.column_name: r
        for r in column_stats(df, [(c, column_type(df, c)) for c in numerics]).collect()
    } if numerics else {}
    if len(eligible) < limit:
        chosen = [r.column_name for r in eligible]
    elif len(numerics) >= limit:
        chosen = sorted(numerics, key=lambda c: (-stats[c].distinct_values, c))[:limit]
    else:
        chosen = numerics + [c for c in cats][: limit - len(numerics)]
    kept = [
        c
        for c in chosen
        if c not in stats or (stats[c].rows == 0 or stats[c].nulls / stats[c].rows <= CARRIER_MAX_NULL_SHARE)
    ]
    return df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(kept)], "position int, column_name string")


def choose_locators(
    df: DataFrame,
    carriers: Sequence[str] = (),
    declared: Sequence[str] = (),
    seed: int = 42,
    count: int = 4,
    info_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Locator columns: declared keys, then a seeded draw from ranked candidates.

    The pool is the top four columns by distinct count that are at most 20%
    null, together with two seeded picks among the columns ranked by mutual
    information.  Only columns whose values are mostly distinct qualify: one hit on
    a weekday would select a seventh of the table.  Carriers are never locators, so marking cannot erase its
    own address.
    """
    spark = df.sparkSession
    rest = [c for c in df.columns if c not in carriers]
    card = rank_by_cardinality(df.select(*[F.col(f"`{c}`") for c in rest]), share=len(rest) or 1).collect()
    nulls = {r.column_name: r for r in column_stats(df, [(c, column_type(df, c)) for c in rest]).collect()}
    top = [
        r.column_name
        for r in card
        if nulls[r.column_name].rows and nulls[r.column_name].nulls / nulls[r.column_name].rows <= LOCATOR_MAX_NULL_SHARE
    ][:4]
    info_cols = [c for c in (info_columns or rest) if c in rest]
    info = [r.column_name for r in rank_by_information(df, info_cols, 0.5).collect()] if len(info_cols) >= 2 else []
    info_sorted = sorted(info, key=lambda c: _seeded_order(seed, c))[:2]
    pool = []
    for c in top + info_sorted:
        filled = nulls[c].rows - nulls[c].nulls
        if c not in pool and c not in declared and nulls[c].distinct_values >= LOCATOR_MIN_DISTINCT_SHARE * max(filled, 1):
            pool.append(c)
    drawn = sorted(pool, key=lambda c: _seeded_order(seed, c))[: max(0, count - len(declared))]
    chosen = list(declared) + drawn
    return spark.createDataFrame([(i, c) for i, c in enumerate(chosen)], "position int, column_name string")


def _seeded_order(seed: int, name: str) -> str:
    import hashlib

    return hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
