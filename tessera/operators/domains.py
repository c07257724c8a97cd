"""Value domains: each carrier's values split into groups of interchangeable values.

Marking moves a cell to another member of its own group, so groups must be
small and tight.  Numeric columns with a handful of close values form one
group; other numeric columns are cut into logarithmic bands of relative width
delta and each band into runs of two or three neighbours with the least total
spread.  Text columns group a category value with its listed synonyms.

A domain is a DataFrame ``(column_name, value, members, slot, group_size)``
with exactly one row per distinct value.  It grows with the data, so it is
never collected; lookups are joins.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.bands import best_runs, cut_bands
from tessera.operators.common import col_ref, column_type, exact_double
from tessera.session import list_names, publish_folder

DOMAIN_SCHEMA = "column_name string, value double, members array<double>, slot int, group_size int"

# Small-range rule: at most this many distinct values spanning at most this much.
SMALL_RANGE_MAX_DISTINCT = 10
SMALL_RANGE_MAX_SPAN = 10.0


def carrier_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null, non-NaN values of numeric columns as ``(column_name, value double)``.

    Numbers that a double cannot hold exactly are left out, so marking never writes a
    rounded value; such cells stay as they are.

    The unpivot is a narrow projection; ``distinct`` aggregates map-side first,
    so a value repeated in a third of all rows costs one row per task.
    """
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), exact_double(col_ref(c), column_type(df, c)).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.*")
    return cells.filter(F.col("value").isNotNull()).distinct()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def small_range_groups(values: DataFrame) -> DataFrame:
    """``(column_name, members)`` for columns with at most 10 distinct values spanning at most 10."""
    stats = values.groupBy("column_name").agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    small = stats.filter(
        (F.col("n") <= SMALL_RANGE_MAX_DISTINCT) & (F.col("hi") - F.col("lo") <= SMALL_RANGE_MAX_SPAN)
    ).select("column_name")
    # At most one row per column survives, so the broadcast is bounded by the column count.
    kept = values.join(F.broadcast(small), "column_name")
    return kept.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("members"))


def band_expr(value: Column, delta: float) -> tuple[Column, Column]:
    """(sign, band) of a value: band = floor(ln|v| / ln(1 + delta)), null for zero."""
    sign = F.signum(value).cast("int")
    band = F.when(value != 0, F.floor(F.log(F.abs(value)) / F.lit(math.log1p(delta))))
    return sign, band.cast("long")


def relative_bands(values: DataFrame, delta: float) -> DataFrame:
    """Add ``sign`` and ``band`` to ``(column_name, value)``; independent of row order."""
    sign, band = band_expr(F.col("value"), delta)
    return values.withColumn("sign", sign).withColumn("band", band)


def min_spread_groups(bands: DataFrame) -> DataFrame:
    """Cut each band into runs of two or three neighbours with the least summed spread.

    See :mod:`tessera.operators.bands`: values are range-partitioned, so a
    crowded band is cut exactly across many tasks.
    """
    return cut_bands(bands)


def build_domain(df: DataFrame, columns: Sequence[str], delta: float) -> DataFrame:
    """Domain of numeric carriers: small-range group where it applies, else banded runs.

    The distinct values feed four steps; they are checkpointed to the shared
    folder once so the table is scanned once, not per step.
    """
    values = carrier_values(df, columns).checkpoint(eager=True)
    small = small_range_groups(values)
    small_rows = (
        values.join(F.broadcast(small), "column_name")
        .withColumn("slot", (F.array_position("members", F.col("value")) - 1).cast("int"))
        .withColumn("group_size", F.size("members").cast("int"))
        .select("column_name", "value", "members", "slot", "group_size")
    )
    rest = values.join(F.broadcast(small.select("column_name")), "column_name", "left_anti")
    banded = min_spread_groups(relative_bands(rest, delta))
    return small_rows.unionByName(banded)


def save_domain(domain: DataFrame, path: str) -> DataFrame:
    """Write the domain as Parquet and return it read back, so detection uses the saved groups."""
    domain.write.mode("overwrite").parquet(path)
    return domain.sparkSession.read.parquet(path)


def start_domain(domain: DataFrame, path: str) -> DataFrame:
    """Save a domain that may grow later: its groups are version 0 of the folder."""
    domain.write.parquet(os.path.join(path, "version=0"))
    return domain.sparkSession.read.parquet(path)


def extend_domain(spark: SparkSession, path: str, values: DataFrame, delta: float) -> DataFrame:
    """Add the ``(column_name, value)`` pairs that a growing domain lacks, as a version of their own.

    New values are banded and cut into runs among themselves; saved groups keep their
    members and slots, so marks made earlier stay readable.  The new version appears
    whole or not at all, and extending again by the same values adds nothing.  Returns
    the domain with ``version``, which detection can read as it is.
    """
    saved = spark.read.parquet(path)
    missing = values.join(saved.select("column_name", "value"), ["column_name", "value"], "left_anti").checkpoint(eager=True)
    if not missing.isEmpty():
        latest = max(int(name.removeprefix("version=")) for name in list_names(spark, path) if name.startswith("version="))
        draft = os.path.join(path, f"_draft-{uuid.uuid4().hex}")
        min_spread_groups(relative_bands(missing, delta)).write.parquet(draft)
        publish_folder(spark, draft, os.path.join(path, f"version={latest + 1}"))
    return spark.read.parquet(path)


def synonym_domain(values: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Groups of interchangeable spellings for category values.

    ``values`` is ``(column_name, value)`` of distinct category cells and
    ``synonyms`` is ``(column_name, value, synonym)``.  A value's group is the
    sorted set of itself and its synonyms (exact, case-sensitive match); a
    value with none is a singleton.
    """
    syn = synonyms.select("column_name", "value", "synonym").distinct()
    grouped = syn.groupBy("column_name", "value").agg(F.collect_set("synonym").alias("syns"))
    joined = values.join(grouped, ["column_name", "value"], "left")
    members = F.array_sort(F.array_distinct(F.concat(F.array(F.col("value")), F.coalesce("syns", F.array()))))
    return (
        joined.withColumn("members", members)
        .withColumn("slot", (F.array_position("members", F.col("value")) - 1).cast("int"))
        .withColumn("group_size", F.size("members").cast("int"))
        .select("column_name", "value", "members", "slot", "group_size")
    )


def closed_synonym_groups(values: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Synonym groups that never overlap, as a domain in which every written value can vote.

    ``values`` is ``(column_name, value)`` and ``synonyms`` is ``(column_name, value,
    synonym)``.  Spellings that a synonym row pairs, directly or through others, form one
    group; a listed spelling that no cell holds takes part as well.  In each round every
    spelling takes the first spelling that its neighbours know, and then the one that
    this one knows, so rounds grow with the logarithm of a chain's length.
    """
    links = synonyms.select("column_name", "value", F.col("synonym").alias("other")).filter("value is not null and other is not null")
    spellings = values.select("column_name", "value").filter("value is not null").union(links.select("column_name", "value")).union(links.select("column_name", "other")).distinct()
    both = links.union(links.select("column_name", "other", "value")).filter("value <> other").distinct().checkpoint(eager=True)
    known = spellings.withColumn("first", F.col("value")).checkpoint(eager=True)
    while True:
        of_others = known.select("column_name", F.col("value").alias("other"), F.col("first").alias("near"))
        near = both.join(of_others, ["column_name", "other"]).groupBy("column_name", "value").agg(F.min("near").alias("near"))
        nearer = known.join(near, ["column_name", "value"], "left").select("column_name", "value", "first", F.least("first", "near").alias("next"))
        further = known.select("column_name", F.col("value").alias("next"), F.col("first").alias("far"))
        moved = nearer.join(further, ["column_name", "next"]).select("column_name", "value", F.col("first").alias("old"), F.least("next", "far").alias("first"))
        moved = moved.checkpoint(eager=True)
        known = moved.drop("old")
        if moved.filter("old <> first").isEmpty():
            break
    groups = known.groupBy("column_name", "first").agg(F.array_sort(F.collect_list("value")).alias("members"))
    return groups.select("column_name", "members", F.posexplode("members").alias("slot", "value")).select(
        "column_name", "value", "members", "slot", F.size("members").alias("group_size"))


def text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null text cells ``(column_name, value)`` of the named columns."""
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).cast("string").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.*")
    return cells.filter(F.col("value").isNotNull()).distinct()


def build_carrier_domain(df: DataFrame, columns: Sequence[str], delta: float) -> DataFrame:
    """Route numeric carriers to :func:`build_domain`; text carriers are rejected here."""
    for c in columns:
        if not isinstance(column_type(df, c), NumericType):
            raise TypeError(f"carrier {c} is not numeric; use synonym_domain for text carriers")
    return build_domain(df, columns, delta)


def lookup_group(df: DataFrame, column: str, domain: DataFrame, value_col: str = "value") -> DataFrame:
    """Attach ``members`` of the group holding exactly the cell value (null if none).

    ``df`` must carry the cell value as a double in ``value_col``.
    """
    groups = domain.filter(F.col("column_name") == column).select(
        F.col("value").alias("__gv"), F.col("members")
    )
    return df.join(groups, df[value_col] == groups["__gv"], "left").drop("__gv")
