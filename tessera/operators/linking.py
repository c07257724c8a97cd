"""Find again which row or column of a table a copied one came from when its key or name is gone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

from tessera.operators.profile import one_zero

# Columns that one whole number can tell apart.
BITS = 63


def match_rows(copy: DataFrame, original: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """The rows of ``copy`` with ``key`` taken from the one row of ``original`` that equals them in all ``on`` columns.

    A row is matched only if it is the single row of its table with these values and so
    is its match; rows that could be one of several are left out, as a guess would
    cast false votes.  Two nulls are equal, and so are two NaN.  Both tables are grouped
    together by the shared values: nothing is paired, and values that a third of all
    rows share shrink to one row per task before the shuffle.
    """
    if key in copy.columns:
        raise ValueError(f"the copy has a {key} column of its own")
    shared = [F.col(f"`{c}`") for c in on]
    rest = [c for c in copy.columns if c not in on]
    row = F.struct(F.lit(True).alias("__there"), *[F.col(f"`{c}`") for c in rest])
    copied = copy.select(*shared, row.alias("__row"), F.lit(None).cast(original.schema[key].dataType).alias("__key"), F.lit(1).alias("__copied"))
    known = original.select(*shared, F.lit(None).cast(copied.schema["__row"].dataType).alias("__row"), F.col(f"`{key}`").alias("__key"), F.lit(0).alias("__copied"))
    both = copied.unionByName(known).groupBy(*on).agg(
        F.count("*").alias("__rows"), F.sum("__copied").alias("__copies"), F.first("__row", ignorenulls=True).alias("__row"), F.first("__key", ignorenulls=True).alias("__key"))
    single = both.filter("__rows = 2 and __copies = 1 and __key is not null")
    return single.select(F.col("__key").alias(key), *[F.col(f"`{c}`") if c in on else F.col(f"__row.`{c}`") for c in copy.columns])


def match_columns(copy: DataFrame, original: DataFrame) -> list[tuple[str, str | None, float]]:
    """For each column of ``copy``, the original column with the most similar values, and how similar they are.

    Similarity is the number of distinct values that both columns hold, divided by the
    number that at least one holds; only columns of the same type are compared.  Nulls are
    left out, NaN is one value and so are 0.0 and -0.0.  Equal similarities go to the first
    name; a column that shares nothing has no match (None, 0.0).  All columns are compared in
    one pass: a value that many rows or columns hold shrinks to one row per task before the shuffle.
    """
    # The columns that hold a value are the bits of a few whole numbers.
    columns = [*[(copy, f) for f in copy.schema.fields], *[(original, f) for f in original.schema.fields]]

    def cells(table: DataFrame) -> DataFrame:
        found = []
        for number, (owner, f) in enumerate(columns):
            if owner is table:
                cell = F.col(f"`{f.name}`")
                if isinstance(f.dataType, (ArrayType, MapType, StructType)):
                    text = F.to_json(cell)
                elif isinstance(f.dataType, TimestampType):
                    text = F.unix_micros(cell).cast("string")  # the same in every time zone
                else:
                    text = one_zero(cell, f.dataType).cast("string")
                found.append(F.struct(F.lit(number // BITS).alias("word"), F.lit(1 << number % BITS).cast("long").alias("bit"), F.lit(f.dataType.simpleString()).alias("type"), text.alias("value")))
        return table.select(F.explode(F.array(*found)).alias("c")).select("c.*").filter("value is not null")

    words = [f"w{i}" for i in range(-(-len(columns) // BITS))]
    holders = (
        cells(copy).union(cells(original)).groupBy("type", "value")
        .agg(*[F.coalesce(F.bit_or(F.when(F.col("word") == i, F.col("bit"))), F.lit(0)).alias(w) for i, w in enumerate(words)])
        .groupBy(*words).agg(F.count("*").alias("n"))
        .withColumn("columns", F.array_compact(F.array(*[
            F.when(F.col(words[c // BITS]).bitwiseAND(F.lit(1 << c % BITS).cast("long")) != 0, F.lit(c)) for c in range(len(columns))])))
    )
    copied, known = (F.filter("columns", test) for test in (lambda c: c < len(copy.columns), lambda c: c >= len(copy.columns)))
    shared = F.flatten(F.transform(copied, lambda a: F.transform(known, lambda b: F.struct(a.alias("a"), b.alias("b")))))
    alone = F.transform("columns", lambda c: F.struct(c.alias("a"), F.lit(-1).alias("b")))
    counted = holders.select("n", F.explode(F.concat(alone, shared)).alias("p")).groupBy("p.a", "p.b").agg(F.sum("n").alias("count")).collect()  # at most one row per pair of columns
    both = {(r.a, r.b): r["count"] for r in counted}
    matches = []
    for a, name in enumerate(copy.columns):
        scores = [(both[a, b] / (both[a, -1] + both[b, -1] - both[a, b]), columns[b][1].name) for b in range(len(copy.columns), len(columns)) if (a, b) in both]
        similarity, match = min(scores, key=lambda s: (-s[0], s[1]), default=(0.0, None))
        matches.append((name, match, similarity))
    return matches
