"""Seeded sampling and tampering, to test that a mark survives an attacker.

Choices come from a seeded 64-bit hash of each row's key, so they are the same
for any row order or partitioning.  Exact counts come from a distributed
radix selection, never from ordering the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.operators.ordering import first_n_by_hash, hash_threshold, row_index, seeded_hash

# Tampered numeric cells get an integer in this inclusive range.
PERTURB_MIN = 1
PERTURB_MAX = 9999


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of ``key`` (all columns if none)."""
    cols = [F.col(f"`{c}`") for c in (key or df.columns)]
    hashed = df.withColumn("__sh", seeded_hash(seed, *cols))
    return first_n_by_hash(hashed, "__sh", n).drop("__sh")


def perturb_cells(df: DataFrame, percent: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Overwrite one seeded cell in exactly floor(N * percent / 100) rows.

    Only numeric and text columns outside ``key`` are touched: a numeric cell
    gets a seeded integer in 1..9999 (in the column's type), a text cell a
    seeded pick among that column's distinct non-null values.  ``key`` must
    identify rows uniquely.
    """
    total = df.count()
    n = int(total * percent // 100)
    fields = [f for f in df.schema.fields if f.name not in key]
    targets = [f for f in fields if isinstance(f.dataType, (NumericType, StringType))]
    if n == 0 or not targets:
        return df
    key_cols = [F.col(f"`{c}`") for c in key]
    hashed = df.withColumn("__ph", seeded_hash(seed, *key_cols))
    chosen = hash_threshold(hashed, "__ph", n)
    target_idx = F.pmod(F.xxhash64(F.lit(f"{seed}:column"), *key_cols), F.lit(len(targets))).cast("int")
    pick = F.xxhash64(F.lit(f"{seed}:value"), *key_cols)
    flagged = hashed.withColumn("__chosen", chosen).withColumn("__ti", target_idx).withColumn("__pick", pick)

    text_targets = [f.name for f in targets if isinstance(f.dataType, StringType)]
    values = None
    if text_targets:
        cells = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in text_targets])
            ).alias("cell")
        ).select("cell.*")
        distinct = cells.filter(F.col("value").isNotNull()).distinct()
        numbered = row_index(distinct, ["column_name", "value"], name="__vi")
        firsts = numbered.groupBy("column_name").agg(F.min("__vi").alias("__first"), F.count("*").alias("__d"))
        # One row per text column: bounded by the schema width.
        values = numbered.join(F.broadcast(firsts), "column_name").select(
            F.col("column_name").alias("__tc"), (F.col("__vi") - F.col("__first")).alias("__j"), F.col("value").alias("__tv")
        )
        sizes = {r["column_name"]: r["__d"] for r in firsts.collect()}
    else:
        sizes = {}

    untouched = flagged.filter(~F.col("__chosen"))
    touched = flagged.filter(F.col("__chosen"))
    target_name = F.element_at(F.array(*[F.lit(f.name) for f in targets]), F.col("__ti") + 1)
    touched = touched.withColumn("__tn", target_name)
    if values is not None:
        size_of = F.element_at(
            F.create_map(*[x for c in text_targets for x in (F.lit(c), F.lit(sizes.get(c, 0)))]), F.col("__tn")
        )
        touched = touched.withColumn("__j", F.when(size_of > 0, F.pmod(F.col("__pick"), size_of)))
        touched = touched.join(
            values, (touched["__tn"] == values["__tc"]) & (touched["__j"] == values["__j"]), "left"
        ).drop(values["__j"])
    else:
        touched = touched.withColumn("__tv", F.lit(None).cast("string"))
    number = (F.lit(PERTURB_MIN) + F.pmod(F.col("__pick"), F.lit(PERTURB_MAX - PERTURB_MIN + 1))).cast("long")
    replaced = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f in targets:
            new = number.cast(f.dataType) if isinstance(f.dataType, NumericType) else F.col("__tv")
            c = F.when(F.col("__tn") == f.name, new).otherwise(c)
        replaced.append(c.alias(f.name))
    touched = touched.select(*replaced)
    return untouched.select(*df.columns).unionByName(touched)
