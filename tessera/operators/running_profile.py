"""Column profiles that stay up to date as deliveries arrive.

Each delivery leaves a small summary: per column its rows, its nulls and a sketch of
its distinct values.  Summaries add up, so the profile after any delivery comes from
them alone and older rows are never read again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tessera.operators.common import is_missing
from tessera.operators.profile import one_zero
from tessera.session import path_exists, publish_folder

# log2 of a sketch's registers: about 0.8 % standard error in 16 KB.
SKETCH_BITS = 14


def summarise(df: DataFrame) -> DataFrame:
    """One row per column: column_name, total_rows, nulls (NaN counts) and a ``sketch`` of the other values.

    Everything is added up in one pass, and a task passes on one row.
    """
    measures = []
    for i, f in enumerate(df.schema.fields):
        cell = F.col(f"`{f.name}`")
        value = F.to_json(cell) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else one_zero(cell, f.dataType)
        missing = is_missing(cell, f.dataType)
        measures += [F.count_if(missing).alias(f"n{i}"), F.hll_sketch_agg(F.when(~missing, F.xxhash64(value)), SKETCH_BITS).alias(f"s{i}")]
    columns = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"s{i}").alias("sketch")) for i, name in enumerate(df.columns)])
    return df.agg(F.count("*").alias("total_rows"), *measures).select("total_rows", F.explode(columns).alias("c")).select("c.column_name", "total_rows", "c.nulls", "c.sketch")


def add_delivery(df: DataFrame, folder: str, delivery: str) -> bool:
    """Store the summary of one delivery below ``folder``, unless it is there already or has no rows.

    A summary appears whole or not at all, so a job that stopped can simply run again.
    """
    spark, place = df.sparkSession, os.path.join(folder, f"delivery={delivery}")
    if path_exists(spark, place):
        return False
    draft = os.path.join(folder, f"_draft-{uuid.uuid4().hex}")
    summarise(df).filter("total_rows > 0").write.parquet(draft)
    if spark.read.parquet(draft).isEmpty():
        return False
    publish_folder(spark, draft, place)
    return True


def running_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile after each stored delivery, in order of their names.

    Columns: delivery, column_name, total_rows, nulls and distinct_values (estimated).
    Reads one row for each delivery and column.
    """
    schema = "column_name string, total_rows long, nulls long, sketch binary, delivery string"
    stored = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    so_far = Window.partitionBy("column_name").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored.select(
        "delivery", "column_name", F.sum("total_rows").over(so_far).alias("total_rows"), F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_values"),
    )
