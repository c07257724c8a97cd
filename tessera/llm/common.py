"""Shared steps: written intermediate tables, joins on hot keys, linked groups."""

from __future__ import annotations

import gc
import sys
import uuid
from collections.abc import Sequence
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def save(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir``, in one folder for each value of ``by``, and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and Spark knows the table's true size when it picks a join.
    """
    spark: SparkSession = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, partitionBy=list(by) or None)
    return spark.read.schema(df.schema).parquet(path)


def kept_tables() -> ModuleType:
    """Where functions keep large tables in a Python worker for its later tasks.

    Functions that are sent by value have no lasting module, so this one is made for them.
    """
    return sys.modules.setdefault("kept_tables", ModuleType("kept_tables"))


def free_kept_tables() -> None:
    """Free what earlier functions have left in this Python worker, before other large tables are made."""
    sys.modules.pop("kept_tables", None)
    gc.collect()
    pa.default_memory_pool().release_unused()


def join_hot(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows with one row per key where a few keys may hold much of the rows.

    A grouped table is already dealt out by its key, and then Spark cannot split
    a large partition of the other side.  Joining on the key's hash as well makes
    it deal out both sides, which adaptive execution splits where needed.
    """
    hashed = F.xxhash64(*keys)
    left, right = rows.withColumn("__hash", hashed), per_key.withColumn("__hash", hashed)
    return left.join(right, [*keys, "__hash"], how).drop("__hash")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The groups that links form: one row per linked id with the smallest id it reaches.

    Each round points every id at the smallest id among its neighbours, first
    from larger to smaller ids and then among the smaller ones, until nothing
    changes; the number of rounds grows with the logarithm of a group's width.
    Returns ``id`` and ``component_id``; the smallest ids have rows as well.
    """
    edges = save(
        links.select(F.greatest(left, right).alias("id"), F.least(left, right).alias("to"))
        .filter("id <> to").distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to") % (1 << 40))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("low")).select("id", F.least("id", "low").alias("low"))
        far = join_hot(both.filter("to > id"), least, ["id"]).select(F.col("to").alias("id"), F.col("low").alias("to"))
        least = far.groupBy("id").agg(F.min("to").alias("low"))
        near = join_hot(far, least, ["id"])
        edges = save(
            near.select(F.explode(F.array(F.struct("id", F.col("low").alias("to")), F.struct(F.col("to").alias("id"), F.col("low").alias("to")))).alias("e"))
            .select("e.*").filter("id <> to").distinct(),
            "links",
        )
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component_id")).distinct()
    return edges.select("id", F.col("to").alias("component_id")).union(roots)
