"""Exact duplicates by progressive refinement, with built-in functions only.

Texts that differ in length cannot be equal, nor can those whose first
characters hash differently.  So rows are grouped by length, the groups of two
or more by the hash of a prefix, and only what is still together is hashed as a
whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import join_hot, save
from tessera.sources.tables import read_table

# Characters of the squeezed text in the second refinement.
PREFIX = 256


def squeeze(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null gives ''."""
    return reduce(lambda t, sign: F.replace(t, F.lit(sign), F.lit("")), " \n\t\r\x0b\x0c", F.coalesce(text, F.lit("")))


def find_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row; the text column goes, all others stay.

    Two texts are equal when they are identical without white space.  Of equal
    texts the longest original stays, then the smallest id.  Null texts count as
    empty and equal each other; a null id loses every tie.  Rows that repeat an id
    and a text count twice in ``group_size`` and are kept or dropped together.  Input
    columns named like the added ones are replaced.
    """
    squeezed = squeeze(F.col(f"`{text_col}`"))
    replaced = {text_col, "keep_id", "group_size", "kept"}
    measured = df.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in replaced],
        F.length(squeezed).alias("__length"),
        F.xxhash64(F.substring(squeezed, 1, PREFIX)).alias("__prefix"),
        F.coalesce(F.length(f"`{text_col}`"), F.lit(0)).alias("__chars"),
        squeezed.alias("__text"),
    )
    rows = save(measured.drop("__text"), "lengths")
    lengths = rows.groupBy("__length").count().filter("count > 1").drop("count")
    open_groups = save(
        join_hot(rows.select("__length", "__prefix"), lengths, ["__length"], "left_semi")
        .groupBy("__length", "__prefix").count().filter("count > 1").drop("count"),
        "open-groups",
    )
    key = ["__length", "__prefix"]
    read = save(
        join_hot(measured, open_groups, key, "left_semi").withColumn("__hash256", F.sha2("__text", 256)).drop("__text"),
        "full-hashes",
    )
    ident = F.col(f"`{id_col}`")
    groups = read.groupBy("__hash256").agg(
        F.max_by(ident, F.struct("__chars", -ident)).alias("keep_id"), F.count("*").alias("group_size")
    )
    alone = join_hot(rows, open_groups, key, "left_anti").select(
        *rows.columns, ident.alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    found = join_hot(read, groups, ["__hash256"]).select(*alone.columns).unionByName(alone)
    return found.withColumn("kept", ident.eqNullSafe(F.col("keep_id"))).drop("__length", "__prefix", "__chars")


def drop_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns: the longest original, then the smallest id.

    Rows are dropped one by one, so another text with the same id stays.
    """
    # Written, so that every later step sees the same row numbers.
    rows = save(df.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    text, ident = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    marked = rows.select(ident, text, "__row", F.sha2(squeeze(text), 256).alias("__same"), F.coalesce(F.length(text), F.lit(0)).alias("__size"))
    copies = save(find_duplicates(marked, id_col, text_col).filter("group_size > 1").select(ident, "__row", "__same", "__size"), "copies")
    stay = copies.groupBy("__same").agg(F.max_by("__row", F.struct("__size", -ident, -F.col("__row"))).alias("__row"))
    gone = save(copies.join(stay, "__row", "left_anti").select("__row"), "dropped")
    return rows.join(gone, "__row", "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group and the SHA-256 of its squeezed text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(squeeze(F.col("text")), 256))
    return find_duplicates(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
