"""Writers: CSV copies that read back exactly, and source lines patched with cell changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tessera.sources import records as rec

# Timestamps in CSV: ISO 8601 with microseconds and offset; doubles keep at most this many decimals.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_DECIMALS = 10
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def round_doubles(df: DataFrame, decimals: int = CSV_DECIMALS) -> DataFrame:
    """Doubles rounded to ``decimals`` places (NaN and null unchanged)."""
    return df.select(
        *[
            F.when(F.isnan(F.col(f.name)), F.col(f.name)).otherwise(F.round(F.col(f.name), decimals)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header: text quoted when needed, nulls empty, NaN as NaN."""
    round_doubles(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema (quoted line breaks allowed)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def _split_fields(line, sep: str, quoted: bool):
    if quoted:
        return rec.split_outside_quotes(line, sep)
    return F.split(line, "\\" + sep if sep in "|.^$*+?()[]{}\\~" else sep, -1)


def patch_lines(lines: DataFrame, changes: DataFrame, sep: str = "~", quoted: bool = False) -> DataFrame:
    """Apply cell changes to delimited source lines, keeping the file format.

    ``lines`` is ``(file_id, line_no, raw)`` with the header on line 1;
    ``changes`` is ``(file_id, line_no, field, old, new)``.  In a changed line,
    the whole field at the header position of ``field`` is replaced when it
    equals ``old``; separators, other fields and a trailing carriage return
    stay as they were.  With ``quoted``, ``old`` and ``new`` are the values without
    quotes, and a quoted field stays quoted.  Header lines are never touched.
    """
    distinct = rec.distinct_lines(lines)
    headers = distinct.filter(F.col("line_no") == 1).select(
        "file_id", F.transform(_split_fields(rec.strip_cr(F.col("raw")), sep, quoted), lambda n: F.regexp_replace(n, '^"|"$', "")).alias("names")
    )
    keyed = changes.join(headers, "file_id").select(
        "file_id",
        "line_no",
        (F.array_position("names", F.col("field")) - 1).cast("int").alias("pos"),
        "old",
        "new",
    )
    per_line = keyed.groupBy("file_id", "line_no").agg(
        F.collect_list(F.struct("pos", "old", "new")).alias("edits")
    )
    joined = distinct.join(per_line, ["file_id", "line_no"], "left")
    body = rec.strip_cr(F.col("raw"))
    cr = F.when(F.col("raw").endswith("\r"), F.lit("\r")).otherwise(F.lit(""))
    parts = _split_fields(body, sep, quoted)

    def apply(v, i):
        in_quotes = F.lit(quoted) & v.rlike('(?s)^".*"$')
        bare = F.when(in_quotes, F.replace(F.substr(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)
        match = F.filter(F.col("edits"), lambda e: (e["pos"] == i) & (e["old"] == bare))
        new = F.element_at(match, 1)["new"]
        written = F.when(in_quotes, F.concat(F.lit('"'), F.replace(new, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(new)
        return F.when(F.size(match) > 0, written).otherwise(v)

    patched = F.concat(F.array_join(F.transform(parts, apply), sep), cr)
    out = F.when((F.col("line_no") > 1) & F.col("edits").isNotNull(), patched).otherwise(F.col("raw"))
    return joined.select("file_id", "line_no", out.alias("raw"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text, one folder per file, part files in line order.

    Range partitioning by (file, line) spreads a very large file over many
    tasks while keeping part files in line order.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "raw")
        .write.mode("overwrite")
        .partitionBy("file_id")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_lines` as ``(file_id, line_no, raw)``, numbered from 1 in each file.

    A line's number is its place in its split of a part file plus the lines of all earlier
    splits, so only one row per split is ordered.
    """
    split = ["file_id", "part", "block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("file_id").cast("long"), F.col("value").alias("raw"), F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    sizes = lines.groupBy(*split).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("file_id").orderBy("part", "block"))
    starts = sizes.select(*split, (upto - F.col("n") - F.col("first") + 1).alias("shift"))
    return lines.join(starts, split).select("file_id", (F.col("at") + F.col("shift")).alias("line_no"), "raw")
