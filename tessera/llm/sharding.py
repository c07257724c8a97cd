"""Shuffle a corpus into shards of equal row counts, with built-in functions only.

A shuffle in two passes that never needs the corpus in one place: rows are scattered
by a seeded hash into buckets that fit in memory, and each bucket is then put into a
random order (Fisher-Yates) and written.  Buckets lie one after another, and shards
are cut from that sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import save
from tessera.sources.tables import read_table

# A bucket's text in memory; buckets are numbered in groups of SPAN to add up their sizes.
BUCKET_BYTES, SPAN = 16 << 20, 1024
# So many buckets have a table of counts of about 50 MB, which goes to every task.
SENT_BUCKETS = 2_000_000


def _offsets(counts: DataFrame) -> DataFrame:
    """How many rows lie in earlier buckets, added up within spans of buckets and then over the spans."""
    spans = counts.groupBy(F.expr(f"bucket div {SPAN}").alias("span")).agg(F.sum("n").alias("rows"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each SPAN buckets, so about one for each 16 GB of text.
    spans = spans.select("span", F.coalesce(F.sum("rows").over(earlier.orderBy("span")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n").over(earlier.partitionBy("span").orderBy("bucket")), F.lit(0))
    return (
        counts.withColumn("span", F.expr(f"bucket div {SPAN}")).withColumn("inside", inside)
        .join(spans, "span").select("bucket", (F.col("before") + F.col("inside")).alias("offset"))
    )


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows in random order, written as Parquet files of one folder for each shard.

    Adds ``shard`` (0 to ``shards - 1``; row counts differ by one at most) and
    ``slot``, the place in the shard from 0 without gaps; columns of these names are
    replaced.  The same seed, rows and number of buckets give the same order.  Rows are
    scattered by their ids.  If ids repeat or are null, rows are numbered first and
    scattered by number, so that many copies of one row spread as well; the order then
    depends on how the input is split too.  An empty table gives no rows.  Columns of
    map type cannot be ordered and are refused.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(*[F.col(f"`{c}`") for c in kept])
    ident = F.col(f"`{id_col}`")
    total = rows.agg(F.sum(F.octet_length(f"`{text_col}`")).alias("bytes"), F.count("*").alias("rows"), F.count_distinct(ident).alias("ids")).first()
    if total.ids < total.rows:
        # Written, so that a task that runs again sees the same numbers.
        rows, ident = save(rows.withColumn("__number", F.monotonically_increasing_id()), "numbered"), F.col("__number")
    buckets = 1 + (total.bytes or 0) // bucket_bytes
    draw = F.xxhash64(F.lit(seed), ident)
    scattered = rows.select(F.pmod(draw, F.lit(buckets)).alias("bucket"), F.struct(draw.alias("draw"), ident.alias("ident"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own")).alias("row"))
    offsets = _offsets(scattered.groupBy("bucket").agg(F.count("*").alias("n")))
    if buckets <= SENT_BUCKETS:
        offsets = F.broadcast(offsets)
    # The generator of shuffle() starts anew in each partition, so partitions and their order are fixed.
    ordered = (
        scattered.repartition(buckets, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("bucket").select("bucket", F.shuffle("rows", seed).alias("rows"))
    )
    placed = ordered.join(offsets, "bucket").select("offset", F.posexplode("rows").alias("at", "row")).withColumn("place", F.col("offset") + F.col("at"))
    shard = F.expr(f"({shards} * (place + 1) - 1) div {max(1, total.rows)}")
    dealt = placed.withColumn("shard", shard.cast("int")).select(
        *[F.col(f"row.own.`{c}`") for c in kept], "shard", F.expr(f"place - shard * {total.rows} div {shards}").alias("slot"))
    return save(dealt.sortWithinPartitions("shard", "slot"), "shards", by=["shard"])


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Where each document lies after a shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
