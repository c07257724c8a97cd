"""Structured Streaming jobs: keyed upserts, marking on arrival, quarantine and log parsing.

Every stream keeps its progress in a checkpoint folder below the shared
folder, and every micro-batch writes its output under a folder named by the
batch id, overwriting it on replay.  A restart after a stop therefore resumes
from the last committed batch, and a replayed batch cannot duplicate rows.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import latest_by
from tessera.session import is_file, list_names, publish_text

# Hash buckets of a keyed current table; a micro-batch rewrites only the buckets it touches.
DEFAULT_BUCKETS = 64
BUCKET = "__bucket"
# Names of a keyed table's version files and of the folders that its batches write.
VERSION, DATA = "version-", "data-"


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream, with the schema taken from the data."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        # A single delivered file: watch its folder for that file name only.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler`` on every available micro-batch until the input is drained."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class KeyedTable:
    """A current-state table keyed by ``key``; the row with the greatest ``order`` wins.

    The table is hash-partitioned into ``buckets`` folders by key.  A batch
    reads only the buckets its keys fall into, merges, and writes just those
    buckets anew, so the cost of a batch follows the batch, not the table.

    Files are never replaced: each batch writes a new folder, and then one small
    version file that names the folder of every bucket.  A run that stops before
    the version file appears leaves the table as it was, and replaying a batch
    yields the same table.  Readers of an older version keep their files, which
    :meth:`superseded` lists for the storage's own clean-up.
    """

    def __init__(self, folder: str, key: Sequence[str] | str, order: str, buckets: int = DEFAULT_BUCKETS):
        self.folder = folder
        self.key = [key] if isinstance(key, str) else list(key)
        self.order = order
        self.buckets = buckets

    def _version(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        """Number of the newest version and its folder per bucket."""
        numbers = [int(n[len(VERSION):]) for n in list_names(spark, self.folder) if n.startswith(VERSION)]
        if not numbers:
            return 0, {}
        newest = os.path.join(self.folder, f"{VERSION}{max(numbers)}")
        return max(numbers), json.loads(spark.read.text(newest, wholetext=True).first()[0])

    def _read(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        return spark.read.parquet(*[os.path.join(self.folder, f) for f in folders])

    def current(self, spark: SparkSession) -> DataFrame | None:
        _, live = self._version(spark)
        return self._read(spark, live.values()) if live else None

    def superseded(self, spark: SparkSession) -> list[str]:
        """Bucket folders that the newest version no longer names."""
        live = set(self._version(spark)[1].values())
        batches = [n for n in list_names(spark, self.folder) if n.startswith(DATA)]
        found = [f"{d}/{b}" for d in batches for b in list_names(spark, os.path.join(self.folder, d)) if b.startswith(BUCKET)]
        return sorted(set(found) - live)

    def merge(self, batch: DataFrame, batch_id: int, one_per_key: bool = False) -> None:
        """Merge a batch and publish the new version.

        ``one_per_key`` says that no key comes twice in the batch; where it meets
        no stored rows, it is then written as it is.
        """
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.key]), F.lit(self.buckets)).cast("int")
        # One row per touched bucket: bounded by the bucket count.
        touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]
        if not touched:
            return
        number, live = self._version(spark)
        rows = batch
        if before := [live[b] for b in touched if b in live]:
            rows = self._read(spark, before).select(*batch.columns).unionByName(batch)
        data = f"{DATA}{batch_id}-{uuid.uuid4().hex[:12]}"
        merged = rows if one_per_key and not before else latest_by(rows, self.key, self.order)
        merged.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(os.path.join(self.folder, data))
        live |= {b: f"{data}/{BUCKET}={b}" for b in touched}
        publish_text(spark, os.path.join(self.folder, f"{VERSION}{number + 1}"), json.dumps(live))


def upsert_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    key: str,
    order: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream ``source`` into a keyed current table (latest ``order`` wins) and return it.

    ``transform`` maps each batch's latest rows, one for one, before the merge (marking,
    for example); ``on_batch`` sees (batch rows, transformed rows, batch id).
    """
    table = KeyedTable(os.path.join(folder, "current"), key, order)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by(batch, key, order).persist()
        out = transform(latest).persist() if transform else latest
        if on_batch is not None:
            # Fills both caches in turn: a join of the two would compute the latest rows in two jobs at once.
            out.count()
            on_batch(latest, out, batch_id)
        table.merge(out, batch_id, one_per_key=True)
        out.unpersist()
        latest.unpersist()

    run_batches(stream_table(spark, source, max_files), handle, os.path.join(folder, "checkpoint"))
    result = table.current(spark)
    if result is None:
        empty = spark.read.parquet(source).limit(0)
        return transform(empty) if transform else empty
    return result


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a batch's rows to ``folder/batch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").format(fmt).save(os.path.join(folder, f"batch={batch_id}"))
