"""Streams over several delivered files: results must not depend on batch boundaries or replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.jobs import marking
from tessera.operators.common import latest_by
from tessera.operators.embed import embed
from tessera.plans.plan import DEFAULT_KEY
from tessera.streaming import stateful
from tessera.streaming.stateful import KeyedTable, upsert_stream


def _deliveries(spark, sf001, parts=3):
    """The readings cut into files by arrival time, newest file last, as a delivery folder."""
    readings = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    ranked = readings.withColumn("__part", F.ntile(parts).over(_arrival_window()))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in range(1, parts + 1):
        chunk = ranked.filter(F.col("__part") == p).drop("__part")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    delivered = os.path.join(folder, "delivered")
    os.makedirs(delivered)
    for p in range(1, parts + 1):
        src = os.path.join(folder, f"part{p}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(delivered, f"{p:03d}-{name}"))
    return readings, delivered


def _arrival_window():
    from pyspark.sql import Window

    return Window.orderBy("ingested_at", "reading_id")


def test_upsert_independent_of_batches_and_replay(spark, sf001):
    readings, delivered = _deliveries(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = latest_by(readings, "reading_id", "ingested_at")
    first = upsert_stream(spark, delivered, out, "reading_id", "ingested_at", max_files=1)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # A restart with the same checkpoint finds nothing new and leaves the table as it was.
    again = upsert_stream(spark, delivered, out, "reading_id", "ingested_at", max_files=1)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_latest_rows_of_a_batch_are_computed_once(spark, monkeypatch):
    # Made-up rows: repeated, late, without a time, without a key and without a value.
    rows = [(1, 5, "a"), (1, 5, "a"), (1, 4, "late"), (2, None, "b"), (3, None, "c"), (3, 1, "d"), (None, 2, "e"), (None, 3, "f"), (4, 1, None)]
    source = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rows")
    spark.createDataFrame(rows, "k long, at long, v string").coalesce(1).write.parquet(source)
    reduced, logged = [], []
    monkeypatch.setattr(stateful, "latest_by", lambda *a: reduced.append(1) or latest_by(*a))

    def cached():
        return {i.id(): i.numCachedPartitions() == i.numPartitions() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    def log(original, marked, batch_id):
        full = [whole for rdd, whole in cached().items() if rdd not in earlier]
        logged.append((full, sorted(map(str, original.join(marked.select("k", F.col("v").alias("new")), "k").collect()))))

    earlier = cached()
    table = upsert_stream(
        spark, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k", "at", transform=lambda df: df.withColumn("v", F.upper("v")), on_batch=log
    )
    assert sorted(map(tuple, table.collect()), key=str) == [(1, 5, "A"), (2, None, None), (3, 1, "D"), (4, 1, None), (None, 3, "F")]
    assert [x for _, x in logged] == [[
        "Row(k=1, at=5, v='a', new='A')", "Row(k=2, at=None, v=None, new=None)", "Row(k=3, at=1, v='d', new='D')", "Row(k=4, at=1, v=None, new=None)",
    ]]
    assert len(reduced) == 1
    assert logged[0][0] == [True, True]


def test_stop_before_the_new_version_loses_no_rows(spark, monkeypatch):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t"), "k", "at", buckets=2)
    table.merge(spark.createDataFrame([(k, 1, "old") for k in range(20)], "k long, at long, v string"), 0)
    batch = spark.createDataFrame([(3, 2, "new"), (4, 0, "late"), (99, 1, "new")], "k long, at long, v string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(stateful, "publish_text", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(batch, 1)
    assert {tuple(r) for r in table.current(spark).collect()} == {(k, 1, "old") for k in range(20)}
    for _ in range(2):  # the batch again, and once more after it was merged
        table.merge(batch, 1)
        expected = {(k, 1, "old") for k in range(20) if k != 3} | {(3, 2, "new"), (99, 1, "new")}
        assert sorted(map(tuple, table.current(spark).collect())) == sorted(expected)
    assert table.superseded(spark)


def test_marking_on_arrival_equals_batch_marking(spark, sf001):
    readings, delivered = _deliveries(spark, sf001)
    plan = marking.reading_plan(spark, sf001, 1)
    domain = marking.readings_domain(spark, sf001, plan)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = upsert_stream(
        spark, delivered, out, "reading_id", "ingested_at",
        transform=lambda df: embed(df, plan, DEFAULT_KEY, domain), max_files=1,
    )
    batch = embed(latest_by(readings, "reading_id", "ingested_at"), plan, DEFAULT_KEY, domain)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_profile_quarantine_stream_matches_batch_split(spark, sf001):
    from tessera.jobs import streams, verification

    streamed = streams.stream_quarantine_profiles(spark, sf001)
    split = verification.split_valid_rows(spark, sf001).select(
        "id", "valid", F.array_sort(F.array_distinct(F.transform("errors", lambda e: e["field"]))).alias("error_fields")
    )
    assert streamed.exceptAll(split).count() == 0 and split.exceptAll(streamed).count() == 0


def test_log_stream_matches_batch_parse(spark, sf001):
    from tessera.jobs import files, streams

    streamed = streams.stream_parse_log_lines(spark, sf001)
    batch = files.parse_log_lines(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
