"""Streaming jobs over delivered readings, profiles and log lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.files import log_rows
from tessera.jobs.marking import READING_KEY, reading_plan, readings_domain
from tessera.jobs.marking import change_log as cell_changes
from tessera.operators import rules as V
from tessera.operators.embed import embed
from tessera.plans.plan import DEFAULT_KEY
from tessera.session import new_output_dir
from tessera.streaming.stateful import KeyedTable, run_batches, stream_table, upsert_stream, write_batch


def _path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def upsert_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Delivered readings merged into a current table: one row per reading_id, latest ingested_at."""
    folder = new_output_dir(spark, "readings-current")
    return upsert_stream(spark, _path(root, "sensor_readings"), folder, READING_KEY, "ingested_at")


def stream_mark_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings marked on arrival with plan 1 and a domain fixed before the stream starts."""
    plan = reading_plan(spark, root, 1)
    folder = new_output_dir(spark, "readings-marked-stream")
    domain = readings_domain(spark, root, plan, os.path.join(folder, "domain"))

    def mark(latest: DataFrame) -> DataFrame:
        return embed(latest, plan, DEFAULT_KEY, domain)

    def log_changes(original: DataFrame, marked: DataFrame, batch_id: int) -> None:
        changes = cell_changes(original, marked, plan.carriers, READING_KEY)
        write_batch(changes, os.path.join(folder, "change_log"), batch_id, fmt="json")

    return upsert_stream(
        spark, _path(root, "sensor_readings"), folder, READING_KEY, "ingested_at", transform=mark, on_batch=log_changes
    )


def stream_quarantine_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Arriving profiles validated once each: valid rows to a clean table, the rest to quarantine."""
    rules = V.load_rules(spark.read.parquet(_path(root, "field_rules")), "user_profile")
    folder = new_output_dir(spark, "profiles-stream")
    clean = KeyedTable(os.path.join(folder, "clean"), "id", "signup_at")
    quarantine = KeyedTable(os.path.join(folder, "quarantine"), "id", "signup_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = V.with_violations(batch, rules, "violations")
        errors = F.array_sort(F.array_distinct(F.transform("violations", lambda e: e["field"])))
        out = checked.select("*", (F.size("violations") == 0).alias("valid"), errors.alias("error_fields"))
        out = out.drop("violations").persist()
        clean.merge(out.filter("valid"), batch_id)
        quarantine.merge(out.filter(~F.col("valid")), batch_id)
        out.unpersist()

    run_batches(stream_table(spark, _path(root, "user_profiles")), handle, os.path.join(folder, "checkpoint"))
    result = spark.createDataFrame([], "id bigint, valid boolean, error_fields array<string>")
    for table in (clean, quarantine):
        if (rows := table.current(spark)) is not None:
            result = result.unionByName(rows.select(*result.columns))
    return result


def stream_parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines parsed as they arrive, one row per file line despite re-deliveries.

    Lines that do not parse are also kept apart, in a table of their own.
    """
    folder = new_output_dir(spark, "log-stream")
    files = spark.read.parquet(_path(root, "dataset_files")).filter(F.lower("ext") == "log").select("file_id")
    lines = spark.read.parquet(_path(root, "raw_records"))
    rows = KeyedTable(os.path.join(folder, "rows"), ["file_id", "line_no"], "line_no")
    rejects = KeyedTable(os.path.join(folder, "rejects"), ["file_id", "line_no"], "line_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = log_rows(batch.join(files, "file_id", "left_semi")).persist()
        rows.merge(parsed, batch_id)
        rejects.merge(parsed.filter(~F.col("parsed")), batch_id)
        parsed.unpersist()

    run_batches(stream_table(spark, _path(root, "raw_records")), handle, os.path.join(folder, "checkpoint"))
    result = rows.current(spark)
    return log_rows(lines.limit(0)) if result is None else result
