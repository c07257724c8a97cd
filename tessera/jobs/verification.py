"""Verification jobs: distortion checks, rule validation, repair and verdicts."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.marking import READING_KEY, mark_readings
from tessera.operators import constraints as K
from tessera.operators import repair as R
from tessera.operators import rules as V
from tessera.operators.verify import enforce_constraints as enforce
from tessera.operators.verify import verify_dataset
from tessera.plans.plan import DEFAULT_KEY
from tessera.session import list_names, new_output_dir
from tessera.sources.tables import read_table

PLAN_CARRIERS = ["public_transport_usage", "traffic_flow", "temperature"]
PROFILE_COLUMNS = ["id", "name", "email", "age", "active", "phone", "score_pct", "signup_at"]


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user profiles (rows equal in id are equal copies)."""
    return read_table(spark, root, "user_profiles").dropDuplicates(["id"])


def _rules(spark: SparkSession, root: str, rule_set: str) -> list[V.FieldRule]:
    return V.load_rules(read_table(spark, root, "field_rules"), rule_set)


# ---------------------------------------------------------------- distortion


def local_constraints(spark: SparkSession, root: str, tolerance: float = 0.1) -> DataFrame:
    """Relative deviation of marked from original readings, per numeric column."""
    run = mark_readings(spark, root, 1)
    return K.local_constraints(run.original, run.marked, [READING_KEY], tolerance)


def global_constraints(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Share of readings changed by marking, against a fixed tolerance."""
    run = mark_readings(spark, root, 1)
    return K.global_constraints(run.original, run.marked, [READING_KEY], tolerance)


def adaptive_global_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings changed, against the tolerance derived from plan 1."""
    run = mark_readings(spark, root, 1)
    return K.adaptive_global_constraints(
        run.original, run.marked, [READING_KEY], run.plan.gamma, len(run.plan.locators)
    )


def revert_local_violations(spark: SparkSession, root: str, tolerance: float = 0.001) -> DataFrame:
    """Marked readings with cells deviating beyond the tolerance restored."""
    run = mark_readings(spark, root, 1)
    fixed = K.revert_local_violations(run.original, run.marked, [READING_KEY], tolerance)
    return fixed.select(READING_KEY, *PLAN_CARRIERS)


def revert_excess_changes(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Marked readings keeping only the first allowed changed rows by reading_id."""
    run = mark_readings(spark, root, 1)
    fixed = K.revert_excess_changes(run.original, run.marked, READING_KEY, tolerance)
    return fixed.select(READING_KEY, *PLAN_CARRIERS)


def verify_readings(spark: SparkSession, root: str, key: str = DEFAULT_KEY) -> tuple[dict, str]:
    """Verify the plan-1 marked readings against the originals; return the report and its folder.

    The report is written as JSON, and the repaired table as Parquet when a
    repair happened.
    """
    run = mark_readings(spark, root, 1)
    rules = _rules(spark, root, "reading")
    folder = new_output_dir(spark, "verify")
    verdict, _ = verify_dataset(
        run.original, run.marked, READING_KEY, rules, run.plan, run.domain, key,
        repaired_path=os.path.join(folder, "repaired"),
    )
    report = verdict.as_row()
    _write_report(spark, {**report, **verdict.details}, folder)
    return report, folder


def _write_report(spark: SparkSession, report: dict, folder: str) -> None:
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(folder, "report")
    )


def verify_dataset_status(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of verifying the marked readings with each stage's pass flag."""
    report, _ = verify_readings(spark, root)
    return spark.createDataFrame(
        [tuple(report[k] for k in ("structure_passed", "repaired", "local_passed", "global_passed", "signature_passed", "status"))],
        "structure_passed boolean, repaired boolean, local_passed boolean, global_passed boolean, "
        "signature_passed boolean, status string",
    )


def verify_marked_copy(spark: SparkSession, root: str) -> DataFrame:
    """Full verification report of the marked readings, read back from the written JSON."""
    _, folder = verify_readings(spark, root)
    return spark.read.json(os.path.join(folder, "report"))


def enforce_constraints(spark: SparkSession, root: str, retries: int = 2) -> DataFrame:
    """Bring the plan-1 marked readings within limits; one row per step taken."""
    run = mark_readings(spark, root, 1)
    rules = _rules(spark, root, "reading")
    steps, final = enforce(run.original, run.marked, READING_KEY, rules, run.plan, run.domain, DEFAULT_KEY, retries)
    final.write.mode("overwrite").parquet(os.path.join(new_output_dir(spark, "enforce"), "enforced"))
    return spark.createDataFrame(steps, "attempt int, action string, signature_passed boolean")


# ---------------------------------------------------------------- rules


def infer_rules(spark: SparkSession, root: str) -> DataFrame:
    """Field rules inferred from the verification run history (all columns but started_at)."""
    return V.infer_rules(read_table(spark, root, "verify_runs"), exclude=["started_at"])


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the user_profile rules, one row per (profile, field, code)."""
    return V.validate_rows(_profiles(spark, root), _rules(spark, root, "user_profile"), ["id"])


def split_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct profiles with valid flag and errors; clean and quarantine tables are written."""
    split = V.split_valid_rows(_profiles(spark, root), _rules(spark, root, "user_profile"))
    folder = new_output_dir(spark, "profiles-split")
    split.write.mode("overwrite").parquet(os.path.join(folder, "all"))
    written = spark.read.parquet(os.path.join(folder, "all"))
    written.filter("valid").drop("errors").write.mode("overwrite").parquet(os.path.join(folder, "clean"))
    written.filter(~F.col("valid")).write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    return written


def validate_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Required, pattern and allowed-value violations of distinct payments."""
    payments = read_table(spark, root, "payments").dropDuplicates(["transaction_id"])
    return V.validate_rows(payments, _rules(spark, root, "transaction"), ["transaction_id"], patterns=True)


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Profile violations counted overall and by code, severity and field."""
    return V.violation_summary(validate_rows(spark, root), "id")


def repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Advice per field and error class for the profile violations."""
    return V.repair_suggestions(validate_rows(spark, root))


def repair_custom(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with e-mail, phone and percentage repaired."""
    return R.repair_custom(_profiles(spark, root).select("id", "email", "phone", "score_pct"))


def repair_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with nulls filled from rule defaults and the fields that could not be filled."""
    fixed = R.repair_defaults(_profiles(spark, root).select("id", "name", "email", "age", "active"), _rules(spark, root, "user_profile"))
    return fixed.select("id", "name", "email", "age", "active", "repair_failed", "failed_fields")


def repair_types(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with age, active and score_pct converted to their rule types."""
    rules = _rules(spark, root, "user_profile")
    return R.repair_types(_profiles(spark, root).select("id", "age", "active", "score_pct"), rules, ["age", "active", "score_pct"])


def repair_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Converted profile values clipped to rule bounds where both bounds exist."""
    rules = _rules(spark, root, "user_profile")
    typed = R.repair_types(_profiles(spark, root).select("id", "age", "active", "score_pct"), rules, ["age", "active", "score_pct"])
    return R.repair_ranges(typed.select("id", "age", "score_pct"), rules)


def repair_table(spark: SparkSession, root: str) -> DataFrame:
    """Profiles repaired in up to two rounds; the repaired table and a report are written."""
    rules = _rules(spark, root, "user_profile")
    profiles = _profiles(spark, root).select("id", "name", "email", "age", "active", "phone", "score_pct")
    fixed = R.repair_table(profiles, rules, "id")
    folder = new_output_dir(spark, "repair")
    fixed.write.mode("overwrite").parquet(os.path.join(folder, "repaired"))
    written = spark.read.parquet(os.path.join(folder, "repaired"))
    R.repair_report(written).coalesce(1).write.mode("overwrite").json(os.path.join(folder, "report"))
    return written


# ---------------------------------------------------------------- history and reports


def verification_history(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: runs, successes, failures, success rate, mean attempts and mean time."""
    runs = read_table(spark, root, "verify_runs")
    status = F.lower(F.trim("status"))
    agg = runs.groupBy("dataset_name").agg(
        F.count("*").alias("runs"),
        F.count_if(status.isin("success", "repaired")).alias("successes"),
        F.count_if(status == "failed").alias("failures"),
        F.avg("attempts").alias("mean_attempts"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return agg.select(
        "dataset_name",
        "runs",
        "successes",
        "failures",
        (F.col("successes") / F.col("runs")).alias("success_rate"),
        "mean_attempts",
        "mean_elapsed_ms",
    )


def run_reports(runs: DataFrame) -> DataFrame:
    """One nested report record per verification run."""
    return runs.select(
        "run_id",
        "dataset_name",
        F.lower(F.trim("status")).alias("status"),
        "started_at",
        (F.col("elapsed_ms") / F.lit(1000.0)).alias("elapsed_seconds"),
        F.struct("rows_original", "rows_marked").alias("shapes"),
        F.struct(
            "bits_matched",
            "bits_total",
            F.when(F.col("bits_total") > 0, F.col("bits_matched") / F.col("bits_total")).alias("match_rate"),
        ).alias("signature"),
    )


REPORT_SCHEMA = (
    "run_id bigint, dataset_name string, status string, started_at timestamp, elapsed_seconds double, "
    "shapes struct<rows_original:bigint,rows_marked:bigint>, "
    "signature struct<bits_matched:int,bits_total:int,match_rate:double>"
)


REPORT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def append_reports(spark: SparkSession, reports: DataFrame, folder: str) -> DataFrame:
    """Append reports whose run_id is not yet in the folder; return the folder's contents.

    The anti-join against what is already written makes a repeated append a no-op.
    """
    if any(not n.startswith(("_", ".")) for n in list_names(spark, folder)):
        done = spark.read.schema(REPORT_SCHEMA).options(**REPORT_OPTIONS).json(folder).select("run_id")
        fresh = reports.join(done, "run_id", "left_anti")
    else:
        fresh = reports
    fresh.write.mode("append").options(**REPORT_OPTIONS).json(folder)
    return spark.read.schema(REPORT_SCHEMA).options(**REPORT_OPTIONS).json(folder)


def write_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Reports of all verification runs appended (without repeats) to a report folder."""
    folder = os.path.join(new_output_dir(spark, "reports"), "runs")
    reports = run_reports(read_table(spark, root, "verify_runs"))
    append_reports(spark, reports, folder)
    return append_reports(spark, reports, folder)


# DuckDB statement of the per data set history summary.
VERIFICATION_HISTORY_SQL = """
SELECT dataset_name,
       count(*) AS runs,
       count(*) FILTER (WHERE lower(trim(status)) IN ('success', 'repaired')) AS successes,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failures,
       (count(*) FILTER (WHERE lower(trim(status)) IN ('success', 'repaired')))::DOUBLE / count(*) AS success_rate,
       avg(attempts) AS mean_attempts,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM verify_runs
GROUP BY dataset_name
"""

# DuckDB statement of the custom repairs of distinct profiles.
REPAIR_CUSTOM_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM user_profiles),
n AS (
  SELECT id, lower(trim(email)) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         CASE WHEN regexp_matches(trim(score_pct), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
              THEN CAST(trim(score_pct) AS DOUBLE) END AS s
  FROM p
)
SELECT id, email, phone, CASE WHEN s < 0 THEN 0.0 WHEN s > 100 THEN 100.0 ELSE s END AS score_pct FROM n
"""

# DuckDB statement of rule-type conversion of distinct profiles.
REPAIR_TYPES_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM user_profiles),
n AS (
  SELECT id, age, active, score_pct,
    CASE WHEN regexp_matches(trim(age), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') THEN CAST(trim(age) AS DOUBLE) END AS a,
    CASE WHEN regexp_matches(trim(score_pct), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') THEN CAST(trim(score_pct) AS DOUBLE) END AS s
  FROM p
)
SELECT id, CAST(trunc(a) AS BIGINT) AS age,
       CASE WHEN active IS NOT NULL THEN lower(trim(active)) IN ('true', '1', 'yes') END AS active,
       s AS score_pct,
       list_filter([CASE WHEN age IS NOT NULL AND a IS NULL THEN 'age' END,
                    CASE WHEN score_pct IS NOT NULL AND s IS NULL THEN 'score_pct' END], lambda x: x IS NOT NULL) AS type_failed
FROM n
"""

# DuckDB statement of converted profile values clipped to bounds given on both sides.
REPAIR_RANGES_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM user_profiles),
n AS (
  SELECT id,
    CAST(trunc(CASE WHEN regexp_matches(trim(age), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') THEN CAST(trim(age) AS DOUBLE) END) AS BIGINT) AS a,
    CASE WHEN regexp_matches(trim(score_pct), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') THEN CAST(trim(score_pct) AS DOUBLE) END AS s
  FROM p
)
SELECT id, CASE WHEN a < 0 THEN 0 WHEN a > 150 THEN 150 ELSE a END AS age,
       CASE WHEN s < 0 THEN 0.0 WHEN s > 100 THEN 100.0 ELSE s END AS score_pct
FROM n
"""

# DuckDB statement of user_profile rule violations (presence, lenient type, inclusive bounds).
VALIDATE_ROWS_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM user_profiles),
cells AS (
  SELECT id, unnest([
    {'f': 'id', 'v': CAST(id AS VARCHAR), 'req': true, 't': 'int', 'lo': 0.0, 'hi': NULL::DOUBLE},
    {'f': 'name', 'v': name, 'req': true, 't': 'str', 'lo': NULL::DOUBLE, 'hi': NULL::DOUBLE},
    {'f': 'email', 'v': email, 'req': true, 't': 'str', 'lo': NULL::DOUBLE, 'hi': NULL::DOUBLE},
    {'f': 'age', 'v': age, 'req': true, 't': 'int', 'lo': 0.0, 'hi': 150.0},
    {'f': 'active', 'v': active, 'req': true, 't': 'bool', 'lo': NULL::DOUBLE, 'hi': NULL::DOUBLE},
    {'f': 'phone', 'v': phone, 'req': false, 't': 'str', 'lo': NULL::DOUBLE, 'hi': NULL::DOUBLE},
    {'f': 'score_pct', 'v': score_pct, 'req': false, 't': 'float', 'lo': 0.0, 'hi': 100.0}
  ]) AS c FROM p
), typed AS (
  SELECT id, c.f AS field, c.v AS value, c.req, c.lo, c.hi,
    CASE c.t WHEN 'int' THEN regexp_matches(trim(c.v), '^[+-]?\\d+$')
             WHEN 'float' THEN regexp_matches(trim(c.v), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
             WHEN 'bool' THEN lower(trim(c.v)) IN ('true', 'false', '1', '0', 'yes', 'no', 'y', 'n')
             ELSE true END AS ok,
    c.t
  FROM cells
)
SELECT id, field, 'null' AS code, 'critical' AS severity, value FROM typed WHERE value IS NULL AND req
UNION ALL
SELECT id, field, 'type', 'info', value FROM typed WHERE value IS NOT NULL AND NOT ok
UNION ALL
SELECT id, field, 'range', 'warning', value FROM typed
WHERE value IS NOT NULL AND ok AND t IN ('int', 'float')
  AND ((lo IS NOT NULL AND CAST(trim(value) AS DOUBLE) < lo) OR (hi IS NOT NULL AND CAST(trim(value) AS DOUBLE) > hi))
"""
