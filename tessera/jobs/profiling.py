"""Profiling and column-selection jobs over the hosted tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile as prof
from tessera.operators import running_profile as running
from tessera.operators import selection as sel
from tessera.operators.ordering import row_index as dense_index
from tessera.session import new_output_dir
from tessera.sources.tables import read_table

READINGS = "sensor_readings"
CANDIDATE_TABLES = ["sensor_readings", "census_people", "user_profiles", "payments", "verify_runs"]
# Numeric columns of an order line beside its order.
LINE_NUMBERS = ["l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
# Columns of the readings used for mutual information (counts, categories and measurements).
INFORMATION_COLUMNS = [
    "public_transport_usage",
    "traffic_flow",
    "bike_sharing_usage",
    "pedestrian_count",
    "weather_conditions",
    "day_of_week",
    "holiday",
    "temperature",
    "humidity",
    "road_incidents",
    "public_transport_delay",
    "bike_availability",
    "pedestrian_incidents",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null cells per reading column and overall, NaN counted as null."""
    return prof.null_profile(read_table(spark, root, READINGS))


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """All readings without the columns more than 80% null."""
    return prof.drop_sparse_columns(read_table(spark, root, READINGS), 0.8)


def admission_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accept, warn or reject verdict for each candidate table."""
    return _union([prof.admission_gate(read_table(spark, root, t), t) for t in CANDIDATE_TABLES])


def detect_categories(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of the readings that behave as categories."""
    return prof.detect_categories(read_table(spark, root, READINGS))


def profile_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A seeded profiling sample of the readings of exactly min(1000, max(10, N/1000)) rows."""
    return prof.profile_sample(read_table(spark, root, READINGS), seed)


def length_features(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with character lengths of their first three text columns."""
    return prof.length_features(read_table(spark, root, "user_profiles"))


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Every reading numbered densely from 0 by (ingested_at, reading_id)."""
    readings = read_table(spark, root, READINGS).select(
        "reading_id", "ingested_at", "station_id", "traffic_flow", "temperature"
    )
    indexed = dense_index(readings, ["ingested_at", "reading_id"], name="row_id")
    return indexed.select("row_id", "reading_id", "ingested_at", "station_id", "traffic_flow", "temperature")


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with numeric-looking text columns turned into doubles."""
    return prof.coerce_numeric(read_table(spark, root, "user_profiles"))


def stringify_nested(spark: SparkSession, root: str) -> DataFrame:
    """Person records with struct and list columns rendered as JSON text."""
    return prof.stringify_nested(read_table(spark, root, "census_people"))


def impute_mean_mode(spark: SparkSession, root: str) -> DataFrame:
    """Readings with nulls filled by column mean (numbers) or smallest mode (text)."""
    return prof.impute_mean_mode(read_table(spark, root, READINGS))


def approx_cardinality_screen(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every scalar column of readings, people and payments."""
    return _union(
        [prof.approx_cardinality(read_table(spark, root, t), t) for t in ["sensor_readings", "census_people", "payments"]]
    )


def table_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of every candidate table: type, nulls, distinct values, category flag, role."""
    return _union([prof.table_profile(read_table(spark, root, t), t) for t in CANDIDATE_TABLES])


def eligible_columns(spark: SparkSession, root: str) -> DataFrame:
    """Reading columns that may carry a mark."""
    return sel.eligible_columns(read_table(spark, root, READINGS))


def rank_by_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Top half of the well-filled reading columns by distinct count."""
    return sel.rank_by_cardinality(read_table(spark, root, READINGS), 0.5)


def mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise mutual information between the profile columns of the readings."""
    return sel.mutual_information(read_table(spark, root, READINGS), INFORMATION_COLUMNS)


def find_telltale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns of the order lines that give each other's values away, so that a mark in one could be undone."""
    return sel.telltale_columns(read_table(spark, root, "lineitem"), LINE_NUMBERS)


def running_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """The readings' column profile after each month's delivery, from one stored summary per month."""
    readings = read_table(spark, root, READINGS)
    folder = os.path.join(new_output_dir(spark, "running-profile"), "summaries")
    # Months in UTC, whatever the session's time zone.
    month = F.date_format(F.to_utc_timestamp("ingested_at", F.current_timezone()), "yyyy-MM")
    for (name,) in readings.select(month.alias("month")).distinct().orderBy("month").collect():  # one row per month
        year, number = map(int, name.split("-"))
        first, after = (F.lit(f"{y:04}-{m:02}-01T00:00:00Z").cast("timestamp") for y, m in ((year, number), (year + number // 12, number % 12 + 1)))
        running.add_delivery(readings.filter((F.col("ingested_at") >= first) & (F.col("ingested_at") < after)), folder, name)
    return running.running_profile(spark, folder).withColumnRenamed("delivery", "month")


def rank_by_information(spark: SparkSession, root: str) -> DataFrame:
    """Top half of the profile columns by summed mutual information."""
    return sel.rank_by_information(read_table(spark, root, READINGS), INFORMATION_COLUMNS, 0.5)


def choose_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Carrier columns for the readings, with reading_id reserved as locator."""
    return sel.choose_carriers(read_table(spark, root, READINGS), locators=["reading_id"])


def choose_locators(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Locator columns for the readings: the declared key plus seeded ranked picks, disjoint from carriers."""
    readings = read_table(spark, root, READINGS)
    carriers = [r.column_name for r in sel.choose_carriers(readings, locators=["reading_id"]).collect()]
    info = [c for c in INFORMATION_COLUMNS if c not in carriers]
    return sel.choose_locators(readings, carriers=carriers, declared=["reading_id"], seed=seed, info_columns=info)


# DuckDB statement of text columns behaving as categories in the readings.
DETECT_CATEGORIES_SQL = """
SELECT column_name, distinct_values, distinct_values >= 3 AND distinct_values < 50 AS is_category
FROM (
  SELECT 'weather_conditions' AS column_name, count(DISTINCT weather_conditions) AS distinct_values FROM sensor_readings
  UNION ALL SELECT 'day_of_week', count(DISTINCT day_of_week) FROM sensor_readings
  UNION ALL SELECT 'event', count(DISTINCT event) FROM sensor_readings
  UNION ALL SELECT 'note', count(DISTINCT note) FROM sensor_readings
)
"""

# DuckDB statement of text lengths added to the user profiles.
LENGTH_FEATURES_SQL = """
SELECT id, name, email, age, active, phone, score_pct, signup_at,
       CAST(coalesce(length(name), 0) AS INTEGER) AS name_len,
       CAST(coalesce(length(email), 0) AS INTEGER) AS email_len,
       CAST(coalesce(length(age), 0) AS INTEGER) AS age_len
FROM user_profiles
"""

# DuckDB statement of nulls per reading column (NaN counted) and over all cells.
NULL_PROFILE_SQL = """
WITH cells AS (
  SELECT unnest([
    {'c': 'reading_id', 'm': reading_id IS NULL},
    {'c': 'station_id', 'm': station_id IS NULL},
    {'c': 'observed_at', 'm': observed_at IS NULL},
    {'c': 'ingested_at', 'm': ingested_at IS NULL},
    {'c': 'public_transport_usage', 'm': public_transport_usage IS NULL},
    {'c': 'traffic_flow', 'm': traffic_flow IS NULL},
    {'c': 'bike_sharing_usage', 'm': bike_sharing_usage IS NULL},
    {'c': 'pedestrian_count', 'm': pedestrian_count IS NULL},
    {'c': 'weather_conditions', 'm': weather_conditions IS NULL},
    {'c': 'day_of_week', 'm': day_of_week IS NULL},
    {'c': 'holiday', 'm': holiday IS NULL},
    {'c': 'event', 'm': event IS NULL},
    {'c': 'temperature', 'm': temperature IS NULL OR isnan(temperature)},
    {'c': 'humidity', 'm': humidity IS NULL},
    {'c': 'road_incidents', 'm': road_incidents IS NULL},
    {'c': 'public_transport_delay', 'm': public_transport_delay IS NULL OR isnan(public_transport_delay)},
    {'c': 'bike_availability', 'm': bike_availability IS NULL},
    {'c': 'pedestrian_incidents', 'm': pedestrian_incidents IS NULL},
    {'c': 'note', 'm': note IS NULL}
  ]) AS x FROM sensor_readings
), per AS (
  SELECT x.c AS column_name, count(*) AS rows, count(*) FILTER (WHERE x.m) AS nulls FROM cells GROUP BY x.c
)
SELECT column_name, rows, nulls, nulls::DOUBLE / rows AS null_ratio FROM per
UNION ALL
SELECT '__all__', sum(rows)::BIGINT, sum(nulls)::BIGINT, sum(nulls)::DOUBLE / sum(rows) FROM per
"""

# DuckDB statement of the columns of the readings that may carry a mark.
ELIGIBLE_COLUMNS_SQL = """
WITH cats AS (
  SELECT * FROM (VALUES
    (8, 'weather_conditions', (SELECT count(DISTINCT weather_conditions) FROM sensor_readings)),
    (9, 'day_of_week', (SELECT count(DISTINCT day_of_week) FROM sensor_readings)),
    (11, 'event', (SELECT count(DISTINCT event) FROM sensor_readings)),
    (18, 'note', (SELECT count(DISTINCT note) FROM sensor_readings))
  ) t(ord, column_name, n) WHERE n >= 3 AND n < 50
), nums AS (
  SELECT * FROM (VALUES (0, 'reading_id'), (1, 'station_id'), (4, 'public_transport_usage'), (5, 'traffic_flow'),
    (6, 'bike_sharing_usage'), (7, 'pedestrian_count'), (10, 'holiday'), (12, 'temperature'), (13, 'humidity'),
    (14, 'road_incidents'), (15, 'public_transport_delay'), (16, 'bike_availability'), (17, 'pedestrian_incidents')) t(ord, column_name)
), both_ AS (
  SELECT 0 AS grp, ord, column_name, 'category' AS role FROM cats
  UNION ALL SELECT 1, ord, column_name, 'numeric' FROM nums
)
SELECT CAST(row_number() OVER (ORDER BY grp, ord) - 1 AS INTEGER) AS position, column_name, role FROM both_
"""

# DuckDB statement of dense row numbers of the readings by (ingested_at, reading_id).
ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at, reading_id) - 1 AS row_id,
       reading_id, ingested_at, station_id, traffic_flow, temperature
FROM sensor_readings
"""

# DuckDB statement of the well-filled reading columns ranked by distinct count, top half kept;
# doubles are compared as text so that NaN counts as one value and -0.0 stays apart from 0.0.
RANK_BY_CARDINALITY_SQL = """
WITH stats(column_name, filled, distinct_values) AS (
  SELECT 'reading_id', count(reading_id), count(DISTINCT reading_id) FROM sensor_readings
  UNION ALL SELECT 'station_id', count(station_id), count(DISTINCT station_id) FROM sensor_readings
  UNION ALL SELECT 'observed_at', count(observed_at), count(DISTINCT observed_at) FROM sensor_readings
  UNION ALL SELECT 'ingested_at', count(ingested_at), count(DISTINCT ingested_at) FROM sensor_readings
  UNION ALL SELECT 'public_transport_usage', count(public_transport_usage), count(DISTINCT public_transport_usage) FROM sensor_readings
  UNION ALL SELECT 'traffic_flow', count(traffic_flow), count(DISTINCT traffic_flow) FROM sensor_readings
  UNION ALL SELECT 'bike_sharing_usage', count(bike_sharing_usage), count(DISTINCT bike_sharing_usage) FROM sensor_readings
  UNION ALL SELECT 'pedestrian_count', count(pedestrian_count), count(DISTINCT pedestrian_count) FROM sensor_readings
  UNION ALL SELECT 'weather_conditions', count(weather_conditions), count(DISTINCT weather_conditions) FROM sensor_readings
  UNION ALL SELECT 'day_of_week', count(day_of_week), count(DISTINCT day_of_week) FROM sensor_readings
  UNION ALL SELECT 'holiday', count(holiday), count(DISTINCT holiday) FROM sensor_readings
  UNION ALL SELECT 'event', count(event), count(DISTINCT event) FROM sensor_readings
  UNION ALL SELECT 'temperature', count(temperature), count(DISTINCT temperature) FROM sensor_readings
  UNION ALL SELECT 'humidity', count(humidity), count(DISTINCT humidity) FROM sensor_readings
  UNION ALL SELECT 'road_incidents', count(road_incidents), count(DISTINCT road_incidents) FROM sensor_readings
  UNION ALL SELECT 'public_transport_delay', count(public_transport_delay), count(DISTINCT public_transport_delay) FROM sensor_readings
  UNION ALL SELECT 'bike_availability', count(bike_availability), count(DISTINCT bike_availability) FROM sensor_readings
  UNION ALL SELECT 'pedestrian_incidents', count(pedestrian_incidents), count(DISTINCT pedestrian_incidents) FROM sensor_readings
  UNION ALL SELECT 'note', count(note), count(DISTINCT note) FROM sensor_readings
), eligible AS (
  SELECT * FROM stats WHERE filled > 0.5 * (SELECT count(*) FROM sensor_readings)
), ranked AS (
  SELECT column_name, distinct_values,
         row_number() OVER (ORDER BY distinct_values DESC, column_name) AS rank
  FROM eligible
)
SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values, CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE rank <= greatest(1, floor(0.5 * (SELECT count(*) FROM eligible)))
"""

# DuckDB statement of the readings with gaps filled: numbers (NaN counted as a gap) become doubles
# filled with the column mean; text takes its most frequent value, the smallest on ties.
IMPUTE_MEAN_MODE_SQL = """
WITH counts(k, v, n) AS (
  SELECT 'weather_conditions', weather_conditions, count(*) FROM sensor_readings WHERE weather_conditions IS NOT NULL GROUP BY weather_conditions
  UNION ALL SELECT 'day_of_week', day_of_week, count(*) FROM sensor_readings WHERE day_of_week IS NOT NULL GROUP BY day_of_week
  UNION ALL SELECT 'event', event, count(*) FROM sensor_readings WHERE event IS NOT NULL GROUP BY event
  UNION ALL SELECT 'note', note, count(*) FROM sensor_readings WHERE note IS NOT NULL GROUP BY note
), modes AS (
  SELECT k, v FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY n DESC, v) AS r FROM counts) WHERE r = 1
)
SELECT
  coalesce(CAST(reading_id AS DOUBLE), (SELECT avg(CAST(reading_id AS DOUBLE)) FROM sensor_readings)) AS reading_id,
  coalesce(CAST(station_id AS DOUBLE), (SELECT avg(CAST(station_id AS DOUBLE)) FROM sensor_readings)) AS station_id,
  observed_at,
  ingested_at,
  coalesce(CAST(public_transport_usage AS DOUBLE), (SELECT avg(CAST(public_transport_usage AS DOUBLE)) FROM sensor_readings)) AS public_transport_usage,
  coalesce(CAST(traffic_flow AS DOUBLE), (SELECT avg(CAST(traffic_flow AS DOUBLE)) FROM sensor_readings)) AS traffic_flow,
  coalesce(CAST(bike_sharing_usage AS DOUBLE), (SELECT avg(CAST(bike_sharing_usage AS DOUBLE)) FROM sensor_readings)) AS bike_sharing_usage,
  coalesce(CAST(pedestrian_count AS DOUBLE), (SELECT avg(CAST(pedestrian_count AS DOUBLE)) FROM sensor_readings)) AS pedestrian_count,
  coalesce(weather_conditions, (SELECT v FROM modes WHERE k = 'weather_conditions')) AS weather_conditions,
  coalesce(day_of_week, (SELECT v FROM modes WHERE k = 'day_of_week')) AS day_of_week,
  coalesce(CAST(holiday AS DOUBLE), (SELECT avg(CAST(holiday AS DOUBLE)) FROM sensor_readings)) AS holiday,
  coalesce(event, (SELECT v FROM modes WHERE k = 'event')) AS event,
  coalesce(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END, (SELECT avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) FROM sensor_readings)) AS temperature,
  coalesce(CAST(humidity AS DOUBLE), (SELECT avg(CAST(humidity AS DOUBLE)) FROM sensor_readings)) AS humidity,
  coalesce(CAST(road_incidents AS DOUBLE), (SELECT avg(CAST(road_incidents AS DOUBLE)) FROM sensor_readings)) AS road_incidents,
  coalesce(CASE WHEN isnan(public_transport_delay) THEN NULL ELSE public_transport_delay END, (SELECT avg(CASE WHEN isnan(public_transport_delay) THEN NULL ELSE public_transport_delay END) FROM sensor_readings)) AS public_transport_delay,
  coalesce(CAST(bike_availability AS DOUBLE), (SELECT avg(CAST(bike_availability AS DOUBLE)) FROM sensor_readings)) AS bike_availability,
  coalesce(CAST(pedestrian_incidents AS DOUBLE), (SELECT avg(CAST(pedestrian_incidents AS DOUBLE)) FROM sensor_readings)) AS pedestrian_incidents,
  coalesce(note, (SELECT v FROM modes WHERE k = 'note')) AS note
FROM sensor_readings
"""
