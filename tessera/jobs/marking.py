"""Marking and detection jobs over the hosted tables.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame; jobs that must leave files behind write them below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.density import gamma_column
from tessera.functions.hashing import keyed_hash
from tessera.operators import domains as dom
from tessera.operators.common import col_ref, latest_by
from tessera.operators.detect import decode_signature, detect_votes, detection_accuracy, try_owners, verify_signature
from tessera.operators.embed import cell_changes, embed, select_cells
from tessera.operators.embed import embed_statistics as embed_stats
from tessera.operators.tamper import perturb_cells, sample_rows
from tessera.plans.plan import DEFAULT_KEY, MarkPlan, load_plan, save_plan
from tessera.session import new_output_dir
from tessera.sources.tables import read_table

READINGS = "sensor_readings"
READING_KEY = "reading_id"
CHANGE_LOG_SCHEMA = "reading_id bigint, column_name string, old_value double, new_value double"


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading: the version with the latest ``ingested_at``."""
    return latest_by(read_table(spark, root, READINGS), READING_KEY, "ingested_at")


def reading_plan(spark: SparkSession, root: str, plan_id: int = 1) -> MarkPlan:
    return load_plan(read_table(spark, root, "mark_plans"), plan_id)


def readings_domain(spark: SparkSession, root: str, plan: MarkPlan, path: str | None = None) -> DataFrame:
    """Domain of the plan's carriers over all readings, saved and read back."""
    domain = dom.build_domain(read_table(spark, root, READINGS), plan.carriers, plan.delta)
    path = path or os.path.join(new_output_dir(spark, "domain"), "domain")
    return dom.save_domain(domain, path)


# ---------------------------------------------------------------- hashing and draws


def keyed_hash_readings(spark: SparkSession, root: str) -> DataFrame:
    """H(key 'example', reading_id, '0') for every distinct reading id."""
    ids = read_table(spark, root, READINGS).select(READING_KEY).distinct()
    return ids.select(READING_KEY, keyed_hash(DEFAULT_KEY, F.col(READING_KEY).cast("string"), "0").alias("h"))


def adaptive_density(spark: SparkSession, root: str) -> DataFrame:
    """Gamma for one to five locators over each candidate table's row count."""
    tables = ["sensor_readings", "census_people", "user_profiles", "payments", "verify_runs"]
    counts = None
    for t in tables:
        c = read_table(spark, root, t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    per_m = counts.select("table_name", "rows", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("m"))
    return per_m.select("table_name", "m", "rows", gamma_column(F.col("rows"), F.col("m")).alias("gamma"))


def select_cells_readings(spark: SparkSession, root: str) -> DataFrame:
    """Hits of plan 1 on the current readings: (reading_id, locator_position, carrier, bit_pos)."""
    plan = reading_plan(spark, root, 1)
    return select_cells(current_readings(spark, root), plan, DEFAULT_KEY, [READING_KEY]).select(
        READING_KEY,
        F.col("locator_position").cast("int"),
        "carrier",
        F.col("bit_pos").cast("int"),
    )


# ---------------------------------------------------------------- domains


def domain_small_range(spark: SparkSession, root: str) -> DataFrame:
    """The single sorted group of every numeric reading column with few, close values."""
    df = read_table(spark, root, READINGS)
    return dom.small_range_groups(dom.carrier_values(df, dom.numeric_columns(df)))


def domain_relative_bands(spark: SparkSession, root: str) -> DataFrame:
    """Logarithmic band of every distinct carrier value of plan 1."""
    plan = reading_plan(spark, root, 1)
    values = dom.carrier_values(read_table(spark, root, READINGS), plan.carriers)
    return dom.relative_bands(values, plan.delta)


def domain_min_spread(spark: SparkSession, root: str) -> DataFrame:
    """Every band of plan 1's carriers cut into least-spread runs of two or three."""
    plan = reading_plan(spark, root, 1)
    values = dom.carrier_values(read_table(spark, root, READINGS), plan.carriers)
    return dom.min_spread_groups(dom.relative_bands(values, plan.delta))


def build_domain(spark: SparkSession, root: str) -> DataFrame:
    """Saved domain of plan 1's carriers, read back from Parquet."""
    plan = reading_plan(spark, root, 1)
    return readings_domain(spark, root, plan)


SYNONYM_COLUMNS = {
    "sensor_readings": ["weather_conditions", "day_of_week", "event"],
    "census_people": ["income", "work.workclass"],
    "payments": ["status"],
}


def category_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the category columns of readings, people and payments."""
    values = None
    for table, cols in SYNONYM_COLUMNS.items():
        df = read_table(spark, root, table)
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).alias("value")) for c in cols]))
        ).select("col.*")
        values = cells if values is None else values.unionByName(cells)
    return values.filter(F.col("value").isNotNull()).distinct()


def domain_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Synonym groups of the category columns of readings, people and payments."""
    return dom.synonym_domain(category_values(spark, root), read_table(spark, root, "value_synonyms"))


def closed_synonym_groups(spark: SparkSession, root: str) -> DataFrame:
    """Synonym groups without overlap; people are marked with them, and the verdict of detection is saved beside them."""
    folder = new_output_dir(spark, "closed-synonyms")
    domain = dom.save_domain(
        dom.closed_synonym_groups(category_values(spark, root), read_table(spark, root, "value_synonyms")), os.path.join(folder, "domain"))
    plan = reading_plan(spark, root, 5)
    embed(read_table(spark, root, "census_people"), plan, DEFAULT_KEY, domain).write.parquet(os.path.join(folder, "marked"))
    votes = detect_votes(spark.read.parquet(os.path.join(folder, "marked")), plan, DEFAULT_KEY, domain)
    verify_signature(decode_signature(votes, plan), plan.signature, 0.9).write.json(os.path.join(folder, "verdict"))
    return domain


def lookup_group(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's traffic_flow with the members of the group holding exactly that value."""
    plan = reading_plan(spark, root, 1)
    domain = readings_domain(spark, root, plan)
    cells = read_table(spark, root, READINGS).select(
        READING_KEY, "ingested_at", F.col("traffic_flow").cast("double").alias("value")
    )
    return dom.lookup_group(cells, "traffic_flow", domain)


def domain_coverage(spark: SparkSession, root: str, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """How many newly arriving carrier cells a domain saved at ``cutoff`` still covers."""
    plan = reading_plan(spark, root, 1)
    readings = read_table(spark, root, READINGS)
    # An ISO text with a zone, so the cut-off does not depend on the session time zone.
    at = F.lit(cutoff).cast("timestamp")
    before = readings.filter(F.col("ingested_at") < at)
    after = readings.filter(F.col("ingested_at") >= at)
    domain = dom.save_domain(
        dom.build_domain(before, plan.carriers, plan.delta),
        os.path.join(new_output_dir(spark, "domain-cutoff"), "domain"),
    )
    cells = after.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in plan.carriers]
            )
        ).alias("cell")
    ).select("cell.*")
    cells = cells.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    joined = cells.join(
        domain.select("column_name", "value", "group_size"), ["column_name", "value"], "left"
    )
    agg = joined.groupBy("column_name").agg(
        F.count("*").alias("new_values"),
        F.count("group_size").alias("covered"),
        F.count_if(F.col("group_size") >= 2).alias("in_multi_groups"),
    )
    names = spark.createDataFrame([(c,) for c in plan.carriers], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name",
        F.coalesce("new_values", F.lit(0)).alias("new_values"),
        F.coalesce("covered", F.lit(0)).alias("covered"),
        F.coalesce("in_multi_groups", F.lit(0)).alias("in_multi_groups"),
        F.when(F.col("new_values") > 0, F.col("covered") / F.col("new_values")).alias("coverage"),
    )


def extend_saved_domain(spark: SparkSession, root: str, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """The domain of the readings that arrived before ``cutoff``, grown by the carrier values of all later ones."""
    plan = reading_plan(spark, root, 1)
    readings = read_table(spark, root, READINGS)
    at = F.lit(cutoff).cast("timestamp")
    path = os.path.join(new_output_dir(spark, "domain-growing"), "domain")
    dom.start_domain(dom.build_domain(readings.filter(F.col("ingested_at") < at), plan.carriers, plan.delta), path)
    later = dom.carrier_values(readings.filter(F.col("ingested_at") >= at), plan.carriers)
    return dom.extend_domain(spark, path, later, plan.delta).select(
        "column_name", "value", "members", "slot", "group_size", (F.col("version") > 0).alias("is_new"))


# ---------------------------------------------------------------- embedding


class MarkRun:
    """The outputs of one marking run: marked rows, saved domain, plan and folder."""

    def __init__(self, marked: DataFrame, domain: DataFrame, plan: MarkPlan, folder: str, original: DataFrame):
        self.marked = marked
        self.domain = domain
        self.plan = plan
        self.folder = folder
        self.original = original


def mark_readings(spark: SparkSession, root: str, plan_id: int = 1, key: str = DEFAULT_KEY) -> MarkRun:
    """Mark the current readings with a saved plan; write marked table, change log, domain and plan."""
    plan = reading_plan(spark, root, plan_id)
    folder = new_output_dir(spark, f"mark-plan{plan_id}")
    domain = readings_domain(spark, root, plan, os.path.join(folder, "domain"))
    # The latest version per reading is written once to the shared folder, so the
    # marked table and the change log both start from it instead of re-deduplicating.
    original = current_readings(spark, root).checkpoint(eager=True)
    marked = embed(original, plan, key, domain)
    marked.write.mode("overwrite").parquet(os.path.join(folder, "marked"))
    marked = spark.read.parquet(os.path.join(folder, "marked"))
    changes = cell_changes(embed(original, plan, key, domain, with_writes=True), plan, [READING_KEY])
    changes.write.mode("overwrite").json(os.path.join(folder, "change_log"))
    save_plan(spark, plan, os.path.join(folder, "plan"))
    return MarkRun(marked, domain, plan, folder, original)


def mark_with_saved_plan(spark: SparkSession, root: str) -> DataFrame:
    """The current readings marked with plan 1 and the owner key."""
    return mark_readings(spark, root, 1).marked


def embed_signature(spark: SparkSession, root: str) -> DataFrame:
    """The current readings marked with plan 2 (two locators, the last one wins a shared cell)."""
    plan = reading_plan(spark, root, 2)
    domain = readings_domain(spark, root, plan)
    marked = embed(current_readings(spark, root), plan, DEFAULT_KEY, domain)
    return marked.select(READING_KEY, "station_id", "ingested_at", *plan.carriers)


def change_log(original: DataFrame, marked: DataFrame, carriers, key: str) -> DataFrame:
    """One row per carrier cell whose value differs (null-safe, NaN equal to NaN)."""
    o = original.select(key, *[F.col(c).cast("double").alias(f"o_{i}") for i, c in enumerate(carriers)])
    m = marked.select(key, *[F.col(c).cast("double").alias(f"m_{i}") for i, c in enumerate(carriers)])
    joined = o.join(m, key)
    cells = joined.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"o_{i}").alias("old_value"),
                        F.col(f"m_{i}").alias("new_value"),
                    )
                    for i, c in enumerate(carriers)
                ]
            )
        ).alias("cell"),
    ).select(key, "cell.*")
    return cells.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def change_log_readings(spark: SparkSession, root: str) -> DataFrame:
    """Change log of marking the current readings with plan 1, as written next to the marked copy."""
    run = mark_readings(spark, root, 1)
    return spark.read.schema(CHANGE_LOG_SCHEMA).json(os.path.join(run.folder, "change_log"))


def embed_statistics(spark: SparkSession, root: str) -> DataFrame:
    """What embedding plan 1 into the current readings did: hits, skips by cause, writes and changes."""
    plan = reading_plan(spark, root, 1)
    domain = readings_domain(spark, root, plan)
    return embed_stats(current_readings(spark, root), plan, DEFAULT_KEY, domain, [READING_KEY])


# ---------------------------------------------------------------- detection


def detect_votes_readings(spark: SparkSession, root: str) -> DataFrame:
    """Votes per bit found in the plan-1 marked readings with the saved domain."""
    run = mark_readings(spark, root, 1)
    return detect_votes(run.marked, run.plan, DEFAULT_KEY, run.domain)


def decode_signature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Majority bit per position decoded from the plan-1 marked readings."""
    run = mark_readings(spark, root, 1)
    return decode_signature(detect_votes(run.marked, run.plan, DEFAULT_KEY, run.domain), run.plan)


def detection_accuracy_readings(spark: SparkSession, root: str) -> DataFrame:
    """Share of signature bits recovered from the plan-1 marked readings."""
    run = mark_readings(spark, root, 1)
    decoded = decode_signature(detect_votes(run.marked, run.plan, DEFAULT_KEY, run.domain), run.plan)
    return detection_accuracy(decoded, run.plan.n_bits)


def verify_signature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Signature verdict on the plan-1 marked readings at threshold 0.9."""
    run = mark_readings(spark, root, 1)
    decoded = decode_signature(detect_votes(run.marked, run.plan, DEFAULT_KEY, run.domain), run.plan)
    return verify_signature(decoded, run.plan.signature, 0.9)


def wrong_key_control(spark: SparkSession, root: str) -> DataFrame:
    """Negative controls: a wrong key on the marked copy, the right key on the unmarked original."""
    run = mark_readings(spark, root, 1)
    cases = [("wrong_key", run.marked, "wrong"), ("unmarked", run.original, DEFAULT_KEY)]
    out = None
    for name, table, key in cases:
        decoded = decode_signature(detect_votes(table, run.plan, key, run.domain), run.plan)
        v = verify_signature(decoded, run.plan.signature, 0.9).select(
            F.lit(name).alias("case"), "bits_total", "bits_matched", "match_rate", "passed"
        )
        out = v if out is None else out.unionByName(v)
    return out


def perturb_cells_readings(spark: SparkSession, root: str, percent: float = 10.0, seed: int = 42) -> DataFrame:
    """The plan-1 marked readings with a seeded tenth of rows tampered in one cell."""
    run = mark_readings(spark, root, 1)
    return perturb_cells(run.marked, percent, seed, key=[READING_KEY])


def detect_on_sample(spark: SparkSession, root: str, rows: int = 5000, seed: int = 42) -> DataFrame:
    """Detection on at most 5,000 marked rows after a tenth of them are tampered with."""
    run = mark_readings(spark, root, 1)
    sample = sample_rows(run.marked, rows, seed, key=[READING_KEY])
    sample = sample.checkpoint(eager=True)
    tampered = perturb_cells(sample, 10.0, seed, key=[READING_KEY])
    decoded = decode_signature(detect_votes(tampered, run.plan, DEFAULT_KEY, run.domain), run.plan)
    acc = detection_accuracy(decoded, run.plan.n_bits)
    return acc.select(F.lit(sample.count()).alias("rows_used"), "bits_total", "bits_matched", "accuracy")


def leak_source_identification(
    spark: SparkSession, root: str, keys: tuple[str, ...] = (DEFAULT_KEY, "wrong", "other-owner")
) -> DataFrame:
    """Which (plan, owner key) pairs of the readings table verify on a suspect copy."""
    run = mark_readings(spark, root, 1)
    plans = _plans_of(spark, root, READINGS)
    domains = [run.domain if p.plan_id == run.plan.plan_id else readings_domain(spark, root, p) for p in plans]
    ids = F.array(*[F.lit(p.plan_id).cast("long") for p in plans])
    return try_owners({"copy": run.marked}, list(zip(plans, domains)), keys).select(
        F.element_at(ids, F.col("plan") + 1).alias("plan_id"), F.col("key").alias("candidate_key"), "bits_total", "bits_matched", "passed")


def _plans_of(spark: SparkSession, root: str, table: str) -> list[MarkPlan]:
    from tessera.plans.plan import plans_from_table

    plans = plans_from_table(read_table(spark, root, "mark_plans").filter(F.col("table_name") == table))
    return sorted(plans, key=lambda p: p.plan_id)


def locator_hit_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per locator of plan 2: distinct values, values hit, rows hit, largest rows per hit value."""
    plan = reading_plan(spark, root, 2)
    readings = current_readings(spark, root)
    from tessera.operators.embed import with_locator_draws

    drawn = with_locator_draws(readings, plan, DEFAULT_KEY)
    out = None
    for p, loc in enumerate(plan.locators):
        per_value = (
            drawn.filter(F.col(f"__t{p}").isNotNull())
            .groupBy(F.col(f"__t{p}").alias("x"))
            .agg(F.count("*").alias("n"), F.max(F.col(f"__hit{p}").cast("int")).alias("hit"))
        )
        stats = per_value.agg(
            F.count("*").alias("distinct_values"),
            F.count_if(F.col("hit") == 1).alias("hit_values"),
            F.coalesce(F.sum(F.when(F.col("hit") == 1, F.col("n"))), F.lit(0)).alias("rows_hit"),
            F.coalesce(F.max(F.when(F.col("hit") == 1, F.col("n"))), F.lit(0)).alias("max_rows_per_value"),
        ).select(
            F.lit(p).cast("int").alias("locator_position"),
            F.lit(loc).alias("locator"),
            "distinct_values",
            "hit_values",
            F.col("rows_hit").cast("long"),
            F.col("max_rows_per_value").cast("long"),
        )
        out = stats if out is None else out.unionByName(stats)
    return out


# ---------------------------------------------------------------- other tables


def people_numbers(spark: SparkSession, root: str) -> tuple[DataFrame, MarkPlan, DataFrame]:
    """People, plan 3 and the saved domain of its numbers inside structs."""
    plan = reading_plan(spark, root, 3)
    people = read_table(spark, root, "census_people")
    values = _nested_values(people, plan.carriers)
    small = dom.small_range_groups(values)
    domain = _domain_from_values(values, small, plan.delta)
    return people, plan, dom.save_domain(domain, os.path.join(new_output_dir(spark, "domain-people"), "domain"))


def mark_nested_people(spark: SparkSession, root: str) -> DataFrame:
    """People marked with plan 3: carriers are fields inside structs; structure is unchanged."""
    people, plan, domain = people_numbers(spark, root)
    marked = embed(people, plan, DEFAULT_KEY, domain)
    return marked.select("person_id", "age", "work", "financial")


def _nested_values(df: DataFrame, columns) -> DataFrame:
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).cast("double").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.*")
    return cells.filter(F.col("value").isNotNull() & ~F.isnan("value")).distinct()


def _domain_from_values(values: DataFrame, small: DataFrame, delta: float) -> DataFrame:
    small_rows = (
        values.join(F.broadcast(small), "column_name")
        .withColumn("slot", (F.array_position("members", F.col("value")) - 1).cast("int"))
        .withColumn("group_size", F.size("members").cast("int"))
        .select("column_name", "value", "members", "slot", "group_size")
    )
    rest = values.join(F.broadcast(small.select("column_name")), "column_name", "left_anti")
    return small_rows.unionByName(dom.min_spread_groups(dom.relative_bands(rest, delta)))


def people_categories(spark: SparkSession, root: str) -> tuple[DataFrame, MarkPlan, DataFrame]:
    """People, plan 5 and the synonym groups of its categories."""
    plan = reading_plan(spark, root, 5)
    people = read_table(spark, root, "census_people")
    values = dom.text_values(people, plan.carriers)
    return people, plan, dom.synonym_domain(values, read_table(spark, root, "value_synonyms"))


def mark_categorical_carriers(spark: SparkSession, root: str) -> DataFrame:
    """People marked with plan 5: category values swapped for synonyms of their group."""
    people, plan, domain = people_categories(spark, root)
    marked = embed(people, plan, DEFAULT_KEY, domain)
    return marked.select("person_id", F.col("work.workclass").alias("workclass"), "income")


def payment_amounts(spark: SparkSession, root: str) -> tuple[DataFrame, MarkPlan, DataFrame]:
    """Distinct payments, plan 4 and the saved domain of their amounts."""
    plan = reading_plan(spark, root, 4)
    payments = read_table(spark, root, "payments")
    domain = dom.save_domain(
        dom.build_domain(payments, plan.carriers, plan.delta),
        os.path.join(new_output_dir(spark, "domain-payments"), "domain"),
    )
    return payments.dropDuplicates(["transaction_id"]), plan, domain


def mark_payments_text_locator(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments marked with plan 4, whose locator is the text transaction id."""
    payments, plan, domain = payment_amounts(spark, root)
    return embed(payments, plan, DEFAULT_KEY, domain).select("transaction_id", "amount")


def deviation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: changed cells and approximate quantiles of their relative deviation."""
    run = mark_readings(spark, root, 1)
    log = spark.read.schema(CHANGE_LOG_SCHEMA).json(os.path.join(run.folder, "change_log"))
    dev = F.abs(F.col("new_value") - F.col("old_value")) / (F.abs("old_value") + F.lit(1e-8))
    q = F.percentile_approx(dev, [0.5, 0.9, 0.99], 10000)
    return log.groupBy("column_name").agg(
        F.count("*").alias("changed_cells"), q.alias("q"), F.max(dev).alias("max_deviation")
    ).select(
        "column_name",
        "changed_cells",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_deviation",
    )


# DuckDB statement of the keyed hash over distinct reading ids (tables as views by name).
KEYED_HASH_SQL = """
SELECT reading_id,
       CAST(('0x' || substr(sha256('example' || CAST(reading_id AS VARCHAR) || '0'), 57, 8))::UBIGINT AS BIGINT) AS h
FROM (SELECT DISTINCT reading_id FROM sensor_readings)
"""

# DuckDB statement of plan 1's cell selection over the latest version of each reading.
SELECT_CELLS_SQL = """
WITH latest AS (
  SELECT reading_id FROM sensor_readings GROUP BY reading_id
), d AS (
  SELECT reading_id, sha256('example' || CAST(reading_id AS VARCHAR) || '0') AS dg FROM latest
)
SELECT reading_id,
       0 AS locator_position,
       (['traffic_flow', 'public_transport_usage', 'temperature'])[
         CAST(('0x' || substr(dg, 16, 15))::UBIGINT % 3 AS INTEGER) + 1] AS carrier,
       CAST(('0x' || substr(dg, 31, 15))::UBIGINT % 24 AS INTEGER) AS bit_pos
FROM d
WHERE ('0x' || substr(dg, 1, 15))::UBIGINT % 4 = 0
"""

# DuckDB statement of gamma per candidate table and locator count.
ADAPTIVE_DENSITY_SQL = """
WITH counts AS (
  SELECT 'sensor_readings' AS table_name, count(*) AS rows FROM sensor_readings
  UNION ALL SELECT 'census_people', count(*) FROM census_people
  UNION ALL SELECT 'user_profiles', count(*) FROM user_profiles
  UNION ALL SELECT 'payments', count(*) FROM payments
  UNION ALL SELECT 'verify_runs', count(*) FROM verify_runs
), ms AS (SELECT range AS m FROM range(1, 6))
SELECT table_name, CAST(m AS INTEGER) AS m, rows,
       CAST(least(5000, greatest(2, floor(1.0 / (1.0 - pow(1.0 - CASE WHEN rows < 1000 THEN 0.5 ELSE 0.08 END, 1.0 / m))))) AS BIGINT) AS gamma
FROM counts, ms
"""

# DuckDB statement of the single sorted group of each numeric reading column with few, close values.
DOMAIN_SMALL_RANGE_SQL = """
WITH cells AS (
  SELECT unnest([
    {'c': 'reading_id', 'v': reading_id::DOUBLE}, {'c': 'station_id', 'v': station_id::DOUBLE},
    {'c': 'public_transport_usage', 'v': public_transport_usage::DOUBLE}, {'c': 'traffic_flow', 'v': traffic_flow::DOUBLE},
    {'c': 'bike_sharing_usage', 'v': bike_sharing_usage::DOUBLE}, {'c': 'pedestrian_count', 'v': pedestrian_count::DOUBLE},
    {'c': 'holiday', 'v': holiday::DOUBLE}, {'c': 'temperature', 'v': temperature},
    {'c': 'humidity', 'v': humidity::DOUBLE}, {'c': 'road_incidents', 'v': road_incidents::DOUBLE},
    {'c': 'public_transport_delay', 'v': public_transport_delay}, {'c': 'bike_availability', 'v': bike_availability::DOUBLE},
    {'c': 'pedestrian_incidents', 'v': pedestrian_incidents::DOUBLE}
  ]) AS x FROM sensor_readings
), vals AS (
  SELECT DISTINCT x.c AS column_name, x.v AS value FROM cells WHERE x.v IS NOT NULL AND NOT isnan(x.v)
)
SELECT column_name, list_sort(list(value)) AS members
FROM vals GROUP BY column_name
HAVING count(*) <= 10 AND max(value) - min(value) <= 10
"""

# DuckDB statement of the logarithmic band of each distinct plan-1 carrier value (delta 0.01).
DOMAIN_RELATIVE_BANDS_SQL = """
WITH cells AS (
  SELECT unnest([
    {'c': 'traffic_flow', 'v': traffic_flow::DOUBLE},
    {'c': 'public_transport_usage', 'v': public_transport_usage::DOUBLE},
    {'c': 'temperature', 'v': temperature}
  ]) AS x FROM sensor_readings
), vals AS (
  SELECT DISTINCT x.c AS column_name, x.v AS value FROM cells WHERE x.v IS NOT NULL AND NOT isnan(x.v)
)
SELECT column_name, value, CAST(sign(value) AS INTEGER) AS sign,
       CASE WHEN value <> 0 THEN CAST(floor(ln(abs(value)) / ln(1.01)) AS BIGINT) END AS band
FROM vals
"""

# DuckDB statement of synonym groups of the category columns.
DOMAIN_SYNONYMS_SQL = """
WITH vals AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'weather_conditions' AS column_name, weather_conditions AS value FROM sensor_readings
    UNION ALL SELECT 'day_of_week', day_of_week FROM sensor_readings
    UNION ALL SELECT 'event', event FROM sensor_readings
    UNION ALL SELECT 'income', income FROM census_people
    UNION ALL SELECT 'work.workclass', work.workclass FROM census_people
    UNION ALL SELECT 'status', status FROM payments
  ) WHERE value IS NOT NULL
), syn AS (SELECT DISTINCT column_name, value, synonym FROM value_synonyms),
grouped AS (
  SELECT v.column_name, v.value,
         list_sort(list_distinct(list_concat([v.value], coalesce(list(s.synonym) FILTER (WHERE s.synonym IS NOT NULL), [])))) AS members
  FROM vals v LEFT JOIN syn s ON s.column_name = v.column_name AND s.value = v.value
  GROUP BY v.column_name, v.value
)
SELECT column_name, value, members, CAST(list_position(members, value) - 1 AS INTEGER) AS slot,
       CAST(len(members) AS INTEGER) AS group_size
FROM grouped
"""

# DuckDB statement of plan 2's per-locator hit concentration over the latest readings.
LOCATOR_HIT_SKEW_SQL = """
WITH latest AS (
  SELECT reading_id, arg_max(station_id, ingested_at) AS station_id FROM sensor_readings GROUP BY reading_id
), cells AS (
  SELECT 0 AS p, 'reading_id' AS locator, CAST(reading_id AS VARCHAR) AS x FROM latest
  UNION ALL SELECT 1, 'station_id', CAST(station_id AS VARCHAR) FROM latest WHERE station_id IS NOT NULL
), per_value AS (
  SELECT p, locator, x, count(*) AS n,
         ('0x' || substr(sha256('example' || x || CAST(p AS VARCHAR)), 1, 15))::UBIGINT % 12 = 0 AS hit
  FROM cells GROUP BY p, locator, x
)
SELECT CAST(p AS INTEGER) AS locator_position, locator, count(*) AS distinct_values,
       count(*) FILTER (WHERE hit) AS hit_values,
       CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT) AS rows_hit,
       CAST(coalesce(max(n) FILTER (WHERE hit), 0) AS BIGINT) AS max_rows_per_value
FROM per_value GROUP BY p, locator
"""
