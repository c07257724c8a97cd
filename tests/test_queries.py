"""Queries over the small test tables, compared with DuckDB statements of the same result."""

import datetime
import os

import duckdb
import pytest

from tessera.jobs import files, marking, profiling, verification

TABLES = [
    "sensor_readings",
    "census_people",
    "user_profiles",
    "payments",
    "verify_runs",
    "dataset_files",
    "raw_records",
    "value_synonyms",
]

CASES = [
    (marking.keyed_hash_readings, marking.KEYED_HASH_SQL),
    (marking.select_cells_readings, marking.SELECT_CELLS_SQL),
    (marking.adaptive_density, marking.ADAPTIVE_DENSITY_SQL),
    (verification.verification_history, verification.VERIFICATION_HISTORY_SQL),
    (profiling.detect_categories, profiling.DETECT_CATEGORIES_SQL),
    (profiling.length_features, profiling.LENGTH_FEATURES_SQL),
    (files.scan_auto_by_extension, files.SCAN_AUTO_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.eligible_columns, profiling.ELIGIBLE_COLUMNS_SQL),
    (profiling.row_index, profiling.ROW_INDEX_SQL),
    (marking.domain_small_range, marking.DOMAIN_SMALL_RANGE_SQL),
    (marking.domain_relative_bands, marking.DOMAIN_RELATIVE_BANDS_SQL),
    (marking.domain_synonyms, marking.DOMAIN_SYNONYMS_SQL),
    (marking.locator_hit_skew, marking.LOCATOR_HIT_SKEW_SQL),
    (files.catalog_datasets, files.CATALOG_DATASETS_SQL),
    (files.scan_text_lines, files.SCAN_TEXT_LINES_SQL),
    (files.parse_log_lines, files.PARSE_LOG_LINES_SQL),
    (verification.repair_custom, verification.REPAIR_CUSTOM_SQL),
    (verification.repair_types, verification.REPAIR_TYPES_SQL),
    (verification.repair_ranges, verification.REPAIR_RANGES_SQL),
    (verification.validate_rows, verification.VALIDATE_ROWS_SQL),
    (profiling.rank_by_cardinality, profiling.RANK_BY_CARDINALITY_SQL),
    (profiling.impute_mean_mode, profiling.IMPUTE_MEAN_MODE_SQL),
]


def _value(v):
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    sf001 = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, sf001).collect()]
    assert _norm(got) == _norm(expected)


def test_mark_with_saved_plan_laws(spark, sf001):
    run = marking.mark_readings(spark, sf001, 1)
    assert run.marked.count() == run.original.count()
    assert run.marked.columns == run.original.columns
    log = marking.change_log(run.original, run.marked, run.plan.carriers, "reading_id")
    assert log.filter("old_value = new_value").count() == 0
    assert log.count() > 0


def test_verify_and_controls(spark, sf001):
    rows = {r.case: r for r in marking.wrong_key_control(spark, sf001).collect()}
    assert not rows["wrong_key"].passed and not rows["unmarked"].passed


def test_written_change_log_equals_joined_difference(spark, sf001):
    written = marking.change_log_readings(spark, sf001)
    run = marking.mark_readings(spark, sf001, 1)
    joined = marking.change_log(run.original, run.marked, run.plan.carriers, "reading_id")
    assert written.exceptAll(joined).count() == 0 and joined.exceptAll(written).count() == 0
    assert written.count() > 0
