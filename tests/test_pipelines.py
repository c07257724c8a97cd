from tessera.jobs import pipelines, profiling
from tessera.operators.selection import key_columns


def test_marked_data_set_shows_its_signature(spark, sf01):
    report = pipelines.mark_dataset_end_to_end(spark, sf01).first()
    assert report.passed and report.bits_total == 24
    assert report.carriers and not {"id", "line_no"} & set(report.carriers)


def test_rejected_data_set_is_not_marked(spark, sf001):
    # The largest listed file has 24 rows here, too few to be admitted.
    report = pipelines.mark_dataset_end_to_end(spark, sf001).first()
    assert report.verdict == "reject" and not report.carriers and not report.passed


def test_key_columns_are_serial_or_named_so(spark):
    df = spark.createDataFrame([(i + 5, i * 1000, i % 3, i / 2, i % 2) for i in range(50)], "n long, far long, few long, half double, shop_id long")
    assert key_columns(df, df.columns) == ["n", "shop_id"]


def test_locators_are_mostly_distinct(spark, sf001):
    chosen = {r.column_name for r in profiling.choose_locators(spark, sf001).collect()}
    assert "reading_id" in chosen
    assert not chosen & {"day_of_week", "weather_conditions", "holiday", "event"}
