from pyspark.sql import functions as F

from tessera.operators import domains as dom
from tessera.operators.detect import decode_signature, detect_votes, verify_signature
from tessera.operators.embed import embed
from tessera.plans.plan import MarkPlan


def _table(spark, n=3000):
    # Made-up readings: a unique id, a low-cardinality station, two numeric carriers
    # with nulls and NaN, and repeated values.
    rows = []
    for i in range(n):
        flow = None if i % 97 == 0 else 1000 + (i * 37) % 400
        temp = float("nan") if i % 89 == 0 else round(((i * 13) % 300) / 10.0 - 5.0, 1)
        rows.append((i, i % 7, flow, temp))
    return spark.createDataFrame(rows, "rid long, station long, flow long, temp double")


PLAN = MarkPlan(locators=("rid", "station"), carriers=("flow", "temp"), gamma=3, signature="1011001110001011", delta=0.01)


def _domain(df):
    return dom.build_domain(df, PLAN.carriers, PLAN.delta).cache()


def test_domain_law_every_value_in_one_group(spark):
    df = _table(spark)
    d = _domain(df)
    assert d.groupBy("column_name", "value").count().filter("count > 1").count() == 0
    assert d.filter(~F.array_contains("members", F.col("value"))).count() == 0
    assert d.filter(F.element_at("members", F.col("slot") + 1) != F.col("value")).count() == 0
    values = dom.carrier_values(df, PLAN.carriers)
    assert values.count() == d.count()


def test_embed_properties(spark):
    df = _table(spark)
    d = _domain(df)
    marked = embed(df, PLAN, "secret", d).cache()
    assert marked.count() == df.count()
    assert marked.schema == df.schema
    joined = df.alias("o").join(marked.alias("m"), "rid")
    # Nulls, NaN and non-carrier columns never change.
    assert joined.filter(F.col("o.flow").isNull() != F.col("m.flow").isNull()).count() == 0
    assert joined.filter(F.isnan("o.temp") != F.isnan("m.temp")).count() == 0
    assert joined.filter(F.col("o.station") != F.col("m.station")).count() == 0
    # A changed value stays inside the original value's group.
    groups = d.filter("column_name = 'flow'").select(F.col("value").alias("ov"), "members")
    moved = joined.filter(F.col("o.flow") != F.col("m.flow")).join(groups, F.col("o.flow").cast("double") == F.col("ov"))
    assert moved.count() > 0
    assert moved.filter(~F.array_contains("members", F.col("m.flow").cast("double"))).count() == 0
    # Marking again with the same plan and domain changes nothing further.
    again = embed(marked, PLAN, "secret", d)
    assert again.exceptAll(marked).count() == 0


def test_embed_without_broadcast_matches(spark):
    df = _table(spark, 1500)
    d = _domain(df)
    a = embed(df, PLAN, "secret", d)
    b = embed(df, PLAN, "secret", d, broadcast_bytes=0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_detection_and_negative_controls(spark):
    df = _table(spark)
    d = _domain(df)
    marked = embed(df, PLAN, "secret", d).cache()
    ok = verify_signature(decode_signature(detect_votes(marked, PLAN, "secret", d), PLAN), PLAN.signature).first()
    assert ok.passed and ok.bits_matched >= 15
    wrong = verify_signature(decode_signature(detect_votes(marked, PLAN, "other", d), PLAN), PLAN.signature).first()
    assert not wrong.passed
    plain = verify_signature(decode_signature(detect_votes(df, PLAN, "secret", d), PLAN), PLAN.signature).first()
    assert not plain.passed


def test_detection_ignores_order_and_partitioning(spark):
    df = _table(spark)
    d = _domain(df)
    marked = embed(df, PLAN, "secret", d).cache()
    a = detect_votes(marked, PLAN, "secret", d).collect()
    b = detect_votes(marked.repartition(5).orderBy(F.rand(3)), PLAN, "secret", d).collect()
    assert a == b


def test_verify_signature_threshold(spark):
    sig = "100011100101100011100101"
    bits = [int(c) for c in sig]

    def decoded(n_wrong):
        rows = [(i, (1 - b) if i < n_wrong else b) for i, b in enumerate(bits)]
        return spark.createDataFrame(rows, "bit_pos int, bit int")

    assert verify_signature(decoded(2), sig, 0.9).first().passed
    assert not verify_signature(decoded(3), sig, 0.9).first().passed
    assert verify_signature(decoded(3), sig, 0.9).first().first_mismatches == [0, 1, 2]
