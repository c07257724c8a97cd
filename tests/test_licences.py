"""The source of a leak, against separate detections."""

from dataclasses import replace

from pyspark.sql import functions as F

from tessera.jobs import marking
from tessera.operators.detect import decode_signature, detect_votes, try_owners, verify_signature


def test_one_scan_equals_separate_detections(spark, sf001):
    run = marking.mark_readings(spark, sf001, 2)
    other = marking.reading_plan(spark, sf001, 1)
    plans = [(run.plan, run.domain), (other, marking.readings_domain(spark, sf001, other))]
    suspects = {"marked": run.marked, "part": run.marked.filter("reading_id % 3 = 0"), "clean": run.original, "none": run.marked.limit(0)}
    rows = try_owners(suspects, plans, ["example", "wrong"]).collect()
    assert len(rows) == 16
    for r in rows:
        plan, domain = plans[r.plan]
        bits = decode_signature(detect_votes(suspects[r.suspect], plan, r.key, domain), plan)
        want = verify_signature(bits, plan.signature).first()
        assert (r.bits_matched, r.match_rate, r.passed) == (want.bits_matched, want.match_rate, want.passed)
        assert r.votes == bits.agg(F.sum(F.col("votes0") + F.col("votes1"))).first()[0]
