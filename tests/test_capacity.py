from dataclasses import replace

from tessera.jobs import capacity, marking
from tessera.operators.detect import usable_hits, usable_hits_by_gamma


def test_capacity_counts_the_selected_cells(spark, sf001):
    rows = {(r.plan_id, r["mode"]): r for r in capacity.marking_capacity(spark, sf001).collect()}
    assert len(rows) == 20
    assert rows[1, "saved"].hits == marking.select_cells_readings(spark, sf001).count()
    for r in rows.values():
        assert r.hits >= r.usable_hits >= r.min_bit_hits >= 0
    assert rows[1, "target"].gamma == 1 and rows[1, "target"].hits > rows[1, "fixed"].hits


def test_one_pass_equals_a_pass_for_each_gamma(spark, sf001):
    plan = marking.reading_plan(spark, sf001, 2)
    rows, domain = marking.current_readings(spark, sf001), marking.readings_domain(spark, sf001, plan)
    got = {(r.gamma, r.bit_pos): (r.hits, r.usable) for r in usable_hits_by_gamma(rows, plan, "example", domain, [2, 3, 3, 7]).collect()}
    want = {
        (gamma, r.bit_pos): (r.hits, r.usable)
        for gamma in (2, 3, 7) for r in usable_hits(rows, replace(plan, gamma=gamma), "example", domain, by="bit_pos").collect()
    }
    assert got == want and want
