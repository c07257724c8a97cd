"""Tracing copies without keys, attacks of growing strength and growing domains, on small made-up tables."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.jobs.robustness import attacked_copies, trace_copy
from tessera.operators import domains as dom
from tessera.operators.detect import decode_signature, detect_votes, verify_signature, votes_under_attack
from tessera.operators.embed import embed
from tessera.operators.linking import match_rows
from tessera.plans.plan import MarkPlan

PLAN = MarkPlan(locators=("rid", "station"), carriers=("flow", "temp"), gamma=2, signature="1011001110001011", delta=0.01)


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, i % 40, None if i % 97 == 0 else 1000 + (i * 37) % 400, float("nan") if i % 89 == 0 else ((i * 13) % 300) / 10, f"n{i % 1900}") for i in range(2000)]
    return spark.createDataFrame(rows, "rid long, station long, flow long, temp double, note string")


@pytest.fixture(scope="module")
def domain(spark, table, tmp_path_factory):
    return dom.save_domain(dom.build_domain(table, PLAN.carriers, PLAN.delta), str(tmp_path_factory.mktemp("domain") / "d"))


def test_rows_match_only_their_single_equal(spark):
    draw = random.Random(7)
    values = [None, float("nan"), 0.0, -0.0, 1.5]

    def rows(n):
        return [(i, draw.choice(values), draw.choice([None, "a", "b", ""]), draw.randint(1, 3)) for i in range(n)]

    def canonical(r):
        return ("nan" if r[1] != r[1] else None if r[1] is None else r[1] + 0.0, r[2], r[3])

    for _ in range(4):
        copy, original = rows(25), rows(25)
        left, right = defaultdict(list), defaultdict(list)
        for side, table in ((left, copy), (right, original)):
            for r in table:
                side[canonical(r)].append(r[0])
        want = {(own[0], right[k][0]) for k, own in left.items() if len(own) == 1 and len(right[k]) == 1}
        draw.shuffle(copy)
        got = match_rows(
            spark.createDataFrame(copy, "mine int, x double, y string, z int"), spark.createDataFrame(original, "rid int, x double, y string, z int"), ["x", "y", "z"], "rid")
        assert got.columns == ["rid", "mine", "x", "y", "z"]
        assert {(r.mine, r.rid) for r in got.collect()} == want


def test_mark_is_found_in_a_copy_without_keys(table, domain):
    marked = embed(table, PLAN, "secret", domain)
    row = trace_copy(marked.drop("rid").orderBy("note"), table, "rid", PLAN, "secret", domain).first()
    # Station and note tell all rows apart but those 1,900 apart that share a station.
    assert row.leaked_rows == 2000 and 1700 <= row.matched_rows <= 2000 and row.passed
    assert not trace_copy(marked.drop("rid"), table, "rid", PLAN, "wrong", domain).first().passed
    assert trace_copy(marked.drop("rid").limit(0), table, "rid", PLAN, "secret", domain).first().matched_rows == 0


def test_votes_of_all_strengths_equal_separate_detections(table, domain):
    marked = embed(table, PLAN, "secret", domain).withColumn("level", F.pmod("rid", F.lit(100)))
    attacked = {k: t.withColumn("level", F.pmod("rid", F.lit(100))) for k, t in attacked_copies(marked.drop("level"), table, "rid", PLAN, domain).items()}
    got = {(r.attack, r.strength, r.bit_pos): (r.votes0, r.votes1) for r in votes_under_attack(marked, attacked, "level", [20, 60], PLAN, "secret", domain).collect()}
    for name, changed in attacked.items():
        for strength in (20, 60):
            mixed = marked.filter(F.col("level") >= strength).unionByName(changed.filter(F.col("level") < strength))
            for r in detect_votes(mixed, PLAN, "secret", domain).collect():
                assert got.get((name, strength, r.bit_pos), (0, 0)) == (r.votes0, r.votes1)


def test_growing_a_domain_keeps_old_marks_readable(spark, table, tmp_path):
    path = str(tmp_path / "growing")
    early = table.filter("rid < 900 and rid % 3 > 0")
    saved = dom.start_domain(dom.build_domain(early, PLAN.carriers, PLAN.delta), path)
    before = {(r.column_name, r.value): (r.members, r.slot) for r in saved.collect()}
    marked = embed(early, PLAN, "secret", saved)
    values = dom.carrier_values(table, PLAN.carriers)
    grown = dom.extend_domain(spark, path, values, PLAN.delta)
    after = {(r.column_name, r.value): (r.members, r.slot) for r in grown.collect()}
    assert before.items() <= after.items() and set(after) == {tuple(r) for r in values.collect()} and len(after) > len(before)
    assert all(members[slot] == value for (_, value), (members, slot) in after.items())
    new = {k: v for k, v in after.items() if k not in before}
    assert not {(c, m) for (c, _), (members, _) in new.items() for m in members} & set(before)
    again = dom.extend_domain(spark, path, values.repartition(3), PLAN.delta)
    assert again.agg(F.max("version")).first()[0] == 1 and again.count() == len(after)
    assert verify_signature(decode_signature(detect_votes(marked, PLAN, "secret", again), PLAN), PLAN.signature).first().passed
