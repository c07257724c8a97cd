"""Large numbers stay exact, synonym groups do not overlap, quoted fields are patched, declared locators count."""

import random

from pyspark.sql import functions as F

from tessera.operators import domains as dom
from tessera.operators.detect import decode_signature, detect_votes, verify_signature
from tessera.operators.embed import embed
from tessera.operators.selection import choose_locators
from tessera.plans.plan import MarkPlan
from tessera.sources.sinks import patch_lines


def test_marking_writes_only_numbers_that_the_column_held(spark):
    rows = spark.range(600).selectExpr(
        "id", "case when id % 2 = 0 then 9007199254740993 + id else 5000 + id end as units",
        "cast(case when id % 3 = 0 then 12345678901.123456789012 + id else id / 4 end as decimal(38, 12)) as balance",
        "case when id % 50 = 0 then 9223372036854775807 else id end as largest")
    plan = MarkPlan(("id",), ("units", "balance", "largest"), 1, "10110", 0.01)
    domain = dom.save_domain(dom.build_domain(rows, plan.carriers, plan.delta), f"{spark.sparkContext.getCheckpointDir()}/exact")
    marked = embed(rows, plan, "secret", domain)
    changed = marked.exceptAll(rows).count()
    assert changed > 50
    for c in plan.carriers:
        assert marked.select(c).distinct().exceptAll(rows.select(c).distinct()).count() == 0
    assert verify_signature(decode_signature(detect_votes(marked, plan, "secret", domain), plan), plan.signature).first().passed


def test_synonym_groups_equal_a_plain_search(spark):
    draw = random.Random(5)
    names = [f"w{i:02}" for i in range(60)]
    pairs = [(draw.choice("ab"), draw.choice(names), draw.choice(names)) for _ in range(45)]
    pairs += [("a", f"w{i:02}", f"w{i + 1:02}") for i in range(20, 40)]  # a long chain
    values = [("a", "alone"), ("b", "w01"), ("b", "W01"), ("a", None), ("a", "alone")]
    group = {(c, v): {v} for c, *both in [*pairs, *[v for v in values if v[1]]] for v in both}
    for c, x, y in pairs * 2:
        merged = group[c, x] | group[c, y]
        for v in merged:
            group[c, v] = merged
    got = dom.closed_synonym_groups(
        spark.createDataFrame(values, "column_name string, value string"), spark.createDataFrame(pairs, "column_name string, value string, synonym string")).collect()
    assert len(got) == len(group)
    for r in got:
        assert r.members == sorted(group[r.column_name, r.value]) and r.members[r.slot] == r.value and r.group_size == len(r.members)


def test_quoted_fields_are_patched_within_their_quotes(spark):
    lines = spark.createDataFrame([(1, 1, "a,b"), (1, 2, '"12",x'), (1, 3, '12,"say ""hi"", ok"\r'), (1, 4, '"13",12')], "file_id long, line_no long, raw string")
    changes = [(1, 2, "a", "12", "14"), (1, 3, "b", 'say "hi", ok', 'say "no"'), (1, 4, "a", "12", "99")]
    got = patch_lines(lines, spark.createDataFrame(changes, "file_id long, line_no long, field string, old string, new string"), ",", quoted=True)
    assert {r.line_no: r.raw for r in got.collect()} == {1: "a,b", 2: '"14",x', 3: '12,"say ""no"""\r', 4: '"13",12'}


def test_declared_keys_leave_room_for_other_locators(spark):
    rows = spark.range(500).selectExpr("id as key", "id * 7 as other", "id % 3 as few", "concat('t', id) as name", "id / 3 as carrier")
    chosen = [r.column_name for r in choose_locators(rows, carriers=["carrier"], declared=["key"], count=3).orderBy("position").collect()]
    assert chosen[0] == "key" and set(chosen[1:]) == {"other", "name"}
