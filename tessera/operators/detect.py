"""Detecting the signature in a suspect copy by voting.

Detection repeats the cell selection of embedding on the suspect rows.  For a
hit whose value lies in a group of two or more, the slots for bit 0 and bit 1
are computed; where they differ, a value equal to one of them is a vote for
that bit.  Each distinct (locator position, locator value) votes at most once,
so a low-cardinality locator cannot outvote the rest, and it abstains when its
rows disagree.  Everything aggregates map-side first; only one row per bit
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_hash
from tessera.operators.embed import hit_cells, signature_char, with_hits
from tessera.plans.plan import MarkPlan


def _hits_with_groups(suspect: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hits whose value has a group of two or more; no other hit can vote."""
    cells = hit_cells(suspect, plan, key, keep).filter(F.col("value").isNotNull())
    groups = domain.select(
        F.col("column_name").alias("__gc"), F.col("value").alias("__gv"), "members", "group_size"
    ).filter("group_size >= 2")
    joined = cells.join(
        groups, (cells["carrier"] == groups["__gc"]) & (cells["value"] == groups["__gv"])
    ).drop("__gc", "__gv")
    size = F.col("group_size")
    h0 = keyed_hash(key, F.col("x"), "0")
    h1 = keyed_hash(key, F.col("x"), "1")
    return (
        joined.withColumn("s0", F.element_at("members", (F.pmod(h0, size) + 1).cast("int")))
        .withColumn("s1", F.element_at("members", (F.pmod(h1, size) + 1).cast("int")))
    )


def usable_hits(df: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, by: str = "carrier") -> DataFrame:
    """``(by, hits, usable)``: hits per carrier or ``bit_pos``, and those whose value has another to move to."""
    groups = domain.filter("group_size >= 2").select(F.col("column_name").alias("carrier"), "value", F.lit(True).alias("moves"))
    counts = hit_cells(df, plan, key).groupBy("carrier", "value", "bit_pos").agg(F.count("*").alias("n"))
    return (
        counts.join(groups, ["carrier", "value"], "left")
        .groupBy(by)
        .agg(F.sum("n").alias("hits"), F.coalesce(F.sum(F.when(F.col("moves"), F.col("n"))), F.lit(0)).alias("usable"))
    )


def usable_hits_by_gamma(df: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, gammas: Sequence[int]) -> DataFrame:
    """``(gamma, bit_pos, hits, usable)`` as :func:`usable_hits` counts them, for several gammas in one pass."""
    groups = domain.filter("group_size >= 2").select(F.col("column_name").alias("carrier"), "value", F.lit(True).alias("moves"))
    hits = with_hits(df, plan, key, "__hits", sorted(set(gammas))).select(F.explode("__hits").alias("h"))
    counts = hits.groupBy("h.carrier", "h.value", "h.bit_pos", "h.gammas").agg(F.count("*").alias("n"))
    return (
        counts.join(groups, ["carrier", "value"], "left").withColumn("gamma", F.explode("gammas")).groupBy("gamma", "bit_pos")
        .agg(F.sum("n").alias("hits"), F.coalesce(F.sum(F.when(F.col("moves"), F.col("n"))), F.lit(0)).alias("usable"))
    )


def detect_votes(suspect: DataFrame, plan: MarkPlan, key: str, domain: DataFrame) -> DataFrame:
    """``(bit_pos, votes0, votes1, confirmations)``, one row per bit, zeros when nothing voted."""
    hits = _hits_with_groups(suspect, plan, key, domain)
    differ = F.col("s0") != F.col("s1")
    expected_slot = F.when(signature_char(plan.signature, F.col("bit_pos")) == "1", F.col("s1")).otherwise(F.col("s0"))
    scored = hits.select(
        "locator_position",
        "x",
        "bit_pos",
        (differ & (F.col("value") == F.col("s0"))).alias("v0"),
        (differ & (F.col("value") == F.col("s1"))).alias("v1"),
        (F.col("value") == expected_slot).alias("confirm"),
    )
    per_locator = scored.groupBy("locator_position", "x", "bit_pos").agg(
        F.max(F.col("v0").cast("int")).alias("any0"),
        F.max(F.col("v1").cast("int")).alias("any1"),
        F.count_if("confirm").alias("confirmations"),
    )
    per_bit = per_locator.groupBy("bit_pos").agg(
        F.count_if((F.col("any0") == 1) & (F.col("any1") == 0)).alias("votes0"),
        F.count_if((F.col("any1") == 1) & (F.col("any0") == 0)).alias("votes1"),
        F.sum("confirmations").alias("confirmations"),
    )
    spark = suspect.sparkSession
    bits = spark.range(plan.n_bits).select(F.col("id").cast("int").alias("bit_pos"))
    return (
        bits.join(F.broadcast(per_bit), "bit_pos", "left")
        .select(
            "bit_pos",
            F.coalesce("votes0", F.lit(0)).cast("long").alias("votes0"),
            F.coalesce("votes1", F.lit(0)).cast("long").alias("votes1"),
            F.coalesce("confirmations", F.lit(0)).cast("long").alias("confirmations"),
        )
    )


def votes_under_attack(
    marked: DataFrame, attacked: Mapping[str, DataFrame], level: str, strengths: Sequence[int],
    plan: MarkPlan, key: str, domain: DataFrame,
) -> DataFrame:
    """``(attack, strength, bit_pos, votes0, votes1)`` for each attack at growing strength, from one pass.

    At strength ``s`` the rows whose ``level`` column is below ``s`` come from the
    attacked table and all others from the marked one; attacks must leave locators
    and ``level`` as they are.  Each row is voted on once as marked and once as
    attacked, and carries a bit for every strength at which it is in that state, so
    the work does not grow with the number of strengths.  The votes equal those of
    :func:`detect_votes` on each mixed table; bits without votes have no row.
    """

    def scored(table: DataFrame, inside: Sequence[Column]) -> DataFrame:
        present = reduce(lambda a, b: a.bitwiseOR(b), [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(inside)])
        hits = _hits_with_groups(table, plan, key, domain, [level]).filter("s0 <> s1 and (value = s0 or value = s1)")
        return hits.select("locator_position", "x", "bit_pos", (F.col("value") == F.col("s1")).alias("one"), present.alias("present"))

    below = [F.col(level) < s for s in strengths]
    names = F.array(*[F.lit(name) for name in attacked])
    rows = scored(marked, [~c for c in below]).withColumn("attack", F.explode(names))
    for name, table in attacked.items():
        rows = rows.unionByName(scored(table, below).withColumn("attack", F.lit(name)))
    seen = rows.groupBy("attack", "locator_position", "x", "bit_pos").agg(
        F.coalesce(F.bit_or(F.when(~F.col("one"), F.col("present"))), F.lit(0)).alias("any0"),
        F.coalesce(F.bit_or(F.when(F.col("one"), F.col("present"))), F.lit(0)).alias("any1"),
    )
    # A locator value whose rows disagree at a strength abstains there.
    only0, only1 = (F.col(a).bitwiseAND(F.bitwise_not(F.col(b))) for a, b in (("any0", "any1"), ("any1", "any0")))
    sums = seen.groupBy("attack", "bit_pos").agg(
        *[F.sum((F.shiftright(v, i).bitwiseAND(F.lit(1))).cast("long")).alias(f"v{b}_{i}") for b, v in ((0, only0), (1, only1)) for i in range(len(strengths))])
    per_strength = F.array(*[
        F.struct(F.lit(s).alias("strength"), F.col(f"v0_{i}").alias("votes0"), F.col(f"v1_{i}").alias("votes1")) for i, s in enumerate(strengths)])
    return sums.select("attack", "bit_pos", F.explode(per_strength).alias("s")).select("attack", "s.strength", "bit_pos", "s.votes0", "s.votes1")


def try_owners(
    suspects: Mapping[str, DataFrame], plans: Sequence[tuple[MarkPlan, DataFrame]], keys: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Try every plan with every owner key on every suspect copy, reading each copy once.

    ``plans`` holds plans with numeric carriers and their saved domains.  One row per case:
    suspect, plan (position in ``plans``), key, bits_total, votes, bits_matched, match_rate
    and passed.  A row is hashed for every key, but only its hits go on; votes are counted
    as in :func:`detect_votes`, apart for each case, so a result does not depend on which
    other cases are tested.
    """
    spark = next(iter(suspects.values())).sparkSession
    used = list(dict.fromkeys(c.split(".")[0] for plan, _ in plans for c in (*plan.locators, *plan.carriers)))
    tables = [table.select(F.lit(name).alias("__suspect"), *[F.col(f"`{c}`") for c in used]) for name, table in suspects.items()]
    rows = reduce(DataFrame.unionByName, tables).withColumn("__key", F.explode(F.array(*[F.lit(k) for k in keys])))
    for i, (plan, _) in enumerate(plans):
        rows = with_hits(rows, plan, F.col("__key"), f"__hits{i}").withColumn(f"__plan{i}", F.lit(i))
    tagged = [F.arrays_zip(F.array_repeat(f"__plan{i}", F.size(f"__hits{i}")).alias("plan"), F.col(f"__hits{i}").alias("h")) for i in range(len(plans))]
    hits = rows.select(F.col("__suspect").alias("suspect"), F.col("__key").alias("key"), F.explode(F.concat(*tagged)).alias("hit")).select(
        "suspect", "key", "hit.plan", "hit.h.locator_position", "hit.h.x", "hit.h.carrier", "hit.h.bit_pos", "hit.h.value")
    groups = reduce(DataFrame.unionByName, [
        domain.filter("group_size >= 2").select(F.lit(i).alias("plan"), F.col("column_name").alias("carrier"), "value", "members")
        for i, (_, domain) in enumerate(plans)])

    def slot(bit: str) -> Column:
        return F.element_at("members", (F.pmod(keyed_hash(F.col("key"), F.col("x"), bit), F.size("members")) + 1).cast("int"))

    case = ["suspect", "plan", "key"]
    scored = hits.join(groups, ["plan", "carrier", "value"]).withColumn("s0", slot("0")).withColumn("s1", slot("1"))
    voices = scored.filter("s0 <> s1 and (value = s0 or value = s1)").groupBy(*case, "locator_position", "x", "bit_pos").agg(
        F.min(F.col("value") == F.col("s1")).alias("least"), F.max(F.col("value") == F.col("s1")).alias("most"))
    # A locator value whose rows disagree abstains.
    bits = voices.filter("least = most").groupBy(*case, "bit_pos").agg(F.count("*").alias("votes"), F.count_if("most").alias("ones"))
    signatures = F.array(*[F.lit(plan.signature) for plan, _ in plans])
    wanted = F.element_at(signatures, F.col("plan") + 1).substr(F.col("bit_pos") + 1, F.lit(1))
    decided = F.when(F.col("ones") * 2 > F.col("votes"), "1").when(F.col("ones") * 2 < F.col("votes"), "0")
    found = bits.groupBy(*case).agg(F.sum("votes").alias("votes"), F.count_if(decided == wanted).alias("bits"))
    cases = spark.createDataFrame(
        [(s, i, k, plan.n_bits) for s in suspects for i, (plan, _) in enumerate(plans) for k in keys], "suspect string, plan int, key string, bits_total int")
    matched = F.coalesce("bits", F.lit(0)).cast("int")
    return cases.join(found, case, "left").select(
        *case, "bits_total", F.coalesce("votes", F.lit(0)).alias("votes"), matched.alias("bits_matched"),
        (matched / F.col("bits_total")).alias("match_rate"), (matched / F.col("bits_total") >= threshold).alias("passed"))


def decode_signature(votes: DataFrame, plan: MarkPlan, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep, bit_pos, votes0, votes1, bit, expected)``: majority per bit, ties undecided (null)."""
    bit = F.when(F.col("votes1") > F.col("votes0"), 1).when(F.col("votes0") > F.col("votes1"), 0)
    expected = signature_char(plan.signature, F.col("bit_pos")).cast("int")
    return votes.select(
        *keep, "bit_pos", "votes0", "votes1", bit.cast("int").alias("bit"), expected.alias("expected")
    )


def detection_accuracy(decoded: DataFrame, n_bits: int) -> DataFrame:
    """``(bits_total, bits_matched, accuracy)``: an undecided bit is a mismatch."""
    matched = F.count_if(F.col("bit").isNotNull() & (F.col("bit") == F.col("expected")))
    return decoded.agg(matched.cast("int").alias("bits_matched")).select(
        F.lit(n_bits).cast("int").alias("bits_total"),
        "bits_matched",
        (F.lit(100.0) * F.col("bits_matched") / F.lit(n_bits)).alias("accuracy"),
    )


def verify_signature(decoded: DataFrame, expected_signature: str, threshold: float = 0.9) -> DataFrame:
    """Compare decoded bits with a signature: match rate, pass flag, first 10 mismatches.

    ``decoded`` holds ``(bit_pos, bit)``; a length mismatch fails with 0 bits matched.
    """
    total = len(expected_signature)
    exp = signature_char(expected_signature, F.col("bit_pos")).cast("int")
    scored = decoded.select("bit_pos", (F.col("bit").isNotNull() & (F.col("bit") == exp)).alias("ok"))
    agg = scored.agg(
        F.count("*").alias("n"),
        F.count_if("ok").cast("int").alias("m"),
        F.sort_array(F.collect_list(F.when(~F.col("ok"), F.col("bit_pos").cast("int")))).alias("miss"),
    )
    same_length = F.col("n") == total
    matched = F.when(same_length, F.col("m")).otherwise(F.lit(0)).cast("int")
    rate = matched / F.lit(total) if total else F.lit(0.0)
    return agg.select(
        F.lit(total).cast("int").alias("bits_total"),
        matched.alias("bits_matched"),
        rate.cast("double").alias("match_rate"),
        (same_length & (rate >= threshold)).alias("passed"),
        F.slice(F.col("miss"), 1, 10).alias("first_mismatches"),
    )

