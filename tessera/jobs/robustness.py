"""How well a mark survives: copies without row keys, and attacks of growing strength."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.marking import READING_KEY, mark_readings
from tessera.operators.common import col_ref
from tessera.operators.detect import decode_signature, detect_votes, verify_signature, votes_under_attack
from tessera.operators.embed import embed
from tessera.operators.linking import match_columns, match_rows
from tessera.plans.plan import DEFAULT_KEY, MarkPlan

ATTACKS = ("restore", "round", "remark")


def trace_copy(leaked: DataFrame, original: DataFrame, row_key: str, plan: MarkPlan, key: str, domain: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Detect a mark whose locator is the row key in a copy that lost it.

    Leaked rows take the key of the original that equals them in every shared column
    but the carriers, which marking may have changed.  One row: leaked_rows,
    matched_rows, bits_matched, match_rate and passed.  Row order does not matter.
    """
    shared = [c for c in leaked.columns if c in original.columns and c not in plan.carriers and c != row_key]
    # Read twice: for the count and for the votes.
    matched = match_rows(leaked, original, shared, row_key).checkpoint(eager=True)
    verdict = verify_signature(decode_signature(detect_votes(matched, plan, key, domain), plan), plan.signature, threshold)
    return verdict.select(
        F.lit(leaked.count()).cast("long").alias("leaked_rows"), F.lit(matched.count()).cast("long").alias("matched_rows"),
        "bits_matched", "match_rate", "passed")


def trace_renamed_copy(leaked: DataFrame, original: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, folder: str, threshold: float = 0.9) -> DataFrame:
    """Recognise the columns of a leaked copy by their values, and detect the mark through them.

    Returns leaked_column, matched_column and similarity for each leaked column; see
    :func:`tessera.operators.linking.match_columns`.  The verdict of detection is written
    to ``folder`` as JSON; there is none if a column that the plan needs has no match.
    Where several leaked columns match the same one, the most similar stands for it.
    """
    matches = match_columns(leaked, original)
    source = {}
    for name, match, _ in sorted(matches, key=lambda m: (-m[2], m[0])):
        source.setdefault(match, name)
    needed = [*plan.locators, *plan.carriers]
    if all(c in source for c in needed):
        named = leaked.select(*[F.col(f"`{source[c]}`").alias(c) for c in needed])
        bits = decode_signature(detect_votes(named, plan, key, domain), plan)
        verify_signature(bits, plan.signature, threshold).write.json(os.path.join(folder, "verdict"))
    return leaked.sparkSession.createDataFrame(matches, "leaked_column string, matched_column string, similarity double")


def attacked_copies(marked: DataFrame, original: DataFrame, row_key: str, plan: MarkPlan, domain: DataFrame) -> dict[str, DataFrame]:
    """The marked table after each attack on all its rows.

    ``restore`` brings the original carrier values back, ``round`` moves them to the
    nearest multiple of ten (halves away from zero), and ``remark`` is a thief who knows
    plan and domain and marks every row again with a key and a signature of their own.
    """
    kept = marked.drop(*plan.carriers)
    flipped = plan.signature.translate(str.maketrans("01", "10"))
    return {
        "restore": kept.join(original.select(row_key, *plan.carriers), row_key).select(*marked.columns),
        "round": marked.withColumns({c: F.round(col_ref(c), -1).cast(marked.schema[c].dataType) for c in plan.carriers}),
        "remark": embed(marked, replace(plan, gamma=1, signature=flipped), "thief", domain),
    }


def attack_survival(spark: SparkSession, root: str, strengths: Sequence[int] = (10, 30, 50, 70, 90), threshold: float = 0.9) -> DataFrame:
    """Votes and matched bits of the marked readings after each attack on 10 to 90 % of the rows."""
    run = mark_readings(spark, root, 1)
    plan, level = run.plan, F.pmod(F.col(READING_KEY), F.lit(100))
    attacked = attacked_copies(run.marked, run.original, READING_KEY, plan, run.domain)
    votes = votes_under_attack(
        run.marked.withColumn("level", level), {name: t.withColumn("level", level) for name, t in attacked.items()},
        "level", strengths, plan, DEFAULT_KEY, run.domain)
    bits = decode_signature(votes, plan, ["attack", "strength"])
    found = bits.groupBy("attack", "strength").agg(
        F.sum(F.col("votes0") + F.col("votes1")).alias("votes"), F.count_if(F.col("bit") == F.col("expected")).alias("bits"))
    cases = spark.createDataFrame([(a, s) for a in ATTACKS for s in strengths], "attack string, strength int")
    matched = F.coalesce("bits", F.lit(0)).cast("int")
    rate = matched / F.lit(plan.n_bits)
    return cases.join(found, ["attack", "strength"], "left").select(
        "attack", "strength", F.coalesce("votes", F.lit(0)).alias("votes"), matched.alias("bits_matched"), rate.alias("match_rate"), (rate >= threshold).alias("passed"))
