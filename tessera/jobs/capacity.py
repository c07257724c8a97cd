"""How much of a signature each saved plan can carry, for several choices of gamma."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.density import gamma_for, gamma_for_hits
from tessera.jobs.marking import (
    current_readings, payment_amounts, people_categories, people_numbers, reading_plan, readings_domain,
)
from tessera.operators.detect import usable_hits_by_gamma
from tessera.plans.plan import DEFAULT_KEY, MarkPlan

# Hits that the "target" mode aims at, and gamma of the "fixed" mode.
TARGET_HITS, FIXED_GAMMA = 20_000, 100


def capacity(df: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, modes: Mapping[str, int]) -> DataFrame:
    """``(mode, gamma, hits, usable_hits, min_bit_hits)`` for the gamma of each mode; a bit without a usable hit makes the last one 0."""
    least = F.when(F.count("bit_pos") == plan.n_bits, F.min("usable")).otherwise(0)
    asked = df.sparkSession.createDataFrame(list(modes.items()), "mode string, gamma long")
    return asked.join(usable_hits_by_gamma(df, plan, key, domain, list(modes.values())), "gamma", "left").groupBy("mode", "gamma").agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        F.coalesce(F.sum("usable"), F.lit(0)).alias("usable_hits"),
        least.cast("long").alias("min_bit_hits"),
    )


def marking_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Gamma and the hits it gives, per saved plan and way of choosing gamma, before anything is marked."""
    plans = [reading_plan(spark, root, i) for i in (1, 2)]
    # Counted and searched for each plan, so the latest rows are found once.
    used = sorted({c for plan in plans for c in (*plan.locators, *plan.carriers)})
    readings = current_readings(spark, root).select(*used).checkpoint(eager=True)
    marked = [(readings, plan, readings_domain(spark, root, plan)) for plan in plans]
    marked += [people_numbers(spark, root), payment_amounts(spark, root), people_categories(spark, root)]
    parts = []
    for rows, plan, domain in marked:
        n, m = rows.count(), len(plan.locators)
        modes = {
            "saved": plan.gamma, "adaptive": gamma_for(n, m), "target": gamma_for_hits(n, m, TARGET_HITS), "fixed": FIXED_GAMMA,
        }
        parts.append(capacity(rows, plan, DEFAULT_KEY, domain, modes).select(F.lit(plan.plan_id).cast("long").alias("plan_id"), "*"))
    return reduce(DataFrame.unionByName, parts)
