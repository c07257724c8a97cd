"""Marking compared cell by cell with a plain-Python version of the same rules."""

import hashlib
import math
import os

import numpy as np
import pandas as pd

from tessera.jobs import marking
from tessera.operators.domains import best_runs
from tessera.operators.embed import embed_statistics


def _plan_and_groups(root, plan_id):
    readings = pd.read_parquet(os.path.join(root, "sensor_readings.parquet"))
    plans = pd.read_parquet(os.path.join(root, "mark_plans.parquet"))
    p = plans[plans.plan_id == plan_id].iloc[0]
    locs, cars, gamma, sig, delta = list(p.locators), list(p.carriers), int(p.gamma), p.signature, float(p.delta)
    latest = readings.sort_values("ingested_at").groupby("reading_id").tail(1).set_index("reading_id").sort_index()
    groups = {}
    for c in cars:
        vals = sorted({float(v) for v in readings[c].dropna() if not math.isnan(float(v))})
        if len(vals) <= 10 and vals[-1] - vals[0] <= 10:
            groups.update({(c, v): vals for v in vals})
            continue
        bands = {}
        for v in vals:
            key = (int(np.sign(v)), None if v == 0 else math.floor(math.log(abs(v)) / math.log1p(delta)))
            bands.setdefault(key, []).append(v)
        for xs in bands.values():
            i = 0
            for length in best_runs(sorted(xs)):
                members = sorted(xs)[i:i + length]
                groups.update({(c, v): members for v in members})
                i += length
    return latest, locs, cars, gamma, sig, groups


def _hits(rid, row, locs, cars, gamma, sig):
    """(locator position, carrier, locator text, bit) of every locator of the row that is hit."""
    for pos, loc in enumerate(locs):
        x = rid if loc == "reading_id" else row[loc]
        if pd.isna(x):
            continue
        x = str(int(x))
        d = hashlib.sha256(f"example{x}{pos}".encode()).hexdigest()
        if int(d[0:15], 16) % gamma:
            continue
        yield pos, cars[int(d[15:30], 16) % len(cars)], x, int(d[30:45], 16) % len(sig)


def _slot(x, sig, bit, group):
    h = int(hashlib.sha256(f"example{x}{sig[bit]}".encode()).hexdigest()[56:64], 16)
    return group[h % len(group)]


def _brute_mark(root, plan_id):
    latest, locs, cars, gamma, sig, groups = _plan_and_groups(root, plan_id)
    out = latest.copy()
    for rid, row in latest.iterrows():
        writes = {c: (x, bit) for _, c, x, bit in _hits(rid, row, locs, cars, gamma, sig)}
        for c, (x, bit) in writes.items():
            v = row[c]
            if pd.isna(v):
                continue
            g = groups.get((c, float(v)))
            if g is None or len(g) < 2:
                continue
            out.at[rid, c] = _slot(x, sig, bit, g)
    return out.reset_index()[["reading_id"] + cars]


def _brute_statistics(root, plan_id):
    latest, locs, cars, gamma, sig, groups = _plan_and_groups(root, plan_id)
    stats = dict.fromkeys(["hits", "null_skips", "no_group_skips", "singleton_skips", "writes", "cells_changed", "rows_written"], 0)
    for rid, row in latest.iterrows():
        last = {}
        wrote = False
        for _, c, x, bit in _hits(rid, row, locs, cars, gamma, sig):
            stats["hits"] += 1
            v = row[c]
            g = None if pd.isna(v) else groups.get((c, float(v)))
            if pd.isna(v):
                stats["null_skips"] += 1
            elif g is None:
                stats["no_group_skips"] += 1
            elif len(g) == 1:
                stats["singleton_skips"] += 1
            else:
                stats["writes"] += 1
                wrote = True
            last[c] = (g is not None and len(g) >= 2, None if g is None or len(g) < 2 else _slot(x, sig, bit, g), v)
        stats["cells_changed"] += sum(1 for write, new, old in last.values() if write and new != float(old))
        stats["rows_written"] += wrote
    return stats


def _compare(got, expected):
    merged = got.merge(expected, on="reading_id", suffixes=("_g", "_e"))
    assert len(merged) == len(expected) == len(got)
    for c in expected.columns[1:]:
        a, b = merged[c + "_g"].astype(float), merged[c + "_e"].astype(float)
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_plan_one_matches_plain_python(spark, sf001):
    expected = _brute_mark(sf001, 1)
    got = marking.mark_with_saved_plan(spark, sf001).select(*expected.columns).toPandas()
    _compare(got, expected)


def test_plan_two_last_locator_wins_matches_plain_python(spark, sf001):
    expected = _brute_mark(sf001, 2)
    got = marking.embed_signature(spark, sf001).select(*expected.columns).toPandas()
    _compare(got, expected)


def test_embed_statistics_with_several_locators_matches_plain_python(spark, sf001):
    plan = marking.reading_plan(spark, sf001, 2)
    assert len(plan.locators) >= 2
    domain = marking.readings_domain(spark, sf001, plan)
    got = embed_statistics(marking.current_readings(spark, sf001), plan, marking.DEFAULT_KEY, domain, ["reading_id"])
    assert got.first().asDict() == _brute_statistics(sf001, 2)
