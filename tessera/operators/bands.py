"""Cutting sorted bands into least-spread runs of two or three values, in parallel.

Within a band, values ``x_0 < x_1 < ...`` are cut into consecutive runs of two
or three minimising the summed spread.  ``cost[i]``, the least cost of
covering ``x_i, x_{i+1}, ...``, follows the backward recurrence

    cost[i] = min(g_i + cost[i+2], g_i + g_{i+1} + cost[i+3]),  g_i = x_{i+1} - x_i,

and the cut is read forward, preferring a run of two on ties.  The recurrence
is a min-plus product of 3x3 matrices, so a band cut across many partitions
is solved exactly in three passes over the range-partitioned values:

1. each partition summarises the pieces of bands touching its edges (piece
   length, a few edge values, the min-plus product of its inner steps);
2. the driver chains those summaries per band into the boundary costs each
   piece needs (at most two pieces per partition reach the driver), and
   each partition reports where a run entering its piece at offset 0, 1 or 2
   leaves it;
3. the driver chains those offsets, and every partition cuts its pieces.

Bands that fit inside one partition, nearly all of them, skip the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INF = math.inf
KEYS = ["column_name", "sign", "band"]
RUN_SCHEMA = "column_name string, value double, members array<double>, slot int, group_size int"
# Pieces up to this many values travel whole in their summary.
SMALL_PIECE = 6
END_STATE = (0.0, INF, INF)


def costs(values: Sequence[float], following: Sequence[float], after: Sequence[float]) -> tuple[list[float], list[float]]:
    """Backward costs over ``values`` given up to two following values and the costs after them."""
    m = len(values)
    ext = list(values) + list(following)
    cost = [INF] * (m + 3)
    cost[m], cost[m + 1], cost[m + 2] = after
    for i in range(m - 1, -1, -1):
        best = INF
        if i + 1 < len(ext):
            best = ext[i + 1] - ext[i] + cost[i + 2]
        if i + 2 < len(ext):
            best = min(best, ext[i + 2] - ext[i] + cost[i + 3])
        cost[i] = best
    return cost, ext


def _tie(x: float) -> float:
    """Rounding error of summed differences of values around ``x``."""
    return 256 * math.ulp(max(1.0, abs(x)))


def runs_from(cost: list[float], ext: list[float], m: int, start: int) -> tuple[list[tuple[int, int]], int]:
    """Runs ``(start, length)`` chosen forward from ``start``; also how far the last run reaches past ``m``."""
    out = []
    i = start
    while i < m:
        two = i + 1 < len(ext) and ext[i + 1] - ext[i] + cost[i + 2] <= cost[i] + _tie(ext[i])
        length = 2 if two else 3
        out.append((i, length))
        i += length
    return out, max(0, i - m)


def best_runs(xs: Sequence[float]) -> list[int]:
    """Run lengths cutting one whole band; a lone value is a run of one."""
    n = len(xs)
    if n <= 1:
        return [n] if n else []
    cost, ext = costs(list(xs), [], END_STATE)
    runs, _ = runs_from(cost, ext, n, 0)
    return [length for _, length in runs]


def _minplus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.min(a[:, :, None] + b[None, :, :], axis=1)


def _inner_product(values: np.ndarray) -> np.ndarray:
    """Min-plus product of the steps whose gaps lie inside the piece: state(0) = P * state(m-2)."""
    p = np.array([[0.0, INF, INF], [INF, 0.0, INF], [INF, INF, 0.0]])
    g = np.diff(values)
    for i in range(len(values) - 2):
        step = np.array([[INF, g[i], g[i] + g[i + 1]], [0.0, INF, INF], [INF, 0.0, INF]])
        p = _minplus(p, step)
    return p


def _start_state(piece: dict, following: list[float], after: Sequence[float]) -> tuple[float, float, float]:
    """Costs at the first three positions of a piece, from its summary and what follows it."""
    m = piece["m"]
    if m <= SMALL_PIECE:
        cost, _ = costs(piece["values"], following, after)
        return cost[0], cost[1], cost[2]
    tail = piece["last"]
    cost, _ = costs(tail, following, after)
    # cost[1], cost[2], cost[3] relative to the tail are positions m-2, m-1, m of the piece.
    state = np.array([cost[1], cost[2], cost[3]])
    s0 = np.min(np.array(piece["product"]).reshape(3, 3) + state[None, :], axis=1)
    return float(s0[0]), float(s0[1]), float(s0[2])


def _pieces(pdf: pd.DataFrame) -> list[tuple[tuple, np.ndarray]]:
    """Consecutive runs of one band key in a sorted partition, as (key, values)."""
    if pdf.empty:
        return []
    band = pdf["band"].astype("float64").fillna(np.nan).to_numpy()
    cols = pdf["column_name"].to_numpy()
    signs = pdf["sign"].to_numpy()
    values = pdf["value"].to_numpy(dtype="float64")
    change = np.ones(len(pdf), dtype=bool)
    change[1:] = (cols[1:] != cols[:-1]) | (signs[1:] != signs[:-1]) | ~(
        (band[1:] == band[:-1]) | (np.isnan(band[1:]) & np.isnan(band[:-1]))
    )
    starts = np.flatnonzero(change).tolist() + [len(pdf)]
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        key = (cols[a], int(signs[a]), None if np.isnan(band[a]) else int(band[a]))
        out.append((key, values[a:b]))
    return out


def _partition(batches: Iterator[pd.DataFrame]) -> tuple[int | None, list[tuple[tuple, np.ndarray]]]:
    frames = [b for b in batches if not b.empty]
    if not frames:
        return None, []
    pdf = pd.concat(frames, ignore_index=True)
    return int(pdf["__pid"].iloc[0]), _pieces(pdf)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pid, pieces = _partition(batches)
    if pid is None:
        return
    edge = [pieces[0]] if len(pieces) == 1 else [pieces[0], pieces[-1]]
    rows = []
    for key, vals in edge:
        m = len(vals)
        rows.append(
            {
                "column_name": key[0],
                "sign": key[1],
                "band": key[2],
                "pid": pid,
                "m": m,
                "first": vals[:3].tolist(),
                "last": vals[-3:].tolist(),
                "values": vals.tolist() if m <= SMALL_PIECE else None,
                "product": _inner_product(vals).ravel().tolist() if m > SMALL_PIECE else None,
            }
        )
    yield pd.DataFrame(rows)


SUMMARY_SCHEMA = (
    "column_name string, sign int, band bigint, pid int, m bigint, first array<double>, last array<double>, "
    "values array<double>, product array<double>"
)


def _boundaries(summaries: list) -> dict:
    """Per split band piece: costs after it and the values following it, chained backward."""
    by_band: dict = {}
    for r in summaries:
        by_band.setdefault((r.column_name, r.sign, r.band), []).append(
            {"pid": r.pid, "m": r.m, "first": list(r.first), "last": list(r.last),
             "values": None if r["values"] is None else list(r["values"]),
             "product": None if r.product is None else list(r.product)}
        )
    info = {}
    for key, pieces in by_band.items():
        if len(pieces) < 2:
            continue
        pieces.sort(key=lambda p: p["pid"])
        after = END_STATE
        following: list[float] = []
        for piece in reversed(pieces):
            info[(piece["pid"], key)] = {"after": after, "following": following[:2]}
            after = _start_state(piece, following[:2], after)
            following = (piece["values"] if piece["values"] is not None else piece["first"]) + following
            following = following[:2]
    return info


def _exits(info: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid, pieces = _partition(batches)
        rows = []
        for key, vals in pieces:
            b = info.get((pid, key))
            if b is None:
                continue
            m = len(vals)
            cost, ext = costs(vals.tolist(), b["following"], b["after"])
            for entry in (0, 1, 2):
                if entry >= m:
                    rows.append((key[0], key[1], key[2], pid, entry, entry - m, [], 0))
                    continue
                runs, reach = runs_from(cost, ext, m, entry)
                start, length = runs[-1]
                tail = ext[start:m] if reach > 0 else []
                rows.append((key[0], key[1], key[2], pid, entry, reach, tail, length if reach > 0 else 0))
        if rows:
            yield pd.DataFrame(rows, columns=["column_name", "sign", "band", "pid", "entry", "reach", "tail", "length"])

    return run


EXIT_SCHEMA = "column_name string, sign int, band bigint, pid int, entry int, reach int, tail array<double>, length int"


def _entries(info: dict, exits: list, summaries: list) -> None:
    """Chain run offsets forward through each split band.

    Records in each piece's entry how many of its leading values an earlier
    run takes (``entry``) and that run's full members (``head_run``).
    """
    table = {(r.pid, (r.column_name, r.sign, r.band), r.entry): (r.reach, list(r.tail), r.length) for r in exits}
    known = {
        (r.pid, (r.column_name, r.sign, r.band)): (r.m, list(r["values"]) if r["values"] is not None else list(r.first))
        for r in summaries
    }
    by_band: dict = {}
    for pid, key in info:
        by_band.setdefault(key, []).append(pid)
    for key, pids in by_band.items():
        entry, open_run, need, waiting = 0, [], 0, []
        for pid in sorted(pids):
            m, leading = known[(pid, key)]
            slot = info[(pid, key)]
            slot["entry"] = entry
            if entry > 0:
                head = leading[: min(entry, m)]
                open_run, need = open_run + head, need - len(head)
                waiting.append(slot)
                if need == 0:
                    for w in waiting:
                        w["head_run"] = open_run
                    waiting = []
            if entry >= m:
                entry -= m
                continue
            reach, tail, length = table[(pid, key, entry)]
            open_run, need = (tail, reach) if reach > 0 else ([], 0)
            entry = reach


def _cut(info: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid, pieces = _partition(batches)
        rows: list[tuple] = []
        for key, vals in pieces:
            column = key[0]
            m = len(vals)
            b = info.get((pid, key))
            if b is None:
                if m == 1:
                    rows.append((column, float(vals[0]), [float(vals[0])], 0, 1))
                    continue
                cost, ext = costs(vals.tolist(), [], END_STATE)
                runs, _ = runs_from(cost, ext, m, 0)
            else:
                cost, ext = costs(vals.tolist(), b["following"], b["after"])
                entry = b["entry"]
                if entry > 0:
                    members = b["head_run"]
                    for v in vals[: min(entry, m)]:
                        rows.append((column, float(v), members, members.index(float(v)), len(members)))
                runs, _ = runs_from(cost, ext, m, entry) if entry < m else ([], 0)
            for start, length in runs:
                members = [float(x) for x in ext[start:start + length]]
                for k in range(start, min(start + length, m)):
                    rows.append((column, float(ext[k]), members, k - start, length))
        if rows:
            yield pd.DataFrame(rows, columns=["column_name", "value", "members", "slot", "group_size"])

    return run


def cut_bands(bands: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(column_name, value, members, slot, group_size)`` for every value of every band.

    Values are range-partitioned by (column, sign, band, value), so a crowded
    band spreads over many tasks like any other data; the range-partitioned
    values are checkpointed to the shared folder so all passes read the same
    partitions.
    """
    spark = bands.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        bands.select(*KEYS, "value")
        .repartitionByRange(n, *KEYS, "value")
        .sortWithinPartitions(*KEYS, "value")
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # At most two summary rows per partition reach the driver.
    summaries = ranged.mapInPandas(_summaries, SUMMARY_SCHEMA).collect()
    info = _boundaries(summaries)
    if info:
        # At most three rows per split piece, two split pieces per partition.
        exits = ranged.mapInPandas(_exits(info), EXIT_SCHEMA).collect()
        _entries(info, exits, summaries)
    return ranged.mapInPandas(_cut(info), RUN_SCHEMA)
