"""Find stretches of words that repeat with a fixed period, and collapse them to one copy.

Words are numbered, so that a text is a sequence of whole numbers.  Blocks of 8,
16, 32, ... words are compared with the words that follow them: the sum of squared
differences at every distance comes from one convolution, and a sum of zero means
that the block returns at that distance.  Each such distance is then extended, word
by word, to the longest stretch that keeps it as a period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and at least so many periods.
SHORTEST, TIMES = 24, 3
# Words in the smallest blocks, and those that are searched and transformed at once.
BLOCK, AT_ONCE = 8, 1 << 18
# Convolutions are exact in whole numbers modulo this prime; ROOT generates its 2**27-th roots of one.
PRIME, ROOT = 15 * 2**27 + 1, 31

_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (a power of two) powers of a number modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME])
    return out


def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cyclic convolution of each row of ``left`` with that of ``right``, modulo the prime; both are changed."""
    rows, n = left.shape
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    size = n
    while size > 1:
        turn = _powers(pow(root, n // size, PRIME), size // 2)
        for values in (left, right):
            part = values.reshape(rows, -1, size)
            low, high = part[..., : size // 2], part[..., size // 2 :]
            apart = (low + PRIME - high) * turn % PRIME
            low[...] = (low + high) % PRIME
            high[...] = apart
        size //= 2
    out = left * right % PRIME
    while size < n:
        size *= 2
        turn = _powers(pow(root, -(n // size), PRIME), size // 2)
        part = out.reshape(rows, -1, size)
        low, high = part[..., : size // 2], part[..., size // 2 :]
        turned = high * turn % PRIME
        high[...] = (low + PRIME - turned) % PRIME
        low[...] = (low + turned) % PRIME
    return out * np.uint64(pow(n, -1, PRIME)) % PRIME


def _returns(codes: np.ndarray, blocks: np.ndarray, size: int, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks and distances from ``first`` to ``first + size`` at which all their words return."""
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * codes % PRIME, dtype=np.uint64)])
    step = max(1, AT_ONCE // size)
    for at in range(0, len(blocks), step):
        some = blocks[at : at + step, None]
        reverse = np.zeros((len(some), 2 * size), np.uint64)
        reverse[:, :size] = codes[some + np.arange(size - 1, -1, -1)]
        products = convolve(reverse, codes[some + first + np.arange(2 * size)])[:, size - 1 :]
        later = some + first + np.arange(size + 1)
        total = squares[some + size] - squares[some] + squares[later + size] - squares[later]
        row, distance = np.nonzero(total % PRIME == 2 * products % PRIME)
        yield some[row, 0], distance + first


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many first places of two sequences agree."""
    n, at, size = min(len(left), len(right)), 0, 64
    while at < n:
        differ = left[at : min(n, at + size)] != right[at : min(n, at + size)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return n


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of whole numbers from 0 as (start, length, period), by start and period.

    A run keeps its smallest period ``q``, has at least ``max(SHORTEST, TIMES * q)``
    members and cannot be extended.  Such a run of a period from ``size`` to
    ``2 * size`` holds a whole block of ``size`` members and its next copy, so no run
    is missed.
    """
    n = len(codes)
    codes = codes.astype(np.uint64)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    next_same = np.full(n, n, np.int64)
    next_same[order[:-1][same]] = np.diff(order)[same]
    found: dict[tuple[int, int], int] = {}
    size = BLOCK
    while size == BLOCK or TIMES * size <= n:
        blocks = np.arange(0, n - size, size)
        # Every member of a block that returns has an equal one at most as far away.
        blocks = blocks[next_same[: len(blocks) * size].reshape(-1, size).max(axis=1) <= 2 * size]
        if found and len(blocks):
            # No longer smallest period fits inside a run that reaches beyond both copies.
            spans = np.array(sorted(found))
            ends = np.maximum.accumulate(spans.sum(axis=1))
            before = np.searchsorted(spans[:, 0], blocks, side="right") - 1
            blocks = blocks[(before < 0) | (ends[before] < np.minimum(blocks + 3 * size, n))]
        # Beyond the end lies a number that occurs nowhere else.
        padded = np.concatenate([codes, np.full(4 * size, codes.max(initial=0) + 1, np.uint64)])
        for first in (0, size) if size == BLOCK else (size,):
            for starts, distances in _returns(padded, blocks, size, first):
                by_distance = np.lexsort((starts, distances))
                period, end = 0, 0
                for start, distance in zip(starts[by_distance].tolist(), distances[by_distance].tolist()):
                    if not distance or (distance == period and start < end):
                        continue
                    ahead = _agreeing(codes[start:], codes[start + distance :])
                    if not ahead:
                        continue  # a sum that only looked like zero
                    back = _agreeing(codes[:start][::-1], codes[: start + distance][::-1])
                    period, end = distance, start + ahead
                    length = back + ahead + distance
                    if length >= max(SHORTEST, TIMES * distance):
                        key = (start - back, length)
                        found[key] = min(distance, found.get(key, distance))
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that remain when each run keeps its first period only."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _runs_of(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text; a number of its own after each text keeps runs apart."""
    numbers = count()
    number = defaultdict(numbers.__next__)
    codes: list[int] = []
    starts = [0]
    for words in texts:
        codes.extend(map(number.__getitem__, words))
        codes.append(next(numbers))
        starts.append(len(codes))
    runs: list[list] = [[] for _ in texts]
    found = find_runs(np.array(codes, np.int64))
    for (start, length, period), text in zip(found, np.searchsorted(starts, [r[0] for r in found], side="right") - 1):
        runs[text].append((start - starts[text], length, period))
    yield from runs


def repeated_runs(text: Column) -> Column:
    """Runs and collapsed text of a text column, as a struct of ``runs`` and ``collapsed``.

    Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds and
    carriage returns.  ``runs`` lists start (word number from 0), length and period of
    every run, by start and period.  ``collapsed`` has the words without those that a
    run holds after its first period, joined by single spaces.  Null and empty texts
    have no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(_RESULT)
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []

        def add(group: list[list[bytes]]) -> None:
            for words, own in zip(group, _runs_of(group)):
                runs.append(own)
                collapsed.append(_collapse(words, own))

        group, waiting = [], 0
        for value in texts:
            group.append((value.as_py() or b"").split())
            waiting += len(group[-1])
            if waiting >= AT_ONCE:
                add(group)
                group, waiting = [], 0
        add(group)
        flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
        at = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
        parts = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(at), parts), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
        )

    return search(text.cast("binary"))


def run_digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how many runs it has, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equal ones the first counts, then the
    one of the smallest period.  Texts without runs have nulls there.
    """
    found = df.select(F.col(f"`{id_col}`"), repeated_runs(F.col(f"`{text_col}`")).alias("found")).select(id_col, "found.*")
    # Cross products compare the ratios exactly.
    def more(best: Column, run: Column) -> Column:
        return F.when(run.length * best.period > best.length * run.period, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), more)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
