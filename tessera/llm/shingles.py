"""Word shingles as 64-bit numbers, computed for whole Arrow batches at once.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  A document's set holds each
run of ``k`` words once; a document with fewer words has its whole sequence as
its only shingle, and one without words has an empty set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_STEP = _U(0x9E3779B97F4A7C15)
_CHUNK = 1 << 18


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that scatters them (one per seed)."""
    x = x + _U((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_POWERS = np.multiply.accumulate(np.concatenate([[_U(1)], np.full(4095, _STEP)]))


def _word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words in UTF-8 bytes, and how many words lie before each text's bound."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner], last[inner - 1] = word[inner], word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    # A word's code is the sum of its bytes' codes, each times STEP to the power of its place.
    begin = np.cumsum(lengths) - lengths
    place = (np.arange(begin[-1] + lengths[-1]) - np.repeat(begin, lengths)) & (len(_POWERS) - 1)
    codes = np.add.reduceat(_CODES[data[word]] * _POWERS[place], begin)
    return mix(codes ^ lengths.astype(np.uint64) * _STEP), np.searchsorted(starts, bounds)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words."""
    n = len(words) - width + 1
    run = np.full(n, width, np.uint64)
    for j in range(width):
        run = (run ^ words[j : j + n]) * _STEP
        run ^= run >> _U(32)
    return mix(run)


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, end to end, and the offsets of each text's share."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    sets, i = [], 0
    while i < len(texts):
        # A quarter of a megabyte of text at a time, or one longer text: its codes take some forty times as much.
        stop = max(i + 1, int(np.searchsorted(bounds, bounds[i] + _CHUNK, "right")) - 1)
        words, at = _word_codes(data[bounds[i] : bounds[stop]], bounds[i : stop + 1] - bounds[i])
        runs = _runs(words, k) if len(words) >= k else words[:0]
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            sets.append(np.unique(runs[a : b - k + 1] if b - a >= k else _runs(words[a:b], b - a) if b > a else words[:0]))
        i = stop
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), offsets
