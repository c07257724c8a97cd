"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by a fixed pattern.  A minimal perfect hash finds
the pre-tokens that are vocabulary entries themselves; all others are merged
from single bytes, always the pair of lowest rank first, with a heap over a
linked list of the pieces.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_kept_tables, kept_tables
from tessera.sources.tables import read_table

# Cuts a text into contractions, words, numbers, other signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A worker forgets pre-tokens that it has not met among the last so many different ones, and long ones at once.
REMEMBERED, LONG = 80_000, 40
# For shifting hashes: a prime above all of them and an odd step.
PRIME, STEP = 2**32 + 15, 0x9E3779B1
# In place of the id of a piece that has been merged into the one before it.
GONE = -1


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (one base64 entry and its rank a line), by rank."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    vocabulary = [b""] * len(pairs)
    for token, rank in pairs:
        vocabulary[int(rank)] = base64.b64decode(token)
    return vocabulary


class PerfectHash:
    """Minimal perfect hash: every vocabulary entry has a slot of its own, and no slot is free.

    Entries are hashed into small buckets.  Each bucket, the fullest first, gets the
    first shift that moves its entries to free slots; a bucket of one entry stores a
    free slot directly (as a negative number).
    """

    def __init__(self, vocabulary: list[bytes]):
        n = self.n = len(vocabulary)
        self.buckets = max(1, n // 3)
        self.seed = 0
        while len(np.unique(hashes := np.array([xxhash.xxh32_intdigest(v, self.seed) for v in vocabulary], np.int64))) < n:
            self.seed += 1
        bucket = hashes % self.buckets
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(starts)
        shifts, slot_of, used = np.zeros(self.buckets, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            members = order[starts[b] : starts[b + 1]]
            if len(members) < 2:
                break
            for first in count(0, 256):
                slots = (hashes[members, None] ^ (np.arange(first, first + 256) * STEP)) % PRIME % n
                apart = np.sort(slots, axis=0)
                good = ~used[slots].any(axis=0) & (apart[1:] != apart[:-1]).all(axis=0)
                if good.any():
                    shift = int(np.argmax(good))
                    shifts[b], slot_of[members] = (first + shift) * STEP, slots[:, shift]
                    used[slot_of[members]] = True
                    break
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~used)
        shifts[single], slot_of[order[starts[single]]] = -free - 1, free
        self.shifts = shifts.tolist()
        ranks = np.zeros(n, np.int64)
        ranks[slot_of] = np.arange(n)
        self.ranks = ranks.tolist()
        self.entries = [vocabulary[r] for r in self.ranks]
        self.bytes = [self.rank(bytes([b])) for b in range(256)]
        # The entry that two neighbouring entries form together, by their ranks as one number.
        self.joined = {
            left * n + right: r
            for r, v in enumerate(vocabulary)
            for cut in range(1, len(v))
            if (left := self.rank(v[:cut])) >= 0 and (right := self.rank(v[cut:])) >= 0
        }

    def rank(self, piece: bytes) -> int:
        """The rank of a vocabulary entry, or -1."""
        h = xxhash.xxh32_intdigest(piece, self.seed)
        shift = self.shifts[h % self.buckets]
        slot = -shift - 1 if shift < 0 else (h ^ shift) % PRIME % self.n
        return self.ranks[slot] if self.entries[slot] == piece else -1


def merge(piece: bytes, table: PerfectHash) -> tuple[int, ...]:
    """Ids of a pre-token outside the vocabulary: merge neighbours, lowest rank first, then leftmost."""
    n, size, joined = len(piece), table.n, table.joined.get
    ids = [table.bytes[b] for b in piece]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # Rank and place of each possible merge in one number.
    heap = [rank << 32 | i for i in range(n - 1) if (rank := joined(ids[i] * size + ids[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        merged, i = entry >> 32, entry & 0xFFFFFFFF
        if (j := after[i]) >= n or (rank := joined(ids[i] * size + ids[j])) != merged:
            continue  # one of the two pieces has grown or gone since
        ids[i], ids[j] = rank, GONE  # `rank` is the table's own number, so remembered ids take no memory of their own
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := joined(merged * size + ids[k])) is not None:
                heapq.heappush(heap, rank << 32 | i)
        if (h := before[i]) >= 0 and (rank := joined(ids[h] * size + merged)) is not None:
            heapq.heappush(heap, rank << 32 | h)
    return tuple([x for x in ids if x != GONE])


class _Pieces(dict):
    """Ids by pre-token; those not seen lately are looked up or merged."""

    def __init__(self, table: PerfectHash):
        super().__init__()
        self.table, self.older = table, {}

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = self.older.pop(text, None)
        if ids is None:
            piece = text.encode()
            rank = self.table.rank(piece)
            ids = (rank,) if rank >= 0 else merge(piece, self.table)
            if len(text) > LONG:
                return ids
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[text] = ids
        return ids


class _Worker:
    """The tables of one vocabulary in a Python worker."""

    def __init__(self, vocabulary: list[bytes], table: dict):
        own = PerfectHash.__new__(PerfectHash)
        vars(own).update(table)
        self.pieces, self.cut = _Pieces(own), regex.compile(SPLIT).findall
        self.entries = pa.array(vocabulary, pa.large_binary())
        self.lengths = np.array([len(x) for x in vocabulary], np.int64)

    def ids(self, text: str | None) -> Iterator[int]:
        return chain.from_iterable(map(self.pieces.__getitem__, self.cut(text or "")))

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, ends = array("i"), [0]  # one growing array: a batch's ids are in memory once
        for value in texts:
            ids.extend(self.ids(value.as_py()))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]))

    def decode(self, lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
        sizes = np.concatenate([[0], np.cumsum(self.lengths[np.asarray(flat)])])
        # The taken entries lie end to end in one buffer: only the borders between texts are new.
        body = self.entries.take(flat).buffers()[2] or pa.py_buffer(b"")
        borders = pa.py_buffer(sizes[ends].astype(np.int32).tobytes())
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, borders, body])


def _worker(key: str, shared) -> _Worker:
    """This Python worker's tables.  They serve all its tasks until another function needs the memory."""
    kept = kept_tables()
    if getattr(kept, "key", None) != key:
        kept = None  # or the old tables would stay until new ones are made
        free_kept_tables()
        kept = kept_tables()
        kept.worker, kept.key = _Worker(*shared.value), key
    return kept.worker


class Codec:
    """Encodes and decodes DataFrame columns with one vocabulary.

    The vocabulary (a fixed, small file) is read once on the driver and sent to
    the tasks.  Special tokens are not recognised: their strings are plain text.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        vocabulary = read_ranks(rank_file)
        self._key = xxhash.xxh3_128_hexdigest(b"\0".join(base64.b64encode(v) for v in vocabulary))
        # Plain lists and dictionaries: workers need not have this package.
        self._shared = spark.sparkContext.broadcast((vocabulary, vars(PerfectHash(vocabulary))))

    def encode(self, text):
        """The text's ids as ``array<int>``; null and empty texts give an empty array."""
        key, shared = self._key, self._shared

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return _worker(key, shared).encode(texts)

        return ids(text)

    def encode_documents(self, text):
        """As ``encode``, for whole documents: they go to the workers a hundred at a time.

        An Arrow batch holds 10,000 texts however long they are, several times over
        in the executor and in the worker.
        """
        key, shared = self._key, self._shared

        @F.udf("array<int>", useArrow=False)
        def ids(value: str | None) -> list[int]:
            return list(_worker(key, shared).ids(value))

        return ids(text)

    def decode(self, ids):
        """The bytes that an ``array<int>`` of ids stands for; null gives no bytes."""
        key, shared = self._key, self._shared

        @F.arrow_udf("binary")
        def joined(lists: pa.Array) -> pa.Array:
            return _worker(key, shared).decode(lists)

        # With a built-in function in between, ids that come from encode() are computed once, not once for each use.
        return joined(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text):
        """A struct of a text's ``ids`` and of the ``bytes`` that they stand for, both made in one Python worker."""
        key, shared = self._key, self._shared

        @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
        def both(texts: pa.Array) -> pa.Array:
            ids = _worker(key, shared).encode(texts)
            return pa.StructArray.from_arrays([ids, _worker(key, shared).decode(ids)], ["ids", "bytes"])

        return both(text)


def encode_documents(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids.  Other columns stay; an ``ids`` column is replaced."""
    return df.withColumn(ids, Codec(df.sparkSession, rank_file).encode_documents(F.col(f"`{text}`")))


def token_digests(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both.

    ``n_tokens`` counts the ids, ``ids_sha256`` covers the decimal ids joined by
    commas and ``decoded_sha256`` the decoded bytes, which equal the text's UTF-8
    bytes.  Null texts count as empty.  The vocabulary defaults to the
    multilingual rank file in the folder that ``TOKENIZER_DIR`` names.
    """
    codec = Codec(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
