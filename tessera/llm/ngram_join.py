"""Join near-duplicate texts by the Jaccard similarity of their word shingles.

Similar sets share shingles among the first few of each set, whatever the order
of all shingles.  One order that puts rare shingles first yields candidates; a
pair must then share enough first shingles under further orders too before its
sets are compared.

Texts with the same set count once.  The others are gathered by the commonest
rare shingle in their neighbourhood, so that a large family of near copies meets
in a few blocks and not once for every shingle and pair.  Each block returns
links that hold its linked texts together, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import connected_components, join_hot, save
from tessera.llm.shingles import mix, shingle_sets
from tessera.sources.tables import read_table

# Shingles are counted in this many cells, in slices of equal size.
CELL_BITS, SLICES = 22, 64
# Token orders that a pair must pass, and texts in a block.
ORDERS, BLOCK = 3, 512
# Texts whose shingles are in a worker's memory at a time.
PART = 500


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles, 100) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _least(n, percent: int):
    """Shingles that a set of n shares at least with any similar set."""
    return (percent * n + 99) // 100


def _first(shingles: np.ndarray, order: int, levels: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set under one order: rare ones first, then by a hash."""
    rank = (levels[_cells(shingles)].astype(np.uint64) << np.uint64(56)) | (mix(shingles, order) >> np.uint64(8))
    n = len(shingles) - _least(len(shingles), percent) + 1
    return shingles[np.argpartition(rank, n - 1)[:n]] if n < len(shingles) else shingles


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small parts: a text's shingles take several times its own size."""
    return (batch.slice(at, PART) for batch in batches for at in range(0, len(batch), PART))


def _measure(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each text's set; at the end the task's shingle counts by cell."""
    counts = np.zeros(1 << CELL_BITS, np.uint32)
    for batch in _parts(batches):
        shingles, at = shingle_sets(batch.column(1), words)
        np.add.at(counts, _cells(shingles), 1)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles, seed))])[at] for seed in (1, 2)]
        yield pa.record_batch(
            [batch.column(0), pa.array(np.diff(at)), *[pa.array(np.diff(s).view(np.int64)) for s in sums],
             pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())],
            ["id", "n", "print1", "print2", "slice", "counts"],
        )
    # The counts only order shingles, so a task's share of a cell may stop at 255.
    parts = [c.tobytes() for c in np.split(np.minimum(counts, 255).astype(np.uint8), SLICES)]
    none = pa.nulls(SLICES, pa.int64())
    yield pa.record_batch([none, none, none, none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                          ["id", "n", "print1", "print2", "slice", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), np.uint8).astype(np.uint32)
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])


def _index(batches: Iterator[pa.RecordBatch], words: int, percent: int, levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each first shingle of each text with an id; of equal sets in a task only the first counts."""
    seen = set()
    for batch in _parts(batches):
        shingles, at = shingle_sets(batch.column(1), words)
        parts, owners = [], []
        named = batch.column(0).is_valid().to_pylist()
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own = shingles[a:b]
            key = (b - a, int(mix(own, 1).sum()))
            if b > a and named[i] and key not in seen:
                seen.add(key)
                parts.append(_first(own, 0, levels, percent))
                owners.append(i)
        rows = np.repeat(owners, [len(p) for p in parts]).astype(np.int64)
        yield pa.record_batch(
            [pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(np.diff(at)[rows])],
            ["token", "id", "n"],
        )


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [low, low + 8192])
        has = np.zeros((len(sets), 8192 if b - a > 8192 else max(1, int(column[b - 1]) - low + 1)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def _similar(sets: list[np.ndarray], levels: np.ndarray, percent: int) -> np.ndarray:
    """Which two sets are similar: pairs that pass every order's filter are verified."""
    n = np.array([len(s) for s in sets])
    both, least = n[:, None] + n, _least(n, percent)
    needed = -(-percent * both // (100 + percent))
    passed = needed <= np.minimum(n[:, None], n)
    for order in range(ORDERS):
        if np.count_nonzero(passed) <= len(n):
            break
        passed &= _shared([_first(s, order, levels, percent) for s in sets]) >= needed - np.maximum(least[:, None], least) + 1
    np.fill_diagonal(passed, False)
    left = np.flatnonzero(passed.any(axis=1))
    links = np.zeros_like(passed)
    if len(left):
        links[np.ix_(left, left)] = _shared([sets[i] for i in left]) >= needed[np.ix_(left, left)]
    return links & passed


def group_minimum(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    low = np.arange(len(links))
    while True:
        new = np.minimum(low, np.where(links, low, len(low)).min(axis=1))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same value in the first column, which must follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch.column(0))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _verify(batches: Iterator[pa.RecordBatch], words: int, percent: int, levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for group in runs(batches):
        if len(group) > 1:
            shingles, at = shingle_sets(group.column(2).combine_chunks(), words)
            low = group_minimum(_similar(np.split(shingles, at[1:-1]), levels, percent))
            linked = np.flatnonzero(low != np.arange(len(low)))
            if len(linked):
                ids = group.column(1).combine_chunks()
                yield pa.record_batch([ids.take(pa.array(linked)), ids.take(pa.array(low[linked]))], ["a", "b"])


def _needed(n1: Column, n2: Column, percent: int) -> Column:
    """First shingles that similar sets of these sizes share at least: what their remainders cannot make up for."""
    return F.ceil((n1 + n2) * percent / (100 + percent)) - F.ceil(F.greatest(n1, n2) * percent / 100) + 1


def _with_similar_size(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Rows that have another one with the same keys whose set is not too small or too large to be similar."""
    by_size = Window.partitionBy(*keys).orderBy("n", "id")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    near = F.coalesce(smaller * 100 >= F.col("n") * percent, F.lit(False)) | F.coalesce(F.col("n") * 100 >= larger * percent, F.lit(False))
    return rows.withColumn("near", near).filter("near").drop("near")


def _with_possible_partner(labelled: DataFrame, percent: int) -> DataFrame:
    """Members of groups (``label``, ``id``) that share enough first shingles with the rest of their group.

    The needed number falls with the difference in size, so the smallest and the
    largest set of the group that could still be similar bound it from below.  For
    larger sets both of its terms are rounded up, so a size in between can need one less.
    """
    shared = _with_similar_size(labelled, ["token", "label"], percent)
    members = shared.groupBy("label", "id", "n").count()
    sizes = members.groupBy("label").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    n = F.col("n")
    low, high = F.greatest("low", F.ceil(n * percent / 100)), F.least("high", F.floor(n * 100 / percent))
    enough = F.col("count") >= F.least(_needed(n, low, percent), _needed(n, high, percent) - (high > n).cast("int"))
    return save(join_hot(members, sizes, ["label"]).filter(enough).select("label", "id"), "group-members")


def _blocks(members: DataFrame) -> DataFrame:
    """Tasks (``task``, ``id``) in which each two members of a group meet, with at most two blocks of texts each."""
    sizes = members.groupBy("label").count().filter("count > 1")
    parts = F.ceil(F.col("count") / BLOCK).cast("long")
    own = join_hot(members, sizes, ["label"]).withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "id"), parts))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(
        F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "id"
    )


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: its id (a whole number), ``n_shingles`` and ``component_id``.

    Two texts link when their distinct shingles of ``words`` words have a Jaccard
    similarity of at least ``percent`` hundredths; a component holds all texts
    that links connect and is named by its smallest id.  A text with fewer words
    is one shingle.  Null texts and texts without words have no shingles and link
    with nothing.  Rows that repeat an id are compared one by one.  A null id
    never links with other texts than its copies.
    """
    spark = df.sparkSession
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = "id long, n long, print1 long, print2 long, slice int, counts binary"
    measured = save(docs.mapInArrow(lambda it: _measure(it, words), schema), "shingle-sets")
    cells = measured.filter("slice is not null").select("slice", "counts").repartition(SLICES, "slice").mapInArrow(_add_up, "slice int, counts binary")
    # A fixed amount of data, however many texts there are: one count for each cell.
    counts = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), np.uint32)
    for r in cells.collect():
        counts[r.slice] = np.frombuffer(r.counts, np.uint32)
    levels = spark.sparkContext.broadcast(np.minimum(255, np.round(6 * np.log2(1.0 + counts.ravel()))).astype(np.uint8))

    sets = measured.filter("slice is null").drop("slice", "counts")
    same = ["n", "print1", "print2"]
    members = save(
        join_hot(sets.filter("n > 0"), sets.filter("n > 0").groupBy(same).agg(F.min("id").alias("first")), same)
        .select("id", "n", "first").union(sets.filter("n = 0").select("id", "n", "id")),
        "set-members",
    )
    rows = docs.mapInArrow(lambda it: _index(it, words, percent, levels.value), "token long, id long, n long")
    shared = _with_similar_size(rows, ["token"], percent)
    distinct = shared.join(members.select("id", "n", "first"), ["id", "n"]).select("token", F.col("first").alias("id"), "n").distinct()
    index = save(
        _with_similar_size(distinct, ["token"], percent).withColumn("texts", F.count("*").over(Window.partitionBy("token"))), "shared-shingles"
    )

    # The commonest first shingle of a text, then the commonest of its neighbours, names its group.
    own = index.groupBy("id").agg(F.max(F.struct("texts", "token")).alias("top"))
    around = join_hot(index, own, ["id"]).groupBy("token").agg(F.max("top").alias("top"))
    labels = save(join_hot(index, around, ["token"]).groupBy("id").agg(F.max("top.token").alias("token"), F.max("top").alias("top"))
                  .select("id", F.col("top.token").alias("label")), "labels")

    labelled = save(join_hot(index, labels, ["id"]).select("token", "id", "n", "label"), "labelled-shingles")
    members_to_compare = _with_possible_partner(labelled, percent)

    # Pairs that share first shingles across groups: those that share enough of them meet on their own.
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high").select("token")
    left = save(join_hot(labelled, mixed, ["token"], "left_semi"), "mixed-shingles")
    a, b = left.alias("a"), left.alias("b")
    n1, n2 = F.col("a.n"), F.col("b.n")
    pairs = (
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.label") != F.col("b.label"))
               & (F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent))
        .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"), n1.alias("n1"), n2.alias("n2")).count()
        .filter(F.col("count") >= _needed(F.col("n1"), F.col("n2"), percent))
    )
    tasks = _blocks(members_to_compare).union(
        pairs.select(F.xxhash64("a", "b").alias("task"), F.explode(F.array("a", "b")).alias("id"))
    )
    tasks = save(tasks, "comparisons")
    needed = docs.join(save(tasks.select("id").distinct(), "compared"), "id", "left_semi")
    found = (
        tasks.join(needed, "id").select("task", "id", "text")
        .repartition("task").sortWithinPartitions("task")
        .mapInArrow(lambda it: _verify(it, words, percent, levels.value), "a long, b long")
    )
    components = connected_components(found, "a", "b").withColumnRenamed("id", "first")
    return join_hot(members, components, ["first"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % similar."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=4, percent=85)
