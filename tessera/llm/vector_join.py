"""Join near-duplicate vectors by an epsilon grid order.

Unit vectors whose cosine reaches the limit lie within a fixed distance of each
other, also when only their leading principal dimensions are looked at.  Vectors
are sorted by the grid cells of these dimensions and cut into blocks.  Intervals
of the sequence are then joined recursively: two intervals whose boxes are too
far apart cannot hold a pair and are skipped with all that lies in them.
Neighbouring blocks form groups, and one task compares two whole groups, so that a
block is sent once to each group it may have links with, not once to each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tessera.llm.common import connected_components, join_hot, save
from tessera.llm.ngram_join import group_minimum
from tessera.sources.tables import read_table

# Vectors in a block, and in the smallest interval that is compared as a whole.
BLOCK, PIECE = 1024, 128
# Leading dimensions that order the sequence and bound its intervals; parts of an interval.
DIMENSIONS, PARTS = 8, 16
# Groups that a sequence is cut into at least, and the bytes that the vectors of one take at most.
GROUPS, GROUP_BYTES = 8, 32 << 20


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    return _unit(np.asarray(column.flatten()).reshape(len(column), -1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and small values finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of each two components."""
    total = None
    for batch in batches:
        if len(batch):
            rows = _matrix(batch.column(0))
            total = rows.T @ rows + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def _place(batches: Iterator[pa.RecordBatch], axes: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.floor(_matrix(batch.column(2)) @ axes / reach).astype(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, cells.size + 1, cells.shape[1], np.int32)), pa.array(cells.ravel()))
        yield pa.record_batch([*batch.columns, lists], ["id", "copies", "vector", "cells"])


def _pack(batches: Iterator[pa.RecordBatch], axes: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """Blocks of the sorted sequence, each with the box that holds it; vectors stay as given, in numbers of this kind."""
    task, number, held = TaskContext.get().partitionId(), 0, None

    def packed(part: pa.Table) -> pa.RecordBatch:
        column = part["vector"].combine_chunks()
        places = _matrix(column) @ axes
        rows = np.asarray(column.flatten()).astype(kind)
        cells = [[task], [number], [part["id"].to_numpy().tobytes()], [part["copies"].to_numpy().tobytes()], [rows.tobytes()],
                 [places.min(axis=0).tolist()], [places.max(axis=0).tolist()]]
        return pa.record_batch([pa.array(c) for c in cells], ["task", "number", "ids", "copies", "vectors", "low", "high"])

    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while len(held) >= BLOCK:
            yield packed(held.slice(0, BLOCK))
            held, number = held.slice(BLOCK), number + 1
    if held is not None and len(held):
        yield packed(held)


def _links(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray, cosine: float, reach: float, out: np.ndarray) -> None:
    """Mark pairs that reach the cosine, halving the longer interval and skipping distant ones."""
    gap = np.maximum(0, np.maximum(places_a.min(0) - places_b.max(0), places_b.min(0) - places_a.max(0)))
    if (gap * gap).sum() > reach * reach:
        return
    if max(len(a), len(b)) <= PIECE:
        out |= a @ b.T >= cosine
    elif len(a) >= len(b):
        h = len(a) // 2
        _links(a[:h], b, places_a[:h], places_b, cosine, reach, out[:h])
        _links(a[h:], b, places_a[h:], places_b, cosine, reach, out[h:])
    else:
        h = len(b) // 2
        _links(a, b[:h], places_a, places_b[:h], cosine, reach, out[:, :h])
        _links(a, b[h:], places_a, places_b[h:], cosine, reach, out[:, h:])


def _pairs(batches: Iterator[pa.RecordBatch], load: Callable[[dict], tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Pairs of blocks between two groups, or within one; the blocks of the two come one after another."""
    groups, held = None, []

    def pairs() -> Iterator[tuple[tuple, tuple]]:
        left, right = ([b for g, b in held if g == group] for group in groups)
        return ((a, b) for a in left for b in right if a[0] <= b[0])

    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            if held and groups != (row["left"], row["right"]):
                yield from pairs()
                held.clear()
            groups = row["left"], row["right"]
            held.append((row["own"], load(row)))
    if held:
        yield from pairs()


def _join(batches: Iterator[pa.RecordBatch], axes: np.ndarray, kind: str, cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Links of each vector within a pair of blocks, and the smallest id that these links reach."""

    def load(row: dict) -> tuple:
        vectors = _unit(np.frombuffer(row["vectors"], kind).reshape(-1, len(axes)))
        return row["block"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64), vectors, vectors @ axes

    for (first, ids_a, copies_a, a, places_a), (second, ids_b, copies_b, b, places_b) in _pairs(batches, load):
        found = np.zeros((len(a), len(b)), bool)
        _links(a, b, places_a, places_b, cosine, reach, found)
        if first == second:
            found |= found.T
            np.fill_diagonal(found, False)
        if not found.any():
            continue
        if first == second:
            own, links, every = found, found @ copies_a, ids_a
        else:
            own = np.zeros((len(a) + len(b),) * 2, bool)
            own[: len(a), len(a) :], own[len(a) :, : len(a)] = found, found.T
            links, every = np.concatenate([found @ copies_b, copies_a @ found]), np.concatenate([ids_a, ids_b])
        linked = np.flatnonzero(links)
        order = linked[np.argsort(every[linked])]
        low = group_minimum(own[np.ix_(order, order)])
        yield pa.record_batch([pa.array(every[order]), pa.array(links[order].astype(np.int64)), pa.array(every[order][low])], ["id", "links", "low"])


def _box_gap(a: str, b: str) -> Column:
    """Squared distance between two boxes."""
    gaps = F.zip_with(
        F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: x - y), F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x)


def _near_blocks(boxes: DataFrame, last: int, reach: float) -> DataFrame:
    """Pairs of block numbers (``a`` <= ``b``) whose boxes lie within reach, found from the whole sequence downwards."""
    size = PARTS ** max(1, math.ceil(math.log(last + 1, PARTS) - 1e-9))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    ends = [F.array(*[how(F.col(side)[i]) for i in range(DIMENSIONS)]).alias(side) for side, how in (("low", F.min), ("high", F.max))]
    while size > 1:
        size //= PARTS
        parts = boxes.groupBy(F.floor(F.col("block") / size).alias("part")).agg(*ends).withColumn("whole", F.floor(F.col("part") / PARTS))
        x, y = parts.alias("x"), parts.alias("y")
        pairs = save(
            pairs.join(x, F.col("a") == F.col("x.whole")).join(y, F.col("b") == F.col("y.whole"))
            .filter((F.col("x.part") <= F.col("y.part")) & (_box_gap("x", "y") <= reach * reach))
            .select(F.col("x.part").alias("a"), F.col("y.part").alias("b")),
            "near-intervals",
        )
    return pairs


def _sent(near: DataFrame, size: int) -> DataFrame:
    """Which blocks each two groups (``left`` <= ``right``) of ``size`` blocks need to compare their near ones."""
    left, right = (F.floor(F.col(side) / size).alias(name) for side, name in (("a", "left"), ("b", "right")))
    return near.select(left, right, F.explode(F.array("a", "b")).alias("block")).distinct()


def _link(compared: DataFrame, length: int, cosine: float) -> DataFrame:
    """Links and component of each distinct vector (``vector``, ``first``, ``copies``); all have the same length."""
    spark = compared.sparkSession
    products = compared.select("vector").mapInArrow(_products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    square = np.zeros(length**2)
    for place, value in products.collect():  # one number for each two components
        square[place] = value
    axes = np.linalg.eigh(square.reshape(length, -1))[1][:, ::-1][:, :DIMENSIONS]
    if axes.shape[1] < DIMENSIONS:
        axes = np.pad(axes, ((0, 0), (0, DIMENSIONS - axes.shape[1])))
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    kind = "float32" if isinstance(compared.schema["vector"].dataType.elementType, FloatType) else "float64"

    placed = compared.select("first", "copies", "vector").mapInArrow(
        lambda it: _place(it, axes, reach), f"id long, copies long, vector {compared.schema['vector'].dataType.simpleString()}, cells array<long>")
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), compared.count() // BLOCK))
    blocks = save(
        placed.repartitionByRange(tasks, "cells").sortWithinPartitions("cells", "id").select("id", "copies", "vector").mapInArrow(
            lambda it: _pack(it, axes, kind), "task long, number long, ids binary, copies binary, vectors binary, low array<double>, high array<double>"),
        "blocks",
    )
    most = blocks.agg(F.max("task").alias("task"), F.max("number").alias("number")).first()
    blocks = blocks.withColumn("block", F.col("task") * (most.number + 1) + F.col("number"))
    last = (most.task + 1) * (most.number + 1) - 1
    near = _near_blocks(blocks.select("block", "low", "high"), last, reach)
    size = max(1, min(GROUP_BYTES // (8 * length * BLOCK), math.ceil((last + 1) / GROUPS)))
    groups = math.ceil((last + 1) / size)
    joined = save(
        blocks.join(F.broadcast(_sent(near, size)), "block")  # a few numbers for each block and group
        .select("left", "right", F.floor(F.col("block") / size).alias("own"), "block", "ids", "copies", "vectors")
        .repartition(groups * (groups + 1), "left", "right").sortWithinPartitions("left", "right")
        .mapInArrow(lambda it: _join(it, axes, kind, cosine, reach), "id long, links long, low long"),
        "vector-links",
    )
    components = connected_components(joined, "id", "low").withColumnRenamed("id", "first")
    return (
        compared.join(joined.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(components, "first", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    )


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per input row: its id (a whole number), ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine in double precision is at least ``cosine``.
    ``component_id`` is the smallest id that links reach; the row with that id is
    kept.  Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing.  Vectors of different lengths never link.
    Repeated rows are vectors of their own and link with each other.
    """
    spark = df.sparkSession
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = save(
        rows.filter(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    lengths = [r.length for r in distinct.select(F.size("vector").alias("length")).distinct().orderBy("length").collect()]
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not lengths:
        return _named(alone, id_col)
    classes = reduce(DataFrame.union, [_link(distinct.filter(F.size("vector") == n), n, cosine) for n in lengths])
    found = join_hot(rows.filter(usable), save(classes, "vector-classes"), ["vector"]).select("id", "n_links", "component_id")
    return _named(found.union(alone), id_col)


def _named(found: DataFrame, id_col: str) -> DataFrame:
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
