"""Order-based helpers that stay distributed: dense row index and exact seeded top-n.

Neither uses a window over the whole table (which would run in one task) nor
brings rows to the driver; only per-partition counts or per-bucket histograms,
both bounded in size, are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Candidates at the threshold bucket small enough to be ordered exactly in one step.
_FINAL_TAKE_LIMIT = 200_000


def row_index(df: DataFrame, order: Sequence[str], name: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Add a dense index 0..N-1 following ``order``.

    Rows are range-partitioned and sorted inside each partition; a per-row
    position within the partition plus the running count of earlier
    partitions gives the index.  The partitioned data is checkpointed to the
    shared folder once, so the counts and the final numbering see the same
    rows even if executors are lost.  Rows tied on every order column must be
    interchangeable (equal), which is the caller's promise.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    shared_dir(spark)
    stable = ordered.checkpoint(eager=True)
    counts = stable.groupBy("__pid").agg(F.count("*").alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.select(
        "__pid",
        "__first",
        (F.sum("__n").over(_all_partitions_window()) - F.col("__n")).alias("__offset"),
    )
    # One row per partition: bounded by the partition count.
    indexed = stable.join(F.broadcast(offsets), "__pid")
    return indexed.withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("long")).drop(
        "__pid", "__mid", "__first", "__offset"
    )


def _all_partitions_window():
    from pyspark.sql import Window

    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def seeded_hash(seed: int | str, *cols: Column) -> Column:
    """A 64-bit hash of the columns under a seed, equal for equal inputs on every engine run."""
    return F.xxhash64(F.lit(str(seed)), *cols)


def first_n_by_hash(df: DataFrame, hash_col: str, n: int) -> DataFrame:
    """Exactly the ``n`` rows with the smallest ``hash_col`` (ties broken arbitrarily).

    A radix selection: a histogram of the top 16 bits of the hash finds the
    bucket holding the n-th row; rows in lower buckets are all taken, and the
    next 16 bits of the crossing bucket are counted the same way.  Each pass is
    a map-side-combined count of at most 65,536 buckets; once the crossing
    bucket is small it is ordered exactly.  No step gathers the rows in one
    place, however large ``n`` is.
    """
    if n <= 0:
        return df.limit(0)
    h = F.col(hash_col)
    taken_cond: Column | None = None
    scope: Column = F.lit(True)
    taken = 0
    for shift in (48, 32, 16, 0):
        if shift == 48:
            bucket = F.shiftright(h, 48)
        elif shift:
            bucket = F.shiftright(h, shift).bitwiseAND(F.lit(0xFFFF))
        else:
            bucket = h.bitwiseAND(F.lit(0xFFFF))
        hist = df.filter(scope).groupBy(bucket.alias("b")).agg(F.count("*").alias("c")).collect()
        hist.sort(key=lambda r: r.b)
        need = n - taken
        running = 0
        chosen = None
        for row in hist:
            if running + row.c >= need:
                chosen = row
                break
            running += row.c
        if chosen is None:
            return df if taken_cond is None else df.filter(taken_cond | scope)
        below = scope & (bucket < F.lit(chosen.b))
        taken_cond = below if taken_cond is None else (taken_cond | below)
        taken += running
        scope = scope & (bucket == F.lit(chosen.b))
        if chosen.c <= _FINAL_TAKE_LIMIT or shift == 0:
            picked = df.filter(scope).orderBy(h).limit(n - taken)
            return df.filter(taken_cond).unionByName(picked)
    raise AssertionError("radix selection ends at the last 16 bits")


def hash_threshold(df: DataFrame, hash_col: str, n: int) -> Column:
    """A predicate true for exactly the ``n`` rows with the smallest ``hash_col``.

    Same radix selection as :func:`first_n_by_hash`; the crossing bucket's
    n-th hash becomes an inclusive bound.  Exact when hash values are unique
    (a unique key was hashed).
    """
    if n <= 0:
        return F.lit(False)
    h = F.col(hash_col)
    taken_cond: Column | None = None
    scope: Column = F.lit(True)
    taken = 0
    for shift in (48, 32, 16, 0):
        if shift == 48:
            bucket = F.shiftright(h, 48)
        elif shift:
            bucket = F.shiftright(h, shift).bitwiseAND(F.lit(0xFFFF))
        else:
            bucket = h.bitwiseAND(F.lit(0xFFFF))
        hist = df.filter(scope).groupBy(bucket.alias("b")).agg(F.count("*").alias("c")).collect()
        hist.sort(key=lambda r: r.b)
        need = n - taken
        running = 0
        chosen = None
        for row in hist:
            if running + row.c >= need:
                chosen = row
                break
            running += row.c
        if chosen is None:
            return F.lit(True) if taken_cond is None else (taken_cond | scope)
        below = scope & (bucket < F.lit(chosen.b))
        taken_cond = below if taken_cond is None else (taken_cond | below)
        taken += running
        scope = scope & (bucket == F.lit(chosen.b))
        if chosen.c <= _FINAL_TAKE_LIMIT or shift == 0:
            last = (
                df.filter(scope).orderBy(h).limit(n - taken).agg(F.max(h).alias("t")).collect()[0].t
            )
            return taken_cond | (scope & (h <= F.lit(last)))
    raise AssertionError("radix selection ends at the last 16 bits")
