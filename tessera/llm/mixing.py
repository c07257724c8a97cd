"""Mix sources to target weights by thresholds on a hash, with built-in functions only.

Every document has a fixed hash.  A source's share is taken by keeping the
documents below a threshold.  Sums of sizes by source and hash bucket show in
which bucket the threshold lies; only that bucket is then divided further.
Nothing is sorted, and a larger share always contains the smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, save
from tessera.sources.tables import read_table

# Bits of the hash, and bits that one refinement settles.
HASH_BITS, STEP_BITS = 48, 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn.  They divide
    ``share`` times the total size by weight, but none gets more than ``most``
    times its own size; what it leaves goes to the others by weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    weighed = ranked.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("cap"),
    )
    # Fill the sources that reach their cap first.  With the first ones full, the others share
    # `level` for each unit of weight; the largest such level is the one that uses up the total.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(f"`{id_col}`")), 64 - HASH_BITS)


def source_limits(
    df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all rows (id, ``source``, ``size`` in words, ``hash``), and what the mix takes of each source.

    A source's documents are taken ``__whole`` times, and those with a hash below
    ``__limit`` once more.

    A target above a source's size takes every document once and some again.  A
    null source is a source of its own; null and empty texts have size 0; rows
    that repeat an id are taken together.  The same input always gives the same
    mix, whatever its order.  Each source misses its target by less than the
    documents of one hash value (in general one document).
    """
    rows = save(
        df.select(
            F.col(f"`{id_col}`"), F.col(f"`{source_col}`").alias("source"),
            F.coalesce(F.regexp_count(f"`{text_col}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _hash(id_col).alias("hash"),
        ),
        "sizes",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # `bucket` numbers the hash range, at the current width, that holds a source's threshold;
    # `wanted` is what documents of that range still have to give.
    state = save(
        targets.withColumn("whole", whole).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long")),
        "targets",
    )
    for left in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = (
            _with_source(rows, state.select("source", "bucket"))
            .filter(F.shiftright("hash", left + STEP_BITS) == F.col("bucket"))
            .groupBy("source", F.shiftright("hash", left).alias("part")).agg(F.sum("size").alias("words"))
            .withColumn("up_to", F.sum("words").over(Window.partitionBy("source").orderBy("part")))
        )
        # The threshold lies in the first part that reaches the wanted size.
        crossing = (
            _with_source(inside, state.select("source", "wanted")).filter(F.col("up_to") >= F.col("wanted"))
            .groupBy("source").agg(F.min(F.struct("part", "words", "up_to")).alias("at"))
        )
        state = save(
            _with_source(state, crossing, "left").select(
                "source", "source_size", "target", "whole",
                F.coalesce(F.col("wanted") - (F.col("at.up_to") - F.col("at.words")), F.lit(0.0)).alias("wanted"),
                F.coalesce(F.col("at.part"), F.shiftleft("bucket", STEP_BITS)).alias("bucket"),
                F.coalesce(F.col("at.words"), F.lit(0)).alias("last_words"),
            ),
            "targets",
        )
    # The last part is one hash value: it is taken if that comes nearer to the target.
    limit = F.col("bucket") + (F.col("wanted") * 2 > F.col("last_words")).cast("long")
    return rows, state.select("source", "source_size", "target", F.col("whole").alias("__whole"), limit.alias("__limit"))


def _copies(hashed: Column | str = "hash") -> Column:
    below = (F.col(hashed) if isinstance(hashed, str) else hashed) < F.col("__limit")
    return F.col("__whole") + below.cast("long")


def mix_sources(df: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """One row per input row: its id, ``size``, ``source_size``, ``target`` and ``copies`` in the mix; see :func:`source_limits`."""
    rows, limits = source_limits(df, id_col, **settings)
    return _with_source(rows, limits).select(id_col, "size", "source_size", "target", _copies().alias("copies"))


def take_mix(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", **settings) -> DataFrame:
    """The mix itself: the input's rows and columns, each row as often as the mix takes it."""
    _, limits = source_limits(df, id_col, source_col, **settings)
    named = limits.select(F.col("source").alias("__source"), "__whole", "__limit")
    joined = df.join(named, F.col(f"`{source_col}`").eqNullSafe(F.col("__source")))
    repeated = joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), _copies(_hash(id_col)).cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in df.columns])


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, where null equals null."""
    named = sources.withColumnRenamed("source", "__source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
