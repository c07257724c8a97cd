"""Compare two replicas of an archive by hash trees.

Records are hashed, their hashes are combined over ranges of offsets, and those
over ever wider ranges up to one root for each file.  Replicas with equal roots
are equal.  Otherwise only the ranges that differ are followed down, which
leads to the damaged records without comparing the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import save

# Bytes in the narrowest range, ranges that the next wider one combines, and widths.
RANGE, FANOUT, LEVELS = 1 << 16, 16, 5


def _combined(*order: str) -> Column:
    """One hash over the hashes of a group, in the given order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "hash"))), lambda x: F.concat_ws(" ", *[x[c] for c in (*order, "hash")])), "\n"), 256).alias("hash")


def hash_tree(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hashed records (``file``, ``offset``, ``hash``) and the tree over them (``file``, ``level``, ``part``, ``hash``).

    ``records`` has ``file``, ``offset`` (bytes from the start of the file) and
    ``payload``.  A null file counts as '', a null offset as -1 and a null payload
    as empty.  Records at the same offset count together, in the order of their hashes.
    """
    leaves = save(
        records.select(
            F.coalesce("file", F.lit("")).alias("file"), F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
            F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")), 256).alias("hash"),
        ),
        "record-hashes",
    )
    level = leaves.groupBy("file", F.floor(F.col("offset") / RANGE).alias("part")).agg(_combined("offset"))
    level = save(level.select("file", F.lit(0).alias("level"), "part", "hash"), "hash-tree")
    tree = level
    for k in range(1, LEVELS + 1):
        above = F.floor(F.col("part") / FANOUT) if k < LEVELS else F.lit(0).cast("long")  # the last level is the root
        level = save(level.groupBy("file", above.alias("above")).agg(_combined("part")).select("file", F.lit(k).alias("level"), F.col("above").alias("part"), "hash"), "hash-tree")
        tree = tree.union(level)
    return leaves, tree


def _differing(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Entries whose hashes differ between replicas or that only one of them has."""
    a, b = (t.select("file", key, F.col("hash").alias(name)) for t, name in ((first, "first_hash"), (second, "second_hash")))
    return a.join(b, ["file", key], "full").filter(~F.col("first_hash").eqNullSafe(F.col("second_hash")))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per record that differs: ``file``, ``offset``, ``status`` and both hashes.

    The status is ``damaged`` if both replicas have a record there, ``missing`` if
    the second lacks it and ``extra`` if only the second has one.  Equal replicas,
    empty ones among them, give no rows.  See :func:`hash_tree` for the input.
    """
    (leaves1, tree1), (leaves2, tree2) = hash_tree(first), hash_tree(second)
    level1, level2 = (t.filter(F.col("level") == LEVELS) for t in (tree1, tree2))
    for k in range(LEVELS, 0, -1):
        bad = save(_differing(level1, level2, "part").select("file", F.col("part").alias("above")), "differing-ranges")
        above = F.floor(F.col("part") / FANOUT) if k < LEVELS else F.lit(0).cast("long")
        level1, level2 = (t.filter(F.col("level") == k - 1).withColumn("above", above).join(bad, ["file", "above"], "left_semi") for t in (tree1, tree2))
    bad = save(_differing(level1, level2, "part").select("file", "part"), "differing-ranges")
    inside1, inside2 = (
        x.withColumn("part", F.floor(F.col("offset") / RANGE)).join(bad, ["file", "part"], "left_semi").groupBy("file", "offset")
        .agg(F.array_join(F.array_sort(F.collect_list("hash")), " ").alias("hash"))
        for x in (leaves1, leaves2)
    )
    status = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("damaged")
    return _differing(inside1, inside2, "offset").select("file", "offset", status.alias("status"), "first_hash", "second_hash")
