"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
