"""Small helpers shared by operators: column types, null tests, latest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, LongType, NumericType, StringType, StructType


def column_type(df: DataFrame, name: str) -> DataType:
    """Type of a top-level or dotted struct field."""
    parts = name.split(".")
    dt: DataType = df.schema
    for p in parts:
        if not isinstance(dt, StructType):
            raise KeyError(name)
        dt = dt[p].dataType
    return dt


def col_ref(name: str) -> Column:
    """Reference a top-level column or a dotted struct field by name."""
    parts = name.split(".")
    ref = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        ref = ref.getField(p)
    return ref


def exact_double(col: Column, data_type: DataType) -> Column:
    """A number as a double; null for NaN and for large integers and long decimals that a double cannot hold exactly."""
    value = col.cast("double")
    if isinstance(data_type, (LongType, DecimalType)):
        return F.when(value.try_cast(data_type) == col, value)
    return F.when(~F.isnan(value), value)


def is_missing(col: Column, data_type: DataType) -> Column:
    """Null, or NaN for floating columns."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def is_text(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def latest_by(df: DataFrame, key: Sequence[str] | str, order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    ``max_by`` aggregates partially before the shuffle, so a key holding a
    third of all rows still reaches the reducer as one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("__latest"))
        .select(*keys, *[F.col("__latest").getField(c).alias(c) for c in others])
        .select(*df.columns)
    )
