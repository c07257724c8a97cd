"""Keyed hashing: the only source of randomness in marking and detection.

Everything is derived from one SHA-256 digest per (key, value, extra) text, so
any engine that can compute SHA-256 reproduces the same choices, independent of
row order, partitioning or the number of machines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def canonical_text(col: Column, data_type: DataType) -> Column:
    """Text form of a value for hashing.

    Integers print in plain decimal, strings as stored.  Floating values go
    through a fixed-scale decimal so that every engine prints them the same
    way; NaN gives null and is never hashed.
    """
    if isinstance(data_type, _INTEGRAL):
        return col.cast("string")
    if isinstance(data_type, StringType):
        return col
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col.try_cast("decimal(38,10)").cast("string"))
    if isinstance(data_type, DecimalType):
        return col.cast("string")
    return col.cast("string")


def digest(key: str | Column, text: Column, extra: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``key + text + extra`` (UTF-8, no separator); the key may differ by row."""
    extra_col = F.lit(extra) if isinstance(extra, str) else extra
    return F.sha2(F.concat(F.lit(key), text, extra_col), 256)


def hex_slice(hex_digest: Column, first: int, last: int) -> Column:
    """Integer value of hex digits ``first``..``last`` (1-based, inclusive)."""
    return F.conv(F.substring(hex_digest, first, last - first + 1), 16, 10).cast("long")


def keyed_hash(key: str | Column, text: Column, extra: Column | str) -> Column:
    """H(key, value, extra): the digest modulo 2**32, i.e. hex digits 57..64."""
    return hex_slice(digest(key, text, extra), 57, 64)


def draws(key: str | Column, text: Column, position: int) -> tuple[Column, Column, Column]:
    """Three independent draws (r0, r1, r2) for a locator value at a position.

    They are hex digits 1-15, 16-30 and 31-45 of one digest, so one SHA-256
    call per (row, locator) decides hit, carrier and bit position.
    """
    return split_digest(digest(key, text, str(position)))


def split_digest(d: Column) -> tuple[Column, Column, Column]:
    """The three draws that a digest holds."""
    return hex_slice(d, 1, 15), hex_slice(d, 16, 30), hex_slice(d, 31, 45)
