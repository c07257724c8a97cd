"""Choice of gamma, the inverse density of marked (row, locator) pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target share of rows hit: half for tables under 1,000 rows, else 8%.
SMALL_TABLE_ROWS = 1000
SMALL_TABLE_RATE = 0.5
DEFAULT_RATE = 0.08
GAMMA_MIN = 2
GAMMA_MAX = 5000


def gamma_for(rows: int, locators: int, rate: float | None = None) -> int:
    """Gamma such that about ``rate`` of the rows get at least one hit."""
    if rate is None:
        rate = SMALL_TABLE_RATE if rows < SMALL_TABLE_ROWS else DEFAULT_RATE
    if rate >= 0.99:
        g = 1
    else:
        g = math.floor(1.0 / (1.0 - (1.0 - rate) ** (1.0 / locators)))
    return int(min(GAMMA_MAX, max(GAMMA_MIN, g)))


def gamma_for_hits(rows: int, locators: int, hits: int) -> int:
    """Gamma such that about ``hits`` (row, locator) pairs are hit in the whole table."""
    return max(1, rows * locators // hits)


def gamma_column(rows: Column, locators: Column) -> Column:
    """The same rule as :func:`gamma_for`, as a column expression."""
    rate = F.when(rows < SMALL_TABLE_ROWS, F.lit(SMALL_TABLE_RATE)).otherwise(F.lit(DEFAULT_RATE))
    raw = F.when(rate >= 0.99, F.lit(1)).otherwise(
        F.floor(F.lit(1.0) / (F.lit(1.0) - F.pow(F.lit(1.0) - rate, F.lit(1.0) / locators)))
    )
    return F.least(F.lit(GAMMA_MAX), F.greatest(F.lit(GAMMA_MIN), raw)).cast("long")
