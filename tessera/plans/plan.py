"""The marking plan and its persistence.

A plan names the locator columns (hashed to decide where a row is marked), the
carrier columns (whose values may move inside their group), gamma (about one
(row, locator) pair in gamma is a hit), the signature bits and the relative
group width delta.  The secret key is never part of a plan.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The default signature and the owner key used when none is given.
DEFAULT_SIGNATURE = "100011100101100011100101"
DEFAULT_KEY = "example"


@dataclass(frozen=True)
class MarkPlan:
    locators: tuple[str, ...]
    carriers: tuple[str, ...]
    gamma: int
    signature: str = DEFAULT_SIGNATURE
    delta: float = 0.01
    plan_id: int | None = None
    table_name: str | None = None
    n_bits: int = field(default=-1)

    def __post_init__(self) -> None:
        if set(self.locators) & set(self.carriers):
            raise ValueError("locator and carrier columns must not overlap")
        if self.n_bits == -1:
            object.__setattr__(self, "n_bits", len(self.signature))
        if self.n_bits != len(self.signature):
            raise ValueError("n_bits does not match the signature length")
        if self.gamma < 1:
            raise ValueError("gamma must be at least 1")

    def to_row(self) -> dict:
        row = asdict(self)
        row["locators"] = list(self.locators)
        row["carriers"] = list(self.carriers)
        return row


def plans_from_table(df: DataFrame) -> list[MarkPlan]:
    """Plans stored in a table shaped like ``mark_plans``.

    Plans are a handful of rows per table, so bringing them to the driver is
    bounded; the data they describe never is.
    """
    rows = df.select(
        "plan_id", "table_name", "locators", "carriers", "gamma", "n_bits", "signature", "delta"
    ).collect()
    return [
        MarkPlan(
            locators=tuple(r.locators),
            carriers=tuple(r.carriers),
            gamma=int(r.gamma),
            signature=r.signature,
            delta=float(r.delta),
            plan_id=int(r.plan_id),
            table_name=r.table_name,
            n_bits=int(r.n_bits),
        )
        for r in rows
    ]


def load_plan(df: DataFrame, plan_id: int) -> MarkPlan:
    """One plan by id from a plan table."""
    found = plans_from_table(df.filter(F.col("plan_id") == plan_id))
    if not found:
        raise KeyError(f"no plan {plan_id}")
    return found[0]


def save_plan(spark: SparkSession, plan: MarkPlan, path: str) -> None:
    """Write the plan (never the key) as one JSON record."""
    row = plan.to_row()
    schema = (
        "locators array<string>, carriers array<string>, gamma bigint, signature string, delta double, "
        "plan_id bigint, table_name string, n_bits int"
    )
    values = [(row["locators"], row["carriers"], row["gamma"], row["signature"], row["delta"], row["plan_id"], row["table_name"], row["n_bits"])]
    spark.createDataFrame(values, schema).coalesce(1).write.mode("overwrite").json(path)
