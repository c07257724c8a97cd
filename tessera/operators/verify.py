"""Verdicts over a marked copy: verification with repair, and constraint enforcement.

Each stage is one aggregate whose single row reaches the driver; the driver
only branches on those flags, so the data never leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import constraints as K
from tessera.operators import repair as R
from tessera.operators import rules as V
from tessera.operators.detect import decode_signature, detect_votes, verify_signature
from tessera.plans.plan import MarkPlan

LOCAL_TOLERANCE = 0.10
SIGNATURE_THRESHOLD = 0.90


@dataclass
class Verdict:
    structure_passed: bool
    repaired: bool = False
    local_passed: bool | None = None
    global_passed: bool | None = None
    signature_passed: bool | None = None
    status: str = "failed"
    details: dict = field(default_factory=dict)

    def as_row(self) -> dict:
        return {
            "structure_passed": self.structure_passed,
            "repaired": self.repaired,
            "local_passed": self.local_passed,
            "global_passed": self.global_passed,
            "signature_passed": self.signature_passed,
            "status": self.status,
        }


def structure_ok(df: DataFrame, rules: Sequence[V.FieldRule]) -> bool:
    """True when no row violates the rules (stops at the first violating row)."""
    checked = V.with_violations(df, rules, "__v")
    return checked.filter(F.size("__v") > 0).limit(1).count() == 0


def repair_in_place(df: DataFrame, rules: Sequence[V.FieldRule], key: str) -> DataFrame:
    """The table with its rule fields repaired (other columns untouched, schema kept)."""
    fields = [r.field for r in rules if r.field in df.columns and r.field != key]
    fixed = R.repair_table(df.select(key, *fields), rules, key)
    out = []
    for f in df.schema.fields:
        if f.name in fields:
            out.append(F.col(f"f.{f.name}").cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f"d.`{f.name}`"))
    return df.alias("d").join(fixed.drop("valid", "rounds").alias("f"), key).select(*out)


def verify_dataset(
    original: DataFrame,
    marked: DataFrame,
    key: str,
    rules: Sequence[V.FieldRule],
    plan: MarkPlan,
    domain: DataFrame,
    secret: str,
    repaired_path: str | None = None,
    local_tolerance: float = LOCAL_TOLERANCE,
    threshold: float = SIGNATURE_THRESHOLD,
) -> tuple[Verdict, DataFrame]:
    """Structure, repair, local and adaptive global distortion and signature, in that order.

    A copy whose structure stays invalid after repair fails early.  Status is
    ``success`` when every stage passes without repair, ``repaired`` when they
    pass after one, else ``failed``.  Returns the verdict and the checked table.
    """
    spark = marked.sparkSession
    verdict = Verdict(structure_passed=structure_ok(marked, rules))
    checked = marked
    if not verdict.structure_passed:
        checked = repair_in_place(marked, rules, key)
        if repaired_path:
            checked.write.mode("overwrite").parquet(repaired_path)
            checked = spark.read.parquet(repaired_path)
        verdict.repaired = True
        if not structure_ok(checked, rules):
            return verdict, checked
    local = K.local_constraints(original, checked, [key], local_tolerance)
    verdict.local_passed = local.filter(~F.col("passed")).limit(1).count() == 0
    glob = K.adaptive_global_constraints(original, checked, [key], plan.gamma, len(plan.locators)).first()
    verdict.global_passed = bool(glob.passed)
    decoded = decode_signature(detect_votes(checked, plan, secret, domain), plan)
    sig = verify_signature(decoded, plan.signature, threshold).first()
    verdict.signature_passed = bool(sig.passed)
    verdict.details = {"modification_rate": glob.modification_rate, "tolerance": glob.tolerance, "bits_matched": sig.bits_matched}
    if verdict.local_passed and verdict.global_passed and verdict.signature_passed:
        verdict.status = "repaired" if verdict.repaired else "success"
    return verdict, checked


def enforce_constraints(
    original: DataFrame,
    marked: DataFrame,
    key: str,
    rules: Sequence[V.FieldRule],
    plan: MarkPlan,
    domain: DataFrame,
    secret: str,
    retries: int = 2,
    local_tolerance: float = LOCAL_TOLERANCE,
    threshold: float = SIGNATURE_THRESHOLD,
) -> tuple[list[tuple[int, str, bool | None]], DataFrame]:
    """Repair if invalid, else revert local and excess changes if over a limit, else verify and stop.

    A repair is applied to the original as well, so the distortion checks
    that follow measure what marking changed, not what repair changed, and a
    revert cannot bring back a value repair removed.  Every step's table is
    checkpointed to the shared folder, so a long loop keeps a short lineage
    and survives lost executors.  Returns the steps taken
    ``(attempt, action, signature_passed)`` and the final table.
    """
    steps: list[tuple[int, str, bool | None]] = []
    current = marked
    reference = original
    for attempt in range(1, retries + 2):
        if not structure_ok(current, rules):
            current = repair_in_place(current, rules, key).checkpoint(eager=True)
            reference = repair_in_place(reference, rules, key).checkpoint(eager=True)
            steps.append((attempt, "repair", None))
            continue
        local = K.local_constraints(reference, current, [key], local_tolerance)
        glob = K.adaptive_global_constraints(reference, current, [key], plan.gamma, len(plan.locators)).first()
        if local.filter(~F.col("passed")).limit(1).count() > 0 or not glob.passed:
            current = K.revert_local_violations(reference, current, [key], local_tolerance)
            current = K.revert_excess_changes(reference, current, key, float(glob.tolerance)).checkpoint(eager=True)
            steps.append((attempt, "revert", None))
            continue
        decoded = decode_signature(detect_votes(current, plan, secret, domain), plan)
        steps.append((attempt, "verify_signature", bool(verify_signature(decoded, plan.signature, threshold).first().passed)))
        break
    return steps, current
