"""Secret scans over document versions with a ledger of blobs, with built-in functions only.

A version's text is addressed by its SHA-256.  The ledger holds, for every blob
and version of a rule, what was found; a scan reads only pairs that the ledger
lacks and then joins the findings back to every path with that content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import join_hot, save
from tessera.session import path_exists, shared_dir
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap.

    With ``lead``, a pattern for what stands before the secret itself, matches
    whose rest is shorter than ``least`` characters are dropped.  A change of a
    rule needs a new ``version``; the ledger then counts every blob as unseen.
    """

    name: str
    pattern: str
    lead: str = ""
    least: int = 0
    version: int = 1


# Runs of one character class are matched with their least length: a run that is too short has no match inside.
RULES = (
    Rule(
        "assign",
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?""",
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

FINDING = "array<struct<rule:string,start:long,end:long>>"


def _pieces(text: Column, rule: Rule) -> Column:
    """Lengths of the gaps before matches and of the matches, and whether each match counts."""
    gaps = F.split(text, rule.pattern, -1)
    matches = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    return F.zip_with(
        matches, F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))),
        lambda m, gap: F.struct(
            F.length(gap).alias("gap"), F.length(m).alias("length"),
            (F.length(F.regexp_replace(m, rule.lead, "")) >= rule.least if rule.lead else F.lit(True)).alias("counts"),
        ),
    )


def scan_versions(
    df: DataFrame, path_col: str = "doc_id", text_col: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per version: its path, ``blob`` and ``findings`` (rule, start, end), sorted by start.

    Positions count code points, the end is exclusive.  ``ledger`` names the
    ledger's folder, which is made if it is missing; without one, a new ledger
    starts below ``spark.checkpoint.dir``.  Null texts count as empty.  Repeated
    rows and paths are versions of their own; equal texts are scanned once.
    """
    spark = df.sparkSession
    ledger = ledger or f"{shared_dir(spark).rstrip('/')}/llm/ledger-{uuid.uuid4().hex[:12]}"
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    versions = df.select(F.col(f"`{path_col}`").alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    addressed = save(versions.drop("text"), "versions")
    wanted = (
        addressed.groupBy("blob").agg(F.min("path").alias("path"))
        .withColumn("rule", F.explode(F.array(*[F.struct(F.lit(r.name).alias("name"), F.lit(r.version).alias("version")) for r in rules])))
        .select("blob", "path", "rule.name", "rule.version")
    )
    if path_exists(spark, ledger):
        wanted = wanted.join(spark.read.parquet(ledger).select("blob", "name", "version"), ["blob", "name", "version"], "left_anti")
    unseen = save(wanted.groupBy("blob", "path").agg(F.collect_set("name").alias("todo")), "unseen")
    scanned = (
        versions.join(unseen.withColumnRenamed("blob", "__blob").withColumnRenamed("path", "__path"),
                      F.col("path").eqNullSafe(F.col("__path")) & (F.col("blob") == F.col("__blob")))
        .select("blob", F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("name"), F.lit(r.version).alias("version"),
                     F.array_contains("todo", r.name).alias("open"),
                     F.when(F.array_contains("todo", r.name), _pieces(F.col("text"), r)).alias("pieces"))
            for r in rules
        ])).alias("r"))
        .select("blob", "r.*").filter("open")
        .select("blob", "name", "version", F.posexplode_outer("pieces").alias("at", "piece"))
        .dropDuplicates(["blob", "name", "version", "at"])
    )
    so_far = Window.partitionBy("blob", "name", "version").orderBy("at")
    end = F.sum(F.col("piece.gap") + F.col("piece.length")).over(so_far)
    spans = scanned.withColumn("end", end).withColumn("start", end - F.col("piece.length"))
    spans.groupBy("blob", "name", "version").agg(
        F.array_sort(F.collect_list(F.when(F.col("piece.counts"), F.struct("start", "end")))).alias("spans")
    ).write.mode("append").parquet(ledger)

    current = F.lit(False)
    for r in rules:
        current = current | ((F.col("name") == r.name) & (F.col("version") == r.version))
    found = (
        spark.read.parquet(ledger).filter(current & (F.size("spans") > 0))
        .select("blob", F.explode(F.transform("spans", lambda s: F.struct(F.col("name").alias("rule"), s["start"].alias("start"), s["end"].alias("end")))).alias("f"))
        # Two scans at once may both have added a blob; its findings are the same and count once.
        .groupBy("blob").agg(F.collect_set("f").alias("findings"))
    )
    order = F.array(*[F.lit(r.name) for r in rules])
    by_start = F.array_sort(F.transform("findings", lambda f: F.struct(f["start"], F.array_position(order, f["rule"]), f["end"], f["rule"].alias("rule"))))
    tidy = F.transform(by_start, lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end")))
    return join_hot(addressed, found.select("blob", tidy.alias("findings")), ["blob"], "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three general rules, and the spans of all rules as text."""
    found = scan_versions(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    general = ("assign", "access", "hex")
    base = F.filter("findings", lambda f: f["rule"].isin(*general))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter(F.col("findings.rule"), F.lit(name).eqNullSafe)).cast("long").alias(f"n_{name}") for name in general],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
