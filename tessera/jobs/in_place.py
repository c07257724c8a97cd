"""Mark JSON, XML and log files in place: each line keeps its format, and only the marked value differs."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.marking import reading_plan
from tessera.operators import domains as dom
from tessera.operators.detect import decode_signature, detect_votes, verify_signature
from tessera.operators.embed import embed
from tessera.plans.plan import DEFAULT_KEY, MarkPlan
from tessera.session import new_output_dir
from tessera.sources import positions
from tessera.sources import records as rec
from tessera.sources.sinks import read_lines, write_lines
from tessera.sources.tables import read_table

# The value that may change in files of each extension.
CARRIERS = {"json": "amount", "jsonl": "amount", "xml": "final_weight", "log": "milliseconds"}


def locate_values(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines of files that can carry a mark: file_id, line_no, raw, ``carrier``, ``place``, ``value`` and ``locator``.

    The value is null where a line does not parse, or where the text at the place found is
    not the value that the parser reads; such lines are never changed.
    """
    carrier = F.element_at(F.create_map(*[F.lit(x) for pair in CARRIERS.items() for x in pair]), F.lower("ext"))
    chosen = files.select("file_id", carrier.alias("carrier")).filter("carrier is not null").distinct()
    rows = rec.distinct_lines(lines.select("file_id", "line_no", "raw").join(chosen, "file_id"))
    raw, kind = F.col("raw"), F.col("carrier")
    place = (
        F.when(kind == "amount", positions.json_value(raw, "amount"))
        .when(kind == "final_weight", positions.xml_text(raw, "Financial", "FinalWeight"))
        .otherwise(positions.log_milliseconds(raw))
    )
    read = (
        F.when(kind == "amount", F.when(rec.is_json_object(raw), F.from_json(raw, "amount double")["amount"]))
        .when(kind == "final_weight", rec.parse_person_xml(raw)["Financial"]["FinalWeight"].cast("double"))
        .otherwise(F.when(rec.parse_log(raw)["parsed"], positions.log_milliseconds(raw)["text"].try_cast("double")))
    )
    return rows.withColumn("place", place).withColumn("read", read).select(
        "file_id", "line_no", "raw", "carrier", "place",
        F.when(F.col("place.text").try_cast("double") == F.col("read"), F.col("read")).alias("value"),
        F.concat_ws(":", "file_id", "line_no").alias("locator"))


def _of_carrier(located: DataFrame, plan: MarkPlan, carrier: str) -> tuple[DataFrame, MarkPlan]:
    """Lines with one carrier, their value named like it, and the plan for them."""
    return located.filter(F.col("carrier") == carrier).withColumn(carrier, F.col("value")), replace(plan, locators=("locator",), carriers=(carrier,))


def mark_lines(located: DataFrame, plan: MarkPlan, key: str, domain: DataFrame) -> DataFrame:
    """``(file_id, line_no, raw)`` with marked values, each written as the smallest text that a line has for it."""
    texts = located.filter("value is not null").groupBy(F.col("carrier"), F.col("value").alias("new")).agg(F.min("place.text").alias("written"))
    parts = []
    for carrier in dict.fromkeys(CARRIERS.values()):
        rows, own = _of_carrier(located, plan, carrier)
        parts.append(embed(rows, own, key, domain).withColumn("new", F.when(F.col(carrier) != F.col("value"), F.col(carrier))).drop(carrier))
    marked = reduce(DataFrame.unionByName, parts)
    # Unchanged lines need no text and stay out of the join.
    changed = marked.filter("new is not null").join(texts, ["carrier", "new"]).select(
        "file_id", "line_no", positions.put(F.col("raw"), F.col("place"), F.col("written")).alias("raw"))
    return changed.union(marked.filter("new is null").select("file_id", "line_no", "raw"))


def detect_in_lines(located: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, threshold: float = 0.9) -> DataFrame:
    """The verdict of detection, from the votes of all formats together."""
    votes = []
    for carrier in dict.fromkeys(CARRIERS.values()):
        rows, own = _of_carrier(located, plan, carrier)
        votes.append(detect_votes(rows, own, key, domain))
    summed = reduce(DataFrame.unionByName, votes).groupBy("bit_pos").agg(F.sum("votes0").alias("votes0"), F.sum("votes1").alias("votes1"))
    return verify_signature(decode_signature(summed, plan), plan.signature, threshold)


def mark_files_in_place(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all JSON, XML and log files after marking; the written files are read back and the verdict saved beside them."""
    plan, files = reading_plan(spark, root, 1), read_table(spark, root, "dataset_files")
    folder = new_output_dir(spark, "in-place")
    located = locate_values(files, read_table(spark, root, "raw_records")).checkpoint(eager=True)
    carriers = list(dict.fromkeys(CARRIERS.values()))
    values = located.select(*[F.when(F.col("carrier") == c, F.col("value")).alias(c) for c in carriers])
    domain = dom.save_domain(dom.build_domain(values, carriers, plan.delta), os.path.join(folder, "domain"))
    marked = mark_lines(located, plan, DEFAULT_KEY, domain).checkpoint(eager=True)
    write_lines(marked, os.path.join(folder, "files"))
    written = locate_values(files, read_lines(spark, os.path.join(folder, "files")))
    detect_in_lines(written, plan, DEFAULT_KEY, domain).write.json(os.path.join(folder, "verdict"))
    return marked
