"""Parse records with a caller's own function or XML schema and set failed records aside."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tessera.session import new_output_dir
from tessera.sources.records import parse_with_function

# Options that return XML text as it was written.
XML_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false", "nullValue": "\uffff"}


def set_aside(results: DataFrame, name: str) -> DataFrame:
    """Write parse results once, those with an ``error`` to a folder of their own, and add ``parsed``.

    The folder ``parsed=false`` holds the failed records with their errors.
    """
    spark = results.sparkSession
    folder = new_output_dir(spark, name)
    flagged = results.withColumn("parsed", F.col("error").isNull())
    flagged.write.partitionBy("parsed").parquet(folder)
    return spark.read.schema(results.schema.add("parsed", BooleanType())).parquet(folder)


def parse_records(records: DataFrame, parser: Callable[[str], dict], schema: str, keys: Sequence[str]) -> DataFrame:
    """``keys``, the fields of ``schema``, ``error`` and ``parsed`` for the text in ``raw`` of every record.

    ``parser`` maps a record's text to named values; an error that it raises
    fails its record only.
    """
    return set_aside(parse_with_function(records, parser, schema, keys), "own-parser")


def xml_record(text: Column, element: str, schema: str) -> Column:
    """One XML element of the given name as a struct; null when the text is not that.

    Attributes are fields with a leading underscore, repeated children are arrays.
    ``_corrupt_record`` holds the text of an element that is not well formed.
    """
    name = F.regexp_extract(text, r"^\s*(?:<\?xml[^>]*\?>\s*)?<([^\s/>]+)", 1)
    return F.when(name == element, F.from_xml(text, f"{schema}, _corrupt_record string", XML_OPTIONS))


def parse_xml_records(records: DataFrame, element: str, schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """``keys``, the typed ``record``, ``error`` (the text of a malformed record) and ``parsed``."""
    # Parsed in a projection of its own: in one with the fields taken from it, every field would parse the text again.
    parsed = records.select(*keys, "raw", xml_record(F.col("raw"), element, schema).alias("__xml"))
    record = F.when(F.col("__xml._corrupt_record").isNull(), F.col("__xml").dropFields("_corrupt_record"))
    rows = parsed.select(*keys, "raw", record.alias("record"))
    error = F.when(F.col("record").isNull(), F.concat(F.lit(f"not a well-formed {element}: "), F.coalesce("raw", F.lit(""))))
    return set_aside(rows.select(*keys, "record", error.alias("error")), "own-xml")
