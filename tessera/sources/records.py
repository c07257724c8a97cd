"""Hosted text files as line records, and the parsers that turn lines into rows.

Files arrive as a line table ``(file_id, line_no, raw)``.  Every parser here is
a column expression over one line (plus, for delimited files, the header line
of the same file joined in), so parsing runs in parallel over lines: a huge
file is split across many tasks like any other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Extensions handled by each reader (lower case).
READERS = {
    "csv": "csv",
    "tsv": "tsv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "geojson": "json",
    "txt": "text",
    "log": "text",
    "xml": "xml",
    "yaml": "yaml",
    "yml": "yaml",
    "abc": "header_records",
    "sqlite": "sqlite",
    "db": "sqlite",
    "sqlite3": "sqlite",
    "parquet": "parquet",
}

# Log line: date, time with milliseconds, level word, [source], message.
LOG_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3}) ([A-Za-z]+) \[([^\]]*)\] (.*)$"
# Separator candidates for format profiling, in tie-break order.
SEPARATORS = [",", "\t", "~", "|", ";", ":"]


def strip_cr(raw: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(raw, r"\r\z", "")


def strip_ws(raw: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(raw, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): re-delivered copies are identical, keep one."""
    return lines.dropDuplicates(["file_id", "line_no"])


def lines_of(files: DataFrame, lines: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Distinct lines of the listed files whose lower-cased extension is one of ``extensions``."""
    chosen = files.filter(F.lower("ext").isin([e.lower() for e in extensions])).select("file_id")
    return distinct_lines(lines.join(chosen, "file_id"))


def split_outside_quotes(line: Column, sep: str) -> Column:
    """Split on ``sep`` where an even number of double quotes follows; fields stay as written.

    The line is cut at its quotes, separators in the pieces outside quotes become
    a mark, and the joined pieces are cut at the mark: linear in the line's length.
    """
    mark = "\uffff"  # never a character of a text
    from_end = F.reverse(F.split(line, '"', -1))
    marked = F.transform(from_end, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(sep), F.lit(mark))).otherwise(p))
    return F.split(F.array_join(F.reverse(marked), '"'), mark, -1)


def split_quoted(line: Column, sep: str) -> Column:
    """Split on ``sep`` outside double quotes; unquote fields, undouble quotes, empty to null."""
    parts = split_outside_quotes(line, sep)
    return F.transform(
        parts,
        lambda p: F.when(p == "", F.lit(None)).otherwise(
            F.when(p.rlike('^".*"$'), F.regexp_replace(F.regexp_extract(p, '^"(.*)"$', 1), '""', '"')).otherwise(p)
        ),
    )


def split_plain(line: Column, sep: str) -> Column:
    """Split on ``sep`` with no quoting; empty fields become null."""
    sep_re = "\\" + sep if sep in "|.^$*+?()[]{}\\~" else sep
    parts = F.split(line, sep_re, -1)
    return F.transform(parts, lambda p: F.when(p == "", F.lit(None)).otherwise(p))


def zip_to_map(names: Column, values: Column) -> Column:
    """Map header names to values by position; missing values null, extras dropped, later names win."""
    entries = F.transform(names, lambda n, i: F.struct(n.alias("key"), F.get(values, i).alias("value")))
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(1))), lambda n: n == e["key"])
        | (i == F.size(names) - 1),
    )
    return F.map_from_entries(last_wins)


def header_records(lines: DataFrame, splitter) -> DataFrame:
    """``(file_id, line_no, fields)`` for delimited files: line 1 is the header of its file.

    Headers (one per file) are joined back to the data lines.
    """
    clean = lines.withColumn("line", strip_cr(F.col("raw")))
    headers = clean.filter(F.col("line_no") == 1).select("file_id", splitter(F.col("line")).alias("names"))
    data = clean.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_id")
    names = F.transform("names", lambda n: F.coalesce(n, F.lit("")))
    return joined.select("file_id", "line_no", zip_to_map(names, splitter(F.col("line"))).alias("fields"))


def parse_key_values(line: Column) -> Column:
    """``{k: "v", ...}`` text to a map of text values; parts without a colon are skipped, last key wins."""
    body = F.regexp_replace(F.regexp_replace(strip_ws(line), r"^\{", ""), r"\}$", "")
    parts = F.filter(F.split(body, ",", -1), lambda p: F.instr(p, ":") > 0)

    def unquote(x: Column) -> Column:
        t = F.trim(x)
        return F.regexp_replace(F.regexp_replace(t, r"^[\"']", ""), r"[\"']$", "")

    keys = F.transform(parts, lambda p: unquote(F.substring_index(p, ":", 1)))
    values = F.transform(parts, lambda p: unquote(p.substr(F.instr(p, ":") + 1, F.length(p))))
    return zip_to_map(keys, values)


def parse_log(line: Column) -> Column:
    """Struct (ts, level, source, message, parsed) of a trimmed log line; an impossible time is not parsed."""
    t = strip_ws(line)
    fits = t.rlike(LOG_PATTERN)

    def g(i: int) -> Column:
        return F.regexp_extract(t, LOG_PATTERN, i)

    seconds = g(6).cast("int") + g(7).cast("int") / F.lit(1000.0)
    ts = F.try_make_timestamp(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), g(4).cast("int"), g(5).cast("int"),
        seconds.cast("decimal(8,3)"), F.lit("UTC"),
    )
    ok = F.when(fits, ts.isNotNull()).otherwise(F.lit(False))
    return F.struct(
        F.when(ok, ts).alias("ts"),
        F.when(ok, g(8)).alias("level"),
        F.when(ok, g(9)).alias("source"),
        F.when(ok, g(10)).alias("message"),
        ok.alias("parsed"),
    )


PERSON_XML_SCHEMA = (
    "_Age long, _Gender string, _Income string, "
    "Work struct<Workclass:string,Occupation:string,HoursPerWeek:long>, "
    "Education struct<Level:string,EducationNum:long>, "
    "Financial struct<FinalWeight:long,CapitalGain:long,CapitalLoss:long>, "
    "_corrupt_record string"
)


def parse_person_xml(line: Column) -> Column:
    """A ``<Person>`` element as a struct; null when the line is not one well-formed Person."""
    t = strip_ws(line)
    x = F.from_xml(t, PERSON_XML_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    ok = t.rlike(r"^<Person[\s>/]") & x["_corrupt_record"].isNull() & (t != "")
    return F.when(ok, x)


def is_xml_element(line: Column) -> Column:
    """One well-formed element (any tag)."""
    t = strip_ws(line)
    x = F.from_xml(t, "_corrupt_record string", {"columnNameOfCorruptRecord": "_corrupt_record"})
    return t.rlike(r"^<[A-Za-z_][\w.\-]*[\s>/]") & t.rlike(r">$") & x["_corrupt_record"].isNull()


def is_json_object(line: Column) -> Column:
    """One JSON object and nothing after it; names may repeat."""
    # Parsers stop at the end of the first value, so the line is read as a field of an outer object.
    wrapped = F.from_json(F.concat(F.lit('[{"line":'), line, F.lit("}]")), "array<map<string,map<string,string>>>")
    one = F.get(wrapped, F.lit(0))
    return F.coalesce((F.size(wrapped) == 1) & (F.size(one) == 1) & one["line"].isNotNull(), F.lit(False))


def is_nested_json(line: Column) -> Column:
    """A JSON object or array holding at least one object or array value."""
    v = F.try_parse_json(line)
    s = F.schema_of_variant(v)
    top = s.startswith("OBJECT<") | s.startswith("ARRAY<")
    return F.coalesce(v.isNotNull() & top & (F.regexp_count(s, F.lit(r"OBJECT<|ARRAY<")) >= 2), F.lit(False))


def is_key_values(line: Column) -> Column:
    t = strip_ws(line)
    body = F.regexp_replace(F.regexp_replace(t, r"^\{", ""), r"\}$", "")
    parts = F.split(body, ",", -1)
    return t.startswith("{") & t.endswith("}") & F.forall(parts, lambda p: F.instr(p, ":") > 0)


def parse_with_function(
    lines: DataFrame, fn, schema: str, keys: Sequence[str] = ("file_id", "line_no")
) -> DataFrame:
    """Apply a record -> dict function to every line, in parallel over Arrow batches.

    ``schema`` names the fields the function returns.  A line whose call
    raises keeps its key with null fields and the error text in ``error``,
    so one bad line never fails the job.  The columns ``keys`` are carried
    through.
    """
    from pyspark.sql.types import StructType

    target = StructType.fromDDL(schema)
    names = [f.name for f in target.fields]
    out_schema = StructType([lines.schema[k] for k in keys] + target.fields).add("error", "string")

    def apply(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for *key, raw in pdf.itertuples(index=False, name=None):
                try:
                    got = fn(raw)
                    rows.append([*key, *[got.get(n) for n in names], None])
                except Exception as exc:
                    rows.append([*key, *[None for _ in names], f"{type(exc).__name__}: {exc}"])
            yield pd.DataFrame(rows, columns=[*keys, *names, "error"])

    return lines.select(*keys, "raw").mapInPandas(apply, out_schema)
