"""Jobs over the hosted file listing and the delivered text lines of those files."""

from __future__ import annotations

import json
import os
import sqlite3
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.profile import clean_name_expr
from tessera.sources import records as rec
from tessera.session import path_exists, qualified_path
from tessera.sources.tables import read_table

# Format priority when one file is picked per data set (lower is better).
FORMAT_PRIORITY = {
    "csv": 1,
    "json": 2,
    "xml": 3,
    "yaml": 4,
    "yml": 4,
    "db": 5,
    "sqlite": 5,
    "sqlite3": 5,
    "parquet": 6,
    "txt": 7,
    "log": 8,
}


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_files")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_records")


def _priority(fmt):
    m = F.create_map(*[x for k, v in FORMAT_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, fmt)


# ---------------------------------------------------------------- catalogue


def catalog(files: DataFrame) -> DataFrame:
    """One row per data set folder: its best file by format priority, outside ``.temp`` folders."""
    parts = F.split("path", "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    listed = files.select(
        F.element_at(parts, 2).alias("dataset"),
        F.trim("dataset_name").alias("dataset_name"),
        F.lower("ext").alias("format"),
        "path",
        "file_id",
        F.exists(folders, lambda s: s.endswith(".temp")).alias("temp"),
    )
    eligible = listed.filter(~F.col("temp")).withColumn("prio", _priority(F.col("format"))).filter(F.col("prio").isNotNull())
    best = eligible.groupBy("dataset").agg(
        F.min_by(
            F.struct("dataset_name", "format", "path", "file_id"),
            F.struct("prio", F.col("path").cast("binary").alias("p")),
        ).alias("b")
    )
    return best.select("dataset", "b.dataset_name", "b.format", "b.path", "b.file_id")


def catalog_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Hosted data sets, one preferred file each."""
    return catalog(_files(spark, root))


def pending(catalogue: DataFrame, runs: DataFrame, limit: int | None = None, excluded: Sequence[str] = ()) -> DataFrame:
    """Data sets still to mark: first ``limit`` by name, minus excluded and already verified ones."""
    chosen = catalogue.orderBy("dataset")
    if limit is not None:
        chosen = chosen.limit(limit)
    if excluded:
        chosen = chosen.filter(~F.col("dataset").isin(list(excluded)))
    done = runs.filter(F.lower(F.trim("status")).isin("success", "repaired")).select(
        F.lower(F.trim("dataset_name")).alias("__done")
    ).distinct()
    return chosen.join(done, F.lower(F.trim(chosen["dataset_name"])) == done["__done"], "left_anti")


def pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Data sets without a successful verification run."""
    return pending(catalog(_files(spark, root)), read_table(spark, root, "verify_runs"))


def scan_auto_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """The reader chosen for every listed file, and how many lines it delivered."""
    files = _files(spark, root)
    readers = F.create_map(*[x for k, v in rec.READERS.items() for x in (F.lit(k), F.lit(v))])
    counts = _lines(spark, root).groupBy("file_id").agg(F.count_distinct("line_no").alias("line_count"))
    out = files.select("file_id", F.element_at(readers, F.lower("ext")).alias("reader")).join(counts, "file_id", "left")
    return out.select(
        "file_id",
        "reader",
        F.when(F.col("reader").isNotNull(), F.lit("ok")).otherwise(F.lit("unknown_format")).alias("status"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )


# ---------------------------------------------------------------- line readers


def scan_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """CSV files as (file_id, line_no, map of header name to text value)."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["csv"])
    return rec.header_records(lines, lambda c: rec.split_quoted(c, ","))


def scan_tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tab-separated files as (file_id, line_no, map of header name to text value)."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["tsv"])
    return rec.header_records(lines, lambda c: rec.split_quoted(c, "\t"))


def scan_header_records(spark: SparkSession, root: str) -> DataFrame:
    """Tilde-separated ``.abc`` files as records keyed by their header line."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["abc"])
    return rec.header_records(lines, lambda c: rec.split_plain(c, "~"))


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """``.txt`` and ``.log`` files as one stripped record per line, blank lines kept."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["txt", "log"])
    return lines.select("file_id", "line_no", rec.strip_ws(F.col("raw")).alias("record"))


JSON_EVENT_SCHEMA = (
    "event_id bigint, user string, amount double, "
    "meta struct<device:string,geo:struct<town:string,zone:bigint>>, tags array<string>"
)


def json_lines(lines: DataFrame, schema: str = JSON_EVENT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parsed JSON-object lines and the lines set aside because they do not parse."""
    ok = rec.is_json_object(F.col("raw"))
    flagged = lines.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    good = flagged.filter("__ok").select("file_id", "line_no", F.from_json("raw", schema).alias("j")).select(
        "file_id", "line_no", "j.*"
    )
    bad = flagged.filter(~F.col("__ok")).select("file_id", "line_no", "raw")
    return good, bad


def scan_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """JSON-lines files as typed nested records; unparsable lines are written aside."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["json", "jsonl"])
    good, bad = json_lines(lines)
    from tessera.session import new_output_dir

    bad.write.mode("overwrite").parquet(os.path.join(new_output_dir(spark, "json-rejects"), "rejects"))
    return good


def xml_people(lines: DataFrame) -> DataFrame:
    """Well-formed ``<Person>`` lines as flat typed rows."""
    x = lines.select("file_id", "line_no", rec.parse_person_xml(F.col("raw")).alias("x")).filter(F.col("x").isNotNull())
    return x.select(
        "file_id",
        "line_no",
        F.col("x._Age").alias("age"),
        F.col("x._Gender").alias("gender"),
        F.col("x._Income").alias("income"),
        F.col("x.Work.Workclass").alias("workclass"),
        F.col("x.Work.Occupation").alias("occupation"),
        F.col("x.Work.HoursPerWeek").alias("hours_per_week"),
        F.col("x.Education.Level").alias("education_level"),
        F.col("x.Education.EducationNum").alias("education_num"),
        F.col("x.Financial.FinalWeight").alias("final_weight"),
        F.col("x.Financial.CapitalGain").alias("capital_gain"),
        F.col("x.Financial.CapitalLoss").alias("capital_loss"),
    )


def scan_xml_lines(spark: SparkSession, root: str) -> DataFrame:
    """XML files holding one Person element per line as flat rows."""
    return xml_people(rec.lines_of(_files(spark, root), _lines(spark, root), ["xml"]))


def _parse_yaml_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for pdf in batches:
        rows = []
        for file_id, text in zip(pdf["file_id"], pdf["text"]):
            try:
                doc = yaml.safe_load(text)
            except yaml.YAMLError as exc:
                rows.append((file_id, None, None, None, None, f"parse error: {str(exc).splitlines()[0]}"))
                continue
            if isinstance(doc, list):
                items = doc
            elif isinstance(doc, dict):
                items = list(doc.values())
            else:
                rows.append((file_id, None, None, None, None, f"top level is {type(doc).__name__}"))
                continue
            for i, item in enumerate(items):
                item = item if isinstance(item, dict) else {}
                size = item.get("size")
                rows.append(
                    (
                        file_id,
                        i,
                        None if item.get("name") is None else str(item.get("name")),
                        size if isinstance(size, int) and not isinstance(size, bool) else None,
                        None if item.get("town") is None else str(item.get("town")),
                        None,
                    )
                )
        yield pd.DataFrame(rows, columns=["file_id", "item_no", "name", "size", "town", "error"])


def yaml_items(lines: DataFrame) -> DataFrame:
    """Items of YAML files (list items, or mapping values) with a per-file error column.

    A YAML document only parses whole, so each file's lines are gathered into
    one text; files are parsed in parallel, one Python call per batch of files.
    """
    texts = lines.groupBy("file_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "raw"))), lambda s: s["raw"]), "\n"
        ).alias("text")
    )
    return texts.mapInPandas(
        _parse_yaml_files, "file_id bigint, item_no int, name string, size bigint, town string, error string"
    )


def scan_yaml_files(spark: SparkSession, root: str) -> DataFrame:
    """YAML files as one row per list item; failing files are reported aside."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["yaml", "yml"])
    items = yaml_items(lines)
    from tessera.session import new_output_dir

    folder = new_output_dir(spark, "yaml")
    items.write.mode("overwrite").parquet(os.path.join(folder, "items"))
    items = spark.read.parquet(os.path.join(folder, "items"))
    items.filter(F.col("error").isNotNull()).select("file_id", "error").write.mode("overwrite").parquet(
        os.path.join(folder, "errors")
    )
    return items.filter(F.col("error").isNull()).drop("error")


def _read_sqlite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            # The file's bytes are opened as an in-memory database: no scratch
            # file on the executor's disk.
            con = sqlite3.connect(":memory:")
            try:
                con.deserialize(bytes(content))
                tables = con.execute(
                    "SELECT name FROM sqlite_master WHERE type='table' AND name NOT LIKE 'sqlite_%' ORDER BY rowid"
                ).fetchall()
                if not tables:
                    rows.append((path, None, None, "no user table"))
                    continue
                table = tables[0][0]
                cur = con.execute(f'SELECT * FROM "{table}"')
                names = [d[0] for d in cur.description]
                before = len(rows)
                for values in cur:
                    rows.append((path, table, json.dumps(dict(zip(names, values)), default=str), None))
                if len(rows) == before:
                    rows.append((path, table, None, None))
            except sqlite3.Error as exc:
                rows.append((path, None, None, f"sqlite error: {exc}"))
            finally:
                con.close()
        yield pd.DataFrame(rows, columns=["path", "table_name", "record", "error"])


def scan_sqlite(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Records of the first user table of each SQLite file, as JSON text, one row per record.

    Files are read as binary blobs by Spark, so many files load in parallel;
    each is opened with the standard library on the executor.
    """
    if not paths:
        return spark.createDataFrame([], "path string, table_name string, record string, error string")
    blobs = spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    return blobs.mapInPandas(_read_sqlite, "path string, table_name string, record string, error string")


def scan_sqlite_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed SQLite files found below the data folder, read as JSON records; absent files are reported.

    ``status`` is present or missing.  A present file yields one row per
    record of its first user table, one row with a null record when that table
    is empty, or one row with an error (unreadable, no user table, or a
    zero-byte file, which Spark's file scan skips).
    """
    files = _files(spark, root).filter(F.lower("ext").isin("sqlite", "db", "sqlite3")).select("file_id", "path")
    # The listing of SQLite files is file metadata: one existence check per listed file.
    listed = files.collect()
    status_rows = []
    for r in listed:
        full = os.path.join(root, r.path)
        found = path_exists(spark, full)
        status_rows.append((r.file_id, r.path, qualified_path(spark, full) if found else None, "present" if found else "missing"))
    status = spark.createDataFrame(status_rows, "file_id bigint, path string, full_path string, status string")
    records = scan_sqlite(spark, [full for *_, full, st in status_rows if st == "present"])
    joined = status.join(records.withColumnRenamed("path", "full_path"), "full_path", "left")
    empty_file = (F.col("status") == "present") & F.col("table_name").isNull() & F.col("error").isNull()
    return joined.select(
        "file_id",
        "path",
        "status",
        "table_name",
        "record",
        F.when(empty_file, F.lit("empty file")).otherwise(F.col("error")).alias("error"),
    )


def parquet_records(df: DataFrame, key: str) -> DataFrame:
    """Each row rendered as one JSON object (structs nested, arrays as arrays)."""
    return df.select(key, F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("record"))


def scan_parquet_records(spark: SparkSession, root: str) -> DataFrame:
    """Person records rendered as JSON text, all rows."""
    return parquet_records(read_table(spark, root, "census_people"), "person_id")


# ---------------------------------------------------------------- record parsers


def parse_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Brace-wrapped key-value lines of ``.txt`` files as maps of text values."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["txt"])
    kept = lines.filter(rec.strip_ws(F.col("raw")) != "")
    return kept.select("file_id", "line_no", rec.parse_key_values(F.col("raw")).alias("fields"))


ABC_FIELDS = ["timestamp", "public_transport_usage", "traffic_flow", "weather_conditions", "event", "temperature"]


def parse_delimited(lines: DataFrame, names: Sequence[str], sep: str = "~", keep_text: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Data lines split into named columns typed by content: integer, else double, else text.

    The typing decision needs every value, so it is one aggregate over all
    lines (one row reaches the driver) before the typed projection.
    """
    clean = lines.withColumn("line", rec.strip_cr(F.col("raw")))
    data = clean.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parts = data.select("file_id", "line_no", rec.split_plain(F.col("line"), sep).alias("v"))
    cols = parts.select("file_id", "line_no", *[F.get(F.col("v"), i).alias(n) for i, n in enumerate(names)])
    ints = {n: F.col(n).rlike(r"^[+-]?\d+$") for n in names}
    nums = {n: F.col(n).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") for n in names}
    flags = cols.agg(
        *[F.count_if(F.col(n).isNotNull() & ~ints[n]).alias(f"ni_{n}") for n in names],
        *[F.count_if(F.col(n).isNotNull() & ~nums[n]).alias(f"nn_{n}") for n in names],
        *[F.count(F.col(n)).alias(f"c_{n}") for n in names],
    ).collect()[0]
    out = []
    for n in names:
        if n in keep_text or flags[f"c_{n}"] == 0:
            out.append(F.col(n))
        elif flags[f"ni_{n}"] == 0:
            out.append(F.when(ints[n], F.col(n).try_cast("long")).alias(n))
        elif flags[f"nn_{n}"] == 0:
            out.append(F.when(nums[n], F.col(n).try_cast("double")).alias(n))
        else:
            out.append(F.col(n))
    return cols.select("file_id", "line_no", *out)


def parse_delimited_records(spark: SparkSession, root: str) -> DataFrame:
    """Tilde-separated records zipped with their header and typed by content."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["abc"])
    return parse_delimited(lines, ABC_FIELDS)


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines parsed into time, level, source and message, with a parsed flag."""
    lines = rec.lines_of(_files(spark, root), _lines(spark, root), ["log"])
    return log_rows(lines)


def log_rows(lines: DataFrame) -> DataFrame:
    p = lines.select("file_id", "line_no", rec.parse_log(F.col("raw")).alias("p"))
    return p.select("file_id", "line_no", "p.ts", "p.level", "p.source", "p.message", "p.parsed")


def clean_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header names of CSV and TSV files, unique within each file."""
    files = _files(spark, root).filter(F.lower("ext").isin("csv", "tsv")).select("file_id", F.lower("ext").alias("ext"))
    headers = _lines(spark, root).filter(F.col("line_no") == 1).dropDuplicates(["file_id", "line_no"]).join(files, "file_id")
    names = headers.select(
        "file_id",
        F.posexplode(
            F.when(F.col("ext") == "tsv", F.split(rec.strip_cr(F.col("raw")), "\t", -1)).otherwise(
                F.split(rec.strip_cr(F.col("raw")), ",", -1)
            )
        ).alias("position", "raw_name"),
    )
    cleaned = names.withColumn("base", clean_name_expr(F.col("raw_name")))
    cleaned = cleaned.withColumn(
        "base", F.when(F.col("base") == "", F.concat(F.lit("unnamed_"), F.col("position").cast("string"))).otherwise(F.col("base"))
    )
    # One file's header names: a window over a handful of rows per (file, name).
    w = Window.partitionBy("file_id", "base").orderBy("position")
    k = F.row_number().over(w) - 1
    return cleaned.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        F.when(k == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), k.cast("string"))).alias("clean_name"),
    )


# ---------------------------------------------------------------- format profiling


def sample_record(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One seeded pseudo-random line per hosted file."""
    lines = _lines(spark, root)
    h = F.xxhash64(F.lit(seed), "file_id", "line_no")
    pick = lines.groupBy("file_id").agg(F.min_by(F.struct("line_no", "raw"), F.struct(h.alias("h"), F.col("line_no"))).alias("s"))
    return pick.select("file_id", "s.line_no", "s.raw")


def profile_format(spark: SparkSession, root: str) -> DataFrame:
    """Per file: likely separator character with its mean and variance, and shares of nested and tagged lines."""
    lines = rec.distinct_lines(_lines(spark, root)).withColumn("line", rec.strip_cr(F.col("raw")))
    lines = lines.filter(F.trim(F.col("line")) != "")
    counts = [F.regexp_count(F.col("line"), F.lit("\\t" if s == "\t" else "\\" + s if s in "|" else s)) for s in rec.SEPARATORS]
    trimmed = F.trim(F.col("line"))
    agg = lines.groupBy("file_id").agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(counts)],
        *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(counts)],
        F.avg(rec.is_nested_json(F.col("line")).cast("double")).alias("nested_share"),
        F.avg((trimmed.startswith("<") & trimmed.endswith(">")).cast("double")).alias("tagged_share"),
    )
    cands = F.array(
        *[
            F.struct(
                F.col(f"v{i}").alias("var"),
                (-F.col(f"m{i}")).alias("neg_mean"),
                F.lit(i).alias("order"),
                F.lit(s).alias("name"),
                F.col(f"m{i}").alias("mean"),
            )
            for i, s in enumerate(rec.SEPARATORS)
        ]
    )
    best = F.array_min(F.filter(cands, lambda c: c["mean"] >= 1))
    return agg.select(
        "file_id",
        best["name"].alias("separator"),
        best["mean"].alias("separator_mean"),
        best["var"].alias("separator_variance"),
        "nested_share",
        "tagged_share",
    )


PARSERS = ["csv", "tsv", "json", "xml", "key_values", "log", "header_records"]


def _field_count(line, sep: str, quoted: bool):
    return F.size(rec.split_quoted(line, sep) if quoted else rec.split_plain(line, sep))


def select_parser(spark: SparkSession, root: str) -> DataFrame:
    """Per file: the declared parser that parses the largest share of its lines."""
    lines = rec.distinct_lines(_lines(spark, root)).withColumn("line", rec.strip_cr(F.col("raw")))
    firsts = lines.filter(F.col("line_no") == 1).select(
        "file_id",
        _field_count(F.col("line"), ",", True).alias("h_csv"),
        _field_count(F.col("line"), "\t", True).alias("h_tsv"),
        _field_count(F.col("line"), "~", True).alias("h_abc"),
    )
    body = lines.filter(F.trim(F.col("line")) != "").join(firsts, "file_id", "left")
    l = F.col("line")
    ok = {
        "csv": (_field_count(l, ",", True) >= 2) & (_field_count(l, ",", True) == F.col("h_csv")),
        "tsv": (_field_count(l, "\t", True) >= 2) & (_field_count(l, "\t", True) == F.col("h_tsv")),
        "json": rec.is_json_object(l),
        "xml": rec.is_xml_element(l),
        "key_values": rec.is_key_values(l),
        "log": rec.parse_log(l)["parsed"],
        "header_records": (_field_count(l, "~", True) >= 2) & (_field_count(l, "~", True) == F.col("h_abc")),
    }
    agg = body.groupBy("file_id").agg(
        *[F.avg(F.coalesce(ok[p], F.lit(False)).cast("double")).alias(p) for p in PARSERS]
    )
    cands = F.array(*[F.struct((-F.col(p)).alias("neg"), F.lit(i).alias("order"), F.lit(p).alias("parser"), F.col(p).alias("rate")) for i, p in enumerate(PARSERS)])
    best = F.array_min(cands)
    return agg.select(
        "file_id",
        F.when(best["rate"] > 0, best["parser"]).alias("parser"),
        best["rate"].alias("success_rate"),
    )


CONTEXTS = {"csv": "csv", "tsv": "csv", "json": "json", "jsonl": "json", "txt": "log", "log": "log"}


def separator_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per file: line-end counts in the raw text against parsed rows, within a tolerance."""
    files = _files(spark, root).select("file_id", F.lower("ext").alias("ext"))
    ctx = F.create_map(*[x for k, v in CONTEXTS.items() for x in (F.lit(k), F.lit(v))])
    lines = rec.distinct_lines(_lines(spark, root)).join(files, "file_id", "left")
    lines = lines.withColumn("context", F.coalesce(F.element_at(ctx, F.col("ext")), F.lit("other")))
    blank = F.trim(F.regexp_replace("raw", r"[\r\n]", "")) == ""
    agg = lines.groupBy("file_id", "context", "ext").agg(
        F.count_if(~blank).alias("nonblank"),
        F.sum(F.regexp_count("raw", F.lit("\n")) + 1).alias("lf_count"),
        F.sum(F.regexp_count(F.concat("raw", F.lit("\n")), F.lit("\r\n"))).alias("crlf_all"),
    )
    header = F.when(F.col("ext").isin("csv", "tsv", "abc"), F.lit(1)).otherwise(F.lit(0))
    rows = F.greatest(F.col("nonblank") - header, F.lit(0))
    staged = agg.select(
        "file_id",
        "context",
        rows.cast("long").alias("rows"),
        F.col("lf_count").cast("long").alias("lf_count"),
        F.when(F.col("context") == "log", F.col("crlf_all")).cast("long").alias("crlf_count"),
    )
    tol = F.greatest(F.lit(2), F.floor(F.lit(0.1) * F.col("rows"))).cast("long")
    lf_ok = F.abs(F.col("lf_count") - F.col("rows")) <= tol
    crlf_ok = F.abs(F.greatest(F.lit(0), F.col("crlf_count") - 1) - F.col("rows")) <= tol
    return staged.select(
        "file_id",
        "context",
        "rows",
        "lf_count",
        "crlf_count",
        tol.alias("tolerance"),
        F.when(F.col("context") == "log", lf_ok & crlf_ok).otherwise(lf_ok).alias("passed"),
    )


# ---------------------------------------------------------------- sinks


def write_csv_copy(spark: SparkSession, root: str) -> DataFrame:
    """Readings written as CSV with a header to a fresh folder, and read back with their schema."""
    from tessera.session import new_output_dir
    from tessera.sources.sinks import read_csv, write_csv

    readings = read_table(spark, root, "sensor_readings")
    folder = os.path.join(new_output_dir(spark, "csv-copy"), "readings")
    write_csv(readings, folder)
    return read_csv(spark, folder, readings.schema)


# DuckDB statement of the reader chosen per listed file and its delivered line count.
SCAN_AUTO_SQL = """
SELECT f.file_id,
       CASE lower(ext)
         WHEN 'csv' THEN 'csv' WHEN 'tsv' THEN 'tsv'
         WHEN 'json' THEN 'json' WHEN 'jsonl' THEN 'json' WHEN 'ndjson' THEN 'json' WHEN 'geojson' THEN 'json'
         WHEN 'txt' THEN 'text' WHEN 'log' THEN 'text' WHEN 'xml' THEN 'xml'
         WHEN 'yaml' THEN 'yaml' WHEN 'yml' THEN 'yaml' WHEN 'abc' THEN 'header_records'
         WHEN 'sqlite' THEN 'sqlite' WHEN 'db' THEN 'sqlite' WHEN 'sqlite3' THEN 'sqlite'
         WHEN 'parquet' THEN 'parquet' END AS reader,
       CASE WHEN lower(ext) IN ('csv','tsv','json','jsonl','ndjson','geojson','txt','log','xml','yaml','yml','abc',
                                'sqlite','db','sqlite3','parquet') THEN 'ok' ELSE 'unknown_format' END AS status,
       coalesce(c.n, 0) AS line_count
FROM dataset_files f
LEFT JOIN (SELECT file_id, count(DISTINCT line_no) AS n FROM raw_records GROUP BY file_id) c USING (file_id)
"""

# DuckDB statement of one preferred file per hosted data set.
CATALOG_DATASETS_SQL = """
WITH listed AS (
  SELECT split_part(path, '/', 2) AS dataset, trim(dataset_name) AS dataset_name, lower(ext) AS format, path, file_id,
         CASE lower(ext) WHEN 'csv' THEN 1 WHEN 'json' THEN 2 WHEN 'xml' THEN 3 WHEN 'yaml' THEN 4 WHEN 'yml' THEN 4
           WHEN 'db' THEN 5 WHEN 'sqlite' THEN 5 WHEN 'sqlite3' THEN 5 WHEN 'parquet' THEN 6 WHEN 'txt' THEN 7
           WHEN 'log' THEN 8 END AS prio
  FROM dataset_files
  WHERE NOT list_bool_or(list_transform(string_split(path, '/')[1:-1], lambda s: s LIKE '%.temp'))
)
SELECT dataset, arg_min(dataset_name, (prio, path)) AS dataset_name, arg_min(format, (prio, path)) AS format,
       arg_min(path, (prio, path)) AS path, arg_min(file_id, (prio, path)) AS file_id
FROM listed WHERE prio IS NOT NULL GROUP BY dataset
"""

# DuckDB statement of stripped text records of .txt and .log files.
SCAN_TEXT_LINES_SQL = """
SELECT DISTINCT r.file_id, r.line_no, regexp_replace(r.raw, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS record
FROM raw_records r JOIN dataset_files f USING (file_id)
WHERE lower(f.ext) IN ('txt', 'log')
"""

# DuckDB statement of parsed log lines (UTC times with milliseconds).
PARSE_LOG_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT r.file_id, r.line_no, regexp_replace(r.raw, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t
  FROM raw_records r JOIN dataset_files f USING (file_id) WHERE lower(f.ext) = 'log'
), m AS (
  SELECT *, regexp_matches(t, '^(\\d{4})-(\\d{2})-(\\d{2}) (\\d{2}):(\\d{2}):(\\d{2}),(\\d{3}) ([A-Za-z]+) \\[([^\\]]*)\\] (.*)$') AS ok
  FROM l
)
SELECT file_id, line_no,
       CASE WHEN ok THEN make_timestamp(
         CAST(substr(t, 1, 4) AS BIGINT), CAST(substr(t, 6, 2) AS BIGINT), CAST(substr(t, 9, 2) AS BIGINT),
         CAST(substr(t, 12, 2) AS BIGINT), CAST(substr(t, 15, 2) AS BIGINT),
         CAST(substr(t, 18, 2) AS DOUBLE) + CAST(substr(t, 21, 3) AS DOUBLE) / 1000.0) END AS ts,
       CASE WHEN ok THEN regexp_extract(t, '^\\S+ \\S+ ([A-Za-z]+) ', 1) END AS level,
       CASE WHEN ok THEN regexp_extract(t, '^\\S+ \\S+ [A-Za-z]+ \\[([^\\]]*)\\] ', 1) END AS source,
       CASE WHEN ok THEN regexp_extract(t, '^\\S+ \\S+ [A-Za-z]+ \\[[^\\]]*\\] (.*)$', 1) END AS message,
       ok AS parsed
FROM m
"""
