"""End-to-end pipelines over hosted files: ingest, mark one data set, mark CSV files in place."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.density import gamma_column
from tessera.functions.hashing import draws, keyed_hash
from tessera.jobs import files as fj
from tessera.jobs.marking import _domain_from_values
from tessera.operators import domains as dom
from tessera.operators import profile as prof
from tessera.operators import selection as sel
from tessera.operators.detect import decode_signature, detect_votes, usable_hits, verify_signature
from tessera.operators.embed import embed, signature_char
from tessera.plans.plan import DEFAULT_KEY, DEFAULT_SIGNATURE, MarkPlan, save_plan
from tessera.session import new_output_dir
from tessera.sources import records as rec
from tessera.sources.folder import AT_ONCE
from tessera.sources.sinks import patch_lines, write_lines
from tessera.sources.tables import read_table

DELTA = 0.01
# Usable hits that a signature bit should get, and the least share of a carrier's hits that can be used.
HITS_PER_BIT, CARRIER_MIN_USABLE = 10, 0.5
REPORT = (
    "dataset string, rows bigint, verdict string, carriers array<string>, gamma bigint, "
    "bits_total int, bits_matched int, passed boolean"
)


def _dataset_of_file(files: DataFrame) -> DataFrame:
    return files.select("file_id", F.element_at(F.split("path", "/"), 2).alias("dataset"), F.lower("ext").alias("ext"))


def parsed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every hosted text line parsed by its extension's reader.

    Output ``(file_id, line_no, fields map<string,string>, ok)``; ``ok`` is
    false for lines the reader could not parse (blank lines are skipped).
    """
    def of(exts):
        return rec.lines_of(files, lines, exts)

    def as_map(struct_col):
        return F.from_json(F.to_json(struct_col), "map<string,string>")

    parts = []
    for ext, sep in (("csv", ","), ("tsv", "\t")):
        splitter = (lambda c, s=sep: rec.split_quoted(c, s))
        parts.append(rec.header_records(of([ext]), splitter).withColumn("ok", F.lit(True)))
    parts.append(rec.header_records(of(["abc"]), lambda c: rec.split_plain(c, "~")).withColumn("ok", F.lit(True)))
    j = of(["json", "jsonl", "ndjson", "geojson"]).filter(rec.strip_ws(F.col("raw")) != "")
    ok = F.coalesce(rec.is_json_object(F.col("raw")), F.lit(False))
    parts.append(j.select("file_id", "line_no", F.when(ok, F.from_json("raw", "map<string,string>")).alias("fields"), ok.alias("ok")))
    x = of(["xml"]).filter(rec.strip_ws(F.col("raw")) != "")
    px = rec.parse_person_xml(F.col("raw"))
    parts.append(x.select("file_id", "line_no", F.when(px.isNotNull(), as_map(px.dropFields("_corrupt_record"))).alias("fields"), px.isNotNull().alias("ok")))
    t = of(["txt"]).filter(rec.strip_ws(F.col("raw")) != "")
    kv = rec.is_key_values(F.col("raw"))
    parts.append(t.select("file_id", "line_no", F.when(kv, rec.parse_key_values(F.col("raw"))).alias("fields"), kv.alias("ok")))
    lg = of(["log"]).filter(rec.strip_ws(F.col("raw")) != "")
    pl = rec.parse_log(F.col("raw"))
    parts.append(lg.select("file_id", "line_no", F.when(pl["parsed"], as_map(pl.dropFields("parsed"))).alias("fields"), pl["parsed"].alias("ok")))
    y = fj.yaml_items(of(["yaml", "yml"]))
    parts.append(
        y.select(
            "file_id",
            F.coalesce(F.col("item_no"), F.lit(-1)).cast("long").alias("line_no"),
            F.when(F.col("error").isNull(), as_map(F.struct("name", "size", "town"))).alias("fields"),
            F.col("error").isNull().alias("ok"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse every hosted text file by its reader into one flat typed table per data set.

    The lines are read and parsed once, for all data sets together.  Lines that
    their reader cannot parse are set aside.  Returns one row per data set:
    its files, records and failed lines, and where its table lies.
    """
    files = read_table(spark, root, "dataset_files")
    lines = read_table(spark, root, "raw_records")
    tagged = parsed_records(files, lines).join(_dataset_of_file(files).select("file_id", "dataset"), "file_id")
    folder = new_output_dir(spark, "ingest")
    tagged.write.partitionBy("ok").parquet(os.path.join(folder, "parsed"))
    parsed = spark.read.schema(tagged.schema).parquet(os.path.join(folder, "parsed"))
    summary = parsed.groupBy("dataset").agg(
        F.count_distinct(F.when(F.col("ok"), F.col("file_id"))).alias("files"),
        F.count_if("ok").alias("records"), F.count_if(~F.col("ok")).alias("quarantined"),
    ).collect()  # one short row for each data set

    tables = write_flat_tables(open_objects(parsed.filter("ok")), "dataset", folder)
    return spark.createDataFrame(
        [(*found, tables.get(found.dataset)) for found in summary],
        "dataset string, files long, records long, quarantined long, location string",
    )


def write_flat_tables(records: DataFrame, name: str, folder: str) -> dict[str | None, str]:
    """Write the field maps of each ``name`` as a flat typed table, like :func:`flat_dataset`; returns the tables' paths.

    Tables with the same columns are written together, and each is read once more only
    with those, so the work grows with the records and not with records times tables.
    """
    spark = records.sparkSession
    records.select(F.col(name).alias("name"), "file_id", "line_no", "fields").write.parquet(os.path.join(folder, "records"))
    records = spark.read.parquet(os.path.join(folder, "records"))
    cells = records.select("name", F.explode_outer("fields").alias("key", "value"))
    columns = cells.groupBy("name", "key").agg(F.coalesce(F.max(prof.parses_as_number(F.col("value"))), F.lit(False)).alias("number"))
    found = columns.groupBy("name").agg(F.sort_array(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "number")))).alias("columns")).collect()
    shapes, places = {}, []
    for table, r in enumerate(found):  # one row for each table
        places.append((r.name, shapes.setdefault(tuple(map(tuple, r.columns)), len(shapes)), table))
    if not places:
        return {}
    place = F.broadcast(spark.createDataFrame(places, "known string, shape int, table int"))
    grouped = os.path.join(folder, "by-columns")
    records.join(place, F.col("name").eqNullSafe(F.col("known"))).drop("name", "known").hint("rebalance", "shape", "table").write.partitionBy("shape").parquet(grouped)

    def write(shape: tuple[tuple[str, bool], ...]) -> None:
        number = shapes[shape]
        rows = spark.read.parquet(os.path.join(grouped, f"shape={number}"))
        flat = prof.clean_column_names(rows.select("file_id", "line_no", *[F.col("fields")[key].alias(key) for key, _ in shape], "table"))
        *names, table = flat.columns
        typed = [prof.to_number(F.col(f"`{n}`")).alias(n) if numeric else F.col(f"`{n}`") for n, (_, numeric) in zip(names[2:], shape)]
        flat.select(*names[:2], *typed, F.col(f"`{table}`").alias("table of")).write.partitionBy("table of").parquet(os.path.join(folder, "tables", str(number)))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, shapes))
    return {name: os.path.join(folder, "tables", str(shape), f"table of={table}") for name, shape, table in places}


def open_objects(records: DataFrame) -> DataFrame:
    """Field maps in which JSON objects are replaced by their own fields, under dotted names, at any depth."""
    def is_object(_, value):
        return value.startswith("{") & rec.is_json_object(value)

    def opened(entry):
        inner = F.map_entries(F.from_json(entry["value"], "map<string,string>"))
        named = F.transform(inner, lambda e: F.struct(F.concat(entry["key"], F.lit("."), e["key"]).alias("key"), e["value"].alias("value")))
        # A field that has such a dotted name itself goes first.
        free = F.filter(named, lambda e: ~F.map_contains_key("fields", e["key"]))
        return F.when(is_object(None, entry["value"]), free).otherwise(F.array(entry))

    while not records.filter(F.size(F.map_filter("fields", is_object)) > 0).isEmpty():
        records = records.withColumn("fields", F.map_from_entries(F.flatten(F.transform(F.map_entries("fields"), opened))))
    return records


def flat_dataset(records: DataFrame) -> DataFrame:
    """A data set's field maps as flat columns (names cleaned), numeric text coerced to numbers."""
    keys = [r.k for r in records.select(F.explode(F.map_keys("fields")).alias("k")).distinct().orderBy("k").collect()]
    flat = records.select("file_id", "line_no", *[F.col("fields")[k].alias(k) for k in keys])
    return prof.coerce_numeric(prof.clean_column_names(flat))


def mark_dataset_end_to_end(
    spark: SparkSession, root: str, key: str = DEFAULT_KEY, dataset: str | None = None
) -> DataFrame:
    """Scan one hosted CSV data set, profile and admit it, mark it and check detection.

    Without ``dataset`` the one with most lines is taken.  The line number is the
    locator (unique within the file).  Carriers are numbers that identify no row and
    mostly have a neighbour to move to.  Gamma leaves each signature bit about
    ``HITS_PER_BIT`` usable hits; a table too small for that carries only the first
    bits of the signature, ``bits_total`` of them.  Typed table, marked table, domain
    and plan are written; the result is a one-row report.
    """
    files = read_table(spark, root, "dataset_files")
    counts = read_table(spark, root, "raw_records").groupBy("file_id").agg(F.count_distinct("line_no").alias("n"))
    catalogue = fj.catalog(files).filter(F.col("format") == "csv").join(counts, "file_id")
    if dataset is not None:
        catalogue = catalogue.filter(F.col("dataset") == dataset)
    chosen = catalogue.orderBy(F.desc("n"), "dataset").first()
    if chosen is None:
        return spark.createDataFrame([], REPORT)
    folder = new_output_dir(spark, "end-to-end")
    lines = rec.distinct_lines(read_table(spark, root, "raw_records").filter(F.col("file_id") == chosen.file_id))
    records = rec.header_records(lines, lambda c: rec.split_quoted(c, ","))
    prof.drop_sparse_columns(flat_dataset(records).drop("file_id")).write.parquet(os.path.join(folder, "typed"))
    table = spark.read.parquet(os.path.join(folder, "typed"))
    gate = prof.admission_gate(table, chosen.dataset).first()

    numeric = set(dom.numeric_columns(table)) - {"line_no"}
    numeric -= set(sel.key_columns(table, sorted(numeric)))
    carriers = [r.column_name for r in sel.choose_carriers(table, locators=["line_no"]).collect() if r.column_name in numeric]
    plan = domain = None
    if gate.verdict != "reject" and carriers:
        domain = dom.save_domain(dom.build_domain(table, carriers, DELTA), os.path.join(folder, "domain"))
        plan = _plan_with_room(table, carriers, key, domain)
    if plan is None:
        return spark.createDataFrame([(chosen.dataset, gate.rows, gate.verdict, [], None, 0, 0, False)], REPORT)
    embed(table, plan, key, domain).write.parquet(os.path.join(folder, "marked"))
    save_plan(spark, plan, os.path.join(folder, "plan"))
    marked = spark.read.parquet(os.path.join(folder, "marked"))
    decoded = decode_signature(detect_votes(marked, plan, key, domain), plan)
    found = verify_signature(decoded, plan.signature, 0.9).first()
    return spark.createDataFrame(
        [(chosen.dataset, gate.rows, gate.verdict, list(plan.carriers), plan.gamma, plan.n_bits, found.bits_matched, found.passed)],
        REPORT,
    )


def _plan_with_room(table: DataFrame, carriers: list[str], key: str, domain: DataFrame) -> MarkPlan | None:
    """A plan whose every bit gets enough usable hits; none if the table has no room for a single bit."""
    every_row = MarkPlan(locators=("line_no",), carriers=tuple(carriers), gamma=1, delta=DELTA)
    room = {r.carrier: r.usable / r.hits for r in usable_hits(table, every_row, key, domain).collect()}
    kept = tuple(c for c in carriers if room.get(c, 0) >= CARRIER_MIN_USABLE)
    if not kept:
        return None
    usable = table.count() * sum(room[c] for c in kept) / len(kept)
    bits = min(len(DEFAULT_SIGNATURE), int(usable // HITS_PER_BIT))
    if not bits:
        return None
    gamma = max(1, int(usable // (bits * HITS_PER_BIT)))
    return MarkPlan(locators=("line_no",), carriers=kept, gamma=gamma, signature=DEFAULT_SIGNATURE[:bits], delta=DELTA)


def mark_raw_csv_files(spark: SparkSession, root: str, key: str = DEFAULT_KEY, signature: str = DEFAULT_SIGNATURE) -> DataFrame:
    """Mark every hosted CSV file in place and return its patched lines.

    All files are handled in one long-format job: cells ``(file, line, field,
    text)``; fields whose every value is a number are carriers of their file;
    the locator is the line; gamma follows each file's row count.  Changed
    cells are patched back into the original lines, so each file keeps its
    exact format, and the lines are written per file in line order.
    """
    files = read_table(spark, root, "dataset_files")
    lines = rec.lines_of(files, read_table(spark, root, "raw_records"), ["csv"])
    folder = new_output_dir(spark, "marked-csv")
    # Read by most steps below, so the lines are parsed once.
    rec.header_records(lines, lambda c: rec.split_quoted(c, ",")).write.parquet(os.path.join(folder, "records"))
    records = spark.read.parquet(os.path.join(folder, "records"))
    cells = records.select("file_id", "line_no", F.explode("fields").alias("field", "text"))
    number = F.trim("text").rlike(prof.NUMBER_PATTERN)
    stats = cells.groupBy("file_id", "field").agg(
        F.count_if(F.col("text").isNotNull() & ~number).alias("bad"), F.count("text").alias("n")
    )
    carriers = stats.filter((F.col("bad") == 0) & (F.col("n") > 0)).select("file_id", "field")
    per_file = carriers.groupBy("file_id").agg(F.sort_array(F.collect_list("field")).alias("carriers"))
    rows = records.groupBy("file_id").agg(F.count("*").alias("rows"))
    plans = per_file.join(rows, "file_id").withColumn("gamma", gamma_column(F.col("rows"), F.lit(1)))
    text = F.concat(F.col("file_id").cast("string"), F.lit(":"), F.col("line_no").cast("string"))
    r0, r1, r2 = draws(key, text, 0)
    hits = (
        records.join(plans, "file_id")
        .filter(F.pmod(r0, F.col("gamma")) == 0)
        .select(
            "file_id",
            "line_no",
            F.element_at("carriers", (F.pmod(r1, F.size("carriers")) + 1).cast("int")).alias("field"),
            F.pmod(r2, F.lit(len(signature))).cast("int").alias("bit_pos"),
            text.alias("x"),
            "fields",
        )
    )
    carrier_cells = cells.join(carriers, ["file_id", "field"])
    values = carrier_cells.select(
        F.concat(F.col("file_id").cast("string"), F.lit(":"), F.col("field")).alias("column_name"),
        F.trim("text").try_cast("double").alias("value"),
    ).filter(F.col("value").isNotNull() & ~F.isnan("value")).distinct().checkpoint(eager=True)
    domain = _domain_from_values(values, dom.small_range_groups(values), DELTA)
    hit_cells = hits.withColumn("text", F.col("fields")[F.col("field")]).select(
        "file_id", "line_no", "field", "bit_pos", "x", "text",
        F.concat(F.col("file_id").cast("string"), F.lit(":"), F.col("field")).alias("column_name"),
        F.trim("text").try_cast("double").alias("value"),
    )
    looked = hit_cells.join(domain.select("column_name", "value", "members", "group_size"), ["column_name", "value"])
    h = keyed_hash(key, F.col("x"), signature_char(signature, F.col("bit_pos")))
    new = F.element_at("members", (F.pmod(h, F.col("group_size")) + 1).cast("int"))
    integral = F.trim("text").rlike(r"^[+-]?\d+$")
    new_text = F.when(integral, new.cast("long").cast("string")).otherwise(new.cast("string"))
    changes = looked.filter(F.col("group_size") >= 2).select(
        "file_id", "line_no", "field", F.col("text").alias("old"), new_text.alias("new")
    ).filter(F.col("new") != F.trim("old"))
    # Written below and returned, but computed once.
    patched = patch_lines(lines, changes, ",", quoted=True).checkpoint(eager=True)
    write_lines(patched, os.path.join(folder, "lines"))
    return patched
