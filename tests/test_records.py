from pyspark.sql import functions as F

from tessera.jobs import own_parsers
from tessera.sources import records as rec
from tessera.sources.sinks import patch_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_id long, line_no long, raw string")


def test_split_quoted_and_header_map(spark):
    # Made-up CSV lines: quoted separators, doubled quotes, empty and missing fields.
    lines = _lines(
        spark,
        [(1, 1, "a,b,a,c\r"), (1, 2, '1,"x, y",3\r'), (1, 3, '"he said ""hi""",,7,8,9'), (1, 3, '"he said ""hi""",,7,8,9')],
    )
    out = {r.line_no: r.fields for r in rec.header_records(rec.distinct_lines(lines), lambda c: rec.split_quoted(c, ",")).collect()}
    assert out[2] == {"a": "3", "b": "x, y", "c": None}
    assert out[3] == {"a": "7", "b": None, "c": "8"}
    assert len(out) == 2


def test_parse_key_values_last_key_wins(spark):
    lines = _lines(spark, [(1, 1, '{name: "Ada", age: "41", age: "42", junk}')])
    assert lines.select(rec.parse_key_values(F.col("raw")).alias("m")).first().m == {"name": "Ada", "age": "42"}


def test_parse_log_line(spark):
    lines = _lines(spark, [(1, 1, "  2026-01-02 03:04:05,678 warn [svc-a] disk  full \r"), (1, 2, "not a log line")])
    rows = {r.line_no: r.p for r in lines.select("line_no", rec.parse_log(F.col("raw")).alias("p")).collect()}
    assert rows[1].parsed and rows[1].level == "warn" and rows[1].source == "svc-a" and rows[1].message == "disk  full"
    assert rows[1].ts.microsecond == 678000
    assert not rows[2].parsed and rows[2].ts is None


def test_person_xml_entities_and_malformed(spark):
    lines = _lines(
        spark,
        [
            (1, 1, '<Person Age="40" Income="&lt;=50K"><Work><HoursPerWeek>38</HoursPerWeek></Work></Person>'),
            (1, 2, '<Person Age="4'),
            (1, 3, ""),
        ],
    )
    parsed = lines.select("line_no", rec.parse_person_xml(F.col("raw")).alias("x")).filter("x IS NOT NULL").collect()
    assert len(parsed) == 1 and parsed[0].x["_Income"] == "<=50K" and parsed[0].x["Work"]["HoursPerWeek"] == 38


def test_parse_with_function_quarantines_errors(spark):
    lines = _lines(spark, [(1, 1, "a=1"), (1, 2, "broken")])

    def parse(raw):
        k, v = raw.split("=")
        return {"k": k, "v": int(v)}

    rows = {r.line_no: r for r in rec.parse_with_function(lines, parse, "k string, v bigint").collect()}
    assert rows[1].k == "a" and rows[1].v == 1 and rows[1].error is None
    assert rows[2].k is None and rows[2].error.startswith("ValueError")


def test_patch_lines_replaces_whole_field_only(spark):
    lines = _lines(spark, [(1, 1, "t~flow~x\r"), (1, 2, "10~100~1000\r"), (1, 3, "1~5~5")])
    changes = spark.createDataFrame(
        [(1, 2, "flow", "100", "101"), (1, 3, "flow", "9", "10")], "file_id long, line_no long, field string, old string, new string"
    )
    out = {r.line_no: r.raw for r in patch_lines(lines, changes, "~").collect()}
    assert out == {1: "t~flow~x\r", 2: "10~101~1000\r", 3: "1~5~5"}


def test_sqlite_files_read_back_exactly(spark, tmp_path):
    import json
    import sqlite3

    import pandas as pd

    from tessera.jobs.files import scan_sqlite_files

    # Made-up station table with a null, a repeated row and text with a quote.
    sets = tmp_path / "sets"
    sets.mkdir()
    rows = [(1, "north", 12.5), (2, None, 3.0), (2, None, 3.0), (3, "o'hare", None)]
    con = sqlite3.connect(sets / "stations.sqlite")
    con.execute("CREATE TABLE stations (id INTEGER, name TEXT, height REAL)")
    con.executemany("INSERT INTO stations VALUES (?, ?, ?)", rows)
    con.commit()
    con.close()
    con = sqlite3.connect(sets / "blank.db")
    con.execute("CREATE TABLE blank (id INTEGER)")
    con.commit()
    con.close()
    con = sqlite3.connect(sets / "views.sqlite")
    con.execute("CREATE VIEW one AS SELECT 1 AS x")
    con.commit()
    con.close()
    (sets / "zero.sqlite").write_bytes(b"")
    # Deliberately corrupt bytes, made up for the test.
    (sets / "broken.sqlite").write_bytes(b"not a database at all" * 50)
    names = ["stations.sqlite", "blank.db", "views.sqlite", "zero.sqlite", "broken.sqlite", "gone.sqlite", "notes.csv"]
    listing = pd.DataFrame(
        {
            "file_id": range(1, len(names) + 1),
            "dataset_name": names,
            "path": [f"sets/{n}" for n in names],
            "ext": [n.rsplit(".", 1)[-1] for n in names],
        }
    )
    spark.createDataFrame(listing).write.parquet(str(tmp_path / "dataset_files.parquet"))

    out = scan_sqlite_files(spark, str(tmp_path)).collect()
    by_file = {}
    for r in out:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], []).append(r)
    assert set(by_file) == set(names) - {"notes.csv"}
    records = sorted((json.loads(r.record) for r in by_file["stations.sqlite"]), key=lambda d: (d["id"], str(d["name"])))
    assert [(d["id"], d["name"], d["height"]) for d in records] == sorted(rows, key=lambda t: (t[0], str(t[1])))
    assert {(r.status, r.table_name, r.error) for r in by_file["stations.sqlite"]} == {("present", "stations", None)}
    assert [(r.table_name, r.record, r.error) for r in by_file["blank.db"]] == [("blank", None, None)]
    assert [r.error for r in by_file["views.sqlite"]] == ["no user table"]
    assert [r.error for r in by_file["zero.sqlite"]] == ["empty file"]
    assert by_file["broken.sqlite"][0].error.startswith("sqlite error")
    assert [(r.status, r.record) for r in by_file["gone.sqlite"]] == [("missing", None)]


def test_quoted_split_is_linear_and_respects_quotes(spark):
    # Made-up lines: many quoted fields, a quoted separator, an unclosed quote, two carriage returns, an impossible date.
    long = ",".join(['"a,b"'] * 100_000)
    df = spark.createDataFrame([(long,), ('x~"y~z"~',), ("a\r\r",), ("2026-13-45 10:00:00,000 INFO [s] m",), ("2026-01-05 10:00:60,500 INFO [s] m",)], "line string")
    rows = df.select(
        F.size(rec.split_quoted(F.col("line"), ",")).alias("n"), rec.split_quoted(F.col("line"), "~").alias("f"),
        rec.strip_cr(F.col("line")).alias("cr"), rec.parse_log(F.col("line"))["parsed"].alias("parsed"),
    ).collect()
    assert rows[0].n == 100_000
    assert rows[1].f == ["x", "y~z", None]
    assert rows[2].cr == "a\r"
    assert not any(r.parsed for r in rows)


def test_json_object_ends_with_the_line(spark):
    # Made-up lines; only the first three are one object and nothing else.
    lines = ['{"a":1}', ' {"a":1,"a":2} ', "{}", '{"a":1} trailing', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},"b":{}', '{"a":', "[1]", "3", "null", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r.i for r in df.filter(rec.is_json_object(F.col("line"))).orderBy("i").collect()] == [0, 1, 2]


def _parsed_xml(spark):
    # Made-up records: repeated and missing children, escaped text, then texts that are not one well-formed Order, a null and a repeated key.
    texts = [
        '<Order key="1" note=" a&lt;b "><Item>2.5</Item><Item>3</Item></Order>', "<Order/>", '<?xml version="1.0"?><Order key="x"/>',
        '<Order key="4"><Item>1</Item></Order', '<Parcel key="5"/>', "", "plain", None, '<Order key="6"/>',
    ]
    records = spark.createDataFrame([*enumerate(texts), (0, "<Order")], "id int, raw string")
    return own_parsers.parse_xml_records(records, "Order", "_key long, _note string, Item array<double>", ["id"])


def test_xml_records_of_a_schema_keep_or_set_aside_every_text(spark):
    rows = sorted((r.id, r.parsed, r.record and tuple(r.record), r.error) for r in _parsed_xml(spark).collect())
    no = "not a well-formed Order: "
    assert rows == [
        (0, False, None, no + "<Order"), (0, True, (1, " a<b ", [2.5, 3.0]), None), (1, True, (None, None, None), None),
        (2, False, None, no + '<?xml version="1.0"?><Order key="x"/>'), (3, False, None, no + '<Order key="4"><Item>1</Item></Order'),
        (4, False, None, no + '<Parcel key="5"/>'), (5, False, None, no), (6, False, None, no + "plain"), (7, False, None, no),
        (8, True, (6, None, None), None),
    ]


def test_xml_text_is_parsed_once(spark, monkeypatch):
    monkeypatch.setattr(own_parsers, "set_aside", lambda results, name: results)
    plan = _parsed_xml(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") == 1
