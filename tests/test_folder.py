import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.jobs import pipelines


@pytest.fixture
def folder(tmp_path):
    """Files made up for the test."""
    (tmp_path / "a.csv").write_text('id,"na,me",id,n\n1,"x, ""y""",2,\n\nid,"na,me",id,n\n3,,4, 1e2 ,9\n5\n')
    (tmp_path / "b.TSV").write_text("k\tv\r\nq\t7\r\n")
    (tmp_path / "c.jsonl").write_text('{"a":{"b":1,"c":{"d":"4"}},"l":[1,2]}\n{"a":1} tail\n\n{"ok":true,"a":{"b":2.5}}\n')
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "other.bin").write_bytes(b"\x00")
    pq.write_table(pa.table({"s": [{"t": "9"}, None], "u": ["w", "w"]}), tmp_path / "d.parquet")
    return str(tmp_path)


def test_nested_objects_are_opened(spark):
    fields = {"a": json.dumps({"b": {"c": 1}, "d": "{"}), "e": "{no object", "a.d": "own"}
    records = spark.createDataFrame([(1, 1, fields), (1, 2, {})], "file_id long, line_no long, fields map<string,string>")
    assert pipelines.open_objects(records).first().fields == {"a.b.c": "1", "e": "{no object", "a.d": "own"}


def test_hosted_files_become_typed_tables(spark, sf001):
    report = pipelines.ingest_text_files(spark, sf001).collect()
    assert len({r.dataset for r in report}) == len(report) > 5
    kinds = set()
    for r in report:
        table = spark.read.parquet(r.location)
        assert table.count() == r.records
        kinds |= {kind for name, kind in table.dtypes if name not in ("file_id", "line_no")}
    assert kinds == {"double", "string"}
    assert os.path.isdir(report[0].location)


def test_tables_with_the_same_columns_stay_apart(spark, tmp_path):
    rows = [("a", 1, 1, {"k": "1", "v": "x"}), ("b", 2, 1, {"k": "2", "v": "y"}), ("c", 3, 1, {"k": "z"}), (None, 4, 1, {"k": "3", "v": "w"}), ("e", 5, 1, {})]
    records = spark.createDataFrame(rows, "dataset string, file_id long, line_no long, fields map<string,string>")
    tables = pipelines.write_flat_tables(records, "dataset", str(tmp_path))
    found = {name: [tuple(r) for r in spark.read.parquet(path).collect()] for name, path in tables.items()}
    assert found == {"a": [(1, 1, 1.0, "x")], "b": [(2, 1, 2.0, "y")], "c": [(3, 1, "z")], None: [(4, 1, 3.0, "w")], "e": [(5, 1)]}
    # Three sets of columns: each is written once, whatever the number of tables.
    assert len(list((tmp_path / "tables").iterdir())) == 3
