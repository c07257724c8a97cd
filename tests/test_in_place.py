"""Marking inside source lines, on made-up lines."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.jobs import in_place
from tessera.sources import positions
from tessera.sources.sinks import read_lines, write_lines

JSON_LINES = [
    ('{"amount": 25.10, "user": "a"}\r', "25.10"),
    ('  { "meta" : {"amount": 1}, "t":["amount", {"amount":2}], "s":"amount\\\\\\":{", "amount"\t:\t-3e2}', "-3e2"),
    ('{"amount": 1, "x": "é😀", "amount": 2}', "2"),
    ('{"x": "amount", "y": ":"}', None),
    ('{"amount": {"amount": 4}}', "{"),
    ('{"amount": "7"}', '"7"'),
    ("", None),
]


def test_json_values_are_found_where_they_stand(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(JSON_LINES)], "i int, line string")
    place = positions.json_value(F.col("line"), "amount")
    rows = df.select("line", place.alias("p"), positions.put(F.col("line"), place, F.lit("NEW")).alias("new")).orderBy("i").collect()
    for (line, text), r in zip(JSON_LINES, rows):
        assert r.p.text == text
        if text is not None:
            at = line.rindex(text) if text != "{" else line.index("{", 1)
            assert r.p.start == at + 1 and r.new == line[:at] + "NEW" + line[at + len(text):]
    assert json.loads(rows[1].new.replace("NEW", "5"))["amount"] == 5


def test_written_lines_keep_their_numbers(spark, tmp_path):
    rows = [(f, n, f"{f} {n} \r" if n % 3 else "") for f in (1, 2, 30) for n in range(1, 400 * f // 2 + 2)]
    write_lines(spark.createDataFrame(rows, "file_id long, line_no long, raw string"), str(tmp_path / "files"))
    assert sorted(map(tuple, read_lines(spark, str(tmp_path / "files")).collect())) == rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_only_marked_values_differ(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    files, lines = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("dataset_files", "raw_records"))
    before = {(r.file_id, r.line_no): r for r in in_place.locate_values(files, lines).collect()}
    after = {(r.file_id, r.line_no): r.raw for r in in_place.mark_files_in_place(spark, root).collect()}
    assert set(after) == set(before)
    texts = {(r.carrier, r.place.text) for r in before.values() if r.value is not None}
    changed = 0
    for at, r in before.items():
        if after[at] != r.raw:
            start, end = r.place.start - 1, r.place.start - 1 + len(r.place.text)
            new = after[at][start:len(after[at]) - len(r.raw) + end]
            assert after[at] == r.raw[:start] + new + r.raw[end:] and (r.carrier, new) in texts
            changed += 1
    assert changed
