"""Reading CSV files with line breaks inside quotes, against Python's csv module."""

import csv
import random

import pytest

from tessera.sources.multiline import read_multiline_csv

TEXTS = [None, "plain", "two\nlines", "cr\r\nlf\r", 'say "hi"', '"', '""\n"', ",", "\n", "\n\n\n", " padded ", "é日😀\n,", "x" * 3000 + "\n" + "y" * 3000]


@pytest.fixture
def split_bytes(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    yield lambda n: [spark.conf.set(name, str(n)) for name in names]
    for name, value in before.items():
        spark.conf.set(name, value)


def test_equals_the_csv_module_however_the_file_is_split(spark, tmp_path, split_bytes):
    draw = random.Random(3)
    rows = [(i, draw.choice(TEXTS), draw.choice(TEXTS[:8])) for i in range(400)]
    path = tmp_path / "made-up.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(["id", "first text", "b`c"])
        writer.writerows(rows)
    with open(path, newline="", encoding="utf-8") as f:
        want = [(int(i), a or None, b or None) for i, a, b in list(csv.reader(f))[1:]]
    assert want == rows
    for size in (1 << 27, 5000, 300):  # the smallest splits lie within single records
        split_bytes(size)
        got = sorted(tuple(r) for r in read_multiline_csv(spark, str(path), ["int", "string", "string"]).collect())
        assert [r[1:] for r in got] == want
        line = 2
        for first, *values in got:
            assert first == line
            line += 1 + sum(str(v).count("\n") for v in values)


def test_header_alone_gives_no_rows(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("a;b\n")
    got = read_multiline_csv(spark, str(path), ["int", "double"], separator=";")
    assert got.dtypes == [("first_line", "bigint"), ("a", "int"), ("b", "double")] and got.count() == 0
