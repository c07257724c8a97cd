"""Read large CSV files whose quoted fields hold line breaks, in parallel.

Whether a line break ends a record depends on how many quotes stand before it in the
whole file.  So the quotes of each split are counted first, which gives the state in
which every split begins; then all splits are read at once.  A record that reaches
beyond its split comes in pieces, which are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECE = "split long, first_line long, ended boolean, raw string"


def _records(batches: Iterator[pa.RecordBatch], states: dict[int, tuple[int, bool]], whole: bool) -> Iterator[pa.RecordBatch]:
    """Put the lines of each split together to whole records, or to the pieces of those that reach beyond it.

    ``states`` tells for each split the number of its first line and whether it begins
    inside a quoted field.  ``first_line`` is null where a record began in an earlier split.
    """
    split, held, line, first, inside = None, [], 0, None, False

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.string()))], ["split", "first_line", "ended", "raw"])

    for batch in batches:
        splits = batch.column(1).to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(splits)) + 1).tolist(), len(splits)]
        rows = []
        for start, end in zip(borders, borders[1:]):
            if start == end:
                continue
            if split != splits[start]:
                if held and not whole:
                    rows.append((split, first, False, "\n".join(held)))
                split, held = int(splits[start]), []
                line, inside = states[split]
                first = None if inside else line
            lines = batch.column(0).slice(start, end - start)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside
            at = 0
            texts = lines.to_pylist() if whole or held or first is None or quotes[-1] % 2 else None
            for stop in (np.flatnonzero(quotes % 2 == 0) + 1).tolist() if texts else ():
                if whole == (first is not None):
                    rows.append((split, first, True, "\n".join([*held, *texts[at:stop]])))
                held, at, first = [], stop, line + stop
            if texts:
                held += texts[at:]
            else:
                first = line + len(lines)
            line, inside = line + len(lines), bool(quotes[-1] % 2)
        yield out(rows)
    if held and not whole:
        yield out([(split, first, False, "\n".join(held))])


def read_multiline_csv(spark: SparkSession, path: str, types: Sequence[str], separator: str = ",") -> DataFrame:
    """One row per record of a CSV file with a header line: ``first_line`` and the named columns in the given types.

    ``first_line`` is the number of the line on which the record begins, the header
    being line 1.  Fields that hold separators, quotes or line breaks must be quoted,
    with quotes inside doubled.  Empty fields are null; everything else, white space and
    carriage returns included, stays as it is.  Records end with a line feed.  The result
    does not depend on how Spark splits the file.
    """
    names = spark.read.csv(path, header=True, sep=separator, escape='"').columns
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_block_start").alias("split"))
    counts = lines.groupBy("split").agg(F.count("*").alias("lines"), F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    states, line, quotes = {}, 1, 0
    for r in sorted(counts.collect()):  # one short row for each split of the file
        states[r.split] = (line, quotes % 2 == 1)
        line, quotes = line + r.lines, quotes + r.quotes

    records = lines.mapInArrow(lambda it: _records(it, states, True), _PIECE).select("first_line", "raw")
    # At most two pieces for each split; a piece without a first line belongs to the last record begun before it.
    pieces = lines.mapInArrow(lambda it: _records(it, states, False), _PIECE)
    begun = F.last("first_line", ignorenulls=True).over(Window.orderBy("split", F.asc_nulls_first("first_line")))
    joined = pieces.withColumn("begun", begun).groupBy("begun").agg(F.array_sort(F.collect_list(F.struct("split", "raw"))).alias("parts"))
    records = records.union(joined.select("begun", F.array_join("parts.raw", "\n")))

    schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in zip(names, types, strict=True))
    # Without a fixed line end, carriage returns inside quotes would be taken for one.
    options = {"sep": separator, "escape": '"', "multiLine": "true", "lineSep": "\n"}
    return records.filter("first_line > 1").select("first_line", F.from_csv("raw", schema, options).alias("r")).select("first_line", "r.*")
