"""Where a value stands in its source line, so that it alone can be replaced.

Each function gives a struct of ``start`` (1 for the first character) and ``text``, the
value as written; the text is null or no number where the line does not hold one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.sources.records import strip_ws

# Strings, signs of structure, white space, and all else; together they cover a whole JSON text.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|\s+|[^"{}\[\],:\s]+'


def _place(start: Column, text: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), text.alias("text"))


def json_value(line: Column, key: str) -> Column:
    """The value of a top-level key of a JSON object; the last one counts if the key is repeated.

    One pass over the line's tokens.  Keys written with escapes are not recognised.
    """

    def step(s: Column, t: Column) -> Column:
        opens, closes = t.isin("{", "["), t.isin("}", "]")
        value = s["due"] & ~t.rlike(r"^\s")
        return F.struct(
            (s["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
            (s["at"] + F.length(t)).alias("at"),
            F.when((s["depth"] == 1) & t.startswith('"'), t == f'"{key}"').otherwise(s["named"]).alias("named"),
            F.when((s["depth"] == 1) & (t == ":"), s["named"]).otherwise(s["due"] & ~value).alias("due"),
            F.when(value, s["at"] + 1).otherwise(s["start"]).alias("start"),
            F.when(value, t).otherwise(s["text"]).alias("text"),
        )

    begin = F.struct(
        F.lit(0).alias("depth"), F.lit(0).alias("at"), F.lit(False).alias("named"), F.lit(False).alias("due"),
        F.lit(0).alias("start"), F.lit(None).cast("string").alias("text"))
    return F.aggregate(F.regexp_extract_all(line, F.lit(JSON_TOKEN), F.lit(0)), begin, step, lambda s: _place(s["start"], s["text"]))


def xml_text(line: Column, outer: str, inner: str) -> Column:
    """The text of the first ``inner`` element after the start of the first ``outer`` element."""
    within = F.position(F.lit(f"<{outer}"), line)
    element = F.position(F.lit(f"<{inner}"), line, within)
    begin = F.position(F.lit(">"), line, element) + 1
    blank = F.length(F.regexp_extract(F.substr(line, begin), r"^\s*", 0))
    text = F.regexp_extract(F.substr(line, begin + blank), r"^[^<\s]*", 0)
    return _place(begin + blank, F.when((within > 0) & (element > 0), text))


def log_milliseconds(line: Column) -> Column:
    """The three digits after the comma of a log line's time, ``YYYY-MM-DD hh:mm:ss,mmm``."""
    blank = F.length(F.regexp_extract(line, r"^[ \t\r\n]*", 0))
    return _place(blank + 21, F.substr(strip_ws(line), F.lit(21), F.lit(3)))


def put(line: Column, place: Column, new: Column) -> Column:
    """The line with another text at a place."""
    return F.concat(F.substr(line, F.lit(1), place["start"] - 1), new, F.substr(line, place["start"] + F.length(place["text"])))
