"""Profiling and cleaning a table before marking.

Per-column statistics are computed in a single pass by unpivoting cells to
``(column_name, value)``; distinct counts deduplicate map-side before any
shuffle, so a column with few values costs almost nothing and a hot value
never lands whole on one task.  Only one row per column reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tessera.operators.common import col_ref, column_type, is_missing
from tessera.operators.ordering import first_n_by_hash, seeded_hash

# A text column is a category when it has at least 3 and fewer than 50 distinct values.
CATEGORY_MIN = 3
CATEGORY_MAX_EXCLUSIVE = 50

# Admission limits: reject / warn thresholds on rows and null share.
REJECT_MIN_ROWS = 50
WARN_MIN_ROWS = 100
REJECT_NULL_RATIO = 0.7
WARN_NULL_RATIO = 0.3
SPARSE_LIMIT = 0.8
MAX_ROWS = 100_000
MAX_BYTES = 500 * 1024 * 1024

# Text that parses as a number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def flat_columns(df: DataFrame, prefix: str = "", dtype: DataType | None = None) -> list[tuple[str, DataType]]:
    """Leaf columns with dotted names for struct fields; arrays and maps stay whole."""
    schema = dtype or df.schema
    out: list[tuple[str, DataType]] = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.extend(flat_columns(df, f"{name}.", f.dataType))
        else:
            out.append((name, f.dataType))
    return out


def one_zero(c: Column, dt: DataType) -> Column:
    """The column with -0.0 as 0.0, which are one value."""
    return c + F.lit(0.0).cast(dt) if isinstance(dt, (DoubleType, FloatType)) else c


def _cell_text(name: str, dt: DataType) -> Column:
    c = col_ref(name)
    if isinstance(dt, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return one_zero(c, dt).cast("string")


def column_stats(df: DataFrame, columns: Sequence[tuple[str, DataType]] | None = None) -> DataFrame:
    """``(column_name, rows, nulls, distinct_values)`` for each column, NaN counted as null.

    ``distinct_values`` counts distinct non-null values as stored (NaN excluded).
    """
    cols = list(columns) if columns is not None else flat_columns(df)
    nulls = df.agg(
        F.count("*").alias("rows"),
        *[F.count_if(is_missing(col_ref(n), t)).alias(f"n{i}") for i, (n, t) in enumerate(cols)],
    )
    null_rows = nulls.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, (n, _) in enumerate(cols)])
        ).alias("c"),
    ).select("rows", "c.*")
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.when(~is_missing(col_ref(n), t), _cell_text(n, t)).alias("value"),
                    )
                    for n, t in cols
                ]
            )
        ).alias("c")
    ).select("c.*")
    distinct = (
        cells.filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_values"))
    )
    return (
        null_rows.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "rows",
            F.col("nulls").cast("long").alias("nulls"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per top-level column (NaN counted) plus an ``__all__`` row over all cells."""
    cols = [(f.name, f.dataType) for f in df.schema.fields]
    agg = df.agg(
        F.count("*").alias("rows"),
        *[F.count_if(is_missing(F.col(f"`{n}`"), t)).alias(f"n{i}") for i, (n, t) in enumerate(cols)],
    )
    per_col = agg.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, (n, _) in enumerate(cols)])
        ).alias("c"),
    ).select("c.column_name", "rows", F.col("c.nulls").cast("long").alias("nulls"))
    total = per_col.agg(
        F.lit("__all__").alias("column_name"),
        (F.first("rows") * F.lit(len(cols))).cast("long").alias("rows"),
        F.sum("nulls").cast("long").alias("nulls"),
    )
    both = per_col.unionByName(total)
    return both.withColumn(
        "null_ratio", F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0))
    )


def sparse_columns(df: DataFrame, limit: float = SPARSE_LIMIT) -> list[str]:
    """Names of columns whose null share (NaN counted) is above ``limit``."""
    prof = null_profile(df).filter(F.col("column_name") != "__all__")
    return [r.column_name for r in prof.filter(F.col("null_ratio") > limit).collect()]


def drop_sparse_columns(df: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """All rows, without the columns whose null share is above ``limit``."""
    return df.drop(*sparse_columns(df, limit))


def admission_gate(
    df: DataFrame,
    table_name: str,
    max_rows: int | None = None,
    max_bytes: int | None = None,
    size_bytes: int | None = None,
) -> DataFrame:
    """Accept, warn about or reject a table for marking, with the deciding rule.

    Sparse columns go first; size caps are off unless given.
    """
    dropped = sparse_columns(df)
    kept = [f for f in df.schema.fields if f.name not in dropped]
    n_kept = len(kept)
    if n_kept:
        agg = df.agg(
            F.count("*").alias("rows"),
            sum((F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)) for f in kept), F.lit(0)).alias("nulls"),
        )
    else:
        agg = df.agg(F.count("*").alias("rows"), F.lit(0).alias("nulls"))
    ratio = F.when(F.col("rows") * n_kept > 0, F.col("nulls") / (F.col("rows") * F.lit(n_kept))).otherwise(F.lit(0.0))
    rules: list[tuple[Column, str, str]] = []
    if max_bytes is not None and size_bytes is not None:
        rules.append((F.lit(size_bytes > max_bytes), "reject", "too_large"))
    if max_rows is not None:
        rules.append((F.col("rows") > max_rows, "reject", "too_many_rows"))
    rules += [
        (F.lit(n_kept == 0), "reject", "no_columns"),
        (F.col("rows") < REJECT_MIN_ROWS, "reject", "too_few_rows"),
        (F.col("null_ratio") > REJECT_NULL_RATIO, "reject", "too_many_nulls"),
        (F.col("rows") < WARN_MIN_ROWS, "warn", "few_rows"),
        (F.col("null_ratio") > WARN_NULL_RATIO, "warn", "many_nulls"),
    ]
    verdict: Column | None = None
    reason: Column | None = None
    for cond, v, r in rules:
        verdict = F.when(cond, F.lit(v)) if verdict is None else verdict.when(cond, F.lit(v))
        reason = F.when(cond, F.lit(r)) if reason is None else reason.when(cond, F.lit(r))
    staged = agg.select(F.col("rows").cast("long").alias("rows"), ratio.cast("double").alias("null_ratio"))
    return staged.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        F.lit(n_kept).cast("int").alias("kept_columns"),
        "null_ratio",
        verdict.otherwise(F.lit("accept")).alias("verdict"),
        reason.alias("reason"),
    )


def detect_categories(df: DataFrame) -> DataFrame:
    """Top-level text columns with their exact distinct count and the category flag."""
    texts = [(f.name, f.dataType) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    stats = column_stats(df, texts)
    return stats.select(
        "column_name",
        "distinct_values",
        ((F.col("distinct_values") >= CATEGORY_MIN) & (F.col("distinct_values") < CATEGORY_MAX_EXCLUSIVE)).alias(
            "is_category"
        ),
    )


def profile_sample_size(rows: int) -> int:
    return min(1000, max(10, rows // 1000))


def profile_sample(df: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly min(1000, max(10, floor(N/1000))) rows drawn by a seeded hash of each row."""
    n = profile_sample_size(df.count())
    hashed = df.withColumn("__sh", seeded_hash(seed, *[F.col(f"`{c}`") for c in df.columns]))
    return first_n_by_hash(hashed, "__sh", n).drop("__sh")


def length_features(df: DataFrame, count: int = 3) -> DataFrame:
    """Add ``<col>_len`` for the first ``count`` text columns (characters, 0 for null)."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)][:count]
    return df.select(
        "*", *[F.coalesce(F.char_length(F.col(f"`{c}`")), F.lit(0)).cast("int").alias(f"{c}_len") for c in texts]
    )


def parses_as_number(col: Column) -> Column:
    """True when trimmed text is a plain decimal number (exponent allowed, no NaN or infinity)."""
    return F.trim(col).rlike(NUMBER_PATTERN)


def to_number(col: Column) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    return F.when(parses_as_number(col), F.trim(col).try_cast("double"))


def numeric_texts(df: DataFrame, by: str | None = None) -> dict[object, frozenset[str]]:
    """The text columns in which any value parses as a number, for each value of ``by`` (without it, for None)."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != by]
    flags = [F.max(parses_as_number(F.col(f"`{c}`")).cast("int")).alias(f"p{i}") for i, c in enumerate(texts)]
    if not texts:
        return {} if by else {None: frozenset()}
    groups = df.groupBy(F.col(f"`{by}`").alias("by")) if by else df
    rows = groups.agg(*flags).collect()
    return {r["by"] if by else None: frozenset(c for i, c in enumerate(texts) if r[f"p{i}"] == 1) for r in rows}


def coerce_numeric(df: DataFrame, numeric: Collection[str] | None = None) -> DataFrame:
    """Text columns with at least one parsing value become doubles; the rest stay text.

    ``numeric`` names these columns if they are known already (:func:`numeric_texts`).
    """
    if numeric is None:
        numeric = numeric_texts(df)[None]
    return df.select(
        *[to_number(F.col(f"`{c}`")).alias(c) if c in numeric else F.col(f"`{c}`") for c in df.columns]
    )


def stringify_nested(df: DataFrame) -> DataFrame:
    """Struct, array and map columns become JSON text; null stays null."""
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, (StructType, ArrayType, MapType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def impute_mean_mode(df: DataFrame) -> DataFrame:
    """Nulls (and NaN) become the column mean for numbers, the smallest most frequent value otherwise.

    Numeric columns come out as doubles.  Means come from one aggregate; each
    text column's mode comes from a map-side-combined count per value.
    """
    fields = df.schema.fields
    nums = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    fills: dict[str, object] = {}
    if nums:
        clean = {c: F.when(~is_missing(F.col(f"`{c}`"), column_type(df, c)), F.col(f"`{c}`").cast("double")) for c in nums}
        means = df.agg(*[F.avg(clean[c]).alias(f"m{i}") for i, c in enumerate(nums)]).collect()[0]
        fills.update({c: means[f"m{i}"] for i, c in enumerate(nums)})
    if texts:
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").alias("v")) for c in texts])).alias("c")
        ).select("c.*").filter(F.col("v").isNotNull())
        counts = cells.groupBy("k", "v").agg(F.count("*").alias("n"))
        # Largest count first, then the smallest value in code point (binary) order.
        best = counts.groupBy("k").agg(
            F.min_by("v", F.struct((-F.col("n")).alias("neg"), F.col("v").cast("binary").alias("b"))).alias("mode")
        )
        fills.update({r.k: r.mode for r in best.collect()})
    out = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if f.name in nums:
            v = F.when(~is_missing(c, f.dataType), c.cast("double"))
            fill = fills.get(f.name)
            out.append((F.coalesce(v, F.lit(fill).cast("double")) if fill is not None else v).alias(f.name))
        elif f.name in texts and fills.get(f.name) is not None:
            out.append(F.coalesce(c, F.lit(fills[f.name])).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def approx_cardinality(df: DataFrame, table_name: str, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts of every top-level scalar column.

    HyperLogLog++ screens all columns in one pass; columns it puts under
    ``exact_below`` are then counted exactly, which is cheap because they
    have few values.
    """
    cols = [f for f in df.schema.fields if not isinstance(f.dataType, (StructType, ArrayType, MapType))]
    approx = df.agg(*[F.approx_count_distinct(F.col(f"`{f.name}`"), rsd).alias(f"a{i}") for i, f in enumerate(cols)])
    row = approx.collect()[0]
    estimates = {f.name: row[f"a{i}"] for i, f in enumerate(cols)}
    small = [f for f in cols if estimates[f.name] < exact_below]
    if small:
        exact = column_stats_nan_as_value(df, small).collect()
        estimates.update({r.column_name: r.distinct_values for r in exact})
    spark = df.sparkSession
    return spark.createDataFrame(
        [(table_name, f.name, int(estimates[f.name])) for f in cols],
        "table_name string, column_name string, approx_distinct bigint",
    )


def column_stats_nan_as_value(df: DataFrame, fields) -> DataFrame:
    """Exact distinct non-null counts where NaN counts as one value."""
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), one_zero(F.col(f"`{f.name}`"), f.dataType).cast("string").alias("value")) for f in fields])
        ).alias("c")
    ).select("c.*")
    return (
        cells.filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_values"))
    )


def type_name(dt: DataType) -> str:
    return dt.simpleString()


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per leaf column: Spark type, nulls, distinct values, category flag and carrier role."""
    cols = [(n, t) for n, t in flat_columns(df) if not isinstance(t, (ArrayType, MapType))]
    stats = column_stats(df, cols)
    types = df.sparkSession.createDataFrame(
        [
            (
                n,
                type_name(t),
                isinstance(t, StringType),
                isinstance(t, NumericType),
                i,
            )
            for i, (n, t) in enumerate(cols)
        ],
        "column_name string, data_type string, is_text boolean, is_number boolean, ord int",
    )
    joined = stats.join(F.broadcast(types), "column_name")
    is_cat = F.col("is_text") & (F.col("distinct_values") >= CATEGORY_MIN) & (F.col("distinct_values") < CATEGORY_MAX_EXCLUSIVE)
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "nulls",
        "distinct_values",
        is_cat.alias("is_category"),
        F.when(is_cat, F.lit("category")).when(F.col("is_number"), F.lit("numeric")).alias("role"),
        "ord",
    ).orderBy("ord").drop("ord")


# Characters removed from header names: zero-width characters and emoji blocks.
ZERO_WIDTH = "\u200b\u200c\u200d\u2060\ufeff"
EMOJI_RANGES = (
    "\U0001F000-\U0001FAFF"  # pictographs, emoticons, transport and other symbols
    "\u2600-\u27bf"  # miscellaneous symbols and dingbats
    "\ufe0f"  # the variation selector that follows many emoji
)
NAME_STRIP_PATTERN = f"[{ZERO_WIDTH}{EMOJI_RANGES}]"


def clean_name_expr(raw: Column) -> Column:
    """Remove emoji and zero-width characters, then trim outer white space."""
    return F.regexp_replace(F.regexp_replace(raw, NAME_STRIP_PATTERN, ""), r"^\s+|\s+$", "")


def clean_name_text(raw: str) -> str:
    """The same cleaning for one name held on the driver (a schema, never data)."""
    return re.sub(r"^\s+|\s+$", "", re.sub(NAME_STRIP_PATTERN, "", raw))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename columns: cleaned, empty ones ``unnamed_<i>``, repeats suffixed ``_1``, ``_2``."""
    seen: dict[str, int] = {}
    names = []
    for i, c in enumerate(df.columns):
        n = clean_name_text(c) or f"unnamed_{i}"
        k = seen.get(n, 0)
        seen[n] = k + 1
        names.append(n if k == 0 else f"{n}_{k}")
    return df.toDF(*names)


def is_float(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))
