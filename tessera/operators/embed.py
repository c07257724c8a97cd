"""Selecting cells and embedding the signature.

For a locator value ``x`` at position ``p`` one digest of ``key + x + p`` gives
three draws: the pair is a hit when ``r0 mod gamma == 0``; the hit writes
carrier ``carriers[r1 mod k]`` and signature bit ``r2 mod L``.  The cell then
moves to slot ``H(key, x, bit) mod size`` of its value group.  All of this is a
per-row projection; the only data-dependent step is the group lookup, which is
a join against the domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tessera.functions.hashing import canonical_text, digest, draws, keyed_hash, split_digest
from tessera.operators.common import col_ref, column_type, exact_double
from tessera.plans.plan import MarkPlan

# Spread of rows without a write over shuffle partitions in the non-broadcast lookup.
_SALT_BUCKETS = 4096
# Largest domain that is sent whole to every task, and what a row takes besides its values.
BROADCAST_BYTES, ROW_BYTES = 128 << 20, 64


def with_locator_draws(df: DataFrame, plan: MarkPlan, key: str | Column) -> DataFrame:
    """Add ``__t{p}`` (locator text), ``__hit{p}``, ``__car{p}`` and ``__bit{p}`` per locator."""
    out = df
    k = len(plan.carriers)
    for p, loc in enumerate(plan.locators):
        text = canonical_text(col_ref(loc), column_type(df, loc))
        out = out.withColumn(f"__t{p}", text)
        r0, r1, r2 = draws(key, F.col(f"__t{p}"), p)
        out = (
            out.withColumn(f"__hit{p}", F.col(f"__t{p}").isNotNull() & (F.pmod(r0, F.lit(plan.gamma)) == 0))
            .withColumn(f"__car{p}", F.pmod(r1, F.lit(k)).cast("int"))
            .withColumn(f"__bit{p}", F.pmod(r2, F.lit(plan.n_bits)).cast("int"))
        )
    return out


def draw_columns(plan: MarkPlan) -> list[str]:
    cols = []
    for p in range(len(plan.locators)):
        cols += [f"__t{p}", f"__hit{p}", f"__car{p}", f"__bit{p}"]
    return cols


def select_cells(df: DataFrame, plan: MarkPlan, key: str, keep: Sequence[str]) -> DataFrame:
    """One row per hit: ``keep`` columns, locator_position, carrier, bit_pos."""
    drawn = with_locator_draws(df, plan, key)
    carriers = F.array(*[F.lit(c) for c in plan.carriers])
    per_pos = F.array(
        *[
            F.struct(
                F.lit(p).alias("locator_position"),
                F.col(f"__hit{p}").alias("hit"),
                F.element_at(carriers, F.col(f"__car{p}") + 1).alias("carrier"),
                F.col(f"__bit{p}").alias("bit_pos"),
            )
            for p in range(len(plan.locators))
        ]
    )
    return (
        drawn.select(*[col_ref(c).alias(c) for c in keep], F.explode(per_pos).alias("h"))
        .filter("h.hit")
        .select(*keep, "h.locator_position", "h.carrier", "h.bit_pos")
    )


def signature_char(signature: str, bit: Column) -> Column:
    """The signature's character at a bit position, as text ``'0'`` or ``'1'``."""
    return F.lit(signature).substr(bit + 1, F.lit(1))


def winning_write(plan: MarkPlan, carrier_index: int) -> tuple[Column, Column, Column]:
    """(locator text, bit, position) of the last locator whose hit writes this carrier.

    When several locators hit the same cell, the highest position wins.
    """
    text = bit = pos = None
    for p in reversed(range(len(plan.locators))):
        cond = F.col(f"__hit{p}") & (F.col(f"__car{p}") == carrier_index)
        t, b, q = F.when(cond, F.col(f"__t{p}")), F.when(cond, F.col(f"__bit{p}")), F.when(cond, F.lit(p))
        text = t if text is None else F.coalesce(text, t)
        bit = b if bit is None else F.coalesce(bit, b)
        pos = q if pos is None else F.coalesce(pos, q)
    return text, bit, pos


def _value_for_lookup(col: Column, data_type: DataType, domain_type: DataType) -> Column:
    if isinstance(domain_type, StringType):
        return col.cast("string")
    return exact_double(col, data_type)


def _set_field(df: DataFrame, name: str, value: Column) -> DataFrame:
    parts = name.split(".")
    if len(parts) == 1:
        return df.withColumn(name, value)
    top = parts[0]
    path = ".".join(parts[1:])
    return df.withColumn(top, F.col(f"`{top}`").withField(path, value))


def domain_bytes(domain: DataFrame) -> int:
    """Upper estimate of the memory that a domain's groups take in a task."""
    text = F.concat(F.col("value").cast("string"), F.array_join(F.col("members").cast("array<string>"), ""))
    return domain.agg(F.sum(F.octet_length(text) + ROW_BYTES)).first()[0] or 0


def embed(
    df: DataFrame,
    plan: MarkPlan,
    key: str | Column,
    domain: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    with_writes: bool = False,
) -> DataFrame:
    """Mark ``df``: every hit cell moves to the keyed slot of its value group.

    Nulls, NaN, values without a group and singleton groups are left alone.
    Row count, schema and all non-carrier cells are unchanged.

    A domain of at most ``broadcast_bytes`` is broadcast and the whole step is one
    narrow projection.  Otherwise only rows with at least one hit go through
    the (shuffled) lookup joins; the others pass straight through, and rows
    without a write to a given carrier are salted so they do not pile up on
    one join key.

    A key that is a column of ``df`` marks each row with its own, so copies for
    several owners are made in one pass.

    With ``with_writes`` the result keeps ``__o<i>`` (the value before) and
    ``__w<i>`` (the value written, or null when carrier i was not written),
    from which :func:`cell_changes` derives a change log without a join.
    """
    original_cols = df.columns
    domain_value_type = domain.schema["value"].dataType
    drawn = with_locator_draws(df, plan, key)

    for i, c in enumerate(plan.carriers):
        text, bit, _ = winning_write(plan, i)
        value = _value_for_lookup(col_ref(c), column_type(df, c), domain_value_type)
        writes = text.isNotNull() & value.isNotNull()
        drawn = (
            drawn.withColumn(f"__x{i}", text)
            .withColumn(f"__b{i}", bit)
            .withColumn(f"__v{i}", value)
            .withColumn(f"__writes{i}", writes)
        )

    any_hit = None
    for p in range(len(plan.locators)):
        h = F.col(f"__hit{p}")
        any_hit = h if any_hit is None else (any_hit | h)

    small = broadcast_bytes > 0 and domain_bytes(domain) <= broadcast_bytes
    if small:
        marked = _lookup_and_write(drawn, plan, key, domain, salted=False)
    else:
        hit_rows = drawn.filter(any_hit)
        quiet = drawn.filter(~any_hit)
        marked_hits = _lookup_and_write(hit_rows, plan, key, domain, salted=True)
        quiet = quiet.select(
            "*", *[F.lit(None).cast(domain_value_type).alias(f"__w{i}") for i in range(len(plan.carriers))]
        )
        marked = marked_hits.unionByName(quiet.select(*marked_hits.columns))

    for i, c in enumerate(plan.carriers):
        target_type = column_type(df, c)
        new_value = F.col(f"__w{i}").cast(target_type)
        if with_writes:
            marked = marked.withColumn(f"__o{i}", col_ref(c))
        marked = _set_field(marked, c, F.coalesce(new_value, col_ref(c)))
    keep = list(original_cols)
    if with_writes:
        keep += [x for i in range(len(plan.carriers)) for x in (f"__o{i}", f"__w{i}")]
    return marked.select(*[F.col(f"`{c}`") for c in keep])


def _lookup_and_write(
    drawn: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, salted: bool
) -> DataFrame:
    out = drawn
    for i, c in enumerate(plan.carriers):
        groups = domain.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__gv{i}"), F.col("members").alias(f"__m{i}")
        )
        if salted:
            groups = groups.withColumn(f"__gs{i}", F.lit(0))
            salt = F.when(F.col(f"__writes{i}"), F.lit(0)).otherwise(
                1 + F.pmod(F.xxhash64(*[F.col(f"__t{p}") for p in range(len(plan.locators))]), F.lit(_SALT_BUCKETS))
            )
            out = out.withColumn(f"__ls{i}", salt).withColumn(
                f"__lk{i}", F.when(F.col(f"__writes{i}"), F.col(f"__v{i}"))
            )
            cond = (out[f"__lk{i}"] == groups[f"__gv{i}"]) & (out[f"__ls{i}"] == groups[f"__gs{i}"])
            out = out.join(groups, cond, "left").drop(f"__gv{i}", f"__gs{i}", f"__ls{i}", f"__lk{i}")
        else:
            out = out.withColumn(f"__lk{i}", F.when(F.col(f"__writes{i}"), F.col(f"__v{i}")))
            out = out.join(F.broadcast(groups), out[f"__lk{i}"] == groups[f"__gv{i}"], "left").drop(
                f"__gv{i}", f"__lk{i}"
            )
        size = F.size(f"__m{i}")
        h = keyed_hash(key, F.col(f"__x{i}"), signature_char(plan.signature, F.col(f"__b{i}")))
        new = F.when(
            F.col(f"__writes{i}") & F.col(f"__m{i}").isNotNull() & (size >= 2),
            F.element_at(F.col(f"__m{i}"), (F.pmod(h, size) + 1).cast("int")),
        )
        out = out.withColumn(f"__w{i}", new).drop(f"__m{i}")
    return out


def with_hits(df: DataFrame, plan: MarkPlan, key: str | Column, name: str, gammas: Sequence[int] = ()) -> DataFrame:
    """Add the row's hits as an array of (locator_position, hit, x, carrier, bit_pos, value); ``hit`` is true.

    With ``gammas`` these replace the plan's own, and each hit has the ``gammas`` that select it.
    """
    types = [column_type(df, c) for c in plan.carriers]
    numeric = all(isinstance(t, NumericType) for t in types)
    vals = []
    for c, t in zip(plan.carriers, types):
        vals.append(exact_double(col_ref(c), t) if numeric else col_ref(c).cast("string"))
    values = F.array(*vals)
    carriers = F.array(*[F.lit(c) for c in plan.carriers])
    out, per_pos = df, []
    for p, loc in enumerate(plan.locators):
        out = out.withColumn(f"__t{p}", canonical_text(col_ref(loc), column_type(df, loc)))
        out = out.withColumn(f"__d{p}", digest(key, F.col(f"__t{p}"), str(p)))
        r0, r1, r2 = split_digest(F.col(f"__d{p}"))
        selected = [F.pmod(r0, F.lit(g)) == 0 for g in gammas or [plan.gamma]]
        carrier = F.pmod(r1, F.lit(len(plan.carriers))).cast("int") + 1
        fields = [
            F.lit(p).alias("locator_position"),
            F.lit(True).alias("hit"),
            F.col(f"__t{p}").alias("x"),
            F.element_at(carriers, carrier).alias("carrier"),
            F.pmod(r2, F.lit(plan.n_bits)).cast("int").alias("bit_pos"),
            F.element_at(values, carrier).alias("value"),
        ]
        if gammas:
            fields.append(F.array_compact(F.array(*[F.when(s, F.lit(g).cast("long")) for s, g in zip(selected, gammas)])).alias("gammas"))
        # Few rows are hits: all but the first draw is worked out for these alone.
        per_pos.append(F.when(F.col(f"__t{p}").isNotNull() & reduce(Column.__or__, selected), F.struct(*fields)))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], F.array_compact(F.array(*per_pos)).alias(name))


def hit_cells(df: DataFrame, plan: MarkPlan, key: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Hits with the carrier cell value: ``keep``, locator_position, x, carrier, bit_pos, value.

    ``value`` is the carrier cell as a double for numeric carriers, else as text;
    NaN becomes null.
    """
    return (
        with_hits(df, plan, key, "__hits").select(*[col_ref(c).alias(c) for c in keep], F.explode("__hits").alias("h"))
        .select(*keep, "h.locator_position", "h.x", "h.carrier", "h.bit_pos", "h.value")
    )


def cell_changes(marked_with_writes: DataFrame, plan: MarkPlan, key: Sequence[str]) -> DataFrame:
    """Change log ``(key..., column_name, old_value, new_value)`` from :func:`embed` with writes.

    One row per carrier cell whose written value differs from the old one;
    values as doubles (numeric carriers) or text.  A narrow projection: no
    join with the original is needed.
    """
    numeric = isinstance(marked_with_writes.schema["__w0"].dataType, NumericType) if plan.carriers else True
    cast = "double" if numeric else "string"
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__o{i}").cast(cast).alias("old_value"),
                F.col(f"__w{i}").cast(cast).alias("new_value"),
            )
            for i, c in enumerate(plan.carriers)
        ]
    )
    return (
        marked_with_writes.select(*[col_ref(k).alias(k) for k in key], F.explode(cells).alias("c"))
        .filter(F.col("c.new_value").isNotNull() & ~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select(*key, "c.column_name", "c.old_value", "c.new_value")
    )


def embed_statistics(df: DataFrame, plan: MarkPlan, key: str, domain: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """One row: hits, skips by cause (null, no group, singleton), writes, changed cells, rows written.

    ``hits = null_skips + no_group_skips + singleton_skips + writes``.  A write
    may leave the value as it was; ``cells_changed`` counts the cells that
    differ after the last locator on each cell has won.
    """
    hits = hit_cells(df, plan, key, keep=row_key)
    groups = domain.select(F.col("column_name").alias("carrier"), "value", "members", "group_size")
    joined = hits.join(groups, ["carrier", "value"], "left")
    h = keyed_hash(key, F.col("x"), signature_char(plan.signature, F.col("bit_pos")))
    new_value = F.element_at("members", (F.pmod(h, F.col("group_size")) + 1).cast("int"))
    write = F.coalesce(F.col("group_size") >= 2, F.lit(False))
    cells = joined.select(
        *row_key,
        "carrier",
        "locator_position",
        F.col("value").isNull().alias("null_skip"),
        (F.col("value").isNotNull() & F.col("members").isNull()).alias("no_group_skip"),
        (F.col("group_size") == 1).alias("singleton_skip"),
        write.alias("write"),
        F.when(write, new_value).alias("new_value"),
        "value",
    )
    # One group per row.  Several locators may hit the same carrier of a row
    # and the last locator's write wins; carriers are few, so each carrier's
    # winning write is its own column (max_by skips rows of other carriers).
    per_row = cells.groupBy(*row_key).agg(
        F.count("*").alias("hits"),
        F.count_if("null_skip").alias("null_skips"),
        F.count_if("no_group_skip").alias("no_group_skips"),
        F.count_if("singleton_skip").alias("singleton_skips"),
        F.count_if("write").alias("writes"),
        *[
            F.max_by(
                F.struct("write", "new_value", "value"), F.when(F.col("carrier") == c, F.col("locator_position"))
            ).alias(f"__w{i}")
            for i, c in enumerate(plan.carriers)
        ],
    )
    changed = [
        F.coalesce((F.col(f"__w{i}.write") & (F.col(f"__w{i}.new_value") != F.col(f"__w{i}.value"))).cast("int"), F.lit(0))
        for i in range(len(plan.carriers))
    ]
    return per_row.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        F.coalesce(F.sum("null_skips"), F.lit(0)).alias("null_skips"),
        F.coalesce(F.sum("no_group_skips"), F.lit(0)).alias("no_group_skips"),
        F.coalesce(F.sum("singleton_skips"), F.lit(0)).alias("singleton_skips"),
        F.coalesce(F.sum("writes"), F.lit(0)).alias("writes"),
        F.coalesce(F.sum(sum(changed[1:], changed[0]) if changed else F.lit(0)), F.lit(0)).cast("long").alias("cells_changed"),
        F.count_if(F.col("writes") > 0).alias("rows_written"),
    )
