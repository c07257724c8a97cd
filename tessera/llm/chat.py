"""Format conversations as training texts of bounded length.

The running number of tokens assigns each turn to a window, so windows begin and
end with turns.  A later window repeats the system turn and the latest turns
before it as context.  Only assistant texts that a window is the first to show
carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import Codec

NEW, AGAIN, TEXT, END = "<|turn|>", "<|again|>", "<|text|>", "<|end|>"
# Signs that a trainer may read as control strings, after any number of backslashes in their middle.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that none is left in the text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_windows(
    df: DataFrame, codec: Codec, budget: int = 2048, history_turns: int = 4,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per window: the conversation, ``window``, ``formatted``, ``loss`` and ``n_tokens``.

    ``loss`` lists the start and length, in code points of ``formatted``, of the texts
    to learn.  A window takes new turns that begin within the same half budget of tokens;
    a last one that reaches far beyond it gets a window of its own.  The rest is for the
    system turn and up to ``history_turns`` turns of history, as far as they fit.  Turns
    are never cut, so only a turn that does not fit together with the system turn makes
    its window longer than the budget.  Null roles and texts count as empty.  Turns of equal
    number are ordered by role and text; repeated rows are turns of their own.
    """
    turns = df.select(
        F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).withColumn("head", F.concat(escape(F.col("role")), F.lit(TEXT))).withColumn("body", escape(F.col("text")))
    counted = turns.withColumn("tokens", F.size(codec.encode(F.concat(F.lit(NEW), "head", "body", F.lit(END)))))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.select(
        "conv", "role", "head", "body", "tokens",
        F.row_number().over(order).alias("at"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
        F.first(F.when(F.col("role") == "system", F.struct("head", "body", "tokens")), ignorenulls=True).over(earlier).alias("system"),
    )
    half = budget // 2
    begins, ends = F.floor(F.col("before") / half), F.floor((F.col("before") + F.col("tokens") - 1) / half)
    alone = (begins < ends) & (F.col("tokens") > budget // 4)
    placed = placed.withColumn("window", 2 * begins + alone.cast("int"))
    again = F.struct("before", "role", "head", "body", "tokens")
    with_history = placed.withColumn("recent", F.collect_list(again).over(Window.partitionBy("conv").orderBy("at").rowsBetween(-history_turns, -1)))
    windows = with_history.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "head", "body", (F.col("role") == "assistant").alias("learn"), "tokens"))).alias("new"),
        F.min_by(F.struct("before", "system", "recent"), "at").alias("first"),
    )
    # History ends where it would take more than a quarter of the budget or what is left of it; the system turn stands at the top instead.
    taken = F.aggregate("new", F.coalesce("first.system.tokens", F.lit(0)), lambda a, t: a + t["tokens"])
    room = F.least(F.lit(budget // 4), F.lit(budget) - taken)
    recent = F.filter("first.recent", lambda t: (t["role"] != "system") & (F.col("first.before") - t["before"] <= room))

    def part(mark: str, t: Column, learn: Column) -> Column:
        return F.struct(F.concat(F.lit(mark), t["head"]).alias("lead"), t["body"].alias("body"), learn.alias("learn"), t["tokens"].alias("tokens"))

    system = F.filter(F.array("first.system"), lambda t: t.isNotNull())
    parts = F.concat(
        F.transform(F.concat(system, F.transform(recent, lambda t: F.struct(t["head"].alias("head"), t["body"].alias("body"), t["tokens"].alias("tokens")))),
                    lambda t: part(AGAIN, t, F.lit(False))),
        F.transform("new", lambda t: part(NEW, t, t["learn"])),
    )
    sized = windows.select("conv", "window", parts.alias("parts")).withColumn(
        "sizes", F.transform("parts", lambda p: F.length(p["lead"]) + F.length(p["body"]) + len(END)))
    spans = F.transform("parts", lambda p, i: F.struct(
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.length(p["lead"])).alias("start"),
        F.length(p["body"]).alias("length"), p["learn"].alias("learn")))
    return sized.select(
        F.col("conv").alias(conversation), "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss"),
        F.aggregate("parts", F.lit(0), lambda a, p: a + p["tokens"]).alias("n_tokens"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Add what formatted windows say: ``turns`` (role, text) that are new in them, and the ``learnt`` texts."""
    parts = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda p: p.startswith(NEW))
    cut = F.transform(parts, lambda p: F.split(p, r"<\|text\|>", 2))
    return windows.withColumn(
        "turns", F.transform(cut, lambda c: F.struct(unescape(F.substr(c[0], F.lit(len(NEW) + 1))).alias("role"), unescape(c[1]).alias("text")))
    ).withColumn("learnt", F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))))


def conversation_digests(df: DataFrame, rank_file: str) -> DataFrame:
    """Format conversations, read the windows back, and give one row of counts and digests for each conversation."""
    read = read_windows(format_windows(df, Codec(df.sparkSession, rank_file)))
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "learnt"))).alias("w"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_windows"), F.max("n_tokens").alias("most_tokens"),
    ).withColumn("turns", F.flatten("w.turns")).withColumn("learnt", F.array_join(F.flatten("w.learnt"), ""))
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"), "n_windows", "most_tokens",
    )
