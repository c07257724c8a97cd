"""Group spelling variants: each word's much commoner neighbour at one edit is its likely right form.

Two words that differ by one inserted, deleted or replaced letter agree in all but one
of their PIECES parts, so words are brought together by what is left without one part.
Blocks of such words are compared at once through bit sets: for each position, one set
per letter tells which words have it there.  Walking through the positions, one set
follows the words without an error so far and others those with one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import save

# Runs of letters that count as words.
LETTERS = "[A-Za-zÀ-ÿ]+"
PIECES = 3
# Words that are compared at once; larger groups are cut into slices, and each pair of slices is compared.
BLOCK = 2048
# A right form is at least so many times as frequent.
COMMONER = 10


def count_words(df: DataFrame, text_col: str = "text", shortest: int = 7, times: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words with so many letters and occurrences; only A to Z are lower-cased."""
    words = df.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(LETTERS), F.lit(0))).alias("raw")).filter(F.length("raw") >= shortest)
    # Counted as written first, so that each spelling is lower-cased once.
    counted = words.groupBy("raw").agg(F.count("*").alias("n"))
    lower = F.translate("raw", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= times)


def _has_letter(letters: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each asked letter, the bit set of the words that have it at this position."""
    distinct, which = np.unique(asked, return_inverse=True)
    bits = np.packbits(distinct[:, None] == letters[None, :], axis=1)
    wide = np.zeros((len(distinct), -(-bits.shape[1] // 8) * 8), np.uint8)
    wide[:, : bits.shape[1]] = bits
    return wide.view(np.uint64)[which]


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at one edit among distinct words; each pair comes in one order or both."""
    n, size = len(words), np.array([len(w) for w in words])
    longest = size.max(initial=0)
    padded = "".join(w.ljust(longest, "\0") for w in words)
    letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(n, longest).T  # a row for each position
    exact = _has_letter(size * 0, size * 0)
    replaced, deleted = np.zeros_like(exact), np.zeros_like(exact)
    for i in range(longest):
        here = _has_letter(letters[i], letters[i])
        # After a letter too many, a word has at i what the other one has at i - 1.
        deleted = (deleted & _has_letter(letters[i - 1], letters[i]) if i else deleted) | exact
        replaced = replaced & here | exact & ~here  # also finds one letter more at the end
        exact = exact & here
    found = replaced | deleted & _has_letter(size, size - 1)
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1)[:, :n])


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    block = block.drop_duplicates("word")
    left, right = near_pairs(block["word"].tolist())
    left, right = np.concatenate([left, right]), np.concatenate([right, left])
    pairs = {"word": block["word"].to_numpy()[left], "near": block["word"].to_numpy()[right], "near_n": block["n"].to_numpy()[right]}
    return pd.DataFrame(pairs).drop_duplicates()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs at one edit in a table of distinct ``word`` and ``n``."""
    # What is left of a word without one part, for pairs whose shorter word has `short` letters.
    parts = F.expr(f"""flatten(transform(array(length(word) - 1, length(word)), short -> transform(sequence(0, {PIECES - 1}), i -> struct(
        short, xxhash64(short, i, left(word, i * short div {PIECES}), right(word, short - (i + 1) * short div {PIECES})) as key))))""")
    entries = words.select("word", "n", F.explode(parts).alias("part")).select("word", "n", "part.*")
    large = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("slices")).filter("slices > 1")
    sliced = entries.join(large, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = sliced.withColumn("own", F.pmod(F.xxhash64("word"), "slices"))
    placed = own.withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
    blocks = 1 + 2 * PIECES * words.count() // BLOCK
    block = F.pmod(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")), F.lit(blocks))
    # Words of 128 letters and more keep to themselves, as a block is as wide as its longest word.
    width = F.greatest(F.lit(6), F.floor(F.log2(F.greatest("short", F.lit(1)))))
    grouped = placed.select("word", "n", block.alias("block"), width.alias("width")).groupBy("width", "block")
    return grouped.applyInPandas(_compare, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last form; each round doubles the steps taken."""
    roots = save(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame) -> DataFrame:
    """The likely right form of each word of a vocabulary with distinct ``word`` and its count ``n``.

    ``form`` is the most frequent word at one edit (ties: the first in code-point
    order) if it is at least COMMONER times as frequent, else null; ``root`` is where
    the forms end, the word itself if it has none.  ``n_near`` counts all words at one
    edit and ``form_n`` is the form's count.  Null words are left out.
    """
    words = save(words.filter("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    right = -F.col("best.less") >= COMMONER * F.col("n")
    found = save(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(right, F.col("best.near")).alias("form"), F.when(right, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
