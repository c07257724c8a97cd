"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples; words that
tell toxic examples from others weigh more.  The examples are few enough to send
to every task as an inverted index.  The lists of common words are kept in blocks
of examples with the largest weight in each, and only blocks that may hold one of
the nearest examples are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import free_kept_tables, save
from tessera.sources.tables import read_table

# The classifier is fitted on at most so many labelled texts, of at most so many characters and one text more.
EXAMPLES, EXAMPLE_CHARS = 3_000, 16_000_000
# Nearest examples that vote, examples in a block, and blocks that are read before bounds are checked.
NEIGHBOURS, BLOCK, FIRST = 10, 8, 4
# A word in more than one of so many examples has a list in blocks.
COMMON = 16
# More than single precision can be wrong by in a cosine.
MARGIN = 1e-4
# Weight of the overall rate in a score, in examples as close as the nearest one.
PRIOR_WEIGHT = 0.5
TOXIC_FROM = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _LETTERS.findall((text or "").lower())


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each word by label, added up for each batch."""
    for batch in batches:
        counts: Counter = Counter()
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.update((word, label) for word in set(words_of(text.as_py())))
        keys = list(counts)
        yield pa.record_batch(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())],
            ["word", "label", "n"],
        )


def _count_terms(batches: Iterator[pa.RecordBatch], number) -> Iterator[pa.RecordBatch]:
    """How often each word of the examples stands in each text."""
    free_kept_tables()
    known = number.value
    # In small parts: lists of whole batches would stay in the worker's memory.
    for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
        terms, times, at = [], [], [0]
        for text in batch.column(1):
            counts = Counter(map(known.get, words_of(text.as_py())))
            counts.pop(None, None)
            terms.extend(counts)
            times.extend(counts.values())
            at.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
        yield pa.record_batch([batch.column(0), *lists], ["id", "terms", "times"])


def _lists(column: pa.Array) -> list[np.ndarray]:
    at = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy(), (at - at[0])[1:-1]) if len(column) else []


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs with these starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class ExampleIndex:
    """Block-max inverted index of example vectors, for exact nearest neighbours by cosine."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, idf: np.ndarray):
        """``sizes``: distinct terms of each example; ``terms`` and ``times``: one after another; ``idf``: the weight of each term."""
        self.idf = idf
        weights = (1 + np.log(times)) * idf[terms]
        own = np.repeat(np.arange(len(sizes)), sizes)
        weights /= np.sqrt(np.bincount(own, weights**2, len(sizes)))[own]
        # Examples with the same heaviest term share blocks, which makes their bounds tight.
        heaviest = np.zeros(len(sizes), np.int64)
        rising = np.argsort(weights, kind="stable")
        heaviest[own[rising]] = terms[rising]
        self.order = np.lexsort((sizes, heaviest))
        starts = (np.cumsum(sizes) - sizes)[self.order]
        self.sizes = sizes[self.order]
        run = _places(starts, self.sizes)
        self.terms, self.weights = terms[run], weights[run]
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(sizes)), self.sizes)
        self.blocks = -(-len(sizes) // BLOCK)

        counts = np.bincount(self.terms, minlength=len(idf))
        common = np.flatnonzero(counts * COMMON > len(sizes))
        self.row = np.full(len(idf), -1, np.int64)
        self.row[common] = np.arange(len(common))
        listed = self.row[self.terms] >= 0
        self.lists = np.zeros((len(common), self.blocks, BLOCK), np.float32)
        self.lists[self.row[self.terms[listed]], owner[listed] // BLOCK, owner[listed] % BLOCK] = self.weights[listed]
        self.largest = self.lists.max(axis=2, initial=0)
        rare = np.flatnonzero(~listed)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.owners, self.parts = owner[rare], self.weights[rare]
        self.counts = np.where(self.row < 0, counts, 0)
        self.first = np.cumsum(self.counts) - self.counts

    def nearest(self, texts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and cosines of each text's nearest examples, the nearest first; texts are (terms, times), one term at least."""
        query = np.zeros(len(self.idf))
        for terms, times in texts:
            weights = (1 + np.log(times)) * self.idf[terms]
            weights /= np.sqrt((weights**2).sum())
            rows = self.row[terms]
            listed = rows >= 0
            # einsum() stays in this thread; a matrix product would start threads on every core in each worker.
            rows, shared = rows[listed], weights[listed].astype(np.float32)
            bounds = np.einsum("i,ij->j", shared, self.largest[rows])
            run = _places(self.first[terms], self.counts[terms])
            sums = np.bincount(self.owners[run], self.parts[run] * np.repeat(weights, self.counts[terms]), self.blocks * BLOCK).reshape(-1, BLOCK)
            bounds = bounds + sums.max(axis=1)
            cosines = np.zeros(sums.shape)
            at_least, waiting = 0.0, np.ones(self.blocks, bool)
            read = np.argsort(-bounds, kind="stable")[:FIRST]
            while len(read):
                cosines[read] = np.einsum("i,ijk->jk", shared, self.lists[rows[:, None], read]) + sums[read]
                waiting[read] = False
                if cosines.size > NEIGHBOURS:
                    at_least = np.partition(cosines, -NEIGHBOURS, axis=None)[-NEIGHBOURS] - MARGIN
                read = np.flatnonzero(waiting & (bounds > 0) & (bounds >= at_least))
            # The few that may be among the nearest, again in double precision.
            best = np.flatnonzero((cosines.ravel() > 0) & (cosines.ravel() >= at_least))
            run = _places(self.starts[best], self.sizes[best])
            query[terms] = weights
            exact = np.bincount(np.repeat(np.arange(len(best)), self.sizes[best]), self.weights[run] * query[self.terms[run]], len(best))
            query[terms] = 0
            best = self.order[best]
            order = np.lexsort((best, -exact))[:NEIGHBOURS]
            yield best[order], exact[order]


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Share of toxic ones among each text's nearest examples, weighed by closeness, and the ids of the nearest."""
    free_kept_tables()
    ids, labels, tables = shared.value
    index, rate = ExampleIndex.__new__(ExampleIndex), labels.mean() if len(labels) else 0.0
    vars(index).update(tables)
    for batch in batches:
        texts = list(zip(_lists(batch.column(1)), _lists(batch.column(2))))
        scores, evidence = np.zeros(len(texts)), [[] for _ in texts]
        known = [i for i, (terms, _) in enumerate(texts) if len(terms)]
        for i, (best, cosines) in zip(known, index.nearest(texts[i] for i in known)):
            # Relative to the nearest: a text's length, which lowers all its cosines alike, cancels out.
            votes = (cosines / cosines[0]) ** 2
            scores[i] = ((votes * labels[best]).sum() + PRIOR_WEIGHT * rate) / (votes.sum() + PRIOR_WEIGHT)
            evidence[i] = ids[best[:3]].tolist()
        yield pa.record_batch([batch.column(0), pa.array(scores.clip(0, 1)), pa.array(evidence, pa.list_(pa.int64()))], ["id", "score", "evidence"])


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """By how many standard errors each word's share among toxic examples exceeds that among the others, or 0."""
    n_toxic, n_clean = max(1, n_toxic), max(1, n_clean)
    share = (toxic + clean) / (n_toxic + n_clean)
    error = np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / n_toxic + 1 / n_clean))
    return np.maximum(0, toxic / n_toxic - clean / n_clean) / error


def score_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id (a whole number), ``score`` (0 to 1) and ``evidence``, ids of the nearest examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of texts in ``df``; null labels
    and texts that are missing are left out, and an id that is labelled twice is
    toxic if one label says so.  At most ``EXAMPLES`` labelled texts of
    ``EXAMPLE_CHARS`` characters are used, drawn by a hash of their ids; word
    frequencies come from all rows of ``df``.  Texts that share no word with any
    example, null and empty ones among them, score 0, and so does every text if there
    are no labels.
    """
    spark = df.sparkSession
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    given = labels.filter("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("label"))
    drawn = F.broadcast(given.orderBy(F.xxhash64("id"), "id").limit(EXAMPLES))  # short rows
    sized = docs.select("id", F.length("text").alias("chars")).join(drawn, "id")
    earlier = F.sum("chars").over(Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, -1))
    drawn = save(sized.withColumn("earlier", F.coalesce(earlier, F.lit(0))).filter(F.col("earlier") < EXAMPLE_CHARS).select("id", "label").distinct(), "examples")
    chosen = F.broadcast(drawn)
    totals = dict(drawn.groupBy("label").count().collect())
    # The words of a bounded number of characters.
    words = (
        docs.join(chosen, "id").select("label", "text").mapInArrow(_distinct_words, "word string, label int, n long")
        .groupBy("word").agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"))
        .toArrow().sort_by("word")
    )
    number = spark.sparkContext.broadcast({word: i for i, word in enumerate(words["word"].to_pylist())})

    vectors = save(docs.mapInArrow(lambda it: _count_terms(it, number), "id long, terms array<int>, times array<int>"), "term-counts")
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(words))
    frequency[counted["term"].to_numpy()] = counted["count"].to_numpy()
    telling = _telling(words["toxic"].to_numpy(), words["clean"].to_numpy(), totals.get(1, 0), totals.get(0, 0))
    weights = (1 + np.log((1 + vectors.count()) / (1 + frequency))) * (1 + telling**2)
    examples = vectors.join(chosen, "id").filter(F.size("terms") > 0).orderBy("id").select("id", "label", "terms", "times").toArrow()
    terms, times = (np.concatenate([np.zeros(0, np.int32), *_lists(examples[c].combine_chunks())]) for c in ("terms", "times"))
    sizes = np.asarray(examples["terms"].combine_chunks().value_lengths(), np.int64)
    # Built once, not in every task; plain arrays, for workers need not have this package.
    index = vars(ExampleIndex(sizes, terms, times, weights))
    shared = spark.sparkContext.broadcast((examples["id"].to_numpy(), examples["label"].to_numpy(), index))
    return vectors.mapInArrow(lambda it: _score(it, shared), "id long, score double, evidence array<long>").withColumnRenamed("id", id_col)


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels that a model may learn from; a quarter of all ids is held out."""
    return labels.filter(~held_out()).select("doc_id", "toxic")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), learning_labels(read_table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )
