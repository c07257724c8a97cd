"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before it left, and all but the
last return them with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents
from tessera.llm.common import save
from tessera.llm.exact_dedup import drop_duplicates
from tessera.llm.mixing import take_mix
from tessera.llm.ngram_join import near_duplicates
from tessera.llm.toxicity import TOXIC_FROM, score_toxicity
from tessera.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key for each id and text, so that another text with the same id is a document of its own."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(save(dropped.select("__row"), "dropped"), "__row", "left_anti").drop("__row")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    rows = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").join(rows.select("doc_id", "__row"), "doc_id").select(F.col("__row").alias("doc_id"), "toxic")
    return _without(rows, score_toxicity(rows, labels, id_col="__row").filter(F.col("score") >= TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return drop_duplicates(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _keyed(docs)
    return _without(rows, near_duplicates(rows, id_col="__row").filter("__row <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, some documents twice and some not at all."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, ranks).select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
