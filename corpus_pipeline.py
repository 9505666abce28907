"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
in the columns of the input; the last returns the pieces of training windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from turnstile.llm.tables import materialised
from turnstile.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents predicted toxic, as the labelled ones among ``docs`` teach it."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its shingles."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its weight, in training order."""
    return mixing.curriculum(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut and join the documents to training windows of token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; each one's result is written before the next starts."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialised(stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, base_dir)
