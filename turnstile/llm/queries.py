"""The text operators applied to whole tables of a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    chat,
    cover_tree,
    decontaminate,
    divergence,
    exact_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    toxicity,
    warc,
)
from turnstile.sources.tables import read_table


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's part in a training mix of all sources, in training order."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("copies")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its links of cosine 0.98 or more inside its label."""
    return cover_tree.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from seekable archives, with its digest and what it repeats."""
    written, folder = warc.archive_pages(read_table(spark, base_dir, "pages"))
    index = warc.normalise_archives(written, f"{folder}/whole", f"{folder}/records")
    return warc.read_records(index, f"{folder}/records").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from the labels."""
    docs = read_table(spark, base_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good text, learnt from the labels."""
    docs = read_table(spark, base_dir, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs, read_table(spark, base_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of texts that share three quarters of their shingles."""
    return ngram_join.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training windows, each with a digest of its ids.

    The tokenizer folder defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), path)
    return packed.withColumn("ids_crc32", F.arrow_udf(packing.ids_digest, "bigint")("ids")).drop("ids")


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation in the chat format, its roles repaired at least cost."""
    return chat.format_chats(read_table(spark, base_dir, "conversations"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with how much of it stands in benchmark items, and in which."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = decontaminate.find_passages(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = decontaminate.words_hit()
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language."""
    return divergence.compare_sources(read_table(spark, base_dir, "documents", ["lang", "source", "text"]))
