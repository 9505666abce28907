"""Exact duplicates by two-pass Bloom filtering.

Most texts of a corpus occur once, so grouping all of them by hash moves rows
that have nothing to meet. Pass one counts how often each slot of a counting
Bloom filter is hit; only slots hit twice or more are kept, as 64-bit words.
Pass two looks every row up in those words: a row with all its slots hit
repeatedly *may* have a copy and is shuffled to its group; every other row is
certainly alone and passes straight through. A false positive costs a shuffled
row, never a wrong result.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.sources.sinks import new_job_dir, write_parquet

# The filter has at least SLOTS_PER_ROW slots for each row, so that about one row
# in sixty without a copy is taken for repeated. It is broadcast as one
# (index, word) row for each 64 slots that hold a repeated one: MOST_BITS bounds
# that to 2**22 rows, some 130 MB, enough for thirty million rows. Beyond, more
# and more rows shuffle their digests; the result stays the same.
SLOTS_PER_ROW = 8
MOST_BITS = 28
FILTER_HASHES = 2
# The copies of one text are spread over this many tasks.
SALTS = 64


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the normalised text in UTF-8; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def filter_bits(rows: int) -> int:
    """The logarithm of the filter's slots for a table of ``rows`` rows."""
    return min(MOST_BITS, max(10, (SLOTS_PER_ROW * rows - 1).bit_length()))


def _slots(digest: Column, bits: int) -> list[Column]:
    """The filter slots of a digest, one per hash function."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(1 << bits)) for i in range(FILTER_HASHES)]


def repeated_slots(digests: DataFrame, bits: int) -> DataFrame:
    """Pass one: 64-slot words of the filter with a bit set where a slot was hit twice or more.

    The counts combine before the shuffle, so a digest that a third of all rows
    share arrives as one row per task.
    """
    hits = digests.select(F.explode(F.array(*_slots(F.col("text_sha256"), bits))).alias("slot"))
    often = hits.groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1")
    return often.groupBy(F.shiftright("slot", 6).alias("word_index")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("word")
    )


def maybe_repeated(digests: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """Pass two: add ``maybe``, true where every slot of the row was hit repeatedly."""
    out = digests.withColumn("maybe", F.lit(True))
    for slot in _slots(F.col("text_sha256"), bits):
        # At most 2**(MOST_BITS - 6) rows: see MOST_BITS.
        out = (
            out.withColumn("slot", slot)
            .withColumn("word_index", F.shiftright("slot", 6))
            .join(F.broadcast(words), "word_index", "left")
            .withColumn(
                "maybe",
                F.col("maybe")
                & F.coalesce(F.expr("shiftright(word, cast(slot & 63 as int)) & 1L") == 1, F.lit(False)),
            )
            .drop("slot", "word_index", "word")
        )
    return out


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays.

    Texts are equal when they are identical after lower-casing A-Z. Of equal
    texts the row with the largest id stays. Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``; other columns are not read.

    A null text counts as empty, so null and empty texts are one group. Rows
    that repeat an id are counted one by one, and each is kept if its id is the
    group's largest. A null id is never preferred to another one. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    # The digests are read by both passes and by the grouping: written once, the
    # texts are hashed once and a lost executor costs only a read.
    digests = write_parquet(narrow, f"{new_job_dir(spark, 'exact_dedup')}/digests")
    bits = filter_bits(digests.count())
    split = maybe_repeated(digests, repeated_slots(digests, bits), bits)
    alone = split.where("not maybe").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    repeated = split.where("maybe").drop("maybe").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    # A text's copies are summed up by salt and then by text, and get the sum back the same way.
    parts = repeated.groupBy("text_sha256", "salt").agg(F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy("text_sha256").agg(F.max("most").alias("keep_id"), F.sum("n").alias("group_size"))
    known = parts.select("text_sha256", "salt").join(groups, "text_sha256")
    grouped = repeated.join(known, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped).withColumnRenamed("doc_id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, columns unchanged: the row that :func:`mark_exact_duplicates` keeps.

    Rows that repeat both text and id are one document too. Rows without a
    possible copy are neither shuffled nor compared.
    """
    spark = docs.sparkSession
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("doc_id"),
        text_digest(docs[text_col]).alias("text_sha256"),
    )
    digests = write_parquet(packed.drop("row"), f"{new_job_dir(spark, 'exact_dedup')}/digests")
    bits = filter_bits(digests.count())
    words = repeated_slots(digests, bits)
    split = maybe_repeated(packed, words, bits)
    stays = (
        maybe_repeated(digests, words, bits)
        .where("maybe")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"))
        .withColumnRenamed("text_sha256", "keep_sha256")
    )
    # Joined on id and text, so that the copies of one text spread over all tasks.
    repeated = (
        split.where("maybe")
        .join(
            stays,
            (F.col("text_sha256") == F.col("keep_sha256")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
            "left_semi",
        )
        .dropDuplicates(["doc_id", "text_sha256"])
    )
    return split.where("not maybe").select("row.*").unionByName(repeated.select("row.*"))
