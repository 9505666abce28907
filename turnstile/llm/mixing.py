"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over training. The integral of its
schedule says how many words the source supplies in all (its target); the
running integral says when. Each document covers a stretch of its source's
words, and inverting the source's cumulative demand at that stretch gives the
moment of training at which it is due. Sorting by that position interleaves
the sources so that every part of the output holds them in the scheduled
proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.sinks import new_job_dir, write_parquet

# Weight of a source at the start and at the end of training, by the source's
# place in code-point order, repeating. The means are 5, 2 and 1: heavy sources
# fade, light ones come in late.
SCHEDULES: tuple[tuple[float, float], ...] = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
OVERALL = 1.5  # words of the mix / words of the corpus
MAX_EPOCHS = 2  # no source is read more often than this

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source and slice are ordered in one task. Slices cut the
# hash range evenly, so their number alone bounds a task, also for a source
# that holds most of the corpus.
ROWS_PER_SLICE = 20_000
MIN_SLICES = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    overall: float = OVERALL,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Words that each source supplies, from one row per source (``source``, ``source_size``).

    Sources share ``overall`` times all words by mean weight. One whose share
    exceeds ``max_epochs`` times its size stops there and the others share the
    excess, until none is above. That fixed point is ``min(cap, level * weight)``
    for one level: with sources ordered by the level at which they reach their
    cap, the level is the largest of those that each prefix of capped sources
    would give. The windows run over one row per source, not over documents.
    """
    total = Window.partitionBy()
    ranked = sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    table = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedules])
    weighted = ranked.withColumn("schedule", F.get(table, F.col("place") % len(schedules))).select(
        "source",
        "source_size",
        F.col("schedule.start").alias("weight_start"),
        F.col("schedule.end").alias("weight_end"),
        ((F.col("schedule.start") + F.col("schedule.end")) / 2).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
        (F.sum("source_size").over(total) * overall).alias("wanted"),
        "place",
    )
    by_level = Window.orderBy((F.col("cap") / F.col("weight")).asc(), "place")
    capped_before = F.coalesce(
        F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", (F.col("wanted") - capped_before) / weight_left)
    return levelled.withColumn(
        "target", F.least("cap", F.max("level").over(total) * F.col("weight"))
    ).select("source", "source_size", "weight_start", "weight_end", "target")


def training_position(demand: Column, target: Column, start: Column, end: Column) -> Column:
    """When, between 0 and 1, a source has supplied ``demand`` of its ``target`` words.

    Inverts the integral of a weight that runs straight from ``start`` to
    ``end``; written so that it also holds for a constant weight.
    """
    area = (start + end) / 2
    share = F.when(target > 0, F.least(demand / target, F.lit(1.0))).otherwise(0.0)
    return 2 * share * area / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * share * area, F.lit(0.0))))


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    overall: float = OVERALL,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document, sorted by the moment of training at which it is due.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (the
    source's words in the mix), ``taken`` (the document's words in the mix,
    repeats counted), ``copies`` (the same as whole documents, for readers that
    do not cut texts) and ``position`` (0 to 1, of the first copy). Inside a
    source, documents come in the order of a hash of id and text, so reruns
    agree. The word at which a source's demand ends may lie inside a document,
    which is then taken in part.

    A null source is a source of its own, last in order. Null and empty texts
    have size 0 and take part with no words; they count as one copy if the
    demand passes their place. Rows that repeat one another are taken one by
    one. An empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"),
    )
    sized = write_parquet(sized, f"{new_job_dir(spark, 'mixing')}/sizes")
    slices = max(MIN_SLICES, -(-sized.count() // ROWS_PER_SLICE))
    sized = sized.withColumn("slice", F.pmod(F.col("draw"), F.lit(slices)))

    # Words before each slice of its source, from one row per source and slice.
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_slice.select(
        F.col("source").alias("_source"),
        F.col("slice").alias("_slice"),
        F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"),
    )
    targets = source_targets(
        by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), schedules, overall, max_epochs
    ).withColumnRenamed("source", "_source")
    places = offsets.join(targets, offsets["_source"].eqNullSafe(targets["_source"])).drop(targets["_source"])

    within = (
        Window.partitionBy("source", "slice")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .withColumn("begins", F.col("slice_start") + F.col("inside"))
    )
    # In each epoch the source's words are read again from the first; the target
    # ends somewhere in the last one.
    wanted = F.round("target").cast("long")
    epochs = [F.col("begins") + e * F.col("source_size") for e in range(max_epochs)]
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin)) for begin in epochs)
    copies = sum((begin + F.col("size") / 2 < F.col("target")).cast("int") for begin in epochs)
    mixed = placed.select(
        F.col("doc_id").alias(id_col),
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
        copies.cast("int").alias("copies"),
        training_position(F.col("begins"), F.col("target"), F.col("weight_start"), F.col("weight_end")).alias(
            "position"
        ),
    )
    return mixed.repartitionByRange("position", id_col).sortWithinPartitions("position", id_col)


def curriculum(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus itself: rows of ``docs`` in training order, repeated as often as they are taken.

    Columns are those of ``docs``. Ids must be unique: they are how a place in
    the mix finds its text. The second copy of a document follows one pass over
    its source later than the first.
    """
    plan = mix_sources(docs, id_col=id_col, **options)
    places = plan.where("copies > 0").select(
        F.col(id_col).alias("_mix_id"),
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1),
                lambda e: F.least(
                    F.lit(1.0), F.col("position") + e * F.col("source_size") / F.greatest(F.col("target"), F.lit(1.0))
                ),
            )
        ).alias("_mix_position"),
    )
    return (
        docs.join(places, docs[id_col].eqNullSafe(places["_mix_id"]))
        .repartitionByRange("_mix_position", "_mix_id")
        .sortWithinPartitions("_mix_position", "_mix_id")
        .select([docs[c] for c in docs.columns])
    )
