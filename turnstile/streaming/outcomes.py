"""Delivery outcomes folded into the outbox as sender reports stream in.

Reports can arrive late, out of order and more than once. The outbox state
keeps, per row, the ordering key (reported_at, attempt, report_id) of the
report applied to it; a report replaces a row's outcome only when its key is
greater. The running maximum therefore ends where the batch fold over all
reports ends, whatever the micro-batch boundaries, and a repeated report or
a replayed batch changes nothing.

The stream keeps only outcomes, in a change log keyed by outbox id: a
micro-batch reads the applied keys of the ids its reports name and appends
the rows its reports win. The outbox itself is never rewritten; its current
view joins the latest outcomes when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.outbox import OUTBOX_COLUMNS
from .state import ChangeLog

REPORT_SCHEMA = (
    "report_id bigint, outbox_ids array<bigint>, attempt int, ok boolean, error string, reported_at timestamp_ntz"
)
WIN_KEY = "applied_report"
OUTCOME_COLUMNS = ("outbox_id", "email_sent", "email_error", "ids_sent_with_csv", WIN_KEY)


def with_applied_key(outbox: DataFrame) -> DataFrame:
    """The outbox as stream state: its columns plus the key of the report applied to each row."""
    key_type = "struct<reported_at: timestamp_ntz, attempt: int, report_id: bigint>"
    return outbox.select(*OUTBOX_COLUMNS, F.lit(None).cast(key_type).alias(WIN_KEY))


def winning_reports(reports: DataFrame) -> DataFrame:
    """Per named outbox id, the outranking report's outcome (``_w``) and ordering key (``_key``)."""
    per_id = reports.distinct().select(
        F.explode("outbox_ids").alias("outbox_id"),
        F.struct("reported_at", "attempt", "report_id").alias("_key"),
        "ok", "error", "outbox_ids",
    )
    return per_id.groupBy("outbox_id").agg(
        F.max_by(F.struct("ok", "error", "outbox_ids"), "_key").alias("_w"), F.max("_key").alias("_key")
    )


def _outcome_of_winner() -> dict:
    return {
        "email_sent": F.when(F.col("_w.ok"), F.lit(1)).otherwise(F.lit(0)),
        "email_error": F.when(F.col("_w.ok"), F.lit("")).otherwise(F.coalesce(F.col("_w.error"), F.lit(""))),
        "ids_sent_with_csv": F.array_join(F.sort_array(F.col("_w.outbox_ids")), ","),
        WIN_KEY: F.col("_key"),
    }


def fold_reports(state: DataFrame, reports: DataFrame) -> DataFrame:
    """``state`` with each named row's outcome replaced when a report outranks the applied one."""
    joined = state.join(winning_reports(reports), "outbox_id", "left")
    newer = F.col("_key").isNotNull() & (F.col(WIN_KEY).isNull() | (F.col("_key") > F.col(WIN_KEY)))
    replace = _outcome_of_winner()
    cols = [
        F.when(newer, replace[c]).otherwise(F.col(c)).cast(state.schema[c].dataType).alias(c) if c in replace else F.col(c)
        for c in state.columns
    ]
    return joined.select(*cols)


def outcome_changes(applied: DataFrame, winners: DataFrame, types: dict) -> DataFrame:
    """Outcome rows of the ids whose winning report outranks the report ``applied`` holds for them.

    ``applied`` has (outbox_id, applied_report) of the ids already decided;
    an id missing there has had no report applied.
    """
    joined = winners.join(applied.select("outbox_id", WIN_KEY), "outbox_id", "left")
    newer = F.col(WIN_KEY).isNull() | (F.col("_key") > F.col(WIN_KEY))
    outcome = _outcome_of_winner()
    return joined.where(newer).select(
        "outbox_id", *[outcome[c].cast(types[c]).alias(c) for c in OUTCOME_COLUMNS[1:]]
    )


def _log(spark: SparkSession, state_dir: str, outbox: DataFrame) -> ChangeLog:
    schema = with_applied_key(outbox).select(*OUTCOME_COLUMNS).schema
    return ChangeLog(spark, state_dir, schema, ["outbox_id"])


def start_outcome_stream(
    spark: SparkSession,
    reports_dir: str,
    outbox: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start folding report files landing in ``reports_dir`` into ``outbox`` (availableNow)."""
    log = _log(spark, state_dir, outbox)
    types = {f.name: f.dataType for f in log.schema.fields}
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = winning_reports(batch).persist()
        # Only the named ids are looked up, from batches before this one, so
        # a replayed batch decides exactly as it did the first time.
        applied = log.read(before=batch_id, keys=winners)
        log.append(outcome_changes(applied, winners, types), batch_id)
        winners.unpersist()

    return (
        reader.parquet(reports_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def outbox_state(spark: SparkSession, state_dir: str, outbox: DataFrame) -> DataFrame:
    """The outbox as of the last committed micro-batch: its rows with their latest outcomes."""
    latest = _log(spark, state_dir, outbox).read()
    decided = latest.select("outbox_id", *[F.col(c).alias(f"_n_{c}") for c in OUTCOME_COLUMNS[1:]])
    hit = F.col(f"_n_{WIN_KEY}").isNotNull()
    cols = [
        F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in OUTCOME_COLUMNS[1:] else F.col(c)
        for c in OUTBOX_COLUMNS
    ]
    return outbox.join(decided, "outbox_id", "left").select(*cols)
