"""Ticket usage per sale item and day, maintained as gate scans stream in.

Scans may arrive days after they happened and may be delivered twice. The
stream keeps every scan that it has counted in files, parted by the week in
which the ticket was used. A micro-batch compares its scans with the counted
ones of the same weeks only, however late they arrive, and appends what it adds
to the count of each ticket and day. Executors hold no scans between
micro-batches, so their memory doesn't limit how many arrive in a week. The
per-item view adds up the counts and joins the booking lines when it is read, so
no micro-batch shuffles the booking lines and none rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import read_if_written
from .state import ChangeLog

USAGE_SCHEMA = "sale_item_id bigint, usage_date date, scans bigint"
TICKET_USAGE_SCHEMA = "ticket_id bigint, usage_date date, scans bigint"
TICKET_USAGE_KEY = ("ticket_id", "usage_date")
SCAN_SCHEMA = "scan_id bigint, ticket_id bigint, gate string, usage_ts timestamp_ntz, received_at timestamp_ntz"
COUNTED_SCHEMA = "scan_id bigint, ticket_id bigint, usage_date date, batch_id bigint, usage_week date"


def _count_new_scans(batch: DataFrame, batch_id: int, counted_dir: str) -> DataFrame:
    """(ticket_id, usage_date, scans): the batch's scans that no earlier batch has counted.

    They are kept in ``counted_dir``, in the batch's own folder, which a replayed
    batch overwrites. Earlier batches are complete, as each starts after the one before.
    """
    spark = batch.sparkSession
    scans = batch.select(
        "scan_id",
        "ticket_id",
        F.to_date("usage_ts").alias("usage_date"),
        F.to_date(F.date_trunc("week", "usage_ts")).alias("usage_week"),
    )
    new = scans.dropDuplicates(["scan_id"])
    counted = read_if_written(spark, counted_dir, COUNTED_SCHEMA)
    if counted is not None:
        weeks = [r.usage_week for r in scans.select("usage_week").distinct().collect()]
        earlier = counted.where((F.col("batch_id") < batch_id) & F.col("usage_week").isin(weeks))
        new = new.join(earlier.select("scan_id"), "scan_id", "left_anti")
    folder = f"{counted_dir}/batch_id={batch_id}"
    new.write.mode("overwrite").partitionBy("usage_week").parquet(folder)
    written = spark.read.schema(COUNTED_SCHEMA).parquet(folder)
    return written.groupBy(*TICKET_USAGE_KEY).agg(F.count(F.lit(1)).alias("scans"))


def _log(spark: SparkSession, state_dir: str) -> ChangeLog:
    schema = spark.createDataFrame([], TICKET_USAGE_SCHEMA).schema
    return ChangeLog(spark, f"{state_dir}/counts", schema, TICKET_USAGE_KEY)


def start_usage_stream(
    spark: SparkSession,
    scans_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the usage stream over Parquet files landing in ``scans_dir``.

    Runs with ``availableNow``: it processes what has landed and stops; start
    it again with the same checkpoint to continue.
    """
    reader = spark.readStream.schema(SCAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = _log(spark, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.append(_count_new_scans(batch, batch_id, f"{state_dir}/scans"), batch_id)

    return (
        reader.parquet(scans_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ticket_usage(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct scans per ticket and day as of the last committed micro-batch."""
    return _log(spark, state_dir).rows().groupBy(*TICKET_USAGE_KEY).agg(F.sum("scans").alias("scans"))


def usage_state(spark: SparkSession, state_dir: str, booking_lines: DataFrame) -> DataFrame:
    """Distinct scans per sale item and day: the ticket counts joined with the items' tickets."""
    lines = booking_lines.where(F.col("ticket_id").isNotNull()).select("sale_item_id", "ticket_id")
    return ticket_usage(spark, state_dir).join(lines, "ticket_id").select("sale_item_id", "usage_date", "scans")
