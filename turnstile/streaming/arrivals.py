"""Catalog runs applied while their pages are still landing.

Pages and the fetcher's notices arrive as two streams. A run is ready once it has
been noticed and as many distinct pages have landed as the notice says; pages may
be late, land twice or never. Ready runs are taken in the order in which they
became ready, and one that a newer run has overtaken is refused, since an old
snapshot must not undo a newer one.

The streams only store what arrives, each page parsed once, with Spark's file
sink, which writes every row exactly once across restarts. Decisions are made on
the times in the data, never on when a batch happened to run. They are recorded, so
later calls read only the pages of runs that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.merge import CHANGE_LABELS
from ..plans.catalog import TABLES, CatalogRun, run_catalog_sync
from ..settings import GATED_OPERATIONS
from ..sources import feeds
from ..sources.sinks import new_job_dir, read_if_written, read_written, write_parquet
from ..sources.tables import TABLE_SCHEMAS, table_path

DECISION_SCHEMA = "run_id bigint, outcome string, ready_at timestamp_ntz"
LANDED = ["arrival_id", "landed_at"]


def start_arrival_streams(
    spark: SparkSession, pages_path: str, notices_path: str, job_dir: str, files_per_trigger: int = 1000
) -> list[StreamingQuery]:
    """Start storing the pages and notices that have arrived since the last call (availableNow)."""

    def stream(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(path)

    def store(rows: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("path", f"{job_dir}/{name}").partitionBy(*partition_by)
        return writer.option("checkpointLocation", f"{job_dir}/checkpoints/{name}").trigger(availableNow=True).start()

    opened = feeds.open_pages(stream("arriving_pages", pages_path), GATED_OPERATIONS, keep=LANDED)
    return [store(opened, "arrivals", "run_id"), store(stream("run_notices", notices_path), "notices")]


def _arrived(spark: SparkSession, job_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored pages and notices."""
    none = spark.createDataFrame([], TABLE_SCHEMAS["arriving_pages"])
    schema = feeds.open_pages(none, GATED_OPERATIONS, keep=LANDED).schema
    pages = read_written(spark, f"{job_dir}/arrivals", schema, ["run_id"])
    return pages, spark.read.schema(TABLE_SCHEMAS["run_notices"]).parquet(f"{job_dir}/notices")


def _decisions(spark: SparkSession, job_dir: str) -> DataFrame:
    found = read_if_written(spark, f"{job_dir}/decisions", DECISION_SCHEMA)
    return found if found is not None else spark.createDataFrame([], DECISION_SCHEMA)


def ready_runs(pages: DataFrame, notices: DataFrame) -> DataFrame:
    """``run_id`` and ``ready_at`` of each noticed run; null while pages are missing.

    The earliest notice of a run counts. The run is ready then, or when the last of
    as many distinct pages as it says has landed for the first time.
    """
    first = F.min(F.struct("noticed_at", "notice_id", "pages"))
    noticed = notices.groupBy("run_id").agg(first.alias("_n")).select("run_id", "_n.noticed_at", "_n.pages")
    landed = pages.groupBy(*feeds.PAGE_KEY).agg(F.min("landed_at").alias("landed_at"))
    # One narrow row for each page of an undecided run.
    place = F.row_number().over(Window.partitionBy("run_id").orderBy("landed_at"))
    enough = noticed.join(landed.withColumn("pages", place.cast("bigint")), ["run_id", "pages"], "left")
    ready = F.when(F.col("pages") <= 0, F.col("noticed_at")).when(
        F.col("landed_at").isNotNull(), F.greatest("noticed_at", "landed_at")
    )
    return enough.select("run_id", ready.alias("ready_at"))


def apply_ready_runs(spark: SparkSession, job_dir: str, last_call: bool = False) -> None:
    """Decide on the runs that have become ready and apply the accepted ones to the catalog in ``job_dir``.

    A run waits until both streams have passed the time at which it became ready,
    as one that was ready earlier may still show up. ``last_call`` says that
    nothing more will come.
    """
    pages, notices = _arrived(spark, job_dir)
    decided = {r.run_id: r.outcome for r in _decisions(spark, job_dir).collect()}  # a row for each run
    waiting = notices.where(~F.col("run_id").isin(*decided))
    open_ids = [r.run_id for r in waiting.select("run_id").distinct().collect()]
    own = pages.where(F.col("run_id").isin(*open_ids))
    ready = ready_runs(own, waiting).where("ready_at is not null")
    if not last_call:
        seen = [df.agg(F.max(c)).first()[0] for df, c in ((pages, "landed_at"), (notices, "noticed_at"))]
        ready = ready.where(F.col("ready_at") < F.lit(min(seen))) if all(seen) else ready.limit(0)
    newest = max((run for run, outcome in decided.items() if outcome == "applied"), default=None)
    taken = []
    for run in sorted(ready.collect(), key=lambda r: (r.ready_at, r.run_id)):
        overtaken = newest is not None and run.run_id < newest
        newest = newest if overtaken else run.run_id
        taken.append((run.run_id, "refused" if overtaken else "applied", run.ready_at))
    if not taken:
        return
    decisions = spark.createDataFrame(taken, DECISION_SCHEMA).coalesce(1)
    accepted = decisions.where("outcome = 'applied'").select("run_id", "ready_at")
    in_time = own.join(F.broadcast(accepted), "run_id").where("landed_at <= ready_at").drop("ready_at")
    # Accepted runs follow each other in the order of their ids. The catalog's own
    # ledger skips those that a call applied before it failed.
    run_catalog_sync(
        spark, None, job_dir=f"{job_dir}/catalog", pages=feeds.last_opened(in_time).drop(*LANDED),
        runs=[run for run, outcome, _ in taken if outcome == "applied"], with_images=False,
    )
    write_parquet(decisions, f"{job_dir}/decisions", mode="append")


def run_outcomes(spark: SparkSession, job_dir: str) -> DataFrame:
    """What became of each noticed run, with the changes that it made to the products."""
    pages, notices = _arrived(spark, job_dir)
    known = notices.select("run_id").distinct().join(_decisions(spark, job_dir), "run_id", "left")
    late = (
        pages.select("run_id", *LANDED).distinct().join(F.broadcast(known), "run_id").where("landed_at > ready_at")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("ignored_pages"))
    )
    report = CatalogRun(spark, f"{job_dir}/catalog", [], TABLES).report().where("table_name = 'products'")
    merged = report.select("run_id", *CHANGE_LABELS, F.col("total_active_count").alias("active_after"))
    return known.join(late, "run_id", "left").join(merged, "run_id", "left").select(
        "run_id",
        F.coalesce("outcome", F.lit("open")).alias("outcome"),
        "ready_at",
        F.coalesce("ignored_pages", F.lit(0)).alias("ignored_pages"),
        *CHANGE_LABELS,
        "active_after",
    )


def apply_arriving_runs(spark: SparkSession, base_dir: str, job_dir: str | None = None) -> DataFrame:
    """Store all pages and notices of ``base_dir`` as they stream in, apply the ready runs and report on each."""
    job_dir = job_dir or new_job_dir(spark, "arriving_runs")
    # As patterns, since a stream reads folders only and a table may be a single file.
    paths = [f"{table_path(base_dir, name)}*" for name in ("arriving_pages", "run_notices")]
    for query in start_arrival_streams(spark, *paths, job_dir):
        query.awaitTermination()
    apply_ready_runs(spark, job_dir, last_call=True)
    return run_outcomes(spark, job_dir)
