"""Catalog snapshots applied as they complete.

Pages of a run land over time; absence in a snapshot means deletion, so a run
must never be merged from part of its pages. The stream therefore reads
completion rows (one per finished run, written by the lander after the run's
last page) and, per micro-batch, applies each newly completed run in order
with the catalog job, reading that run's pages from the landing folder,
which holds one ``run_id=<n>`` folder per run so each read prunes to its run. The
catalog job's ledger makes a run apply once: a restart, a replayed batch or a
page landed twice leaves the serving tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.catalog import TABLES, applied_runs, commit, committed_runs, run_catalog_sync
from ..settings import CATALOG_TENANTS

COMPLETION_SCHEMA = "run_id bigint, completed_at timestamp_ntz"
PAGE_SCHEMA = (
    "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, ok boolean, "
    "fetched_at timestamp_ntz, payload string"
)


def apply_completed_runs(
    spark: SparkSession,
    run_ids: Sequence[int],
    pages_dir: str,
    job_dir: str,
    tables: Sequence[str] = TABLES,
    tenants: Sequence[str] = CATALOG_TENANTS,
) -> None:
    """Apply completed runs in order.

    A run older than one already applied is recorded as refused, and changes
    nothing: an old snapshot must not undo a newer one.
    """
    done = committed_runs(spark, job_dir, tables)
    refused = applied_runs(spark, job_dir)["refused"]
    for run_id in sorted(set(run_ids)):
        if run_id in done or run_id in refused:
            continue
        if done and run_id < max(done):
            commit(spark, job_dir, {"refused": [run_id]})
            continue
        # Pages land in one folder per run (run_id=<n>), so this reads only the run's files.
        pages = spark.read.schema(PAGE_SCHEMA).parquet(pages_dir).where(F.col("run_id") == run_id)
        run_catalog_sync(spark, None, tables=tables, tenants=tenants, job_dir=job_dir, pages=pages, runs=[run_id])
        done.add(run_id)


def start_snapshot_stream(
    spark: SparkSession,
    completions_dir: str,
    pages_dir: str,
    job_dir: str,
    checkpoint_dir: str,
    tables: Sequence[str] = TABLES,
) -> StreamingQuery:
    """Start applying runs whose completion rows land in ``completions_dir`` (availableNow)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Completion rows are one per run: a handful of values per batch.
        run_ids = [r.run_id for r in batch.select("run_id").distinct().collect()]
        apply_completed_runs(spark, run_ids, pages_dir, job_dir, tables)

    return (
        spark.readStream.schema(COMPLETION_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(completions_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
