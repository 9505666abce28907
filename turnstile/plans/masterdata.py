"""The event refresh and the category pull.

The event refresh applies each landed run of the detailed event feed in
order: it disables and upserts events within the requested scope, keeps known
dates when the feed sends none, and reloads the children of every event the
run sent. A tenant with an unusable detail page in a run is skipped for that
run. The category pull refreshes the account category master and its masks,
then audits channel coverage. States are written per run under the session's
checkpoint directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import extract as ex
from ..operators import hierarchy as hy
from ..settings import CATALOG_TENANTS
from ..sources import feeds
from ..sources.sinks import new_job_dir, read_if_written, read_written, write_parquet
from ..sources.tables import Tables, read_table

EVENT_STATE_SCHEMA = (
    "workstation_ak string, event_ak string, code string, status int, location_ak string, "
    "location_code string, start_ts timestamp_ntz, end_ts timestamp_ntz, first_sellable_ts timestamp_ntz"
)
CHILD_STATE_SCHEMA = (
    "workstation_ak string, event_ak string, kind string, child_pos int, child_ak string, day date, "
    "capacity int, detail_kind string, detail_ak string, run_id bigint"
)
MASK_SCHEMA = "category_ak string, mask_pos int, mask string, run_id bigint"


def _runs(spark: SparkSession, base_dir: str) -> list[int]:
    """Run ids of the landed feed, in order (a handful of values)."""
    runs = read_table(spark, base_dir, "feed_payloads", ["run_id"]).distinct()
    return sorted(r.run_id for r in runs.collect())


@dataclass
class EventRefresh:
    spark: SparkSession
    job_dir: str
    last_run: int | None

    def events(self) -> DataFrame:
        schema = self.spark.createDataFrame([], EVENT_STATE_SCHEMA).schema
        if self.last_run is None:
            return self.spark.createDataFrame([], schema)
        return read_written(self.spark, f"{self.job_dir}/events/run={self.last_run}", schema)

    def children(self) -> DataFrame:
        schema = self.spark.createDataFrame([], CHILD_STATE_SCHEMA).schema
        if self.last_run is None:
            return self.spark.createDataFrame([], schema)
        return read_written(self.spark, f"{self.job_dir}/children/run={self.last_run}", schema)


def run_event_refresh(
    spark: SparkSession,
    base_dir: str,
    tenants: str = "all",
    events: str = "all",
    job_dir: str | None = None,
) -> EventRefresh:
    """Apply every landed run of the detailed event feed to an empty state.

    The runs are replayed in one pass (see :func:`hierarchy.replay_refresh`);
    :func:`hierarchy.refresh_scope` and :func:`hierarchy.replace_children`
    apply one run to a stored state.
    """
    job_dir = job_dir or new_job_dir(spark, "event_refresh")
    t = Tables(spark, base_dir)
    scope = hy.resolve_scope(t.channels, tenants, events)
    pages = feeds.landed_pages(spark, base_dir, ["ReadEventDetail"])
    details = write_parquet(ex.event_detail_records(pages), f"{job_dir}/details", partition_by=["run_id"])
    flat = ex.flatten_event_details(details)
    kids = ex.event_detail_children(details)
    skipped = feeds.unusable_pages(pages).select("run_id", "workstation_ak").distinct()

    runs = _runs(spark, base_dir)
    if not runs:
        return EventRefresh(spark, job_dir, None)
    # (run, tenant) pairs refreshed: in-scope tenants whose detail pages were all usable.
    applied = (
        scope.tenants.select(F.col("key").alias("workstation_ak"))
        .select(F.explode(F.array(*[F.lit(r).cast("bigint") for r in runs])).alias("run_id"), "workstation_ak")
        .join(skipped, ["run_id", "workstation_ak"], "left_anti")
    )
    state, children = hy.replay_refresh(flat, kids, applied, scope, runs)
    last = runs[-1]
    write_parquet(state.select(*hy.EVENT_STATE_COLUMNS), f"{job_dir}/events/run={last}")
    write_parquet(children, f"{job_dir}/children/run={last}")
    return EventRefresh(spark, job_dir, last)


@dataclass
class CategorySync:
    spark: SparkSession
    categories: DataFrame
    masks: DataFrame

    def with_mask_counts(self) -> DataFrame:
        return hy.with_mask_counts(self.categories, self.masks)


def run_category_sync(spark: SparkSession, base_dir: str, job_dir: str | None = None) -> CategorySync:
    """Refresh the account category master with every run that has a usable category page."""
    job_dir = job_dir or new_job_dir(spark, "category_sync")
    t = Tables(spark, base_dir)
    state = t.account_categories.select(*hy.CATEGORY_COLUMNS)
    masks = spark.createDataFrame([], MASK_SCHEMA)
    pages = feeds.landed_pages(spark, base_dir, ["FindAllCategories"])
    usable_runs = sorted(
        r.run_id for r in feeds.parsed_pages(pages, "FindAllCategories").select("run_id").distinct().collect()
    )
    records = ex.category_records(pages)
    categories, masks = hy.replay_categories(state, records, usable_runs)
    state = write_parquet(categories, f"{job_dir}/categories")
    masks = write_parquet(masks, f"{job_dir}/masks")
    return CategorySync(spark, state, masks)


def _usable_runs(pages: DataFrame) -> set[int]:
    unusable = feeds.unusable_pages(pages).select("run_id").distinct()
    return {r.run_id for r in pages.select("run_id").distinct().join(unusable, "run_id", "left_anti").collect()}


def apply_category_runs(state: DataFrame, pages: DataFrame, job_dir: str) -> DataFrame:
    """Apply the category runs of ``pages`` that ``job_dir`` has not had yet; return the stored categories.

    ``state`` holds the categories with their ``masks`` before the first run and
    is read only then. Categories and masks are one table, written to a new
    folder; the ledger row that makes it current comes last. A run with an
    unusable page changes nothing until the page lands again. Then the runs after
    it are applied once more, so that what they sent still counts; while one of
    those cannot be read, the late run waits.
    """
    spark = state.sparkSession
    ledger = read_if_written(spark, f"{job_dir}/ledger", "run_id bigint, step bigint, folder string")
    # One row per run.
    rows = ledger.collect() if ledger is not None else []
    applied, step = {r.run_id for r in rows}, 0
    if rows:
        current = max(rows, key=lambda r: (r.step or 0, r.run_id))
        step = current.step or 0
        state = read_written(spark, f"{job_dir}/categories/{current.folder or current.run_id}", state.schema)
    new = _usable_runs(pages.where(~F.col("run_id").isin(*applied)))
    again = {run for run in applied if new and run > min(new)}
    if again:
        lost = again - _usable_runs(pages.where(F.col("run_id").isin(*again)))
        new = {run for run in new if not lost or run > max(lost)}
    if not new:
        return state
    runs = sorted(new | {run for run in again if run > min(new)})
    records = ex.category_records(pages.where(F.col("run_id").isin(*runs)))
    categories, _ = hy.replay_categories(state.select(*hy.CATEGORY_COLUMNS), records, runs)
    sent = records.groupBy("category_ak").agg(
        F.coalesce(F.max_by("masks", "run_id"), F.array().cast("array<string>")).alias("_sent")
    )
    merged = (
        categories.join(state.select("category_ak", "masks"), "category_ak", "left")
        .join(sent, "category_ak", "left")
        .select(*hy.CATEGORY_COLUMNS, F.coalesce("_sent", "masks").alias("masks"))
    )
    folder = uuid.uuid4().hex
    written = write_parquet(merged.select(*state.columns), f"{job_dir}/categories/{folder}")
    entries = [(run, step + 1, folder) for run in sorted(new)]
    entries = spark.createDataFrame(entries, "run_id bigint, step bigint, folder string")
    write_parquet(entries, f"{job_dir}/ledger", mode="append")
    return written


def apply_event_runs(state: DataFrame, arrivals: DataFrame, scope: hy.Scope, job_dir: str) -> DataFrame:
    """Apply the event runs among ``arrivals`` that ``job_dir`` has not had yet; return the stored master.

    ``state`` is the master before the first run and is read only then. In each
    run, a tenant without detail pages, or with an unusable one, stays as it was.
    The next state goes to a new folder and the ledger row that makes it current
    comes last, so a failure leaves the previous state in place. A run older than
    the last one applied has been overtaken and changes nothing.
    """
    spark = state.sparkSession
    ledger = read_if_written(spark, f"{job_dir}/ledger", "run_id bigint, folder string")
    # One row per run.
    rows = ledger.collect() if ledger is not None else []
    newest = max(rows, key=lambda r: r.run_id, default=None)
    details = arrivals.where(F.col("operation") == "ReadEventDetail")
    if newest:
        state = read_written(spark, f"{job_dir}/events/{newest.folder}", state.schema)
        details = details.where(F.col("run_id") > newest.run_id)
    else:
        # Of rows that share a key, the highest id counts.
        rest = [c for c in state.columns if c not in ("workstation_ak", "event_ak")]
        best = state.groupBy("workstation_ak", "event_ak").agg(F.max_by(F.struct(*rest), "event_id").alias("_r"))
        state = best.select("workstation_ak", "event_ak", "_r.*").select(*state.columns)
    folder = uuid.uuid4().hex
    opened = feeds.open_pages(details, ["ReadEventDetail"], keep=["arrival_id", "landed_at"])
    pages = feeds.last_opened(write_parquet(opened, f"{job_dir}/pages/{folder}"))
    runs = [r.run_id for r in pages.select("run_id").distinct().collect()]
    if not runs:
        return state
    usable = (
        pages.groupBy("run_id", "workstation_ak").agg(F.count("kind").alias("unusable")).where("unusable = 0")
        .join(F.broadcast(scope.tenants.select(F.col("key").alias("workstation_ak"))), "workstation_ak", "left_semi")
    )
    source = ex.flatten_event_details(ex.event_detail_records(pages))
    written = write_parquet(hy.refresh_stored(state, source, usable, scope).select(*state.columns), f"{job_dir}/events/{folder}")
    entries = spark.createDataFrame([(run, folder) for run in runs], "run_id bigint, folder string").coalesce(1)
    write_parquet(entries, f"{job_dir}/ledger", mode="append")
    return written


# ------------------------------------------------------------------ jobs


def select_scope(spark: SparkSession, base_dir: str, tenants: str = "all", events: str = "all") -> DataFrame:
    """The tenant and event keys a refresh with these parameters may touch."""
    return hy.select_scope(Tables(spark, base_dir).channels, tenants, events)


def flatten_event_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed parent row per run, tenant and detailed event."""
    pages = feeds.landed_pages(spark, base_dir, ["ReadEventDetail"])
    return ex.flatten_event_details(ex.event_detail_records(pages)).select(*ex.EVENT_DETAIL_COLUMNS)


def event_detail_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, availability, performance and product child rows of each detailed event."""
    pages = feeds.landed_pages(spark, base_dir, ["ReadEventDetail"])
    return ex.event_detail_children(ex.event_detail_records(pages)).select(*ex.CHILD_COLUMNS)


def refresh_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event master data after every landed run."""
    return run_event_refresh(spark, base_dir).events().select(*hy.EVENT_STATE_COLUMNS)


def replace_event_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event child rows after every landed run, with the run that supplied them."""
    return run_event_refresh(spark, base_dir).children().select(*hy.CHILD_STATE_COLUMNS[:-1], "run_id")


def _child_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_event_refresh(spark, base_dir)
    return hy.child_counts(run.events(), run.children())


def event_child_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performances and products per active tenant and event."""
    return _child_counts(spark, base_dir)


def tenant_matrix(spark: SparkSession, base_dir: str, tenants: Sequence[str] = CATALOG_TENANTS) -> DataFrame:
    """Event by tenant matrix of child counts, with the number of empty cells."""
    return hy.tenant_matrix(_child_counts(spark, base_dir), tenants)


def event_universe(spark: SparkSession, base_dir: str, tenants: Sequence[str] = CATALOG_TENANTS) -> DataFrame:
    """Event keys numbered in first-seen order over tenants."""
    return hy.event_universe(_child_counts(spark, base_dir), tenants)


def referenced_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known account categories named by in-scope product warnings."""
    run = run_event_refresh(spark, base_dir)
    return hy.referenced_categories(run.children(), Tables(spark, base_dir).account_categories)


def pull_events_job(
    spark: SparkSession,
    base_dir: str,
    tenants: str = "all",
    events: str = "all",
    matrix_tenants: Sequence[str] = CATALOG_TENANTS,
) -> DataFrame:
    """The whole event refresh; writes events, children and categories and returns the matrix."""
    run = run_event_refresh(spark, base_dir, tenants, events)
    cats = Tables(spark, base_dir).account_categories
    referenced = hy.referenced_categories(run.children(), cats).select("category_ak", F.lit(True).alias("_ref"))
    # Referenced categories are upserted active; none is disabled.
    refreshed = cats.join(referenced, "category_ak", "left").select(
        *[
            (F.col("status") | F.coalesce(F.col("_ref"), F.lit(False))).alias("status") if c == "status" else F.col(c)
            for c in cats.columns
        ]
    )
    write_parquet(refreshed, f"{run.job_dir}/categories")
    matrix = write_parquet(
        hy.tenant_matrix(hy.child_counts(run.events(), run.children()), matrix_tenants), f"{run.job_dir}/matrix"
    )
    return matrix


def sync_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account category master after every usable category feed run, with mask counts."""
    return run_category_sync(spark, base_dir).with_mask_counts()


def stored_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account category with its list of masks."""
    run = run_category_sync(spark, base_dir)
    rest = [c for c in hy.CATEGORY_COLUMNS if c not in ("category_ak", "category_id")]
    categories = run.categories.groupBy("category_ak").agg(
        F.max("category_id").alias("category_id"), *[F.max_by(c, "category_id").alias(c) for c in rest]
    )
    masks = run.masks.groupBy("category_ak").agg(F.sort_array(F.collect_list(F.struct("mask_pos", "mask"))).alias("_m"))
    return categories.join(masks, "category_ak", "left").select(
        *hy.CATEGORY_COLUMNS, F.coalesce(F.col("_m.mask"), F.array().cast("array<string>")).alias("masks")
    )


def refresh_stored_categories(spark: SparkSession, base_dir: str, job_dir: str | None = None) -> DataFrame:
    """The stored category master after every newly arrived category run."""
    arrivals = read_table(spark, base_dir, "arriving_pages").where(F.col("operation") == "FindAllCategories")
    return apply_category_runs(
        stored_categories(spark, base_dir), feeds.last_landings(arrivals), job_dir or new_job_dir(spark, "categories")
    )


def refresh_stored_events(
    spark: SparkSession, base_dir: str, tenants: str = "all", events: str = "all", job_dir: str | None = None
) -> DataFrame:
    """The stored event master after every newly arrived run of the detailed event feed."""
    t = Tables(spark, base_dir)
    scope = hy.resolve_scope(t.channels, tenants, events)
    return apply_event_runs(t.event_master, t.arriving_pages, scope, job_dir or new_job_dir(spark, "event_master"))


def category_masks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masks of every account category, from the last run that sent it."""
    return run_category_sync(spark, base_dir).masks.select("category_ak", "mask_pos", "mask", "run_id")


def category_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active category beside the channels it links to."""
    t = Tables(spark, base_dir)
    return hy.category_coverage(t.account_categories, t.category_channels, t.channels)


def coverage_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories versus channel mappings, and whether they differ."""
    return hy.coverage_gap(category_coverage(spark, base_dir))


def pull_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh categories and masks, then audit channel coverage of the result."""
    t = Tables(spark, base_dir)
    synced = run_category_sync(spark, base_dir)
    return hy.coverage_gap(hy.category_coverage(synced.categories, t.category_channels, t.channels))


CATEGORY_COVERAGE_SQL = """
SELECT DISTINCT c.category_id AS c_id, c.category_ak AS c_ak, c.code AS c_code, c.status,
       ch.channel_id AS w_id, ch.channel_ak AS w_ak, ch.username AS w_username
FROM account_categories c
LEFT JOIN (SELECT DISTINCT category_id, channel_id FROM category_channels) l ON l.category_id = c.category_id
LEFT JOIN channels ch ON ch.channel_id = l.channel_id
WHERE c.status
"""

COVERAGE_GAP_SQL = f"""
SELECT count(c_ak) AS categories, count(w_ak) AS mapped, count(c_ak) <> count(w_ak) AS action_required
FROM ({CATEGORY_COVERAGE_SQL}) cov
"""

SELECT_SCOPE_SQL = """
SELECT 'tenant' AS kind, channel_ak AS key FROM channels WHERE is_online
UNION ALL SELECT 'event', '*'
"""
