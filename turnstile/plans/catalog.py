"""The catalog job: landed pages to staging, gate, merges of five serving tables, images, report.

Runs are applied in order. The pending runs of each serving table are
replayed in one pass from its last committed state and written partitioned
by run; the ledger, which lists the runs of each table, is appended last, so a
failure part-way through raises and leaves the committed state intact. Jobs for
different tables share the state folder: none misses or repeats a run. A run's
pages are parsed once and stored as typed records by run; staging,
gate, rejects and merges read those.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators import extract as ex
from ..operators import merge as mg
from ..operators import quality as qa
from ..settings import CATALOG_TENANTS, GATED_OPERATIONS
from ..sources import feeds
from ..sources.sinks import new_job_dir, read_if_written, read_written, write_parquet
from ..sources.tables import TABLE_SCHEMAS, read_table

SPECS: dict[str, mg.TableSpec] = {
    "products": mg.TableSpec(
        "products", ("workstation_ak", "product_ak"), ex.PRODUCT_ATTRIBUTES, bare_key="product_ak"
    ),
    "events": mg.TableSpec("events", ("workstation_ak", "event_ak"), ("name_en", "name_fr"), bare_key="event_ak"),
    "events_by_day": mg.TableSpec("events_by_day", ("workstation_ak", "day", "event_ak"), ("sort",)),
    "stat_groups": mg.TableSpec("stat_groups", ("workstation_ak", "code", "event_ak")),
    "stat_group_products": mg.TableSpec(
        "stat_group_products", ("workstation_ak", "code", "product_ak"), ("sort",)
    ),
}
TABLES = tuple(SPECS)
# Tables that are synced together when each job runs on its own schedule; the last job catches up with all.
SPLIT_JOBS = (("products",), ("stat_groups", "stat_group_products"), ("events", "events_by_day"), TABLES)
REPORT_COLUMNS = (
    "run_id", "table_name", "inserted", "updated", "reactivated", "deactivated", "unchanged",
    "insert_update", "total_count", "total_active_count", "status_not_null_count",
)


def staging_of(table: str, pages: DataFrame) -> DataFrame:
    """The run-tagged staging extract of one serving table, one row per key and run."""
    spec = SPECS[table]
    if table == "products":
        rows = ex.extract_products(pages)
    elif table == "events":
        rows = ex.extract_events(pages)
    elif table == "events_by_day":
        return ex.extract_day_events(pages).select("run_id", *spec.key, *spec.attributes)
    elif table == "stat_groups":
        return ex.extract_group_events(pages).select("run_id", *spec.key)
    else:
        return ex.extract_group_products(pages).select("run_id", *spec.key, *spec.attributes)
    # A key repeated in a run's staging keeps its last (page_no, pos); the gate counts all of them.
    return ex.dedupe_ordered(
        rows, ["run_id", *spec.key], ["page_no", "pos"], list(spec.attributes), count_as="occurrences"
    )


def _no_pages(spark: SparkSession) -> DataFrame:
    """An empty page table: plans over it give output schemas without reading data."""
    return spark.createDataFrame([], TABLE_SCHEMAS["feed_payloads"])


@dataclass
class CatalogRun:
    """What one execution of the catalog job left in its state folder, read with known schemas.

    ``new`` lists the runs that this execution applied to each table; None takes
    every run as new.
    """

    spark: SparkSession
    job_dir: str
    runs: list[int]
    tables: tuple[str, ...]
    new: dict[str, list[int]] | None = None

    def state(self, table: str, run_id: int | None = None) -> DataFrame:
        """The serving table after ``run_id`` (default: the last run), without labels."""
        return self.labelled(table, run_id).drop("change")

    def labelled(self, table: str, run_id: int | None = None) -> DataFrame:
        """The serving table after ``run_id`` with what this execution did to each row."""
        run_id = self.runs[-1] if run_id is None else run_id
        spec = SPECS[table]
        staged = staging_of(table, _no_pages(self.spark)).schema
        schema = StructType(
            [staged[c] for c in (*spec.key, *spec.attributes)]
            + [StructField("status", IntegerType()), StructField("change", StringType()),
               StructField("run_id", LongType())]
        )
        serving = read_written(self.spark, f"{self.job_dir}/serving/{table}", schema, ["run_id"])
        rows = serving.where(F.col("run_id") == run_id).drop("run_id")
        if self.new is not None and run_id not in self.new.get(table, []):
            rows = rows.withColumn("change", F.lit("unchanged"))
        return rows

    def report(self) -> DataFrame:
        """The merge report of every stored run and table."""
        schema = ", ".join(f"{c} bigint" if c != "table_name" else f"{c} string" for c in REPORT_COLUMNS)
        df = self.spark.createDataFrame([], schema)
        parts = ["table_name", "run_id"]
        return read_written(self.spark, f"{self.job_dir}/report", df.schema, parts).select(*REPORT_COLUMNS)

    def new_report(self) -> DataFrame:
        """The merge report of what this execution applied."""
        new = [(table, run) for table, runs in (self.new or {}).items() for run in runs]
        listed = self.spark.createDataFrame(new, "table_name string, run_id bigint")
        return self.report().join(F.broadcast(listed), ["table_name", "run_id"], "left_semi")  # a row for each run

    def staging(self, table: str) -> DataFrame:
        schema = staging_of(table, _no_pages(self.spark)).schema
        return read_written(self.spark, f"{self.job_dir}/staging/{table}", schema, ["run_id"])

    def gate(self) -> DataFrame:
        schema = "workstation_ak string, check string, observed bigint, passed boolean, complete boolean, run_id bigint"
        df = self.spark.createDataFrame([], schema)
        return read_written(self.spark, f"{self.job_dir}/gate", df.schema, ["run_id"])

    def applied(self, table: str) -> DataFrame:
        """(run_id, workstation_ak) whose snapshot was merged into ``table``."""
        return qa.applied_tenants(self.gate(), all_checks=table == "products")

    def quarantine(self, table: str) -> DataFrame:
        rejects = {"products": ex.product_rejects, "events": ex.event_rejects, "events_by_day": ex.day_event_rejects}
        schema = rejects[table](_no_pages(self.spark)).schema
        return read_written(self.spark, f"{self.job_dir}/quarantine/{table}", schema, ["run_id"])

    def images(self) -> DataFrame:
        types = {"run_id": "bigint", "content": "binary"}
        schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ex.IMAGE_COLUMNS)
        none = self.spark.createDataFrame([], schema)
        return read_written(self.spark, f"{self.job_dir}/images", none.schema, ["run_id", "lang"])


def applied_runs(spark: SparkSession, job_dir: str) -> dict[str, set[int]]:
    """For each table (and ``gate``, ``images``), the runs that the ledger of ``job_dir`` records as done."""
    ledger = read_if_written(spark, f"{job_dir}/ledger", "table_name string, run_id bigint")
    done: dict[str, set[int]] = defaultdict(set)
    # A row for each run and table.
    for r in ledger.distinct().collect() if ledger is not None else []:
        done[r.table_name].add(r.run_id)
    return done


def committed_runs(spark: SparkSession, job_dir: str, tables: Sequence[str] = TABLES) -> set[int]:
    """Runs that every one of ``tables`` has had."""
    done = applied_runs(spark, job_dir)
    return set.intersection(*[done[t] for t in tables])


def commit(spark: SparkSession, job_dir: str, runs_of: dict[str, Sequence[int]]) -> None:
    """Record finished runs in one file, so that all of them count or none."""
    rows = [(table, run) for table, runs in runs_of.items() for run in runs]
    ledger = spark.createDataFrame(rows, "table_name string, run_id bigint").coalesce(1)
    write_parquet(ledger, f"{job_dir}/ledger", mode="append")


def run_catalog_sync(
    spark: SparkSession,
    base_dir: str | None,
    tables: Sequence[str] = TABLES,
    tenants: Sequence[str] = CATALOG_TENANTS,
    job_dir: str | None = None,
    with_images: bool = True,
    with_rejects: bool = True,
    last_run: int | None = None,
    pages: DataFrame | None = None,
    runs: Sequence[int] | None = None,
) -> CatalogRun:
    """Apply landed runs in order; return where states, staging and report were written.

    Pages come from the ``feed_payloads`` table of ``base_dir`` unless
    ``pages`` is given (for instance one completed run of a landing folder).
    ``runs`` limits the runs applied (default: every run of the pages) and
    ``last_run`` stops after that run. ``job_dir`` names the state folder; jobs
    for different ``tables`` may share one. Each table gets the runs that it has
    not had yet, so applying a run twice changes nothing, and a run's pages are
    parsed and gated by the first job that needs them.
    """
    job_dir = job_dir or new_job_dir(spark, "catalog_sync")
    landed = read_table(spark, base_dir, "feed_payloads") if pages is None else pages
    wanted = (
        sorted(r.run_id for r in landed.select("run_id").distinct().collect()) if runs is None else sorted(runs)
    )
    if last_run is not None:
        wanted = [r for r in wanted if r <= last_run]
    done = applied_runs(spark, job_dir)
    new = {table: [r for r in wanted if r not in done[table]] for table in tables}
    result = CatalogRun(spark, job_dir, sorted(set(wanted).union(*[done[t] for t in tables])), tuple(tables), new)
    todo = sorted(set().union(*new.values()))
    images = [r for r in wanted if r not in done["images"]] if with_images else []
    needed = sorted({*todo, *images})
    if not needed:
        return result
    kept = f"{job_dir}/pages"
    fresh = [r for r in needed if r not in done["gate"]]
    if fresh:
        # Every later step, also of other jobs, reads typed records from here.
        own = landed.where(F.col("run_id").isin(*fresh) & F.col("operation").isin(*GATED_OPERATIONS))
        opened = feeds.store_pages(own, kept, GATED_OPERATIONS, ["run_id"])
    if fresh != needed:
        opened = feeds.read_stored(spark, kept, GATED_OPERATIONS, ["run_id"])
        opened = feeds.each_once(opened.where(F.col("run_id").isin(*needed)))

    staged = {
        table: write_parquet(
            staging_of(table, opened.where(F.col("run_id").isin(*new[table]))),
            f"{job_dir}/staging/{table}", partition_by=["run_id"], mode="overwrite",
        ).where(F.col("run_id").isin(*new[table]))
        for table in tables if new[table]
    }
    if fresh:
        first = opened.where(F.col("run_id").isin(*fresh))
        counts = gate_counts(first, {t: rows for t, rows in staged.items() if set(fresh) <= set(new[t])})
        write_parquet(
            qa.snapshot_gate(first, counts, tenants), f"{job_dir}/gate", partition_by=["run_id"], mode="overwrite"
        )
        if with_rejects:
            write_quarantine(first, job_dir)
        commit(spark, job_dir, {"gate": fresh})

    # All pending runs of a table are replayed in one pass from its last
    # committed state; the ledger rows, written last, commit them.
    reports = []
    for table in staged:
        previous = max((r for r in done[table] if r < new[table][0]), default=None)
        base = result.state(table, previous) if previous is not None else None
        labelled = write_parquet(
            mg.replay_snapshots(staged[table], result.applied(table), SPECS[table], new[table], base=base, base_run=previous),
            f"{job_dir}/serving/{table}",
            partition_by=["run_id"],
            mode="overwrite",
        )
        reports.append(mg.replay_reports(labelled.where(F.col("run_id").isin(*new[table])), table, new[table]))
    if reports:
        report = reduce(DataFrame.unionByName, reports).select(*REPORT_COLUMNS)
        write_parquet(report, f"{job_dir}/report", partition_by=["table_name", "run_id"], mode="overwrite")
    if images:
        raw = landed.where(F.col("run_id").isin(*images) & (F.col("operation") == "ReadImageByAK"))
        shown = feeds.store_pages(raw, f"{new_job_dir(spark, 'pages')}/images", ["ReadImageByAK"])
        events = ex.extract_events(opened.where(F.col("run_id").isin(*images)))
        write_parquet(
            ex.decode_event_images(events, shown, tenants),
            f"{job_dir}/images",
            partition_by=["run_id", "lang"],
            mode="overwrite",
        )
    # Last of all: what is committed is complete, images included.
    commit(spark, job_dir, {**{t: new[t] for t in staged}, "images": images})
    return result


def write_quarantine(pages: DataFrame, job_dir: str) -> dict[str, DataFrame]:
    """Write the rejected records of each kind with their reasons, by run."""
    rejects = {"products": ex.product_rejects, "events": ex.event_rejects, "events_by_day": ex.day_event_rejects}
    return {
        name: write_parquet(find(pages), f"{job_dir}/quarantine/{name}", partition_by=["run_id"], mode="overwrite")
        for name, find in rejects.items()
    }


def gate_counts(pages: DataFrame, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows per run and tenant for each check of the gate, taken from staging where that is written."""
    tenant = ["run_id", "workstation_ak"]

    def counted(table: str, rows: Callable[[DataFrame], DataFrame], repeats: bool = False) -> DataFrame:
        if table in staged:
            n = F.sum("occurrences") if repeats else F.count(F.lit(1))
            return staged[table].groupBy(*tenant).agg(n.alias("observed"))
        return rows(pages).groupBy(*tenant).agg(F.count(F.lit(1)).alias("observed"))

    return {
        "products": counted("products", ex.extract_products, repeats=True),
        "groups": counted("groups", ex.extract_group_codes),
        "group_events": counted("stat_groups", ex.extract_group_events),
        "group_products": counted("stat_group_products", ex.group_members),
        "events": counted("events", ex.extract_events, repeats=True),
        "days": counted("events_by_day", ex.extract_day_events),
    }


# ------------------------------------------------------------------ jobs


def _final_state(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    run = run_catalog_sync(spark, base_dir, tables=[table], with_images=False, with_rejects=False)
    return run.state(table).select(*SPECS[table].columns)


def sync_catalog_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving products after every landed run, soft-deleted on the bare product key."""
    return _final_state(spark, base_dir, "products")


def sync_catalog_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving events after every landed run, soft-deleted when no tenant lists them."""
    return _final_state(spark, base_dir, "events")


def sync_events_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving calendar of events offered per tenant and day."""
    return _final_state(spark, base_dir, "events_by_day")


def sync_stat_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving group-to-event links per tenant."""
    return _final_state(spark, base_dir, "stat_groups")


def sync_stat_group_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving group members per tenant with their sort."""
    return _final_state(spark, base_dir, "stat_group_products")


def catalog_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole catalog job; returns the merge report of every run."""
    return run_catalog_sync(spark, base_dir).report()


def sync_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and serving table: changes by kind, affected rows and totals."""
    return run_catalog_sync(spark, base_dir, with_images=False, with_rejects=False).report()


def sync_change_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the last run's merge did to every serving row, across the five tables."""
    run = run_catalog_sync(spark, base_dir, with_images=False, with_rejects=False)
    out = None
    for table in TABLES:
        part = mg.change_labels(run.labelled(table), SPECS[table])
        out = part if out is None else out.unionByName(part)
    return out


def deactivate_missing_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the last run: products each soft-delete rule would deactivate."""
    run = run_catalog_sync(spark, base_dir, tables=["products"], with_images=False, with_rejects=False)
    last = run.runs[-1]
    staging = run.staging("products").where(F.col("run_id") == last).drop("run_id")
    applied = run.applied("products").where(F.col("run_id") == last)
    before = (
        run.state("products", run.runs[-2]) if len(run.runs) > 1
        else mg.empty_state(spark, SPECS["products"], staging.schema)
    )
    return mg.deactivation_candidates(before, staging, SPECS["products"], applied)


def split_catalog_sync(spark: SparkSession, base_dir: str, jobs: Sequence[Sequence[str]] = SPLIT_JOBS) -> DataFrame:
    """The catalog sync as several jobs over one state: which job applied each run to each table, and its figures."""
    job_dir = new_job_dir(spark, "catalog_sync")
    parts = [
        run_catalog_sync(spark, base_dir, tables, job_dir=job_dir, with_images=False, with_rejects=False)
        .new_report().select(F.lit(number).alias("job"), *REPORT_COLUMNS)
        for number, tables in enumerate(jobs, start=1)
    ]
    return reduce(DataFrame.unionByName, parts).drop("insert_update", "status_not_null_count")


def snapshot_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, tenant and check: staged row counts and whether the snapshot may merge."""
    pages = feeds.landed_pages(spark, base_dir, GATED_OPERATIONS)
    return qa.snapshot_gate(pages, gate_counts(pages, {}))


def tenant_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, tenant and horizon day: answered, failed or missing day searches."""
    landed = read_table(spark, base_dir, "feed_payloads")
    searches = feeds.landed_pages(spark, base_dir, ["SearchEvent"])
    return qa.tenant_calendar_gaps(landed, feeds.parsed_pages(searches, "SearchEvent"), ex.extract_day_events(searches))


def unusable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages that failed, are empty or are not well-formed XML."""
    return feeds.unusable_pages(feeds.landed_pages(spark, base_dir))


def extract_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staging rows of every valid product record."""
    return ex.extract_products(feeds.landed_pages(spark, base_dir, ["FindAllProducts"]))


def product_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product records that fail validation, with their reasons."""
    return ex.product_rejects(feeds.landed_pages(spark, base_dir, ["FindAllProducts"]))


def sync_rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined product, event and day-search records per run, tenant and reason."""
    pages = feeds.landed_pages(spark, base_dir, ["FindAllProducts", "FindAllEvents", "SearchEvent"])
    held = write_quarantine(pages, new_job_dir(spark, "quarantine"))
    return ex.count_rejects(
        {"product": held["products"], "event": held["events"], "day_event": held["events_by_day"]}
    )


def localize_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product attribute bags as wide columns."""
    return ex.localize_attributes(feeds.landed_pages(spark, base_dir, ["FindAllProducts"]))


def dedupe_ordered_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One product record per run, tenant and key: the last in page order."""
    products = ex.extract_products(feeds.landed_pages(spark, base_dir, ["FindAllProducts"]))
    return ex.dedupe_ordered_products(products).select(
        "run_id", "workstation_ak", "product_ak", "code", "net", "occurrences"
    )


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price changes a tenant published between its consecutive runs."""
    products = ex.extract_products(feeds.landed_pages(spark, base_dir, ["FindAllProducts"]))
    return ex.price_changes(ex.dedupe_ordered_products(products))


def extract_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging events with both titles and photo keys."""
    return ex.extract_events(feeds.landed_pages(spark, base_dir, ["FindAllEvents"]))


def extract_day_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run, tenant, day and offered event with its sort."""
    return ex.extract_day_events(feeds.landed_pages(spark, base_dir, ["SearchEvent"]))


def extract_group_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events each statistical group reaches through its products."""
    return ex.extract_group_events(feeds.landed_pages(spark, base_dir, ["FindAllProductByStatGroup"]))


def extract_group_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products of each statistical group with their last position."""
    return ex.extract_group_products(feeds.landed_pages(spark, base_dir, ["FindAllProductByStatGroup"]))


def decode_event_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded images of accepted events, one per run and path."""
    pages = feeds.landed_pages(spark, base_dir, ["FindAllEvents", "ReadImageByAK"])
    return ex.decode_event_images(ex.extract_events(pages), pages)


def union_tenant_feeds(spark: SparkSession, base_dir: str, operation: str = "FindAllEvents") -> DataFrame:
    """Every tenant's records of one operation, tagged and positioned."""
    return ex.union_tenant_feeds(feeds.landed_pages(spark, base_dir, [operation]), operation)
