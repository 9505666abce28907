"""Quality gates and coverage reports over landed catalog feeds.

Absence in a snapshot means deletion, so a partial snapshot is destructive.
The gate counts what each tenant sent: none of its gated pages may have failed
or be malformed, and products are merged only if no part of the catalog is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import CALENDAR_DAYS, CATALOG_TENANTS, GATED_OPERATIONS
from ..sources.feeds import unusable_pages

GATE_CHECKS = ("products", "groups", "group_events", "group_products", "events", "days", "failed_pages")


def runs_with_tenants(pages: DataFrame, tenants: Sequence[str]) -> DataFrame:
    """One row per (run, tenant) for every run that landed pages."""
    return pages.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(t) for t in tenants])).alias("workstation_ak")
    )


def failed_gated_pages(unusable: DataFrame, operations: Sequence[str] = GATED_OPERATIONS) -> DataFrame:
    """Unusable pages per run and tenant in the gated operations."""
    return (
        unusable.where(F.col("operation").isin(*operations))
        .groupBy("run_id", "workstation_ak")
        .agg(F.count(F.lit(1)).alias("failed_pages"))
    )


def snapshot_gate(
    pages: DataFrame, counts: dict[str, DataFrame], tenants: Sequence[str] = CATALOG_TENANTS
) -> DataFrame:
    """Per run, tenant and check: the staged row count and whether it passes.

    ``counts`` maps each check but failed_pages to the ``observed`` rows per
    ``run_id`` and ``workstation_ak``. failed_pages must be 0; days always
    passes; the other checks need at least one row. ``complete`` is true when
    every check of the run and tenant passed.
    """
    failed = failed_gated_pages(unusable_pages(pages)).withColumnRenamed("failed_pages", "observed")
    observed = reduce(
        DataFrame.unionByName,
        [
            part.select("run_id", "workstation_ak", F.lit(check).alias("check"), "observed")
            for check, part in {**counts, "failed_pages": failed}.items()
        ],
    )
    passed = (
        F.when(F.col("check") == "failed_pages", F.col("observed") == 0)
        .when(F.col("check") == "days", F.lit(True))
        .otherwise(F.col("observed") >= 1)
    )
    rows = (
        runs_with_tenants(pages, tenants)
        .select("run_id", "workstation_ak", F.explode(F.array(*[F.lit(c) for c in GATE_CHECKS])).alias("check"))
        .join(observed, ["run_id", "workstation_ak", "check"], "left")
        .withColumn("observed", F.coalesce(F.col("observed"), F.lit(0)).cast("bigint"))
        .withColumn("passed", passed)
    )
    # One row per run and tenant, whose seven checks come together.
    checks = rows.groupBy("run_id", "workstation_ak").agg(
        F.bool_and("passed").alias("complete"), F.collect_list(F.struct("check", "observed", "passed")).alias("checks")
    )
    return checks.select("run_id", "workstation_ak", F.explode("checks").alias("c"), "complete").select(
        "run_id", "workstation_ak", "c.*", "complete"
    )


def applied_tenants(gate: DataFrame, all_checks: bool) -> DataFrame:
    """(run_id, workstation_ak) that may merge: every check passed, or just no gated page unusable."""
    passed = F.col("complete") if all_checks else F.col("passed")
    return gate.where((F.col("check") == "failed_pages") & passed).select("run_id", "workstation_ak")


def run_dates(pages: DataFrame) -> DataFrame:
    """The date of each run: the day of its first fetch."""
    return pages.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))


def tenant_calendar_gaps(
    pages: DataFrame,
    usable_day_pages: DataFrame,
    day_events: DataFrame,
    tenants: Sequence[str] = CATALOG_TENANTS,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Per run, tenant and horizon day: whether the day search answered, failed or never landed.

    ``usable_day_pages`` are the usable SearchEvent pages (run, tenant,
    request_key); ``day_events`` is the day-event extract.
    """
    horizon = (
        run_dates(pages)
        .select("run_id", "run_date", F.explode(F.array(*[F.lit(t) for t in tenants])).alias("workstation_ak"))
        .select(
            "run_id",
            "workstation_ak",
            F.explode(F.sequence(F.col("run_date"), F.date_add("run_date", days - 1))).alias("day"),
        )
    )
    landed = (
        pages.where(F.col("operation") == "SearchEvent")
        .select("run_id", "workstation_ak", F.col("request_key").alias("rk"))
        .distinct()
        .withColumn("_landed", F.lit(True))
    )
    usable = (
        usable_day_pages.select("run_id", "workstation_ak", F.col("request_key").alias("rk"))
        .distinct()
        .withColumn("_usable", F.lit(True))
    )
    offered = day_events.groupBy("run_id", "workstation_ak", "day").agg(
        F.countDistinct("event_ak").alias("_events")
    )
    keyed = horizon.withColumn("rk", F.date_format("day", "yyyy-MM-dd"))
    out = (
        keyed.join(landed, ["run_id", "workstation_ak", "rk"], "left")
        .join(usable, ["run_id", "workstation_ak", "rk"], "left")
        .join(offered, ["run_id", "workstation_ak", "day"], "left")
    )
    state = (
        F.when(F.col("_usable"), F.lit("ok"))
        .when(F.col("_landed"), F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    return out.select(
        "run_id",
        "workstation_ak",
        "day",
        state.alias("state"),
        F.when(state == "ok", F.coalesce(F.col("_events"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("events"),
    )
