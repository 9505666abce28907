"""Jobs over the serving tables: the published calendar, the image store and broken links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import storefront as sf
from .catalog import run_catalog_sync

# Serving tables that point to another one: the table pointed to, and its key.
LINKS = {
    "events_by_day": ("events", "event_ak"),
    "stat_groups": ("events", "event_ak"),
    "stat_group_products": ("products", "product_ak"),
}


def broken_catalog_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active calendar and group entries whose event or product the tenant no longer has."""
    run = run_catalog_sync(spark, base_dir, with_images=False, with_rejects=False)
    return reduce(
        DataFrame.unionByName,
        [
            sf.broken_links(run.state(table), run.state(target), key).select(F.lit(table).alias("table_name"), "*")
            for table, (target, key) in LINKS.items()
        ],
    )


def catalog_image_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored event images with the run and tenant that supplied them and their size."""
    run = run_catalog_sync(spark, base_dir, tables=["events"], with_rejects=False)
    return sf.stored_images(run.images())


def published_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the ticket site shows per tenant and day after the last run."""
    run = run_catalog_sync(spark, base_dir, tables=["events", "events_by_day"], with_rejects=False)
    return sf.published_calendar(run.state("events_by_day"), run.state("events"), run.images())
