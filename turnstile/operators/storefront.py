"""What the ticket site reads from the serving tables, and an audit of their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def broken_links(links: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Active ``links`` of a tenant to a ``key`` that its ``targets`` do not hold as active.

    One row per tenant and target with the number of links to it; ``problem`` is
    ``inactive`` when the tenant has the target switched off, else ``unknown``.
    Links are counted before the join, so an often-linked target is one row.
    """
    active = links.where(F.col("status") == 1).groupBy("workstation_ak", key).agg(F.count(F.lit(1)).alias("links"))
    held = targets.select("workstation_ak", key, F.col("status").alias("_held"))
    return (
        active.join(held, ["workstation_ak", key], "left")
        .where(F.coalesce(F.col("_held"), F.lit(0)) != 1)
        .select(
            "workstation_ak",
            F.col(key).alias("target_ak"),
            F.when(F.col("_held").isNull(), "unknown").otherwise("inactive").alias("problem"),
            "links",
        )
    )


def stored_images(images: DataFrame) -> DataFrame:
    """The image each language folder holds for an event after all runs: the last run's overwrites earlier ones."""
    facts = F.struct("run_id", "workstation_ak", F.octet_length("content").cast("bigint").alias("byte_length"))
    return images.groupBy("lang", "event_ak").agg(F.max_by(facts, "run_id").alias("_i")).select("lang", "event_ak", "_i.*")


def published_calendar(calendar: DataFrame, events: DataFrame, images: DataFrame) -> DataFrame:
    """Per tenant and day the active events in display order, with titles and whether images exist."""
    titles = events.where(F.col("status") == 1).select("workstation_ak", "event_ak", "name_en", "name_fr")
    languages = images.groupBy("event_ak").agg(
        *[F.bool_or(F.col("lang") == lang).alias(f"has_image_{lang}") for lang in ("en", "fr")]
    )
    # A window holds one tenant's events of one day.
    order = Window.partitionBy("workstation_ak", "day").orderBy(F.col("sort").asc_nulls_last(), "event_ak")
    return (
        calendar.where(F.col("status") == 1)
        .join(titles, ["workstation_ak", "event_ak"])
        .withColumn("place", F.row_number().over(order))
        .join(languages, "event_ak", "left")
        .select(
            "workstation_ak", "day", "event_ak", "place", "name_en", "name_fr",
            *[F.coalesce(F.col(f"has_image_{lang}"), F.lit(False)).alias(f"has_image_{lang}") for lang in ("en", "fr")],
        )
    )
