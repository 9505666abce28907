"""What sales and gate scans tell about performances, events and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import prefix_sums
from .audience import is_valid_sale, valid_sales


def performance_sellouts(showtimes: DataFrame, booking_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """For every performance the seats sold, when it sold out and how many lines went beyond its capacity.

    Lines of valid sales count in the order of their sale, each with its
    (non-negative) quantity. The running total is taken over ranges of that
    order, so a performance with most of the lines is spread over many tasks.
    """
    sold = booking_lines.select("sale_item_id", "sale_id", "performance_id", "quantity").join(
        bookings.where(is_valid_sale()).select("sale_id", "created_at"), "sale_id"
    )
    running = prefix_sums(
        sold, ["created_at", "sale_item_id"], F.col("quantity"), "seats_before", partition_cols=["performance_id"]
    ).withColumn("seats", F.col("seats_before") + F.col("quantity"))
    performances = showtimes.select("performance_id", "event_ak", "perf_ts", "capacity")
    found = (
        running.join(performances.select("performance_id", "capacity"), "performance_id")
        .groupBy("performance_id")
        .agg(
            F.sum("quantity").alias("seats_sold"),
            F.min(F.when(F.col("seats") >= F.col("capacity"), F.col("created_at"))).alias("sold_out_at"),
            F.count_if(F.col("seats") > F.col("capacity")).alias("oversold_lines"),
        )
    )
    return performances.join(found, "performance_id", "left").fillna(0, ["seats_sold", "oversold_lines"])


def events_visited_together(
    gate_scans: DataFrame, booking_lines: DataFrame, bookings: DataFrame, showtimes: DataFrame
) -> DataFrame:
    """For each pair of events the accounts that visited both, and those that visited each.

    Accounts that visited the same events are counted together first, so pairs
    are only formed once for each different set of events.
    """
    tickets = gate_scans.select("ticket_id").distinct()
    visits = (
        booking_lines.select("sale_id", "performance_id", "ticket_id")
        .join(tickets, "ticket_id", "left_semi")
        .join(valid_sales(bookings).where("account_id is not null").select("sale_id", "account_id"), "sale_id")
        .join(showtimes.select("performance_id", "event_ak"), "performance_id")
    )
    visited = (
        visits.groupBy("account_id")
        .agg(F.array_sort(F.collect_set("event_ak")).alias("events"))
        .groupBy("events")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    alone = visited.select(F.explode("events").alias("event"), "accounts").groupBy("event").agg(
        F.sum("accounts").alias("accounts")
    )
    both = (
        visited.select("events", "accounts", F.posexplode("events").alias("place", "event_a"))
        .select("accounts", "event_a", F.explode(F.expr("slice(events, place + 2, size(events))")).alias("event_b"))
        .groupBy("event_a", "event_b")
        .agg(F.sum("accounts").alias("accounts_both"))
    )
    return (
        both.join(alone.select(F.col("event").alias("event_a"), F.col("accounts").alias("accounts_a")), "event_a")
        .join(alone.select(F.col("event").alias("event_b"), F.col("accounts").alias("accounts_b")), "event_b")
        .select("event_a", "event_b", "accounts_both", "accounts_a", "accounts_b")
    )


def previsit_turnout(
    visit_outbox: DataFrame, bookings: DataFrame, booking_lines: DataFrame, showtimes: DataFrame, gate_scans: DataFrame
) -> DataFrame:
    """Planned visits per day and how many turned up, by what became of their pre-visit message.

    A planned visit is a valid sale's tickets for one day. Its message was
    ``sent``, is ``unsent``, or there is ``none``.
    """
    scanned = gate_scans.select("ticket_id", F.to_date("usage_ts").alias("visit_date")).distinct()
    visits = (
        booking_lines.where("ticket_id is not null")
        .select("sale_id", "performance_id", "ticket_id")
        .join(showtimes.select("performance_id", F.to_date("perf_ts").alias("visit_date")), "performance_id")
        .join(valid_sales(bookings).select("sale_id", "sale_ak"), "sale_id")
        .join(scanned.withColumn("came", F.lit(True)), ["ticket_id", "visit_date"], "left")
        .groupBy("sale_ak", "visit_date")
        .agg(F.count("came").alias("scanned_tickets"))
    )
    messages = (
        visit_outbox.where("processing_date < visit_date")
        .groupBy("sale_ak", "visit_date")
        .agg(F.when(F.max("email_sent") > 0, "sent").otherwise("unsent").alias("message"))
    )
    return (
        visits.join(messages, ["sale_ak", "visit_date"], "left")
        .groupBy("visit_date", F.coalesce("message", F.lit("none")).alias("message"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("scanned_tickets") > 0).alias("turned_up"))
    )
