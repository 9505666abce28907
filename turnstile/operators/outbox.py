"""The visit-message outbox: enqueue, address corrections, collapse, dispatch, outcomes, reports.

The outbox is a table with one row per candidate message and its delivery
state (``email_sent``; ``email_error`` NULL = never attempted, ``''`` =
success, text = failure). Every step returns a new DataFrame; jobs write the
next outbox state to a new location. Nothing here sends mail: dispatch rows
carry a stable message key so a sender outside Spark can drop repeats, since
a Spark task may run twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..functions.text import date_lit, day_range, is_contactable, wallclock
from ..settings import SEND_GAP_SECONDS

OUTBOX_KEY = ("processing_date", "sale_ak", "reservation_ak", "visit_date", "email_from", "email_url")
MESSAGE_KEY = ("processing_date", "email_from", "email", "email_subject", "email_url")
OUTBOX_COLUMNS = (
    "outbox_id", "sale_ak", "reservation_ak", "processing_date", "visit_date", "usage_date", "account_ak",
    "postal_code", "is_member", "dmg_category_id", "op_area_name", "email", "email_from", "email_url",
    "email_subject", "email_sent", "email_error", "ids_sent_with_csv",
)


def _today(as_of: dt.date) -> Column:
    return F.col("processing_date") == date_lit(as_of)


def _null_safe_join(left: DataFrame, right: DataFrame, key, how: str) -> DataFrame:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def enqueue_audience(outbox: DataFrame, audience: DataFrame, queued: DataFrame | None = None) -> DataFrame:
    """New outbox rows for audience keys not yet queued, one per key (lowest rule, then earliest usage day, wins).

    ``queued`` holds the outbox rows of the audience's processing day, where the
    caller has them apart; of all others only the largest id is read then.
    Ids continue after the largest existing id, so they collide with none;
    numbering runs in hash buckets, so no single task sees all new rows.
    """
    cols = [c for c in audience.columns if c != "rule_pos"]
    first = audience.groupBy(*OUTBOX_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c not in OUTBOX_KEY]), F.struct("rule_pos", "usage_date")).alias("_r")
    )
    first = first.select(*OUTBOX_KEY, "_r.*")
    new = _null_safe_join(first, (outbox if queued is None else queued).select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti")
    # One aggregate value reaches the driver: the largest id in use.
    base = outbox.agg(F.max("outbox_id")).first()[0] or 0
    numbered = number_rows(new, [F.col(k) for k in OUTBOX_KEY], "_n", start=base + 1, ordered=False)
    return numbered.select(
        F.col("_n").alias("outbox_id"),
        "sale_ak", "reservation_ak", "processing_date", "visit_date", "usage_date", "account_ak",
        "postal_code", "is_member", "dmg_category_id", "op_area_name", "email", "email_from", "email_url",
        "email_subject",
        F.lit(0).alias("email_sent"),
        F.lit(None).cast("string").alias("email_error"),
        F.lit(None).cast("string").alias("ids_sent_with_csv"),
    )


def cart_addresses(carts: DataFrame) -> DataFrame:
    """Per sale, the address of its closed web cart with the highest cart id."""
    return (
        carts.where((F.col("status") == "close") & F.col("email").isNotNull())
        .groupBy("sale_ak")
        .agg(F.max_by("email", "cart_id").alias("_cart_email"))
    )


def event_cart_sales(carts: DataFrame) -> DataFrame:
    """Sales with a web cart of transaction type ``event``, whatever its status."""
    return carts.where(F.col("transaction_type") == "event").select("sale_ak").distinct()


def override_contact(outbox: DataFrame, carts: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's unsent rows with the closed cart's address of the same sale, if any."""
    rows = outbox.where(_today(as_of) & (F.col("email_sent") == 0)).select("outbox_id", "sale_ak", "email")
    joined = rows.join(cart_addresses(carts), "sale_ak", "left")
    email = F.coalesce(F.col("_cart_email"), F.col("email"))
    return joined.select("outbox_id", email.alias("email"), (~email.eqNullSafe(F.col("email"))).alias("changed"))


def suppress_contacts(outbox: DataFrame, carts: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's rows, after the cart override, blanked where the sale has an event cart."""
    overridden = override_contact(outbox, carts, as_of).select("outbox_id", F.col("email").alias("_new"))
    rows = (
        outbox.where(_today(as_of))
        .select("outbox_id", "sale_ak", "email")
        .join(overridden, "outbox_id", "left")
        .select("outbox_id", "sale_ak", F.coalesce("_new", "email").alias("email"))
    )
    hits = event_cart_sales(carts).withColumn("_event", F.lit(True))
    joined = rows.join(hits, "sale_ak", "left")
    suppressed = F.coalesce(F.col("_event"), F.lit(False))
    return joined.select(
        "outbox_id", F.when(suppressed, F.lit("")).otherwise(F.col("email")).alias("email"), suppressed.alias("suppressed")
    )


def correct_addresses(outbox: DataFrame, carts: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The outbox with today's addresses overridden then suppressed, and the change counts.

    Returns ``(next_outbox, counts)``; counts has one row per step
    (``override``, ``suppress``) with the number of rows it changed.
    """
    over = override_contact(outbox, carts, as_of)
    supp = suppress_contacts(outbox, carts, as_of)
    fixed = supp.select("outbox_id", F.col("email").alias("_fixed"))
    nxt = outbox.join(fixed, "outbox_id", "left").select(
        *[F.coalesce(F.col("_fixed"), F.col("email")).alias("email") if c == "email" else F.col(c) for c in outbox.columns]
    )
    counts = over.agg(F.lit("override").alias("step"), F.count_if("changed").alias("changed_rows")).unionByName(
        supp.agg(F.lit("suppress").alias("step"), F.count_if("suppressed").alias("changed_rows"))
    )
    return nxt, counts


def pending_outbox(outbox: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's unsent rows with a contactable address; earlier days are never retried."""
    return outbox.where(_today(as_of) & (F.col("email_sent") == 0) & is_contactable("email"))


def collapse_messages(pending: DataFrame) -> DataFrame:
    """One message per identical (date, sender, address, subject, URL), with its ids ascending."""
    return pending.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(F.collect_list("outbox_id")).alias("outbox_ids")
    ).withColumn("ids_csv", F.array_join("outbox_ids", ","))


def message_key(cols=MESSAGE_KEY) -> Column:
    """A stable key of a message, for a sender to drop repeats."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def assign_send_slots(
    messages: DataFrame, start: dt.datetime, gap_seconds: int = SEND_GAP_SECONDS
) -> DataFrame:
    """Give each message a send time ``start + gap * k``, each k used once."""
    numbered = number_rows(messages, [F.col(c) for c in MESSAGE_KEY], "_slot", ordered=False)
    return numbered.withColumn(
        "send_at",
        F.timestamp_add("SECOND", F.col("_slot") * gap_seconds, wallclock(start)).cast("timestamp_ntz"),
    ).drop("_slot")


def build_dispatch(messages: DataFrame, start: dt.datetime, gap_seconds: int = SEND_GAP_SECONDS) -> DataFrame:
    """Ready-to-send rows: the message, its stable key and its send slot."""
    return assign_send_slots(messages, start, gap_seconds).withColumn("message_key", message_key())


def attach_bodies(messages: DataFrame, fetches: DataFrame, as_of: dt.date) -> DataFrame:
    """Each message with the ``html`` last fetched on ``as_of`` for its URL; ``state`` is ready or failed."""
    good = fetches.where(day_range("fetched_at", as_of) & F.col("ok") & (F.col("html") != ""))
    latest = good.groupBy("email_url").agg(F.max_by("html", F.struct("fetched_at", "fetch_id")).alias("html"))
    return messages.join(latest, "email_url", "left").withColumn(
        "state", F.when(F.col("html").isNull(), "failed").otherwise("ready")
    )


def fail_without_body(outbox: DataFrame, bodies: DataFrame) -> DataFrame:
    """The outbox with the rows of failed ``bodies`` marked as not sent, for want of content."""
    failed = bodies.where(F.col("state") == "failed").select(
        F.explode("outbox_ids").alias("outbox_id"), F.col("ids_csv").alias("_ids")
    )
    hit = F.col("_ids").isNotNull()
    return outbox.join(failed, "outbox_id", "left").select(
        *[c for c in outbox.columns if c not in ("email_sent", "email_error", "ids_sent_with_csv")],
        F.when(hit, F.lit(0)).otherwise(F.col("email_sent")).cast("int").alias("email_sent"),
        F.when(hit, F.lit("no content")).otherwise(F.col("email_error")).alias("email_error"),
        F.coalesce("_ids", "ids_sent_with_csv").alias("ids_sent_with_csv"),
    )


def latest_outcomes(send_results: DataFrame) -> DataFrame:
    """Per outbox id, the winning report: latest reported_at, then attempt, then report_id."""
    per_id = send_results.distinct().select(
        F.explode("outbox_ids").alias("outbox_id"), "report_id", "attempt", "ok", "error", "reported_at", "outbox_ids"
    )
    best = F.max_by(
        F.struct("ok", "error", "outbox_ids"), F.struct("reported_at", "attempt", "report_id")
    )
    return per_id.groupBy("outbox_id").agg(best.alias("_w")).select(
        "outbox_id",
        F.col("_w.ok").alias("_ok"),
        F.col("_w.error").alias("_error"),
        F.array_join(F.sort_array(F.col("_w.outbox_ids")), ",").alias("_csv"),
    )


def apply_outcomes(outbox: DataFrame, send_results: DataFrame) -> DataFrame:
    """The outbox with each named row's delivery result; ids naming no row are ignored."""
    won = latest_outcomes(send_results)
    joined = outbox.join(won, "outbox_id", "left")
    hit = F.col("_ok").isNotNull()
    replace = {
        "email_sent": F.when(hit, F.when(F.col("_ok"), F.lit(1)).otherwise(F.lit(0))).otherwise(F.col("email_sent")),
        "email_error": F.when(hit, F.when(F.col("_ok"), F.lit("")).otherwise(F.coalesce("_error", F.lit(""))))
        .otherwise(F.col("email_error")),
        "ids_sent_with_csv": F.when(hit, F.col("_csv")).otherwise(F.col("ids_sent_with_csv")),
    }
    return joined.select(*[replace[c].cast(outbox.schema[c].dataType).alias(c) if c in replace else F.col(c) for c in outbox.columns])


def error_histogram(outbox: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's contactable rows per non-empty delivery error."""
    return (
        outbox.where(_today(as_of) & is_contactable("email") & (F.col("email_error") != ""))
        .groupBy("email_error")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def delivery_by_content(outbox: DataFrame, as_of: dt.date) -> DataFrame:
    """Per content URL, today's contactable rows sent and not sent (never attempted included)."""
    sent = F.count_if(F.col("email_sent") > 0)
    return (
        outbox.where(_today(as_of) & is_contactable("email"))
        .groupBy("email_url")
        .agg(sent.alias("sent"), (F.count(F.lit(1)) - sent).alias("failed"))
    )


def delivery_totals(send_results: DataFrame, as_of: dt.date) -> DataFrame:
    """Messages that succeeded, rows that failed and failed messages, for reports of ``as_of``."""
    day = send_results.where(day_range("reported_at", as_of)).distinct()
    return day.agg(
        F.count_if("ok").alias("successful"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.size("outbox_ids"))), F.lit(0)).cast("bigint").alias("failed"),
        F.count_if(~F.col("ok")).alias("failed_messages"),
    )
