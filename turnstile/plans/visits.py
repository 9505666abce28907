"""The daily visit-message jobs: prepare (select and enqueue) and execute (collapse and dispatch).

``prepare`` selects the day's audience, enqueues it idempotently, then
overrides addresses from closed web carts and suppresses sales with an event
cart, for all of the day's rows. ``execute`` repeats the corrections, collapses
pending rows into messages, schedules them and writes the dispatch table a
sender consumes; sender outcomes come back through :func:`apply_outcomes` (or
its streaming form). The outbox is kept by processing day: a job reads and writes
its own day and leaves the files of all others alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import as_date, date_lit
from ..operators import outbox as ob
from ..settings import DEFAULT_AS_OF
from ..sources.daily import DailyTable
from ..sources.sinks import new_job_dir, write_parquet
from ..sources.tables import Tables
from .audience import campaign_audience

PREPARED_COLUMNS = (
    "outbox_id", "processing_date", "sale_ak", "reservation_ak", "visit_date", "email_from", "email_url",
    "email", "email_sent", "email_error",
)
MESSAGE_COLUMNS = (*ob.MESSAGE_KEY, "outbox_ids", "ids_csv")


@dataclass
class OutboxRun:
    """Locations written by one prepare or execute run."""

    spark: SparkSession
    job_dir: str
    stored: DailyTable

    def outbox(self) -> DataFrame:
        """The outbox of all days after this run."""
        return self.stored.read()

    def corrections(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.job_dir}/corrections")

    def dispatch(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.job_dir}/dispatch")

    def bodies(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.job_dir}/bodies")

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.job_dir}/reports/{name}")


def _stored_outbox(outbox: DataFrame | DailyTable | None, tables: Tables, job_dir: str) -> DailyTable:
    """The outbox as kept by day; a plain table is the state before the first job."""
    if isinstance(outbox, DailyTable):
        return outbox
    return DailyTable((tables.visit_outbox if outbox is None else outbox).select(*ob.OUTBOX_COLUMNS), f"{job_dir}/outbox")


def run_prepare(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    outbox: DataFrame | DailyTable | None = None,
    job_dir: str | None = None,
) -> OutboxRun:
    """Enqueue the day's audience, then correct the day's addresses; write the day's part of the outbox.

    ``outbox`` is the current outbox state (default: the ``visit_outbox``
    table of ``base_dir``); pass the ``stored`` one of an earlier run to continue it.
    """
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    job_dir = job_dir or new_job_dir(spark, "prepare_visit_messages")
    stored = _stored_outbox(outbox, t, job_dir)
    current = stored.read()
    today = current.where(F.col("processing_date") == date_lit(as_of))
    audience = campaign_audience(spark, base_dir, as_of)
    new_rows = write_parquet(ob.enqueue_audience(current, audience, queued=today), f"{job_dir}/enqueued")
    corrected, counts = ob.correct_addresses(today.unionByName(new_rows), t.web_carts, as_of)
    write_parquet(counts, f"{job_dir}/corrections")
    stored.replace(corrected, [as_of])
    return OutboxRun(spark, job_dir, stored)


def run_execute(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    outbox: DataFrame | DailyTable | None = None,
    job_dir: str | None = None,
    send_start: dt.time = dt.time(9, 0),
    content: DataFrame | None = None,
) -> OutboxRun:
    """Correct the day's addresses, collapse pending rows into messages and write the dispatch table.

    With ``content`` (fetched pages by URL), dispatch rows carry their ``html``;
    messages without any are left out and recorded as failed in the outbox, to
    be tried again by the next run of the day.
    """
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    job_dir = job_dir or new_job_dir(spark, "execute_visit_messages")
    stored = _stored_outbox(outbox, t, job_dir)
    today = stored.read().where(F.col("processing_date") == date_lit(as_of))
    corrected, counts = ob.correct_addresses(today, t.web_carts, as_of)
    corrected = stored.replace(corrected, [as_of])
    write_parquet(counts, f"{job_dir}/corrections")
    messages = ob.collapse_messages(ob.pending_outbox(corrected, as_of))
    if content is not None:
        bodies = write_parquet(ob.attach_bodies(messages, content, as_of), f"{job_dir}/bodies")
        corrected = stored.replace(ob.fail_without_body(corrected, bodies), [as_of])
        messages = bodies.where(F.col("state") == "ready").drop("state")
    write_parquet(
        ob.build_dispatch(messages, dt.datetime.combine(as_of, send_start)), f"{job_dir}/dispatch"
    )
    write_parquet(ob.error_histogram(corrected, as_of), f"{job_dir}/reports/error_histogram")
    write_parquet(ob.delivery_by_content(corrected, as_of), f"{job_dir}/reports/delivery_by_content")
    return OutboxRun(spark, job_dir, stored)


def run_outcomes(stored: DailyTable, send_results: DataFrame) -> DataFrame:
    """Fold sender reports into the outbox, rewriting only the days whose messages they name."""
    outbox = stored.read()
    named = send_results.select(F.explode("outbox_ids").alias("outbox_id"))
    days = outbox.select("outbox_id", "processing_date").join(named, "outbox_id", "left_semi")
    # One value for each day.
    touched = [r.processing_date for r in days.select("processing_date").distinct().collect()]
    if touched:
        stored.replace(ob.apply_outcomes(outbox.where(F.col("processing_date").isin(*touched)), send_results), touched)
    return stored.read()


# ------------------------------------------------------------------ jobs


def prepare_visit_messages(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The day's outbox rows after enqueueing the audience and correcting addresses."""
    as_of = as_date(as_of)
    run = run_prepare(spark, base_dir, as_of)
    return run.outbox().where(F.col("processing_date") == F.lit(as_of.isoformat()).cast("date")).select(
        *PREPARED_COLUMNS
    )


def outbox_replay_day(spark: SparkSession, base_dir: str, as_of: dt.date | str = dt.date(2024, 2, 1)) -> DataFrame:
    """Rebuild an earlier processing day's queue; other days are untouched."""
    return prepare_visit_messages(spark, base_dir, as_of)


def enqueue_audience(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The outbox rows the day's audience adds; keys already queued are skipped."""
    t = Tables(spark, base_dir)
    new_rows = ob.enqueue_audience(t.visit_outbox, campaign_audience(spark, base_dir, as_date(as_of)))
    return new_rows.select(
        "outbox_id", "processing_date", "sale_ak", "reservation_ak", "visit_date", "usage_date", "account_ak",
        "email", "email_from", "email_url", "email_subject", "email_sent", "email_error",
    )


def execute_visit_messages(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The day's collapsed messages, as written to the dispatch table."""
    run = run_execute(spark, base_dir, as_of)
    return run.dispatch().select(*MESSAGE_COLUMNS)


def outbox_dispatch(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The dispatch table of the day: each message with its stable key and send time."""
    run = run_execute(spark, base_dir, as_of)
    return run.dispatch().select("message_key", *ob.MESSAGE_KEY, "outbox_ids", "send_at")


def dispatch_message_bodies(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """The day's messages with the content fetched for them; those without content are recorded as failed."""
    run = run_execute(spark, base_dir, as_of, content=Tables(spark, base_dir).content_fetches)
    return run.bodies().select(*ob.MESSAGE_KEY, "outbox_ids", "state", "html")


def override_contact(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Today's unsent rows with the address of the sale's latest closed web cart."""
    t = Tables(spark, base_dir)
    return ob.override_contact(t.visit_outbox, t.web_carts, as_date(as_of))


def suppress_contacts(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Today's rows, blanked where the sale has an event-type web cart."""
    t = Tables(spark, base_dir)
    return ob.suppress_contacts(t.visit_outbox, t.web_carts, as_date(as_of))


def pending_outbox(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Today's unsent rows with a contactable address."""
    return ob.pending_outbox(Tables(spark, base_dir).visit_outbox, as_date(as_of)).select(
        "outbox_id", "email_from", "email", "email_subject", "email_url", "email_error"
    )


def collapse_messages(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Pending rows merged into one message per identical send."""
    pending = ob.pending_outbox(Tables(spark, base_dir).visit_outbox, as_date(as_of))
    return ob.collapse_messages(pending).select(*MESSAGE_COLUMNS)


def assign_send_slots(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Collapsed messages spaced three seconds apart from 09:00 of the day."""
    as_of = as_date(as_of)
    pending = ob.pending_outbox(Tables(spark, base_dir).visit_outbox, as_of)
    slots = ob.assign_send_slots(ob.collapse_messages(pending), dt.datetime.combine(as_of, dt.time(9, 0)))
    return slots.select(*ob.MESSAGE_KEY, "send_at")


def apply_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbox's delivery state after folding in every sender report."""
    t = Tables(spark, base_dir)
    stored = _stored_outbox(None, t, new_job_dir(spark, "apply_outcomes"))
    return run_outcomes(stored, t.send_results).select("outbox_id", "email_sent", "email_error", "ids_sent_with_csv")


def error_histogram(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Today's contactable rows per delivery error."""
    return ob.error_histogram(Tables(spark, base_dir).visit_outbox, as_date(as_of))


def delivery_by_content(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per content URL, today's contactable rows sent and not sent."""
    return ob.delivery_by_content(Tables(spark, base_dir).visit_outbox, as_date(as_of))


def delivery_totals(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Succeeded messages, failed rows and failed messages reported on the day."""
    return ob.delivery_totals(Tables(spark, base_dir).send_results, as_date(as_of))


# Reference formulations in plain SQL, for processing day 2024-02-15.

OVERRIDE_CONTACT_SQL = """
WITH carts AS (
  SELECT sale_ak, arg_max(email, cart_id) AS cart_email
  FROM web_carts WHERE status = 'close' AND email IS NOT NULL GROUP BY sale_ak
)
SELECT o.outbox_id, coalesce(c.cart_email, o.email) AS email,
       coalesce(c.cart_email, o.email) IS DISTINCT FROM o.email AS changed
FROM visit_outbox o LEFT JOIN carts c ON c.sale_ak = o.sale_ak
WHERE o.processing_date = DATE '2024-02-15' AND o.email_sent = 0
"""

SUPPRESS_CONTACTS_SQL = """
WITH carts AS (
  SELECT sale_ak, arg_max(email, cart_id) AS cart_email
  FROM web_carts WHERE status = 'close' AND email IS NOT NULL GROUP BY sale_ak
),
ev AS (SELECT DISTINCT sale_ak FROM web_carts WHERE transaction_type = 'event')
SELECT o.outbox_id,
       CASE WHEN ev.sale_ak IS NOT NULL THEN ''
            WHEN o.email_sent = 0 THEN coalesce(c.cart_email, o.email) ELSE o.email END AS email,
       ev.sale_ak IS NOT NULL AS suppressed
FROM visit_outbox o
LEFT JOIN carts c ON c.sale_ak = o.sale_ak
LEFT JOIN ev ON ev.sale_ak = o.sale_ak
WHERE o.processing_date = DATE '2024-02-15'
"""

PENDING_OUTBOX_SQL = """
SELECT outbox_id, email_from, email, email_subject, email_url, email_error
FROM visit_outbox
WHERE processing_date = DATE '2024-02-15' AND email_sent = 0 AND length(rtrim(email)) > 0
"""

COLLAPSE_MESSAGES_SQL = """
SELECT processing_date, email_from, email, email_subject, email_url,
       list(outbox_id ORDER BY outbox_id) AS outbox_ids,
       string_agg(CAST(outbox_id AS VARCHAR), ',' ORDER BY outbox_id) AS ids_csv
FROM visit_outbox
WHERE processing_date = DATE '2024-02-15' AND email_sent = 0 AND length(rtrim(email)) > 0
GROUP BY 1, 2, 3, 4, 5
"""

DISPATCH_MESSAGE_BODIES_SQL = """
WITH carts AS (
  SELECT sale_ak, arg_max(email, cart_id) AS cart_email
  FROM web_carts WHERE status = 'close' AND email IS NOT NULL GROUP BY sale_ak
),
pending AS (
  SELECT o.* REPLACE (coalesce(c.cart_email, o.email) AS email)
  FROM visit_outbox o LEFT JOIN carts c ON c.sale_ak = o.sale_ak
  WHERE o.processing_date = DATE '2024-02-15' AND o.email_sent = 0
    AND NOT EXISTS (SELECT 1 FROM web_carts e WHERE e.sale_ak = o.sale_ak AND e.transaction_type = 'event')
),
pages AS (
  SELECT * FROM content_fetches
  WHERE CAST(fetched_at AS DATE) = DATE '2024-02-15' AND ok AND html <> ''
  QUALIFY row_number() OVER (PARTITION BY email_url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT p.processing_date, p.email_from, p.email, p.email_subject, p.email_url,
       list(p.outbox_id ORDER BY p.outbox_id) AS outbox_ids,
       CASE WHEN any_value(f.html) IS NULL THEN 'failed' ELSE 'ready' END AS state, any_value(f.html) AS html
FROM pending p LEFT JOIN pages f ON f.email_url = p.email_url
WHERE length(rtrim(p.email)) > 0
GROUP BY 1, 2, 3, 4, 5
"""

APPLY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM send_results),
per_id AS (
  SELECT unnest(outbox_ids) AS outbox_id, report_id, attempt, ok, error, reported_at, outbox_ids FROM r
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY outbox_id
                                 ORDER BY reported_at DESC, attempt DESC, report_id DESC) AS rn
    FROM per_id) WHERE rn = 1
)
SELECT o.outbox_id,
       CASE WHEN w.outbox_id IS NULL THEN o.email_sent WHEN w.ok THEN 1 ELSE 0 END AS email_sent,
       CASE WHEN w.outbox_id IS NULL THEN o.email_error WHEN w.ok THEN '' ELSE coalesce(w.error, '') END AS email_error,
       CASE WHEN w.outbox_id IS NULL THEN o.ids_sent_with_csv
            ELSE array_to_string(list_sort(w.outbox_ids), ',') END AS ids_sent_with_csv
FROM visit_outbox o LEFT JOIN win w ON w.outbox_id = o.outbox_id
"""

ERROR_HISTOGRAM_SQL = """
SELECT email_error, count(*) AS cnt FROM visit_outbox
WHERE processing_date = DATE '2024-02-15' AND length(rtrim(email)) > 0
  AND email_error IS NOT NULL AND email_error <> ''
GROUP BY 1
"""

DELIVERY_BY_CONTENT_SQL = """
SELECT email_url, count(*) FILTER (WHERE email_sent > 0) AS sent,
       count(*) FILTER (WHERE NOT (email_sent > 0) OR email_sent IS NULL) AS failed
FROM visit_outbox
WHERE processing_date = DATE '2024-02-15' AND length(rtrim(email)) > 0
GROUP BY 1
"""

DELIVERY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM send_results WHERE CAST(reported_at AS DATE) = DATE '2024-02-15')
SELECT count(*) FILTER (WHERE ok) AS successful,
       coalesce(sum(len(outbox_ids)) FILTER (WHERE NOT ok), 0) AS failed,
       count(*) FILTER (WHERE NOT ok) AS failed_messages
FROM r
"""
