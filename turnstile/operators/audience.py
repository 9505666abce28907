"""Audience selection over sales, accounts and gate scans.

The flagship is :func:`campaign_audience`: who gets a pre-visit message for
tomorrow's performances or a post-visit message for yesterday's gate scans.
All campaign rules are evaluated in one plan: the booking lines of every
rule's target day are selected first (a pushed-down day range on the small
performance and scan tables, then a semi join into the large line table), and
only those lines are joined to sales, channels, accounts and categories. A
small rules table then fans each candidate out to the rules it satisfies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import date_lit, day_range, is_contactable
from ..settings import HOME_REGION_POSTAL_CLASS, SEGMENTS

SALE_FLAGS = ("status_code", "approved", "validated", "completed", "operation")


def is_valid_sale() -> Column:
    """All five status flags equal 1 (a NULL flag fails)."""
    cond = F.lit(True)
    for flag in SALE_FLAGS:
        cond = cond & F.coalesce(F.col(flag) == 1, F.lit(False))
    return cond


def valid_sales(bookings: DataFrame) -> DataFrame:
    """Sales whose five status flags all equal 1."""
    return bookings.where(is_valid_sale()).select(
        "sale_id", "sale_ak", "workstation_id", "reservation_ak", "account_id"
    )


def contactable(rows: DataFrame, column: str = "email") -> DataFrame:
    """Rows whose address is non-NULL with a right-trimmed length above 0."""
    return rows.where(is_contactable(column))


def normalized_postal(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, " ", ""))


def postal_region_split(patrons: DataFrame, pattern: str = HOME_REGION_POSTAL_CLASS) -> DataFrame:
    """Each patron with a postal code, its normalized form and whether it is in region."""
    norm = normalized_postal("postal_code")
    return patrons.where(F.col("postal_code").isNotNull()).select(
        "account_id", norm.alias("norm"), norm.rlike(pattern).alias("in_region")
    )


def segment_categories(
    channels: DataFrame,
    category_channels: DataFrame,
    account_categories: DataFrame,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Distinct (segment, category_ak): categories linked to a channel of the segment.

    A channel belongs to a segment when its username starts with the segment
    name (case-sensitive). Category status is ignored.
    """
    seg = None
    for name in segments:
        hit = F.col("username").startswith(name)
        seg = F.when(hit, F.lit(name)) if seg is None else seg.when(hit, F.lit(name))
    segment_channels = channels.select(
        F.col("channel_id"), seg.alias("segment")
    ).where(F.col("segment").isNotNull())
    return (
        category_channels.select("category_id", "channel_id")
        .join(segment_channels, "channel_id")
        .join(account_categories.select("category_id", "category_ak"), "category_id")
        .select("segment", "category_ak")
        .distinct()
    )


def sale_visits(
    sales: DataFrame,
    lines: DataFrame,
    showtimes: DataFrame,
    channels: DataFrame,
    patrons: DataFrame,
    account_categories: DataFrame,
) -> DataFrame:
    """One visit row per booking line of a valid sale.

    ``sales`` must already be valid sales. Lines need an existing performance
    and channel (inner joins); account and category columns come from left
    joins and are NULL when the sale has no reservation or no match. Any extra
    columns of ``lines`` are carried through.
    """
    perf = showtimes.select("performance_id", F.to_date("perf_ts").alias("visit_date"))
    chan = channels.select(F.col("channel_id").alias("workstation_id"), "op_area_name")
    acct = patrons.select(
        "account_id", "account_ak", "email", "postal_code", "is_member", "dmg_category_id"
    )
    cat = account_categories.select(
        F.col("category_id").alias("dmg_category_id"),
        "category_ak",
        F.col("description").alias("dmg_category_description"),
    )
    return (
        lines.join(perf, "performance_id")
        .join(
            sales.select(
                "sale_id",
                "sale_ak",
                "workstation_id",
                "reservation_ak",
                # The account belongs to the reservation; without one the sale has none.
                F.when(F.col("reservation_ak").isNotNull(), F.col("account_id")).alias("account_id"),
            ),
            "sale_id",
        )
        .join(chan, "workstation_id")
        .join(acct, "account_id", "left")
        .join(cat, "dmg_category_id", "left")
    )


SALE_VISIT_COLUMNS = (
    "sale_item_id", "sale_ak", "reservation_ak", "visit_date", "op_area_name", "account_ak",
    "email", "postal_code", "is_member", "dmg_category_id", "category_ak",
    "dmg_category_description",
)


def dedupe_scans(gate_scans: DataFrame) -> DataFrame:
    """One row per scan_id; redelivered scans are identical rows, so any copy serves."""
    return gate_scans.dropDuplicates(["scan_id"])


def usage_by_item(booking_lines: DataFrame, gate_scans: DataFrame) -> DataFrame:
    """(sale_item_id, usage_date, scans): distinct scans of the item's ticket per day.

    Scans are deduplicated on scan_id before the join, so the count needs no
    distinct aggregate; received_at plays no part, so late rows count.
    """
    scans = dedupe_scans(gate_scans.select("scan_id", "ticket_id", "usage_ts"))
    lines = booking_lines.where(F.col("ticket_id").isNotNull()).select("sale_item_id", "ticket_id")
    return (
        lines.join(scans, "ticket_id")
        .groupBy("sale_item_id", F.to_date("usage_ts").alias("usage_date"))
        .agg(F.count(F.lit(1)).alias("scans"))
    )


def rules_frame(spark, rules: Iterable[tuple], as_of: dt.date) -> DataFrame:
    """The campaign rules as a small table with each rule's target day."""
    rows = [
        (pos, basis, as_of + dt.timedelta(days=offset), seg, sender, subject, url)
        for pos, basis, offset, seg, sender, subject, url in rules
    ]
    return spark.createDataFrame(
        rows,
        "rule_pos int, date_basis string, target_day date, segment string, "
        "email_from string, email_subject string, email_url string",
    )


AUDIENCE_COLUMNS = (
    "processing_date", "rule_pos", "sale_ak", "reservation_ak", "visit_date", "usage_date",
    "account_ak", "postal_code", "is_member", "dmg_category_id", "dmg_category_description",
    "op_area_name", "email", "email_from", "email_subject", "email_url",
)


def _any_day(ts: str, days: Iterable[dt.date]) -> Column:
    cond = F.lit(False)
    for d in sorted(set(days)):
        cond = cond | day_range(ts, d)
    return cond


def _can_be_addressed() -> Column:
    """The visit has an account with a postal code, a contactable address and a category."""
    return (
        F.col("account_ak").isNotNull()
        & F.col("postal_code").isNotNull()
        & is_contactable("email")
        & F.col("category_ak").isNotNull()
    )


def missed_post_visits(
    bookings: DataFrame,
    booking_lines: DataFrame,
    showtimes: DataFrame,
    channels: DataFrame,
    patrons: DataFrame,
    account_categories: DataFrame,
    category_channels: DataFrame,
    gate_scans: DataFrame,
    rules: Iterable[tuple],
) -> DataFrame:
    """Sales that a ``usage`` rule never reached, since their scans arrived after its processing day.

    One row per usage day, rule and sale of which every scan came too late, with
    the number of scans and the first arrival. Scans are summed up per ticket
    and day before any join. A scan that came in time only rules its sale out, so
    it goes through the joins as a bare ticket and day; only late scans are told
    from their copies and counted.
    """
    spark = bookings.sparkSession
    # The day after the processing day, in days from the usage day.
    late = [(rule[0], rule[3], 1 - rule[2]) for rule in rules if rule[1] == "usage"]
    late_from = spark.createDataFrame(late, "rule_pos int, segment string, late_after int")
    segments = segment_categories(channels, category_channels, account_categories)
    tickets = booking_lines.select("sale_item_id", "sale_id", "performance_id", "ticket_id")

    def reached(ticket_days: DataFrame) -> DataFrame:
        """The visits of ``ticket_days`` by addressable accounts, once for each rule of their segment."""
        lines = tickets.join(ticket_days, "ticket_id")
        visits = sale_visits(valid_sales(bookings), lines, showtimes, channels, patrons, account_categories)
        return (
            visits.where(_can_be_addressed())
            .join(segments, "category_ak")
            .join(F.broadcast(late_from), "segment")  # one row per campaign rule
        )

    scans = gate_scans.select("scan_id", "ticket_id", "usage_ts", "received_at")
    usage_date = F.to_date("usage_ts").alias("usage_date")
    first_late_day = F.date_add(F.to_date("usage_ts"), min((days for *_, days in late), default=0))
    in_time = F.coalesce(F.col("received_at") < first_late_day.cast("timestamp_ntz"), F.lit(False))
    days_in_time = scans.where(in_time).select("ticket_id", usage_date).distinct()
    late_days = (
        dedupe_scans(scans.where(~in_time))
        .groupBy("ticket_id", usage_date)
        .agg(F.count(F.lit(1)).alias("scans"), F.min("received_at").alias("first_received_at"))
    )

    key = ["usage_date", "rule_pos", "sale_ak"]
    missed = (
        reached(late_days)
        # A ticket on several lines of a sale counts once.
        .groupBy(*key, "late_after", "ticket_id")
        .agg(F.max("scans").alias("scans"), F.min("first_received_at").alias("first_received_at"))
        .groupBy(*key, "late_after")
        .agg(F.sum("scans").alias("scans"), F.min("first_received_at").alias("first_received_at"))
        .where(F.col("first_received_at") >= F.date_add("usage_date", F.col("late_after")).cast("timestamp_ntz"))
        .select(*key, "scans", "first_received_at")
    )
    same_visit = (
        (F.col("missed.usage_date") == F.col("in_time.usage_date"))
        & (F.col("missed.rule_pos") == F.col("in_time.rule_pos"))
        & F.col("missed.sale_ak").eqNullSafe(F.col("in_time.sale_ak"))
    )
    in_time_visits = reached(days_in_time).select(*key)
    return missed.alias("missed").join(in_time_visits.alias("in_time"), same_visit, "left_anti")


def campaign_audience(
    bookings: DataFrame,
    booking_lines: DataFrame,
    showtimes: DataFrame,
    channels: DataFrame,
    patrons: DataFrame,
    account_categories: DataFrame,
    category_channels: DataFrame,
    gate_scans: DataFrame,
    as_of: dt.date,
    rules: Iterable[tuple],
) -> DataFrame:
    """Distinct message candidates of every campaign rule for processing day ``as_of``.

    A ``performance`` rule takes lines whose performance falls on its target
    day; a ``usage`` rule takes lines whose ticket was scanned on its target
    day. Candidates need an account with a postal code, a contactable email
    and a category in the rule's segment. ``usage_date`` is the target day when
    the ticket has a scan that day, else NULL.
    """
    spark = bookings.sparkSession
    rules = list(rules)
    rule_df = rules_frame(spark, rules, as_of)
    perf_days = [as_of + dt.timedelta(days=r[2]) for r in rules if r[1] == "performance"]
    usage_days = [as_of + dt.timedelta(days=r[2]) for r in rules if r[1] == "usage"]

    # Scans on any target day, one row per (ticket, day): the day range is
    # pushed into the scan of gate_scans.
    day_scans = (
        gate_scans.where(_any_day("usage_ts", perf_days + usage_days))
        .select("ticket_id", F.to_date("usage_ts").alias("scan_day"))
        .distinct()
    )
    line_cols = ["sale_item_id", "sale_id", "performance_id", "ticket_id"]
    lines = booking_lines.select(*line_cols)

    parts = []
    if perf_days:
        perfs = showtimes.where(_any_day("perf_ts", perf_days)).select(
            "performance_id", F.to_date("perf_ts").alias("target_day")
        )
        parts.append(
            lines.join(perfs, "performance_id").withColumn("date_basis", F.lit("performance"))
        )
    if usage_days:
        used = day_scans.where(F.col("scan_day").isin(*[date_lit(d) for d in set(usage_days)]))
        parts.append(
            lines.join(used.withColumnRenamed("scan_day", "target_day"), "ticket_id")
            .select(*line_cols, "target_day")
            .withColumn("date_basis", F.lit("usage"))
        )
    target_lines = parts[0]
    for p in parts[1:]:
        target_lines = target_lines.unionByName(p)

    visits = sale_visits(
        valid_sales(bookings), target_lines, showtimes, channels, patrons, account_categories
    ).where(_can_be_addressed())
    segments = segment_categories(channels, category_channels, account_categories)
    # The rules table has one row per campaign rule: a fixed, tiny bound.
    matched = visits.join(segments, "category_ak").join(
        F.broadcast(rule_df), ["segment", "date_basis", "target_day"]
    )
    with_usage = matched.join(
        day_scans.withColumnRenamed("scan_day", "target_day").withColumn("_used", F.lit(True)),
        ["ticket_id", "target_day"],
        "left",
    )
    out = with_usage.select(
        date_lit(as_of).alias("processing_date"),
        "rule_pos", "sale_ak", "reservation_ak", "visit_date",
        F.when(F.col("_used"), F.col("target_day")).alias("usage_date"),
        "account_ak", "postal_code", "is_member", "dmg_category_id", "dmg_category_description",
        "op_area_name", "email", "email_from", "email_subject", "email_url",
    )
    pre_or_post = (F.col("usage_date").isNotNull()) | F.col("rule_pos").isin(
        *[r[0] for r in rules if r[1] == "performance"]
    )
    return out.where(pre_or_post).distinct()


def audience_by_rule(audience: DataFrame) -> DataFrame:
    """Candidates, distinct accounts and distinct sales per rule and operating area."""
    return audience.groupBy("rule_pos", "op_area_name").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.countDistinct("account_ak").alias("accounts"),
        F.countDistinct("sale_ak").alias("sales"),
    )


def performance_attendance(
    bookings: DataFrame, booking_lines: DataFrame, showtimes: DataFrame, gate_scans: DataFrame
) -> DataFrame:
    """Tickets sold versus scanned per performance, zeros included.

    Scan days are reduced to one row per ticket first (a ticket is scanned on
    a handful of days), so the line join stays one-to-one; the per-performance
    counts then aggregate partially on the map side, which absorbs a hot
    performance.
    """
    ticket_days = (
        gate_scans.select("ticket_id", F.to_date("usage_ts").alias("d"))
        .distinct()
        .groupBy("ticket_id")
        .agg(F.collect_set("d").alias("scan_days"))
    )
    sold_lines = (
        booking_lines.where(F.col("ticket_id").isNotNull())
        .select("sale_id", "performance_id", "ticket_id")
        .join(valid_sales(bookings).select("sale_id"), "sale_id", "left_semi")
        .join(ticket_days, "ticket_id", "left")
        .join(showtimes.select("performance_id", F.to_date("perf_ts").alias("perf_day")), "performance_id")
    )
    counts = sold_lines.groupBy("performance_id").agg(
        F.count(F.lit(1)).alias("sold"),
        F.count_if(F.col("scan_days").isNotNull()).alias("scanned"),
        F.count_if(F.coalesce(F.array_contains("scan_days", F.col("perf_day")), F.lit(False))).alias(
            "scanned_same_day"
        ),
    )
    return showtimes.select("performance_id", "event_ak", "perf_ts").join(
        counts, "performance_id", "left"
    ).select(
        "performance_id", "event_ak", "perf_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sold", "scanned", "scanned_same_day")],
    )
