"""Audience jobs over the sales tables: sales, segments, visits, usage, campaigns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import as_date
from ..operators import audience as ops
from ..settings import CAMPAIGN_RULES, DEFAULT_AS_OF
from ..sources.tables import Tables


def valid_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales whose five status flags all equal 1."""
    return ops.valid_sales(Tables(spark, base_dir).bookings)


def segment_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account categories of the public and member segments, through channel links."""
    t = Tables(spark, base_dir)
    return ops.segment_categories(t.channels, t.category_channels, t.account_categories)


def postal_region_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patron's normalized postal code and whether it is in the home region."""
    return ops.postal_region_split(Tables(spark, base_dir).read("patrons", ["account_id", "postal_code"]))


def usage_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct gate scans per sale item and scan day."""
    t = Tables(spark, base_dir)
    return ops.usage_by_item(t.booking_lines, t.gate_scans)


def dedupe_gate_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate scans with redelivered copies removed."""
    return ops.dedupe_scans(Tables(spark, base_dir).gate_scans).select(
        "scan_id", "ticket_id", "gate", "usage_ts", "received_at"
    )


def sale_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One visit row per booking line of a valid sale, with its account and category."""
    t = Tables(spark, base_dir)
    visits = ops.sale_visits(
        ops.valid_sales(t.bookings),
        t.booking_lines.select("sale_item_id", "sale_id", "performance_id"),
        t.showtimes,
        t.channels,
        t.patrons,
        t.account_categories,
    )
    return visits.select(*ops.SALE_VISIT_COLUMNS)


def missed_post_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors without a post-visit message because their scans arrived too late for it."""
    t = Tables(spark, base_dir)
    return ops.missed_post_visits(
        t.bookings, t.booking_lines, t.showtimes, t.channels, t.patrons, t.account_categories,
        t.category_channels, t.gate_scans, CAMPAIGN_RULES,
    )


def campaign_audience(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    rules: Iterable[tuple] = CAMPAIGN_RULES,
) -> DataFrame:
    """Distinct pre- and post-visit message candidates for processing day ``as_of``."""
    t = Tables(spark, base_dir)
    return ops.campaign_audience(
        t.bookings,
        t.booking_lines,
        t.showtimes,
        t.channels,
        t.patrons,
        t.account_categories,
        t.category_channels,
        t.gate_scans,
        as_of=as_of_date(as_of),
        rules=rules,
    ).select(*ops.AUDIENCE_COLUMNS)


def audience_by_rule(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Candidate, account and sale counts per campaign rule and operating area."""
    return ops.audience_by_rule(campaign_audience(spark, base_dir, as_of))


def performance_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets sold versus scanned (any day, same day) per performance."""
    t = Tables(spark, base_dir)
    return ops.performance_attendance(t.bookings, t.booking_lines, t.showtimes, t.gate_scans)


def as_of_date(value: dt.date | str) -> dt.date:
    return as_date(value)


# Reference formulations in plain SQL over the tables registered as views
# under their own names. Each states what its job returns, independently of
# the DataFrame plan, and is compared with it in the tests.

VALID_SALES_SQL = """
SELECT sale_id, sale_ak, workstation_id, reservation_ak, account_id
FROM bookings
WHERE status_code = 1 AND approved = 1 AND validated = 1 AND completed = 1 AND operation = 1
"""

SEGMENT_CATEGORIES_SQL = """
SELECT DISTINCT s.segment, c.category_ak
FROM category_channels cc
JOIN (
  SELECT channel_id, 'public' AS segment FROM channels WHERE starts_with(username, 'public')
  UNION ALL
  SELECT channel_id, 'member' AS segment FROM channels WHERE starts_with(username, 'member')
) s ON s.channel_id = cc.channel_id
JOIN account_categories c ON c.category_id = cc.category_id
"""

POSTAL_REGION_SPLIT_SQL = """
SELECT account_id, upper(replace(postal_code, ' ', '')) AS norm,
       regexp_matches(upper(replace(postal_code, ' ', '')), '^[ML|]') AS in_region
FROM patrons WHERE postal_code IS NOT NULL
"""

USAGE_BY_ITEM_SQL = """
SELECT l.sale_item_id, CAST(s.usage_ts AS DATE) AS usage_date, count(DISTINCT s.scan_id) AS scans
FROM booking_lines l JOIN gate_scans s ON s.ticket_id = l.ticket_id
WHERE l.ticket_id IS NOT NULL
GROUP BY 1, 2
"""

DEDUPE_GATE_SCANS_SQL = """
SELECT DISTINCT scan_id, ticket_id, gate, usage_ts, received_at FROM gate_scans
"""

SALE_VISITS_SQL = """
SELECT l.sale_item_id, b.sale_ak, b.reservation_ak, CAST(p.perf_ts AS DATE) AS visit_date,
       ch.op_area_name, a.account_ak, a.email, a.postal_code, a.is_member, a.dmg_category_id,
       c.category_ak, c.description AS dmg_category_description
FROM bookings b
JOIN booking_lines l ON l.sale_id = b.sale_id
JOIN showtimes p ON p.performance_id = l.performance_id
JOIN channels ch ON ch.channel_id = b.workstation_id
LEFT JOIN patrons a ON a.account_id = b.account_id AND b.reservation_ak IS NOT NULL
LEFT JOIN account_categories c ON c.category_id = a.dmg_category_id
WHERE b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1 AND b.operation = 1
"""

# One query per rule, unioned: the literal form of the four campaign passes
# for processing day 2024-02-15.
CAMPAIGN_AUDIENCE_SQL = """
WITH visits AS (
  SELECT l.sale_item_id, l.ticket_id, b.sale_ak, b.reservation_ak,
         CAST(p.perf_ts AS DATE) AS visit_date, ch.op_area_name, a.account_ak, a.email,
         a.postal_code, a.is_member, a.dmg_category_id, c.category_ak,
         c.description AS dmg_category_description
  FROM bookings b
  JOIN booking_lines l ON l.sale_id = b.sale_id
  JOIN showtimes p ON p.performance_id = l.performance_id
  JOIN channels ch ON ch.channel_id = b.workstation_id
  JOIN patrons a ON a.account_id = b.account_id AND b.reservation_ak IS NOT NULL
  JOIN account_categories c ON c.category_id = a.dmg_category_id
  WHERE b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1
    AND b.operation = 1 AND a.postal_code IS NOT NULL AND length(rtrim(a.email)) > 0
),
seg AS (
  SELECT DISTINCT s.segment, c.category_ak
  FROM category_channels cc
  JOIN (SELECT channel_id, 'public' AS segment FROM channels WHERE starts_with(username, 'public')
        UNION ALL
        SELECT channel_id, 'member' AS segment FROM channels WHERE starts_with(username, 'member')) s
    ON s.channel_id = cc.channel_id
  JOIN account_categories c ON c.category_id = cc.category_id
),
used AS (SELECT DISTINCT ticket_id, CAST(usage_ts AS DATE) AS d FROM gate_scans),
pass AS (
  SELECT 0 AS rule_pos, 'public' AS segment, v.*, u.d AS usage_date, 'info@example.com' AS email_from,
         'Before' AS email_subject, 'https://example.com/pre' AS email_url
  FROM visits v LEFT JOIN used u ON u.ticket_id = v.ticket_id AND u.d = DATE '2024-02-16'
  WHERE v.visit_date = DATE '2024-02-16'
  UNION ALL
  SELECT 1, 'member', v.*, u.d, 'members@example.com', 'Before', 'https://example.com/pre'
  FROM visits v LEFT JOIN used u ON u.ticket_id = v.ticket_id AND u.d = DATE '2024-02-16'
  WHERE v.visit_date = DATE '2024-02-16'
  UNION ALL
  SELECT 2, 'public', v.*, u.d, 'info@example.com', 'After', 'https://example.com/post'
  FROM visits v JOIN used u ON u.ticket_id = v.ticket_id AND u.d = DATE '2024-02-14'
  UNION ALL
  SELECT 3, 'member', v.*, u.d, 'members@example.com', 'After', 'https://example.com/post-members'
  FROM visits v JOIN used u ON u.ticket_id = v.ticket_id AND u.d = DATE '2024-02-14'
)
SELECT DISTINCT DATE '2024-02-15' AS processing_date, p.rule_pos, p.sale_ak, p.reservation_ak,
       p.visit_date, p.usage_date, p.account_ak, p.postal_code, p.is_member, p.dmg_category_id,
       p.dmg_category_description, p.op_area_name, p.email, p.email_from, p.email_subject, p.email_url
FROM pass p JOIN seg s ON s.segment = p.segment AND s.category_ak = p.category_ak
"""

AUDIENCE_BY_RULE_SQL = f"""
SELECT rule_pos, op_area_name, count(*) AS candidates, count(DISTINCT account_ak) AS accounts,
       count(DISTINCT sale_ak) AS sales
FROM ({CAMPAIGN_AUDIENCE_SQL}) a
GROUP BY 1, 2
"""

PERFORMANCE_ATTENDANCE_SQL = """
WITH sold AS (
  SELECT l.performance_id, l.ticket_id
  FROM booking_lines l JOIN bookings b ON b.sale_id = l.sale_id
  WHERE l.ticket_id IS NOT NULL AND b.status_code = 1 AND b.approved = 1 AND b.validated = 1
    AND b.completed = 1 AND b.operation = 1
),
per_line AS (
  SELECT s.performance_id,
         EXISTS (SELECT 1 FROM gate_scans g WHERE g.ticket_id = s.ticket_id) AS any_scan,
         EXISTS (SELECT 1 FROM gate_scans g JOIN showtimes p ON p.performance_id = s.performance_id
                 WHERE g.ticket_id = s.ticket_id AND CAST(g.usage_ts AS DATE) = CAST(p.perf_ts AS DATE)) AS same_day
  FROM sold s
)
SELECT p.performance_id, p.event_ak, p.perf_ts,
       count(l.performance_id) AS sold,
       count(*) FILTER (WHERE l.any_scan) AS scanned,
       count(*) FILTER (WHERE l.same_day) AS scanned_same_day
FROM showtimes p LEFT JOIN per_line l ON l.performance_id = p.performance_id
GROUP BY 1, 2, 3
"""

MISSED_POST_VISITS_SQL = """
WITH scans AS (SELECT DISTINCT scan_id, ticket_id, CAST(usage_ts AS DATE) AS usage_date, received_at FROM gate_scans),
rules AS (SELECT * FROM (VALUES (2, 'public'), (3, 'member')) AS r(rule_pos, segment)),
reached AS (
  SELECT DISTINCT s.usage_date, r.rule_pos, b.sale_ak, s.scan_id, s.received_at
  FROM scans s
  JOIN booking_lines l ON l.ticket_id = s.ticket_id
  JOIN showtimes p ON p.performance_id = l.performance_id
  JOIN bookings b ON b.sale_id = l.sale_id
  JOIN channels w ON w.channel_id = b.workstation_id
  JOIN patrons a ON a.account_id = b.account_id
  JOIN account_categories c ON c.category_id = a.dmg_category_id
  JOIN category_channels k ON k.category_id = c.category_id
  JOIN channels g ON g.channel_id = k.channel_id
  JOIN rules r ON starts_with(g.username, r.segment)
  WHERE b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1 AND b.operation = 1
    AND b.reservation_ak IS NOT NULL AND a.postal_code IS NOT NULL AND length(rtrim(a.email)) > 0
)
SELECT usage_date, rule_pos, sale_ak, count(*) AS scans, min(received_at) AS first_received_at
FROM reached GROUP BY 1, 2, 3
HAVING min(received_at) >= usage_date + INTERVAL 2 DAY
"""
