"""Reports on sold-out performances, events visited together and the use of pre-visit messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attendance as ops
from ..sources.tables import Tables


def performance_sellouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each performance sold out, and how far sales went beyond its capacity."""
    t = Tables(spark, base_dir)
    return ops.performance_sellouts(t.showtimes, t.booking_lines, t.bookings)


def events_visited_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts visited both events of a pair, to suggest what else to see."""
    t = Tables(spark, base_dir)
    return ops.events_visited_together(t.gate_scans, t.booking_lines, t.bookings, t.showtimes)


def previsit_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether visitors with a pre-visit message turn up more often than those without."""
    t = Tables(spark, base_dir)
    return ops.previsit_turnout(t.visit_outbox, t.bookings, t.booking_lines, t.showtimes, t.gate_scans)


# The same reports in plain SQL; the tests compare both.

PERFORMANCE_SELLOUTS_SQL = """
WITH lines AS (
  SELECT l.performance_id, b.created_at, l.quantity, p.capacity,
         sum(l.quantity) OVER (PARTITION BY l.performance_id ORDER BY b.created_at, l.sale_item_id
                               ROWS UNBOUNDED PRECEDING) AS seats
  FROM booking_lines l JOIN bookings b ON b.sale_id = l.sale_id
  JOIN showtimes p ON p.performance_id = l.performance_id
  WHERE b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1 AND b.operation = 1
)
SELECT p.performance_id, p.event_ak, p.perf_ts, p.capacity,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS seats_sold,
       min(l.created_at) FILTER (WHERE l.seats >= l.capacity) AS sold_out_at,
       count(*) FILTER (WHERE l.seats > l.capacity) AS oversold_lines
FROM showtimes p LEFT JOIN lines l ON l.performance_id = p.performance_id
GROUP BY 1, 2, 3, 4
"""

EVENTS_VISITED_TOGETHER_SQL = """
WITH visited AS (
  SELECT DISTINCT b.account_id, p.event_ak
  FROM gate_scans g JOIN booking_lines l ON l.ticket_id = g.ticket_id
  JOIN bookings b ON b.sale_id = l.sale_id
  JOIN showtimes p ON p.performance_id = l.performance_id
  WHERE b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1 AND b.operation = 1
    AND b.account_id IS NOT NULL
),
alone AS (SELECT event_ak, count(*) AS accounts FROM visited GROUP BY 1)
SELECT a.event_ak AS event_a, b.event_ak AS event_b, count(*) AS accounts_both,
       any_value(x.accounts) AS accounts_a, any_value(y.accounts) AS accounts_b
FROM visited a JOIN visited b ON b.account_id = a.account_id AND a.event_ak < b.event_ak
JOIN alone x ON x.event_ak = a.event_ak
JOIN alone y ON y.event_ak = b.event_ak
GROUP BY 1, 2
"""

PREVISIT_TURNOUT_SQL = """
WITH tickets AS (
  SELECT b.sale_ak, CAST(p.perf_ts AS DATE) AS visit_date, l.ticket_id
  FROM booking_lines l JOIN bookings b ON b.sale_id = l.sale_id
  JOIN showtimes p ON p.performance_id = l.performance_id
  WHERE l.ticket_id IS NOT NULL
    AND b.status_code = 1 AND b.approved = 1 AND b.validated = 1 AND b.completed = 1 AND b.operation = 1
),
came AS (
  SELECT DISTINCT t.sale_ak, t.visit_date
  FROM tickets t JOIN gate_scans g ON g.ticket_id = t.ticket_id AND CAST(g.usage_ts AS DATE) = t.visit_date
),
visits AS (
  SELECT v.sale_ak, v.visit_date,
         CASE WHEN EXISTS (SELECT 1 FROM visit_outbox o WHERE o.sale_ak = v.sale_ak AND o.visit_date = v.visit_date
                             AND o.processing_date < o.visit_date AND o.email_sent > 0) THEN 'sent'
              WHEN EXISTS (SELECT 1 FROM visit_outbox o WHERE o.sale_ak = v.sale_ak AND o.visit_date = v.visit_date
                             AND o.processing_date < o.visit_date) THEN 'unsent'
              ELSE 'none' END AS message
  FROM (SELECT DISTINCT sale_ak, visit_date FROM tickets) v
)
SELECT v.visit_date, v.message, count(*) AS visits, count(c.sale_ak) AS turned_up
FROM visits v LEFT JOIN came c ON c.sale_ak = v.sale_ak AND c.visit_date = v.visit_date
GROUP BY 1, 2
"""
