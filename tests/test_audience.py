import datetime as dt

import pytest
from turnstile.operators import audience as ops
from turnstile.plans import audience as plans
from turnstile.settings import CAMPAIGN_RULES

from .helpers import assert_same_rows

CASES = [
    (plans.valid_sales, plans.VALID_SALES_SQL),
    (plans.segment_categories, plans.SEGMENT_CATEGORIES_SQL),
    (plans.postal_region_split, plans.POSTAL_REGION_SPLIT_SQL),
    (plans.usage_by_item, plans.USAGE_BY_ITEM_SQL),
    (plans.dedupe_gate_scans, plans.DEDUPE_GATE_SCANS_SQL),
    (plans.sale_visits, plans.SALE_VISITS_SQL),
    (plans.campaign_audience, plans.CAMPAIGN_AUDIENCE_SQL),
    (plans.audience_by_rule, plans.AUDIENCE_BY_RULE_SQL),
    (plans.missed_post_visits, plans.MISSED_POST_VISITS_SQL),
    (plans.performance_attendance, plans.PERFORMANCE_ATTENDANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_job_matches_sql_small(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_postal_region_edge_codes(spark):
    rows = [(1, "M1A 1A1"), (2, " l4c 1a1"), (3, "|99"), (4, "K1A 1A1"), (5, ""), (6, None)]
    df = spark.createDataFrame(rows, "account_id bigint, postal_code string")
    got = {r.account_id: r.in_region for r in ops.postal_region_split(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_null_flag_fails_valid_sale(spark):
    rows = [(1, "S1", 1, 1, 1, 1, 1, 1, "R1", 10), (2, "S2", 1, 1, 1, None, 1, 1, "R2", 11)]
    df = spark.createDataFrame(
        rows,
        "sale_id bigint, sale_ak string, workstation_id bigint, status_code int, approved int, "
        "validated int, completed int, operation int, reservation_ak string, account_id bigint",
    )
    assert [r.sale_id for r in ops.valid_sales(df).collect()] == [1]


def _tiny_world(spark):
    """A hand-built sales world around processing day 2024-01-15 (made up for the test)."""
    bookings = spark.createDataFrame(
        [(1, "S1", 1, 1, 1, 1, 1, 1, "R1", 100), (2, "S2", 1, 1, 1, 1, 1, 1, None, None)],
        "sale_id bigint, sale_ak string, workstation_id bigint, status_code int, approved int, "
        "validated int, completed int, operation int, reservation_ak string, account_id bigint",
    )
    lines = spark.createDataFrame(
        [(10, 1, 7, 1000), (11, 1, 8, 1001), (20, 2, 7, 2000)],
        "sale_item_id bigint, sale_id bigint, performance_id bigint, ticket_id bigint",
    )
    showtimes = spark.createDataFrame(
        [(7, "EVT1", "WS-1", dt.datetime(2024, 1, 16, 10), 10, "scheduled"),
         (8, "EVT1", "WS-1", dt.datetime(2024, 1, 14, 10), 10, "scheduled")],
        "performance_id bigint, event_ak string, channel_ak string, perf_ts timestamp_ntz, capacity int, status string",
    )
    channels = spark.createDataFrame(
        [(1, "WS-1", "public_web", 1, "West", True), (2, "WS-2", "member_web", 1, "West", True)],
        "channel_id bigint, channel_ak string, username string, op_area_id bigint, op_area_name string, is_online boolean",
    )
    patrons = spark.createDataFrame(
        [(100, "ACC1", "a@example.com", "M1A", 0, 5)],
        "account_id bigint, account_ak string, email string, postal_code string, is_member int, dmg_category_id bigint",
    )
    cats = spark.createDataFrame(
        [(5, "CAT1", "C1", "account", True, "n", "d")],
        "category_id bigint, category_ak string, code string, type string, status boolean, name string, description string",
    )
    # CAT1 is linked to a public and a member channel.
    bridge = spark.createDataFrame([(5, 1), (5, 2), (5, 2)], "category_id bigint, channel_id bigint")
    scans = spark.createDataFrame(
        [(1, 1001, "N", dt.datetime(2024, 1, 14, 9), dt.datetime(2024, 1, 14, 9)),
         (1, 1001, "N", dt.datetime(2024, 1, 14, 9), dt.datetime(2024, 1, 14, 9)),
         (2, 1001, "N", dt.datetime(2024, 1, 14, 11), dt.datetime(2024, 1, 14, 11)),
         (3, 1001, "N", dt.datetime(2024, 1, 15, 9), dt.datetime(2024, 1, 15, 9))],
        "scan_id bigint, ticket_id bigint, gate string, usage_ts timestamp_ntz, received_at timestamp_ntz",
    )
    return bookings, lines, showtimes, channels, patrons, cats, bridge, scans


def test_campaign_rules_on_hand_built_rows(spark):
    bookings, lines, showtimes, channels, patrons, cats, bridge, scans = _tiny_world(spark)
    out = ops.campaign_audience(
        bookings, lines, showtimes, channels, patrons, cats, bridge, scans,
        as_of=dt.date(2024, 1, 15), rules=CAMPAIGN_RULES,
    ).collect()
    got = sorted((r.rule_pos, r.sale_ak, r.visit_date, r.usage_date) for r in out)
    # Pre-visit takes the performance on the 16th for both segments; post-visit
    # takes the scans on the 14th once; the sale without reservation is absent.
    assert got == [
        (0, "S1", dt.date(2024, 1, 16), None),
        (1, "S1", dt.date(2024, 1, 16), None),
        (2, "S1", dt.date(2024, 1, 14), dt.date(2024, 1, 14)),
        (3, "S1", dt.date(2024, 1, 14), dt.date(2024, 1, 14)),
    ]
    usage = ops.usage_by_item(lines, scans).collect()
    assert sorted((r.sale_item_id, r.usage_date, r.scans) for r in usage) == [
        (11, dt.date(2024, 1, 14), 2),
        (11, dt.date(2024, 1, 15), 1),
    ]


def test_missed_post_visits_on_hand_built_rows(spark):
    """Scans made up for the test: on time, late, redelivered and without an arrival."""
    flags = (1, 1, 1, 1, 1)
    bookings = spark.createDataFrame(
        [(1, "S1", 1, *flags, "R1", 100), (2, "S2", 1, *flags, "R2", 100), (3, "S2", 1, *flags, "R3", 100),
         (4, None, 1, *flags, "R4", 100), (5, None, 1, *flags, "R5", 100), (6, "S6", 1, *flags, "R6", 100)],
        "sale_id bigint, sale_ak string, workstation_id bigint, status_code int, approved int, "
        "validated int, completed int, operation int, reservation_ak string, account_id bigint",
    )
    lines = spark.createDataFrame(
        # Ticket 1000 is on two lines of its sale.
        [(10, 1, 7, 1000), (11, 1, 8, 1000), (12, 1, 8, 1001), (20, 2, 7, 2000), (30, 3, 7, 3000), (40, 4, 7, 4000),
         (50, 5, 7, 5000), (60, 6, 7, 6000), (61, 6, 7, None)],
        "sale_item_id bigint, sale_id bigint, performance_id bigint, ticket_id bigint",
    )
    used, late, on_time = dt.datetime(2024, 1, 14, 9), dt.datetime(2024, 1, 16), dt.datetime(2024, 1, 15, 23, 59, 59)
    scans = spark.createDataFrame(
        [(1, 1000, "N", used, late), (1, 1000, "N", used, late), (2, 1001, "N", used, late + dt.timedelta(days=1)),
         (3, 1001, "N", used, None),
         # Two sales of the same key: the one on time rules the other out, also for a key that is missing.
         (4, 2000, "N", used, late), (5, 3000, "N", used, on_time),
         (6, 4000, "N", used, late), (7, 5000, "N", used, on_time),
         # Only the day that was late counts.
         (8, 6000, "N", used, late), (9, 6000, "N", used + dt.timedelta(days=1), late), (10, 6000, "N", None, late)],
        "scan_id bigint, ticket_id bigint, gate string, usage_ts timestamp_ntz, received_at timestamp_ntz",
    )
    _, _, showtimes, channels, patrons, cats, bridge, _ = _tiny_world(spark)

    def missed(scans, rules=CAMPAIGN_RULES):
        out = ops.missed_post_visits(bookings, lines, showtimes, channels, patrons, cats, bridge, scans, rules)
        return sorted(tuple(r) for r in out.collect())

    day = dt.date(2024, 1, 14)
    assert missed(scans) == [(day, rule, sale, n, late) for rule in (2, 3) for sale, n in (("S1", 3), ("S6", 1))]
    assert missed(scans.where("false")) == []
    assert missed(scans, CAMPAIGN_RULES[:2]) == []
    # A rule that runs a day later still reaches what arrived on the 16th.
    later = (3, "usage", -2, *CAMPAIGN_RULES[3][3:])
    assert missed(scans, [CAMPAIGN_RULES[2], later]) == [(day, 2, "S1", 3, late), (day, 2, "S6", 1, late)]


def test_only_late_scans_are_told_from_their_copies(spark, sf01):
    plan = plans.missed_post_visits(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    by_scan = plan[plan.index("Exchange hashpartitioning(scan_id") :]
    assert "Filter NOT coalesce((received_at" in by_scan[: by_scan.index("FileScan")]


def test_day_filters_reach_the_scan(spark, sf01):
    df = plans.campaign_audience(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(usage_ts" in plan and "GreaterThanOrEqual(perf_ts" in plan
