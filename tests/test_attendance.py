"""Attendance reports against plain SQL, and on small rows around the edges."""

import datetime as dt

import pytest

from tests.helpers import assert_same_rows
from turnstile.operators import attendance as ops
from turnstile.plans import attendance
from turnstile.sources.tables import TABLE_SCHEMAS

REPORTS = {
    attendance.performance_sellouts: attendance.PERFORMANCE_SELLOUTS_SQL,
    attendance.events_visited_together: attendance.EVENTS_VISITED_TOGETHER_SQL,
    attendance.previsit_turnout: attendance.PREVISIT_TURNOUT_SQL,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_match_sql(spark, sf01, report):
    found = report(spark, sf01)
    assert found.count() > 0
    assert_same_rows(found, REPORTS[report], sf01)


def test_a_performance_sells_out_with_the_line_that_fills_it(spark):
    at = [dt.datetime(2024, 1, 1, hour) for hour in range(5)]
    shows = [(1, "e", "c", at[0], 4, "open"), (2, "e", "c", at[0], 9, "open"), (3, "e", "c", at[0], 0, "open")]
    sales = [(i, f"s{i}", 1, 1, 1, None if i == 0 else 1, 1, 1, None, None, at[i]) for i in range(5)]
    # Sale 0 is not valid, and performance 9 is not known.
    lines = [(10 - i, i, 1, None, "p", 2, None) for i in range(5)] + [(20, 1, 2, None, "p", 3, None), (21, 1, 9, None, "p", 3, None)]
    found = ops.performance_sellouts(
        spark.createDataFrame(shows, TABLE_SCHEMAS["showtimes"]),
        spark.createDataFrame(lines, TABLE_SCHEMAS["booking_lines"]),
        spark.createDataFrame(sales, TABLE_SCHEMAS["bookings"]),
    )
    assert {r.performance_id: (r.seats_sold, r.sold_out_at, r.oversold_lines) for r in found.collect()} == {
        1: (8, at[2], 2), 2: (3, None, 0), 3: (0, None, 0),
    }
