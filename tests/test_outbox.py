import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.operators import outbox as ob
from turnstile.plans import visits
from turnstile.sources.tables import TABLE_SCHEMAS

from .helpers import assert_same_rows, spark_rows

CASES = [
    (visits.override_contact, visits.OVERRIDE_CONTACT_SQL),
    (visits.suppress_contacts, visits.SUPPRESS_CONTACTS_SQL),
    (visits.pending_outbox, visits.PENDING_OUTBOX_SQL),
    (visits.collapse_messages, visits.COLLAPSE_MESSAGES_SQL),
    (visits.apply_outcomes, visits.APPLY_OUTCOMES_SQL),
    (visits.dispatch_message_bodies, visits.DISPATCH_MESSAGE_BODIES_SQL),
    (visits.error_histogram, visits.ERROR_HISTOGRAM_SQL),
    (visits.delivery_by_content, visits.DELIVERY_BY_CONTENT_SQL),
    (visits.delivery_totals, visits.DELIVERY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


OUTBOX_SCHEMA = (
    "outbox_id bigint, sale_ak string, reservation_ak string, processing_date date, visit_date date, "
    "usage_date date, account_ak string, postal_code string, is_member int, dmg_category_id bigint, "
    "op_area_name string, email string, email_from string, email_url string, email_subject string, "
    "email_sent int, email_error string, ids_sent_with_csv string"
)
CART_SCHEMA = "cart_id bigint, sale_ak string, email string, status string, transaction_type string"
D14, D15 = dt.date(2024, 1, 14), dt.date(2024, 1, 15)
D_AS_OF = dt.date(2024, 2, 15)


def _row(oid, sale, day, email, sent=0, error=None, url="u"):
    return (oid, sale, "R" + sale, day, day, None, "A", "M1A", 0, 1, "West", email, "f@example.com", url, "s",
            sent, error, None)


def test_override_then_suppress_on_hand_built_rows(spark):
    # Made-up carts and outbox rows for the test.
    outbox = spark.createDataFrame(
        [_row(1, "S1", D15, "old@example.com"), _row(2, "S2", D15, "keep@example.com", sent=1, error=""),
         _row(3, "S3", D14, "other@example.com")],
        OUTBOX_SCHEMA,
    )
    carts = spark.createDataFrame(
        [(1, "S1", "one@example.com", "close", "ticket"), (2, "S1", "two@example.com", "close", "ticket"),
         (3, "S1", "x@example.com", "Close", "ticket"), (4, "S2", "y@example.com", "open", "event")],
        CART_SCHEMA,
    )
    over = {r.outbox_id: (r.email, r.changed) for r in ob.override_contact(outbox, carts, D15).collect()}
    assert over == {1: ("two@example.com", True)}
    supp = {r.outbox_id: (r.email, r.suppressed) for r in ob.suppress_contacts(outbox, carts, D15).collect()}
    assert supp == {1: ("two@example.com", False), 2: ("", True)}
    nxt, counts = ob.correct_addresses(outbox, carts, D15)
    assert {r.outbox_id: r.email for r in nxt.collect()} == {1: "two@example.com", 2: "", 3: "other@example.com"}
    assert {r.step: r.changed_rows for r in counts.collect()} == {"override": 1, "suppress": 1}


def test_pending_and_collapse(spark):
    outbox = spark.createDataFrame(
        [_row(10, "S1", D15, "A@example.com"), _row(9, "S2", D15, "A@example.com"), _row(2, "S3", D15, "A@example.com"),
         _row(4, "S4", D15, "a@example.com"), _row(5, "S5", D15, None), _row(6, "S6", D15, ""),
         _row(7, "S7", D15, "  "), _row(8, "S8", D14, "A@example.com")],
        OUTBOX_SCHEMA,
    )
    pending = ob.pending_outbox(outbox, D15)
    assert sorted(r.outbox_id for r in pending.collect()) == [2, 4, 9, 10]
    msgs = {r.email: (r.outbox_ids, r.ids_csv) for r in ob.collapse_messages(pending).collect()}
    assert msgs == {"A@example.com": ([2, 9, 10], "2,9,10"), "a@example.com": ([4], "4")}


def test_outcomes_and_totals(spark):
    outbox = spark.createDataFrame(
        [_row(i, f"S{i}", D15, "a@example.com") for i in (2, 3, 4, 9, 10, 11)], OUTBOX_SCHEMA
    )
    results = spark.createDataFrame(
        [(1, [10, 2, 9], 1, True, None, dt.datetime(2024, 1, 15, 10)),
         (2, [3, 4], 1, False, "bounce", dt.datetime(2024, 1, 15, 10)),
         (2, [3, 4], 1, False, "bounce", dt.datetime(2024, 1, 15, 10)),
         (3, [4, 99], 2, True, None, dt.datetime(2024, 1, 14, 10))],
        "report_id bigint, outbox_ids array<bigint>, attempt int, ok boolean, error string, reported_at timestamp_ntz",
    )
    got = {r.outbox_id: (r.email_sent, r.email_error, r.ids_sent_with_csv) for r in ob.apply_outcomes(outbox, results).collect()}
    assert got[2] == (1, "", "2,9,10") and got[10] == (1, "", "2,9,10")
    assert got[3] == (0, "bounce", "3,4") and got[4] == (0, "bounce", "3,4")
    assert got[11] == (0, None, None)
    totals = ob.delivery_totals(results, D15).first()
    assert (totals.successful, totals.failed, totals.failed_messages) == (1, 2, 1)


def test_send_slots_are_contiguous(spark, sf01):
    slots = visits.assign_send_slots(spark, sf01).collect()
    start = dt.datetime(2024, 2, 15, 9)
    got = sorted(r.send_at for r in slots)
    assert got == [start + dt.timedelta(seconds=3 * k) for k in range(len(slots))]
    assert len(slots) == visits.collapse_messages(spark, sf01).count()


def test_enqueue_is_idempotent_and_ids_are_fresh(spark, sf01):
    existing = spark.read.parquet(f"{sf01}/visit_outbox.parquet")
    new = visits.enqueue_audience(spark, sf01)
    ids = [r.outbox_id for r in new.select("outbox_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 0
    assert existing.where(F.col("outbox_id").isin(ids)).count() == 0
    first = visits.run_prepare(spark, sf01)
    again = visits.run_prepare(spark, sf01, outbox=first.outbox())
    assert again.spark.read.parquet(f"{again.job_dir}/enqueued").count() == 0
    today = F.col("processing_date") == F.lit("2024-02-15").cast("date")
    cols = list(visits.PREPARED_COLUMNS)
    assert spark_rows(first.outbox().where(today).select(*cols)) == spark_rows(again.outbox().where(today).select(*cols))
    key = list(ob.OUTBOX_KEY)
    assert again.outbox().groupBy(*key).count().where("count > 1").count() == 0


def test_replay_day_leaves_other_days(spark, sf01):
    run = visits.run_prepare(spark, sf01, as_of="2024-02-01")
    before = spark.read.parquet(f"{sf01}/visit_outbox.parquet")
    other = F.col("processing_date") != F.lit("2024-02-01").cast("date")
    assert spark_rows(run.outbox().where(other)) == spark_rows(before.where(other).select(*ob.OUTBOX_COLUMNS))


def test_prepare_then_execute_dispatches_each_pending_row_once(spark, sf01):
    from turnstile.sources.tables import TABLE_SCHEMAS

    prepared = visits.run_prepare(spark, sf01, D_AS_OF)
    executed = visits.run_execute(spark, sf01, D_AS_OF, outbox=prepared.outbox())
    dispatch = executed.dispatch().collect()
    assert dispatch
    ids = [i for r in dispatch for i in r.outbox_ids]
    pending = {r.outbox_id for r in ob.pending_outbox(executed.outbox(), D_AS_OF).collect()}
    assert len(ids) == len(set(ids)) and set(ids) == pending
    start = dt.datetime.combine(D_AS_OF, dt.time(9, 0))
    assert sorted(r.send_at for r in dispatch) == [start + dt.timedelta(seconds=3 * k) for k in range(len(dispatch))]
    assert len({r.message_key for r in dispatch}) == len(dispatch)
    # Once every dispatched row is reported sent, a re-run has nothing left to send.
    sent = spark.createDataFrame([(1, ids, 1, True, None, start)], TABLE_SCHEMAS["send_results"])
    again = visits.run_execute(spark, sf01, D_AS_OF, outbox=ob.apply_outcomes(executed.outbox(), sent))
    assert again.dispatch().count() == 0


def test_messages_without_content_fail_and_stay_out_of_the_dispatch_table(spark, sf01):
    content = spark.read.parquet(f"{sf01}/content_fetches.parquet")
    run = visits.run_execute(spark, sf01, content=content.where("email_url LIKE '%members%'"))
    bodies = run.bodies().collect()
    failed = {i for r in bodies if r.state == "failed" for i in r.outbox_ids}
    assert failed
    assert run.dispatch().count() == sum(r.state == "ready" for r in bodies)
    marked = run.outbox().where("email_error = 'no content'").collect()
    assert {r.outbox_id for r in marked} == failed
    assert all(r.email_sent == 0 and str(r.outbox_id) in r.ids_sent_with_csv.split(",") for r in marked)


def test_dispatch_holds_each_message_once_with_its_own_slot_and_a_lasting_key(spark, sf01):
    first, again = (visits.outbox_dispatch(spark, sf01).collect() for _ in range(2))
    start = dt.datetime(2024, 2, 15, 9)
    assert sorted(r.send_at for r in first) == [start + dt.timedelta(seconds=3 * k) for k in range(len(first))]
    assert len({r.message_key for r in first}) == len(first)
    assert {r.message_key for r in first} == {r.message_key for r in again}


def test_jobs_leave_the_files_of_other_days_alone(spark, sf001, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*.parquet") if "processing_date=" in str(p)}

    t = visits.Tables(spark, sf001)
    stored = visits.DailyTable(t.visit_outbox.select(*ob.OUTBOX_COLUMNS), str(tmp_path))
    before = spark_rows(stored.read())
    visits.run_prepare(spark, sf001, "2024-02-01", outbox=stored)
    first = files()
    assert first and all("processing_date=2024-02-01" in str(p) for p in first)
    visits.run_prepare(spark, sf001, D_AS_OF, outbox=stored)
    visits.run_execute(spark, sf001, D_AS_OF, outbox=stored)
    later = files()
    assert first.items() <= later.items()
    assert all(f"processing_date={D_AS_OF}" in str(p) for p in later.keys() - first.keys())
    ours = F.col("processing_date").isin(dt.date(2024, 2, 1), D_AS_OF)
    assert spark_rows(stored.read().where(~ours)) == [r for r in before if r[3] not in (dt.date(2024, 2, 1), D_AS_OF)]

    # A report on one row rewrites the day of that row.
    row = stored.read().where(F.col("processing_date") == D_AS_OF).first()
    report = spark.createDataFrame(
        [(1, [row.outbox_id, -5], 1, True, None, dt.datetime(2024, 2, 15, 12))], TABLE_SCHEMAS["send_results"]
    )
    after = visits.run_outcomes(stored, report)
    assert spark_rows(after) == spark_rows(ob.apply_outcomes(after, report))
    assert after.where(F.col("outbox_id") == row.outbox_id).first().email_sent == 1
    assert all(f"processing_date={D_AS_OF}" in str(p) for p in files().keys() - later.keys())
