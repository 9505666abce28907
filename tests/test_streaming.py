import datetime as dt

from turnstile.plans.catalog import applied_runs
from turnstile.streaming import snapshots, usage
from turnstile.streaming.state import ChangeLog

from .helpers import spark_rows


def test_change_log_keeps_latest_committed_row(spark, tmp_path):
    schema = spark.createDataFrame([], "k bigint, v string").schema
    log = ChangeLog(spark, str(tmp_path / "log"), schema, ["k"])
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    log.append(spark.createDataFrame([(2, "c")], schema), 1)
    # A replayed batch rewrites its own folder and is committed once.
    log.append(spark.createDataFrame([(2, "c"), (3, "d")], schema), 1)
    assert spark_rows(log.read()) == [(1, "a"), (2, "c"), (3, "d")]
    # Rows of a batch without a ledger row stay invisible.
    spark.createDataFrame([(1, "z")], schema).write.parquet(str(tmp_path / "log" / "batch_id=7"))
    assert spark_rows(log.read()) == [(1, "a"), (2, "c"), (3, "d")]


def test_usage_stream_counts_late_and_redelivered_scans_once(spark, tmp_path):
    t = dt.datetime
    landing = tmp_path / "landing"
    arrivals = [
        # (scan_id, ticket_id, gate, usage_ts, received_at)
        [(1, 10, "A", t(2024, 1, 1, 9), t(2024, 1, 1, 9)), (2, 10, "A", t(2024, 1, 1, 10), t(2024, 1, 1, 10))],
        [(3, 11, "B", t(2024, 1, 8, 9), t(2024, 1, 8, 9)), (2, 10, "A", t(2024, 1, 1, 10), t(2024, 1, 8, 12))],
        # Twenty days late, and a scan of a ticket no booking line has.
        [(4, 10, "A", t(2024, 1, 1, 11), t(2024, 1, 21, 11)), (5, 99, "C", t(2024, 1, 21, 8), t(2024, 1, 21, 8))],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, usage.SCAN_SCHEMA).coalesce(1).write.parquet(str(landing / f"b{i}"))
    lines = spark.createDataFrame(
        [(100, 10), (101, 11), (102, None)], "sale_item_id bigint, ticket_id bigint"
    )
    for _ in range(2):
        usage.start_usage_stream(
            spark, f"{landing}/*", str(tmp_path / "state"), str(tmp_path / "ckpt"), max_files_per_trigger=1
        ).awaitTermination()
    got = spark_rows(usage.usage_state(spark, str(tmp_path / "state"), lines))
    assert got == [(100, dt.date(2024, 1, 1), 3), (101, dt.date(2024, 1, 8), 1)]


def test_usage_stream_keeps_no_scans_in_memory_and_repeats_a_batch_without_counting_twice(spark, tmp_path):
    t = dt.datetime
    landing = tmp_path / "landing"
    first = (1, 10, "A", t(2024, 1, 1, 9), t(2024, 1, 1, 9))
    arrivals = [
        [first],
        [(2, 10, "A", t(2024, 3, 1, 9), t(2024, 3, 1, 9))],
        # A scan of January that arrives in March, and another delivery of the first one.
        [(3, 10, "B", t(2024, 1, 1, 10), t(2024, 3, 8, 9)), first],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, usage.SCAN_SCHEMA).coalesce(1).write.parquet(str(landing / f"b{i}"))

    def run():
        query = usage.start_usage_stream(
            spark, f"{landing}/*", str(tmp_path / "state"), str(tmp_path / "ckpt"), max_files_per_trigger=1
        )
        query.awaitTermination()
        return query.recentProgress

    progress = run()
    assert progress and not any(p.stateOperators for p in progress)
    expected = [(10, dt.date(2024, 1, 1), 2), (10, dt.date(2024, 3, 1), 1)]
    assert spark_rows(usage.ticket_usage(spark, str(tmp_path / "state"))) == expected
    # As if the stream had stopped before it could note that the last batch was done.
    for name in ("2", ".2.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink()
    assert [p.numInputRows for p in run() if p.numInputRows]
    assert spark_rows(usage.ticket_usage(spark, str(tmp_path / "state"))) == expected


def test_outcome_stream_equals_batch_fold(spark, tmp_path):
    from turnstile.operators import outbox as ob
    from turnstile.sources.tables import TABLE_SCHEMAS
    from turnstile.streaming import outcomes

    day = dt.date(2024, 1, 15)
    outbox = spark.createDataFrame(
        [(i, f"S{i}", f"RS{i}", day, day, None, "A", "M1A", 0, 1, "West", "a@example.com", "f@example.com",
          "u", "s", 0, None, None) for i in (2, 3, 4, 9)],
        TABLE_SCHEMAS["visit_outbox"],
    )
    t = dt.datetime
    arrivals = [
        # Report 5 is newer than report 1 but lands first; report 2 lands twice.
        [(5, [2], 2, False, "bounce", t(2024, 1, 15, 12))],
        [(1, [2, 9], 1, True, None, t(2024, 1, 15, 10)), (2, [3], 1, False, "full", t(2024, 1, 15, 10))],
        [(2, [3], 1, False, "full", t(2024, 1, 15, 10)), (6, [3, 77], 2, True, None, t(2024, 1, 15, 11))],
    ]
    landing = tmp_path / "landing"
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, outcomes.REPORT_SCHEMA).coalesce(1).write.parquet(str(landing / f"b{i}"))
    for _ in range(2):
        outcomes.start_outcome_stream(
            spark, f"{landing}/*", outbox, str(tmp_path / "state"), str(tmp_path / "ckpt"), max_files_per_trigger=1
        ).awaitTermination()
    got = spark_rows(outcomes.outbox_state(spark, str(tmp_path / "state"), outbox))
    every = spark.createDataFrame([r for rows in arrivals for r in rows], outcomes.REPORT_SCHEMA)
    assert got == spark_rows(ob.apply_outcomes(outbox, every).select(*outcomes.OUTBOX_COLUMNS))
    sent = {r.outbox_id: (r.email_sent, r.email_error) for r in outcomes.outbox_state(
        spark, str(tmp_path / "state"), outbox).collect()}
    assert sent == {2: (0, "bounce"), 3: (1, ""), 4: (0, None), 9: (1, "")}


def test_an_overtaken_run_is_refused_once_and_later_ones_go_on(spark, sf001, tmp_path):
    pages_dir, job_dir = str(tmp_path / "pages"), str(tmp_path / "catalog")
    pages = spark.read.parquet(f"{sf001}/feed_payloads.parquet")
    pages.write.partitionBy("run_id").parquet(pages_dir)
    for runs in ([2], [1, 3], [1]):
        snapshots.apply_completed_runs(spark, runs, pages_dir, job_dir, ["stat_groups"])
    done = applied_runs(spark, job_dir)
    assert (done["stat_groups"], done["refused"]) == ({2, 3}, {1})
