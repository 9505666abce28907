"""Runs that land page by page, against a plain replay of every landing."""

import os

import pytest
from pyspark.sql import functions as F

from turnstile.plans import catalog
from turnstile.plans import masterdata as md
from turnstile.streaming import arrivals

from . import feed_reference as ref
from .helpers import norm_rows, spark_rows
from .test_catalog import reference_states

DATES = ("start_ts", "end_ts", "first_sellable_ts")


def landings(spark, base):
    """The landed pages as dictionaries, each delivery once."""
    return [r.asDict() for r in spark.read.parquet(os.path.join(base, "arriving_pages.parquet")).distinct().collect()]


def page_of(row):
    return row["run_id"], row["workstation_ak"], row["operation"], row["request_key"], row["page_no"]


def last_of(rows):
    best = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["arrival_id"])):
        best[page_of(r)] = r
    return list(best.values())


def replayed_runs(spark, base):
    """Outcome of each noticed run, and the pages that count of the applied ones."""
    rows, first = landings(spark, base), {}
    for n in sorted(spark.read.parquet(f"{base}/run_notices.parquet").collect(), key=lambda n: (n.noticed_at, n.notice_id)):
        first.setdefault(n.run_id, n)
    ready = {}
    for run, notice in first.items():
        seen, ready[run] = set(), None
        for r in sorted((r for r in rows if r["run_id"] == run), key=lambda r: r["landed_at"]):
            seen.add(page_of(r))
            if len(seen) == notice.pages:
                ready[run] = max(notice.noticed_at, r["landed_at"])
                break
    outcomes, kept, newest = {run: ("open", None, 0) for run in first}, [], 0
    for run in sorted((r for r in ready if ready[r]), key=lambda r: (ready[r], r)):
        own = [r for r in rows if r["run_id"] == run]
        late = sum(r["landed_at"] > ready[run] for r in own)
        outcomes[run] = ("refused" if run < newest else "applied", ready[run], late)
        if run > newest:
            newest = run
            kept += last_of([r for r in own if r["landed_at"] <= ready[run]])
    return outcomes, kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arriving_runs_match_a_plain_replay(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    rows = arrivals.apply_arriving_runs(spark, base, str(tmp_path)).collect()
    outcomes, kept = replayed_runs(spark, base)
    assert {r.run_id: (r.outcome, r.ready_at, r.ignored_pages) for r in rows} == outcomes
    assert {o[0] for o in outcomes.values()} == {"applied", "refused", "open"}
    applied = sorted(run for run, o in outcomes.items() if o[0] == "applied")
    active, before = {}, {}
    for run in applied:
        states = reference_states([p for p in kept if p["run_id"] <= run])
        now = {r[:2]: r for r in states["products"]}
        active[run] = (sum(r[-1] for r in now.values()), len(now) - len(before))
        before = now
    assert {r.run_id: (r.active_after, r.inserted) for r in rows if r.outcome == "applied"} == active
    state = catalog.CatalogRun(spark, f"{tmp_path}/catalog", applied, catalog.TABLES)
    for table in catalog.TABLES:
        assert spark_rows(state.state(table).select(*catalog.SPECS[table].columns)) == norm_rows(states[table]), table


def test_batches_and_restarts_do_not_matter(spark, sf001, tmp_path, monkeypatch):
    at_once = spark_rows(arrivals.apply_arriving_runs(spark, sf001, str(tmp_path / "once")))
    pages, notices = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("arriving_pages", "run_notices"))
    middle = pages.select(F.percentile("arrival_id", F.lit(0.6))).first()[0]
    border = pages.where(F.col("arrival_id") <= middle).agg(F.max("landed_at")).first()[0]
    state, parts = str(tmp_path / "parts"), str(tmp_path / "landing")

    def take_in():
        for query in arrivals.start_arrival_streams(spark, f"{parts}/pages/*", f"{parts}/notices/*", state, 1):
            query.awaitTermination()

    def fail(*args, **options):
        raise OSError

    pages.where(F.col("landed_at") <= border).repartition(3).write.parquet(f"{parts}/pages/a")
    # The notices of the first part come in late: nothing may be decided without them.
    notices.where("false").write.parquet(f"{parts}/notices/a")
    take_in()
    arrivals.apply_ready_runs(spark, state)
    notices.where(F.col("noticed_at") <= border).write.parquet(f"{parts}/notices/b")
    take_in()
    with monkeypatch.context() as patched, pytest.raises(OSError):
        # The runs are applied to the catalog, but the call fails before it has recorded them.
        patched.setattr(arrivals, "write_parquet", fail)
        arrivals.apply_ready_runs(spark, state)
    assert catalog.committed_runs(spark, f"{state}/catalog")
    pages.where(F.col("landed_at") > border).write.parquet(f"{parts}/pages/b")
    pages.where(F.col("landed_at") <= border).limit(5).write.parquet(f"{parts}/pages/again")
    notices.where(F.col("noticed_at") > border).write.parquet(f"{parts}/notices/c")
    take_in()
    for _ in range(2):
        arrivals.apply_ready_runs(spark, state, last_call=True)
        assert spark_rows(arrivals.run_outcomes(spark, state)) == at_once


def replayed_events(spark, base, tenants, events=None, last_run=None):
    state = {}
    for r in spark.read.parquet(f"{base}/event_master.parquet").orderBy("event_id").collect():
        state[r.workstation_ak, r.event_ak] = r.asDict()
    pages = last_of([r for r in landings(spark, base) if r["operation"] == "ReadEventDetail"])
    bad = {r[:2] for r in ref.unusable(pages)}
    flat = ref.flat_details(pages)
    for run, tenant in sorted({(p["run_id"], p["workstation_ak"]) for p in pages} - bad):
        if tenant not in tenants:
            continue
        sent = {r[2]: r for r in flat if r[:2] == (run, tenant) and (events is None or r[2] in events)}
        for (ws, ak), row in state.items():
            if ws == tenant and ak not in sent and (events is None or ak in events):
                row["status"] = 0
        for ak, r in sent.items():
            old = state.setdefault((tenant, ak), {"event_id": None, **dict.fromkeys(DATES)})
            old |= {"code": r[3], "status": r[4], "location_ak": r[5], "location_code": r[6]}
            old |= {d: v for d, v in zip(DATES, r[9:12]) if v is not None}
    return state


def check_events(rows, want):
    assert {(r.workstation_ak, r.event_ak) for r in rows} == set(want) and len(rows) == len(want)
    assert len({r.event_id for r in rows}) == len(rows)
    for r in rows:
        old = want[r.workstation_ak, r.event_ak]
        assert old["event_id"] in (None, r.event_id)
        assert all(r[c] == old[c] for c in ("code", "status", "location_ak", "location_code", *DATES)), (r, old)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_events_match_a_plain_replay(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    online = {r.channel_ak for r in spark.read.parquet(f"{base}/channels.parquet").where("is_online").collect()}
    want = replayed_events(spark, base, online)
    assert {w["status"] for w in want.values()} == {0, 1}
    for _ in range(2):  # the second time there is nothing left to apply
        check_events(md.refresh_stored_events(spark, base, job_dir=str(tmp_path)).collect(), want)


def test_a_narrow_scope_changes_nothing_else(spark, sf001):
    before = replayed_events(spark, sf001, set())
    tenant = next(ws for ws, _ in before if ws == "WS-7C1F")
    events = sorted(ak for ws, ak in before if ws == tenant)[:3]
    rows = md.refresh_stored_events(spark, sf001, tenants=tenant, events=",".join(events)).collect()
    check_events(rows, replayed_events(spark, sf001, {tenant}, events))


def test_runs_applied_one_after_the_other_end_the_same(spark, sf001, tmp_path):
    t = md.Tables(spark, sf001)
    scope = md.hy.resolve_scope(t.channels)
    for last in (5, 6, 99):
        part = t.arriving_pages.where(F.col("run_id") <= last)
        rows = md.apply_event_runs(t.event_master, part, scope, str(tmp_path)).drop("event_id")
    assert spark_rows(rows) == spark_rows(md.refresh_stored_events(spark, sf001).drop("event_id"))
