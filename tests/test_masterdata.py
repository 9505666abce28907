import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators import extract as ex
from turnstile.plans import masterdata as md
from turnstile.settings import CATALOG_TENANTS
from turnstile.sources import feeds

from . import feed_reference as ref
from .helpers import norm_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(request, data_root, spark):
    base = os.path.join(data_root, request.param)
    return base, md.run_event_refresh(spark, base), ref.load_pages(base)


def test_details_match_brute_force(refreshed, spark):
    base, _, raw = refreshed
    assert spark_rows(md.flatten_event_details(spark, base)) == norm_rows(ref.flat_details(raw))
    assert spark_rows(md.event_detail_children(spark, base)) == norm_rows(ref.detail_children(raw))


def replay_events(raw):
    """Event and child state after every run, replayed with dicts."""
    flat = ref.flat_details(raw)
    kids = ref.detail_children(raw)
    skipped = {(r[0], r[1]) for r in ref.unusable(raw) if r[2] == "ReadEventDetail"}
    state, children = {}, {}
    for run in sorted({p["run_id"] for p in raw}):
        applied = {t for t in CATALOG_TENANTS if (run, t) not in skipped}
        present = {(r[1], r[2]): r for r in flat if r[0] == run and r[1] in applied}
        for key, entry in state.items():
            if key[0] in applied and key not in present:
                entry[1] = 0
        for key, r in present.items():
            old = state.get(key)
            dates = [r[9 + i] if r[9 + i] is not None else (old[5 + i] if old else None) for i in range(3)]
            state[key] = [r[3], r[4], r[5], r[6], None, *dates]
            children[key] = [(*c[1:], run) for c in kids if c[0] == run and (c[1], c[2]) == key]
    events = [(k[0], k[1], v[0], v[1], v[2], v[3], v[5], v[6], v[7]) for k, v in state.items()]
    return events, [c for rows in children.values() for c in rows]


CHANNELS = "channel_id bigint, channel_ak string, username string, op_area_id bigint, op_area_name string, is_online boolean"


STATE = (
    "workstation_ak string, event_ak string, code string, status int, location_ak string, location_code string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, first_sellable_ts timestamp_ntz"
)


def replay_categories(raw, initial):
    state = {r[1]: list(r) for r in initial}
    masks = {}
    next_id = max(r[0] for r in initial) + 1
    for run in sorted({p["run_id"] for p in raw}):
        usable = list(ref.usable([p for p in raw if p["run_id"] == run], "FindAllCategories"))
        if not usable:
            continue
        sent = {}
        for p, root in sorted(usable, key=lambda x: x[0]["page_no"]):
            for rec in root.findall("categorylist/category"):
                ak = text_or_none(rec, "ak")
                if ak:
                    sent[ak] = rec
        for ak, row in state.items():
            row[4] = ak in sent
        for ak in sorted(a for a in sent if a not in state):
            state[ak] = [next_id, ak, None, None, True, None, None]
            next_id += 1
        for ak, rec in sent.items():
            row = state[ak]
            row[2], row[3], row[5], row[6] = (ref.text(rec, "code"), ref.text(rec, "type"), ref.text(rec, "name"),
                                              ref.text(rec, "description"))
            row[4] = True
            masks[ak] = len(rec.findall("masklist/mask"))
    return {ak: (r[2], r[3], r[4], r[5], r[6], masks.get(ak, 0)) for ak, r in state.items()}


def text_or_none(rec, path):
    return ref.text(rec, path)


def test_category_sync_matches_dict_replay(spark, sf001):
    initial = [tuple(r) for r in spark.read.parquet(f"{sf001}/account_categories.parquet").select(
        "category_id", "category_ak", "code", "type", "status", "name", "description").collect()]
    want = replay_categories(ref.load_pages(sf001), initial)
    got_rows = md.sync_categories(spark, sf001).collect()
    got = {r.category_ak: (r.code, r.type, r.status, r.name, r.description, r.mask_count) for r in got_rows}
    assert got == want
    ids = [r.category_id for r in got_rows]
    assert len(ids) == len(set(ids))
    gap = md.pull_categories_job(spark, sf001).first()
    assert gap.action_required == (gap.categories != gap.mapped)


def test_category_masks_number_the_mask_count_of_their_category(spark, sf01):
    masks = md.category_masks(spark, sf01).collect()
    counts = {r.category_ak: r.mask_count for r in md.sync_categories(spark, sf01).collect() if r.mask_count}
    places = {}
    for r in masks:
        places.setdefault(r.category_ak, []).append(r.mask_pos)
    assert {c: sorted(p) for c, p in places.items()} == {c: list(range(n)) for c, n in counts.items()}
    assert masks


def test_stored_categories_follow_each_new_run_once(spark, sf001, tmp_path):
    before = {r.category_ak: r.asDict() for r in md.stored_categories(spark, sf001).collect()}
    last = {}
    for r in spark.read.parquet(f"{sf001}/arriving_pages.parquet").where("operation = 'FindAllCategories'").collect():
        key = (r.run_id, r.workstation_ak, r.operation, r.request_key, r.page_no)
        if key not in last or (r.landed_at, r.arrival_id) > (last[key]["landed_at"], last[key]["arrival_id"]):
            last[key] = r.asDict()
    pages = list(last.values())
    bad = {r[0] for r in ref.unusable(pages)}
    expected = {ak: (r["status"], r["code"], r["masks"]) for ak, r in before.items()}
    for run in sorted({p["run_id"] for p in pages} - bad):
        one = feeds.last_landings(
            spark.read.parquet(f"{sf001}/arriving_pages.parquet").where(
                f"operation = 'FindAllCategories' and run_id = {run}"
            )
        )
        sent = {r.category_ak: (True, r.code, r.masks or []) for r in ex.category_records(one).collect()}
        expected = {ak: (False, *v[1:]) for ak, v in expected.items()} | sent
    for _ in range(2):  # the second time there is nothing left to apply
        rows = md.refresh_stored_categories(spark, sf001, str(tmp_path / "state")).collect()
        assert {r.category_ak: (r.status, r.code, r.masks) for r in rows} == expected
        assert len({r.category_id for r in rows}) == len(rows)
        assert all(r.category_id == before[r.category_ak]["category_id"] for r in rows if r.category_ak in before)


def test_late_category_run_is_applied_before_the_runs_after_it(spark, sf001, tmp_path):
    """Made-up runs: the second sends the first one's pages with one category renamed."""
    pages = feeds.last_landings(spark.read.parquet(f"{sf001}/arriving_pages.parquet").where("operation = 'FindAllCategories'"))
    bad = [r.run_id for r in feeds.unusable_pages(pages).select("run_id").distinct().collect()]
    records = ex.category_records(pages.where(~F.col("run_id").isin(*bad)))
    sent = records.groupBy("run_id").agg(F.min("category_ak").alias("ak")).first()
    first = pages.where(F.col("run_id") == sent.run_id).withColumn("run_id", F.lit(1).cast("long"))
    renamed = F.replace("payload", F.lit(f">{sent.ak}<"), F.lit(">RENAMED<"))
    second = first.withColumns({"run_id": F.lit(2).cast("long"), "payload": renamed})
    state = md.stored_categories(spark, sf001).limit(0)
    broken = first.withColumn("ok", F.lit(False)).unionByName(second)
    early = {r.category_ak for r in md.apply_category_runs(state, broken, str(tmp_path)).collect()}
    assert "RENAMED" in early and sent.ak not in early
    for _ in range(2):  # the second time there is nothing left to apply
        rows = {r.category_ak: r for r in md.apply_category_runs(state, first.unionByName(second), str(tmp_path)).collect()}
        assert set(rows) == early | {sent.ak}
        assert {ak for ak, r in rows.items() if not r.status} == {sent.ak}
        assert len({r.category_id for r in rows.values()}) == len(rows)
