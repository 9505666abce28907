import datetime as dt

from turnstile.operators import storefront as sf
from turnstile.plans import catalog, storefront

from . import feed_reference as ref

DAY = dt.date(2024, 2, 15)


def test_broken_links_name_the_problem_and_count_the_links(spark):
    links = spark.createDataFrame(
        [("A", "e1", 1), ("A", "e2", 1), ("A", "e2", 1), ("A", "e3", 1), ("A", "e4", 0), ("B", "e1", 1)],
        "workstation_ak string, event_ak string, status int",
    )
    events = spark.createDataFrame(
        [("A", "e1", 1), ("A", "e2", 0), ("B", "e3", 1)], "workstation_ak string, event_ak string, status int"
    )
    found = sf.broken_links(links, events, "event_ak")
    assert {tuple(r) for r in found.collect()} == {
        ("A", "e2", "inactive", 2), ("A", "e3", "unknown", 1), ("B", "e1", "unknown", 1)
    }


def test_a_later_run_overwrites_a_stored_image_and_missing_ones_stay(spark):
    images = spark.createDataFrame(
        [(1, "en", "e1", "A", b"abc"), (2, "en", "e1", "B", b"z"), (1, "fr", "e1", "A", b"")],
        "run_id bigint, lang string, event_ak string, workstation_ak string, content binary",
    )
    assert {tuple(r) for r in sf.stored_images(images).collect()} == {("en", "e1", 2, "B", 1), ("fr", "e1", 1, "A", 0)}


def test_calendar_places_events_of_a_day_and_leaves_out_switched_off_ones(spark):
    calendar = spark.createDataFrame(
        [("A", DAY, "e1", None, 1), ("A", DAY, "e2", 7, 1), ("A", DAY, "e0", 7, 1), ("A", DAY, "off", 1, 1),
         ("A", DAY, "gone", 1, 0), ("A", None, "e1", 3, 1), ("A", None, "e2", 2, 1), ("B", DAY, "e1", 1, 1)],
        "workstation_ak string, day date, event_ak string, sort bigint, status int",
    )
    events = spark.createDataFrame(
        [("A", e, f"{e} en", f"{e} fr", int(e != "off")) for e in ("e0", "e1", "e2", "off", "gone")],
        "workstation_ak string, event_ak string, name_en string, name_fr string, status int",
    )
    images = spark.createDataFrame([("en", "e1"), ("fr", "e2"), ("en", "e2")], "lang string, event_ak string")
    got = {(r.day, r.place): (r.event_ak, r.has_image_en, r.has_image_fr)
           for r in sf.published_calendar(calendar, events, images).collect()}
    assert got == {
        (DAY, 1): ("e0", False, False), (DAY, 2): ("e2", True, True), (DAY, 3): ("e1", True, False),
        (None, 1): ("e2", True, True), (None, 2): ("e1", True, False),
    }


def test_jobs_agree_with_the_serving_tables(spark, sf001):
    run = catalog.run_catalog_sync(spark, sf001, with_rejects=False)
    state = {t: [r.asDict() for r in run.state(t).collect()] for t in catalog.TABLES}
    expected = {}
    for table, (target, key) in storefront.LINKS.items():
        held = {(r["workstation_ak"], r[key]): r["status"] for r in state[target]}
        for r in state[table]:
            status = held.get((r["workstation_ak"], r[key]))
            if r["status"] == 1 and status != 1:
                group = (table, r["workstation_ak"], r[key], "unknown" if status is None else "inactive")
                expected[group] = expected.get(group, 0) + 1
    assert {tuple(r)[:4]: r.links for r in storefront.broken_catalog_links(spark, sf001).collect()} == expected

    last = {}
    for r in run.images().orderBy("run_id").collect():
        last[r.lang, r.event_ak] = (r.run_id, r.workstation_ak, len(r.content))
    assert {(r.lang, r.event_ak): tuple(r)[2:] for r in storefront.catalog_image_assets(spark, sf001).collect()} == last

    on_offer = {(r["workstation_ak"], r["event_ak"]) for r in state["events"] if r["status"] == 1}
    shown = [(r["workstation_ak"], r["day"], r["event_ak"]) for r in state["events_by_day"]
             if r["status"] == 1 and (r["workstation_ak"], r["event_ak"]) in on_offer]
    assert sorted(map(str, shown)) == sorted(
        str((r.workstation_ak, r.day, r.event_ak)) for r in storefront.published_calendar(spark, sf001).collect()
    )


def test_rejects_are_counted_under_each_reason(spark, sf01):
    expected = {}
    for run, tenant, _, _, _, reasons in ref.products(ref.load_pages(sf01))[1]:
        for reason in reasons:
            expected[run, tenant, reason] = expected.get((run, tenant, reason), 0) + 1
    rows = catalog.sync_rejects_by_reason(spark, sf01).collect()
    assert {(r.run_id, r.workstation_ak, r.reason): r.records for r in rows if r.record_kind == "product"} == expected
    assert {r.reason for r in rows if r.record_kind == "event"} <= {"ak", "name_en", "name_fr", "photo_en", "photo_fr"}
    assert {r.reason for r in rows if r.record_kind == "day_event"} <= {"ak"}
