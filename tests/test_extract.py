import os
import re

import pytest

from turnstile.operators import extract as ex
from turnstile.plans import catalog
from turnstile.settings import CATALOG_TENANTS
from turnstile.sources import feeds

from . import feed_reference as ref
from .helpers import norm_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, data_root, spark):
    base = os.path.join(data_root, request.param)
    return base, feeds.landed_pages(spark, base), ref.load_pages(base)


def test_products_and_rejects_match_brute_force(feed):
    _, pages, raw = feed
    good, bad = ref.products(raw)
    assert spark_rows(ex.extract_products(pages)) == norm_rows(good)
    assert spark_rows(ex.product_rejects(pages)) == norm_rows(bad)


def test_good_plus_rejected_equals_all_records(feed):
    _, pages, _ = feed
    total = feeds.page_records(pages, "FindAllProducts").count()
    assert ex.extract_products(pages).count() + ex.product_rejects(pages).count() == total


def test_localize_matches_brute_force(feed):
    _, pages, raw = feed
    assert spark_rows(ex.localize_attributes(pages)) == norm_rows(ref.localize(raw))


def test_events_match_brute_force(feed):
    _, pages, raw = feed
    assert spark_rows(ex.extract_events(pages)) == norm_rows(ref.events(raw))


def test_day_events_match_brute_force(feed):
    _, pages, raw = feed
    assert spark_rows(ex.extract_day_events(pages)) == norm_rows(ref.day_events(raw))


def test_group_extracts_match_brute_force(feed):
    _, pages, raw = feed
    assert spark_rows(ex.extract_group_events(pages)) == norm_rows(ref.group_events(raw))
    assert spark_rows(ex.extract_group_products(pages)) == norm_rows(ref.group_products(raw))


def test_unusable_pages_match_brute_force(feed):
    _, pages, raw = feed
    assert spark_rows(feeds.unusable_pages(pages)) == norm_rows(ref.unusable(raw))


XML_CASES = {
    # Made-up payloads for the test.
    "whitespace": "<response><productlist><product><ak>P1</ak><code> a \n  b </code><code>second</code>"
    "<sheetname/><price><currency>CAD</currency><net>1.5</net><tax>x</tax></price></product></productlist></response>",
    "truncated": "<response><productlist><product><ak>P2</ak>",
}


def test_edge_records(spark):
    rows = [(1, "WS-1", "FindAllProducts", None, i, True, None, p) for i, p in enumerate(XML_CASES.values())]
    pages = spark.createDataFrame(
        rows,
        "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, ok boolean, "
        "fetched_at timestamp_ntz, payload string",
    )
    classified = {r.product_ak: (r.code, r.sheetname, list(r.reasons)) for r in ex.classify_products(pages).collect()}
    # Inner white space collapses, the first code wins, an empty element is present.
    assert classified == {"P1": ("a b", "", ["gross", "tax:invalid"])}
    kinds = {r.page_no: r.kind for r in feeds.unusable_pages(pages).collect()}
    assert kinds == {1: "malformed"}


def test_sort_fallback_and_first_occurrence(spark):
    payload = (
        "<response><eventlist><event><ak>E1</ak><sortorder>5</sortorder></event><event/>"
        "<event><ak>E2</ak><sortorder></sortorder></event><event><ak>E3</ak></event>"
        "<event><ak>E1</ak></event></eventlist></response>"
    )
    pages = spark.createDataFrame(
        [(1, "WS-1", "SearchEvent", "2024-01-15", 0, True, None, payload)],
        "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, ok boolean, "
        "fetched_at timestamp_ntz, payload string",
    )
    got = {r.event_ak: r.sort for r in ex.extract_day_events(pages).collect()}
    assert got == {"E1": 5, "E2": None, "E3": 9000003}


def test_group_positions_continue_across_pages(spark):
    page = "<response><productlist>{}</productlist></response>"
    prod = "<product><ak>{}</ak><eventlist><eventbase><ak>EV</ak></eventbase></eventlist></product>"
    rows = [
        (1, "WS-1", "FindAllProductByStatGroup", "G1", 0, True, None, page.format(prod.format("A") + prod.format("B"))),
        (1, "WS-1", "FindAllProductByStatGroup", "G1", 1, True, None, page.format(prod.format("A"))),
    ]
    pages = spark.createDataFrame(
        rows,
        "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, ok boolean, "
        "fetched_at timestamp_ntz, payload string",
    )
    got = {r.product_ak: r.sort for r in ex.extract_group_products(pages).collect()}
    assert got == {"A": 2, "B": 1}


def test_images_skip_bad_hex_and_latest_tenant_wins(feed):
    _, pages, raw = feed
    found = {}
    for p, pos, rec in ref.records(raw, "ReadImageByAK", "image"):
        value = ref.text(rec, "value") or ""
        if value and len(value) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", value):
            found.setdefault((p["run_id"], p["workstation_ak"], p["request_key"]), []).append(
                ((p["page_no"], p["fetched_at"], pos), bytes.fromhex(value))
            )
    best = {}
    for run, tenant, page_no, pos, event, _, _, *photos in ref.events(raw):
        for lang, photo in zip(("en", "fr"), photos):
            for order, content in found.get((run, tenant, photo), []):
                place = CATALOG_TENANTS.index(tenant) if tenant in CATALOG_TENANTS else -1
                row = ((place, page_no, pos, *order), tenant, content)
                best[run, lang, event] = max(best.get((run, lang, event), row), row)
    got = {(r.run_id, r.lang, r.event_ak): (r.workstation_ak, bytes(r.content))
           for r in ex.decode_event_images(ex.extract_events(pages), pages).collect()}
    assert got == {k: v[1:] for k, v in best.items()}
    assert got


def _last_products(raw):
    """Per (run, tenant, product): the record with the largest (page_no, pos), and the record count."""
    good, _ = ref.products(raw)
    best, count = {}, {}
    for run, ws, page_no, pos, ak, code, _sheet, _cur, net, _tax, gross, *_ in good:
        key = (run, ws, ak)
        count[key] = count.get(key, 0) + 1
        if key not in best or (page_no, pos) > best[key][0]:
            best[key] = ((page_no, pos), code, net, gross)
    return best, count


def test_dedupe_ordered_products_matches_brute_force(feed):
    _, pages, raw = feed
    best, count = _last_products(raw)
    want = [(*k, v[1], v[2], count[k]) for k, v in best.items()]
    got = ex.dedupe_ordered_products(ex.extract_products(pages)).select(
        "run_id", "workstation_ak", "product_ak", "code", "net", "occurrences"
    )
    assert spark_rows(got) == norm_rows(want)


def test_price_changes_match_brute_force(feed):
    _, pages, raw = feed
    best, _ = _last_products(raw)
    by_product = {}
    for (run, ws, ak), (_, _, net, gross) in best.items():
        by_product.setdefault((ws, ak), []).append((run, net, gross))
    want = []
    for (ws, ak), runs in by_product.items():
        runs.sort()
        for (prev, old_net, old_gross), (run, net, gross) in zip(runs, runs[1:]):
            if (old_net, old_gross) != (net, gross):
                want.append((ws, ak, run, prev, old_net, net, old_gross, gross))
    got = ex.price_changes(ex.dedupe_ordered_products(ex.extract_products(pages)))
    assert spark_rows(got) == norm_rows(want)


def test_calendar_gaps_match_brute_force(feed, spark):
    import datetime as dt

    from turnstile.settings import CALENDAR_DAYS, CATALOG_TENANTS

    base, _, raw = feed
    run_date = {}
    for p in raw:
        day = p["fetched_at"].date()
        run_date[p["run_id"]] = min(run_date.get(p["run_id"], day), day)
    landed = {(p["run_id"], p["workstation_ak"], p["request_key"]) for p in raw if p["operation"] == "SearchEvent"}
    usable = {(p["run_id"], p["workstation_ak"], p["request_key"]) for p, _ in ref.usable(raw, "SearchEvent")}
    offered = {}
    for run, ws, day, ak, _ in ref.day_events(raw):
        offered.setdefault((run, ws, day), set()).add(ak)
    want = []
    for run, start in run_date.items():
        for ws in CATALOG_TENANTS:
            for i in range(CALENDAR_DAYS):
                day = start + dt.timedelta(days=i)
                key = (run, ws, day.isoformat())
                state = "ok" if key in usable else "failed" if key in landed else "missing"
                events = len(offered.get((run, ws, day), ())) if state == "ok" else 0
                want.append((run, ws, day, state, events))
    assert spark_rows(catalog.tenant_calendar_gaps(spark, base)) == norm_rows(want)


def test_union_tenant_feeds_matches_brute_force(feed):
    from turnstile.settings import CATALOG_TENANTS

    _, pages, raw = feed
    place = {t: i for i, t in enumerate(CATALOG_TENANTS)}
    want = [
        (p["run_id"], place.get(p["workstation_ak"], -1), p["workstation_ak"], p["page_no"], pos, ref.text(rec, "ak"))
        for p, pos, rec in ref.records(raw, "FindAllEvents", "eventlist/event")
    ]
    assert spark_rows(ex.union_tenant_feeds(pages, "FindAllEvents")) == norm_rows(want)
