import os

import pytest
from pyspark.sql import functions as F
from turnstile.plans import catalog
from turnstile.settings import CATALOG_TENANTS, GATED_OPERATIONS

from . import feed_reference as ref
from .helpers import norm_rows, spark_rows


def _last_by_order(rows, key_len, order_idx, value_idx):
    best = {}
    for r in rows:
        k = r[:key_len]
        o = tuple(r[i] for i in order_idx)
        if k not in best or o > best[k][0]:
            best[k] = (o, tuple(r[i] for i in value_idx))
    return {k: v[1] for k, v in best.items()}


def reference_states(raw):
    """Serving tables after every run, replayed with dicts from the brute-force extracts."""
    good, _ = ref.products(raw)
    # products: (run, ws, page, pos, ak, 11 attrs) -> key (run, ws, ak)
    prod = _last_by_order([(r[0], r[1], r[4], r[2], r[3], *r[5:]) for r in good], 3, (3, 4), range(5, 16))
    ev = _last_by_order([(r[0], r[1], r[4], r[2], r[3], r[5], r[6]) for r in ref.events(raw)], 3, (3, 4), (5, 6))
    staging = {
        "products": (prod, 2),
        "events": (ev, 2),
        "events_by_day": ({r[:4]: (r[4],) for r in ref.day_events(raw)}, None),
        "stat_groups": ({r: () for r in ref.group_events(raw)}, None),
        "stat_group_products": ({r[:4]: (r[4],) for r in ref.group_products(raw)}, None),
    }
    failed = {(r[0], r[1]) for r in ref.unusable(raw) if r[2] in GATED_OPERATIONS}
    # Products also need at least one row of everything but day searches.
    sent = [
        {(r[0], r[1]) for r in rows}
        for rows in (good, ref.group_codes(raw), ref.group_events(raw), ref.group_products(raw), ref.events(raw))
    ]
    runs = sorted({p["run_id"] for p in raw})
    out = {}
    for table, (rows, bare_idx) in staging.items():
        state = {}
        for run in runs:
            applied = {t for t in CATALOG_TENANTS if (run, t) not in failed}
            if table == "products":
                applied = {t for t in applied if all((run, t) in part for part in sent)}
            staged = {k[1:]: v for k, v in rows.items() if k[0] == run and k[1] in applied}
            for k, v in staged.items():
                state[k] = [v, 1]
            bare = {k[bare_idx - 1] for k in staged} if bare_idx else None
            for k, entry in state.items():
                if k[0] in applied and k not in staged and (bare is None or k[bare_idx - 1] not in bare):
                    entry[1] = 0
        out[table] = [(*k, *v[0], v[1]) for k, v in state.items()]
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def synced(request, data_root, spark):
    base = os.path.join(data_root, request.param)
    run = catalog.run_catalog_sync(spark, base)
    return base, run, ref.load_pages(base)


def test_serving_tables_match_dict_replay(synced):
    _, run, raw = synced
    want = reference_states(raw)
    for table in catalog.TABLES:
        got = spark_rows(run.state(table).select(*catalog.SPECS[table].columns))
        assert got == norm_rows(want[table]), table


def test_report_counts_agree_with_labels(synced):
    _, run, _ = synced
    for r in run.report().collect():
        assert r.insert_update == r.inserted + 2 * (r.updated + r.reactivated)
        assert r.total_count == r.inserted + r.updated + r.reactivated + r.deactivated + r.unchanged
        assert r.status_not_null_count == r.total_count
    last = max(run.runs)
    for table in catalog.TABLES:
        labels = {x.change: x["count"] for x in run.labelled(table, last).groupBy("change").count().collect()}
        rep = run.report().where((F.col("run_id") == last) & (F.col("table_name") == table)).first()
        assert labels.get("deactivated", 0) == rep.deactivated


def _frames(spark, state_rows, staging_rows, tenants):
    state = spark.createDataFrame(state_rows, "workstation_ak string, product_ak string, net int, status int")
    staging = spark.createDataFrame(staging_rows, "workstation_ak string, product_ak string, net int")
    applied = spark.createDataFrame([(t,) for t in tenants], "workstation_ak string")
    return state, staging, applied


def test_deactivation_rules_compared(spark, sf001):
    rows = catalog.deactivate_missing_by_key(spark, sf001).collect()
    assert all(r.by_full_key for r in rows)
    run = catalog.run_catalog_sync(spark, sf001, tables=["products"], with_images=False, with_rejects=False)
    last = max(run.runs)
    deactivated = {
        (r.workstation_ak, r.product_ak)
        for r in run.labelled("products", last).where(F.col("change") == "deactivated").collect()
    }
    assert deactivated == {(r.workstation_ak, r.product_ak) for r in rows if r.by_bare_key}


def test_gate_rows_cover_every_run_tenant_and_check(spark, sf001):
    gate = catalog.snapshot_gate(spark, sf001)
    runs = spark.read.parquet(f"{sf001}/feed_payloads.parquet").select("run_id").distinct().count()
    assert gate.count() == runs * len(CATALOG_TENANTS) * 7
    bad = gate.where((F.col("check") == "failed_pages") & (F.col("observed") > 0)).select("run_id", "workstation_ak")
    assert gate.join(bad, ["run_id", "workstation_ak"]).where(F.col("complete")).count() == 0


def test_valid_but_empty_product_pages_deactivate_nothing(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/feed_payloads.parquet")
    last = pages.agg(F.max("run_id")).first()[0]
    lost = (F.col("run_id") == last) & (F.col("operation") == "FindAllProducts") & F.col("ok")
    emptied = pages.withColumn("payload", F.when(lost, "<response><productlist/></response>").otherwise(F.col("payload")))
    run = catalog.run_catalog_sync(spark, None, pages=emptied, with_images=False)
    before = run.state("products", last - 1)
    assert before.where("status = 1").count() > 0
    assert spark_rows(run.state("products")) == spark_rows(before)
    # The other tables have their own snapshots, which are whole.
    assert run.applied("events").where(F.col("run_id") == last).count() > 0


def test_gate_counts_match_brute_force(synced):
    _, run, raw = synced
    counts = {
        "products": ref.products(raw)[0], "groups": ref.group_codes(raw), "group_events": ref.group_events(raw),
        "group_products": ref.group_products(raw), "events": ref.events(raw), "days": ref.day_events(raw),
        "failed_pages": [r for r in ref.unusable(raw) if r[2] in GATED_OPERATIONS],
    }
    want = {
        (run_id, tenant, check): sum(r[:2] == (run_id, tenant) for r in rows)
        for check, rows in counts.items() for run_id in run.runs for tenant in CATALOG_TENANTS
    }
    got = {(r.run_id, r.workstation_ak, r["check"]): r.observed for r in run.gate().collect()}
    assert got == want


def test_a_run_that_lands_between_two_jobs_reaches_every_table(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/feed_payloads.parquet")
    early = pages.where("run_id < 3")
    state = str(tmp_path)
    tables = ["products", "events"]
    catalog.run_catalog_sync(spark, None, ["products"], job_dir=state, pages=early, with_images=False)
    late = catalog.run_catalog_sync(spark, None, tables, job_dir=state, pages=pages, with_images=False)
    assert late.new == {"products": [3], "events": [1, 2, 3]}
    at_once = catalog.run_catalog_sync(spark, None, tables, pages=pages, with_images=False)
    for table in tables:
        assert spark_rows(late.state(table)) == spark_rows(at_once.state(table)), table
