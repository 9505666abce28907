"""Cases that only show at size or on dirty input."""

import os

import pytest
from pyspark.sql import functions as F

from turnstile.functions.numbering import number_rows
from turnstile.operators import extract
from turnstile.plans import audience
from turnstile.plans.catalog import committed_runs
from turnstile.sources.feeds import unusable_pages


@pytest.mark.parametrize("groups", [1, 3])
def test_numbers_of_wide_rows_have_no_gap_and_no_repeat(spark, groups):
    rows = spark.range(400_000).select(
        F.xxhash64("id").alias("k"), (F.col("id") % groups).alias("g"), F.repeat(F.lit("wide "), 40).alias("pad")
    )
    numbered = number_rows(rows, ["k"], "n", start=1, partition_cols=["g"])
    found = numbered.groupBy("g").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.min("n").alias("lo"), F.max("n").alias("hi")
    )
    assert all(r.rows == r.numbers == r.hi and r.lo == 1 for r in found.collect())
    assert numbered.count() == 400_000


def _pages(spark, rows):
    schema = (
        "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, "
        "ok boolean, fetched_at timestamp_ntz, payload string"
    )
    return spark.createDataFrame([(1, "W", "SearchEvent", key, i, True, None, p) for i, (key, p) in enumerate(rows)], schema)


# Made-up pages, most of them damaged on purpose.
EVENT = "<response><eventlist><event><ak>E1</ak></event></eventlist></response>"


@pytest.mark.parametrize(
    ("payload", "usable"),
    [
        (EVENT, True),
        (f"<?xml version='1.0'?>\n{EVENT}\n<!-- end -->\n", True),
        ("<response/>", True),
        ("<response/><response/>", False),
        (EVENT + "junk", False),
        (EVENT + EVENT, False),
        (EVENT[:-4], False),
        (f"<!-- <a> -->{EVENT}", True),
        (EVENT.replace("<ak>", "<!-- </response> --><ak>"), True),
        (EVENT.replace("E1", "<![CDATA[E1]]>").replace("<event>", "<note><![CDATA[</response>]]></note><event>"), True),
        (f"<!DOCTYPE response [<!ELEMENT response ANY>]>\n{EVENT}", True),
        (f"<?xml version='1.0'?><?page </response> ?>{EVENT}<?end?>", True),
        (EVENT.replace("<eventlist>", "<response>inner</response><response/><eventlist>"), True),
        (EVENT.replace("</response>", "</response \n>"), True),
        ("<response note='a/>b'><eventlist/></response>", True),
        ("<response note='a>b'/>", True),
        ("<response note='a'/>text/>", False),
        (f"{EVENT}<!-- end --><other/>", False),
        (f"{EVENT}<![CDATA[text]]>", False),
    ],
)
def test_a_page_is_one_document(spark, payload, usable):
    pages = _pages(spark, [("2024-01-15", payload)])
    assert (unusable_pages(pages).count() == 0) == usable
    if not usable:
        assert extract.extract_day_events(pages).count() == 0


def test_day_search_without_a_day_keeps_its_events(spark):
    found = extract.extract_day_events(_pages(spark, [(None, EVENT)])).collect()
    assert [(r.day, r.event_ak) for r in found] == [(None, "E1")]


def test_sales_without_reservation_have_no_account(spark, data_root):
    odd = os.path.join(data_root, "odd")
    visits = audience.sale_visits(spark, odd).where("reservation_ak is null")
    assert visits.count() > 0
    assert visits.where("account_ak is not null or email is not null").count() == 0
    assert audience.campaign_audience(spark, odd).where("reservation_ak is null").count() == 0


def test_only_a_missing_ledger_counts_as_empty(spark, tmp_path):
    assert committed_runs(spark, str(tmp_path)) == set()
    (tmp_path / "ledger").mkdir()
    # Written by the test to look like a damaged file.
    (tmp_path / "ledger" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        committed_runs(spark, str(tmp_path))
