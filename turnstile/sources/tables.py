"""Reading the operational tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Readers select only the columns a job needs so the scan prunes the
rest, and filters applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# Schemas of the operational tables. Declaring them lets a read skip the
# footer-inference job Spark otherwise runs for every Parquet read.
TABLE_SCHEMAS: dict[str, str] = {
    "channels": (
        "channel_id bigint, channel_ak string, username string, op_area_id bigint, op_area_name string, "
        "is_online boolean"
    ),
    "account_categories": (
        "category_id bigint, category_ak string, code string, type string, status boolean, name string, "
        "description string"
    ),
    "category_channels": "category_id bigint, channel_id bigint",
    "patrons": (
        "account_id bigint, account_ak string, first_name string, last_name string, email string, "
        "postal_code string, is_member int, dmg_category_id bigint, updated_at timestamp_ntz"
    ),
    "bookings": (
        "sale_id bigint, sale_ak string, workstation_id bigint, status_code int, approved int, validated int, "
        "completed int, operation int, reservation_ak string, account_id bigint, created_at timestamp_ntz"
    ),
    "showtimes": (
        "performance_id bigint, event_ak string, channel_ak string, perf_ts timestamp_ntz, capacity int, "
        "status string"
    ),
    "booking_lines": (
        "sale_item_id bigint, sale_id bigint, performance_id bigint, ticket_id bigint, product_ak string, "
        "quantity int, unit_price decimal(18,4)"
    ),
    "gate_scans": (
        "scan_id bigint, ticket_id bigint, gate string, usage_ts timestamp_ntz, received_at timestamp_ntz"
    ),
    "web_carts": (
        "cart_id bigint, sale_ak string, email string, status string, transaction_type string, "
        "created_at timestamp_ntz"
    ),
    "visit_outbox": (
        "outbox_id bigint, sale_ak string, reservation_ak string, processing_date date, visit_date date, "
        "usage_date date, account_ak string, postal_code string, is_member int, dmg_category_id bigint, "
        "op_area_name string, email string, email_from string, email_url string, email_subject string, "
        "email_sent int, email_error string, ids_sent_with_csv string"
    ),
    "send_results": (
        "report_id bigint, outbox_ids array<bigint>, attempt int, ok boolean, error string, "
        "reported_at timestamp_ntz"
    ),
    "content_fetches": "fetch_id bigint, email_url string, fetched_at timestamp_ntz, ok boolean, html string",
    "feed_payloads": (
        "run_id bigint, workstation_ak string, operation string, request_key string, page_no bigint, "
        "ok boolean, fetched_at timestamp_ntz, payload string"
    ),
    "arriving_pages": (
        "arrival_id bigint, run_id bigint, workstation_ak string, operation string, request_key string, "
        "page_no bigint, ok boolean, fetched_at timestamp_ntz, landed_at timestamp_ntz, payload string"
    ),
    "run_notices": "notice_id bigint, run_id bigint, pages bigint, noticed_at timestamp_ntz",
    "event_master": (
        "event_id bigint, workstation_ak string, event_ak string, code string, status int, location_ak string, "
        "location_code string, start_ts timestamp_ntz, end_ts timestamp_ntz, first_sellable_ts timestamp_ntz"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).bookings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, columns)
