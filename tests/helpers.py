"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return norm_rows(df.collect())


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return norm_rows(con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, base_dir: str):
    got = spark_rows(df)
    want = duck_rows(sql, base_dir)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
