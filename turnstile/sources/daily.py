"""A table that grows and changes day by day, of which a job rewrites only its own days."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .sinks import read_if_written, write_parquet

LEDGER = "day date, version string, step bigint"


@dataclass
class DailyTable:
    """``base`` with some of its days replaced by later versions, kept in ``path``.

    A version is one folder for each day that it holds. The ledger names the current
    version of every replaced day; it is appended last, so a job that fails leaves
    the table as it was, and the files of other days are never touched. Rows without
    a day always come from ``base``.
    """

    base: DataFrame
    path: str
    day: str = "processing_date"

    def _ledger(self) -> list:
        """A row for each day and job, oldest job first."""
        ledger = read_if_written(self.base.sparkSession, f"{self.path}/ledger", LEDGER)
        return sorted(ledger.collect(), key=lambda r: r.step) if ledger is not None else []

    def read(self) -> DataFrame:
        """The whole table as it stands."""
        current = {r.day: r.version for r in self._ledger()}
        if not current:
            return self.base
        days_of = defaultdict(list)
        for day, version in current.items():
            days_of[version].append(day)
        rest = [f for f in self.base.schema.fields if f.name != self.day]
        schema = StructType([*rest, StructField("_version", StringType()), self.base.schema[self.day]])
        wanted = reduce(or_, [(F.col("_version") == v) & F.col(self.day).isin(days) for v, days in days_of.items()])
        replaced = self.base.sparkSession.read.schema(schema).parquet(f"{self.path}/rows").where(wanted)
        kept = self.base.where(~F.col(self.day).isin(*current) | F.col(self.day).isNull())
        return kept.unionByName(replaced.select(*self.base.columns))

    def replace(self, rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
        """Make ``rows`` the content of ``days``, and return them as written."""
        version, spark = uuid.uuid4().hex, self.base.sparkSession
        written = write_parquet(rows.select(*self.base.columns), f"{self.path}/rows/_version={version}", [self.day])
        step = max((r.step for r in self._ledger()), default=0) + 1
        entries = spark.createDataFrame([(day, version, step) for day in days], LEDGER)
        write_parquet(entries.coalesce(1), f"{self.path}/ledger", mode="append")
        return written.select(*self.base.columns)
