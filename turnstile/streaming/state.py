"""A keyed table kept as an append-only log of changed rows, one folder per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.sinks import read_if_written


class ChangeLog:
    """A keyed table kept as one folder of changed rows per micro-batch.

    Each batch writes only the rows it changed, to ``<path>/batch_id=<n>``
    (a replayed batch overwrites its own folder), and then records ``n`` in a
    ledger. A reader takes, per key, the row of the latest committed batch, so
    a batch costs its own size rather than a rewrite of the whole table, and a
    batch that failed before its ledger row is never seen.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)

    def _committed(self) -> list[int]:
        ledger = read_if_written(self.spark, f"{self.path}/_ledger", "batch_id bigint")
        if ledger is None:
            return []
        return sorted(r.batch_id for r in ledger.select("batch_id").distinct().collect())

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Record the changed rows of one batch (idempotent for a replayed ``batch_id``)."""
        changes.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id not in self._committed():
            self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
                f"{self.path}/_ledger"
            )

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of every committed batch, or of batches before ``before``, with their ``batch_id``."""
        committed = [b for b in self._committed() if before is None or b < before]
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        if not committed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).where(F.col("batch_id").isin(*committed))

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Per key, the latest committed row: of every batch, or of batches before ``before``.

        ``keys`` (a frame of key columns) limits the read to those keys before
        the rows are grouped, so a batch touching few keys shuffles few rows.
        """
        rows = self.rows(before)
        if keys is not None:
            rows = rows.join(keys.select(*self.key).distinct(), self.key, "left_semi")
        values = [c for c in self.schema.names if c not in self.key]
        latest_row = F.max_by(F.struct(*values), "batch_id").alias("_v")
        return rows.groupBy(*self.key).agg(latest_row).select(*self.key, "_v.*")
