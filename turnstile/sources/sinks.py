"""Writing job outputs and state.

Jobs never overwrite a location they are reading. Each run of a job gets a
fresh folder under the session's ``spark.checkpoint.dir`` (a shared folder on
a cluster), writes every table there, and reads the written table back, which
also cuts the lineage so a lost executor only recomputes from the last write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for the state and outputs of one job run."""
    return f"{checkpoint_root(spark)}/turnstile/{job}/{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    With ``partition_by`` and mode ``overwrite`` only the partitions present
    in ``df`` are replaced, so one run's partition can be rewritten without
    touching the others.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    # Read back with the known schema: no inference job, and an empty
    # partitioned write (no data files) still reads as an empty table.
    return read_written(df.sparkSession, path, df.schema, partition_by)


def read_written(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Read a table written by :func:`write_parquet` with its known schema."""
    parts = list(partition_by or [])
    fields = [f for f in schema.fields if f.name not in parts] + [schema[c] for c in parts]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def short_list(narrow: DataFrame) -> DataFrame:
    """``narrow`` (a few short columns), marked for broadcasting only if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(narrow) if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else narrow
