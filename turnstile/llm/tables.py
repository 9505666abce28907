"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.sources.sinks import new_job_dir, write_parquet

# A list of ids (at most some tens of bytes a row) is broadcast up to this many
# rows; a longer one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def materialised(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint directory and read back."""
    return write_parquet(df, f"{new_job_dir(df.sparkSession, job)}/rows")


def join_listed(rows: DataFrame, listed: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` with a written narrow list, broadcasting the list only if it is short."""
    if listed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    return rows.join(listed, on, how)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` over batches, handing the memory that it freed back to the system when it ends.

    Python workers outlive their tasks. The C library keeps freed memory for
    them, some hundred megabytes each, which other stages of the job then lack.
    """

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
            library.malloc_trim(0)

    return run
