"""Running totals and contiguous row numbers without funnelling rows through one task.

A window with no ``partitionBy`` sorts the whole input in a single task, and a
window partitioned by a skewed column (a tenant holding a third of the rows)
sorts that group in a single task. Here rows are range-partitioned on the full
order into buckets of similar size; each bucket is summed in its own task,
and each bucket's starting total comes from the cumulative totals of the
buckets before it. Only that table of bucket totals, one row per bucket, is
processed in one partition. Totals that restart per group subtract the
group's first running total, found by an aggregate per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import new_job_dir, write_parquet


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    value: Column,
    name: str,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Add ``name``: the sum of non-negative ``value`` over the rows before this one.

    Rows are ordered by (``partition_cols``, ``order_cols``); with
    ``partition_cols`` the sum restarts at 0 for each group. The order should
    be unique, as rows that tie in it are taken in an arbitrary order.
    ``buckets`` defaults to the session's shuffle partition count, which
    adaptive execution may merge for small inputs; merged buckets stay
    contiguous ranges, so the order holds.

    With ``ordered`` false, rows go to hash buckets of the order columns
    instead, which needs no sampling pass over the input: the totals are
    deterministic and cover every row, but follow the order only within a
    bucket. Use it where any assignment will do, such as fresh unique ids.
    """
    parts = list(partition_cols)
    order = [*_cols(parts), *_cols(order_cols)]
    valued = df.withColumn("_ps_v", value.cast("bigint"))
    if ordered:
        ranged = valued.repartitionByRange(*([buckets] if buckets else []), *order).withColumn(
            "_ps_bucket", F.spark_partition_id()
        )
        # Rows and bucket totals must agree on every row's bucket, but each
        # evaluation of the range partitioning samples and merges anew. Written
        # once, the buckets are fixed.
        ranged = write_parquet(ranged, f"{new_job_dir(df.sparkSession, 'numbering')}/buckets")
    else:
        if parts:
            raise ValueError("totals that restart per group need the ordered bucketing")
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = valued.withColumn("_ps_bucket", F.pmod(F.xxhash64(*order), F.lit(n)))
    before = Window.partitionBy("_ps_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_ps_local", F.coalesce(F.sum("_ps_v").over(before), F.lit(0)))
    totals = ranged.groupBy("_ps_bucket").agg(F.sum("_ps_v").alias("_ps_total"))
    offsets = totals.select(
        "_ps_bucket",
        F.coalesce(
            F.sum("_ps_total").over(Window.orderBy("_ps_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ps_offset"),
    )
    # One row per bucket, so the broadcast side has a fixed bound.
    out = local.join(F.broadcast(offsets), "_ps_bucket").withColumn(
        "_ps_global", F.col("_ps_offset") + F.col("_ps_local")
    )
    if parts:
        # The running total never decreases, so a group's first row holds its minimum.
        firsts = out.groupBy(*parts).agg(F.min("_ps_global").alias("_ps_first"))
        firsts = firsts.select(*[F.col(c).alias(f"_ps_g_{c}") for c in parts], "_ps_first")
        # NULL is a group of its own, so the join on the group is null-safe.
        same = [out[c].eqNullSafe(firsts[f"_ps_g_{c}"]) for c in parts]
        out = out.join(firsts, same).withColumn("_ps_global", F.col("_ps_global") - F.col("_ps_first"))
        out = out.drop("_ps_first", *[f"_ps_g_{c}" for c in parts])
    return out.withColumn(name, F.col("_ps_global")).drop(
        "_ps_v", "_ps_bucket", "_ps_local", "_ps_offset", "_ps_global"
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str,
    start: int | Column = 0,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... in the order of ``order_cols``, each used once.

    With ``partition_cols`` numbering restarts at ``start`` for each group.
    With ``ordered`` false the numbers are contiguous and unique but follow
    the order only within hash buckets (see :func:`prefix_sums`).
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    counted = prefix_sums(df, order_cols, F.lit(1), "_nr_before", partition_cols, buckets, ordered)
    return counted.withColumn(name, (start_col + F.col("_nr_before")).cast("bigint")).drop("_nr_before")
