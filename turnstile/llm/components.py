"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import materialised


def _to_smallest(directed: DataFrame) -> DataFrame:
    """Add to each row the smallest node among ``a`` and everything it points to."""
    lowest = directed.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("key"), F.least("a", "low").alias("low")
    )
    return directed.join(lowest, F.col("a") == F.col("key")).select("a", "b", "low")


def _state(edges: DataFrame) -> tuple:
    """Differs for different links."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's links to the smallest one that these links connect it with."""
    held = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches if batch.num_rows]
    if not held:
        return
    nodes, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[root[hung]])], names=["a", "b"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours under the smallest one it knows, then its smaller ones. That
    keeps the number of links and takes about log(nodes) rounds, fewer as each
    task also joins up the links that it holds. Links to
    oneself, repeats and nulls are ignored. Each round is written to the shared
    folder, which keeps the plan short and survives a lost executor.
    """
    edges = materialised(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .mapInArrow(_hang, "a bigint, b bigint"),
        "components",
    )
    seen = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = _to_smallest(large)
        small = (
            hung.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(hung.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        edges = materialised(small.mapInArrow(_hang, "a bigint, b bigint"), "components")
        state = _state(edges)
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
