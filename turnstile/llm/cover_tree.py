"""Near-duplicate vectors by dual traversal of cover trees.

A cover tree holds nested levels of centres whose radii halve from level to
level; every vector lies within the covering radius of its node. Walking two
trees together, a pair of nodes is dropped as soon as its centres are further
apart than both covering radii and the link distance, so the pairs that remain
are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.tables import materialised

MIN_COSINE = 0.98
# Distinct vectors of one tree. A label with more is cut into blocks; each pair
# of blocks is one task's work, so no task grows with the table.
BLOCK_ROWS = 2048
LEAF_ROWS = 16
SLACK = 1e-9  # covers rounding in distances; links themselves compare cosines


@dataclass
class Node:
    centre: int
    radius: float  # largest distance from the centre to a vector below
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(unit: np.ndarray) -> Node:
    """Cover tree over unit vectors (rows); leaves hold few vectors or equal ones."""

    def node(centre: int, members: np.ndarray, cosines: np.ndarray, reach: float) -> Node:
        radius = float(np.sqrt(max(0.0, 2 - 2 * cosines.min())))
        out = Node(centre, radius, members)
        if len(members) > LEAF_ROWS and radius > 1e-6:
            while radius <= reach:
                reach /= 2
            out.children = list(split(members, reach))
        return out

    def split(members: np.ndarray, reach: float) -> Iterator[Node]:
        """Centres further apart than ``reach``, each with the remaining vectors within it."""
        within = 1 - reach * reach / 2
        while len(members):
            cosines = unit[members] @ unit[members[0]]
            near = cosines >= within
            near[0] = True
            yield node(int(members[0]), members[near], cosines[near], reach)
            members = members[~near]

    everything = np.arange(len(unit))
    return node(0, everything, unit @ unit[0], 2.0)


def linked_pairs(
    left: np.ndarray, left_tree: Node, right: np.ndarray, right_tree: Node, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (left, right) of unit vectors whose cosine is at least ``min_cosine``."""
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK
    found_left, found_right = [np.empty(0, int)], [np.empty(0, int)]
    stack = [(left_tree, right_tree)]
    while stack:
        a, b = stack.pop()
        if not a.children and not b.children:
            i, j = np.nonzero(left[a.members] @ right[b.members].T >= min_cosine)
            found_left.append(a.members[i])
            found_right.append(b.members[j])
            continue
        below_a, below_b = a.children or [a], b.children or [b]
        centres_a, centres_b = [n.centre for n in below_a], [n.centre for n in below_b]
        cosines = left[centres_a] @ right[centres_b].T
        bound = np.add.outer([n.radius for n in below_a], [n.radius for n in below_b]) + reach
        near = np.sqrt(np.maximum(0.0, 2 - 2 * cosines)) <= bound
        # Nodes of one vector need no further step: their cosine is the answer.
        alone = np.logical_and.outer([len(n.members) == 1 for n in below_a], [len(n.members) == 1 for n in below_b])
        i, j = np.nonzero(alone & (cosines >= min_cosine))
        found_left.append(np.asarray(centres_a)[i])
        found_right.append(np.asarray(centres_b)[j])
        stack.extend((below_a[i], below_b[j]) for i, j in zip(*np.nonzero(near & ~alone)))
    return np.concatenate(found_left), np.concatenate(found_right)


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest index that links lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _tile_links(min_cosine: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """Links inside one block or between two: counts per vector and one link into its component."""
        tile = tile.sort_values(["block", "rep"], ignore_index=True)
        vectors = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
        # Scaled by the largest component first, so that squares neither overflow nor vanish.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        own = (tile["block"] == tile["block"].iloc[0]).to_numpy()
        cut = int(own.sum())
        first = build_tree(unit[:cut])
        if tile["first_block"].iloc[0] == tile["second_block"].iloc[0]:
            a, b = linked_pairs(unit, first, unit, first, min_cosine)
            a, b = a[a != b], b[a != b]  # each pair is there in both directions
        elif cut < len(tile):
            a, b = linked_pairs(unit[:cut], first, unit[cut:], build_tree(unit[cut:]), min_cosine)
            a, b = np.concatenate([a, b + cut]), np.concatenate([b + cut, a])
        else:
            a = b = np.empty(0, int)
        links = np.bincount(a, weights=tile["copies"].to_numpy()[b], minlength=len(tile)).astype(np.int64)
        reps = tile["rep"].to_numpy()
        # The smallest id of each component of this tile: one link a vector, not one a pair.
        order = np.argsort(reps, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        lowest = reps[order][_lowest_reachable(len(tile), rank[a], rank[b])[rank]]
        out = pd.DataFrame({"rep": reps, "links": links, "lowest": lowest})
        return out[out["links"] > 0]

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same label link when their cosine, in double precision,
    is at least ``min_cosine``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable by links (itself
    included) and ``kept`` marks that vector.

    Equal vectors are collapsed before anything is compared, so a vector with
    very many copies costs one comparison. Vectors that are null, empty or zero
    or hold null or non-finite components, and those without a label, link with
    nothing. Vectors of different lengths never link. Rows that repeat an id are
    copies of each other. An empty table gives an empty result. Other columns
    are not read.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label")
    )
    usable = (
        F.col("label").isNotNull()
        & F.expr("coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')), false)")
        & F.expr("coalesce(exists(embedding, x -> x != 0), false)")
    )
    rows = rows.withColumn("class", F.when(usable, F.struct("label", "embedding")))
    classes = materialised(
        rows.where("class is not null")
        .groupBy("class")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
        .select("rep", "copies", "class.label", "class.embedding"),
        "cover_tree",
    )
    groups = ["label", "length"]
    sized = classes.withColumn("length", F.size("embedding"))
    blocks = sized.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    tiles = (
        sized.join(blocks, groups)
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
    )
    linked = materialised(
        tiles.groupBy(*groups, "first_block", "second_block").applyInPandas(
            _tile_links(min_cosine), "rep bigint, links bigint, lowest bigint"
        ),
        "cover_tree",
    )
    component = connected_components(linked, "rep", "lowest")
    counted = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counted, "rep", "left")
        .join(component, F.col("rep") == F.col("node"), "left")
        .select(
            F.struct("label", "embedding").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    return rows.join(found, "class", "left").select(
        F.col("vec_id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
