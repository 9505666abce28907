"""Shared beginnings of conversations, as double-array tries over their turns.

Conversations that begin alike repeat work: a model could read the shared turns
once. A trie over all of them shows where. Each conversation becomes a path,
a fixed-width digest for each turn, and equal paths become one row with a count.
The paths are sorted and cut into shards, each of which packs its part of the
trie into the arrays BASE and CHECK over dense numbers of its turns, follows
every path through them and sums up its nodes. Nodes on a border between two
shards are in both; their sums are merged at the end, all others are final.

The merge only adds, because each shard also sees the last path before it and
the first one after it: what lies on the former was counted there already, and
the latter shows whether a node has children further on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.numbering import number_rows
from turnstile.llm.tables import join_listed, materialised

TURN_BYTES = 20  # 16 of the turn's digest, 4 of its text's length in UTF-8
SHARD_BYTES = 4_000_000  # of paths, so 200,000 turns before shared ones are merged
IDS_BITS = 12  # up to 4,096 conversation ids are joined to one text before they are hashed
NODE = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


# ------------------------------------------------------------------ paths


def turn_digest(role: Column, text: Column) -> Column:
    """A turn's ``TURN_BYTES`` as hexadecimal digits: what it says, then how long the text is."""
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(said, 256), 1, 32), F.lower(F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the digests of its turns in order, ``TURN_BYTES`` each.

    A conversation's path is one row; its texts are not gathered.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    placed = number_rows(turns, ["turn", "role", "text"], "place", partition_cols=["conv_id"])
    said = F.struct("place", turn_digest(F.col("role"), F.col("text")).alias("said"))
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(said))["said"].alias("said"))
    return ordered.select("conv_id", F.unhex(F.array_join("said", "")).alias("path"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal paths, over their texts in order, joined by commas."""
    schema = pa.schema([("path_id", pa.binary()), ("ends_sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        done = []
        for path, ids in zip(batch.column("path_id"), batch.column("ids"), strict=True):
            path = path.as_py()
            if path == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = path, hashlib.sha256()
            digest.update(ids.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], schema=schema)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once: how many conversations it has, the smallest id, and a digest of all ids in order.

    A path that very many conversations share is put together from parts of up to
    4,096 ids. Only those parts meet in one task, which reads them in order
    without holding them: a SHA-256 cannot be computed in pieces.
    """
    rows = materialised(paths.select("conv_id", "path", F.unhex(F.sha2("path", 256)).alias("path_id")), "trie")
    counted = rows.groupBy("path_id", "path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    parts = rows.groupBy("path_id", F.shiftright("conv_id", IDS_BITS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    ends = (
        parts.repartition("path_id").sortWithinPartitions("path_id", "part")
        .mapInArrow(_hash_lists, "path_id binary, ends_sha256 string")
    )
    return counted.join(ends, "path_id").drop("path_id")


# ------------------------------------------------------------------ one shard


class DoubleArray:
    """A trie in two arrays: the child of node ``s`` by turn ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0  # the root
        self.free = 1  # no free slot lies before this one

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add_children(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` a child for each of ``turns`` (ascending), at the first base where all slots are free."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        first, at = int(turns[0]), self.free
        while True:
            self._grow(at - first + int(turns[-1]) + 1)
            if (self.check[turns + (at - first)] < 0).all():
                break
            at += 1
            if at < len(self.check) and self.check[at] >= 0:
                later = np.flatnonzero(self.check[at : at + 1024] < 0)
                at += int(later[0]) if len(later) else 1024
        self.base[node] = at - first
        self.check[turns + (at - first)] = node

    def follow(self, path: np.ndarray) -> list[int]:
        """The nodes along ``path``, the root left out; it must be in the trie."""
        out, node = [], 0
        for turn in path.tolist():
            child = int(self.base[node]) + turn
            if self.check[child] != node:
                raise KeyError("the trie does not hold this path")
            out.append(child)
            node = child
        return out


def build_trie(paths: list[np.ndarray], turns: int) -> DoubleArray:
    """The trie of sorted ``paths`` over turn numbers below ``turns``."""
    trie = DoubleArray(2 * (sum(map(len, paths)) + turns + 1))
    waiting = [(0, 0, 0, len(paths))]  # node, its depth, and the paths through it
    while waiting:
        node, depth, start, stop = waiting.pop()
        while start < stop and len(paths[start]) == depth:
            start += 1
        if start == stop:
            continue
        here = np.fromiter((paths[i][depth] for i in range(start, stop)), np.int64, stop - start)
        borders = np.concatenate([[0], np.flatnonzero(np.diff(here)) + 1, [len(here)]])
        children = here[borders[:-1]]
        trie.add_children(node, children)
        slots = (trie.base[node] + children).tolist()
        waiting += [(s, depth + 1, start + int(a), start + int(b)) for s, a, b in zip(slots, borders[:-1], borders[1:])]
    return trie


def common_start(a: bytes, b: bytes) -> int:
    """The number of turns with which both paths begin."""
    most = min(len(a), len(b)) // TURN_BYTES
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES] else (low, middle - 1)
    return low


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """All nodes on the paths of one shard, with the sums that this shard adds to each.

    ``place`` is -1 for the last path before the shard, 1 for the first one after it, else 0.
    """
    own = shard[shard["place"] == 0].sort_values("path")
    before = shard.loc[shard["place"] < 0, "path"].max() if (shard["place"] < 0).any() else None
    after = shard.loc[shard["place"] > 0, "path"].min() if (shard["place"] > 0).any() else None
    raw = own["path"].tolist()
    every = np.frombuffer(b"".join(raw), f"S{TURN_BYTES}") if any(raw) else np.array([], f"S{TURN_BYTES}")
    # Fixed-width byte strings drop zero bytes at their end, which keeps order and difference here.
    known, numbers = np.unique(every, return_inverse=True)
    sizes = np.array([len(p) // TURN_BYTES for p in raw])
    paths = np.split(numbers.astype(np.int64), np.cumsum(sizes)[:-1])
    trie = build_trie(paths, len(known))
    slots = len(trie.check)
    convs, lowest = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max)
    depth, turn_bytes, ends = np.zeros(slots, np.int64), np.zeros(slots, np.int64), {}
    below = np.zeros(slots, np.int64)  # UTF-8 bytes that the members say at this node or deeper
    length = np.array([int.from_bytes(t.ljust(TURN_BYTES, b"\0")[-4:], "big") for t in known.tolist()], np.int64)
    members = zip(paths, own["n_convs"], own["conv_id"], own["ends_sha256"], strict=True)
    for path, n, conv, digest in members:
        nodes = np.array([0, *trie.follow(path)])
        said = np.concatenate([[0], length[path]])
        convs[nodes] += n
        lowest[nodes] = np.minimum(lowest[nodes], conv)
        depth[nodes] = np.arange(len(nodes))
        turn_bytes[nodes] = said
        below[nodes] += n * said[::-1].cumsum()[::-1]
        ends[int(nodes[-1])] = digest
    used = np.flatnonzero(convs)
    # Nodes that an earlier shard counts, and those that continue in a later one.
    old, open_ = np.zeros(slots, bool), np.zeros(slots, bool)
    has_children = np.zeros(slots, bool)
    parents = trie.check[used[used > 0]]
    has_children[parents] = True
    for ghost, mark, row in ((before, old, 0), (after, open_, -1)):
        if ghost is not None:
            shared = common_start(raw[row], ghost)
            mark[[0, *trie.follow(paths[row][:shared])]] = True
            if len(ghost) > shared * TURN_BYTES:
                has_children[trie.follow(paths[row][:shared])[-1] if shared else 0] = True
    new = ~old
    children, leaves = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    once = np.where(new, turn_bytes, 0)  # bytes of the nodes below, each node counted in one shard
    leaves[used] = (~has_children & new)[used]
    for node in used[np.argsort(-depth[used], kind="stable")].tolist():
        if node:
            parent = trie.check[node]
            children[parent] += new[node]
            leaves[parent] += leaves[node]
            once[parent] += once[node]
    border = old | open_
    names: dict[int, bytes] = {}
    for row in {0, len(paths) - 1}:  # all border nodes lie on the first or the last path
        digest = hashlib.sha256()
        names[0] = digest.digest()
        for at, node in enumerate(trie.follow(paths[row])):
            if not border[node]:
                break
            digest.update(raw[row][at * TURN_BYTES : (at + 1) * TURN_BYTES])
            names[node] = digest.digest()
    parent_of = trie.check[used]
    return pd.DataFrame(
        {
            "node": [names[n] if border[n] else None for n in used.tolist()],
            "parent": [names[p] if n and border[p] else None for n, p in zip(used.tolist(), parent_of.tolist())],
            "depth": depth[used],
            "conv_id": lowest[used],
            "parent_conv_id": pd.Series(lowest[parent_of], dtype="Int64").mask(used == 0),
            "n_convs": convs[used],
            "n_children": children[used],
            "n_leaves": leaves[used],
            "saved_tokens": below[used] - once[used],
            "ends_sha256": [ends.get(n) for n in used.tolist()],
        }
    )


# ------------------------------------------------------------------ the whole trie


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``.

    A node of depth d is a sequence of d turns (role and text) with which at least
    one conversation starts; the root has none. It is named by ``conv_id``, its
    smallest member, and ``depth``. ``parent_conv_id`` names the node one turn
    shorter. ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes without any among the node and all that continue it,
    and ``saved_tokens`` adds up, over the same nodes, the UTF-8 bytes of the last
    text for every member but one. ``ends_sha256`` is the digest of the ids of the
    members that end there, ascending and joined by commas.

    Turns are ordered by number (null first), and those with the same number by
    role and text. Null roles and texts count as empty, and turns without a
    conversation id are left out. ``conversations`` may list further ids, whose
    conversations are empty and end at the root. Without any there is no node.
    Repeated turns count as often as they occur; other columns are not read.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        known = conversations.select("conv_id").where("conv_id is not null").distinct()
        paths = known.join(paths, "conv_id", "full_outer").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    held = materialised(distinct_paths(paths), "trie")
    size = held.agg(F.sum(F.length("path") + TURN_BYTES)).first()[0] or 0
    shards = math.ceil((size + 1) / shard_bytes)
    # Written, so that every reader sees a path in the same shard.
    sharded = materialised(held.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "trie")
    # One row for each shard.
    near = Window.orderBy("shard")
    ends = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(near).alias("before"), F.lead("first").over(near).alias("after")
    )
    borders = ends.select("shard", F.lit(-1).alias("place"), F.col("before").alias("path")).unionByName(
        ends.select("shard", F.lit(1).alias("place"), F.col("after").alias("path"))
    ).where("path is not null")
    # The counts of a border row are not used; numbers keep pandas from turning the columns into floats.
    borders = borders.select("*", F.lit(0).alias("conv_id"), F.lit(0).alias("n_convs"), F.lit("").alias("ends_sha256"))
    rows = sharded.withColumn("place", F.lit(0)).unionByName(borders)
    nodes = materialised(rows.groupBy("shard").applyInPandas(shard_nodes, NODE), "trie")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = materialised(
        nodes.where("node is not null").groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")
        ),
        "trie",
    )
    columns = ["parent", "depth", "conv_id", "parent_conv_id", *sums, "ends_sha256"]
    every = nodes.where("node is null").select(columns).unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns)
    )
    above = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    named = join_listed(every, above, F.col("parent") == F.col("_node"), "left")
    return named.select(
        "conv_id", "depth", F.coalesce("_conv_id", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
