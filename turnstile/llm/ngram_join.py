"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Comparing every pair of documents is out of the question, and so is listing
every pair that shares something. The join narrows down in steps that never
lose a link:

1. Documents with equal shingle sets are one class, compared once.
2. If two sets overlap by three quarters, their beginnings in any common order
   share a shingle, and beginnings that reach a little further share several.
   Rare shingles come first in that order, so the beginnings of unrelated
   documents seldom meet. Two documents are neighbours if they can share as many
   shingles as a link takes. Chains of neighbours form a neighbourhood; links
   cross no neighbourhood's border.
3. Inside a neighbourhood, documents are cut into tiles by size, and tiles whose
   sizes are too far apart are skipped. Every set has a bitmap of its hashed
   shingles; the number of differing bits bounds the overlap of two sets from
   above. Documents connected by pairs that pass form smaller neighbourhoods.
4. Only for those are whole sets brought together, again in tiles, and
   intersected exactly, unless links found before have already joined the two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.shingles import shingle_sets
from turnstile.llm.tables import join_listed, materialised, releasing

PERCENT = 75  # two documents link when 100 * |intersection| >= PERCENT * |union|
# Shingles found in several documents of one batch come last in the common
# order, by frequency. The order only steers how many candidates there are, so
# it is enough to know the most frequent ones: at most this many (8 bytes each) are broadcast.
FREQUENT = 250_000
TILE_ROWS = 1_024
# Beginnings reach one shingle further for every so many in the set, and two sets
# that link share one more: a single shared shingle joins no long documents.
FURTHER = 25
# Up to so many documents with a common shingle are paired with each other; more are chained.
FEW = 5


def _arrays(hashes: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *[len(h) for h in hashes]], dtype=np.int32)
    values = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a batch share, with their number."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(0).to_pylist()))
        values = np.sort(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
        counts = np.diff(np.append(starts, len(values)))
        often = counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[starts[often]].view(np.int64)), pa.array(counts[often])], names=["shingle", "documents"]
        )


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and bitmap of each document's set."""
    for batch in batches:
        rows = [(len(s), _digest(s), bitmap(s).tobytes()) for s in shingle_sets(batch.column(1).to_pylist())]
        sizes, digests, bits = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bits, pa.binary())],
            names=["doc", "size", "digest", "bits"],
        )


def _beginnings(frequent: np.ndarray, percent: int):
    """A task function: size, digest and first shingles (in the common order) of each document's set."""
    order = np.argsort(frequent)
    known, ranks = frequent[order], (len(frequent) - order).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, first = [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist()):
                n = len(hashes)
                sizes.append(n)
                digests.append(_digest(hashes))
                if not n:
                    first.append(hashes)
                    continue
                length = n - -(-percent * n // 100) + 1 + n // FURTHER
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[at] == hashes, ranks[at], 0)
                    # Stable: unknown shingles keep the order of their hashes.
                    hashes = hashes[np.argsort(rank, kind="stable")]
                first.append(hashes[:length])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    _arrays(first),
                ],
                names=["doc", "size", "digest", "first"],
            )

    return run


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """The bits of a set's hashed shingles, as 64-bit words; twice to four times as many bits as shingles."""
    bits = 1 << max(7, int(2 * len(hashes) - 1).bit_length())
    slots = hashes & np.uint64(bits - 1)
    held = np.zeros(bits, np.uint8)
    held[slots.astype(np.int64)] = 1
    return np.packbits(held, bitorder="little").view(np.uint64)


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has with fewer bits."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def join_close(
    sizes: np.ndarray, bits: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None
) -> np.ndarray:
    """A group number per set: sets that a chain of close pairs connects have the same.

    A pair is close if its bitmaps allow an intersection of ``percent`` of the
    union and, where ``sets`` are given, the sets have it. Sets that are
    connected already are not compared again, which makes a cluster of very many
    near copies cheap.
    """
    groups = np.arange(len(sizes))
    words = np.array([len(b) for b in bits])
    banded = {n: (rows := np.flatnonzero(words == n), np.stack([bits[i] for i in rows])) for n in np.unique(words)}
    for i in np.argsort(sizes, kind="stable")[::-1]:
        # Partners are no larger than this set; larger ones have had their turn.
        for n, (rows, maps) in banded.items():
            if n > words[i] or 4 * n < words[i]:
                continue
            size = sizes[rows]
            open_ = (size <= sizes[i]) & (100 * size >= percent * sizes[i]) & (groups[rows] != groups[i])
            if not open_.any():
                continue
            partners = rows[open_]
            differing = np.bitwise_count(maps[open_] ^ _fold(bits[i], n)).sum(axis=1, dtype=np.int64)
            total = size[open_] + sizes[i]
            most = (total - differing) // 2  # each differing bit is a shingle that only one of the two has
            partners = partners[(100 + percent) * most >= percent * total]
            if sets is None:
                groups[np.isin(groups, groups[partners])] = groups[i]
                continue
            for j in partners:
                if groups[j] != groups[i]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        groups[groups == groups[j]] = groups[i]
    return groups


def _tile_links(percent: int, exact: bool):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """One row for each document of a tile that is connected to one with a smaller id."""
        tile = tile.drop_duplicates("rep").sort_values("rep", ignore_index=True)
        held = [np.frombuffer(payload, np.uint64) for payload in tile["payload"]]
        bits = [bitmap(s) for s in held] if exact else held
        groups = join_close(tile["size"].to_numpy(), bits, percent, held if exact else None)
        reps = tile["rep"].to_numpy()
        lowest = pd.Series(reps).groupby(groups).transform("min").to_numpy()
        return pd.DataFrame({"rep": reps, "lowest": lowest})[reps != lowest]

    return compare


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist())]
        place = batch.schema.names.index("text")
        yield batch.set_column(place, "payload", pa.array(held, pa.binary()))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of five words, A-Z counting as a-z;
    a text of fewer words is one run. Two documents link when their sets'
    intersection is at least ``percent`` (25 to 100) of their union.
    ``component_id`` is the smallest id reachable by links, the document itself
    included.

    Null and empty texts and those without words have no set and link with
    nothing. Repeated rows link like copies. Ids must be whole numbers and not
    null. An empty table gives an empty result. Other columns are not read.
    """
    if not 25 <= percent <= 100:
        raise ValueError(f"percent must lie between 25 and 100, not {percent}: bitmaps of very unlike sizes are not compared")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    frequent = (
        texts.select("text")
        .mapInArrow(releasing(_frequent), "shingle bigint, documents bigint")
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
        .orderBy(F.desc("documents"), "shingle")
        .limit(FREQUENT)
    )
    ordered = frequent.select("shingle").toArrow().column(0).to_numpy().view(np.uint64)
    begun = materialised(
        texts.mapInArrow(releasing(_summaries), "doc bigint, size bigint, digest binary, bits binary"), "ngram_join"
    )

    # One representative for equal sets; their beginnings are equal too.
    classes = materialised(
        begun.where("size > 0").groupBy("digest").agg(F.min("doc").alias("rep"), F.first("size").alias("size")),
        "ngram_join",
    )
    copies = materialised(
        begun.where("size > 0")
        .join(classes.select("digest", "rep"), "digest")
        .where("doc != rep")
        .select(F.col("doc").alias("copy"), F.col("digest").alias("copied")),
        "ngram_join",
    )
    # Beginnings go straight to the shuffle by shingle: written, they would take half the room of the texts.
    first = texts.mapInArrow(
        releasing(_beginnings(ordered, percent)), "doc bigint, size bigint, digest binary, first array<bigint>"
    )
    first = join_listed(first, copies, (F.col("doc") == F.col("copy")) & (F.col("digest") == F.col("copied")), "left_anti")
    neighbours = _neighbours(
        first.select(F.col("doc").alias("rep"), F.col("size").cast("int"), F.explode("first").alias("shingle")), percent
    )
    sizes = classes.select(F.col("rep").alias("node"), "size")

    def neighbourhoods(links: DataFrame, other: str) -> DataFrame:
        found = connected_components(links, "rep", other).join(sizes, "node")
        return materialised(found.select("node", F.col("component").alias("hood"), "size"), "ngram_join")

    near = neighbourhoods(neighbours, "previous")
    bits = join_listed(begun.select("doc", F.col("bits").alias("payload")), near.select("node"), F.col("doc") == F.col("node"))
    bits = bits.select("node", "payload").dropDuplicates(["node"])
    near = neighbourhoods(_links_in(near, bits, percent, exact=False), "lowest")
    # Only documents that may have a link are read again; the others end here.
    sets = materialised(
        join_listed(texts, near, F.col("doc") == F.col("node"))
        .select("node", "text")
        .mapInArrow(releasing(_whole_sets), "node bigint, payload binary"),
        "ngram_join",
    )
    links = _links_in(near, sets, percent, exact=True)
    joined = connected_components(links, "rep", "lowest")
    found = classes.select("digest", "rep").join(joined, F.col("rep") == F.col("node"), "left").select(
        F.col("digest").alias("class"), F.coalesce("component", "rep").alias("component")
    )
    return begun.join(found, (F.col("digest") == F.col("class")) & (F.col("size") > 0), "left").select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
    )


def _neighbours(begun: DataFrame, percent: int) -> DataFrame:
    """Pairs ``rep``, ``previous`` that connect all documents with a link, from rows ``rep``, ``size``, ``shingle``.

    Documents that share a shingle with few others are counted pair by pair.
    Where many have a shingle, each is connected with the next smaller one, but
    only documents with as many such common shingles as a link takes: the links
    of all others show in a rare shingle too. A counted pair is left out if it
    has too few shingles in common, even with all the common ones of the two.
    """
    by_size = Window.partitionBy("shingle").orderBy("size", "rep")
    everyone = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    smaller = [F.lag(F.struct("size", "rep"), k).over(by_size) for k in range(1, FEW)]
    # Rows with ``near`` are pairs at a rare shingle, rows with ``shingle`` are documents at a common one.
    met = materialised(
        begun.withColumn("holders", F.count(F.lit(1)).over(everyone))
        .where("holders > 1")
        .select("rep", "size", F.when(F.col("holders") > FEW, F.col("shingle")).alias("shingle"), F.array(*smaller).alias("smaller"))
        .select("rep", "size", "shingle", F.explode(F.expr("if(shingle is null, smaller, slice(smaller, 1, 1))")).alias("near"))
        .withColumn("near", F.expr("if(shingle is null, near, null)"))
        # In order of size, a gap too wide for a link has none across it either.
        .where(f"shingle is not null or 100 * near.size >= {percent} * size and near.rep != rep"),
        "ngram_join",
    )
    at_common = met.where("shingle is not null").select("rep", "size", "shingle")
    held = materialised(at_common.groupBy(F.col("rep").alias("holder")).agg(F.count(F.lit(1)).alias("held")), "ngram_join")
    counted = (
        met.where("shingle is null")
        .groupBy(F.greatest("rep", "near.rep").alias("rep"), F.least("rep", "near.rep").alias("previous"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min("near.size").alias("size"))
        .join(held.select(F.col("holder").alias("rep"), F.col("held").alias("more")), "rep", "left")
        .join(held.select(F.col("holder").alias("previous"), F.col("held").alias("most")), "previous", "left")
        .where(f"shared + least(coalesce(more, 0), coalesce(most, 0)) > size div {FURTHER}")
        .select("rep", "previous")
    )
    chained = (
        at_common.join(held, F.col("rep") == F.col("holder"))
        .where(f"held > {percent} * size div {100 * FURTHER}")
        .select("rep", "size", F.lag(F.struct("size", "rep")).over(by_size).alias("near"))
        .where(f"100 * near.size >= {percent} * size and near.rep != rep")
        .select(F.greatest("rep", "near.rep").alias("rep"), F.least("rep", "near.rep").alias("previous"))
    )
    return counted.unionByName(chained).distinct()


def _links_in(hoods: DataFrame, payloads: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Connect the documents of each neighbourhood, comparing pairs of tiles of like size.

    A neighbourhood of up to ``TILE_ROWS`` documents is one tile. A larger one is
    cut into bands whose sizes lie within a tenth of each other, and a band with
    many documents further by hash.
    """
    many = (
        hoods.groupBy("hood").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > TILE_ROWS).select("hood")
    )
    banded = hoods.join(many.withColumn("large", F.lit(True)), "hood", "left").withColumn(
        "band",
        F.when(F.col("large"), F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1.1)))).otherwise(0).cast("int"),
    )
    cuts = banded.groupBy("hood", "band").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("cuts"))
    placed = materialised(
        banded.join(cuts, ["hood", "band"]).select(
            "node", "size", "hood", "band", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int").alias("cut")
        ),
        "ngram_join",
    )
    tiles = placed.groupBy("hood", "band", "cut").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    pairs = (
        tiles.alias("l")
        .join(
            tiles.alias("r"),
            F.expr(
                "l.hood = r.hood and (l.band, l.cut) <= (r.band, r.cut)"
                f" and 100 * r.most >= {percent} * l.least and 100 * l.most >= {percent} * r.least"
            ),
        )
        .select(
            F.col("l.hood").alias("hood"),
            F.xxhash64("l.band", "l.cut", "r.band", "r.cut").alias("tile"),
            F.explode(F.array_distinct(F.array(F.struct("l.band", "l.cut"), F.struct("r.band", "r.cut")))).alias("part"),
        )
        .select("hood", "tile", "part.band", "part.cut")
    )
    return materialised(
        placed.join(pairs, ["hood", "band", "cut"])
        .join(payloads, "node")
        .select("hood", "tile", F.col("node").alias("rep"), "size", "payload")
        .groupBy("hood", "tile")
        .applyInPandas(_tile_links(percent, exact), "rep bigint, lowest bigint"),
        "ngram_join",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each linked group, the one with the smallest id; columns unchanged."""
    dropped = materialised(
        near_duplicates(docs, percent, id_col, text_col)
        .where(F.col(id_col) != F.col("component_id"))
        .select(F.col(id_col).alias("_dropped")),
        "ngram_join",
    )
    return join_listed(docs, dropped, docs[id_col] == F.col("_dropped"), "left_anti")
