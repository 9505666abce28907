"""Packing documents into training windows next to texts that resemble them.

A window of several documents teaches more if they have something in common.
A sample of documents is put in an order in which each resembles the one before;
all documents are ordered by the sampled ones they resemble most and cut into
shards along that order, so those that resemble each other share a shard however
large the corpus is. Each shard builds an inverted index of its documents' tokens with
BM25 weights, whose document frequencies and mean length come from the whole
corpus. Starting from the longest document left, the index returns the unused
ones that resemble it most, and they fill the window. What does not fit is cut,
and the rest of it waits for a later window, so only the last window of a shard
is padded.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm.tables import materialised, releasing

WINDOW = 4096
END_OF_DOCUMENT = 2
SHARD_TOKENS = 500_000  # tokens that one index covers, and one task holds
LEADERS = 2000  # sampled documents, about, that all others are grouped by
LEADER_BITS = 12  # enough to number them
GROUP_DEPTH = 4  # a group too large for a shard is split by the leaders that come next
GROUP_TOKENS = 16  # of a document's tokens, so many of the highest weight choose its leaders
TIE_BITS = 14  # and documents with the same leaders are split at random
DEALT = 100  # documents sampled for each shard to place its borders
K1, B = 1.2, 0.75  # BM25: saturation of repeated tokens, and weight of the length
BYTES_AT_ONCE = 16 << 20  # of texts whose words are encoded together
PIECES_AT_ONCE = 500
WORDS_AT_ONCE = 500
BORDER = "|"  # one token of its own, which no other text gives
ID_TYPE = "<u4"
PLACED = ("doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
LATIN = "[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u017f]*"


def is_latin(word: str) -> bool:
    """Whether a word has only visible characters that normal forms leave alone and that have one lower case."""
    return re.fullmatch(LATIN, word) is not None


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive ids as lists of the given sizes."""
    ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.uint32()))


def _joined(words: pa.Array, border: str) -> str:
    """The words in a text, each before a border."""
    held = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(held, border)[0].as_py() + border


def latin_encoder(tokenizer: Tokenizer) -> Callable[[str], np.ndarray] | None:
    """A faster way to the same ids for Latin words, or None if the tokenizer has none.

    It exists for byte-pair vocabularies that mark the end of a word and number
    their tokens in merge order: merging the pair with the lowest id first is then
    the whole algorithm. A space after each word stands for the end mark.
    """
    spec = json.loads(tokenizer.to_str())
    model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    end = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not end or [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return None
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    pattern = steps[0]["pattern"].get("Regex", "(?")
    if merged != sorted(merged) or not steps[0]["invert"] or "(?" in pattern:  # Arrow's patterns cannot look around
        return None
    letters = pa.array([chr(code) for code in range(0x21, 0x180) if is_latin(chr(code))])
    if not pc.all(pc.match_substring_regex(letters, f"^({pattern})$")).as_py():
        return None
    # Vocabularies of bytes write a byte as its Latin-1 character, or as one from U+0100 on if that is not visible.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {chr(0x100 + n): byte for n, byte in enumerate(sorted({*range(0x100)} - {*visible}))}
    space = next(char for char, byte in byte_of.items() if byte == 0x20)
    added = {token["content"] for token in spec["added_tokens"]}
    ranks = {
        bytes(map(byte_of.__getitem__, token.removesuffix(end))) + b" " * token.endswith(end): number
        for token, number in model["vocab"].items()
        if space not in token and token not in added
    }
    merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    closing = np.zeros(max(model["vocab"].values()) + 1, bool)
    closing[[number for token, number in model["vocab"].items() if token.endswith(end)]] = True

    def encode(text: str) -> np.ndarray:
        # What the pattern finds, each before a space; each different piece is encoded once.
        words = pc.ascii_split_whitespace(pa.array([text.lower()])).flatten()
        pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(words, pattern, r"\0 ")).flatten()
        held = pieces.filter(pc.not_equal(pieces, "")).dictionary_encode()
        ids = merges.encode_to_numpy(_joined(held.dictionary, " "), disallowed_special=())
        return _lists(ids, np.diff(np.flatnonzero(closing[ids]), prepend=-1)).take(held.indices).flatten().to_numpy()

    return encode


def word_encoder(tokenizer_json: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their token ids, each followed by the end of the document.

    The tokenizer must treat white space only as a border between words (it
    drops it and never merges across it). Then a text's ids are those of its words
    in turn, and each different word of the texts is encoded once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)

    latin_ids_of = latin_encoder(tokenizer)
    border = ids_of(BORDER)[0]

    def each(words: pa.Array, ids_of: Callable[[str], np.ndarray], at_once: int) -> pa.ListArray:
        # Many words in one call, told apart by a mark that none of them contains.
        parts = [_joined(words[at : at + at_once], f" {BORDER} ") for at in range(0, len(words), at_once)]
        ids = np.concatenate([np.zeros(0, ID_TYPE), *map(ids_of, parts)])
        marks = np.flatnonzero(ids == border)
        return _lists(np.delete(ids, marks), np.diff(marks, prepend=-1) - 1)

    def each_alone(words: pa.Array) -> pa.ListArray:
        found = [ids_of(word) for word in words.to_pylist()]
        return _lists(np.concatenate([np.zeros(0, ID_TYPE), *found]), [len(ids) for ids in found])

    def each_of_all(words: pa.Array) -> pa.ListArray:
        latin = pc.match_substring_regex(words, f"^{LATIN}$").to_numpy(zero_copy_only=False)
        marked = pc.match_substring(words, BORDER).to_numpy(zero_copy_only=False)
        kind = np.where(marked, 2, latin & (latin_ids_of is not None))
        other, latin, marked = [words.filter(pa.array(kind == n)) for n in range(3)]
        found = [each(other, ids_of, WORDS_AT_ONCE), each(latin, latin_ids_of, len(words) or 1), each_alone(marked)]
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.argsort(kind, kind="stable"))))

    def encode(texts: list[str]) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        held = words.flatten().dictionary_encode()
        found = each_of_all(held.dictionary).take(held.indices)
        ids, ends = found.values.to_numpy(), found.offsets.take(words.offsets).to_pylist()
        return [np.append(ids[a:b], np.array(END_OF_DOCUMENT, ID_TYPE)) for a, b in zip(ends, ends[1:])]

    return encode


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of bounded text, as the ids and their copies take several times its memory."""
    size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = np.flatnonzero(np.diff(size // BYTES_AT_ONCE, prepend=0))
    for start, end in zip([0, *borders], [*borders, batch.num_rows]):
        if start < end:
            yield batch.slice(start, end - start)


def _cut(tokenizer_json):
    """A task function: whole windows of long documents as finished pieces, and each document's rest with its ids.

    The rest of a long document has the token counts of its whole text in ``bag``.
    Its last row (``start`` -1) holds what the corpus statistics need: how many
    of the task's documents contain each token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json.value)
        counts = np.zeros(0, np.int64)
        docs = tokens = 0
        for batch in (part for batch in batches for part in _parts(batch)):
            rows, start, length, crc, total, held, bags = [], [], [], [], [], [], []
            for i, ids in enumerate(encode([text or "" for text in batch.column(1).to_pylist()])):
                present, times = _distinct(ids)
                if present[-1] >= len(counts):
                    counts = np.append(counts, np.zeros(int(present[-1]) + 1 - len(counts), np.int64))
                counts[present] += 1
                docs, tokens = docs + 1, tokens + len(ids)
                for at in range(0, len(ids), WINDOW):
                    part = ids[at : at + WINDOW]
                    whole = len(part) == WINDOW
                    rows.append(i)
                    start.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()) if whole else None)
                    total.append(len(ids))
                    held.append(_stored(part))
                    bags.append(np.stack([present, times]).astype(ID_TYPE).tobytes() if at and not whole else None)
            yield _pieces(batch.column(0).take(pa.array(rows, pa.int64())), start, length, crc, total, held, bags)
        if docs:
            yield _pieces(pa.array([None], pa.int64()), [-1], [docs], [None], [tokens], [counts.tobytes()], [None])

    return run


def _pieces(doc: pa.Array, *columns: list) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()] * 2
    return pa.RecordBatch.from_arrays(
        [doc, *[pa.array(column, kind) for column, kind in zip(columns, kinds)]],
        names=["doc", "start", "length", "ids_crc32", "doc_tokens", "ids", "bag"],
    )


def _stored(ids: np.ndarray) -> bytes:
    """Ids in as few bytes each as the largest needs; the first byte says how many."""
    return b"2" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"4" + ids.tobytes()


def _loaded(held: bytes) -> np.ndarray:
    return np.frombuffer(held, f"<u{held[:1].decode()}", offset=1).astype(ID_TYPE)


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in order, and how often each occurs."""
    ids = np.sort(ids.astype("<u2") if ids.max() < 1 << 16 else ids, kind="stable")  # much faster for two bytes
    borders = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]])
    return ids[borders[:-1]].astype(ID_TYPE), borders[1:] - borders[:-1]


def _counted(ids: bytes, bag: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens of a piece's whole document, and how often each occurs."""
    if bag is None:
        return _distinct(_loaded(ids))
    token, times = np.frombuffer(bag, ID_TYPE).reshape(2, -1)
    return token, times.astype(np.int64)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each token; -1 stands for all documents and -2 for all tokens."""
    for batch in batches:
        for docs, tokens, held in zip(*[column.to_pylist() for column in batch.columns]):
            counts = np.frombuffer(held, np.int64)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, [-1, -2])), pa.array(np.append(counts[found], [docs, tokens]))],
                names=["token", "total"],
            )


def _bm25(weight: np.ndarray, times: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return weight * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))


class Neighbours:
    """Inverted index of some documents' tokens, given with their counts, with BM25 weights."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray, mean_length: float):
        self.tokens = [token for token, _ in texts]
        doc = np.repeat(np.arange(len(texts)), [len(token) for token in self.tokens])
        token, times = np.concatenate(self.tokens), np.concatenate([times for _, times in texts])
        score = _bm25(weight[token], times, np.bincount(doc, weights=times)[doc], mean_length)
        order = np.argsort(token, kind="stable")
        self.docs, self.scores = doc[order], score[order]
        self.starts = np.searchsorted(token[order], np.arange(len(weight) + 1))

    def likeness(self, tokens: np.ndarray) -> np.ndarray:
        """Each document's score for the given tokens."""
        begin, size = self.starts[tokens], self.starts[tokens + 1] - self.starts[tokens]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.docs[at], weights=self.scores[at], minlength=len(self.tokens))

    def ranked(self, seed: int) -> np.ndarray:
        """All documents by their score for the seed's tokens, best first."""
        return np.argsort(-self.likeness(self.tokens[seed]), kind="stable")


class Leaders:
    """Sampled documents in an order in which each resembles the one before."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray, mean_length: float):
        self.index, self.weight, self.mean_length = Neighbours(texts, weight, mean_length), weight, mean_length
        self.place = np.full(len(texts), -1)
        at = 0
        for place in range(len(texts)):
            self.place[at] = place
            left = (ranked := self.index.ranked(at))[self.place[ranked] < 0]
            at = left[0] if len(left) else at

    def key(self, token: np.ndarray, times: np.ndarray) -> int:
        """A number that is close for documents with the same leaders."""
        score = _bm25(self.weight[token], times, times.sum(), self.mean_length)
        likeness = self.index.likeness(token[np.argsort(-score, kind="stable")[:GROUP_TOKENS]])
        key = 0
        for _ in range(GROUP_DEPTH):
            best = int(likeness.argmax())
            key = key << LEADER_BITS | int(self.place[best])
            likeness[best] = -1
        return key << TIE_BITS


def _held(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes | None]]:
    return zip(batch.column("ids").to_pylist(), batch.column("bag").to_pylist(), strict=True)


def _keyed(leaders):
    """A task function: the leaders' keys of some documents, and their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [leaders.value.key(*_counted(*held)) for held in _held(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("length")], names=["key", "size"])

    return run


def _dealt(leaders, borders):
    """A task function: adds each document's ``shard``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ties = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            keys = np.array([leaders.value.key(*_counted(*held)) for held in _held(batch)], np.int64)
            keys += ties.integers(1 << TIE_BITS, size=len(keys))
            shard = np.searchsorted(borders.value, keys, side="right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard, pa.int32())], names=[*batch.schema.names, "shard"]
            )

    return run


def _in_shards(rests: DataFrame, weight: np.ndarray, mean_length: float) -> DataFrame:
    """``rests`` with one shard in each partition."""
    count, tokens = rests.agg(F.count("*"), F.sum("length")).first()
    shards = -(-(tokens or 0) // SHARD_TOKENS)
    if shards <= 1:
        return rests.repartition(1)
    context = rests.sparkSession.sparkContext
    sample = rests.select("ids", "bag").sample(min(1.0, LEADERS / count), seed=1).collect()
    leaders = context.broadcast(Leaders([_counted(*row) for row in sample], weight, mean_length))
    # Two numbers for each sampled document.
    some = rests.select("length", "ids", "bag").sample(min(1.0, DEALT * shards / count), seed=2)
    keys = some.mapInArrow(releasing(_keyed(leaders)), "key bigint, size bigint").toPandas()
    keys["key"] += np.random.default_rng(0).integers(1 << TIE_BITS, size=len(keys))
    keys = keys.sort_values("key")
    total = keys["size"].cumsum().to_numpy()
    cuts = np.searchsorted(total, total[-1] * np.arange(1, shards) / shards)
    borders = context.broadcast(keys["key"].to_numpy()[cuts])
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rests.schema)
    dealt = rests.mapInArrow(releasing(_dealt(leaders, borders)), f"{fields}, shard int")
    return dealt.repartitionById(shards, "shard").drop("shard")


def fill_windows(lengths: np.ndarray, ranked: Callable[[int], np.ndarray]) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, first token, tokens); every token lies in exactly one."""
    left = lengths.copy()
    for seed in np.argsort(-lengths, kind="stable"):
        while left[seed]:
            order = np.concatenate([[seed], (found := ranked(seed))[found != seed]])
            order = order[left[order] > 0]
            window, room, at = [], WINDOW, 0
            while room and len(fits := np.flatnonzero(left[order[at:]] <= room)):
                at += fits[0]
                doc = order[at]
                window.append((int(doc), int(lengths[doc] - left[doc]), int(left[doc])))
                room, left[doc], at = room - left[doc], 0, at + 1
            if room and len(order := order[left[order] > 0]):
                # None of the others fits: the most similar one is cut.
                doc = order[0]
                window.append((int(doc), int(lengths[doc] - left[doc]), int(room)))
                left[doc] -= room
            yield window


def _placed(pieces: pd.DataFrame, ids: list[np.ndarray]) -> pa.RecordBatch:
    """Pieces with their places in windows, and their ids."""
    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
    return pa.RecordBatch.from_arrays([*[pa.array(pieces[name], pa.int64()) for name in PLACED], lists], names=[*PLACED, "ids"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that fill a window alone."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECES_AT_ONCE):
            whole = batch.slice(at, PIECES_AT_ONCE).to_pandas()
            yield _placed(whole.assign(offset=0), [_loaded(held) for held in whole["ids"]])


def _pack(weight, mean_length: float):
    """A task function: the windows of one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.to_pandas() for batch in batches if batch.num_rows]
        if not held:
            return
        rest = pd.concat(held).sort_values(["doc", "start"], ignore_index=True)
        texts = [_loaded(ids) for ids in rest["ids"]]
        counted = [_counted(*held) for held in zip(rest["ids"], rest["bag"], strict=True)]
        index = Neighbours(counted, weight.value, mean_length)
        pieces, ids = [], []
        first_window = TaskContext.get().partitionId() << 32
        for number, window in enumerate(fill_windows(rest["length"].to_numpy(), index.ranked), first_window):
            offset = 0
            for doc, first, size in window:
                ids.append(texts[doc][first : first + size])
                pieces.append((doc, first, size, zlib.crc32(ids[-1]), number, offset))
                offset += size
        cut = pd.DataFrame(pieces, columns=["row", "first", "length", "ids_crc32", "sequence_id", "offset"])
        source = rest.loc[cut["row"]].reset_index(drop=True)
        yield _placed(
            cut.assign(doc=source["doc"], start=source["start"] + cut["first"], doc_tokens=source["doc_tokens"]), ids
        )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents placed in windows of at most ``WINDOW`` tokens.

    Returns ``id_col``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens`` (with the end mark), ``sequence_id``, ``offset`` (the
    piece's place in its window) and ``ids`` (an array). Every token of every document lies in exactly one piece.

    Null and empty texts are one end mark. Rows that repeat an id are packed one
    by one. Ids must be whole numbers and not null. An empty table gives an empty
    result. Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = context.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    # Encoding is the dear part, so its result is kept; what follows reads it twice.
    cut = materialised(
        texts.mapInArrow(
            releasing(_cut(tokenizer)),
            "doc bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary, bag binary",
        ),
        "packing",
    )
    # One row for each token of the vocabulary.
    counts = (
        cut.where("start < 0")
        .select("length", "doc_tokens", "ids")
        .mapInArrow(releasing(_token_counts), "token bigint, total bigint")
        .groupBy("token")
        .agg(F.sum("total").alias("total"))
        .toPandas()
        .set_index("token")["total"]
    )
    total, tokens = int(counts.get(-1, 0)), int(counts.get(-2, 0))
    held = counts[counts.index >= 0]
    in_docs = np.zeros(int(held.index.max()) + 1 if len(held) else 1)
    in_docs[held.index] = held
    weight = context.broadcast(np.log(1 + (total - in_docs + 0.5) / (in_docs + 0.5)))
    mean_length = max(1.0, tokens / max(1, total))
    placed = ", ".join(f"{name} bigint" for name in PLACED) + ", ids array<int>"
    rests = cut.where((F.col("start") >= 0) & (F.col("length") < WINDOW))
    packed = _in_shards(rests, weight.value, mean_length).mapInArrow(
        releasing(_pack(weight, mean_length)), placed
    )
    # Numbers below zero, as the shards' windows count from zero.
    whole = (
        cut.where((F.col("start") >= 0) & (F.col("length") == WINDOW))
        .drop("bag")
        .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
        .mapInArrow(releasing(_whole), placed)
    )
    return packed.unionByName(whole).withColumnRenamed("doc", id_col)


def ids_digest(ids: pa.Array) -> pa.Array:
    """CRC-32 of each array of ids as little-endian unsigned 32-bit numbers."""
    held, ends = ids.values.to_numpy().astype(ID_TYPE, copy=False), ids.offsets.to_pylist()
    return pa.array([zlib.crc32(held[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
