"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

A model that has seen a test question scores too well on it. Every run of
``WINDOW`` consecutive words of a benchmark item is a pattern. The automaton
works on words instead of letters: each word of the benchmark is one symbol and
all other words are a single one, so a document is read once, a step a word,
however many patterns there are. A step takes longer the more symbols can come
next, so the words of the benchmark share a few symbols, and what the automaton
finds counts if its words are those of a window. That is mapped back to places
in the original text.

Words are runs of letters, digits and non-ASCII characters; A-Z count as lower
case. Both texts are handled as UTF-8, where that is a matter of single bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import materialised

WINDOW = 10
# Letters of benchmark text in one automaton, which takes about 200 MB in each
# Python worker. A larger benchmark is divided, and the documents are read once
# for each part of it.
PART_LETTERS = 2_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Every byte in lower case, or a space if it is in no word.
SPACED = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
OTHER_WORD = "\x01"
SYMBOLS = 64  # shared by the words of the benchmark
FOUND = (
    "struct<n_words: bigint, items: array<string>, "
    "passages: array<struct<first_word: bigint, words: bigint, start: bigint, end: bigint>>>"
)
FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("passages", pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "words", "start", "end")]))),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(SPACED).split()


def window_automaton(items: list[tuple[str | None, bytes]], window: int = WINDOW):
    """The symbol of each benchmark word, the items of each window, and an automaton over all windows.

    An item of fewer words than a window is one window, and one without words has none.
    """
    symbols: dict[bytes, str] = {}
    held: dict[bytes, set[str]] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for item, text in items:
        words = words_of(text)
        for word in words:
            if word not in symbols:
                symbols[word] = chr(len(symbols) % SYMBOLS + 2)
        line = "".join(map(symbols.__getitem__, words))
        for start in range(max(1, len(line) - window + 1) if line else 0):
            automaton.add_word(line[start : start + window])
            held.setdefault(b" ".join(words[start : start + window]), set()).update([] if item is None else [item])
    automaton.make_automaton()
    return symbols, {said: tuple(names) for said, names in held.items()}, automaton


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges (first, end) in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def search(
    text: bytes, symbols: dict[bytes, str], windows: dict[bytes, tuple[str, ...]], automaton, before: dict | None = None
) -> dict:
    """The passages and items in ``text``, added to what an earlier part of the benchmark found."""
    words = words_of(text)
    known, ranges, items = symbols.get, [], set()
    if len(automaton):
        for last, length in automaton.iter("".join([known(word, OTHER_WORD) for word in words])):
            first, end = last + 1 - length, last + 1
            names = windows.get(b" ".join(words[first:end]))
            if names is not None:
                ranges.append((first, end))
                items.update(names)
    if before:
        ranges += [(p["first_word"], p["first_word"] + p["words"]) for p in before["passages"]]
        items.update(before["items"])
    passages = []
    if ranges:
        places = [match.span() for match in WORD.finditer(text.lower())]
        letters = read = 0
        for first, end in joined(ranges):
            start, stop = places[first][0], places[end - 1][1]
            begin = letters + len(text[read:start].decode())
            letters, read = begin + len(text[start:stop].decode()), stop
            passages.append({"first_word": first, "words": end - first, "start": begin, "end": letters})
    return {"n_words": len(words), "items": sorted(items), "passages": passages}


def _searcher(shared) -> Callable:
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        symbols, windows, automaton = shared.value
        found = [
            search(text.as_py() or b"", symbols, windows, automaton, earlier.as_py())
            for text, earlier in zip(texts, before, strict=True)
        ]
        return pa.array(found, FOUND_TYPE)

    return F.arrow_udf(find, FOUND)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW,
    part_letters: int = PART_LETTERS, as_col: str = "found",
) -> DataFrame:
    """``docs`` with ``as_col``: the number of words, the benchmark items and the passages of each text.

    A passage is a stretch of words inside occurrences of benchmark windows, with
    its first word, number of words, and start and end in characters of the
    original text. ``items`` are the ids, as sorted strings, of the items with a
    window in the text.

    A null text has no words. Benchmark rows that share an id are one item; a row
    without an id marks passages but is not listed; without any benchmark nothing
    is found. Repeated documents are handled one by one, and an empty table stays
    empty. Other columns are kept as they are.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    ).distinct()
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(letters / part_letters))
    out = docs.withColumn(as_col, F.lit(None).cast(FOUND))
    for part in range(parts):
        # At most about part_letters letters come to the driver at a time.
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(window_automaton([(r.item, bytes(r.text)) for r in rows], window))
        find = _searcher(shared)
        out = out.withColumn(as_col, find(F.col(text_col).cast("binary"), F.col(as_col)))
        if part + 1 < parts:
            out = materialised(out, "decontaminate")
    return out


def words_hit(found: str = "found"):
    """The number of words inside benchmark passages."""
    return F.aggregate(F.col(found)["passages"], F.lit(0).cast("bigint"), lambda total, p: total + p["words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, in their own columns."""
    found = find_passages(docs, benchmark, as_col="_found", **options)
    return found.where(F.size("_found.passages") == 0).drop("_found")
