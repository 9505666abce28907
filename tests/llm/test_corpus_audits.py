"""Benchmark passages, source divergence and shared beginnings against brute force. All texts are made up."""

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile.llm import decontaminate, divergence, prefix_trie

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- passages


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_passages(text, items, window=10):
    words, hit, found = benchmark_words(text), set(), set()
    for item, said in items:
        said = benchmark_words(said)
        for i in range(max(1, len(said) - window + 1) if said else 0):
            part = said[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark_rows():
    rng = random.Random(3)
    words = [rng.choice("abcé") + str(i % 7) + "ß" * (i % 2) for i in range(30)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 9, 10, 11, 40])))) for i in range(12)]
    items += [(100, None), (101, ""), (102, "?!"), (2, items[2][1]), (103, items[4][1])]
    texts = [None, "", " - ", "Ünknown WORDS only"]
    for _ in range(120):
        text = rng.choices(words, k=rng.randrange(0, 30))
        for _ in range(rng.randrange(3)):
            said = rng.choice(items[:12])[1].split()
            start = rng.randrange(len(said))
            text[5:5] = said[start : start + rng.randrange(5, 25)]
        texts.append(rng.choice([" ", "\n\n", " — ", ", "]).join(text).translate(UPPER))
    return items, texts + texts[-3:]


@pytest.mark.parametrize("part_letters", [decontaminate.PART_LETTERS, 400])
def test_passages_match_brute_force(spark, benchmark_rows, part_letters):
    items, texts = benchmark_rows
    docs = spark.createDataFrame(
        [(i, t, [i], "x") for i, t in enumerate(texts)], "doc_id int, text string, items array<int>, passages string"
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_passages(docs, benchmark, part_letters=part_letters)
    rows = found.withColumn("n_hit", decontaminate.words_hit()).collect()
    assert len(rows) == len(texts)
    some = 0
    for row in rows:
        n_words, n_hit, held = brute_passages(row.text, items)
        assert (row.found.n_words, row.n_hit, list(row.found["items"])) == (n_words, n_hit, held), row.text
        for passage in row.found.passages:
            part = benchmark_words(row.text[passage.start : passage.end])
            assert part == benchmark_words(row.text)[passage.first_word : passage.first_word + passage.words]
            some += 1
    assert some > 10
    clean = decontaminate.drop_contaminated(docs, benchmark, part_letters=part_letters)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows if not r.n_hit}


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id int, text string")
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_passages(docs, nothing).first().found.passages == []
    some = spark.createDataFrame([(1, "two")], "item_id bigint, text string")
    assert decontaminate.find_passages(docs.limit(0), some).count() == 0


def test_every_byte_is_in_a_word_or_between_words():
    text = b"".join(b"x%cY " % byte for byte in range(256)) + bytes(range(256))
    assert decontaminate.words_of(text) == decontaminate.WORD.findall(text.lower())
    assert decontaminate.words_of(b"") == decontaminate.words_of(b" \n\x00\x1f-") == []


def test_benchmark_words_that_share_a_symbol_are_told_apart():
    said = [f"w{i}" for i in range(3 * 64)]
    shared = decontaminate.window_automaton([("1", " ".join(said).encode()), ("2", b"alone"), (None, b"w9 w9")])
    assert len(set(shared[0].values())) == 64
    # The same symbols as the item's first twelve words, but every other word is another one.
    alike = [said[i + 64 * (i % 2)] for i in range(12)]
    text = " ".join([*alike, "new", *said[3:15], "new", "w9", "W9", "Alone"]).encode()
    found = decontaminate.search(text, *shared)
    assert [(p["first_word"], p["words"]) for p in found["passages"]] == [(13, 12), (26, 3)]
    assert (found["n_words"], found["items"]) == (29, ["1", "2"])


# -------------------------------------------------------------- divergence


def brute_divergence(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in docs.items()}

    def shares(count, terms):
        total = sum(count[t] for t in terms)
        return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

    out = []
    for lang, source in groups:
        terms = kept.get(lang, [])
        p = shares(counts[lang, source], terms)
        pairs = []
        for other in {s for g, s in groups if g == lang and s != source}:
            q = shares(counts[lang, other], terms)
            pairs.append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms), other.encode()))
        everywhere = sum((counts[g] for g in groups if g[0] == lang), Counter())
        q = shares(everywhere, terms)
        mine = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in terms if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(mine)[:top])):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def spoken():
    """Texts of made-up words from several sources, one of which writes a third of them."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 5))) for _ in range(80)]
    rows = [(None, None, None), ("en", "silent", "..."), ("xx", "alone", "Word"), ("yy", None, "word word"), ("yy", "", "")]
    for _ in range(150):
        source = rng.choice(["a", "a", "b", "c", None, "É"])
        text = " ".join(rng.choices(words[10 * (source == "b") :], k=rng.randrange(0, 40)))
        rows.append((rng.choice(["en", "en", "fr"]), source, text.upper() if source == "c" else text))
    return rows + rows[-4:]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.pmod(F.xxhash64(term), F.lit(40))], ids=["distinct", "shared"])
def test_divergence_matches_brute_force(spark, spoken, digest):
    docs = spark.createDataFrame([(*r, 1) for r in spoken], "lang string, source string, text string, digest int")
    got = divergence.compare_sources(docs, least=5, top=7, digest=digest)
    assert sorted(map(tuple, got.collect())) == brute_divergence(spoken, 5, 7)


def test_divergence_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.compare_sources(docs).count() == 0


# -------------------------------------------------------------------- trie


def brute_nodes(turns, more=()):
    held = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            held.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in held.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        out.append(
            (
                min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                sha(",".join(map(str, ends))),
            )
        )
    return sorted(out)


def made_up_turns(n=120):
    rng = random.Random(11)
    rows = [(None, 1, "user", "lost"), (0, None, None, None), (0, 1, "user", ""), (1, 3, "user", "é"), (1, 3, "bot", "é")]
    for conv in range(2, n):
        if conv % 3 == 0:  # a third of the conversations are alike
            rows += [(conv, i, "user", "same") for i in range(4)]
        else:
            rows += [(conv, i, rng.choice(["user", "bot"]), rng.choice(["a", "bé", ""])) for i in range(rng.randrange(1, 7))]
    rows += [(500, i, "user", f"long {i}") for i in range(60)]
    return rows + rows[-2:]


@pytest.mark.parametrize("shard_bytes", [prefix_trie.SHARD_BYTES, 900, 1])
def test_nodes_match_brute_force(spark, shard_bytes):
    turns = made_up_turns()
    given = spark.createDataFrame(
        [(*t, "x", "y") for t in turns], "conv_id bigint, turn bigint, role string, text string, path string, node string"
    )
    got = prefix_trie.prefix_nodes(given, spark.createDataFrame([(900,), (2,)], "conv_id bigint"), shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == brute_nodes(turns, more=[900])


def test_nodes_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_nodes(turns).count() == 0


def test_ids_of_a_common_conversation_are_hashed_in_order(spark):
    turns = spark.range(0, 20_000, 3).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"),
                                             F.lit("user").alias("role"), F.lit("hi").alias("text"))
    leaf = prefix_trie.prefix_nodes(turns).where("depth = 1").first()
    assert leaf.n_convs == math.ceil(20_000 / 3)
    assert leaf.ends_sha256 == sha(",".join(map(str, range(0, 20_000, 3))))
