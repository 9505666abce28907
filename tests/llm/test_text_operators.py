"""Text operators against brute force, round trips and held-out labels, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from turnstile.llm import chat, cover_tree, exact_dedup, mixing, ngram_join, packing, quality, queries, toxicity, warc
from turnstile.llm.components import connected_components

# "row", "size" and "slice" are also names that operators use inside.
SCHEMA = "doc_id bigint, text string, source string, row string, size string, slice string"


def lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies of three originals, and null, empty, short and long ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    out = [None, "", " \t", "One", "one", "Two words", "É é", "x " * 30_000]
    for _ in range(3):
        original = rng.choices(words, k=120)
        out += [" ".join(original), " ".join(original).upper()]
        for edits in (1, 2, 3, 4, 8, 20):
            near = list(original)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append(" ".join(near))
    return out + [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "r", None, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    want = {(i, max(ids), len(ids)) for ids in groups.values() for i in ids}
    found = exact_dedup.mark_exact_duplicates(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == want
    left = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_exact_duplicates_are_found_by_a_crowded_filter(docs, monkeypatch):
    """With far too few slots every row may be repeated, and the result is the same."""
    want = {tuple(r) for r in exact_dedup.mark_exact_duplicates(docs).collect()}
    monkeypatch.setattr(exact_dedup, "MOST_BITS", 3)
    assert {tuple(r) for r in exact_dedup.mark_exact_duplicates(docs).collect()} == want
    assert exact_dedup.filter_bits(10**12) == 3


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_mix_meets_its_targets(docs, texts):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == len(texts)
    assert (found["taken"] <= 2 * found["size"]).all()
    assert found["position"].is_monotonic_increasing
    by_source = found.assign(source=found["doc_id"] % 4).groupby("source")
    assert (abs(by_source["taken"].sum() - by_source["target"].first()) <= 1).all()
    assert by_source["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())
    assert mixing.curriculum(docs).columns == docs.columns


def test_packed_pieces_are_the_documents(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).toPandas().sort_values(["doc_id", "start"])
    for doc, pieces in found.groupby("doc_id"):
        ids = np.concatenate(list(pieces["ids"]))
        assert list(ids) == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert [zlib.crc32(np.array(p, "<u4").tobytes()) for p in pieces["ids"]] == list(pieces["ids_crc32"])
    windows = found.sort_values("offset").groupby("sequence_id")["length"]
    assert set(found["doc_id"]) == set(range(len(texts))) and windows.sum().max() <= 4096


def test_packing_query_digests_the_ids_of_the_operator(spark, docs, monkeypatch):
    """The operator's result is replaced by a made-up row whose own digest is wrong."""
    row = [(1, 0, 2, 7, 2, 0, 0, [5, 2])]
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    monkeypatch.setattr(queries, "read_table", lambda *_: docs)
    monkeypatch.setattr(packing, "pack_documents", lambda *_: spark.createDataFrame(row, columns))
    (found,) = queries.packed_documents(spark, "", "").collect()
    assert found.ids_crc32 == zlib.crc32(np.array([5, 2], "<u4").tobytes()) and "ids" not in found


def test_related_documents_share_windows_in_a_corpus_of_many_shards(spark, monkeypatch):
    """Made-up texts of 60 subjects, each with some words of its own among words that all share."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(1300)]
    rows = [(i, " ".join(rng.choices(words[:100], k=60) + rng.choices(words[100 + i % 60 * 20 :][:20], k=40))) for i in range(1800)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    subjects = found.assign(subject=found["doc_id"] % 60).groupby("sequence_id")["subject"]
    assert len(found) > 1800 and found["length"].sum() > 10 * packing.SHARD_TOKENS
    assert subjects.agg(lambda held: held.value_counts().iloc[0] / len(held)).mean() > 0.6


def test_long_documents_find_neighbours_by_their_whole_text(spark):
    """Made-up texts: long ones that end in the same few words, and a short one for each long one's subject."""
    rng = random.Random(9)
    words = [["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(30)] for _ in range(12)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    rows = []
    for i, own in enumerate(words):
        ids = 0
        text = []
        while ids < packing.WINDOW - 20:
            text.append(rng.choice(own))
            ids += len(tokenizer.encode(text[-1], add_special_tokens=False).ids)
        rows += [(i, " ".join(text + ["the end"] * 1000)), (100 + i, " ".join(rng.choices(own, k=700)))]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    windows = found[found["length"] < packing.WINDOW].groupby("sequence_id")["doc_id"].agg(set)
    assert sum(any({i, 100 + i} <= held for held in windows) for i in range(12)) >= 9


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [*base, *(base[:20] + rng.normal(scale=0.06, size=(20, 8))), base[0], base[0]]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] * 8, 0), (93, rows[0][1], None)]
    found = cover_tree.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    unit = np.float32(np.array(vectors)).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    links = {r.vec_id: r.n_links for r in found.collect()}
    assert links == {**dict(enumerate(linked.sum(axis=1).tolist())), 90: 0, 91: 0, 92: 0, 93: 0}


def test_archives_give_back_their_pages(spark):
    # Made-up pages, some of them equal.
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 3_000_000, "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    written, folder = warc.archive_pages(pages)
    index = warc.normalise_archives(written, f"{folder}/whole", f"{folder}/records")
    found = {r.page_id: r for r in warc.read_records(index, f"{folder}/records").collect()}
    assert {i: r.refers_to for i, r in found.items()} == {0: None, 1: 0, 2: None, 3: 2, 4: None, 5: None}
    for i, r in found.items():
        assert r.payload_bytes == len((html[i] or "").encode())
        assert r.refers_to is not None or bytes(r.payload) == (html[i] or "").encode()


def test_neighbours_of_near_duplicates_share_as_much_as_a_link_takes(spark):
    """Documents 1 and 2 share three rare shingles, 2 and 3 only one; six share a common one, which is too few."""
    rows = [(d, 60, s) for d, held in {1: (1, 2, 3), 2: (1, 2, 3, 4), 3: (4,)}.items() for s in held]
    rows += [(d, 60 + d, 9) for d in range(11, 17)] + [(17, 200, 9)]
    pairs = ngram_join._neighbours(spark.createDataFrame(rows, "rep long, size int, shingle long"), 75).collect()
    assert sorted((r.rep, r.previous) for r in pairs) == [(2, 1)]


def test_common_shingles_connect_only_documents_with_enough_of_them(spark):
    """Documents of 60 shingles must share three: 1 to 6 have three common ones, 11 to 16 one, 21 and 22 also two rare ones."""
    rows = [(d, 60, s) for d in range(1, 7) for s in (1, 2, 3)] + [(d, 60, 9) for d in [*range(11, 17), 21, 22]]
    rows += [(d, 60, s) for d in (21, 22) for s in (7, 8)]
    pairs = ngram_join._neighbours(spark.createDataFrame(rows, "rep long, size int, shingle long"), 75).collect()
    assert sorted((r.rep, r.previous) for r in pairs) == [*[(d, d - 1) for d in range(2, 7)], (22, 21)]


def test_links_join_up_across_and_within_tasks(spark):
    """A long chain in random order, a ring, a repeat, a link to oneself and one to null."""
    chain = [(i, i + 1) for i in range(100, 400)]
    random.Random(5).shuffle(chain)
    links = [*chain, (7, 8), (9, 8), (9, 7), (9, 7), (5, 5), (6, None)]
    for parts in (1, 13):
        found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(parts)).collect()
        assert sorted(found) == [(7, 7), (8, 7), (9, 7), *[(i, 100) for i in range(100, 401)]]


@pytest.mark.parametrize(
    ("roles", "plan"),
    [("sua", "snunan"), ("uua", "unuman"), ("asu", None), ("xa", "unan"), ("a", "ai"), ("", "")],
)
def test_role_repair(roles, plan):
    found = chat.repair_roles(roles)
    assert len(found) == 2 * len(roles)
    assert plan is None or found == plan


def test_long_conversations_render_in_parts(spark):
    said = [(1, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(1100)] + [(None, None, None, None)]
    found = chat.format_chats(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    text = "".join(r.text for r in found.where("conv_id = 1").orderBy("part").collect())
    assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(1100)]
    assert text.count("<|end|>") == 1100


def test_parts_of_long_conversations_are_repaired_at_least_cost(spark, monkeypatch):
    """Made-up turns: many in random order of roles, and as many without a number."""
    monkeypatch.setattr(chat, "PART_TURNS", 6)
    rng = random.Random(11)
    roles = {conv: rng.choices("sua", k=size) for conv, size in ((1, 250), (None, 40), (3, 5), (4, 6), (5, 7))}
    said = [(conv, i, chat.ROLES[r], f"t{i}") for conv, held in roles.items() for i, r in enumerate(held)]
    said += [(6, None, "user", "same")] * 50
    roles[6] = "u" * 50
    found = chat.format_chats(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert max(r.turns for r in found) == 6
    for conv, held in roles.items():
        parts = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.part)
        assert [r.part for r in parts] == list(range(-(-len(held) // 6)))
        plan = chat.repair_roles("".join(held))
        least = plan[1::2].count("m") + 2 * plan[1::2].count("i") + 3 * sum(a != b for a, b in zip(plan[::2], held))
        assert sum(r.merged + 2 * r.inserted + 3 * r.relabelled for r in parts) == least
        text = "".join(r.text for r in parts)
        order = "".join(name[0] for name in re.findall(r"<\|(system|user|assistant)\|>", text))
        assert re.fullmatch("s?(ua)*u?", order) and text.count("<|end|>") == len(order)
        assert conv == 6 or re.findall(r"t\d+", text) == [f"t{i}" for i in range(len(held))]


@pytest.mark.parametrize(("fit", "column"), [(toxicity.fit_toxicity, "toxic"), (quality.fit_quality, "quality")])
def test_classifiers_on_held_out_labels(data_root, fit, column):
    base = os.path.join(data_root, "sf0.1")
    rows = pd.read_parquet(f"{base}/documents.parquet", columns=["doc_id", "text"]).merge(
        pd.read_parquet(f"{base}/labels.parquet"), on="doc_id"
    )
    rows = rows.dropna(subset=["text"]).assign(label=lambda r: r[column])
    held = rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    sample = rows[~held].groupby("label").head(800).reset_index(drop=True)
    scores = fit(sample).scorer()(list(rows[held]["text"]))
    truth = rows[held]["label"].to_numpy() == 1
    ahead = (scores[truth][:, None] > scores[~truth]).mean() + 0.5 * (scores[truth][:, None] == scores[~truth]).mean()
    assert ahead > 0.85


def test_words_encoded_apart_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.word_encoder(file.read())
    tokenizer = packing.Tokenizer.from_file(path)
    rng = random.Random(3)
    # Made-up fragments: marks of the tokenizer, odd white space, letters whose case or accents change their form.
    parts = ["don't", "IT'S", "<|endoftext|>", "<|EndOfText|>", "|", "a|b", "\x1c", "\x85", "\xa0", "J\u030c", "\u03a3",
             "\u0130", "\u00bd", "5,6", "!'s", "\x00", "\x7f", "\u0308a", "\u65e5\u672c", "</w>", "the", "\n", "_", "...", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT], text


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation(monkeypatch):
    seen = []

    class Recorder(packing.tiktoken.Encoding):
        def encode_to_numpy(self, text, **options):
            seen.extend(text.split())
            return super().encode_to_numpy(text, **options)

    monkeypatch.setattr(packing.tiktoken, "Encoding", Recorder)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packing.word_encoder(file.read())(["Store, store; STORE! (stores)", "the Élan, élan."])
    assert {"store", "stores", "élan"} <= set(seen) and len(seen) == len(set(seen))


def test_texts_are_encoded_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 10)
    texts = ["a" * 25, None, "b" * 4, "", "c" * 4, "d" * 4, "e" * 9]
    parts = [part.column("text").to_pylist() for part in packing._parts(pa.RecordBatch.from_pydict({"text": texts}))]
    assert parts == [texts[:4], texts[4:6], texts[6:]]
    assert not list(packing._parts(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})))


def test_latin_words_get_the_same_ids_in_the_faster_way():
    tokenizer = packing.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = packing.latin_encoder(tokenizer)
    rng = random.Random(5)
    # Made-up words of all characters up to the end of Latin Extended-A, and of common French syllables.
    letters = [chr(code) for code in range(0x21, 0x180)]
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(3000)]
    words += ["".join(rng.choices(["é", "elle", "ç", "que", "ÈRE", "ou", "ñ", "ß"], k=3)) for _ in range(1000)]
    latin = [word for word in letters + words if packing.is_latin(word)]
    assert sum(not word.isascii() for word in latin) > 2000
    for word in latin:
        assert encode(word).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
