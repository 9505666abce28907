"""Result rows of classifiers, joins, the mix and packing, and the corpus pipeline. All texts and labels are made up."""

import os
import random
import string
import zlib

import numpy as np
import pytest

import corpus_pipeline
from turnstile.llm import cover_tree, mixing, ngram_join, packing, quality, toxicity
from turnstile.llm.tables import materialised

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def components(n, linked):
    """Smallest reachable number for each of ``n`` nodes, comparing every pair."""
    lowest = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if c == high else c for c in lowest]
    return lowest


@pytest.fixture(scope="module")
def corpus():
    """(id, text, toxic) rows: ordinary prose, a quarter of it with invented insults."""
    rng = random.Random(21)
    ordinary = ["".join(rng.choices("abcdefghilmnoprst", k=rng.randrange(2, 9))) for _ in range(600)]
    insults = ["zwookrat", "quxfiend", "vyxgrub", "jukkwit"]
    rows = []
    for i in range(900):
        words, toxic = rng.choices(ordinary, k=rng.randrange(40, 160)), int(rng.random() < 0.25)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def labels(spark, corpus):
    return spark.createDataFrame(
        [(i, 1 - toxic, toxic) for i, _, toxic in corpus] + [(5000, None, None), (None, 1, 1)],
        "doc_id long, quality int, toxic int",
    )


@pytest.fixture(scope="module")
def documents(spark, corpus):
    rows = [(i, text, "en", "abc"[i % 3], len(text)) for i, text, _ in corpus]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.mark.parametrize(
    ("learn", "score", "least", "wanted"),
    [(toxicity.learn_toxicity, toxicity.score_toxicity, 0.5, 1), (quality.learn_quality, quality.score_quality, 0.3, 0)],
)
def test_scores_of_every_row(spark, corpus, documents, labels, learn, score, least, wanted):
    odd = [(2000, None, None, None, None), (2001, "", None, None, 0), (3, corpus[3][1], None, "c", None), (None, "abc", "en", "a", 3)]
    docs = documents.union(spark.createDataFrame(odd, DOCUMENTS))
    model = learn(docs, labels)
    found = score(docs, model).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i in [*range(900), 2000, 2001, 3, None])
    alone = model.scorer()
    texts = {i: text for i, text, _ in corpus} | {2000: "", 2001: "", None: "abc"}
    for row in found:
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)
        assert row.held_out == (row.doc_id is not None and held_out(row.doc_id))
        assert row.score == pytest.approx(alone([texts[row.doc_id]])[0], abs=1e-4)
    marked = {i for i, _, toxic in corpus if toxic}
    right = [(r.predicted == wanted) == (r.doc_id in marked) for r in found if r.held_out and r.doc_id < 900]
    assert len(right) > 100 and np.mean(right) > 0.9
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("fit", [(toxicity.learn_toxicity, toxicity.score_toxicity), (quality.learn_quality, quality.score_quality)])
def test_without_labels_every_text_scores_alike(documents, labels, fit):
    learn, score = fit
    found = score(documents, learn(documents, labels.limit(0))).select("score").distinct().collect()
    assert len(found) == 1


def test_vectors_of_a_label_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(50, 6))
    vectors = np.float32(np.concatenate([base, base + rng.normal(scale=0.08, size=base.shape), base[:5]])).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    lowest = components(len(unit), lambda a, b: linked[a, b])
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = cover_tree.near_duplicate_vectors(rows).collect()
    assert linked.sum() > 40
    assert {tuple(r) for r in found} == {(i, int(linked[i].sum()), lowest[i], lowest[i] == i) for i in range(len(unit))}
    assert cover_tree.near_duplicate_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [75, 25])
def test_neighbourhoods_of_many_tiles(spark, monkeypatch, percent):
    """Texts cut from one long text at different places: all share passages with others, only some enough to link."""
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 8)
    rng = random.Random(4)
    long = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(1500)]
    starts = [rng.randrange(1300) for _ in range(90)]
    texts = [long[start : start + rng.randrange(60, 140)] for start in starts]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    lowest = components(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs, percent).collect()}
    assert found == dict(enumerate(lowest)) and len(set(lowest)) < len(lowest)


def test_shares_that_the_join_cannot_find_are_refused(documents):
    for percent in (0, 24, 101):
        with pytest.raises(ValueError, match="percent"):
            ngram_join.near_duplicates(documents, percent)


def test_targets_follow_the_weights_of_the_sources(spark):
    sizes = {"Z": 400, "a": 3000, "b": 50, "é": 900, None: 700}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    rows = [(i, "word " * 10, source) for source, size in sizes.items() for i in range(size // 10)]
    docs = spark.createDataFrame([(i, text, source) for i, (_, text, source) in enumerate(rows)], "doc_id long, text string, source string")
    # Give every source its share, stop those above twice their size, and share what is left among the others.
    left, total, targets = dict(weights), 1.5 * sum(sizes.values()), {}
    while left:
        share = {s: total * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if share[s] > 2 * sizes[s]]
        for source in above or list(left):
            targets[source] = 2 * sizes[source] if above else share[source]
            total -= 2 * sizes[source] if above else 0
            del left[source]
    found = mixing.mix_sources(docs).toPandas()
    found["source"] = [rows[i][2] for i in found["doc_id"]]
    for source, part in found.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part["target"].tolist() == pytest.approx([targets[source]] * len(part))
        assert abs(part["taken"].sum() - targets[source]) <= 1


def check_windows(pieces):
    """Pieces follow each other without a gap in every window, and few places stay empty."""
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        ends = window["length"].cumsum()
        assert window["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= packing.WINDOW
    full = pieces["length"].sum() / packing.WINDOW
    assert pieces["sequence_id"].nunique() <= 1.05 * full + 1


def test_pipeline_removes_what_it_should_and_keeps_the_rest(spark, corpus, documents, labels, tmp_path):
    """Exact copies and near copies of clean texts are added; every stage gets what the one before kept."""
    marked = {i for i, _, toxic in corpus if toxic}
    clean = [i for i in range(900) if i not in marked]
    exact = {1000 + i: i for i in clean[:30]}
    near = {2000 + i: i for i in clean[30:60]}
    text = {i: said for i, said, _ in corpus}
    rows = [(i, text[of].upper(), "en", "a", 0) for i, of in exact.items()]
    rows += [(i, text[of] + " added", "en", "b", 0) for i, of in near.items()] + [(3000, None, None, None, None)]
    base = str(tmp_path)
    documents.union(spark.createDataFrame(rows, DOCUMENTS)).write.parquet(f"{base}/documents.parquet")
    labels.write.parquet(f"{base}/labels.parquet")

    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialised(stage(spark, docs, base), "stages")
        assert name == "packing" or docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}

    after = kept["toxicity"]
    assert len(marked & after) < 0.1 * len(marked) and len(set(clean) - after) < 0.05 * len(clean)
    both = [pair for pair in exact.items() if after.issuperset(pair)]
    assert both and kept["exact dedup"] == after - {of for _, of in both}
    both = [pair for pair in near.items() if kept["exact dedup"].issuperset(pair)]
    assert both and kept["near dedup"] == kept["exact dedup"] - {max(pair) for pair in both}
    assert kept["mixing"] <= kept["near dedup"] and kept["packing"] == kept["mixing"]
    check_windows(docs.toPandas())

    key = ["doc_id", "start", "length", "ids_crc32"]
    again = corpus_pipeline.run(spark, base).select(key).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, docs.select(key).collect()))
