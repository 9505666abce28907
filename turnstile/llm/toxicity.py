"""Toxic text by compression distance.

A dictionary compressor writes a passage shortly if the dictionary has seen the
like. One Zstandard dictionary holds typical toxic wording, another ordinary
wording; every window of a document is compressed with both, and the number of
bytes that the toxic one saves is the window's evidence. Toxic documents are
mostly ordinary text, so windows are as small as they can be, one word each, and
the document is judged by its strongest window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.labelled import fit_sample, held_out, keep_texts, score_texts

FIT_ROWS = 2_000  # labelled documents of each class that the dictionaries are trained on
DICTIONARY_BYTES = 24_000
LEVEL = 12  # the lowest level whose search covers both dictionaries for inputs this short
# Every window starts like every dictionary entry, so that a word known to the
# dictionary is one match instead of a few literal bytes.
FRAME = "<window>"
SHORTEST_PIECE = 4  # characters of a word that can tell toxic from ordinary text
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 250


def words_of(text: str) -> set[str]:
    return set(text.lower().split())


def _pieces(texts: list[str], shortest: int = SHORTEST_PIECE) -> Counter:
    """Beginnings of words (whole words included) by the number of different words they follow.

    Counting neighbours instead of documents keeps copies and shared passages
    from making a chance word look typical.
    """
    pairs = set()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip(["", *words], words))
    after = Counter(word for _, word in pairs)
    out = Counter()
    for word, n in after.items():
        for end in range(shortest, len(word) + 1):
            out[word[:end]] += n
    return out


def telling_pieces(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Word beginnings that toxic texts hold more often than chance allows, weakest first.

    The evidence is the log-likelihood ratio against one common rate. It must
    exceed the logarithm of the number of candidates, so that about none passes
    by luck, however large the vocabulary.
    """
    hits, misses = _pieces(toxic), _pieces(ordinary)
    share = hits.total() / max(1, hits.total() + misses.total())
    least = math.log(len(hits.keys() | misses.keys()) or 1) + 1
    found = {}
    for piece, n in hits.items():
        other = misses[piece]
        expected = (n + other) * share
        if n > expected:
            ratio = n * math.log(n / expected)
            ratio += other * math.log(other / ((n + other) * (1 - share))) if other else 0
            if ratio > least:
                found[piece] = ratio
    return sorted(found, key=lambda piece: (found[piece], piece))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the saving in bytes from which a document counts as toxic."""

    ordinary: bytes
    toxic: bytes
    threshold: float

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function from texts to probabilities; 0.5 lies at the threshold."""
        saving = self._saving()
        return lambda texts: 1 / (1 + np.exp(-1.5 * (saving(texts) - self.threshold)))

    def _saving(self) -> Callable[[list[str]], np.ndarray]:
        compressors = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(held, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            for held in (self.ordinary, self.toxic)
        ]
        known: dict[str, int] = {}

        def learn(words: list[str]) -> None:
            windows = [f"{FRAME}{word} ".encode("utf-8", "replace") for word in words]
            length = np.array([len(window) for window in windows], dtype=np.uint64)
            segments = np.stack([np.cumsum(length) - length, length], axis=1).astype(np.uint64)
            held = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
            plain, toxic = (
                [len(out) for out in compressor.multi_compress_to_buffer(held, threads=1)]
                for compressor in compressors
            )
            known.update(zip(words, (a - b for a, b in zip(plain, toxic))))

        def saving(texts: list[str]) -> np.ndarray:
            # One call compresses the new words of many texts: each call loads the dictionaries anew.
            out = np.zeros(len(texts))
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                held = [words_of(text) for text in texts[start : start + TEXTS_AT_ONCE]]
                if len(known) > CACHED_WORDS:
                    known.clear()
                if new := list(set().union(*held).difference(known)):
                    learn(new)
                out[start : start + len(held)] = [max(map(known.__getitem__, words), default=0) for words in held]
            return out

        return saving


def fit_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Train both dictionaries on two thirds of ``sample`` (``text``, ``label``), set the threshold on the rest.

    The toxic dictionary ends with the ordinary one, so ordinary words compress
    alike with both. Without toxic rows, or if nothing sets them apart, every
    text scores low.
    """
    part = np.arange(len(sample)) % 3 == 2
    texts, toxic = sample["text"].to_numpy(), sample["label"].to_numpy() == 1
    pieces = telling_pieces(list(texts[~part & toxic]), list(texts[~part & ~toxic]))
    common = _pieces(list(texts[~part & ~toxic]), shortest=2)
    # Ordinary words that begin like a telling one must be known as well, or their beginning would count.
    begins = {piece[:3] for piece in pieces}
    alike = Counter(
        word
        for text in texts[~part & ~toxic]
        for word in words_of(text)
        if len(word) > 3 and word[:3] in begins
    )
    most = DICTIONARY_BYTES // len(FRAME)
    listed = dict.fromkeys(piece for counts in (alike, common) for piece, _ in reversed(counts.most_common(most // 2)))
    entries = "".join(f"{FRAME}{piece} " for piece in listed)
    ordinary = entries.encode("utf-8", "replace")[-DICTIONARY_BYTES:] or FRAME.encode()
    if not pieces:
        return ToxicityModel(ordinary, ordinary, 3.0)
    marked = "".join(f"{FRAME}{piece}" for piece in pieces).encode("utf-8", "replace")[-DICTIONARY_BYTES:]
    model = ToxicityModel(ordinary, marked + ordinary, 0.0)
    saving, truth = model._saving()(list(texts[part])), toxic[part]
    cuts = np.arange(1, 31) + 0.5
    # Rates, so the classes' sizes in the sample don't matter. A clean text lost weighs more than a toxic one missed.
    wrong = [
        (saving[truth] < cut).sum() / max(1, truth.sum()) + 3 * (saving[~truth] > cut).sum() / max(1, (~truth).sum())
        for cut in cuts
    ]
    best = np.flatnonzero(np.isclose(wrong, min(wrong)))
    return ToxicityModel(model.ordinary, model.toxic, float(cuts[best[len(best) // 2]]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(fit_sample(docs, labels, "toxic", FIT_ROWS))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Only the text is scored, all of it. Null and empty texts have no evidence
    and score low. Equal texts score alike. An empty table gives an empty result.
    """
    return score_texts(docs, model.scorer, id_col, text_col).select(
        id_col,
        F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that are not predicted toxic, columns unchanged."""
    return keep_texts(docs, model.scorer, 0.5, text_col)
