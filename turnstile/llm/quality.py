"""Text quality by a small convolutional network over bytes.

Every byte becomes a short vector; learned filters slide over the document in
overlapping chunks. Each filter reports its strongest response in a chunk, and
a chunk of ordinary prose excites most filters where one of repeated words,
symbols or capitals excites few or others. The chunk's responses add up to its
evidence of low quality, and the worst chunk decides for the document, so a
spoilt passage counts wherever it stands.

The network has some thousands of parameters, is trained in numpy on a bounded
sample of labelled texts, and scores whole texts inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.labelled import fit_sample, held_out, score_texts

FIT_ROWS = 1_500  # labelled documents of each class that the network is trained on

CHANNELS = 4  # numbers that stand for a byte
STEP = 4  # bytes between two positions of a filter; a filter covers two steps
FILTERS = 16
CHUNK = 512
OVERLAP = 64
CHUNKS_AT_ONCE = 2_048

EPOCHS = 6
LEAST_STEPS = 600  # a small sample is gone through more often
BATCH = 32
FIT_CHUNKS = 24  # chunks of one document looked at in one training step, drawn anew each time
GOOD_FROM = 0.3  # a text with at least this probability counts as good


def chunks_of(text: str) -> np.ndarray:
    """The whole text as overlapping rows of ``CHUNK`` bytes, the last one filled with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    stride = CHUNK - OVERLAP
    rows = max(1, -(-(len(data) - OVERLAP) // stride))
    padded = np.zeros((rows - 1) * stride + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::stride]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the network, by name."""

    weights: dict[str, np.ndarray]

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte vectors (chunk, position, channels x step) and filter responses (chunk, position, filter)."""
        w = self.weights
        seen = w["bytes"][chunks].reshape(len(chunks), CHUNK // STEP, CHANNELS * STEP)
        out = seen @ w["first"]
        out[:, :-1] += seen[:, 1:] @ w["second"]
        out += w["bias"]
        return seen, out

    def low_quality(self, chunks: np.ndarray) -> np.ndarray:
        """Evidence (log-odds) of low quality of each chunk."""
        found = [
            np.maximum(self.responses(chunks[i : i + CHUNKS_AT_ONCE])[1].max(axis=1), 0)
            for i in range(0, len(chunks), CHUNKS_AT_ONCE)
        ]
        return np.concatenate(found) @ self.weights["out"] + self.weights["base"]

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function from texts to the probability of good quality."""

        def worst(texts: list[str]) -> Iterator[np.ndarray]:
            held, size = [], 0
            for i, text in enumerate(texts):
                held.append(chunks_of(text))
                size += len(held[-1])
                if size >= CHUNKS_AT_ONCE or i == len(texts) - 1:
                    starts = np.cumsum([0, *[len(rows) for rows in held[:-1]]])
                    yield np.maximum.reduceat(self.low_quality(np.concatenate(held)), starts)
                    held, size = [], 0

        return lambda texts: (
            1 / (1 + np.exp(np.concatenate(list(worst(texts))).astype(np.float64))) if texts else np.empty(0)
        )


def _gradients(model: QualityModel, chunks: np.ndarray, ends: np.ndarray, low: np.ndarray, weight: np.ndarray) -> dict:
    """Gradients of the weighted log loss; the loss reaches only the worst chunk and each filter's best place."""
    w = model.weights
    seen, out = model.responses(chunks)
    evidence = np.maximum(out.max(axis=1), 0) @ w["out"] + w["base"]
    starts = np.concatenate([[0], ends[:-1]])
    worst = np.array([a + evidence[a:b].argmax() for a, b in zip(starts, ends)])
    seen, out, chunks = seen[worst], out[worst], chunks[worst]
    place, strongest = out.argmax(axis=1), out.max(axis=1)

    error = ((1 / (1 + np.exp(-evidence[worst])) - low) * weight / len(worst)).astype(np.float32)
    back = error[:, None] * w["out"] * (strongest > 0)
    grads = {
        "out": np.maximum(strongest, 0).T @ error,
        "base": error.sum(keepdims=True),
        "bias": back.sum(axis=0),
        "bytes": np.zeros_like(w["bytes"]),
    }
    rows = np.arange(len(worst))[:, None]
    stepped = chunks.reshape(len(chunks), CHUNK // STEP, STEP)
    for name, shift in (("first", 0), ("second", 1)):
        at = np.minimum(place + shift, CHUNK // STEP - 1)
        part = back * (place + shift < CHUNK // STEP)
        grads[name] = np.einsum("nf,nfg->gf", part, seen[rows, at])
        to_bytes = (part[..., None] * w[name].T).reshape(-1, STEP, CHANNELS)
        np.add.at(grads["bytes"], stepped[rows, at].reshape(-1, STEP), to_bytes)
    return grads


def fit_quality(sample: pd.DataFrame, seed: int = 0) -> QualityModel:
    """Train on ``sample`` (``text``, ``label`` 1 for good), by Adam with a falling rate.

    An empty sample gives a network that scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    reach = CHANNELS * STEP
    shapes = {
        "bytes": ((256, CHANNELS), 0.5),
        "first": ((reach, FILTERS), (2 * reach) ** -0.5),
        "second": ((reach, FILTERS), (2 * reach) ** -0.5),
        "bias": (FILTERS, 0.0),
        "out": (FILTERS, 0.3),
        "base": (1, 0.0),
    }
    model = QualityModel({name: rng.normal(0, scale, shape).astype(np.float32) for name, (shape, scale) in shapes.items()})
    if sample.empty:
        model.weights["out"][...] = 0
        return model
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in model.weights.items()}
    texts = [chunks_of(text) for text in sample["text"]]
    low = 1 - sample["label"].to_numpy()
    # Low-quality texts are the rarer class; together they weigh half as much as the good ones.
    weight = np.where(low == 1, 0.5 * (low == 0).sum() / max(1, low.sum()), 1.0)
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // max(1, len(texts))))
    total, step = epochs * -(-len(texts) // BATCH), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            held = [
                texts[i] if len(texts[i]) <= FIT_CHUNKS else rng.choice(texts[i], FIT_CHUNKS, replace=False)
                for i in batch
            ]
            ends = np.cumsum([len(rows) for rows in held])
            rate = 0.02 * 0.12 ** (step / total)
            step += 1
            for name, grad in _gradients(model, np.concatenate(held), ends, low[batch], weight[batch]).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                model.weights[name][...] -= (
                    rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
                )
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(fit_sample(docs, labels, "quality", FIT_ROWS))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Only the text is scored, all of it. Null and empty texts score alike, as a
    chunk without bytes. Equal texts score alike. An empty table gives an empty
    result.
    """
    return score_texts(docs, model.scorer, id_col, text_col).select(
        id_col,
        F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
