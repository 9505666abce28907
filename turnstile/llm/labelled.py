"""Learning from a table of labels, and scoring whole texts with what was learnt."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import join_listed, materialised, releasing

# A text longer than this is scored like any other, but not learnt from.
MAX_FIT_CHARS = 30_000


def held_out(doc_id: Column) -> Column:
    """One id in five, never learnt from: models are judged on these."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class (``text``, ``label``), the same on every run.

    Only this bounded sample reaches the driver. Held-out ids, null labels and
    null texts are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where(
        ~held_out(F.col("_id")) & F.col("label").isin(0, 1)
    )
    order = F.xxhash64("_id")
    chosen = materialised(
        known.where("label = 0").orderBy(order, "_id").limit(per_class).unionByName(
            known.where("label = 1").orderBy(order, "_id").limit(per_class)
        ),
        "labelled",
    )
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where(
        F.length("text") <= MAX_FIT_CHARS
    )
    found = join_listed(texts, chosen, F.col("doc") == F.col("_id")).select("doc", "text", "label").toPandas()
    return found.sort_values(["doc", "text"], ignore_index=True)[["text", "label"]]


def score_texts(
    docs: DataFrame, make_scorer: Callable[[], Callable[[list[str]], np.ndarray]], id_col: str, text_col: str
) -> DataFrame:
    """``id_col`` and ``score`` for every row; ``make_scorer`` runs once a task. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score(texts), pa.float64())], names=["id", "score"]
            )

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(releasing(run), f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_texts(
    docs: DataFrame, make_scorer: Callable[[], Callable[[list[str]], np.ndarray]], below: float, text_col: str
) -> DataFrame:
    """Rows of ``docs`` that score under ``below``, with all their columns, in one pass and without a shuffle."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for batch in batches:
            texts = [text or "" for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(score(texts) < below))

    return docs.mapInArrow(releasing(run), docs.schema)
