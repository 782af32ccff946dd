"""Bounded samples of labelled documents for fitting small classifiers on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelledTexts:
    """Texts with their labels (0 or 1), and a weight per text that restores the class shares."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_bytes: int) -> LabelledTexts:
    """Up to ``per_class`` labelled texts of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the column named by ``label``; rows without either are ignored,
    and of repeated ids the smallest label counts. Texts over ``max_bytes`` UTF-8 bytes are not
    used, so at most ``2 * per_class * max_bytes`` bytes reach the driver. The weights make up
    for classes of unequal size. Without labelled rows the sample is empty.
    """
    known = (labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
             .filter("id is not null and label in (0, 1)")
             .groupBy("id").agg(F.min("label").alias("label")))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picks = [r for value in sorted(totals)
             for r in known.filter(F.col("label") == value)
             .orderBy(F.xxhash64("id"), "id").limit(per_class).collect()]
    if not picks:
        return LabelledTexts([], np.zeros(0), np.zeros(0))
    chosen = docs.sparkSession.createDataFrame(picks, known.schema)
    rows = (docs.select(F.col("doc_id").alias("id"), "text")
            .filter(F.col("text").isNotNull() & (F.octet_length("text") <= max_bytes))
            .join(F.broadcast(chosen), "id").select("id", "label", "text").collect())
    rows.sort(key=lambda r: (r["id"], r["text"]))
    y = np.array([r["label"] for r in rows], dtype=np.float64)
    share = {value: totals[value] / sum(totals.values()) for value in totals}
    found = {value: max(1, int((y == value).sum())) for value in totals}
    weights = np.array([share[int(v)] * len(y) / found[int(v)] for v in y])
    return LabelledTexts([r["text"] for r in rows], y, weights)
