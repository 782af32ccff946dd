"""Toxicity of documents: gradient-boosted trees over dense features, calibrated by isotonic
regression.

The features are densities of insulting words, how near those words stand to a second-person
pronoun, and rates of capitals, punctuation and obfuscated spelling. The lexicon joins a short
list of plain insults with words and word beginnings that labelled toxic texts use much more
often than others, so it also covers languages without a list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import labelled_texts

# Plain insults of everyday English.
INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "hate", "idiot", "jerk", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(("you", "your", "yours", "youre", "u", "du", "dich", "dir", "dein",
                           "ihr", "euch", "tu", "toi", "te", "ton", "vous", "votre", "usted",
                           "ustedes", "vosotros"))
# Characters that stand for a letter in disguised spelling, and that letter.
DISGUISES = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "0": "o", "$": "s",
                           "5": "s", "7": "t", "*": "", "_": ""})

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[@$!*0-9_]+[^\W\d_]+)+")
LETTERS_APART = re.compile(r"\b(?:[^\W\d_][ .\-]){3,}[^\W\d_]\b")
PREFIXES = (5, 6, 7)
NEAR = 5  # words between an insult and a pronoun that still count as near

FEATURES = ("insults_per_word", "insults", "distinct_insults", "strongest", "beginnings_per_word",
            "beginnings", "near_second_person", "second_person_per_word", "capitals_per_letter",
            "exclamations_per_char", "punctuation_per_char", "disguised_per_word",
            "disguised_insults", "letters_apart")


@dataclass(frozen=True)
class Lexicon:
    """Weights of whole words and of word beginnings (of 5 to 7 letters)."""

    words: dict[str, float]
    beginnings: dict[str, float]


def learn_lexicon(texts: list[str], labels: np.ndarray, min_texts: int = 6,
                  min_ratio: float = 6.0) -> Lexicon:
    """Words and beginnings found in at least ``min_texts`` toxic texts, and ``min_ratio`` times
    as often in toxic as in other texts; the weight is the logarithm of that ratio."""
    seen = {0: (Counter(), Counter()), 1: (Counter(), Counter())}
    for text, label in zip(texts, labels, strict=True):
        words = set(WORD.findall(text.lower()))
        seen[int(label)][0].update(words)
        seen[int(label)][1].update({w[:n] for w in words for n in PREFIXES if len(w) >= n})
    toxic, other = max(1, int(labels.sum())), max(1, int((labels == 0).sum()))

    def telling(kind: int) -> dict[str, float]:
        found = {}
        for term, n in seen[1][kind].items():
            ratio = (n + 0.5) / toxic / ((seen[0][kind][term] + 0.5) / other)
            if n >= min_texts and ratio >= min_ratio:
                found[term] = float(np.log(ratio))
        return found

    return Lexicon({w: 3.0 for w in INSULTS} | telling(0), telling(1))


def features(text: str, lexicon: Lexicon) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``; zeros for an empty text."""
    lower = text.lower()
    words = WORD.findall(lower)
    n_words, n_chars = max(1, len(words)), max(1, len(text))
    known, begins = lexicon.words, lexicon.beginnings
    hits = [i for i, w in enumerate(words) if w in known]
    starts = [w for w in words if len(w) > 4 and
              (w[:5] in begins or w[:6] in begins or w[:7] in begins)]
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and you:
        spots = np.array(you)
        at = np.searchsorted(spots, hits)
        gap = np.minimum(np.abs(spots[np.minimum(at, len(spots) - 1)] - hits),
                         np.abs(spots[np.maximum(at - 1, 0)] - hits))
        near = int((gap <= NEAR).sum())
    disguised = [w.translate(DISGUISES) for w in DISGUISED.findall(lower)]
    letters = sum(map(len, words))
    capitals = len(re.findall(r"[A-ZÀ-Þ]", text))
    marks = len(re.findall(r"[^\w\s]", text))
    return [len(hits) / n_words, float(len(hits)), float(len({words[i] for i in hits})),
            max((known[words[i]] for i in hits), default=0.0),
            len(starts) / n_words, float(len(starts)), near / n_words, len(you) / n_words,
            capitals / max(1, letters), lower.count("!") / n_chars, marks / n_chars,
            len(disguised) / n_words, float(sum(w in known for w in disguised)),
            float(len(LETTERS_APART.findall(lower)))]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every text scores ``share``."""

    lexicon: Lexicon
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
                   max_bytes: int = 32768, trees: int = 30, depth: int = 3) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class of ``labels.toxic``.

    The lexicon comes from half of the sample, the trees from a quarter and the calibration from
    the last quarter, so that none judges texts that an earlier step has learned from. With fewer
    than ten texts of either class the model gives every text the share of label 1 (0 without
    labels).
    """
    spark = docs.sparkSession
    sample = labelled_texts(docs, labels, "toxic", per_class, max_bytes)
    share = float(np.average(sample.labels, weights=sample.weights)) if sample.texts else 0.0
    if min((sample.labels == 0).sum(), (sample.labels == 1).sum()) < 10:
        return ToxicityModel(Lexicon({w: 3.0 for w in INSULTS}, {}), share)
    part = np.zeros(len(sample.texts), int)
    for value in (0, 1):
        part[sample.labels == value] = np.arange((sample.labels == value).sum()) % 4
    first = part < 2
    lexicon = learn_lexicon([t for t, own in zip(sample.texts, first, strict=True) if own],
                            sample.labels[first])
    rows = [(int(p), float(y), float(w), features(t, lexicon)) for p, y, w, t in
            zip(part, sample.labels, sample.weights, sample.texts, strict=True) if p > 1]
    table = (spark.createDataFrame(rows, "part int, label double, weight double, x array<double>")
             .withColumn("features", array_to_vector("x")).coalesce(1).cache())
    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, weightCol="weight",
                        minInstancesPerNode=5).fit(table.filter("part = 2"))
    held = gbt.transform(table.filter("part = 3")).select(
        "label", "weight", _margin(F.col("rawPrediction")).alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(held)
    table.unpersist()
    return ToxicityModel(lexicon, share, gbt, calibration)


def _margin(raw: Column) -> Column:
    return vector_to_array(raw)[1]


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the calibrated probability of toxicity in column ``name``.

    A null text counts as empty. The columns of ``docs`` stay as they are, whatever their names,
    unless one is called ``name``, which is replaced.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.share))
    lexicon = model.lexicon

    @F.arrow_udf("array<double>")
    def dense(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py() or "", lexicon) for t in texts],
                           pa.list_(pa.float64()))

    row = docs.select(F.struct("*").alias("row"), array_to_vector(dense("text")).alias("features"))
    scored = model.trees.transform(row).select(
        "row", _margin(F.col("rawPrediction")).alias("margin"))
    scored = model.calibration.transform(scored).select(
        "row", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return scored.select(*kept, F.col("score").alias(name))
