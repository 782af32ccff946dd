"""Exact copies, spelling variants and hard negatives on small invented rows, against plain Python
versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import copies, negatives, spelling

TEXTS = [None, "", " \t\n", "a b", "ab", "a b", "a\vb\fc\r", "abc", "a  b", "é è", "éè", "x " * 9000,
         "ab", "Ab"]


def plain_copies(rows):
    """``(doc_id, keep_id, group_size, kept, digest)`` of rows ``(doc_id, text)``."""
    groups = {}
    for place, (doc_id, text) in enumerate(rows):
        text = text or ""
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text), doc_id is None, doc_id or 0, place, doc_id))
    out = []
    for digest, members in groups.items():
        first = min(members)
        out += [(m[4], first[4], len(members), m == first, digest) for m in members]
    return Counter(out)


def copies_found(df):
    return Counter(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()))


def test_copies_match_plain_groups(spark):
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [
        (100 + i, rng.choice(["hot text", " hot  text", f"text {i}", f"text {i % 50}\n"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_first", F.lit("own"))
    expected = plain_copies(rows)
    assert copies_found(copies.exact_duplicates(docs.repartition(7))) == expected
    kept = {r["doc_id"] for r in copies.without_copies(docs).collect()}
    assert kept == {doc_id for doc_id, _, _, stays, _ in expected if stays}


def test_copies_with_a_filter_for_each_part(spark, monkeypatch):
    monkeypatch.setattr(copies, "FILTER_BITS", 1 << 13)
    monkeypatch.setattr(copies, "PAGE", 256)
    rows = [(i, f"text {i % 1500}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert copies_found(copies.exact_duplicates(docs)) == plain_copies(rows)


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "no id"), (None, "no id"), (2, "longer text "),
            (None, "longer text  ")]
    found = copies.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    kept = Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found if r["kept"])
    assert kept == Counter([(1, 1, 3), (None, None, 2), (None, None, 2)])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copies.exact_duplicates(docs).collect() == []
    assert spelling.spelling_variants(spelling.words(docs)).collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, min_chars=5, min_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    forms, rows = {}, {}
    for word, n in words.items():
        near = [(-words[w], w) for w in words if one_edit(word, w)]
        less, form = min(near, default=(0, None))
        forms[word] = form if near and -less >= 2 * n else None
        rows[word] = [n, len(near), -less if forms[word] else None]
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *row)
    return rows


def invented_words(seed: int) -> list[str]:
    """Words of few letters, so that many are near, with long and repeated ones among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(4, 7))) for _ in range(250)]
    words += ["long" * 12, "long" * 12 + "x", "long" * 11 + "lonk", "x" * 40, "x" * 41, "x" * 42, "aaaaa", "aaaaaaa"]
    return [w for w in words for _ in range(rng.choice([1, 3, 4, 8, 20]))]


def variants_found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("block_words, leaf_pairs", [(50_000, 1 << 15), (5, 8)])
def test_variants_match_all_pairs(spark, monkeypatch, block_words, leaf_pairs):
    """Also where every subtree is cut into blocks, and leaves are as small as they get."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "LEAF_PAIRS", leaf_pairs)
    words = invented_words(1)
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words] + [(None,)], "word string"))
    assert variants_found(found) == plain_variants(Counter(words))


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ été, x9y\nŒuvre"), (2, None), (3, "")], "doc_id long, text string")
    assert Counter(map(tuple, spelling.words(docs).collect())) == Counter(
        (1, w) for w in ["it", "s", "ÉtÉ", "été", "x", "y", "uvre"])


def plain_negatives(rows, anchors, positives=5, negatives=3):
    """Every score is computed; ``rows`` are (vec_id, label, whole components)."""
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, other, v in rows]
        same = sorted(s for s in scores if s[2] == label and s[1] != anchor)[:positives]
        for less, positive, _ in same:
            near = sorted(s for s in scores if s[2] != label and -50 * less <= -100 * s[0] <= -95 * less)
            out += [(anchor, positive, rank, s[1], -less, -s[0]) for rank, s in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"GROUP_ANCHORS": 7, "BLOCK_ROWS": 40, "CHUNK_VALUES": 64}])
def test_negatives_match_all_scores(spark, monkeypatch, sizes):
    """Clustered vectors, copies of them and ties, in one task or in many."""
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    made = np.round(centres[rng.integers(6, size=300)] + 0.2 * rng.normal(size=(300, 8)), 1)
    made[50:60] = made[40]
    made[70:80] = 0
    rows = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(made)]
    odd = [(1000, None, 1), (1001, [1.0] * 8, None), (1002, [None] + [1.0] * 7, 1), (1003, [float("nan")] * 8, 1),
           (1004, [float("-inf")] * 8, 1), (None, [1.0] * 8, 1), (1010, [9e8] * 8, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = negatives.hard_negatives(vectors.withColumn("goals", F.lit("own")), F.col("vec_id") % 10 == 0)
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(whole, set(range(0, 300, 10)))


def test_far_candidates_are_not_scored(monkeypatch):
    """Bounds along short edges rule out what is far from the anchors' windows."""
    import pyarrow as pa

    rng = np.random.default_rng(6)
    near = np.round(rng.normal(size=8) * 1000 + rng.normal(size=(50, 8)))
    goals = [[{"goal": 1, "low": int((near[0] @ near[0]) * 0.9), "high": 1 << 60}]] * 50
    group = negatives._Group(pa.table({"vec_id": range(50), "label": [0] * 50, "vector": [v.tolist() for v in near],
                                       "goals": goals}), False, 3)
    far = np.round(rng.normal(size=(2000, 8)) * 100)
    scored, products = [], negatives._products
    monkeypatch.setattr(negatives, "_products", lambda a, b: scored.append(len(a) * len(b)) or products(a, b))
    group.meet(pa.RecordBatch.from_pydict({"vec_id": range(2000), "label": [1] * 2000, "vector": far.tolist()}))
    assert sum(scored) == 2000  # the root alone, out of 50 anchors
