"""Spelling variants: words one edit apart, and the commoner spelling that each goes back to.

Every word has a vector: how many of its letters fall into each of ``GROUPS`` letter groups. One
inserted, deleted or replaced letter raises at most one count by one and lowers at most one by one.
The words therefore form a trie by their successive counts, and a depth-first search for the words
near others follows a branch only while its surplus and deficit stay within one each. The words at
the leaves are compared letter by letter.

The trie is spread over tasks by the first ``HEAD`` counts: each word belongs to one subtree and
visits those that its budget can reach. Subtrees with very many words or visitors are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUPS = 16           # a letter's group is its code point modulo this
HEAD = 4              # counts that place a word in a subtree
MOST = (1 << 15) - 1  # larger counts in the head are taken as this
BLOCK_WORDS = 50_000  # members, and ten times as many visitors, that one call compares at most, about
LEAF_PAIRS = 1 << 15  # pairs small enough to be compared at once
SHORT = 32            # longest words that are compared in arrays

# Steps from a word's head to the heads in its budget; of two heads only the smaller visits the other.
STEPS = np.array([s for s in product((0, 1, -1), repeat=HEAD)
                  if s.count(1) <= 1 and s.count(-1) <= 1 and next((x for x in s if x), 1) == 1])


def words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in ``docs.text``; only A-Z become lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(found: DataFrame, min_chars: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``found.word`` with at
    least ``min_chars`` letters and ``min_count`` occurrences.

    ``n`` counts the occurrences and ``n_near`` the words one edit away. ``form`` is the most
    frequent of those (of equal ones the first in code-point order), if it occurs at least ``ratio``
    times as often as the word, and ``root`` is where following the forms ends. Null words are left
    out. Words are made of the letters that ``words`` finds.
    """
    counted = stage(found.filter(F.char_length("word") >= min_chars).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = stage(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form. Each round doubles the distance followed; forms
    grow more frequent, so there are no circles."""
    roots = stage(formed.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return roots


def near_words(counted: DataFrame) -> DataFrame:
    """Near words of the distinct words of ``counted`` (``word, n``), as partial results.

    A word's rows in ``word, n_near, near, near_n`` add up: ``n_near`` are its near words found in
    one subtree, and ``near`` is the most frequent of them.
    """
    rows = counted.select("word", "n").mapInArrow(
        _visits, "cell long, visits boolean, own boolean, word string, n long")
    sizes = rows.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / BLOCK_WORDS).cast("int").alias("blocks"),
        F.ceil(F.count_if("visits") / (10 * BLOCK_WORDS)).cast("int").alias("visitor_blocks"))
    hot = stage(sizes.filter("blocks > 1 or (blocks = 1 and visitor_blocks > 1)"), "hot-cells")
    dealt = rows.join(hot, "cell", "left")
    own, other = F.col("blocks"), F.col("visitor_blocks")
    here = F.pmod(F.xxhash64("word"), F.coalesce(F.when(F.col("visits"), other).otherwise(own), F.lit(1)))
    there = F.explode(F.sequence(F.lit(0), F.coalesce(F.when(F.col("visits"), own).otherwise(other), F.lit(1)) - 1))
    dealt = dealt.select("cell", "visits", "own", "word", "n", here.cast("int").alias("here"), there.alias("there"))
    dealt = dealt.select("cell", F.when(F.col("visits"), F.col("there")).otherwise(F.col("here")).alias("block"),
                         F.when(F.col("visits"), F.col("here")).otherwise(F.col("there")).alias("visitor_block"),
                         "visits", "own", "word", "n")
    return dealt.groupBy("cell", "block", "visitor_block").applyInArrow(
        _compare, "word string, n_near long, near string, near_n long")


def _vectors(texts: list[bytes]) -> np.ndarray:
    """Letters of each word in each group."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer(b"".join(texts), np.uint8) % GROUPS
    places = np.repeat(np.arange(len(texts)), sizes) * GROUPS + codes
    return np.bincount(places, minlength=len(texts) * GROUPS).reshape(-1, GROUPS)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once as a member of its subtree and once for each subtree that it visits."""
    for batch in batches:
        texts = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
        heads = np.minimum(_vectors(texts)[:, :HEAD], MOST)
        scale = (MOST + 1) ** np.arange(HEAD)
        for i, step in enumerate([STEPS[0] * 0, *STEPS]):
            reached = heads + step
            rows = np.flatnonzero(((reached >= 0) & (reached <= MOST)).all(axis=1))
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_pydict({
                "cell": reached[rows] @ scale, "visits": np.full(len(rows), i > 0),
                "own": np.full(len(rows), not step.any()), "word": kept.column("word"), "n": kept.column("n")})


def _compare(table: pa.Table) -> pa.Table:
    """Near pairs of visitors and members of a subtree, summed up for each word."""
    visits, own = (table[c].to_numpy() for c in ("visits", "own"))
    texts = [w.encode("latin-1") for w in table["word"].to_pylist()]
    members, visitors = np.flatnonzero(~visits), np.flatnonzero(visits)
    if not len(members) or not len(visitors):
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                         "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    # Numbers by code-point order; a word that is both a member and a visitor has one number.
    names, number = np.unique(np.array(texts, object), return_inverse=True)
    nearest = _Nearness(texts)
    pairs = []
    for a, b in _within_budget(_vectors(texts), visitors, members):
        kept = ~own[a] | (number[a] < number[b])
        a, b = a[kept], b[kept]
        kept = nearest.one_edit(a, b)
        pairs.append((number[a[kept]], number[b[kept]]))
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    n = np.zeros(len(names), np.int64)
    n[number] = table["n"].to_numpy()
    order = np.lexsort((b, -n[b], a))
    word, first, count = np.unique(a[order], return_index=True, return_counts=True)
    near = b[order][first]
    return pa.table({"word": pa.array([names[i].decode("latin-1") for i in word], pa.string()),
                     "n_near": pa.array(count, pa.int64()),
                     "near": pa.array([names[i].decode("latin-1") for i in near], pa.string()),
                     "near_n": pa.array(n[near], pa.int64())})


def _within_budget(vectors: np.ndarray, visitors: np.ndarray,
                   members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a visitor and a member whose counts differ by a surplus and a deficit of one at most.

    Depth-first search over the members' trie; a node is a range of the members in the order of
    their vectors, searched for all visitors at once whose budget lasts so far.
    """
    vectors = np.minimum(vectors, MOST).astype(np.int16)
    members = members[np.lexsort(vectors[members].T[::-1])]
    full = np.ones(len(visitors), np.int16)
    nodes = [(0, len(members), 0, visitors, full, full)]
    while nodes:
        start, end, depth, alive, surplus, deficit = nodes.pop()
        if depth == GROUPS or (end - start) * len(alive) <= LEAF_PAIRS:
            step = max(1, LEAF_PAIRS // len(alive))
            for low in range(start, end, step):
                leaf = members[low:min(low + step, end)]
                more = vectors[leaf][None, :, depth:] - vectors[alive][:, None, depth:]
                up, total = np.maximum(more, 0).sum(axis=2), np.abs(more).sum(axis=2)
                x, y = np.nonzero((up <= surplus[:, None]) & (total - up <= deficit[:, None]))
                yield alive[x], leaf[y]
            continue
        counts = vectors[members[start:end], depth]
        cuts = np.flatnonzero(np.diff(counts)) + 1
        asked = vectors[alive, depth]
        for low, high in zip([0, *cuts], [*cuts, end - start], strict=True):
            more = counts[low] - asked
            kept = np.flatnonzero((more <= surplus) & (-more <= deficit))
            if len(kept):
                more = more[kept]
                nodes.append((start + low, start + high, depth + 1, alive[kept],
                              surplus[kept] - np.maximum(more, 0), deficit[kept] + np.minimum(more, 0)))


class _Nearness:
    """Letter-by-letter comparison of numbered words."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        short = [t[:SHORT] for t in texts]
        self.left = np.frombuffer(b"".join(t.ljust(SHORT, b"\0") for t in short), np.uint8).reshape(-1, SHORT)
        self.right = np.frombuffer(b"".join(t[::-1].ljust(SHORT, b"\0") for t in short), np.uint8).reshape(-1, SHORT)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two different words ``a[i]`` and ``b[i]`` are one edit apart: what they share at
        both ends leaves one letter of the longer one at most."""
        longer = np.maximum(self.sizes[a], self.sizes[b])
        shared = ((self.left[a] != self.left[b]).argmax(axis=1)
                  + (self.right[a] != self.right[b]).argmax(axis=1))
        near = shared >= longer - 1
        for i in np.flatnonzero(longer > SHORT):
            near[i] = _one_edit(self.texts[a[i]], self.texts[b[i]])
        return near


def _one_edit(a: bytes, b: bytes) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b[:len(a)], np.uint8)
    differing = np.flatnonzero(x != y)
    if not len(differing):
        return len(a) < len(b)
    first = differing[0]
    return a[first + (len(a) == len(b)):] == b[first + 1:]
