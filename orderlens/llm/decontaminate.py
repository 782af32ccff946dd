"""Removal of benchmark passages from training documents.

Each shard of documents gets an FM-index over its words, in which all test phrases are searched
backwards at once. Test phrases are the windows of ten consecutive words of each benchmark item;
an item with fewer words is one phrase. The words of all occurrences are merged into spans to cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.fmindex import FMIndex
from orderlens.llm.quality import utf8

SHARD_BYTES = 8 << 20  # text under one index; a longer document has one of its own
BLOCK_BYTES = 1 << 20  # text whose words are taken at once
FOUND = ("struct<n_words: long, spans: array<struct<first: long, last: long, start: long, "
         "end: long>>, items: array<string>>")

# Words are runs of digits, lowercase letters and characters beyond ASCII, after A-Z are lowered.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_MIX = np.random.default_rng(1).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of ``data``; no word crosses one of ``breaks``."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _IN_WORD[_LOWER[data[end]]]:
            end += 1
        inner = breaks[np.searchsorted(breaks, at):np.searchsorted(breaks, end)] - at
        parts.append([x + np.uint64(0) if i == 0 else x + at
                      for i, x in enumerate(_block_words(data[at:end], inner))])
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, starts, ends = (np.concatenate(p) for p in zip(*parts, strict=True))
    return hashes, starts, ends


def _block_words(data: np.ndarray, breaks: np.ndarray):
    data = _LOWER[data]
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    letters = np.flatnonzero(inside)
    at = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.add.reduceat(_MIX[data[letters]] * powers[place], at)
    return hashes ^ hashes >> np.uint64(31), starts, starts + lengths


@dataclass(frozen=True)
class Phrases:
    """Distinct test phrases as numbers of ``vocabulary`` words from 1 on, zeros on their left;
    phrase p belongs to items ``items[owners[first[p]:first[p + 1]]]``."""

    vocabulary: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    items: list[str | None]


def test_phrases(items: list[str | None], texts: list[str | None], window: int = 10) -> Phrases:
    """The phrases of benchmark texts; a text without words has none."""
    lists = [words(*_whole(t or ""))[0] for t in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]))
    rows, owners = [], []
    for item, hashes in enumerate(lists):
        if len(hashes):
            numbers = np.searchsorted(vocabulary, hashes) + 1
            numbers = np.concatenate([np.zeros(max(0, window - len(hashes)), np.int64), numbers])
            rows.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
            owners.append(np.full(len(rows[-1]), item))
    if not rows:
        return Phrases(vocabulary, np.zeros((0, window), np.int64), np.zeros(1, np.int64),
                       np.zeros(0, np.int64), items)
    windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], 1), axis=0)
    return Phrases(vocabulary, windows, np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)),
                   pairs[:, 1], items)


def _whole(text: str) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8), np.zeros(0, np.int64)


def search_shard(texts: pa.Array, phrases: Phrases) -> list[dict]:
    """What ``phrases`` hit in each text of a shard: number of words, merged spans (in words and
    in code points) and the benchmark items."""
    data, offsets = utf8(texts)
    data = data[:-1]
    hashes, starts, ends = words(data, offsets[:-1][np.diff(offsets) > 0])
    edges = np.searchsorted(starts, offsets)
    found = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(edges)]
    if not len(phrases.windows) or not len(hashes):
        return found
    number = np.searchsorted(phrases.vocabulary, hashes)
    number = np.where(phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == hashes,
                      number + 1, 0)
    # A word that no phrase has ends a string of the index, as the end of a document does.
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    cut = np.concatenate([[True], (number[1:] == 0) | (number[:-1] == 0) |
                          (owner[1:] != owner[:-1])])
    first = np.flatnonzero(cut)
    lengths = np.diff(np.append(first, len(number)))
    sizes = (phrases.windows > 0).sum(axis=1)
    keep = (number[first] > 0) & (lengths >= sizes.min())
    first, lengths = first[keep], lengths[keep]
    if not len(first):
        return found
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    origin = np.repeat(first - begin[:-1], lengths + 1) + np.arange(begin[-1])
    text = number[np.minimum(origin, len(number) - 1)]
    text[begin[1:] - 1] = 0
    phrase, place = FMIndex(text).search(phrases.windows)
    word = origin[place]
    depth = np.zeros(len(number) + 1, np.int64)
    np.add.at(depth, word, 1)
    np.add.at(depth, word + sizes[phrase], -1)
    hit = np.cumsum(depth[:-1]) > 0
    opens = hit & np.concatenate([[True], ~hit[:-1] | (owner[1:] != owner[:-1])])
    closes = hit & np.concatenate([~hit[1:] | (owner[1:] != owner[:-1]), [True]])
    for a, b in zip(np.flatnonzero(opens), np.flatnonzero(closes), strict=True):
        doc = owner[a]
        before = data[offsets[doc]:starts[a]]
        start = int(np.count_nonzero(before & 0xC0 != 0x80))
        inner = data[starts[a]:ends[b]]
        found[doc]["spans"].append({
            "first": int(a - edges[doc]), "last": int(b + 1 - edges[doc]), "start": start,
            "end": start + int(np.count_nonzero(inner & 0xC0 != 0x80))})
    for doc, p in np.unique(np.stack([owner[word], phrase], 1), axis=0):
        found[doc]["items"] += [phrases.items[i] for i in
                                phrases.owners[phrases.first[p]:phrases.first[p + 1]]]
    for row in found:
        if row["items"]:
            row["items"] = sorted({i for i in row["items"] if i is not None})
    return found


def _shards(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum([0, *(len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SHARD_BYTES, "right")) - 1)
        yield texts[at:end]
        at = end


def _search(phrases: Phrases, text: Column) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([
        (n, pa.int64()) for n in ("first", "last", "start", "end")]))),
        ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for shard in _shards(texts) for row in search_shard(shard, phrases)],
                           kind)

    return search(text)


def _merged(spans: list[dict]) -> list[dict]:
    """Spans in word order, those that overlap or touch made one."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1]["last"]:
            if s["last"] > out[-1]["last"]:
                out[-1] |= {"last": s["last"], "end": s["end"]}
        else:
            out.append(dict(s))
    return out


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", window: int = 10,
               block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with a column ``name`` of what its text shares with ``benchmark``.

    The column has the number of words, the merged spans that test phrases cover (first word, end
    word, start and end in code points) and the ids (as strings, sorted) of the items they come
    from; items without an id count for the spans only. A null text has no words. Phrases are
    sent to the tasks in blocks of about ``block_bytes`` of benchmark text, and every block is
    searched in all documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = []
    for i in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        phrases = test_phrases([r["item"] for r in rows], [r["text"] for r in rows], window)
        found.append(_search(phrases, F.coalesce("text", F.lit(""))))
    if blocks == 1:
        return docs.withColumn(name, found[0])

    @F.udf(FOUND)
    def union(parts):
        parts = [p.asDict(recursive=True) for p in parts]
        return {"n_words": parts[0]["n_words"],
                "spans": _merged([s for p in parts for s in p["spans"]]),
                "items": sorted({i for p in parts for i in p["items"]})}

    return docs.withColumn(name, union(F.array(*found)))


def hit_words(leaks: str = "leaks") -> Column:
    """Number of words that test phrases cover."""
    return F.aggregate(F.col(leaks)["spans"], F.lit(0).cast("long"),
                       lambda total, s: total + s["last"] - s["first"])


def without_spans(text: str = "text", leaks: str = "leaks") -> Column:
    """The text with the spans of ``leaks`` cut out; texts without a span stay as they are."""
    spans = F.col(leaks)["spans"]
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]),
                    F.array(F.char_length(text).cast("long")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.substring(
        F.col(text), (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")))
    return F.when(F.size(spans) > 0, F.concat_ws("", kept)).otherwise(F.col(text))
