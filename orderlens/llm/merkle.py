"""Document fingerprints as Merkle trees, for equality tests and for finding edits.

The leaves are runs of about 16 characters of a paragraph, paragraphs are nodes above them, and
sections of about eight paragraphs are nodes above those. Every node's hash covers all below it.
Equal roots mean equal texts; where roots differ, only branches that differ need a closer look.
A leaf ends where the characters before its end say so, in texts of any length and language, so an
edit leaves the leaves around it as they are.

A fingerprint is text: the root, then the sections, separated by ``|``; a section is its hash and
its paragraphs, separated by ``/``; a paragraph is its hash and its leaves. Each leaf has 8 hex
digits of hash and 4 of length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 4            # characters that decide whether a leaf ends after them; a power of two
LEAF_BITS = 4         # a leaf ends where so many bits of their hash are zero
LONGEST = 256         # leaves that would be longer are cut
SECTION_MASK = 7      # a paragraph whose hash has these bits zero ends a section
FACTOR = 0x9E3779B1
WEIGHTS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(LONGEST)], np.uint64)
LEAF = np.dtype([("hash", ">u4"), ("size", ">u2")])


def _hash(parts: str) -> str:
    return f"{xxhash.xxh64_intdigest(parts.encode('utf-8', 'replace')):016x}"


def _ends(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the leaves and of the paragraphs of a text that is not empty, by its code points.

    A paragraph includes the line ends after it. Its leaves depend on nothing outside it, and
    a character's repeats are not parted from each other, unless the leaf gets too long.
    """
    line_end = codes == 10
    paragraphs = np.append(np.flatnonzero(line_end[:-1] & ~line_end[1:]) + 1, len(codes))
    hashes, width = codes * np.uint32(FACTOR), 1
    while width < WINDOW:
        wider = hashes.copy()
        wider[width:] += hashes[:-width] * np.uint32(pow(FACTOR, width, 1 << 32))
        hashes, width = wider, 2 * width
    last = hashes < 1 << (32 - LEAF_BITS)
    last[1:] &= codes[1:] != codes[:-1]
    last[:WINDOW - 1] = False
    for i in range(WINDOW - 1):  # windows that begin before the paragraph
        last[np.minimum(paragraphs + i, len(codes) - 1)] = False
    last[paragraphs - 1] = True
    leaves = np.flatnonzero(last) + 1
    sizes = np.diff(leaves, prepend=0)
    if sizes.max() > LONGEST:
        cuts = [np.arange(end - size + LONGEST, end, LONGEST)
                for end, size in zip(leaves, sizes, strict=True) if size > LONGEST]
        leaves = np.sort(np.concatenate([leaves, *cuts]))
    return leaves, paragraphs


def _leaves(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash and length of every leaf; the hash weighs each code point by its place in the leaf."""
    starts = np.append(0, ends[:-1])
    sizes = ends - starts
    places = np.arange(len(codes)) - np.repeat(starts, sizes)
    leaves = np.empty(len(ends), LEAF)
    leaves["hash"] = np.add.reduceat(codes * WEIGHTS[places], starts) >> np.uint64(32)
    leaves["size"] = sizes
    return leaves


def merkle(text: str) -> str:
    """The fingerprint of a text. Section ends depend on the paragraph alone, so an edit leaves
    the sections around it as they are. An empty text has a root only."""
    if not text:
        return _hash("")
    data = text.encode("utf-32-le", "replace")
    codes = np.frombuffer(data, np.uint32)
    ends, paragraphs = _ends(codes)
    counts = np.searchsorted(ends, paragraphs, "right").tolist()
    leaves = _leaves(codes, ends).tobytes().hex()
    sections, section, first, start = [], [], 0, 0
    for end, count in zip(paragraphs.tolist(), counts, strict=True):
        node = xxhash.xxh64_hexdigest(data[4 * start:4 * end])
        section.append(node + leaves[12 * first:12 * count])
        first, start = count, end
        if not int(node[-2:], 16) & SECTION_MASK:
            sections.append(section)
            section = []
    if section:
        sections.append(section)
    nodes = [_hash("".join(p[:16] for p in s)) for s in sections]
    return "|".join([_hash("".join(nodes)),
                     *("/".join([n, *s]) for n, s in zip(nodes, sections, strict=True))])


def likeness(a: str, b: str) -> float:
    """Share of two texts' characters in leaves that both have, from 0 to 1, by fingerprint.

    Equal roots give 1 at once, and equal sections and paragraphs are not opened.
    """
    if a[:16] == b[:16]:
        return 1.0
    left, right = a.split("|")[1:], b.split("|")[1:]
    total = sum(int(_opened(p for s in side for p in s.split("/")[1:])["size"].sum())
                for side in (left, right))
    left, right = ([p for s in side for p in s.split("/")[1:]] for side in _differing(left, right))
    left, right = (_opened(side) for side in _differing(left, right))
    differing = int(left["size"].sum() + right["size"].sum())
    (x, n), (y, m) = (np.unique(side["hash"].astype(np.int64) << 16 | side["size"], return_counts=True)
                      for side in (left, right))
    known, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = total - differing + 2 * int((np.minimum(n[i], m[j]) * (known & 0xFFFF)).sum())
    return common / total if total else 0.0


def _differing(left: list[str], right: list[str]) -> tuple[list[str], list[str]]:
    """Nodes of each side that have no equal on the other."""
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())


def _opened(paragraphs: Iterable[str]) -> np.ndarray:
    """The leaves of paragraphs."""
    return np.frombuffer(bytes.fromhex("".join(p[16:] for p in paragraphs)), LEAF)


def edits(a: str, b: str) -> list[tuple[int, int, int, int]]:
    """Where two texts differ, by their fingerprints: the ranges ``start, end`` in the first text and
    ``start, end`` in the second, in code points and in order.

    Only branches that differ are opened: first the differing sections, in them the differing
    paragraphs, and in those the differing leaves, so a range reaches to the ends of its leaves.
    """
    ranges = []
    if a[:16] == b[:16]:
        return ranges
    left, right = ([_Paragraphs(s) for s in text.split("|")[1:]] for text in (a, b))
    for sections, at, others, other_at in _changes(left, right, 0, 0):
        paragraphs, other_paragraphs = ([_Leaves(p) for s in side for p in s.paragraphs]
                                        for side in (sections, others))
        for mine, start, theirs, other_start in _changes(paragraphs, other_paragraphs, at, other_at):
            leaves, other_leaves = ([_Leaf(*leaf) for p in side for leaf in p.leaves.tolist()] for side in (mine, theirs))
            for gone, first, new, other_first in _changes(leaves, other_leaves, start, other_start):
                found = (first, first + sum(x.size for x in gone), other_first, other_first + sum(x.size for x in new))
                if ranges and ranges[-1][1::2] == found[::2]:
                    found = (ranges[-1][0], found[1], ranges.pop()[2], found[3])
                ranges.append(found)
    return ranges


class _Leaf(NamedTuple):
    node: int
    size: int


class _Leaves:
    """A paragraph: its hash, its leaves and their length."""

    def __init__(self, paragraph: str):
        self.node, self.leaves = paragraph[:16], _opened([paragraph])

    @property
    def size(self) -> int:
        return int(self.leaves["size"].sum())


class _Paragraphs:
    """A section: its hash, its paragraphs and their length."""

    def __init__(self, section: str):
        self.node, *self.paragraphs = section.split("/")

    @property
    def size(self) -> int:
        return int(_opened(self.paragraphs)["size"].sum())


def _changes(left: list, right: list, at: int, other_at: int) -> Iterator[tuple[list, int, list, int]]:
    """Runs of nodes that differ, each with the place in its text where it starts. In long lists very
    common nodes are only matched beside others, which keeps the time in proportion."""
    same = SequenceMatcher(None, [x.node for x in left], [x.node for x in right])
    for kind, i, j, k, m in same.get_opcodes():
        if kind != "equal":
            yield left[i:j], at, right[k:m], other_at
        at += sum(x.size for x in left[i:j])
        other_at += sum(x.size for x in right[k:m])


def fingerprint(text: Column | str) -> Column:
    """The Merkle fingerprint of a text column; null counts as empty."""

    @F.arrow_udf("string")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([merkle(t.as_py() or "") for t in texts], pa.string())

    return prints(text)


def edited_ranges(fingerprint: Column | str, other: Column | str) -> Column:
    """``edits`` of two columns of fingerprints, as an array of structs; null if either is null."""
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "other_start", "other_end")]))

    @F.arrow_udf("array<struct<start: long, end: long, other_start: long, other_end: long>>")
    def ranges(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pairs in batches:
            found = [None if None in pair else [dict(zip(("start", "end", "other_start", "other_end"), r, strict=True))
                                                for r in edits(*pair)]
                     for pair in zip(*(side.to_pylist() for side in pairs), strict=True)]
            yield pa.array(found, kind)

    return ranges(fingerprint, other)


def compared(text: Column | str, *others: Column | str) -> Column:
    """Fingerprints of several texts and how alike the first is to each other one.

    The result is a struct of the arrays ``fingerprints`` (first the text's own) and
    ``likenesses`` (by the order of ``others``). A null text counts as empty.
    """

    @F.arrow_udf("struct<fingerprints: array<string>, likenesses: array<double>>")
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kind = pa.struct([("fingerprints", pa.list_(pa.string())),
                          ("likenesses", pa.list_(pa.float64()))])
        for columns in batches:
            rows = []
            for texts in zip(*columns, strict=True):
                prints = [merkle(t.as_py() or "") for t in texts]
                rows.append({"fingerprints": prints,
                             "likenesses": [likeness(prints[0], other) for other in prints[1:]]})
            yield pa.array(rows, kind)

    return compare(text, *others)
