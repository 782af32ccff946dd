"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at few differing bits.

Linked fingerprints are found by pigeonring filtering. The 64 bits form a ring of
``max_bits + 1`` segments. If two fingerprints differ in at most ``max_bits`` bits, then from some
segment on, every chain of l consecutive segments differs in at most l - 1 bits: the first segment
is equal, the first two differ in one bit at most, and so on round the ring. Candidates therefore
share a whole segment and one half of the next, and are dropped at the first longer chain that
exceeds its budget; the chain over the whole ring is the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import stage
from orderlens.operators.components import connected_components

SEED = 42
GROUP_ROWS = 100_000  # candidate rows that one call compares at once, about
HOT_ROWS = 30_000     # a bucket with more fingerprints is compared in pairs of blocks
SHORT_RUN = 32        # buckets up to this size are compared pair by pair


def simhash(text: str, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text.

    A-Z become lower case, words are split at ASCII white space, and a bit is set if it is set in
    more than half of the XXH64 hashes of the shingles, repeats included. A text of fewer words
    is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        pieces = [b" ".join(words)]
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    seed, digest = SEED, xxhash.xxh64_intdigest
    hashes = np.array([digest(p, seed) for p in pieces], np.uint64)
    return int(_majority(hashes))


def _majority(hashes: np.ndarray) -> np.uint64:
    """Bits set in more than half of ``hashes``; blocks of 255 rows keep the sums in one byte."""
    padded = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    counts = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """``simhash`` of a text column as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([simhash(t.as_py() or "", shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return prints(text)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id`` and the columns ``carried`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``fingerprint`` has 16
    lowercase hex digits. A null text counts as empty. A row without ``doc_id`` is linked like
    any other but never names a component, which is null if none of its rows has an id.
    """
    prints = stage(docs.select("doc_id", *carried, fingerprint("text", shingle).alias("print")), "prints")
    firsts = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "firsts")
    classes = connected_components(links(firsts, max_bits)).withColumnRenamed("node", "print")
    joined = firsts.join(classes, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("class"))
    smallest = joined.groupBy("class").agg(F.min("first").alias("component_id"))
    named = stage(joined.join(smallest, "class").select("print", "component_id"), "named")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", *carried)


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``prints.print`` that connect exactly what
    all pairs within ``max_bits`` bits connect, without listing all those pairs.

    A group of similar fingerprints is reduced to links with one of its members where it is
    found, so the result has at most a few links for each fingerprint. Buckets beyond
    ``HOT_ROWS`` fingerprints are cut into blocks, and every pair of blocks is compared.
    """
    ring = max_bits + 1
    keys = [F.struct(F.lit(2 * i + half).alias("place"),
                     F.col("print").bitwiseAND(_signed(_head(i, half, ring))).alias("bits"))
            for i in range(ring) for half in (0, 1)]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("key")).select(
        "print", "key.place", "key.bits")
    hot = (rows.groupBy("place", "bits").count().filter(F.col("count") > HOT_ROWS)
           .withColumn("blocks", F.ceil(F.col("count") / HOT_ROWS).cast("int")).drop("count"))
    groups = max(1, prints.count() * len(keys) // GROUP_ROWS)
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pair = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
            "place", "bits", F.least(block, other), F.greatest(block, other)))))
    dealt = rows.join(hot, ["place", "bits"], "left").withColumn("pair", pair).select(
        "print", "place", "bits",
        F.coalesce("pair", F.pmod(F.xxhash64("place", "bits"), F.lit(groups))).alias("group"))

    def compare(table: pa.Table) -> pa.Table:
        found = _links(*(table[c].to_numpy() for c in ("place", "bits", "print")), ring)
        return pa.table({"a": found[0], "b": found[1]})

    return dealt.groupBy("group").applyInArrow(compare, "a long, b long")


def _segment(i: int, ring: int) -> int:
    """Mask of a segment of the ring."""
    low, high = 64 * (i % ring) // ring, 64 * (i % ring + 1) // ring
    return (1 << high) - (1 << low)


def _head(i: int, half: int, ring: int) -> int:
    """Mask of segment ``i`` and one half of the next, of which two equal segments differ in one
    bit at most, so that one half is equal."""
    if ring == 1:
        return _segment(0, 1)
    following = _segment(i + 1, ring)
    low = (following & -following).bit_length() - 1
    middle = (low + following.bit_length()) // 2
    part = following & ((1 << middle) - 1)
    return _segment(i, ring) | (part if half == 0 else following ^ part)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _within(differing: np.ndarray, start: np.ndarray, ring: int) -> np.ndarray:
    """Positions in ``differing`` (XOR of two fingerprints) where all chains from segment
    ``start`` on keep to their budget."""
    chains = np.zeros((ring, ring), np.uint64)
    for i in range(ring):
        mask = 0
        for length in range(ring):
            mask |= _segment(i + length, ring)
            chains[i, length] = mask
    kept = np.arange(len(differing))
    start = np.broadcast_to(start, len(differing))
    for length in range(1, ring):
        ones = np.bitwise_count(differing[kept] & chains[start[kept], length])
        kept = kept[ones <= length]
    return kept


def _links(place: np.ndarray, bits: np.ndarray, prints: np.ndarray,
           ring: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member of a component of these rows with the component's smallest member."""
    order = np.lexsort((prints, bits, place))
    place, bits, prints = place[order], bits[order], prints[order].view(np.uint64)
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (bits[1:] != bits[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(place)))
    ends = np.repeat(starts + sizes, sizes)
    short = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes))
    pairs = []
    for gap in range(1, SHORT_RUN):
        short = short[short + gap < ends[short]]
        if not len(short):
            break
        near = short[_within(prints[short] ^ prints[short + gap], place[short] // 2, ring)]
        pairs.append((near, near + gap))
    for i in np.flatnonzero(sizes > SHORT_RUN):
        pairs += _spread(prints, starts[i], starts[i] + sizes[i], place[starts[i]] // 2, ring)
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends_a = prints[np.concatenate([p[0] for p in pairs])]
    ends_b = prints[np.concatenate([p[1] for p in pairs])]
    values = np.unique(np.concatenate([ends_a, ends_b]))
    a, b = np.searchsorted(values, ends_a), np.searchsorted(values, ends_b)
    root = _roots(a, b, len(values))
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved].view(np.int64), values[root[moved]].view(np.int64)


def _spread(prints: np.ndarray, start: int, end: int, place: int,
            ring: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links inside one large bucket: each fingerprint is compared with those not reached yet,
    so a dense group costs little more than one comparison for each member."""
    rest, found = np.arange(start, end), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = _within(prints[rest] ^ prints[one], np.int64(place), ring)
            if len(near):
                found.append((np.full(len(near), one), rest[near]))
                waiting.extend(rest[near])
                rest = np.delete(rest, near)
    return found


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root
