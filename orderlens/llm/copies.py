"""Exact duplicates: texts that are identical once ASCII white space is deleted.

Two passes of a Bloom filter keep unique documents out of every shuffle. The first pass notes which
places of the filter were set once and which more than once; the second finds the documents all of
whose places were set more than once. Only those can have a copy, so only they are grouped.
A filter has at most ``FILTER_BITS`` places. More documents than it can hold are dealt into parts by
their hash, each with a filter of its own, so filters stay small and selective at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import numbered, stage

WHITE_SPACE = " \t\n\v\f\r"
FILTER_BITS = 1 << 27  # places of one filter: 16 MB, sent to every executor
ROW_BITS = 16          # places of the filter for each document
PROBES = 4             # places that one hash sets
BUILDERS = 32          # tasks that note places at once, each in a filter of its own
PAGE = 1 << 20         # bytes of a filter that one task merges


def exact_duplicates(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` and the columns ``carried`` of every row.

    Of equal texts the row with the most code points stays, then the one with the smallest
    ``doc_id``; ``keep_id`` is its id. A null text counts as empty. A row without ``doc_id`` stays
    only if no row of the same length has one, and of rows that agree in all this exactly one does.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)
    prints = stage(docs.select("doc_id", *carried, F.char_length(text).alias("_chars"),
                               F.monotonically_increasing_id().alias("_row"),
                               digest.alias("text_sha256"), F.xxhash64(digest).alias("_hash")), "prints")
    marked = _marked(prints)
    alone = marked.filter(~F.col("_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256", *carried)
    # Stored groups let adaptive execution split the rows of a text with very many copies.
    first = F.min(F.struct(-F.col("_chars"), F.col("doc_id").isNull(), "doc_id", "_row"))
    groups = stage(marked.filter("_repeated").groupBy("text_sha256").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("group_size")), "groups")
    grouped = marked.filter("_repeated").join(groups, "text_sha256").select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256", *carried)
    return alone.unionByName(grouped)


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, whole; ``exact_duplicates`` says which."""
    rows = numbered(docs, "row number")
    found = exact_duplicates(rows, carried=("row number",))
    return rows.join(found.filter(~F.col("kept")), "row number", "left_anti").select(docs.columns)


def _marked(prints: DataFrame) -> DataFrame:
    """``prints``, stored, with ``_repeated``: false only if no other row has the same ``_hash``."""
    n = prints.count()
    parts = -(-n * ROW_BITS // FILTER_BITS) or 1
    bits = min(FILTER_BITS, max(1 << 13, 1 << (n * ROW_BITS - 1).bit_length() if n else 0))
    found = []
    for part in range(parts):
        own = prints.filter(F.pmod("_hash", F.lit(parts)) == part)
        repeated = _set_again(own.select("_hash"), bits)
        found.append(stage(own.withColumn("_repeated", _all_set("_hash", repeated)), "marked"))
    return reduce(DataFrame.unionByName, found)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The places of each hash in a filter of ``bits`` places, a power of two."""
    hashes = hashes.view(np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(bits - 1)


def _set(filter_bytes: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(filter_bytes, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _is_set(filter_bytes: np.ndarray, places: np.ndarray) -> np.ndarray:
    return filter_bytes[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1


def _set_again(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter of the places that the hashes set more than once."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            places, times = np.unique(_places(batch.column(0).to_numpy(), bits), return_counts=True)
            _set(again, places[(times > 1) | _is_set(once, places)])
            _set(once, places)
        if once.any():
            for start in range(0, len(once), PAGE):
                pages = [side[start:start + PAGE].tobytes() for side in (once, again)]
                yield pa.RecordBatch.from_pylist([{"page": start // PAGE, "once": pages[0], "again": pages[1]}])

    def merge(table: pa.Table) -> pa.Table:
        once = again = np.uint8(0)
        for a, b in zip(table["once"], table["again"], strict=True):
            a, b = (np.frombuffer(x.as_py(), np.uint8) for x in (a, b))
            again = again | b | (once & a)
            once = once | a
        return pa.table({"page": table["page"][:1], "again": [again.tobytes()]})

    noted = hashes.coalesce(BUILDERS).mapInArrow(note, "page long, once binary, again binary")
    merged = noted.groupBy("page").applyInArrow(merge, "page long, again binary").collect()
    return np.frombuffer(b"".join(r["again"] for r in sorted(merged, key=lambda r: r["page"]))
                         or bytes(bits // 8), np.uint8)


def _all_set(hashes: Column | str, filter_bytes: np.ndarray) -> Column:
    """Whether all places of a hash are set in the filter."""

    @F.arrow_udf("boolean")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            places = _places(values.to_numpy(zero_copy_only=False), 8 * len(filter_bytes))
            yield pa.array(_is_set(filter_bytes, places).all(axis=1))

    return test(hashes)
