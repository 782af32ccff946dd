"""Files of token ids, entropy coded and readable in parallel.

``write_tokens`` stores a corpus as a folder of two Parquet tables:

- ``pages``: runs of documents in ascending ``doc_id`` order, from the first file to the last. A page
  has the documents' ids and lengths, the position of its first token in the whole corpus, and its
  tokens in rANS blocks with the coders' states and a checksum of each block's ids as checkpoints.
- ``frequencies``: how often each token id occurs in the corpus, shared by all blocks.

Pages don't depend on each other, so readers split the folder as they split any Parquet table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import join_path, stage
from orderlens.llm import rans
from orderlens.llm.tokens import batches_of_text, tokenizer

PAGE_TOKENS = 1 << 20

IDS = "part int, before long, tokens long, doc_ids binary, lengths binary, ids binary"
PAGES = ("part string, first_token long, tokens long, doc_ids binary, lengths binary, states binary, "
         "words binary, word_counts binary, checksums binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each and store all ids below ``path``.

    A null text is empty. Documents are stored in ascending ``doc_id`` order, those without an id
    first; the order of those with the same id, or without one, depends on their texts only. ``path``
    must not exist yet.
    """
    spark = docs.sparkSession
    order = ["doc_id", F.xxhash64("text")]
    rows = (docs.select("doc_id", "text").repartitionByRange(*order)
            .sortWithinPartitions(*order, "text")
            .withColumn("part", F.spark_partition_id()))
    ids = stage(rows.mapInArrow(_encoder(tokenizer_path, end_id), IDS), "token-ids")
    counts = (ids.select("ids").mapInArrow(_count, "id long, count long")
              .groupBy("id").agg(F.sum("count").alias("count")))
    counts.coalesce(1).write.parquet(join_path(path, "frequencies"))
    table = _frequencies(spark, path)
    starts = ids.groupBy("part").agg(F.sum("tokens").alias("size")).selectExpr(
        "part", "sum(size) over (order by part) - size as part_start")
    # Tasks take the stored ids in any order, so each part of them gets a folder; these sort as the parts do.
    pages = (ids.join(F.broadcast(starts), "part").withColumn("first_token", F.expr("part_start + before"))
             .select(F.lpad(F.col("part").cast("string"), 8, "0").alias("part"), "first_token", "tokens", "doc_ids",
                     "lengths", "ids").mapInArrow(_packer(table), PAGES))
    (pages.sortWithinPartitions("part", "first_token").write.option("compression", "uncompressed")
     .partitionBy("part").parquet(join_path(path, "pages")))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers. A block whose checksum does not fit its ids raises an error.
    """
    table = _frequencies(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Frequencies(table)
        for page in _rows(batches):
            yield _documents(page, coder)

    return spark.read.schema(PAGES).parquet(join_path(path, "pages")).mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """Counts by token id; as long as the vocabulary, whatever the size of the corpus."""
    rows = spark.read.parquet(join_path(path, "frequencies")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["count"]
    return counts if rows else np.ones(1, np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _encoder(tokenizer_path: str, end_id: int):
    """Pages of plain ids; ``before`` counts the ids of earlier pages of the same partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = tokenizer(tokenizer_path), np.uint32(end_id).tobytes()
        doc_ids, texts, size, part, before = [], [], 0, 0, 0

        def page():
            ids = b"".join(texts)
            lengths = np.array([len(t) // 4 for t in texts], "<i8")
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "tokens": size, "lengths": lengths.tobytes(),
                "doc_ids": _pack_ids(doc_ids), "ids": _planes(np.frombuffer(ids, "<u4"))}],
                pa.schema([("part", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()),
                           ("doc_ids", pa.binary()), ("lengths", pa.binary()),
                           ("ids", pa.binary())]))

        for batch in batches:
            names, at = batch.column("doc_id").to_pylist(), 0
            for group in batches_of_text(batch.column("text")):
                part = batch.column("part")[at].as_py()
                for ids in own.encode(group):
                    doc_ids.append(names[at])
                    texts.append(ids + end)
                    size += len(texts[-1]) // 4
                    at += 1
                    if size >= PAGE_TOKENS:
                        yield page()
                        before += size
                        doc_ids, texts, size = [], [], 0
        if texts:
            yield page()

    return encode


def _pack_ids(doc_ids: list[int | None]) -> bytes:
    """Ids as 64-bit integers, after one byte each that says whether there is one."""
    known = np.array([i is not None for i in doc_ids], np.uint8)
    return known.tobytes() + np.array([i or 0 for i in doc_ids], "<i8").tobytes()


def _planes(ids: np.ndarray) -> bytes:
    """The ids' lowest bytes, then the next, and so on: planes of few values compress well."""
    return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for row in _rows(batches):
        counts = np.bincount(_from_planes(row["ids"]), minlength=len(total))
        counts[:len(total)] += total
        total = counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])


def _packer(counts: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Frequencies(counts)
        for row in _rows(batches):
            ids = _from_planes(row.pop("ids"))
            states, words, word_counts = rans.encode(ids, coder)
            row |= {"states": states.tobytes(), "words": words.tobytes(),
                    "word_counts": word_counts.astype("<i8").tobytes(),
                    "checksums": _checksums(ids).tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.string()), ("first_token", pa.int64()), ("tokens", pa.int64())] +
                [(n, pa.binary()) for n in ("doc_ids", "lengths", "states", "words",
                                            "word_counts", "checksums")]))

    return pack


def _checksums(ids: np.ndarray) -> np.ndarray:
    """CRC32 of each block's ids."""
    ids = ids.astype("<u4")
    return np.array([zlib.crc32(ids[i:i + rans.BLOCK]) for i in range(0, len(ids), rans.BLOCK)],
                    "<u4")


def _documents(page: dict, coder: rans.Frequencies) -> pa.RecordBatch:
    ids = rans.decode(np.frombuffer(page["states"], np.uint64).reshape(-1, rans.LANES),
                      np.frombuffer(page["words"], np.uint32),
                      np.frombuffer(page["word_counts"], "<i8"), page["tokens"], coder)
    if _checksums(ids).tobytes() != page["checksums"]:
        raise ValueError(f"damaged block in the page that starts at token {page['first_token']}")
    lengths = np.frombuffer(page["lengths"], "<i8")
    ends = np.cumsum(lengths)
    known = np.frombuffer(page["doc_ids"], np.uint8, len(lengths)).astype(bool)
    names = np.frombuffer(page["doc_ids"], "<i8", len(lengths), len(lengths))
    data = ids.astype("<u4").tobytes()
    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(lengths),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(names, mask=~known), pa.array(page["first_token"] + ends - lengths),
         pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"])
