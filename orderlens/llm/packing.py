"""Best-fit packing of documents into training sequences of a fixed capacity.

A sequence holds few documents of one source and never two of one duplicate cluster, so that copies
and one site's boilerplate are spread over many sequences. Documents are dealt into independent
cells by a hash of their key; in each cell the longest go first, every one into the tightest open
bin that has room and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_ROWS = 20_000  # pieces packed together, about


class Bins:
    """Open bins in order of the room left; each knows its sources and clusters as bitmaps.

    A bin has ``per_source`` source bitmaps: bitmap k has the sources with more than k members.
    """

    def __init__(self, capacity: int, per_source: int = 1):
        self.capacity, self.per_source = capacity, per_source
        self.open: list[tuple[int, int]] = []
        self.sources: list[list[int]] = []
        self.clusters: list[int] = []
        self.members: list[int] = []

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int, int]:
        """Bin, position and offset of a piece in the tightest compatible bin.

        The search starts at the first bin with enough room and goes on to its successors while
        the bitmaps show a conflict. ``source`` and ``cluster`` are single bits, 0 for none.
        """
        at = bisect_left(self.open, (length, -1))
        while at < len(self.open):
            number = self.open[at][1]
            if not (self.sources[number][-1] & source or self.clusters[number] & cluster):
                room = self.open.pop(at)[0]
                break
            at += 1
        else:
            number, room = len(self.members), self.capacity
            self.sources.append([0] * self.per_source)
            self.clusters.append(0)
            self.members.append(0)
        for k, sources in enumerate(self.sources[number]):
            self.sources[number][k] |= source
            source &= sources
        self.clusters[number] |= cluster
        self.members[number] += 1
        if room > length:
            insort(self.open, (room - length, number))
        return number, self.members[number] - 1, self.capacity - room


def pack(docs: DataFrame, length: Column, capacity: int, per_source: int = 4,
         source: str = "source", cluster: Column | None = None, key: str = "doc_id") -> DataFrame:
    """Places of all pieces: ``doc_id, part, start, length, sequence_id, position, offset``, and
    ``key`` if that is another column than ``doc_id``.

    ``length`` is each document's length in the unit of ``capacity`` (null counts as 0).
    A document longer than ``capacity`` is cut: its full pieces fill sequences of their own and
    the rest is packed. At most ``per_source`` pieces in a sequence share a source. ``cluster`` says which documents are copies of each other; by default
    those whose text is equal but for case and white space. Documents without a source have no
    source conflict. ``key`` is a column of whole numbers that tells the rows apart; where ids may
    repeat or be missing, number the rows first (``config.numbered``). Every document has at least one piece, an empty one of length 0.
    """
    size = F.coalesce(length.cast("long"), F.lit(0).cast("long"))
    if cluster is None:
        plain = F.lower(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")))
        cluster = F.xxhash64(plain)
    items = docs.select(F.col(key).alias("key"), F.col("doc_id").alias("id"), size.alias("size"),
                        F.col(source).alias("source"), cluster.alias("cluster"))
    full = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / capacity).cast("long")
    cells = max(1, docs.count() // CELL_ROWS)
    rest = items.select(
        "key", "id", full.alias("part"), "source", "cluster",
        (F.col("size") - full * capacity).alias("length"),
        F.pmod(F.xxhash64("key", F.lit("cell")), F.lit(cells)).alias("cell"))

    def fill(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_fill(table.to_pylist(), capacity, per_source), schema=pa.schema([
            ("key", pa.int64()), ("id", pa.int64()), ("part", pa.int64()), ("length", pa.int64()),
            ("bin", pa.string()), ("position", pa.int32()), ("offset", pa.int64())]))

    packed = rest.groupBy("cell").applyInArrow(
        fill, "key long, id long, part long, length long, bin string, position int, offset long")
    whole = (items.filter(F.col("size") > capacity)
             .select("key", "id",
                     F.explode(F.sequence(F.lit(0).cast("long"), full - 1)).alias("part"))
             .select("key", "id", "part", F.lit(capacity).cast("long").alias("length"),
                     F.concat_ws("-", F.lit("whole"), "key", "part").alias("bin"),
                     F.lit(0).alias("position"), F.lit(0).cast("long").alias("offset")))
    return packed.unionByName(whole).select(
        F.col("id").alias("doc_id"), "part", (F.col("part") * capacity).alias("start"), "length",
        F.col("bin").alias("sequence_id"), "position", "offset",
        *([] if key == "doc_id" else [F.col("key").alias(key)]))


def _fill(rows: list[dict], capacity: int, per_source: int = 1) -> list[dict]:
    """Pack the pieces of one cell, longest first."""
    bins, sources, clusters = Bins(capacity, per_source), {}, {}
    copies: dict[int, int] = {}
    for row in rows:
        copies[row["cluster"]] = copies.get(row["cluster"], 0) + 1
    rows.sort(key=lambda r: (-r["length"], r["id"] is None, r["id"] or 0, r["key"] or 0))
    out = []
    for row in rows:
        source = 0
        if row["source"] is not None:
            source = 1 << sources.setdefault(row["source"], len(sources))
        cluster = 0
        if copies[row["cluster"]] > 1:
            cluster = 1 << clusters.setdefault(row["cluster"], len(clusters))
        number, position, offset = bins.place(row["length"], source, cluster)
        out.append({"key": row["key"], "id": row["id"], "part": row["part"], "length": row["length"],
                    "bin": f"{row['cell']}-{number}", "position": position, "offset": offset})
    return out


def sequences(docs: DataFrame, places: DataFrame, key: str = "doc_id") -> DataFrame:
    """``places`` with the text of every piece; lengths must be counted in code points. ``key`` is
    the column that ``pack`` told the rows apart by."""
    texts = docs.select(F.col(key).alias("whole key"), F.coalesce("text", F.lit("")).alias("whole"))
    piece = F.substring(F.col("whole"), (F.col("start") + 1).cast("int"),
                        F.col("length").cast("int"))
    return places.join(texts, places[key].eqNullSafe(texts["whole key"])).select(
        places["*"], piece.alias("text"))
