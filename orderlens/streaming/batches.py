"""Exactly-once micro-batch output with plain Parquet.

``foreachBatch`` may run a batch again after a restart (same batch id, same rows). Every batch's
output goes to its own folder ``batch_id=<n>`` written in overwrite mode, so a replay replaces
what the failed attempt left instead of adding to it. The streaming checkpoint records which
batches finished; readers see the union of the batch folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import join_path
from orderlens.sources import records


@dataclass(frozen=True)
class BatchLog:
    """An append-only table made of one Parquet folder per micro-batch."""

    spark: SparkSession
    root: str

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(join_path(self.root, f"batch_id={batch_id}"))

    def read(self, schema: T.StructType) -> DataFrame:
        """All batches (with a ``batch_id`` column); empty with ``schema`` before the first.

        Rows of compacted batches have the ``batch_id`` of the last of them.
        """
        summary = records.current(self.spark, self._summaries) or {"through": -1}
        later = [join_path(self.root, n) for n in records.names(self.spark, self.root)
                 if n.startswith("batch_id=") and int(n.partition("=")[2]) > summary["through"]]
        if later:
            rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*later)
        else:
            rows = self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        if "folder" not in summary:
            return rows
        earlier = self.spark.read.schema(schema).parquet(join_path(self._summaries, summary["folder"]))
        return earlier.withColumn("batch_id", F.lit(summary["through"])).unionByName(rows)

    def compact(self, schema: T.StructType, summarise: Callable[[DataFrame], DataFrame], through: int,
                after: int = 1) -> bool:
        """Let readers use ``summarise(rows)`` in place of the batches up to ``through``, which must be
        finished. Nothing is done, and False returned, for fewer than ``after`` new batches."""
        summary = records.current(self.spark, self._summaries) or {"through": -1}
        if through - summary["through"] < after:
            return False
        folder = f"batches-{uuid.uuid4().hex}"
        rows = self.read(schema).where(F.col("batch_id") <= through)
        summarise(rows).select(*schema.fieldNames()).write.parquet(join_path(self._summaries, folder))
        records.replace(self.spark, self._summaries, {"folder": folder, "through": through})
        return True

    @property
    def _summaries(self) -> str:
        return join_path(self.root, "_summaries")


def run_available(stream_writer, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
