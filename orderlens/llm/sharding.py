"""Rendezvous hashing of records over weighted shards.

Each record scores every shard by a hash of its key and the shard's name, weighted by the shard's
size, and goes to the highest score. A new shard only takes records, all other records stay; a
removed shard's records are spread over the rest. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 200_000  # records numbered together, about


def shard_of(key: Column | str, weights: list[float]) -> Column:
    """Number of the shard that a key belongs to; a null key is a key like any other.

    A shard of twice the weight gets twice the records; one of weight 0 gets none. Equal scores,
    which are next to impossible, go to the shard with the higher number.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\0null"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 bits of the hash as a number between 0 and 1, never 0 or 1 itself.
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
            scores.append(F.struct((F.lit(-float(weight)) / F.log((bits + 0.5) / 2.0 ** 53))
                                   .alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(records: DataFrame, shard: str, order: str, slot: str = "slot") -> DataFrame:
    """``records`` with a number per shard that starts at 0 and has no gaps.

    Records of a shard are numbered in buckets of their ``order`` value's hash, so that no task
    has to sort a whole shard; inside a bucket they follow ``order``.
    """
    buckets = max(1, records.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64(order), F.lit(buckets))
    counts = records.groupBy(F.col(shard).alias("of_shard"), bucket.alias("of_bucket")).count()
    before = counts.selectExpr(
        "of_shard", "of_bucket",
        "sum(count) over (partition by of_shard order by of_bucket) - count as first_slot")
    rows = records.select(F.struct("*").alias("row"), F.col(shard).alias("shard_key"),
                          F.col(order).alias("order_key"), bucket.alias("bucket_key"))
    numbered = rows.selectExpr("row", "shard_key", "bucket_key", "row_number() over (partition by "
                               "shard_key, bucket_key order by order_key) - 1 as place")
    placed = numbered.join(before, (numbered["shard_key"] == before["of_shard"]) &
                           (numbered["bucket_key"] == before["of_bucket"]))
    kept = [F.col("row")[c].alias(c) for c in records.columns if c != slot]
    return placed.select(*kept, (F.col("place") + F.col("first_slot")).cast("long").alias(slot))
