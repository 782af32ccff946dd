"""Global ranks without a single-task window.

``Window.orderBy(...)`` without a partition key sends every row to one task. ``count_beyond``
instead counts, for every row, how many rows have a strictly smaller (or larger) value:

1. rows are pre-aggregated to one row per distinct value (a hot value collapses to one row);
2. the distinct values are range-partitioned, and a running count is taken inside each range;
3. each range's offset is the total of the ranges before it — one number per range, so that
   table is as small as the partition count;
4. the counts are joined back to the rows by value.

The range-partitioned table is stored in the shared folder once, so that both uses of it see
the same partition boundaries and the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import stage


def _ranges(values: DataFrame, value: str, ascending: bool, partitions: int | None) -> DataFrame:
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    key = F.col(value).asc() if ascending else F.col(value).desc()
    ranged = (values.repartitionByRange(n, key)
              .withColumn("_range", F.spark_partition_id()))
    return stage(ranged, "ranges")


def count_beyond(df: DataFrame, value: str, out: str, ascending: bool = True,
                 distinct: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller
    (``ascending``) or strictly larger (not ``ascending``) than this row's.

    With ``distinct`` it counts distinct values instead of rows (a dense rank minus one).
    Rows whose value is null get null.
    """
    present = df.where(F.col(value).isNotNull())
    if distinct:
        values = present.select(value).distinct().withColumn("_n", F.lit(1).cast("bigint"))
    else:
        values = present.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _ranges(values, value, ascending, partitions)
    order = F.col(value).asc() if ascending else F.col(value).desc()
    before = Window.partitionBy("_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_t"))
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_t").over(prior), F.lit(0)).alias("_off"))
    counted = (local.join(F.broadcast(offsets), "_range")
               .select(value, (F.col("_local") + F.col("_off")).cast("bigint").alias(out)))
    return df.join(counted, value, "left")
