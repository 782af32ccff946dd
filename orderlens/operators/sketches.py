"""Approximate aggregates with bounded memory per task.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* line-amount quantiles per month: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter products: mergeable Misra-Gries summaries. Each task keeps at most ``k`` weighted
  counters over its lines (pandas inside the task); the per-task summaries are summed by product
  in one shuffle. A product's summed counter under-counts it by at most U/(k+1), U being the
  total units, so with ``k`` = 1999 every estimate is within 0.05 % of U.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import iso_date, line_amount


def _dated_lines(order_lines: DataFrame) -> DataFrame:
    return (order_lines.withColumn("_d", iso_date("order_date")).where(F.col("_d").isNotNull())
            .withColumn("order_year", F.year("_d").cast("int"))
            .withColumn("order_month", F.month("_d").cast("int")))


def approx_distinct_customers_per_month(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month, with the exact line count."""
    return (_dated_lines(order_lines).where(F.col("customer_id").isNotNull())
            .groupBy("order_year", "order_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers"),
                 F.count(F.lit(1)).alias("n_lines")))


def approx_line_amount_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the line amount per order month."""
    amounts = (_dated_lines(order_lines).withColumn("amount", line_amount())
               .where(F.col("amount").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (amounts.groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
            .select("order_year", "order_month", "n_lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


SUMMARY_SCHEMA = "product_id bigint, counter bigint, is_total boolean"


def misra_gries(k: int):
    """Per-task weighted Misra-Gries summary of (product_id, quantity) batches.

    Emits at most ``k`` (product, counter) rows plus one row with the task's total units.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += int(batch["quantity"].sum())
            sums = batch.groupby("product_id")["quantity"].sum().astype("int64")
            counters = counters.add(sums, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"product_id": counters.index.astype("int64"),
                            "counter": counters.values.astype("int64"), "is_total": False})
        yield pd.concat([out, pd.DataFrame({"product_id": [None], "counter": [total],
                                             "is_total": [True]})], ignore_index=True)

    return summarise


def approx_heavy_hitter_products(order_lines: DataFrame, share: float = 0.005,
                                 k: int = 1999) -> DataFrame:
    """Products holding at least ``share`` of all units (one pass, ``k`` counters per task).

    The estimate is the summed counter plus half the largest possible under-count, so it is
    within U/(2(k+1)) of the true units. A product is reported when its estimate reaches
    0.9 × ``share`` of U: every product at ``share`` or above is kept and none below
    0.8 × ``share`` is.
    """
    lines = (order_lines.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
             .select("product_id", "quantity"))
    summaries = lines.mapInPandas(misra_gries(k), SUMMARY_SCHEMA)
    merged = (summaries.groupBy("is_total", "product_id")
              .agg(F.sum("counter").alias("counter")))
    merged = merged.persist()
    total_row = merged.where("is_total").agg(F.sum("counter")).first()[0]
    units = int(total_row or 0)
    slack = units / (k + 1)
    cutoff = 0.9 * share * units
    return (merged.where(~F.col("is_total") & (F.col("counter") + F.lit(slack / 2) >= cutoff))
            .select("product_id",
                    F.round(F.col("counter") + F.lit(slack / 2)).cast("bigint")
                    .alias("est_quantity")))
