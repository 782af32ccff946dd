"""Market-basket analysis over the sales fact table.

A basket is the set of distinct products of one (order_id, customer_id). Pair counting follows
A-priori: products in fewer than ``min_baskets`` baskets cannot be in a frequent pair, so they are
removed before baskets are paired. Pairs are formed only inside one basket (an order's lines,
not a customer's history), then counted with partial aggregation.

Baskets are reduced to distinct products before pairing, so a basket yields at most k(k-1)/2
pairs for its k distinct frequent products: the pair count is bounded by the product catalogue,
not by how many lines the order holds. An order holding a large share of all lines still
becomes one row per distinct product before the self-join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(silver: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id, product_id) of lines with an order id and a product."""
    return (silver.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "customer_id", "product_id").distinct())


def basket_count(silver: DataFrame) -> DataFrame:
    """One row: the number of baskets B (orders with an id, with or without a product)."""
    return (silver.where(F.col("order_id").isNotNull())
            .select("order_id", "customer_id").distinct()
            .agg(F.count(F.lit(1)).alias("B")))


def product_pair_affinity(silver: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Support, confidence and lift of product pairs bought together in ``min_baskets`` baskets."""
    items = basket_items(silver)
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = items.join(item_counts.where(F.col("n_item") >= min_baskets), "product_id")
    a = frequent.select("order_id", "customer_id", F.col("product_id").alias("product_a"),
                        F.col("n_item").alias("n_a"))
    b = frequent.select("order_id", "customer_id", F.col("product_id").alias("product_b"),
                        F.col("n_item").alias("n_b"))
    pairs = (a.join(b, ["order_id", "customer_id"])
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("n_baskets"), F.first("n_a").alias("n_a"),
                  F.first("n_b").alias("n_b"))
             .where(F.col("n_baskets") >= min_baskets))
    total = basket_count(silver).first()["B"]
    bb = F.lit(float(total))
    n, na, nb = F.col("n_baskets"), F.col("n_a"), F.col("n_b")
    return pairs.select(
        "product_a", "product_b", "n_baskets", (n / bb).alias("support"),
        (n / na).alias("confidence_a_b"), (n / nb).alias("confidence_b_a"),
        (n / bb * bb * bb / (na * nb)).alias("lift"))


def frequent_product_sets(silver: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """All product sets in at least ``min_support`` of the baskets, of any size (FP-growth).

    Spark ML's parallel FP-growth grows conditional trees per item group on the executors;
    baskets without a product count towards B but hold no item.
    """
    from pyspark.ml.fpm import FPGrowth

    total = basket_count(silver).first()["B"]
    if not total:
        return silver.sparkSession.createDataFrame(
            [], "items array<bigint>, n_baskets bigint, support double")
    baskets = (basket_items(silver).groupBy("order_id", "customer_id")
               .agg(F.collect_list("product_id").alias("items")))
    # FP-growth counts only baskets it is given, so the support is scaled to all B baskets.
    given = baskets.count()
    min_count = max(math.ceil(min_support * total - 1e-9), 1)
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / given,
                     minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets"),
                    (F.col("freq") / F.lit(float(total))).alias("support")))
