"""A customer with a large share of the lines doesn't end up in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import facts, reports

# Every join shuffles, and small partitions count as large ones.
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.shuffle.partitions": "16",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_fact_join_and_customer_totals_split_the_hot_customer(spark, small_partitions):
    ids = spark.range(0, 200_000, numPartitions=8)
    customer = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500)
    lines = ids.select(F.col("id").alias("order_id"), customer.alias("customer_id"),
                       (F.hash("id") % 90).cast("long").alias("product_id"),
                       F.lit(1).cast("long").alias("quantity"), F.rand(1).alias("price"),
                       F.lit("2023-01-05").alias("order_date"))
    people = spark.range(500)
    customers = people.select("id", *[F.lit("x").alias(c) for c in
                                      ("name", "address_geo_lat", "address_geo_lng")])
    weather = people.select(F.col("id").alias("customer_id"), F.lit("rain").alias("weather_description"),
                            *[F.lit(1.0).alias(c) for c in ("main_temp", "main_feels_like",
                              "main_humidity", "wind_speed", "clouds_all")])
    silver = facts.silver_from(lines, customers, weather)
    for result, n in ((silver, 200_000), (reports.total_sales_by_customer(silver), 500)):
        assert len(result.collect()) == n
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
