"""The sales fact table and the audits of what its joins drop.

``silver_sales`` joins the order lines to the current customer record and the current weather
reading. The two dimensions are joined to each other first (both are keyed by customer), so the
large order table is shuffled — or streamed past a broadcast, when adaptive execution measures
the dimension as small — exactly once. The joined dimension is stored before the lines meet it:
adaptive execution splits the partition of a customer with a large share of the lines only if
both sides of the join are shuffled for it, which a side that is itself a join would not be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.config import stage
from orderlens.functions.columns import iso_date, nan_to_null
from orderlens.operators import customers as C
from orderlens.operators import weather as W


def sales_dimension(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Per customer with both a current record and a current reading: the attributes silver needs."""
    cust = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                            "address_geo_lat", "address_geo_lng")
    return cust.join(weather.select("customer_id", *schemas.SILVER_WEATHER_COLUMNS), "customer_id")


def silver_from(order_lines: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Every order line whose customer has a current record and reading, with their attributes.

    Repeated lines stay; NaN prices become null; order_date becomes a DATE when it is an exact
    ISO day, else null.
    """
    lines = order_lines.select(
        "customer_id", "product_id", "order_id", "quantity",
        nan_to_null("price").alias("price"), iso_date("order_date").alias("order_date"))
    dimension = stage(sales_dimension(customers, weather), "sales-dimension")
    return (lines.join(dimension, "customer_id")
            .select(*schemas.SILVER_COLUMNS))


def silver_sales(order_lines: DataFrame, customer_pages: DataFrame,
                 weather_responses: DataFrame) -> DataFrame:
    return silver_from(order_lines, C.current_records(customer_pages),
                       W.current_readings(weather_responses))


def _lines_per_customer(order_lines: DataFrame) -> DataFrame:
    """Line count and units per customer id (null included), combined map-side before the shuffle."""
    return (order_lines.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))


def drop_audit(order_lines: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Lines kept and lost at each join step: all_lines, no_customer, no_weather, in_silver."""
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("has_record"))
    read = weather.select("customer_id", F.lit(True).alias("has_reading"))
    per_customer = (_lines_per_customer(order_lines)
                    .join(known, "customer_id", "left").join(read, "customer_id", "left"))
    no_customer = F.col("has_record").isNull()
    no_weather = ~no_customer & F.col("has_reading").isNull()
    counts = per_customer.agg(
        F.sum("n_lines").alias("all_lines"),
        F.sum(F.when(no_customer, F.col("n_lines"))).alias("no_customer"),
        F.sum(F.when(no_weather, F.col("n_lines"))).alias("no_weather"),
        F.sum(F.when(~no_customer & ~no_weather, F.col("n_lines"))).alias("in_silver"))
    return counts.select(F.expr(
        "stack(4, 'all_lines', all_lines, 'no_customer', no_customer, "
        "'no_weather', no_weather, 'in_silver', in_silver) AS (stage, n_lines)")
    ).select("stage", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def failed_lookups(order_lines: DataFrame, customers: DataFrame, weather_responses: DataFrame,
                   weather: DataFrame) -> DataFrame:
    """Customers with a current record but no reading: their requests and the lines they lose."""
    missing = (customers.select(F.col("id").alias("customer_id"))
               .join(weather.select("customer_id"), "customer_id", "left_anti"))
    requests = (W.outcomes(weather_responses)
                .groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("n_requests"),
                     F.max_by(F.struct("status", "outcome"),
                              F.struct("requested_at", "request_id")).alias("last")))
    lost = (order_lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("lost_lines")))
    return (missing.join(requests, "customer_id", "left").join(lost, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
                    F.col("last.status").alias("last_status"),
                    F.col("last.outcome").alias("last_outcome"),
                    F.coalesce("lost_lines", F.lit(0)).cast("bigint").alias("lost_lines")))


def orders_without_customer(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines whose customer is null or unknown, grouped by that customer id."""
    ids = customers.select(F.col("id").alias("customer_id"))
    return _lines_per_customer(order_lines).join(ids, "customer_id", "left_anti")


def customers_without_orders(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Current customer records that no order line refers to."""
    buyers = (order_lines.where(F.col("customer_id").isNotNull())
              .select(F.col("customer_id").alias("id")).distinct())
    return customers.join(buyers, "id", "left_anti").select("id", "name", "address_city")
