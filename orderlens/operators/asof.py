"""As-of join of order lines to the weather reading in force on each order day.

Each customer has few readings, so the readings are turned into validity intervals per customer
(a reading holds from its calendar day until the day of the customer's next reading). Joining
the lines to the intervals on customer_id with a range condition matches each line to at most
one interval: the join never multiplies lines and the large side is shuffled once. The intervals
are stored first, so that adaptive execution can split the partition of a customer with a large
share of the lines, or broadcast the intervals when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import stage
from orderlens.functions.columns import (
    iso_date,
    line_amount,
    money,
    money_mean,
    money_sum,
    nan_to_null,
    order_month,
    order_year,
)


def reading_intervals(readings: DataFrame) -> DataFrame:
    """Per customer and reading day: the last reading of that day and the day it stops holding.

    ``readings`` needs customer_id, request_id, requested_at and weather_description. Ties on
    the same day go to the latest requested_at, then the highest request_id.
    """
    per_day = (readings.withColumn("reading_day", F.to_date("requested_at"))
               .groupBy("customer_id", "reading_day")
               .agg(F.max_by("weather_description", F.struct("requested_at", "request_id"))
                    .alias("weather_description")))
    following = Window.partitionBy("customer_id").orderBy("reading_day")
    return per_day.withColumn("valid_until", F.lead("reading_day").over(following))


def lines_with_reading_at_order_time(order_lines: DataFrame, customers: DataFrame,
                                     readings: DataFrame) -> DataFrame:
    """Order lines of known customers with a valid ISO order day, each with its as-of reading."""
    known = customers.select(F.col("id").alias("customer_id")).distinct()
    lines = (order_lines.select("customer_id", "quantity", "price",
                                iso_date("order_date").alias("order_day"))
             .where(F.col("order_day").isNotNull()))
    intervals = stage(reading_intervals(readings).join(known, "customer_id", "left_semi"),
                      "reading-intervals").alias("r")
    in_force = ((F.col("l.customer_id") == F.col("r.customer_id"))
                & (F.col("r.reading_day") <= F.col("l.order_day"))
                & (F.col("r.valid_until").isNull()
                   | (F.col("l.order_day") < F.col("r.valid_until"))))
    return (lines.alias("l").join(intervals, in_force)
            .select("l.customer_id", "l.quantity", "l.price", "l.order_day",
                    "r.weather_description"))


def sales_per_weather_at_order_time(order_lines: DataFrame, customers: DataFrame,
                                    readings: DataFrame) -> DataFrame:
    """Lines and mean line amount per weather description in force on the order day."""
    matched = lines_with_reading_at_order_time(order_lines, customers, readings)
    return (matched.where(F.col("weather_description").isNotNull())
            .groupBy("weather_description")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 money_mean(line_amount()).alias("avg_sale")))


def sales_per_weather_condition_by_month(order_lines: DataFrame, customers: DataFrame,
                                         observations: DataFrame) -> DataFrame:
    """Lines and mean line amount per order month and the weather in the customer's city that day.

    Of a day's observations in a city the last counts; lines without one are left out. The lines
    are summed per customer and day first, so that customer and weather meet those sums only.
    """
    days = (order_lines.select("customer_id", iso_date("order_date").alias("day"),
                               line_amount().alias("amount"))
            .where(F.col("day").isNotNull()).groupBy("customer_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("amount").alias("priced"),
                 F.sum(money("amount")).alias("total")))
    homes = customers.select(F.col("id").alias("customer_id"), F.col("address_city").alias("city"))
    weather = (observations.groupBy("city", F.to_date("observed_at").alias("day"))
               .agg(F.max_by("weather_description", F.struct("observed_at", "observation_id"))
                    .alias("weather_description")))
    cities = (days.join(homes, "customer_id").groupBy("city", "day")
              .agg(*[F.sum(c).alias(c) for c in ("lines", "priced", "total")]))
    return (cities.join(weather, ["city", "day"]).where(F.col("weather_description").isNotNull())
            .groupBy(order_year("day").alias("order_year"), order_month("day").alias("order_month"),
                     "weather_description")
            .agg(F.sum("lines").alias("n_lines"),
                 F.try_divide(F.sum("total").cast("double"), F.sum("priced").cast("double"))
                 .alias("avg_sale")))


def weather_demand_effect(order_lines: DataFrame, customers: DataFrame, observations: DataFrame) -> DataFrame:
    """Units bought per main weather group against what the customers' cities buy on a usual day of the
    same month.

    Every day with an observation in a city counts, also without sales; its last observation is the day's
    weather. Units are summed per customer and day first, so that only those sums meet the cities.
    """
    weather = (observations.groupBy("city", F.to_date("observed_at").alias("day"))
               .agg(F.max_by("weather_main", F.struct("observed_at", "observation_id")).alias("weather_main"))
               .where(F.col("weather_main").isNotNull()))
    homes = customers.select(F.col("id").alias("customer_id"), F.col("address_city").alias("city"))
    units = (order_lines.groupBy("customer_id", iso_date("order_date").alias("day")).agg(F.sum("quantity").alias("quantity"))
             .join(homes, "customer_id").groupBy("city", "day").agg(F.sum("quantity").alias("quantity")))
    kinds = (weather.join(units, ["city", "day"], "left")
             .groupBy("city", F.trunc("day", "month").alias("month"), "weather_main")
             .agg(F.count(F.lit(1)).alias("n_days"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))
    usual = Window.partitionBy("city", "month")
    expected = F.col("n_days") * F.sum("quantity").over(usual) / F.sum("n_days").over(usual)
    return (kinds.withColumn("expected", expected).groupBy("weather_main")
            .agg(F.sum("n_days").alias("n_days"), F.sum("quantity").alias("quantity"),
                 F.sum("expected").alias("expected_quantity"))
            .withColumn("demand_index", F.try_divide(F.col("quantity").cast("double"), F.col("expected_quantity"))))


def _latest_entries(catalog: DataFrame) -> DataFrame:
    """``name`` and ``category`` of each product's latest entry."""
    return catalog.groupBy("product_id").agg(
        F.max_by(F.struct("name", "category"), F.struct("changed_at", "entry_id")).alias("n")).select("product_id", "n.*")


def _costed_days(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales per product and day with the unit cost in force that day.

    ``lines`` counts all lines and ``costable`` those with price and quantity, whose ``units`` and
    ``sales`` are summed. Lines are summed before they meet the catalogue.
    """
    costable = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    days = (silver.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("product_id", F.col("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(costable, 1)).alias("costable"),
                 F.sum(F.when(costable, F.col("quantity"))).alias("units"),
                 F.sum(F.when(costable, money(line_amount()))).alias("sales")))
    entries = (catalog.groupBy("product_id", F.to_date("changed_at").alias("since"))
               .agg(F.max_by(nan_to_null("unit_cost"), F.struct("changed_at", "entry_id")).alias("unit_cost")))
    following = Window.partitionBy("product_id").orderBy("since")
    entries = entries.withColumn("until", F.lead("since").over(following)).alias("e")
    in_force = ((F.col("d.product_id") == F.col("e.product_id")) & (F.col("e.since") <= F.col("d.day"))
                & (F.col("e.until").isNull() | (F.col("d.day") < F.col("e.until"))))
    return days.alias("d").join(entries, in_force, "left").select("d.*", "e.unit_cost")


def _cost_totals() -> list[Column]:
    """Units, revenue and cost of the costed lines of ``_costed_days``, and how many other lines there are."""
    costed = F.col("unit_cost").isNotNull()
    return [F.coalesce(F.sum(F.when(costed, F.col("units"))), F.lit(0)).alias("quantity"),
            F.coalesce(F.sum(F.when(costed, F.col("sales"))).cast("double"), F.lit(0.0)).alias("total_sales"),
            money_sum(F.col("units") * F.col("unit_cost")).alias("total_cost"),
            (F.sum("lines") - F.coalesce(F.sum(F.when(costed, F.col("costable"))), F.lit(0))).alias("n_uncosted")]


def product_margins(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per product at the unit cost in force on each order day.

    Lines without a cost, price or quantity only count as ``n_uncosted``.
    """
    totals = _costed_days(silver, catalog).groupBy("product_id").agg(*_cost_totals())
    return totals.join(_latest_entries(catalog), "product_id", "left").select(
        "product_id", "name", "category", "quantity", "total_sales", "total_cost",
        (F.col("total_sales") - F.col("total_cost")).alias("margin"), "n_uncosted")


def category_margin_trend(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Margin per product category and month, and its change since the month before.

    Categories that differ in letter case or outer white space are one; products without one are left out.
    """
    category = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    kinds = _latest_entries(catalog).select("product_id", category.alias("category")).where("category <> ''")
    months = _costed_days(silver, catalog).join(kinds, "product_id").groupBy(
        "category", order_year("day").alias("order_year"), order_month("day").alias("order_month")).agg(*_cost_totals())
    rate = F.try_divide(F.col("total_sales") - F.col("total_cost"), F.col("total_sales"))
    number = F.col("order_year") * 12 + F.col("order_month")
    in_order = Window.partitionBy("category").orderBy(number).rangeBetween(-1, -1)
    return months.withColumn("margin_rate", rate).withColumn(
        "rate_change", F.col("margin_rate") - F.max("margin_rate").over(in_order))
