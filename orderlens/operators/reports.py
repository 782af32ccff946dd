"""Gold reports over the ``silver_sales`` fact table.

Every report is a grouped aggregate with Spark's partial (map-side) aggregation, so a customer or
product holding a large share of the lines is combined inside each task before the shuffle.
Money is summed exactly (see ``functions.columns``). Reports that need a dimension attribute
(city, weather group) aggregate per customer first and join the attribute to that much smaller
result instead of to the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import stage
from orderlens.functions.columns import (line_amount, money, money_mean, money_sum, order_month,
                                         order_quarter, order_year, relative_close, units_sum)
from orderlens.functions.ranking import count_beyond


def with_amount(silver: DataFrame) -> DataFrame:
    return silver.withColumn("amount", line_amount("quantity", "price"))


# --- the seven stored gold reports -----------------------------------------------------------

def total_sales_by_customer(silver: DataFrame) -> DataFrame:
    """Revenue per customer; 0.0 when no line has an amount."""
    return (with_amount(silver).groupBy("customer_id")
            .agg(money_sum("amount").alias("total_sales")))


def avg_order_quantity_per_product(silver: DataFrame) -> DataFrame:
    """Mean units per order line of each product (column keeps the name ``quantity``)."""
    return (silver.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.avg("quantity").alias("quantity")))


def top_selling_products(silver: DataFrame) -> DataFrame:
    """Units per product, most first; ties by ascending product id."""
    return (silver.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(units_sum("quantity").alias("quantity")))


def top_selling_customers(silver: DataFrame) -> DataFrame:
    """Units (not revenue) per customer, most first; ties by ascending customer id."""
    return silver.groupBy("customer_id").agg(units_sum("quantity").alias("quantity"))


def _dated(silver: DataFrame) -> DataFrame:
    return with_amount(silver).where(F.col("order_date").isNotNull())


def sales_trends_monthly(silver: DataFrame) -> DataFrame:
    return (_dated(silver)
            .groupBy(order_year().alias("order_year"), order_month().alias("order_month"))
            .agg(units_sum("quantity").alias("quantity"), money_sum("amount").alias("total_sales")))


def sales_trends_quarterly(silver: DataFrame) -> DataFrame:
    return (_dated(silver)
            .groupBy(order_year().alias("order_year"), order_quarter().alias("order_quarter"))
            .agg(units_sum("quantity").alias("quantity"), money_sum("amount").alias("total_sales")))


def sales_per_weather_condition(silver: DataFrame) -> DataFrame:
    """Mean line amount per current weather description, stored as ``total_sales``."""
    return (with_amount(silver).where(F.col("weather_description").isNotNull())
            .groupBy("weather_description").agg(money_mean("amount").alias("total_sales")))


# Row order of each stored report when it is returned or read back ("-" marks descending).
GOLD_ORDER = {
    "total_sales_by_customer": ["customer_id"],
    "avg_order_quantity_per_product": ["product_id"],
    "top_selling_products": ["-quantity", "product_id"],
    "top_selling_customers": ["-quantity", "customer_id"],
    "sales_trends_monthly": ["order_year", "order_month"],
    "sales_trends_quarterly": ["order_year", "order_quarter"],
    "sales_per_weather_condition": ["weather_description"],
}
GOLD_REPORTS = {
    "total_sales_by_customer": total_sales_by_customer,
    "avg_order_quantity_per_product": avg_order_quantity_per_product,
    "top_selling_products": top_selling_products,
    "top_selling_customers": top_selling_customers,
    "sales_trends_monthly": sales_trends_monthly,
    "sales_trends_quarterly": sales_trends_quarterly,
    "sales_per_weather_condition": sales_per_weather_condition,
}
# Leading stored columns of gold tables written keyed.
GOLD_KEYS = {"top_selling_customers": ["customer_id"]}


def ordered(name: str, report: DataFrame) -> DataFrame:
    keys = [F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in GOLD_ORDER[name]]
    return report.orderBy(*keys)


# --- further reports over silver --------------------------------------------------------------

def order_totals(silver: DataFrame) -> DataFrame:
    """Per (order_id, customer_id): lines, units, revenue and earliest order day."""
    return (with_amount(silver).where(F.col("order_id").isNotNull())
            .groupBy("order_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), units_sum("quantity").alias("quantity"),
                 money_sum("amount").alias("total_sales"), F.min("order_date").alias("order_date")))


def customer_order_summary(silver: DataFrame) -> DataFrame:
    """One profile row per buying customer."""
    return (with_amount(silver).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("order_id").alias("n_orders"),
                 F.countDistinct("product_id").alias("n_products"),
                 units_sum("quantity").alias("quantity"), money_sum("amount").alias("total_sales"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def top_products_per_month(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by units in each calendar month.

    The rank filter lets Spark keep only the top ``k`` per month in every task before the
    shuffle (window group limit), so no month's products are gathered in one task.
    """
    monthly = (silver.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
               .groupBy(order_year().alias("order_year"), order_month().alias("order_month"),
                        "product_id")
               .agg(units_sum("quantity").alias("quantity")))
    w = Window.partitionBy("order_year", "order_month").orderBy(F.desc("quantity"), "product_id")
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("order_year", "order_month", "rank", "product_id", "quantity"))


def top_customers_by_revenue(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue, with their current name."""
    per_customer = (with_amount(silver).groupBy("customer_id")
                    .agg(money_sum("amount").alias("total_sales"),
                         F.any_value("customer_name").alias("customer_name")))
    w = Window.orderBy(F.desc("total_sales"), "customer_id")
    return (per_customer.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("rank", "customer_id", "customer_name", "total_sales"))


def product_units_rank(products: DataFrame) -> DataFrame:
    """Dense rank of every product by units (input: top_selling_products rows)."""
    ranked = count_beyond(products, "quantity", "_above", ascending=False, distinct=True)
    return ranked.select("product_id", "quantity", (F.col("_above") + 1).cast("int")
                         .alias("units_rank"))


def monthly_sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue change and running total (input: sales_trends_monthly rows).

    One row per calendar month that has sales, so the single ordered window spans the calendar
    (about a dozen rows per year), not the data.
    """
    index = F.col("order_year") * 12 + F.col("order_month")
    w = Window.orderBy("order_year", "order_month")
    prev_index = F.lag(index).over(w)
    prev_total = F.when(prev_index == index - 1, F.lag("total_sales").over(w))
    running = F.sum(money("total_sales")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = monthly.select("order_year", "order_month", "total_sales",
                         prev_total.alias("prev_total_sales"),
                         running.cast("double").alias("running_total_sales"))
    growth = F.when(F.col("prev_total_sales") != 0,
                    (F.col("total_sales") - F.col("prev_total_sales")) / F.col("prev_total_sales"))
    return out.select("order_year", "order_month", "total_sales", "prev_total_sales",
                      growth.alias("growth"), "running_total_sales")


def sales_rollup_year_quarter_month(silver: DataFrame) -> DataFrame:
    """Units and revenue at month, quarter, year and grand-total level in one result."""
    dated = _dated(silver).select(order_year().alias("order_year"),
                                  order_quarter().alias("order_quarter"),
                                  order_month().alias("order_month"), "quantity", "amount")
    level = (F.when(F.grouping_id() == 0, "month").when(F.grouping_id() == 1, "quarter")
             .when(F.grouping_id() == 3, "year").otherwise("all"))
    return (dated.rollup("order_year", "order_quarter", "order_month")
            .agg(units_sum("quantity").alias("quantity"), money_sum("amount").alias("total_sales"),
                 level.alias("level"))
            .select("level", "order_year", "order_quarter", "order_month", "quantity",
                    "total_sales"))


def _per_customer(silver: DataFrame) -> DataFrame:
    """Lines, units, exact revenue and amount count per customer (pre-aggregation for joins)."""
    return (with_amount(silver).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                 F.sum(money("amount")).alias("revenue"), F.count("amount").alias("n_amounts")))


def sales_by_city(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, units and revenue per current customer city (exact text)."""
    city = customers.select(F.col("id").alias("customer_id"), "address_city")
    return (_per_customer(silver).join(city, "customer_id")
            .where(F.col("address_city").isNotNull())
            .groupBy("address_city")
            .agg(F.count(F.lit(1)).alias("n_customers"), units_sum("units").alias("quantity"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_sales")))


def sales_per_weather_main(silver: DataFrame, weather: DataFrame) -> DataFrame:
    """Lines, revenue and mean line amount per main weather group of the current reading."""
    group = weather.select("customer_id", "weather_main")
    totals = (_per_customer(silver).join(group, "customer_id")
              .where(F.col("weather_main").isNotNull())
              .groupBy("weather_main")
              .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"),
                   F.sum("n_amounts").alias("n_amounts")))
    return totals.select(
        "weather_main", F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_sales"),
        F.try_divide(F.col("revenue").cast("double"), F.col("n_amounts").cast("double"))
        .alias("avg_sale"))


def sales_by_weekday(silver: DataFrame) -> DataFrame:
    """Lines, units and revenue per ISO day of week (1 = Monday … 7 = Sunday)."""
    weekday = (F.weekday("order_date") + 1).cast("int")
    return (_dated(silver).groupBy(weekday.alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_lines"), units_sum("quantity").alias("quantity"),
                 money_sum("amount").alias("total_sales")))


def sales_by_temperature_band(silver: DataFrame, width: int = 5) -> DataFrame:
    """Lines and mean line amount per ``width``-degree Celsius band of the current temperature.

    The band is computed in decimal on the temperature's decimal value, so 278.15 K is 5 °C.
    """
    celsius = F.col("main_temp").cast("decimal(20,10)") - F.lit(273.15).cast("decimal(20,10)")
    band = (F.floor(celsius / width) * width).cast("int")
    return (with_amount(silver).where(F.col("main_temp").isNotNull())
            .groupBy(band.alias("band_c"))
            .agg(F.count(F.lit(1)).alias("n_lines"), money_sum("amount").alias("total_sales"),
                 money_mean("amount").alias("avg_sale")))


def weekly_sales_windows(silver: DataFrame) -> DataFrame:
    """Lines, units and revenue per Monday-to-Sunday week."""
    week_start = F.date_sub(F.col("order_date"), F.weekday("order_date"))
    return (_dated(silver).groupBy(week_start.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"), units_sum("quantity").alias("quantity"),
                 money_sum("amount").alias("total_sales")))


def product_sales_pivot_by_quarter(silver: DataFrame) -> DataFrame:
    """Units per product and year, one column per calendar quarter."""
    dated = silver.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    quarter = order_quarter()
    return (dated.groupBy("product_id", order_year().alias("order_year"))
            .agg(*[units_sum(F.when(quarter == q, F.col("quantity"))).alias(f"q{q}")
                   for q in (1, 2, 3, 4)]))


def _customer_days(silver: DataFrame) -> DataFrame:
    """Per (customer, order day): lines, exact revenue. One row per active day of a customer."""
    return (_dated(silver).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(money("amount")).alias("revenue")))


def customer_order_gaps(silver: DataFrame) -> DataFrame:
    """Distinct order days per customer and the day gaps between consecutive ones."""
    days = _dated(silver).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_order_days"), F.avg("gap").alias("avg_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days")))


def customer_cumulative_revenue(silver: DataFrame) -> DataFrame:
    """Each customer's revenue per order day and its running lifetime total."""
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    days = _customer_days(silver)
    return days.select("customer_id", "order_date",
                       F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("day_sales"),
                       F.coalesce(F.sum("revenue").over(w).cast("double"), F.lit(0.0))
                       .alias("cumulative_sales"))


def rolling_30day_customer_revenue(silver: DataFrame, days: int = 30) -> DataFrame:
    """Revenue and lines of each customer over the ``days`` days ending on each order day."""
    per_day = _customer_days(silver).withColumn("_day", F.unix_date("order_date"))
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return per_day.select("customer_id", "order_date",
                          F.sum("n_lines").over(w).cast("bigint").alias("lines_30d"),
                          F.coalesce(F.sum("revenue").over(w).cast("double"), F.lit(0.0))
                          .alias("revenue_30d"))


def customer_cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active n months later."""
    months = (_dated(silver)
              .select("customer_id", (order_year() * 12 + order_month() - 1).alias("_m"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    active = (months.join(first, "customer_id")
              .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "_cohort")
            .select(F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
                    (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_rfm_scores(summary: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``buckets`` (input: customer_order_summary).

    Each score is 1 + floor(buckets × W / N), W counting customers strictly worse. The counts
    come from ``count_beyond``; N and the latest day are one global aggregate row. The summary
    (one row per customer) is stored in the shared folder once, so the fact table is
    aggregated once rather than once per score.
    """
    dated = stage(summary.where(F.col("last_order_date").isNotNull()), "rfm-summary")
    n, as_of = dated.agg(F.count(F.lit(1)), F.max("last_order_date")).first()
    base = dated.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"), F.col("total_sales").alias("monetary"),
        F.lit(n).alias("_N"))
    base = count_beyond(base, "recency_days", "_wr", ascending=False)
    base = count_beyond(base, "frequency", "_wf", ascending=True)
    base = count_beyond(base, "monetary", "_wm", ascending=True)

    def score(worse: str):
        return (F.floor(F.col(worse) * buckets / F.col("_N")) + 1).cast("int")

    return base.select("customer_id", "recency_days", "frequency", "monetary",
                       score("_wr").alias("r_score"), score("_wf").alias("f_score"),
                       score("_wm").alias("m_score"))


def gold_reconciliation(silver: DataFrame, monthly: DataFrame, quarterly: DataFrame,
                        by_customer: DataFrame, customer_units: DataFrame,
                        product_units: DataFrame) -> DataFrame:
    """Four cross-checks between the gold reports and the fact table.

    Each side is a one-row aggregate; the sides are stacked and paired by check name.
    """
    def side(df: DataFrame, check: str, which: str, value) -> DataFrame:
        return df.agg(value.cast("decimal(38,10)").alias("v")).select(
            F.lit(check).alias("check"), F.lit(which).alias("side"), "v")

    fact = with_amount(silver)
    sides = [
        side(monthly, "monthly_vs_quarterly_revenue", "l", F.sum(money("total_sales"))),
        side(quarterly, "monthly_vs_quarterly_revenue", "r", F.sum(money("total_sales"))),
        side(monthly, "monthly_vs_quarterly_units", "l", F.sum("quantity")),
        side(quarterly, "monthly_vs_quarterly_units", "r", F.sum("quantity")),
        side(by_customer, "customer_revenue_vs_silver", "l", F.sum(money("total_sales"))),
        side(fact, "customer_revenue_vs_silver", "r", F.sum(money("amount"))),
        side(customer_units, "customer_units_vs_product_units", "l", F.sum("quantity")),
        side(product_units, "customer_units_vs_product_units", "r", F.sum("quantity")),
        side(fact, "customer_units_vs_product_units", "r",
             F.sum(F.when(F.col("product_id").isNull(), F.col("quantity")))),
    ]
    stacked = sides[0]
    for part in sides[1:]:
        stacked = stacked.unionByName(part)
    paired = stacked.groupBy("check").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "l", F.col("v"))), F.lit(0))
        .cast("double").alias("left_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "r", F.col("v"))), F.lit(0))
        .cast("double").alias("right_value"))
    return paired.withColumn("passed", relative_close(F.col("left_value"), F.col("right_value")))
