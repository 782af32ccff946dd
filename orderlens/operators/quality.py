"""Data quality checks on the landed order lines.

Rows are equal "as order lines" when the six order columns match, null matching null and NaN
matching NaN — which is exactly how Spark compares grouping keys, so duplicates are found with a
plain ``groupBy`` and its partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.config import stage
from orderlens.functions.columns import (
    date_problem,
    is_iso_date,
    iso_date,
    line_amount,
    money,
    money_mean,
    order_month,
    order_year,
)

KEY = schemas.ORDER_COLUMNS


def order_date_parse_audit(order_lines: DataFrame) -> DataFrame:
    """Every order_date text that is not an exact ISO calendar day, with its problem and count."""
    problems = order_lines.select("order_date", date_problem("order_date").alias("problem"))
    return (problems.where(F.col("problem").isNotNull())
            .groupBy("order_date", "problem").agg(F.count(F.lit(1)).alias("n_lines")))


def bad_date_lines(order_lines: DataFrame) -> DataFrame:
    """The order lines whose order_date does not parse, with the problem (quarantine rows)."""
    return (order_lines.withColumn("problem", date_problem("order_date"))
            .where(F.col("problem").isNotNull()))


def _rules():
    return [
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("non_positive_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))),
        ("missing_price", F.col("price").isNull() | F.isnan("price")),
        ("non_positive_price", F.coalesce((F.col("price") <= 0) & ~F.isnan("price"), F.lit(False))),
        ("bad_order_date", ~is_iso_date("order_date")),
    ]


def broken_rules(order_lines: DataFrame) -> DataFrame:
    """Order lines breaking at least one rule, with the array of rule names (quarantine rows)."""
    names = F.array(*[F.when(test, F.lit(name)) for name, test in _rules()])
    return (order_lines.withColumn("rules", F.filter(names, lambda x: x.isNotNull()))
            .where(F.size("rules") > 0))


def order_line_validation(order_lines: DataFrame) -> DataFrame:
    """Lines breaking each rule; all eight rules are present, zero included."""
    rules = _rules()
    counts = order_lines.agg(*[F.count(F.when(test, 1)).alias(name) for name, test in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, n_lines)")).select(
        "rule", F.col("n_lines").cast("bigint"))


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Six-column combinations delivered more than once, with copies and distinct files."""
    return (order_lines.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.countDistinct("source_file").alias("n_files"))
            .where(F.col("n_copies") >= 2))


def order_line_dedup(order_lines: DataFrame) -> DataFrame:
    """One row per distinct combination, carrying its first arrival (loaded_at, then file)."""
    first = F.min(F.struct("loaded_at", "source_file"))
    return (order_lines.groupBy(*KEY).agg(first.alias("f"))
            .select(*KEY, F.col("f.source_file").alias("source_file"),
                    F.col("f.loaded_at").alias("loaded_at")))


def repeated_order_ids(order_lines: DataFrame) -> DataFrame:
    """Order numbers used by more than one customer."""
    pairs = (order_lines.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                 F.sum("n").cast("bigint").alias("n_lines"))
            .where(F.col("n_customers") >= 2))


PROFILE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date",
                   "source_file", "loaded_at"]


def data_quality_profile(order_lines: DataFrame) -> DataFrame:
    """Nulls, NaNs and distinct values of every order-line column.

    One aggregate branch per column, each scanning only its own column, so no row is copied
    once per column as a multi-column distinct count would.
    """
    branches = []
    for name in PROFILE_COLUMNS:
        c = F.col(name)
        is_float = dict(order_lines.dtypes)[name] in ("double", "float")
        nan = F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0)
        branches.append(order_lines.select(name).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(F.when(c.isNull(), 1)).alias("n_null"),
            nan.cast("bigint").alias("n_nan"), F.countDistinct(c).alias("n_distinct"))
            .select(F.lit(name).alias("column_name"), "n_rows", "n_null", "n_nan", "n_distinct"))
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


def _priced(order_lines: DataFrame) -> DataFrame:
    return order_lines.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                             & ~F.isnan("price"))


def price_medians(order_lines: DataFrame) -> DataFrame:
    """Exact median unit price per product.

    Lines are first counted per (product, price); the running count over a product's distinct
    prices then locates the middle rank(s), so a product with many lines but few price points
    costs few rows.
    """
    counts = _priced(order_lines).groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("product_id").orderBy("price")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("c").over(Window.partitionBy("product_id"))))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    return (cum.groupBy("product_id")
            .agg(F.min(F.when(F.col("cum") >= lo, F.col("price"))).alias("_lo"),
                 F.min(F.when(F.col("cum") >= hi, F.col("price"))).alias("_hi"))
            .select("product_id", ((F.col("_lo") + F.col("_hi")) / 2).alias("median_price")))


def product_price_stats(order_lines: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median unit price per product."""
    stats = (_priced(order_lines).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.min("price").alias("min_price"),
                  F.max("price").alias("max_price"), money_mean("price").alias("avg_price")))
    return (stats.join(price_medians(order_lines), "product_id")
            .select("product_id", "n_lines", "min_price", "max_price", "avg_price",
                    "median_price"))


def price_anomalies(order_lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Order lines priced above ``factor`` × or below 1/``factor`` × their product's median."""
    priced = _priced(order_lines)
    joined = priced.join(stage(price_medians(order_lines), "price-medians"), "product_id")
    m, p = F.col("median_price"), F.col("price")
    flagged = joined.where((p > F.lit(factor) * m) | (p < m / F.lit(factor)))
    return flagged.select("order_id", "customer_id", "product_id", "price", "median_price",
                          F.when(m != 0, p / m).alias("ratio"), "source_file", "loaded_at")


def late_arrival_profile(order_lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Delay between order day and landing day per order month."""
    dated = order_lines.select(iso_date("order_date").alias("d"), "loaded_at").where(
        F.col("d").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), F.col("d"))
    return (dated.select(F.year("d").cast("int").alias("order_year"),
                         F.month("d").cast("int").alias("order_month"), delay.alias("delay"))
            .groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("delay") > late_after_days, 1)).alias("n_late"),
                 F.max("delay").cast("int").alias("max_delay_days")))



def monthly_revenue_restatements(order_lines: DataFrame) -> DataFrame:
    """Each order month's revenue as known at the end of every month that brought lines for it."""
    dated = order_lines.select(iso_date("order_date").alias("day"), line_amount().alias("amount"),
                               F.trunc("loaded_at", "month").alias("load_month"))
    loads = (dated.where(F.col("day").isNotNull())
             .groupBy(F.year("day").alias("order_year"), F.month("day").alias("order_month"),
                      "load_month")
             .agg(F.count(F.lit(1)).alias("new_lines"),
                  F.coalesce(F.sum(money("amount")), F.lit(0)).alias("new")))
    until = Window.partitionBy("order_year", "order_month").orderBy("load_month")
    return loads.select("order_year", "order_month", "load_month", "new_lines",
                        F.col("new").cast("double").alias("new_sales"),
                        F.sum("new").over(until).cast("double").alias("known_sales"))


def late_revenue_reserve(order_lines: DataFrame, known_until: dt.date) -> DataFrame:
    """Revenue still to be expected for each order month, from how earlier months grew as they aged.

    Only lines loaded up to the calendar month of ``known_until`` are known; later ones are summed as
    ``later_sales``, to compare. An order month's age is the number of months since; one that is ``n``
    months old is expected to grow from there as all older months together did.
    """
    last = F.trunc(F.lit(known_until), "month")
    lines = order_lines.select(F.trunc(iso_date("order_date"), "month").alias("month"),
                               F.trunc("loaded_at", "month").alias("load_month"), money(line_amount()).alias("amount"))
    is_known = F.col("load_month") <= last
    age = F.when(is_known, F.greatest(F.months_between("load_month", "month"), F.lit(0)).cast("int"))
    cells = stage(lines.where(F.col("month") <= last).groupBy("month", age.alias("age"))
                  .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("sales")), "sales-by-age")
    # From here on there is one row for each month and age.
    months = cells.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("age").isNotNull(), F.col("sales"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.when(F.col("age").isNull(), F.col("sales"))), F.lit(0)).alias("later"),
        F.count("age").alias("loads")).where("loads > 0").withColumn("n", F.months_between(last, "month").cast("int"))
    ages = months.select("month", F.explode(F.sequence(F.lit(0), "n")).alias("age")).join(cells, ["month", "age"], "left")
    by_month = Window.partitionBy("month").orderBy("age")
    grown = ages.withColumn("until", F.sum(F.coalesce("sales", F.lit(0))).over(by_month))
    grown = grown.withColumn("after", F.lead("until").over(by_month)).where(F.col("after").isNotNull())
    growth = grown.groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("after").cast("double"), F.sum("until").cast("double")), F.lit(1.0)).alias("growth"))
    to_come = growth.select(F.col("age").alias("n"), F.product("growth").over(Window.orderBy(F.desc("age"))).alias("factor"))
    known = F.col("known").cast("double")
    expected = known * F.coalesce("factor", F.lit(1.0))
    return months.join(to_come, "n", "left").select(
        order_year("month").alias("order_year"), order_month("month").alias("order_month"), known.alias("known_sales"),
        expected.alias("expected_sales"), (expected - known).alias("reserve"), F.col("later").cast("double").alias("later_sales"))
