"""Gold reports on a hand-built fact table, and agreement between reports on real tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import reports as R
from orderlens.plans.layers import Layers

FACT = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("order_id", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("order_date", T.DateType()),
    T.StructField("weather_description", T.StringType()),
])
ROWS = [
    (1, 100, 1, 2, 10.0, dt.date(2023, 1, 5), "rain"),
    (1, 100, 1, 2, 10.0, dt.date(2023, 1, 5), "rain"),   # repeated line counts twice
    (1, 101, 2, None, 4.0, dt.date(2023, 2, 1), "rain"),
    (2, 101, 3, 3, None, dt.date(2023, 4, 30), "clear"),
    (2, 102, 4, -1, 5.5, None, None),
    (3, 102, 5, 1, 0.1, dt.date(2023, 4, 1), "clear"),
]


def _fact(spark):
    return spark.createDataFrame(ROWS, FACT)


def test_total_sales_by_customer(spark):
    got = {r[0]: r[1] for r in R.total_sales_by_customer(_fact(spark)).collect()}
    assert got == {1: 40.0, 2: -5.5, 3: 0.1}


def test_total_sales_zero_when_no_amount(spark):
    fact = _fact(spark).where(F.col("customer_id") == 2).where(F.col("price").isNull())
    assert R.total_sales_by_customer(fact).collect()[0][1] == 0.0


def test_units_reports(spark):
    products = {r[0]: r[1] for r in R.top_selling_products(_fact(spark)).collect()}
    assert products == {100: 4, 101: 3, 102: 0}
    avg = {r[0]: r[1] for r in R.avg_order_quantity_per_product(_fact(spark)).collect()}
    assert avg == {100: 2.0, 101: 3.0, 102: 0.0}


def test_monthly_rolls_up_to_quarterly(spark):
    fact = _fact(spark)
    monthly = {(r[0], r[1]): (r[2], r[3]) for r in R.sales_trends_monthly(fact).collect()}
    assert monthly == {(2023, 1): (4, 40.0), (2023, 2): (0, 0.0), (2023, 4): (4, 0.1)}
    quarterly = {(r[0], r[1]): (r[2], r[3]) for r in R.sales_trends_quarterly(fact).collect()}
    assert quarterly == {(2023, 1): (4, 40.0), (2023, 2): (4, 0.1)}


def test_weather_condition_mean(spark):
    got = {r[0]: r[1] for r in R.sales_per_weather_condition(_fact(spark)).collect()}
    assert got == {"rain": 20.0, "clear": 0.1}


def test_reports_agree_on_real_tables(spark, small_dir):
    silver = Layers.open(spark, small_dir).silver
    total = R.total_sales_by_customer(silver).agg(F.sum("total_sales")).first()[0]
    monthly = R.sales_trends_monthly(silver).agg(F.sum("total_sales"), F.sum("quantity")).first()
    quarterly = R.sales_trends_quarterly(silver).agg(F.sum("total_sales"),
                                                     F.sum("quantity")).first()
    dated = silver.where(F.col("order_date").isNotNull())
    dated_total = R.total_sales_by_customer(dated).agg(F.sum("total_sales")).first()[0]
    assert math.isclose(monthly[0], quarterly[0], rel_tol=1e-12)
    assert monthly[1] == quarterly[1]
    assert math.isclose(monthly[0], dated_total, rel_tol=1e-9)
    assert total is not None


def test_result_independent_of_partitioning(spark, small_dir):
    silver = Layers.open(spark, small_dir).silver
    one = sorted(R.total_sales_by_customer(silver.repartition(1)).collect())
    many = sorted(R.total_sales_by_customer(silver.repartition(7, "order_id")).collect())
    assert one == many
