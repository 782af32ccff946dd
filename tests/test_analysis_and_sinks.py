"""Sketches, models, baskets, scores, streams and sinks against plain Python versions or results known
beforehand. All rows are made up for the test unless they are read from the given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import baskets, reports, sketches
from orderlens.plans import jobs
from orderlens.sources.raw import open_raw
from orderlens.streaming import orders

SALES = "customer_id long, order_id long, product_id long, quantity long, price double, order_date date"


def sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_sketches_are_close_to_exact_figures(spark, small_dir):
    lines = open_raw(spark, small_dir).order_lines
    customers, amounts, units = defaultdict(set), defaultdict(list), Counter()
    for r in lines.select("*", F.expr("try_to_date(order_date, 'yyyy-MM-dd')").alias("day")).collect():
        if r["day"] and len(r["order_date"]) == 10:
            month = r["day"].year, r["day"].month
            customers[month].add(r["customer_id"])
            if None not in (r["quantity"], r["price"]) and r["price"] == r["price"]:
                amounts[month].append(r["quantity"] * r["price"])
        if r["product_id"] is not None and (r["quantity"] or 0) > 0:
            units[r["product_id"]] += r["quantity"]
    for r in sketches.approx_distinct_customers_per_month(lines).collect():
        exact = len(customers[r["order_year"], r["order_month"]] - {None})
        assert abs(r["approx_customers"] - exact) <= max(1, 0.05 * exact)
    for r in sketches.approx_line_amount_quantiles(lines).collect():
        values = sorted(amounts[r["order_year"], r["order_month"]])
        assert r["n_lines"] == len(values)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below, at_most = sum(v < r[name] for v in values), sum(v <= r[name] for v in values)
            assert below <= share * len(values) + 1 and at_most >= share * len(values) - 1
    total = sum(units.values())
    found = {r[0]: r[1] for r in sketches.approx_heavy_hitter_products(lines).collect()}
    assert {p for p, n in units.items() if n >= 0.005 * total} <= set(found)
    assert all(units[p] >= 0.004 * total and abs(units[p] - n) <= 0.001 * total for p, n in found.items())


def test_rfm_scores_count_who_is_worse(spark):
    rng = random.Random(4)
    rows = [(i, dt.date(2023, 1, rng.randint(1, 9)), rng.randint(1, 4), float(rng.randint(1, 6))) for i in range(37)]
    summary = spark.createDataFrame([*rows, (99, None, 1, 1.0)],
                                    "customer_id long, last_order_date date, n_orders long, total_sales double")
    latest = max(r[1] for r in rows)

    def score(value, values):
        return 1 + 5 * sum(v < value for v in values) // len(rows)

    expected = {(i, (latest - day).days, n, total, score(day, [r[1] for r in rows]), score(n, [r[2] for r in rows]),
                 score(total, [r[3] for r in rows])) for i, day, n, total in rows}
    assert {tuple(r) for r in reports.customer_rfm_scores(summary).collect()} == expected


def test_frequent_sets_match_all_subsets(spark):
    rng = random.Random(5)
    orders_ = {i: {p for p in range(6) if rng.random() < 0.4} for i in range(60)}
    rows = [(1, i, p, 1, 1.0, None) for i, items in orders_.items() for p in items or {None} for _ in range(rng.randint(1, 2))]
    counts = Counter(c for items in orders_.values() for n in range(1, 7) for c in combinations(sorted(items), n))
    found = {tuple(r["items"]): (r["n_baskets"], round(r["support"], 9)) for r in
             baskets.frequent_product_sets(sales(spark, rows), 0.1).collect()}
    assert found == {c: (n, round(n / 60, 9)) for c, n in counts.items() if n >= 6}


def order_line(quantity, price, day, loaded):
    row = {"order_id": 1, "customer_id": 2, "product_id": 3, "quantity": quantity, "price": price, "order_date": day,
           "source_file": "f", "loaded_at": loaded}
    return tuple(row[f.name] for f in schemas.ORDER_LINE_SCHEMA.fields)


def test_daily_sales_streams(spark, tmp_path):
    """Two runs over one landing folder; the second brings a late line and a bad date."""
    first = [order_line(2, 1.5, "2023-03-01", dt.datetime(2023, 3, 1, 5)), order_line(None, 2.0, "2023-03-01", dt.datetime(2023, 3, 4, 23, 59))]
    second = [order_line(1, 4.0, "2023-03-01", dt.datetime(2023, 3, 5)), order_line(1, float("nan"), "2023-03-02", dt.datetime(2023, 3, 2)),
              order_line(1, 4.0, "2023-3-1", dt.datetime(2023, 3, 2))]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schemas.ORDER_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        files = str(tmp_path / "in" / "*.parquet")
        daily = {tuple(r) for r in orders.run_daily_sales(spark, files, str(tmp_path / "daily")).collect()}
        routed = {tuple(r) for r in orders.run_late_order_routing(spark, files, str(tmp_path / "routed")).collect()}
        march = [dt.date(2023, 3, d) for d in (1, 2)]
        assert daily == ({(march[0], 3, 3, 7.0), (march[1], 1, 1, 0.0)} if i else {(march[0], 2, 2, 3.0)})
        assert routed == {(march[0], 2, 2, 3.0), *([(march[1], 1, 1, 0.0)] if i else [])}
    for table, day in (("late", "2023-03-01"), ("quarantine", "2023-3-1")):
        rows = spark.read.parquet(str(tmp_path / "routed" / table)).collect()
        assert [(r["order_date"], r["price"]) for r in rows] == [(day, 4.0)]


def test_reports_come_in_order(spark, small_dir):
    def keys(report, *columns):
        return [tuple(r[c] for c in columns) for r in report(spark, small_dir).collect()]

    for report, customer in ((jobs.top_selling_products, "product_id"), (jobs.top_selling_customers, "customer_id")):
        found = keys(report, "quantity", customer)
        assert len(found) > 20 and found == sorted(found, key=lambda r: (-r[0], r[1]))
    for report, columns in ((jobs.sales_trends_monthly, ("order_year", "order_month")),
                            (jobs.sales_trends_quarterly, ("order_year", "order_quarter"))):
        found = keys(report, *columns)
        assert len(found) > 3 and found == sorted(found)


def test_reports_reach_databases_and_sql(spark, small_dir):
    customers = jobs.total_sales_by_customer(spark, small_dir)
    rows = Counter(customers.collect())
    twice = jobs.table_write_modes(spark, small_dir)
    assert Counter(twice.select(customers.columns).collect()) == rows + rows
    target = jobs.embedded_database("published_reports")
    counts = dict(map(tuple, jobs.publish_gold_to_database(spark, small_dir, target).collect()))
    assert set(counts) == set(schemas.GOLD_TABLES.values())
    assert counts["gold_total_sales_by_customer"] == len(rows)
    query = "SELECT count(*) AS n, sum(quantity) AS units FROM silver_sales WHERE customer_id = 7"
    silver = jobs.silver_sales(spark, small_dir).where("customer_id = 7")
    assert jobs.sql_query_source(spark, small_dir, query).collect() == silver.agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units")).collect()
