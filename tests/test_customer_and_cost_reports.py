"""Identity groups, record conflicts, margins, restatements, monthly weather and lookup retries,
against results worked out by hand. All rows are invented for the test."""

from __future__ import annotations

import datetime as dt
import json

from orderlens import schemas
from orderlens.operators import asof, customers, quality, weather

PAGES = "page_id long, url string, fetched_at timestamp_ntz, status long, body string"


def at(day: int, month: int = 3) -> dt.datetime:
    return dt.datetime(2023, month, day, 12)


def pages(spark, *bodies):
    return spark.createDataFrame([(i, "u", at(day), 200, json.dumps(body))
                                  for i, (day, body) in enumerate(bodies)], PAGES)


def lines(spark, rows):
    """Order lines from (customer, product, quantity, price, order date, landing time)."""
    names = ["customer_id", "product_id", "quantity", "price", "order_date", "loaded_at"]
    full = [dict(zip(names, r, strict=True)) | {"order_id": 1, "source_file": "f"} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.ORDER_LINE_SCHEMA.fields)
                                  for r in full], schemas.ORDER_LINE_SCHEMA)


def test_identity_groups_follow_chains(spark):
    feed = pages(spark, (1, [{"id": 5, "email": " A@x.org "}, {"id": 3, "email": "a@X.org",
                                                                 "phone": "(1) 2-3"}]),
                 (2, [{"id": 9, "phone": "123"}, {"id": 9, "email": "z@x"}, {"id": 7, "email": " "},
                      {"id": 8, "email": "", "phone": "-"}, {"id": 5, "email": "new"}]))
    found = {tuple(r) for r in customers.identity_groups(feed).collect()}
    assert found == {(3, 3, 3), (5, 3, 3), (9, 3, 3)}


def test_record_conflicts_name_the_fields(spark):
    first = pages(spark, (1, [{"id": 1, "name": "a"}, {"id": 1, "name": "a"}, {"id": 2, "phone": "1"}]))
    second = pages(spark, (1, [{"id": 2, "name": "b"}, {"id": 2, "name": "b"}]),
                   (2, [{"id": 1, "name": "c"}]))
    found = [tuple(r) for r in customers.record_conflicts(first, second).collect()]
    assert found == [(2, at(1), 3, 2, ["name", "phone"])]


def test_product_margins_use_the_cost_in_force(spark):
    silver = spark.createDataFrame(
        [(1, 2, 10.0, dt.date(2023, 3, 4)), (1, 1, 10.0, dt.date(2023, 3, 5)),
         (1, 1, 10.0, dt.date(2023, 3, 1)), (1, None, 10.0, dt.date(2023, 3, 5)),
         (2, 1, 7.0, dt.date(2023, 3, 5)), (2, 1, 7.0, None)],
        "product_id long, quantity long, price double, order_date date")
    catalog = spark.createDataFrame(
        [(1, 1, at(3), "old", "c", 4.0), (2, 1, at(5), "tie", "c", 1.0), (3, 1, at(5), "new", None, 6.0)],
        "entry_id long, product_id long, changed_at timestamp_ntz, name string, category string, "
        "unit_cost double")
    found = sorted(tuple(r) for r in asof.product_margins(silver, catalog).collect())
    assert found == [(1, "new", None, 3, 30.0, 14.0, 16.0, 2), (2, None, None, 0, 0.0, 0.0, 0.0, 1)]


def test_restatements_add_up(spark):
    rows = lines(spark, [(1, 1, 2, 5.0, "2023-03-01", at(2)), (1, 1, 1, None, "2023-03-09", at(9)),
                         (1, 1, 1, 4.0, "2023-03-31", at(1, 5)), (1, 1, 1, 4.0, "2023-3-31", at(1, 5))])
    found = sorted(tuple(r) for r in quality.monthly_revenue_restatements(rows).collect())
    assert found == [(2023, 3, dt.date(2023, 3, 1), 2, 10.0, 10.0),
                     (2023, 3, dt.date(2023, 5, 1), 1, 4.0, 14.0)]


def test_reserve_follows_the_growth_of_older_months(spark):
    """January grew from 100 to 150 to 180, February from 200 to 240, March is at 50."""
    loads = [("2023-01-31", 100.0, at(1, 1)), ("2023-01-02", 50.0, at(1, 2)), ("2023-01-02", 30.0, at(1, 3)),
             ("2023-02-01", 200.0, at(1, 1)), ("2023-02-01", 40.0, at(1, 3)), ("2023-03-01", 50.0, at(31, 3)),
             ("2023-03-01", 7.0, at(1, 4)), ("2023-02-01", None, at(1, 5)), ("2023-04-01", 9.0, at(2, 3)),
             ("2023-02-30", 9.0, at(2, 3)), ("2022-11-05", 9.0, at(2, 4))]
    rows = lines(spark, [(1, 1, 1, price, day, loaded) for day, price, loaded in loads])
    found = sorted(tuple(r) for r in quality.late_revenue_reserve(rows, dt.date(2023, 3, 15)).collect())
    first, second = (150 + 240) / (100 + 200), 180 / 150
    expected = [(2023, 1, 180.0, 180.0, 0.0), (2023, 2, 240.0, 240 * second, 240 * second - 240),
                (2023, 3, 50.0, 50 * first * second, 50 * first * second - 50)]
    assert [r[:2] for r in found] == [r[:2] for r in expected] and [r[5] for r in found] == [0.0, 0.0, 7.0]
    for row, wanted in zip(found, expected, strict=True):
        assert all(abs(a - b) < 1e-9 for a, b in zip(row[2:5], wanted[2:], strict=True))


def test_margin_trend_joins_spellings_and_skips_gaps(spark):
    silver = spark.createDataFrame(
        [(p, 1, price, dt.date(2023, month, 5)) for p, price, month in
         [(1, 10.0, 1), (2, 30.0, 1), (1, 10.0, 2), (1, 8.0, 4), (3, 5.0, 1), (4, 5.0, 1), (2, None, 2)]],
        "product_id long, quantity long, price double, order_date date")
    catalog = spark.createDataFrame(
        [(i, i, dt.datetime(2022, 1, 1), "n", kind, cost) for i, kind, cost in
         [(1, " Tea\u00a0", 5.0), (2, "TEA", 15.0), (3, None, 1.0), (4, "  ", 1.0)]],
        "entry_id long, product_id long, changed_at timestamp_ntz, name string, category string, unit_cost double")
    found = sorted(tuple(r) for r in asof.category_margin_trend(silver, catalog).collect())
    assert found == [("tea", 2023, 1, 2, 40.0, 20.0, 0, 0.5, None), ("tea", 2023, 2, 1, 10.0, 5.0, 1, 0.5, 0.0),
                     ("tea", 2023, 4, 1, 8.0, 5.0, 0, 0.375, None)]


def test_demand_is_measured_against_the_citys_usual_day(spark):
    """Rome sells 6, 0 and 3 units on three days of March: 3 a day."""
    rows = lines(spark, [(1, 1, 2, 5.0, "2023-03-01", at(2)), (2, 1, 4, None, "2023-03-01", at(2)),
                         (1, 1, 3, 5.0, "2023-03-03", at(2)), (1, 1, None, 5.0, "2023-03-02", at(2)),
                         (3, 1, 9, 5.0, "2023-03-01", at(2)), (1, 1, 9, 5.0, "2023-3-1", at(2))])
    homes = spark.createDataFrame([(1, "Rome"), (2, "Rome"), (3, "rome")], "id long, address_city string")
    seen = spark.createDataFrame(
        [(1, "Rome", at(1), "Fog"), (2, "Rome", at(1), "Rain"), (3, "Rome", at(2), "Rain"), (4, "Rome", at(3), "Clear"),
         (5, "Rome", at(4), None), (6, "Oslo", at(1), "Snow")],
        "observation_id long, city string, observed_at timestamp_ntz, weather_main string")
    found = sorted(tuple(r) for r in asof.weather_demand_effect(rows, homes, seen).collect())
    assert found == [("Clear", 1, 3, 3.0, 1.0), ("Rain", 2, 6, 6.0, 1.0), ("Snow", 1, 0, 0.0, None)]


def test_weather_of_the_day_in_the_customers_city(spark):
    rows = lines(spark, [(1, 1, 2, 5.0, "2023-03-01", at(2)), (1, 1, 1, None, "2023-03-01", at(2)),
                         (1, 1, 1, 5.0, "2023-03-02", at(2)), (2, 1, 1, 5.0, "2023-03-01", at(2))])
    homes = spark.createDataFrame([(1, "Rome")], "id long, address_city string")
    seen = spark.createDataFrame([(1, "Rome", at(1), "fog"), (2, "Rome", at(1), "rain"),
                                  (3, "Rome", at(2), None)],
                                 "observation_id long, city string, observed_at timestamp_ntz, "
                                 "weather_description string")
    found = asof.sales_per_weather_condition_by_month(rows, homes, seen).collect()
    assert [tuple(r) for r in found] == [(2023, 3, "rain", 2, 10.0)]


def test_retry_queue_forgets_customers_whose_last_lookup_is_good(spark):
    good = json.dumps({"weather": []})
    answers = spark.createDataFrame(
        [(1, 1, at(1), 200, good), (2, 1, at(2), 404, "no"), (3, 1, at(3), None, None),
         (4, 2, at(1), 500, "no"), (5, 2, at(2), 200, good), (6, 3, at(1), 200, "{"),
         (7, 4, at(1), 500, "no")],
        "request_id long, customer_id long, requested_at timestamp_ntz, status long, body string")
    known = spark.createDataFrame([(i, "1", "2") for i in (1, 2, 3, 9)],
                                  "id long, address_geo_lat string, address_geo_lng string")
    found = sorted(tuple(r) for r in weather.retry_queue(known, answers).collect())
    assert found == [
        (1, "1", "2", 2, at(3), None, "transport_error", at(3) + dt.timedelta(hours=4)),
        (3, "1", "2", 1, at(1), 200, "bad_body", at(1) + dt.timedelta(hours=2))]
