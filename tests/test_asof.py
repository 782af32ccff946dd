"""The as-of weather join gives each order line the reading in force on its order day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from orderlens.operators import asof

READINGS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("weather_description", T.StringType()),
])
LINE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("order_date", T.StringType()),
])
CUSTOMERS = T.StructType([T.StructField("id", T.LongType())])


def _ts(day, hour=9):
    return dt.datetime(2023, 1, day, hour)


READ_ROWS = [
    (1, 1, _ts(5), "rain"), (1, 2, _ts(5, 18), "snow"), (1, 3, _ts(20), "clear"),
    (2, 4, _ts(10), "fog"),
]
LINE_ROWS = [
    (1, 1, 1.0, "2023-01-04"), (1, 1, 2.0, "2023-01-05"), (1, 1, 3.0, "2023-01-19"),
    (1, 1, 4.0, "2023-01-20"), (1, 2, 5.0, "2023-03-01"), (2, 1, 6.0, "2023-01-09"),
    (2, 1, 7.0, "2023-01-10"), (3, 1, 8.0, "2023-01-15"), (1, 1, 9.0, "2023/01/21"),
]


def brute_force(lines, readings, known):
    out = []
    for cid, q, p, d in lines:
        if cid not in known or len(d) != 10 or d[4] != "-":
            continue
        day = dt.date.fromisoformat(d)
        past = [r for r in readings if r[0] == cid and r[2].date() <= day]
        if past:
            best = max(past, key=lambda r: (r[2], r[1]))
            out.append((cid, p, best[3]))
    return sorted(out)


def test_matches_brute_force(spark):
    lines = spark.createDataFrame(LINE_ROWS, LINE)
    readings = spark.createDataFrame(READ_ROWS, READINGS)
    customers = spark.createDataFrame([(1,), (2,)], CUSTOMERS)
    got = sorted((r["customer_id"], r["price"], r["weather_description"]) for r in
                 asof.lines_with_reading_at_order_time(lines, customers, readings).collect())
    assert got == brute_force(LINE_ROWS, READ_ROWS, {1, 2})
