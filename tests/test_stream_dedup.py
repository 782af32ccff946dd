"""Re-delivery removal in micro-batches agrees with a brute-force pass over all lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from orderlens import schemas
from orderlens.streaming.batches import BatchLog
from orderlens.streaming.orders import dedup_batch, first_deliveries, run_order_ingest_dedup

T0 = dt.datetime(2023, 3, 1, 12, 0)
NAN = float("nan")


def _line(order_id, days, file, price=9.5, customer=7, date="2023-03-01"):
    return (order_id, customer, 5, 1, price, date, file, T0 + dt.timedelta(days=days))


LINES = [
    _line(1, 0, "a"), _line(1, 5, "b"), _line(1, 11, "c"), _line(1, 20, "d"), _line(1, 22, "e"),
    _line(2, 0, "b"), _line(2, 0, "a"), _line(2, 10, "c"),            # exactly ten days: dropped
    _line(3, 0, "a"), _line(3, 10.0001, "b"),                          # just over: kept
    _line(None, 0, "a", price=None, customer=None), _line(None, 3, "b", price=None, customer=None),
    _line(4, 0, "a", price=NAN), _line(4, 4, "b", price=NAN), _line(4, 40, "c", price=NAN),
    _line(5, 30, "x", date=None), _line(6, 2, "y"),
] + [_line(7, d, f"h{d}") for d in range(0, 60, 3)]                   # one hot key, many copies


def brute_force(lines, window_days=10):
    window = dt.timedelta(days=window_days)
    last = {}
    kept = []
    for row in sorted(lines, key=lambda r: (r[7], r[6])):
        key = tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row[:6])
        if key in last and row[7] - last[key] <= window:
            continue
        last[key] = row[7]
        kept.append(row)
    return kept


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in rows), key=lambda r: tuple(str(v) for v in r))


def _run(spark, batches):
    kept = BatchLog(spark, os.path.join(tempfile.mkdtemp(prefix="dedup-", dir="/tmp"), "kept"))
    for i, rows in enumerate(batches):
        dedup_batch(spark.createDataFrame(rows, schemas.ORDER_LINE_SCHEMA), i, kept, 10)
    return kept


def test_one_batch_matches_brute_force(spark):
    kept = _run(spark, [LINES])
    got = kept.read(schemas.ORDER_LINE_SCHEMA).drop("batch_id").collect()
    assert _norm(got) == _norm(brute_force(LINES))


def test_batches_in_arrival_order_match_brute_force(spark):
    ordered = sorted(LINES, key=lambda r: (r[7], r[6]))
    batches = [ordered[i:i + 7] for i in range(0, len(ordered), 7)]
    kept = _run(spark, batches)
    got = kept.read(schemas.ORDER_LINE_SCHEMA).drop("batch_id").collect()
    assert _norm(got) == _norm(brute_force(LINES))


def test_replayed_batch_gives_the_same_rows(spark):
    ordered = sorted(LINES, key=lambda r: (r[7], r[6]))
    first, second = ordered[:15], ordered[15:]
    kept = _run(spark, [first, second])
    before = _norm(kept.read(schemas.ORDER_LINE_SCHEMA).collect())
    dedup_batch(spark.createDataFrame(second, schemas.ORDER_LINE_SCHEMA), 1, kept, 10)
    assert _norm(kept.read(schemas.ORDER_LINE_SCHEMA).collect()) == before


def test_files_of_a_delivery_in_any_order_are_one_batch(spark):
    ordered = sorted(LINES, key=lambda r: (r[7], r[6]))
    root = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    for n, rows in enumerate((ordered[20:], ordered[:20])):
        spark.createDataFrame(rows, schemas.ORDER_LINE_SCHEMA).coalesce(1).write.parquet(f"{root}/in/{n}")
    got = run_order_ingest_dedup(spark, f"{root}/in/*/*.parquet", f"{root}/out", files_per_batch=None)
    assert _norm(got.collect()) == _norm(brute_force(LINES))


def test_single_deliveries_settle_in_one_aggregation(spark):
    """Whole batches are neither joined nor looked at again, only keys with copies beyond the window."""
    lines, before = (spark.createDataFrame(rows, schemas.ORDER_LINE_SCHEMA) for rows in (LINES[3:], LINES[:3]))
    first = first_deliveries(lines, before, 10)
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert {r["order_id"] for r in first.where("_more").collect()} == {1, 3, 4, 7}
    assert {r["order_id"] for r in first.where("not _kept").collect()} == {1}
