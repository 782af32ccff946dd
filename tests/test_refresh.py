"""Full refreshes that stop, restart and are undone, and tables that are replaced in one step."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from orderlens import schemas
from orderlens.plans import refresh
from orderlens.plans.layers import Layers
from orderlens.sources.store import TableExists, open_store


class Stopped(Exception):
    pass


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def rows(store):
    return {t: Counter(map(str, store.read(t).collect())) for t in refresh.TABLE_ORDER}  # NaN equals NaN


def stop_after(table):
    def written(name):
        if name == table:
            raise Stopped
    return written


@pytest.fixture
def raw(spark, small_dir, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in schemas.RAW_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    return folder


def keep_part(spark, raw, share: int):
    """Make the order lines fewer, in a file of the same name."""
    path = raw / "order_lines.parquet"
    lines = spark.read.parquet(str(path)).where(f"order_id % {share} = 0").toPandas()
    lines.to_parquet(path, coerce_timestamps="us")


def test_finished_tables_stay_until_the_inputs_change(spark, raw, tmp_path):
    store = open_store(spark, str(tmp_path / "tables"))
    with pytest.raises(Stopped):
        refresh.run_refresh(spark, str(raw), store.root, True, stop_after(schemas.BRONZE_ORDERS))
    bronze = store.state(schemas.BRONZE_ORDERS)
    assert bronze and not store.exists(schemas.SILVER_SALES)
    first = counts(refresh.run_refresh(spark, str(raw), store.root, resume=True))
    assert list(first) == refresh.TABLE_ORDER and store.state(schemas.BRONZE_ORDERS) == bronze
    assert first == {t: store.read(t).count() for t in refresh.TABLE_ORDER}

    before = Layers.open(spark, str(raw)).inputs
    keep_part(spark, raw, 2)
    assert Layers.open(spark, str(raw)).inputs != before
    assert counts(refresh.run_refresh(spark, str(raw), store.root, resume=True)) != first


def test_a_refresh_is_undone_whole_even_after_stops(spark, raw, tmp_path):
    store = open_store(spark, str(tmp_path / "tables"))
    with pytest.raises(LookupError):
        refresh.undo_refresh(spark, store.root)
    refresh.run_refresh(spark, str(raw), store.root)
    first = rows(store)
    with pytest.raises(LookupError):
        refresh.undo_refresh(spark, store.root)

    keep_part(spark, raw, 2)
    with pytest.raises(Stopped):  # some tables are new, some old
        refresh.run_refresh(spark, str(raw), store.root, on_table_written=stop_after(schemas.SILVER_SALES))
    refresh.run_refresh(spark, str(raw), store.root)
    second = rows(store)
    assert second != first
    (raw / "order_lines.parquet").rename(tmp_path / "order_lines.parquet")
    for _ in range(2):
        refresh.undo_refresh(spark, store.root)
        assert rows(store) == first

    (tmp_path / "order_lines.parquet").rename(raw / "order_lines.parquet")
    refresh.run_refresh(spark, str(raw), store.root)
    assert rows(store) == second
    refresh.undo_refresh(spark, store.root)
    assert rows(store) == first


def test_write_modes(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.read("t")
    assert store.write(spark.range(3), "t", "fail") == 3
    old = store.read("t")
    store.write(spark.range(10, 12), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [10, 11]
    assert old.count() == 3  # readers keep what they opened
    store.write(spark.range(1), "t", "append")
    with pytest.raises(TableExists):
        store.write(spark.range(9), "t", "fail")
    with pytest.raises(ValueError):
        store.write(spark.range(9), "t", "overwrite")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 10, 11]
    assert store.state("t")["rows"] == 3 and len(store.unused_folders("t")) == 1


def test_a_write_that_fails_leaves_the_table(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    with pytest.raises(Exception, match="made-up stop"):
        store.write(spark.range(9).selectExpr("if(id > 7, raise_error('made-up stop'), id) id"), "t")
    assert store.read("t").count() == 3


def test_reports_build_the_fact_table_once(spark, raw, monkeypatch):
    from orderlens.operators import facts
    from orderlens.plans import jobs

    built, silver_from = [], facts.silver_from
    monkeypatch.setattr(facts, "silver_from", lambda *tables: built.append(1) or silver_from(*tables))
    first = jobs.total_sales_by_customer(spark, str(raw)).count()
    jobs.sales_trends_monthly(spark, str(raw)).count()
    jobs.order_totals(spark, str(raw)).count()
    assert len(built) == 1
    keep_part(spark, raw, 5)
    assert jobs.total_sales_by_customer(spark, str(raw)).count() < first
    assert len(built) == 2
