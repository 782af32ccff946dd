"""Full refresh: rebuild the bronze, silver and gold tables from the raw sources in one run.

Order: bronze_customers, bronze_weather, bronze_orders, silver_sales, then the seven gold reports
from the *stored* silver table (written once, read back, so the join runs once). Row counts are
observed while each table is written, so counting costs no extra pass.

The run is resumable: each finished table notes its row count and the fingerprint of the raw inputs.
A restarted run skips tables whose note matches the current inputs and rewrites every other one.

The last refresh can be undone: what the refresh before it had written stays, and ``undo_refresh``
makes all eleven tables that again, without the raw data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.config import join_path
from orderlens.operators import facts, reports
from orderlens.operators import weather as W
from orderlens.plans.layers import Layers
from orderlens.sources import records
from orderlens.sources.store import TableStore, open_store

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])

TABLE_ORDER = [schemas.BRONZE_CUSTOMERS, schemas.BRONZE_WEATHER, schemas.BRONZE_ORDERS,
               schemas.SILVER_SALES, *schemas.GOLD_TABLES.values()]


class NoWeatherReadings(RuntimeError):
    """No weather lookup succeeded, so every report would be empty."""


def run_refresh(spark: SparkSession, raw_folder: str, store_root: str, resume: bool = False,
                on_table_written: Callable[[str], None] | None = None) -> DataFrame:
    """Rebuild all eleven tables below ``store_root``; returns (table_name, row_count).

    With ``resume``, tables finished by an earlier run on the same inputs are kept.
    ``on_table_written`` is called after each table is committed (progress reporting).
    """
    layers = Layers.open(spark, raw_folder)
    store = open_store(spark, store_root)
    counts: dict[str, int] = {}

    if W.readings(layers.raw.weather_responses).limit(1).count() == 0:
        raise NoWeatherReadings("no weather lookup succeeded; nothing was overwritten")
    history = _start_refresh(store)

    def build(table: str, make: Callable[[], DataFrame], keys=(), buckets: int | None = None) -> None:
        state = store.state(table) or {}
        if resume and state.get("inputs") == layers.inputs:
            counts[table] = state["rows"]
        else:
            counts[table] = store.write(make(), table, keys=keys, buckets=buckets, inputs=layers.inputs)
        if on_table_written is not None:
            on_table_written(table)

    # Customers and weather have one row per customer, and the fact table joins them where they lie.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    build(schemas.BRONZE_CUSTOMERS, lambda: layers.customers, ["id"], buckets)
    build(schemas.BRONZE_WEATHER, lambda: layers.weather, ["customer_id"], buckets)
    build(schemas.BRONZE_ORDERS, lambda: layers.orders, ["customer_id"])
    build(schemas.SILVER_SALES,
          lambda: facts.silver_from(store.read(schemas.BRONZE_ORDERS),
                                    store.read(schemas.BRONZE_CUSTOMERS),
                                    store.read(schemas.BRONZE_WEATHER)),
          ["customer_id", "product_id"])
    for report, table in schemas.GOLD_TABLES.items():
        build(table, lambda report=report: reports.GOLD_REPORTS[report](
            store.read(schemas.SILVER_SALES)), reports.GOLD_KEYS.get(report, ()))

    records.replace(spark, _history(store), {**history, "written": _states(store)})
    rows = [(table, counts[table]) for table in TABLE_ORDER]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def _history(store: TableStore) -> str:
    """Where the last refresh keeps what it wrote and what the one before it had written."""
    return join_path(store.root, "refreshes")


def _states(store: TableStore) -> dict[str, dict | None]:
    return {table: store.state(table) for table in TABLE_ORDER}


def _start_refresh(store: TableStore) -> dict:
    """Note what to go back to. A refresh that stopped counts as the same one as its restart."""
    last = records.current(store.spark, _history(store))
    if last and last["written"] is None:
        return last
    history = {"before": last["written"] if last else _states(store), "written": None}
    records.replace(store.spark, _history(store), history)
    return history


def forget_earlier_refresh(store: TableStore) -> None:
    """Make the tables as they are now the only ones to know of, so that nothing earlier comes back."""
    if records.current(store.spark, _history(store)):
        records.replace(store.spark, _history(store),
                        {"before": dict.fromkeys(TABLE_ORDER), "written": _states(store)})


def undo_refresh(spark: SparkSession, store_root: str) -> TableStore:
    """Make all eleven tables what the refresh before the last one had written.

    Works for a refresh that stopped half-way too. Each table changes in one step, so it holds its
    old or its new rows at any time; after a stop, call this again. Undoing twice changes nothing more.
    """
    store = open_store(spark, store_root)
    last = records.current(spark, _history(store))
    if last is None or None in last["before"].values():
        raise LookupError(f"there is no earlier refresh in {store_root}")
    for table, state in last["before"].items():
        store.put_back(table, state)
    records.replace(spark, _history(store), {**last, "written": last["before"]})
    return store
