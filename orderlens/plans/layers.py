"""The layers derived from one folder of raw tables.

Customers, weather and orders are plans that Catalyst prunes and pushes down into the raw scans of
whatever uses them. The fact table is stored once and read back until the raw tables change.
"""

from __future__ import annotations

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.config import join_path, shared_dir
from orderlens.operators import customers as C
from orderlens.operators import facts
from orderlens.operators import weather as W
from orderlens.sources.raw import RawTables, open_raw
from orderlens.sources.store import TableStore, open_store


def table_root(spark: SparkSession, folder: str) -> str:
    """Where the named tables of one raw folder live: every run replaces the tables found there."""
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return join_path(shared_dir(spark), "orderlens-tables", tag)


def tables(spark: SparkSession, folder: str) -> TableStore:
    """The stored bronze, silver and gold tables of one raw folder."""
    return open_store(spark, table_root(spark, folder))


class Layers:
    """Bronze and silver plans derived from the raw tables of one folder."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Layers":
        return cls(open_raw(spark, folder))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def customers(self) -> DataFrame:
        """bronze_customers: one current record per customer id."""
        return C.current_records(self.raw.customer_pages)

    @cached_property
    def weather(self) -> DataFrame:
        """bronze_weather: one current reading per customer."""
        return W.current_readings(self.raw.weather_responses)

    @cached_property
    def orders(self) -> DataFrame:
        """bronze_orders: the order lines as landed, six order columns, customer first."""
        return self.raw.order_lines.select("customer_id", *[
            c for c in schemas.ORDER_COLUMNS if c != "customer_id"])

    @cached_property
    def inputs(self) -> str:
        """Fingerprint of the raw tables: path, size and time of every file, wherever it is stored."""
        files = reduce(DataFrame.union, [self.raw.read(name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            for name in (schemas.ORDER_LINES, schemas.CUSTOMER_PAGES, schemas.WEATHER_RESPONSES)])
        seal = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
        return hashlib.sha256(str(tuple(files.agg(F.count(F.lit(1)), F.sum(seal)).first())).encode()).hexdigest()

    @cached_property
    def silver(self) -> DataFrame:
        """silver_sales: order lines with a current customer record and weather reading.

        Read from storage if it was written there from the raw tables as they are now.
        """
        store = tables(self.spark, self.raw.folder)
        if (store.state(schemas.SILVER_SALES) or {}).get("inputs") != self.inputs:
            self.store_silver()
        return store.read(schemas.SILVER_SALES)

    def store_silver(self) -> None:
        """Build the fact table and store it."""
        built = facts.silver_from(self.raw.order_lines, self.customers, self.weather)
        tables(self.spark, self.raw.folder).write(
            built, schemas.SILVER_SALES, keys=["customer_id", "product_id"], inputs=self.inputs)
