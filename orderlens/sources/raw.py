"""Readers for the raw input tables.

Each raw table is a Parquet dataset named ``<name>.parquet`` inside one folder. Reads declare no
projection of their own: Catalyst prunes columns and pushes filters into the scan of whatever
the downstream plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas
from orderlens.config import REQUIRED_CONF, TASK_SIZES, join_path


@dataclass(frozen=True)
class RawTables:
    """The raw tables found in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def order_lines(self) -> DataFrame:
        return self.read(schemas.ORDER_LINES)

    @property
    def order_csv_lines(self) -> DataFrame:
        return self.read(schemas.ORDER_CSV_LINES)

    @property
    def customer_pages(self) -> DataFrame:
        return self.read(schemas.CUSTOMER_PAGES)

    @property
    def weather_responses(self) -> DataFrame:
        return self.read(schemas.WEATHER_RESPONSES)

    @property
    def parallel_customer_pages(self) -> DataFrame:
        return self.read("parallel_customer_pages")

    @property
    def product_catalog(self) -> DataFrame:
        return self.read("product_catalog")

    @property
    def weather_observations(self) -> DataFrame:
        return self.read("weather_observations")


def open_raw(spark: SparkSession, folder: str) -> RawTables:
    """The raw tables of ``folder``, with the session settings that jobs over them rely on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, (default, value) in TASK_SIZES.items():
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)
    return RawTables(spark, folder.rstrip("/"))
