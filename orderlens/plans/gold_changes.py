"""The seven gold reports kept current from the changes of each incremental fact table run.

Per customer, product, month and weather condition a few sums and counts are stored, from which
the reports follow. A fact table run adds the rows that came into the table and takes off those that
left it, so only the groups of these rows are computed again. When a customer's weather changed, the
stored sums of that customer leave the old condition and join the new one; no earlier line is read for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.config import dropping_stages, join_path, stage
from orderlens.functions.columns import (MONEY_TYPE, line_amount, money, order_month, order_year)
from orderlens.plans.incremental import IncrementalSilver
from orderlens.sources.store import TableStore, open_store
from orderlens.streaming.batches import BatchLog

KEYS = {"customers": ["customer_id"], "products": ["product_id"],
        "months": ["order_year", "order_month"], "weather": ["weather_description"]}
KEY_TYPES = {"customer_id": "bigint", "product_id": "bigint", "order_year": "int",
             "order_quarter": "int", "order_month": "int", "weather_description": "string"}
SUMS = {"n_lines": "bigint", "n_quantities": "bigint", "quantity": "bigint", "n_amounts": "bigint",
        "amount": MONEY_TYPE}


def signed_sums(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The sums and counts of each group over added rows less those over removed rows."""
    def signed(value):
        return F.coalesce(F.sum(F.when(F.col("added"), value).otherwise(-value)), F.lit(0))

    one = F.lit(1).cast("bigint")
    values = {"n_lines": one, "n_quantities": F.when(F.col("quantity").isNotNull(), one),
              "quantity": F.col("quantity"), "n_amounts": F.when(F.col("amount").isNotNull(), one),
              "amount": money("amount")}
    return (changes.dropna(subset=keys).groupBy(*keys)
            .agg(*[signed(v).cast(SUMS[name]).alias(name) for name, v in values.items()]))


def gold_reports(groups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven reports, by name, from the stored sums of all groups."""
    units, sales = F.col("quantity"), F.col("amount").cast("double").alias("total_sales")
    mean_units = F.try_divide(units.cast("double"), F.col("n_quantities").cast("double"))
    mean_sale = F.try_divide(F.col("amount").cast("double"), F.col("n_amounts").cast("double"))
    quarters = (groups["months"]
                .groupBy("order_year", F.ceil(F.col("order_month") / 3).cast("int").alias("order_quarter"))
                .agg(F.sum("quantity").alias("quantity"),
                     F.sum("amount").cast(MONEY_TYPE).alias("amount")))
    return {
        "total_sales_by_customer": groups["customers"].select("customer_id", sales),
        "avg_order_quantity_per_product": groups["products"].select(
            "product_id", mean_units.alias("quantity")),
        "top_selling_products": groups["products"].select("product_id", units),
        "top_selling_customers": groups["customers"].select("customer_id", units),
        "sales_trends_monthly": groups["months"].select("order_year", "order_month", units, sales),
        "sales_trends_quarterly": quarters.select("order_year", "order_quarter", units, sales),
        "sales_per_weather_condition": groups["weather"].select(
            "weather_description", mean_sale.alias("total_sales")),
    }


class IncrementalGold:
    """Seven stored gold tables that follow an ``IncrementalSilver`` fact table.

    A fact table run counts as taken over once its number is in the ledger, written last; after a
    stop before that, the next call computes the run again from what the ledger holds. The gold tables are
    written once for all runs that are due, before the last of them is recorded.
    """

    def __init__(self, silver: IncrementalSilver, root: str):
        self.silver, self.spark = silver, silver.spark
        self.store = open_store(self.spark, root)
        self.groups = {name: BatchLog(self.spark, join_path(root, "groups", name)) for name in KEYS}
        self.ledger = BatchLog(self.spark, join_path(root, "runs"))

    def refresh(self) -> list[int]:
        """Take over every finished fact table run that is still due; returns their numbers."""
        taken = self.ledger.read(T.StructType([T.StructField("run", T.LongType())]))
        due = self.silver.runs().select("batch_id").join(taken, "batch_id", "left_anti")
        runs = sorted(r["batch_id"] for r in due.collect())
        for run in runs:
            with dropping_stages(self.spark):
                self._take(run)
                if run == runs[-1]:
                    self._store_reports(run)
            self.ledger.write(self.spark.range(run, run + 1).select(F.col("id").alias("run")), run)
        return runs

    def _take(self, run: int) -> None:
        changes = stage(self.silver.changes(run).select(
            "added", "customer_id", "product_id", "weather_description", "quantity",
            line_amount().alias("amount"), order_year().alias("order_year"),
            order_month().alias("order_month")), "fact-changes")
        for name, keys in KEYS.items():
            delta = signed_sums(changes, keys)
            if name == "weather":
                delta = delta.unionByName(self._moved_sales(run))
            delta = stage(delta, f"changed-{name}")
            before = self._latest(name, run - 1).join(delta.select(*keys), keys, "left_semi")
            self.groups[name].write(
                before.unionByName(delta).groupBy(*keys)
                .agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]), run)

    def _store_reports(self, run: int) -> None:
        # Two reports follow from most groups, whose latest sums are looked for in all runs only once.
        now = {name: stage(self._latest(name, run).where("n_lines > 0"), f"latest-{name}") for name in KEYS}
        for report, df in gold_reports(now).items():
            self.store.write(df, schemas.GOLD_TABLES[report])

    def _moved_sales(self, run: int) -> DataFrame:
        """What customers whose weather changed in ``run`` had bought before it: off the old condition and
        onto the new one."""
        old, new = (self.silver.attributes(r).select("customer_id", F.col("weather_description").alias(name))
                    for r, name in ((run - 1, "old"), (run, "new")))
        sums = self._latest("customers", run - 1).join(
            old.join(new, "customer_id").where(~F.col("old").eqNullSafe(F.col("new"))), "customer_id")
        off = [(-F.col(c)).cast(t).alias(c) for c, t in SUMS.items()]
        return (sums.select(F.col("old").alias("weather_description"), *off)
                .unionByName(sums.select(F.col("new").alias("weather_description"), *SUMS))
                .dropna(subset=["weather_description"]))

    def _latest(self, name: str, run: int) -> DataFrame:
        """Each group's sums as of ``run``."""
        fields = {**{k: KEY_TYPES[k] for k in KEYS[name]}, **SUMS}
        schema = T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in fields.items()))
        return (self.groups[name].read(schema).where(F.col("batch_id") <= run)
                .groupBy(*KEYS[name]).agg(F.max_by(F.struct(*SUMS), "batch_id").alias("s"))
                .select(*KEYS[name], "s.*"))

    def stacked(self) -> DataFrame:
        """The rows of all seven stored tables under one set of columns."""
        return stacked_reports(self.store)


def stacked_reports(store: TableStore) -> DataFrame:
    """The rows of the seven gold tables of a store under one set of columns."""
    columns = {**KEY_TYPES, "quantity": "double", "total_sales": "double"}
    parts = []
    for table in schemas.GOLD_TABLES.values():
        df = store.read(table)
        parts.append(df.select(F.lit(table).alias("report"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]))
    return reduce(DataFrame.unionByName, parts)
