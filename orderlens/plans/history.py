"""The stored history of customer records, kept current crawl by crawl.

The table holds one row for each version of a record, with the time it began. A version ends when the next
one begins, so a changed record adds a row and no stored row is ever written again. Each merge reads only
the pages fetched since the last one and compares them with the latest version of each customer.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import customers as C
from orderlens.sources.store import TableStore

NO_PAGE = {"fetched_at": "0001-01-01 00:00:00", "page_id": 0}


@dataclass(frozen=True)
class CustomerHistory:
    """Versions of every customer record in table ``name`` of ``store``."""

    store: TableStore
    name: str = "customer_versions"

    def merge(self, customer_pages: DataFrame) -> int:
        """Add the versions that new pages bring; returns how many rows were written.

        ``customer_pages`` holds all pages saved so far. Should it lack one that was merged, or have one
        that was fetched before the last merged page but arrived later, the whole history is built anew.
        """
        state = self.store.state(self.name)
        last = self._last_page(state)
        if last is not None and state["pages"] == _seal(customer_pages.where(_page() <= last)):
            new, mode = customer_pages.where((F.col("fetched_at") >= last["fetched_at"]) & (_page() > last)), "append"
        else:
            new, mode = customer_pages, "replace"
        if mode == "append" and new.isEmpty():
            return 0
        seen = customer_pages.agg(F.max(_page()).alias("last")).first()["last"] or NO_PAGE
        notes = {"last_page": [str(seen["fetched_at"]), seen["page_id"]], "pages": _seal(customer_pages)}
        return self.store.write(self._new_versions(new, mode == "append"), self.name, mode, keys=["id"], **notes)

    def _last_page(self, state: dict[str, Any] | None):
        if not state:
            return None
        return F.struct(F.lit(state["last_page"][0]).cast("timestamp_ntz").alias("fetched_at"),
                        F.lit(state["last_page"][1]).cast("long").alias("page_id"))

    def _new_versions(self, pages: DataFrame, merging: bool) -> DataFrame:
        """``id, version, valid_from`` and the record's fields where they differ from the ones before."""
        order = ["fetched_at", "page_id", "position"]
        records = C.flatten_records(C.feed_records(pages)).where(F.col("id").isNotNull())
        records = records.withColumn("version", F.lit(None).cast("int"))
        if merging:
            latest = F.max_by(F.struct("version", *schemas.CUSTOMER_COLUMNS), "version")
            known = self.store.read(self.name).groupBy("id").agg(latest.alias("r")).select("id", "r.*")
            records = records.unionByName(known, allowMissingColumns=True)
        by_id, fields = Window.partitionBy("id"), F.struct(*schemas.CUSTOMER_COLUMNS)
        # The stored version has no page here and comes first.
        in_order = by_id.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        starts = F.col("version").isNull() & ~F.lag(fields).over(in_order).eqNullSafe(fields)
        found = (records.withColumn("before", F.coalesce(F.max("version").over(by_id), F.lit(0)))
                 .withColumn("starts", starts).where("starts"))
        return found.select(
            "id", (F.col("before") + F.row_number().over(in_order)).cast("int").alias("version"),
            F.col("fetched_at").alias("valid_from"), *schemas.CUSTOMER_COLUMNS)

    def versions(self) -> DataFrame:
        """All versions with ``valid_from``, ``valid_to`` and ``is_current``, as ``scd2_versions`` gives them."""
        following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
        is_last = F.lead("version").over(Window.partitionBy("id").orderBy("version")).isNull()
        return self.store.read(self.name).select(
            "id", "version", "valid_from", following.alias("valid_to"), is_last.alias("is_current"),
            *schemas.CUSTOMER_COLUMNS)


def _page() -> Column:
    """Pages follow each other in this order."""
    return F.struct("fetched_at", "page_id")


def _seal(pages: DataFrame) -> str:
    """Tells sets of pages apart by their ids, times and status; saved bodies don't change."""
    seal = F.xxhash64("page_id", "fetched_at", "status").cast("decimal(38,0)")
    return str(tuple(pages.agg(F.count(F.lit(1)), F.sum(seal)).first()))
