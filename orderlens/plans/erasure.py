"""Erasing customers' personal data from stored raw data and every table made of it.

An erased customer keeps the id, order lines and weather values, so all sales figures stay the same. Names,
addresses, contacts and coordinates go, in every saved crawl and lookup and in the history. Only files that
hold such data are written anew, and the old ones are removed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.plans.refresh import forget_earlier_refresh
from orderlens.sources.store import TableStore

PLACE = ["coord", "name", "id"]  # fields of a weather answer that tell where it is
BETWEEN = re.compile(r"[\s,]*")


def erase_page(body: str, ids: Collection[int]) -> str | None:
    """A saved page without all fields but the id of the objects with such an id, number or text.

    Everything else keeps its exact text. None if the page can't be read.
    """
    decoder, erased = json.JSONDecoder(strict=False), {str(i) for i in ids}
    try:
        read = decoder.decode(body)
    except ValueError:
        return None
    if not isinstance(read, (list, dict)):
        return body
    out, last, at = [], 0, body.index("[") + 1 if isinstance(read, list) else 0
    for _ in range(len(read) if isinstance(read, list) else 1):
        at = BETWEEN.match(body, at).end()
        value, end = decoder.raw_decode(body, at)
        own_id = value.get("id") if isinstance(value, dict) else None
        own_id = int(own_id) if isinstance(own_id, float) and own_id.is_integer() else own_id
        if str(own_id).strip() in erased:
            out.append(body[last:at] + json.dumps({"id": value["id"]}))
            last = end
        at = end
    return "".join(out) + body[last:]


def erase_answer(body: str) -> str | None:
    """A saved weather answer without its place; None if it can't be read."""
    try:
        read = json.loads(body, strict=False)
    except ValueError:
        return None
    if not isinstance(read, dict) or not set(read) & set(PLACE):
        return body
    return json.dumps({k: v for k, v in read.items() if k not in PLACE}, ensure_ascii=False)


def erase_customers(store: TableStore, ids: Collection[int]) -> list[str]:
    """Erase the customers ``ids`` in all tables of ``store``: raw ``customer_pages`` and ``weather_responses``,
    bronze, silver, ``customer_versions`` and ``customer_change_log``. Tables that it lacks are skipped.

    Returns old files that still hold erased values: they were written by an earlier process, so they are
    left for the storage's own clean-up. Erasing again changes nothing more, and finishes after a stop.
    """
    ids = sorted(set(ids))
    if not ids:
        return []
    body = F.col("body")
    new_page = F.udf(lambda text: text and erase_page(text, ids), "string")(body)
    new_answer = F.udf(lambda text: text and erase_answer(text), "string")(body)
    may_hold = body.rlike(rf'"id"\s*:\s*"?\s*\+?0*({"|".join(map(str, ids))})(?![0-9])')
    no_place = {c: F.regexp_replace(c, r"((?:^|[?&\s])(?:lat|lon)=)[^&\s]*", "$1") for c in ("url", "error")}
    of_customer, of_id = F.col("customer_id").isin(ids), F.col("id").isin(ids)

    _replace(store, schemas.CUSTOMER_PAGES, may_hold, {"body": new_page})
    _replace(store, schemas.WEATHER_RESPONSES, of_customer, {
        "lat": None, "lon": None, "body": new_answer, **no_place})
    _replace(store, schemas.BRONZE_CUSTOMERS, of_id, dict.fromkeys(schemas.CUSTOMER_COLUMNS))
    _replace(store, schemas.BRONZE_WEATHER, of_customer, dict.fromkeys(["coord_lon", "coord_lat", "name", "id"]))
    _replace(store, schemas.SILVER_SALES, of_customer,
             dict.fromkeys(["customer_name", "address_geo_lat", "address_geo_lng"]))
    # Records that were all erased don't differ, so one version is left and no change.
    _replace(store, "customer_versions", of_id, dict.fromkeys(schemas.CUSTOMER_COLUMNS),
             lambda rows: rows.where(~of_id | (F.col("version") == 1)))
    store.change_rows("customer_change_log", of_id, lambda rows: rows.where(~of_id))

    forget_earlier_refresh(store)
    tables = [schemas.CUSTOMER_PAGES, schemas.WEATHER_RESPONSES, schemas.BRONZE_CUSTOMERS, schemas.BRONZE_WEATHER,
              schemas.SILVER_SALES, "customer_versions", "customer_change_log"]
    return [path for table in tables for path in store.remove_unused(table)]


def _replace(store: TableStore, table: str, where: Column, values: dict[str, Column | None],
             keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Give the columns new values in rows with ``where``, and write files anew where that changes a row."""
    new = {c: F.lit(None) if value is None else value for c, value in values.items()}
    differs = F.lit(False)
    for c, value in new.items():
        differs = differs | ~value.eqNullSafe(F.col(c))
    hit = F.coalesce(where, F.lit(False))
    store.change_rows(table, hit & differs, lambda rows: keep(rows).select(*[
        F.when(hit, new[c].cast(kind)).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c, kind in rows.dtypes]))
