"""Customer feed: saved API pages → records → current records, history and checks.

Pages are parsed in the JVM (VARIANT). Every step groups by the customer ``id`` with partial
aggregation, so no customer's records ever travel to one place as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import json as J
from orderlens.operators.components import connected_components


def _leaf(v, path: str):
    return J.get(v, path, "string")


def _object_or_null(v, path: str, fields):
    child = J.get_variant(v, path)
    return F.when(J.is_object(child), F.struct(*fields))


def feed_records(customer_pages: DataFrame) -> DataFrame:
    """One nested record per JSON-object element of every status-200 page that is a JSON array.

    ``position`` is the 0-based index in the array; ``id`` is set only when it is a JSON integer.
    String leaves keep their text (a number sent in a text field becomes its JSON text).
    """
    pages = (customer_pages
             .where(F.col("status") == 200)
             .select("page_id", "fetched_at",
                     J.parse(J.numbers_as_text(F.col("body"))).alias("doc"))
             .where(J.is_array(F.col("doc"))))
    elements = pages.select("page_id", "fetched_at",
                            F.posexplode(J.array_elements(F.col("doc"))).alias("position", "e"))
    e = F.col("e")
    geo = _object_or_null(e, "address.geo", [_leaf(e, "address.geo.lat").alias("lat"),
                                             _leaf(e, "address.geo.lng").alias("lng")])
    address = _object_or_null(e, "address", [
        _leaf(e, "address.street").alias("street"), _leaf(e, "address.suite").alias("suite"),
        _leaf(e, "address.city").alias("city"), _leaf(e, "address.zipcode").alias("zipcode"),
        geo.alias("geo")])
    company = _object_or_null(e, "company", [
        _leaf(e, "company.name").alias("name"), _leaf(e, "company.catchPhrase").alias("catchPhrase"),
        _leaf(e, "company.bs").alias("bs")])
    return (elements.where(J.is_object(e))
            .select("page_id", "fetched_at", F.col("position").cast("int").alias("position"),
                    J.integer_field(e, "id").alias("id"),
                    *[_leaf(e, f).alias(f) for f in ("name", "username", "email", "phone", "website")],
                    address.alias("address"), company.alias("company")))


def flatten_records(records: DataFrame) -> DataFrame:
    """Feed records with the nested fields as underscore-named columns (bronze layout)."""
    flat = [F.col(path).alias(name)
            for (path, _), name in zip(schemas.CUSTOMER_FIELDS, schemas.CUSTOMER_COLUMNS)]
    return records.select("page_id", "fetched_at", "position", "id", *flat)


def current_records(customer_pages: DataFrame) -> DataFrame:
    """One row per customer id: the record of the latest fetch, then page, then array position."""
    flat = flatten_records(feed_records(customer_pages)).where(F.col("id").isNotNull())
    latest = F.max_by(F.struct(*schemas.CUSTOMER_COLUMNS),
                      F.struct("fetched_at", "page_id", "position"))
    return (flat.groupBy("id").agg(latest.alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in schemas.CUSTOMER_COLUMNS]))


def scd2_versions(customer_pages: DataFrame) -> DataFrame:
    """Every version of every customer record (type-2 history) over all 14 flattened fields.

    A new version starts at an id's first occurrence and whenever any field differs from the
    previous occurrence (null equals null). Versions are closed by the next version's start.
    """
    flat = flatten_records(feed_records(customer_pages)).where(F.col("id").isNotNull())
    order = Window.partitionBy("id").orderBy("fetched_at", "page_id", "position")
    fields = F.struct(*schemas.CUSTOMER_COLUMNS)
    changed = ~F.lag(fields).over(order).eqNullSafe(fields)
    starts = (flat.withColumn("is_start", F.coalesce(changed, F.lit(True)))
              .where("is_start"))
    by_version = Window.partitionBy("id").orderBy("fetched_at", "page_id", "position")
    return (starts
            .withColumn("version", F.row_number().over(by_version).cast("int"))
            .withColumn("valid_from", F.col("fetched_at"))
            .withColumn("valid_to", F.lead("fetched_at").over(by_version))
            .withColumn("is_current", F.lead("version").over(by_version).isNull())
            .select("id", "version", "valid_from", "valid_to", "is_current",
                    *schemas.CUSTOMER_COLUMNS))


SCD2_COLUMNS = ["name", "email", "phone", "address_city", "address_geo_lat", "address_geo_lng"]


def scd2_history(versions: DataFrame) -> DataFrame:
    """The type-2 history with the six tracked display columns."""
    return versions.select(
        "id", "version", "valid_from", "valid_to", "is_current", *SCD2_COLUMNS)


def change_log(versions: DataFrame) -> DataFrame:
    """One row per changed field between consecutive versions of a customer."""
    order = Window.partitionBy("id").orderBy("version")
    prev = [F.lag(c).over(order).alias(f"prev_{c}") for c in schemas.CUSTOMER_COLUMNS]
    paired = versions.select("id", "version", "valid_from", *schemas.CUSTOMER_COLUMNS, *prev)
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"prev_{c}").alias("old_value"),
                                 F.col(c).alias("new_value"))
                        for c in schemas.CUSTOMER_COLUMNS])
    return (paired.where(F.col("version") > 1)
            .select("id", "version", F.col("valid_from").alias("changed_at"),
                    F.explode(entries).alias("x"))
            .where(~F.col("x.old_value").eqNullSafe(F.col("x.new_value")))
            .select("id", "version", F.col("x.field").alias("field"), "changed_at",
                    F.col("x.old_value").alias("old_value"), F.col("x.new_value").alias("new_value")))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Emails shared by two or more current records once case and outer spaces are ignored."""
    norm = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    return (customers.select("id", norm.alias("email_norm"))
            .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
            .groupBy("email_norm")
            .agg(F.countDistinct("id").alias("n_customers"),
                 F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("n_customers") >= 2))


DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def geo_validation(customers: DataFrame) -> DataFrame:
    """Coordinate check before weather lookups: missing, unparseable, out_of_range or ok."""
    lat_t, lng_t = F.trim(F.col("address_geo_lat")), F.trim(F.col("address_geo_lng"))
    lat_v, lng_v = lat_t.try_cast("double"), lng_t.try_cast("double")
    missing = (F.col("address_geo_lat").isNull() | F.col("address_geo_lng").isNull()
               | (lat_t == "") | (lng_t == ""))
    unparseable = ~lat_t.rlike(DECIMAL_TEXT) | ~lng_t.rlike(DECIMAL_TEXT)
    out_of_range = (F.abs(lat_v) > 90) | (F.abs(lng_v) > 180)
    status = (F.when(missing, "missing").when(unparseable, "unparseable")
              .when(out_of_range, "out_of_range").otherwise("ok"))
    return (customers.select("id", F.col("address_geo_lat").alias("lat_text"),
                             F.col("address_geo_lng").alias("lng_text"), status.alias("status"),
                             lat_v.alias("_lat"), lng_v.alias("_lng"))
            .select("id", "lat_text", "lng_text", "status",
                    F.when(F.col("status") == "ok", F.col("_lat")).alias("lat"),
                    F.when(F.col("status") == "ok", F.col("_lng")).alias("lng")))


def crawl_coverage(customer_pages: DataFrame) -> DataFrame:
    """Per crawl run: fetches, good pages, failed ones, records and distinct customers received."""
    run = F.regexp_extract(F.col("url"), r"[?&]run=([0-9]+)(&|$)", 1)
    doc = J.parse("body")
    pages = (customer_pages
             .select(F.when(run != "", run.try_cast("int")).alias("run"), "page_id", "fetched_at",
                     ((F.col("status") == 200) & J.is_array(doc)).alias("ok"),
                     F.when(F.col("status") == 200, J.array_elements(doc)).alias("elements"))
             .where(F.col("run").isNotNull()))
    pages = pages.withColumn("ok", F.coalesce("ok", F.lit(False)))
    fetches = pages.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    e = F.col("e")
    records = (pages.where("ok").select("run", F.explode("elements").alias("e"))
               .where(J.is_object(e))
               .groupBy("run").agg(F.count(F.lit(1)).alias("n_records"),
                                   F.countDistinct(J.integer_field(e, "id")).alias("n_customers")))
    return (fetches.join(records, "run", "left")
            .select("run", "n_fetches", "n_ok", "n_failed",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
                    "first_fetch", "last_fetch"))


def identity_groups(customer_pages: DataFrame) -> DataFrame:
    """Customer ids that belong to one person: linked by an email or phone number of any record.

    Ids that share a value are linked with the smallest of them, so a value that very many ids
    have costs one link each.
    """
    records = feed_records(customer_pages).where(F.col("id").isNotNull())
    email = F.concat(F.lit("email "), F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", "")))
    phone = F.concat(F.lit("phone "), F.regexp_replace("phone", "[^0-9]", ""))
    values = (records.select("id", F.explode(F.array(email, phone)).alias("value"))
              .where(F.length("value") > len("email ")).distinct())
    firsts = values.groupBy("value").agg(F.min("id").alias("first"))
    links = values.join(firsts, "value").where("id <> first").select("id", "first")
    members = connected_components(links, "id", "first")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return members.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("person_id"), "n_ids")


def record_conflicts(*page_tables: DataFrame) -> DataFrame:
    """Customers that one fetch time delivers with different records, and the fields that differ."""
    columns = ["page_id", "url", "fetched_at", "status", "body"]
    pages = page_tables[0].select(columns)
    for more in page_tables[1:]:
        pages = pages.unionByName(more.select(columns))
    records = flatten_records(feed_records(pages)).where(F.col("id").isNotNull())
    versions = (records.groupBy("id", "fetched_at", *schemas.CUSTOMER_COLUMNS)
                .agg(F.count(F.lit(1)).alias("copies")))
    # Null is a value of its own here: it differs from every text.
    differs = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))),
                      F.lit(c)) for c in sorted(schemas.CUSTOMER_COLUMNS)]
    return (versions.groupBy("id", "fetched_at")
            .agg(F.sum("copies").alias("n_records"), F.count(F.lit(1)).alias("n_versions"),
                 F.array_compact(F.array(*differs)).alias("fields"))
            .where("n_versions > 1"))
