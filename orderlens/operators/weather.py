"""Weather lookups: saved responses → outcomes → readings → the current reading per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import json as J

WEATHER_URL_TEMPLATE = "http://weather.api.example/data/2.5/weather?lat={lat}&lon={lon}"


def outcomes(weather_responses: DataFrame) -> DataFrame:
    """Each lookup classified: ok, bad_body, http_error or transport_error, with its condition count.

    The body is parsed once; ``doc`` (the VARIANT) is kept for readings built on top.
    """
    doc = J.parse("body")
    parsed = weather_responses.select("*", F.when(F.col("status") == 200, doc).alias("doc"))
    ok = (F.col("status") == 200) & J.is_object(F.col("doc"))
    outcome = (F.when(F.col("status").isNull(), "transport_error")
               .when(F.col("status") != 200, "http_error")
               .when(ok, "ok").otherwise("bad_body"))
    conditions = J.get_variant(F.col("doc"), "weather")
    n_conditions = F.when(ok, F.coalesce(F.size(J.array_elements(conditions)), F.lit(0)))
    return parsed.select("*", outcome.alias("outcome"),
                         F.when(n_conditions < 0, 0).otherwise(n_conditions).cast("int")
                         .alias("n_conditions"))


def outcome_report(weather_responses: DataFrame) -> DataFrame:
    return outcomes(weather_responses).select(
        "request_id", "customer_id", "requested_at", "status", "outcome", "n_conditions")


def readings(weather_responses: DataFrame) -> DataFrame:
    """All successful lookups with the documented fields as underscore-named columns."""
    doc = F.col("doc")
    fields = [J.get(doc, path, type_).alias(name)
              for (path, type_), name in zip(schemas.WEATHER_FIELDS, schemas.WEATHER_COLUMNS)]
    return (outcomes(weather_responses).where(F.col("outcome") == "ok")
            .select("request_id", "customer_id", "requested_at", *fields))


def current_readings(weather_responses: DataFrame) -> DataFrame:
    """One row per customer: its latest successful reading (requested_at, then request_id)."""
    latest = F.max_by(F.struct(*schemas.WEATHER_COLUMNS), F.struct("requested_at", "request_id"))
    return (readings(weather_responses).groupBy("customer_id").agg(latest.alias("r"))
            .select("customer_id", *[F.col(f"r.{c}").alias(c) for c in schemas.WEATHER_COLUMNS]))


def customer_readings(customers: DataFrame, answers: DataFrame) -> DataFrame:
    """One reading per customer whose coordinate pair got a good answer.

    ``answers`` holds one answer per distinct (lat, lon) pair, as text.
    """
    per_pair = readings(answers.select(
        F.struct("lat", "lon").alias("customer_id"), "requested_at", "status", "body",
        F.lit(None).cast("bigint").alias("request_id")))
    known = customers.select(F.col("id").alias("at_customer"), F.struct(
        F.col("address_geo_lat").alias("lat"), F.col("address_geo_lng").alias("lon"))
        .alias("customer_id"))
    return known.join(per_pair, "customer_id").select(
        F.col("at_customer").alias("customer_id"), *schemas.WEATHER_COLUMNS)


def lookup_url(lat: str, lon: str, template: str = WEATHER_URL_TEMPLATE) -> Column:
    """The request URL for the coordinate texts in columns ``lat`` and ``lon``."""
    pre, rest = template.split("{lat}")
    mid, post = rest.split("{lon}")
    return F.concat(F.lit(pre), F.col(lat), F.lit(mid), F.col(lon), F.lit(post))


def request_urls(customers: DataFrame, template: str = WEATHER_URL_TEMPLATE) -> DataFrame:
    """One lookup request per distinct coordinate text pair of the current customer records."""
    pairs = (customers.where(F.col("address_geo_lat").isNotNull()
                             & F.col("address_geo_lng").isNotNull())
             .groupBy(F.col("address_geo_lat").alias("lat"), F.col("address_geo_lng").alias("lon"))
             .agg(F.count(F.lit(1)).alias("n_customers")))
    return pairs.select("lat", "lon", lookup_url("lat", "lon", template).alias("url"), "n_customers")


def retry_queue(customers: DataFrame, weather_responses: DataFrame,
                longest_wait_hours: int = 168) -> DataFrame:
    """Current customers whose latest lookup failed, and when to ask again.

    ``n_attempts`` counts the lookups since the last good one. The wait doubles with each of them,
    from two hours up to ``longest_wait_hours``.
    """
    lookups = outcomes(weather_responses).select(
        "customer_id", "status", "outcome", F.struct("requested_at", "request_id").alias("at"))
    good = (lookups.where(F.col("outcome") == "ok").groupBy("customer_id")
            .agg(F.max("at").alias("good")))
    failed = (lookups.join(good, "customer_id", "left")
              .where(F.col("good").isNull() | (F.col("at") > F.col("good")))
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n_attempts"),
                   F.max_by(F.struct("at", "status", "outcome"), "at").alias("last")))
    known = customers.select(F.col("id").alias("customer_id"), F.col("address_geo_lat").alias("lat"),
                             F.col("address_geo_lng").alias("lon"))
    hours = F.least(F.pow(F.lit(2.0), F.col("n_attempts")), F.lit(float(longest_wait_hours)))
    return known.join(failed, "customer_id").select(
        "customer_id", "lat", "lon", "n_attempts",
        F.col("last.at.requested_at").alias("last_requested_at"),
        F.col("last.status").alias("last_status"), F.col("last.outcome").alias("last_outcome"),
        (F.col("last.at.requested_at") + F.make_dt_interval(hours=hours.cast("int")))
        .alias("next_attempt_at"))
