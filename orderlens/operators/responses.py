"""Schema drift of the API answers: discovered fields, their types and flattened names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import json as J
from orderlens.functions import nested
from orderlens.operators import weather as W

# Documented column order of a flattened weather answer; discovered extra paths follow, sorted.
WEATHER_FLAT_ORDER = [
    "coord_lon", "coord_lat", "weather", "base", "main_temp", "main_feels_like", "main_temp_min",
    "main_temp_max", "main_pressure", "main_humidity", "main_sea_level", "main_grnd_level",
    "visibility", "wind_speed", "wind_deg", "wind_gust", "clouds_all", "rain_1h", "snow_1h", "dt",
    "sys_sunrise", "sys_sunset", "timezone", "id", "name", "cod",
]


def flatten_weather_responses(weather_responses: DataFrame) -> DataFrame:
    """Every ok weather answer flattened to one column per discovered leaf path.

    The schemas of all ok answers are merged, so fields outside the documented schema
    (such as ``snow.1h``) are kept; arrays (``weather``) stay whole.
    """
    ok = (W.outcomes(weather_responses).where(F.col("outcome") == "ok")
          .select("request_id", "customer_id", "body"))
    schema = nested.merged_schema(ok, "body")
    parsed = ok.select("request_id", "customer_id", F.from_json("body", schema).alias("b"))
    flat = nested.flatten(parsed.select("request_id", "customer_id", "b.*"),
                          keep=["request_id", "customer_id"], order=WEATHER_FLAT_ORDER)
    extra = sorted(c for c in flat.columns[2:] if c not in WEATHER_FLAT_ORDER)
    known = [c for c in WEATHER_FLAT_ORDER if c in flat.columns]
    return flat.select("request_id", "customer_id", *known, *extra)


def response_schema_union(customer_pages: DataFrame, weather_responses: DataFrame) -> DataFrame:
    """(source, field_path, json_type) with the number of records holding that path and type.

    Records are the objects in the arrays of answered customer pages, and answered weather bodies.
    """
    def tally(answers: DataFrame, source: str, elements: bool) -> DataFrame:
        docs = answers.where(F.col("status") == 200).select(J.parse(J.types_only(F.col("body"))).alias("doc"))
        if elements:
            docs = docs.where(J.is_array(F.col("doc"))).select(F.explode(J.array_elements(F.col("doc"))).alias("doc"))
        return nested.field_types(docs.where(J.is_object(F.col("doc")))).select(
            F.lit(source).alias("source"), "field_path", "json_type", "n_records")

    return tally(customer_pages, "customer", True).unionByName(tally(weather_responses, "weather", False))


def column_name_collisions(schema_union: DataFrame) -> DataFrame:
    """(source, normalized_name) reached by two or more distinct field paths of one source."""
    paths = schema_union.select("source", "field_path").distinct()
    named = paths.withColumn("normalized_name",
                             F.lower(F.regexp_replace("field_path", r"\.", "_")))
    return (named.groupBy("source", "normalized_name")
            .agg(F.array_sort(F.collect_list("field_path")).alias("paths"))
            .where(F.size("paths") >= 2))
