"""Merging the schemas of JSON answers, flattening them and naming their columns. All bodies are made up
for the test."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.functions import json as J
from orderlens.functions import nested
from orderlens.operators import responses

BODIES = [
    '{"id": 1, "temp": 2.0, "wind": {"speed": 3, "gust": 1e2}, "a.b": [1, 2.5], "x`y": null}',
    '{"id": 12345678901234567890123456789012345678901234567890, "temp": -0, "wind": {}, "tags": []}',
    '{"id": "7, 1.5", "temp": 1, "wind": "none", "deep": {"er": {"still": {"on": true}}}}',
    '{"id": 3, "temp": 4.25, "wind": {"speed": 2.5}, "a": {"b": "x"}, "a.b": "x", "VOID": -1.5E-3}',
]


def plain_types(value, prefix=""):
    """Paths and types of a JSON object; numbers stay text to tell 2.0 from 2."""
    for key, inner in value.items():
        if isinstance(inner, dict):
            yield prefix + key, "object"
            yield from plain_types(inner, f"{prefix}{key}.")
        elif isinstance(inner, tuple):
            yield prefix + key, inner[0]
        else:
            yield prefix + key, {list: "array", str: "string", bool: "boolean", type(None): "null"}[type(inner)]


def test_field_types_match_a_plain_walk(spark):
    docs = spark.createDataFrame([(b,) for b in BODIES * 3], "body string").select(
        J.parse(J.types_only(F.col("body"))).alias("doc"))
    expected = Counter()
    for body in BODIES * 3:
        read = json.loads(body, parse_int=lambda _: ("integer",), parse_float=lambda _: ("number",))
        expected.update(set(plain_types(read)))
    assert {(r[0], r[1]): r[2] for r in nested.field_types(docs).collect()} == expected


def test_schemas_merge_over_all_bodies(spark):
    bodies = [b for b in BODIES if '"wind": "none"' not in b and '"a": {' not in b] + ['{"temp": 1, "new": {"f": 2}}', "[1]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    schema = nested.merged_schema(df, "body")
    assert schema.simpleString() == ("struct<a.b:array<double>,id:bigint,new:struct<f:bigint>,tags:array<string>,"
                                     "temp:double,wind:struct<gust:double,speed:bigint>,x`y:string>")
    assert nested.merged_schema(df.where("false"), "body").fields == []


def test_answers_become_columns(spark):
    """Extra fields are kept after the known ones; arrays stay whole."""
    rows = [(1, 5, 200, '{"coord": {"lon": 1, "lat": 2.5}, "weather": [{"id": 800, "main": "Clear"}], "snow": {"1h": 0.5}}'),
            (2, 6, 200, '{"coord": {"lon": 3, "lat": 4}, "dt": 9}'), (3, 7, 500, '{"dt": "late"}'), (4, 8, 200, '{"dt": ')]
    answers = spark.createDataFrame(rows, "request_id long, customer_id long, status long, body string")
    answers = answers.withColumn("error", F.lit(None).cast("string"))
    flat = responses.flatten_weather_responses(answers)
    assert flat.columns == ["request_id", "customer_id", "coord_lon", "coord_lat", "weather", "snow_1h", "dt"]
    first, second = flat.orderBy("request_id").collect()
    assert (first["coord_lon"], first["coord_lat"], first["weather"][0]["main"], first["snow_1h"]) == (1, 2.5, "Clear", 0.5)
    assert tuple(second) == (2, 6, 3, 4.0, None, None, 9)


def test_names_that_collide(spark):
    nested_row = spark.sql("SELECT 1 AS id, struct(2 AS lat) AS geo, 3 AS name")
    assert nested.flatten(nested_row, keep=["id"]).columns == ["id", "geo_lat", "name"]
    with pytest.raises(nested.ColumnNameCollision, match="geo.lat"):
        nested.flatten(nested_row.withColumn("GEO_lat", F.lit(4)))
    found = responses.column_name_collisions(spark.createDataFrame(
        [("weather", p) for p in ("rain.1h", "Rain_1h", "rain.1h", "wind")] + [("customer", "rain_1h")],
        "source string, field_path string"))
    assert [tuple(r) for r in found.collect()] == [("weather", "rain_1h", ["Rain_1h", "rain.1h"])]
