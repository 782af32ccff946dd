"""Weather responses → outcomes and the current reading per customer."""

from __future__ import annotations

import datetime as dt

from orderlens import schemas
from orderlens.operators import weather as W

D1 = dt.datetime(2022, 9, 1, 10, 0)
D2 = dt.datetime(2023, 6, 1, 10, 0)

# Made-up service answers for the test: good bodies, an empty condition list, a truncated body,
# an error status and a transport failure.
GOOD = ('{"coord": {"lon": 10.7, "lat": 59.9}, "weather": [{"id": 500, "main": "Rain", '
        '"description": "light rain", "icon": "10d"}, {"id": 701, "main": "Mist", '
        '"description": "mist", "icon": "50d"}], "main": {"temp": 280.5, "humidity": 80}, '
        '"wind": {"speed": 3.5}, "clouds": {"all": 75}, "name": "Oslo", "cod": 200}')
LATER = '{"weather": [], "main": {"temp": 290.0}, "snow": {"1h": 1.0}}'
RESPONSES = [
    (1, 10, "59.9", "10.7", "u", D1, 200, GOOD, None),
    (2, 10, "59.9", "10.7", "u", D2, 200, LATER, None),
    (3, 11, "1", "2", "u", D1, 200, GOOD, None),
    (4, 11, "1", "2", "u", D2, 200, '{"weather": [', None),
    (5, 12, "", "", "u", D1, 400, '{"cod": "400"}', None),
    (6, 13, "1", "2", "u", D1, None, None, "connection reset"),
]


def test_outcomes(spark):
    df = spark.createDataFrame(RESPONSES, schemas.WEATHER_RESPONSE_SCHEMA)
    got = {r["request_id"]: (r["outcome"], r["n_conditions"])
           for r in W.outcome_report(df).collect()}
    assert got == {1: ("ok", 2), 2: ("ok", 0), 3: ("ok", 2), 4: ("bad_body", None),
                   5: ("http_error", None), 6: ("transport_error", None)}


def test_current_reading_is_latest_success(spark):
    df = spark.createDataFrame(RESPONSES, schemas.WEATHER_RESPONSE_SCHEMA)
    rows = {r["customer_id"]: r for r in W.current_readings(df).collect()}
    assert sorted(rows) == [10, 11]
    assert rows[10]["main_temp"] == 290.0
    assert rows[10]["weather_description"] is None
    assert rows[11]["weather_description"] == "light rain"
    assert rows[11]["weather_main"] == "Rain"
    assert rows[11]["clouds_all"] == 75
