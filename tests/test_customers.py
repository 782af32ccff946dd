"""Customer pages → current records: which elements count and which record is current."""

from __future__ import annotations

import datetime as dt

from orderlens import schemas
from orderlens.operators import customers as C

T0 = dt.datetime(2023, 1, 10, 8, 0)
T1 = dt.datetime(2023, 9, 15, 8, 0)

# Made-up API pages for the test, including a truncated body, an id sent as text, a non-object
# element, a failed fetch and an object repeated within one page.
PAGES = [
    (1, "http://api/users?run=1&page=1", T0, 200,
     '[{"id": 1, "name": "Ann", "email": "ann@x.org", '
     '"address": {"city": "Oslo", "geo": {"lat": "59.9", "lng": "10.7"}}}, '
     '{"id": "2", "name": "Text id"}, 5, {"id": 3, "name": 123}]'),
    (2, "http://api/users?run=2&page=1", T1, 200,
     '[{"id": 1, "name": "Ann B", "email": " ANN@X.ORG "}, {"id": 4, "name": "first"}, '
     '{"id": 4, "name": "second"}]'),
    (3, "http://api/users?run=2&page=2", T1, 200, '[{"id": 5, "name": "cut'),
    (4, "http://api/users?run=2&page=3", T1, 503, None),
    (5, "http://api/users?run=2&page=4", T1, 200, '{"id": 6}'),
]


def test_current_records(spark):
    pages = spark.createDataFrame(PAGES, schemas.CUSTOMER_PAGE_SCHEMA)
    rows = {r["id"]: r for r in C.current_records(pages).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1]["name"] == "Ann B"
    assert rows[1]["email"] == " ANN@X.ORG "
    assert rows[1]["address_city"] is None
    assert rows[3]["name"] == "123"
    assert rows[4]["name"] == "second"


def test_feed_records_keep_position_and_provenance(spark):
    pages = spark.createDataFrame(PAGES, schemas.CUSTOMER_PAGE_SCHEMA)
    got = sorted((r["page_id"], r["position"], r["id"])
                 for r in C.feed_records(pages).collect())
    assert got == [(1, 0, 1), (1, 1, None), (1, 3, 3), (2, 0, 1), (2, 1, 4), (2, 2, 4)]


# Made-up page for the test: numbers sent in text fields, text that looks like JSON numbers, ids
# that are no integers and a repeated key.
NUMBERS = ('[{"id": 1, "name": 1e2, "phone": -0, "address": {"geo": {"lat": 59.0, "lng": 1.50}}},'
           ' {"id": 2, "name": "a, 1.50, \\"2.0, b", "email": 12345678901234567890123},'
           ' {"id": 3.0, "name": "x"}, {"id": 1e1}, {"id": 4, "name": "old", "name": "new"}]')
BROKEN = ['[{"id": 1, "name": 1.}]', '[{"id": 1, 2.5: "x"}]', '[{"id": 1, "name": 01.5}]']


def test_numbers_in_text_fields_keep_their_text(spark):
    pages = spark.createDataFrame(
        [(i, "u", T0, 200, body) for i, body in enumerate([NUMBERS, *BROKEN])],
        schemas.CUSTOMER_PAGE_SCHEMA)
    rows = {r["id"]: r for r in C.current_records(pages).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert (rows[1]["address_geo_lat"], rows[1]["address_geo_lng"]) == ("59.0", "1.50")
    assert (rows[1]["name"], rows[1]["phone"]) == ("1e2", "-0")
    assert rows[2]["name"] == 'a, 1.50, "2.0, b'
    assert rows[2]["email"] == "12345678901234567890123"
    assert rows[4]["name"] == "new"
