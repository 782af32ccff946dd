"""Web lookups through made-up services: what is asked, asked again, stored and landed."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from orderlens import schemas
from orderlens.plans import jobs
from orderlens.sources import http

NOW = dt.datetime(2023, 1, 10, 8, 0)
QUICK = http.FetchPolicy(retries=0)


def feed(url: str, timeout: float) -> tuple[int, str]:
    """Made-up customer API: feed a has 5 pages and a failing third one, feed b a single page."""
    name, page = re.search(r"/(\w)\?page=(\d+)", url).groups()
    if (name, page) == ("a", "3"):
        return 503, "try later"
    return 200, f'[{{"id": {page}}}]' if int(page) <= {"a": 5, "b": 1}[name] else "[]"


def down(url: str, timeout: float) -> tuple[int, str]:
    raise TimeoutError("made-up outage")


def test_every_page_is_fetched_up_to_the_empty_one(spark):
    feeds = spark.createDataFrame([("http://x/a?page={page}",), ("http://x/b?page={page}",)], ["feed"])
    rows = jobs.customer_api_fetch(spark, feeds, http.live_service(feed, 2, QUICK), 2).collect()
    got = sorted((r["feed"][9], r["page"], r["status"]) for r in rows)
    assert got == [("a", 1, 200), ("a", 2, 200), ("a", 3, 503), ("a", 4, 200), ("a", 5, 200),
                   ("a", 6, 200), ("b", 1, 200), ("b", 2, 200)]


def test_an_outage_is_no_end_of_the_pages(spark):
    feeds = spark.createDataFrame([("http://x/a?page={page}",)], ["feed"])
    with pytest.raises(ConnectionError):
        jobs.customer_api_fetch(spark, feeds, http.live_service(down, 2, QUICK), 2)


def test_only_fresh_good_answers_are_used_again(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    earlier = spark.createDataFrame([
        ("fresh", 200, "kept", None, now - dt.timedelta(hours=1)),
        ("fresh", 500, "later failure", None, now),
        ("old", 200, "stale", None, now - dt.timedelta(hours=30)),
        ("failed", 404, "none", None, now)], http.RESPONSE_SCHEMA)
    urls = spark.createDataFrame([(u,) for u in ("fresh", "old", "failed", "new", "new", None)],
                                 "url string")
    service = http.live_service(lambda url, timeout: (200, "asked"), 2, QUICK)
    got = {r["url"]: r["body"] for r in http.fetch_urls(urls, service, earlier).collect()}
    assert got == {"fresh": "kept", "old": "asked", "failed": "asked", "new": "asked"}


@pytest.fixture
def customers(spark, tmp_path):
    """Made-up page with two customers at one place, one elsewhere and one without a place."""
    people = [{"id": i, "address": {"geo": {"lat": lat, "lng": "2"}}}
              for i, lat in ((1, "59.0"), (2, "59.0"), (3, "7"), (4, None))]
    spark.createDataFrame([(1, "u", NOW, 200, json.dumps(people))],
                          schemas.CUSTOMER_PAGE_SCHEMA).write.parquet(
        str(tmp_path / "customer_pages.parquet"))
    return str(tmp_path)


def weather(url: str, timeout: float) -> tuple[int, str]:
    if "lat=59.0&" in url:
        return 200, '{"name": "Oslo", "main": {"temp": 280.5}, "weather": [{"main": "Rain"}]}'
    return 404, "{}"


def test_answers_land_for_every_customer_of_a_place(spark, customers):
    landed = jobs.weather_lookup_landing(spark, customers, http.live_service(weather, 2, QUICK))
    got = sorted((r["customer_id"], r["name"], r["main_temp"], r["weather_main"])
                 for r in landed.collect())
    assert got == [(1, "Oslo", 280.5, "Rain"), (2, "Oslo", 280.5, "Rain")]
    raw = jobs.tables(spark, customers).read("weather_lookup_answers")
    assert sorted((r["lat"], r["status"]) for r in raw.collect()) == [("59.0", 200), ("7", 404)]

    with pytest.raises(jobs.NoWeatherReadings):
        jobs.weather_lookup_landing(spark, customers, http.live_service(down, 2, QUICK), 0.0)
    assert jobs.tables(spark, customers).read(schemas.BRONZE_WEATHER).count() == 2


def test_customer_pages_land_from_the_api(spark, tmp_path):
    """Made-up pages: id 2 is on two of them, one fails and one is cut off."""
    pages = {"p1": (200, '[{"id": 1, "name": "A"}, {"id": 2, "name": "old"}]'), "p2": (503, "busy"),
             "p3": (200, '[{"id": 2, "name": "new"}, {"id": 2, "name": "newest"}, {"id": "3"}]'),
             "p4": (200, '[{"id": 4'), "p5": (200, "[]")}
    root = str(tmp_path)
    answers = http.read_answers(spark, [*pages, "p1"], lambda url, timeout: pages[url], QUICK)
    assert answers.rdd.getNumPartitions() == 5
    landed = jobs.customer_api_landing(spark, answers, root)
    assert landed.columns == ["id", *schemas.CUSTOMER_COLUMNS]
    assert sorted((r["id"], r["name"]) for r in landed.collect()) == [(1, "A"), (2, "newest")]
    stored = jobs.open_store(spark, root).read("customer_api_answers").collect()
    assert {r["url"]: r["status"] for r in stored} == {u: a[0] for u, a in pages.items()}
    assert jobs.land_customer_answers(spark, root).count() == 2
    with pytest.raises(jobs.NoCustomerPages):
        jobs.customer_api_landing(spark, http.read_answers(spark, ["p1"], down, QUICK), root)
    assert jobs.open_store(spark, root).read(schemas.BRONZE_CUSTOMERS).count() == 2


def test_requests_keep_to_the_allowed_rate(spark, tmp_path):
    log = str(tmp_path)

    def service(url: str, timeout: float) -> tuple[int, str]:
        import pathlib
        import time
        import uuid
        pathlib.Path(log, uuid.uuid4().hex).write_text(str(time.time()))
        return (500 if url == "0" else 200), ""

    policy = http.FetchPolicy(retries=2, backoff=0.0, per_second=10)
    urls = spark.range(18).selectExpr("cast(id as string) url")
    assert http.live_service(service, 2, policy)(urls).count() == 18
    times = sorted(float(f.read_text()) for f in tmp_path.iterdir())
    assert len(times) == 20  # one URL is asked for three times
    assert max(sum(t <= x < t + 0.95 for x in times) for t in times) <= 10


def test_retries_wait_as_long_as_the_service_asks(monkeypatch):
    answers = iter([(429, "", "7"), (503, "", "Wed, 21 Oct 2015 07:28:00 GMT"), (429, "", "100000"), (200, "ok", None)])
    waits = []
    monkeypatch.setattr(http.time, "sleep", waits.append)
    row = http.Fetcher(lambda url, timeout: next(answers), http.FetchPolicy(retries=3, backoff=1.0), 1).ask("u")
    assert row[:4] == ("u", 200, "ok", None)
    assert [w for w in waits if w] == [7.0, 2.0, 300.0]
