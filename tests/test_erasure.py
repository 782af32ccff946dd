"""What is left of saved answers when customers are erased. All bodies are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans.erasure import erase_answer, erase_customers, erase_page
from orderlens.sources.store import open_store


def test_only_objects_with_an_erased_id_change():
    body = '[ {"id": 1, "n": 1.50} ,{"id":"3","email":"[x]"},\n{"name": "c", "id": 3.0}, 3, {"id": 33}]'
    assert erase_page(body, [3]) == '[ {"id": 1, "n": 1.50} ,{"id": "3"},\n{"id": 3.0}, 3, {"id": 33}]'
    assert erase_page('{"id": 3, "name": "c"}', [3]) == '{"id": 3}'
    assert erase_page('[{"id": 3, "na', [3]) is None and erase_page("[]", [3]) == "[]"


def test_weather_stays_without_its_place():
    body = '{"coord": {"lon": 1}, "main": {"temp": 280.10}, "name": "Rome", "id": 5}'
    assert erase_answer(body) == '{"main": {"temp": 280.1}}' and erase_answer('{"coord"') is None
    assert erase_answer('{"cod": "404"}') == '{"cod": "404"}'


def test_only_files_with_the_customer_are_written_anew(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    people = spark.range(0, 40, 1, 4).select("id", F.lit(1).alias("version"), *[
        F.concat(F.lit(f"{c} "), "id").alias(c) for c in ("name", "username", "email", "phone", "website", "company_name",
                                                          "company_catchPhrase", "company_bs", "address_street", "address_suite",
                                                          "address_city", "address_zipcode", "address_geo_lat", "address_geo_lng")])
    store.write(people, "customer_versions", keys=["id"])
    folder, = store.state("customer_versions")["folders"]
    before = {p.name for p in (tmp_path / "customer_versions" / folder).glob("*.parquet")}
    assert erase_customers(store, [12]) == []
    after = {p.name for p in (tmp_path / "customer_versions" / folder).glob("*.parquet")}
    assert len(before - after) == 1 and after < before
    found = store.read("customer_versions")
    assert found.count() == 40 == store.state("customer_versions")["rows"]
    assert [r["id"] for r in found.where("email is null").collect()] == [12]
