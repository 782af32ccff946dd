"""Tables divided by their keys' hash are joined where they lie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.sources.store import open_store


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield open_store(spark, str(tmp_path / "it's here"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_on_the_key_needs_no_shuffle(spark, store):
    people = spark.range(1000).select(F.col("id").cast("string").alias("name"), "id")
    readings = spark.range(0, 2000, 2).select(F.col("id").alias("person_id"), F.rand(1).alias("temp"))
    assert store.write(people, "people", keys=["id"], buckets=4) == 1000
    assert store.write(readings, "readings", keys=["person_id"], buckets=4) == 1000

    def joined():
        return store.read("people").join(store.read("readings"), F.col("id") == F.col("person_id"))

    assert store.read("people").columns == ["id", "name"]
    assert "Exchange" not in plan(joined()) and joined().count() == 500
    # Another session knows nothing of the tables yet.
    for name in ("people", "readings"):
        folder = store.state(name)["folders"][0]
        spark.sql(f"DROP TABLE orderlens_{folder.replace('-', '_')}")
    assert "Exchange" not in plan(joined()) and joined().count() == 500


def test_appended_and_replaced_tables(spark, store):
    rows = spark.range(10)
    store.write(rows, "ids", keys=["id"], buckets=2)
    before, first = store.read("ids"), store.state("ids")
    store.write(rows, "ids", "append", keys=["id"])
    assert store.read("ids").count() == 20 and before.count() == 10
    store.write(spark.range(3), "ids", keys=["id"], buckets=3)
    assert store.read("ids").count() == 3 and before.count() == 10
    store.put_back("ids", first)
    assert store.read("ids").count() == 10
