"""Customer history merged crawl by crawl, and batch logs merged into keyed tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderlens.operators import customers as C
from orderlens.plans.history import CustomerHistory
from orderlens.schemas import CUSTOMER_PAGE_SCHEMA
from orderlens.sources.raw import open_raw
from orderlens.sources.store import open_store
from orderlens.streaming.batches import BatchLog


def rows(df):
    return Counter(map(str, df.collect()))


def test_history_grows_by_changed_versions_only(spark, small_dir, tmp_path):
    pages = open_raw(spark, small_dir).customer_pages
    crawl = F.regexp_extract("url", r"run=([0-9]+)", 1).cast("int")
    history = CustomerHistory(open_store(spark, str(tmp_path)))
    written = []
    for i in range(1, 5):
        arrived = pages.where(crawl <= i)
        written.append(history.merge(arrived))
        assert rows(history.versions()) == rows(C.scd2_versions(arrived))
    assert sum(written) == history.versions().count() and written[1] < written[0] / 2
    assert history.merge(pages) == 0


def test_pages_that_arrive_late(spark, tmp_path):
    """Made-up pages: the second one comes after the third and splits a version."""
    def page(number, email, hour):
        return number, "u", f"2024-01-01 0{hour}:00:00", 200, f'[{{"id": 1, "email": {email}}}, {{"id": 2}}]'

    saved = [page(1, '"a"', 1), page(2, '"b"', 2), page(3, '"a"', 2), page(4, "null", 3), page(5, "null", 4)]
    df = spark.createDataFrame(saved, "page_id long, url string, fetched_at string, status long, body string")
    df = df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    history = CustomerHistory(open_store(spark, str(tmp_path)))
    history.merge(spark.createDataFrame([], CUSTOMER_PAGE_SCHEMA))
    assert history.versions().count() == 0
    for pages, emails in (([1, 3], ["a"]), ([1, 2, 3], ["a", "b", "a"]), ([1, 2, 3, 4], ["a", "b", "a", None]),
                          ([1, 2, 3, 4, 5], ["a", "b", "a", None])):
        history.merge(df.where(F.col("page_id").isin(pages)))
        found = history.versions().where("id = 1").orderBy("version").collect()
        assert [(r["version"], r["email"]) for r in found] == list(enumerate(emails, 1))
        assert [r["valid_to"] for r in found] == [r["valid_from"] for r in found[1:]] + [None]
        assert [r["is_current"] for r in found] == [False] * (len(found) - 1) + [True]


def test_compacted_logs_read_as_before(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    schema = spark.range(0).withColumn("n", F.lit(1)).schema

    def best(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))

    assert log.read(schema).count() == 0 and not log.compact(schema, best, -1)
    for batch in range(6):
        log.compact(schema, best, batch - 1, after=3)
        log.write(spark.range(batch, 10).withColumn("n", F.lit(batch)), batch)
        assert {tuple(r) for r in best(log.read(schema)).collect()} == {(i, min(i, batch)) for i in range(10)}
    assert {r[0] for r in log.read(schema).select("batch_id").distinct().collect()} == {2, 3, 4, 5}
    log.write(spark.range(9).withColumn("n", F.lit(99)), 1)  # a merged batch is not read again
    assert best(log.read(schema)).where("n = 99").count() == 0
    assert log.compact(schema, best, 5) and log.read(schema).count() == 10
