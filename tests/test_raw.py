"""Opening the raw tables bounds how much of them one task reads."""

from __future__ import annotations

from orderlens.config import DEFAULT_SPLIT, SPLIT, SPLIT_CONF, TASK_SIZES
from orderlens.sources.raw import open_raw


def test_tasks_read_less_than_by_default_unless_a_size_was_chosen(spark, small_dir):
    before = spark.conf.get(SPLIT_CONF)
    try:
        for chosen, used in ((DEFAULT_SPLIT, SPLIT), ("1048576b", "1048576b")):
            spark.conf.set(SPLIT_CONF, chosen)
            open_raw(spark, small_dir)
            assert spark.conf.get(SPLIT_CONF) == used
    finally:
        spark.conf.set(SPLIT_CONF, before)


def test_shuffles_are_divided_further_than_by_default(spark, small_dir):
    session = spark.newSession()  # has Spark's own defaults, but for what the builder set
    skew = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session.conf.set(skew, "1048576b")
    open_raw(session, small_dir)
    assert session.conf.get(skew) == "1048576b"
    session.conf.unset(skew)
    open_raw(session, small_dir)
    assert {k: session.conf.get(k) for k in TASK_SIZES} == {
        SPLIT_CONF: "33554432b", skew: "33554432b", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16777216b",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400"}
