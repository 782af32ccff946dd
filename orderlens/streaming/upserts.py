"""Streaming upserts of the current customer record and the latest weather reading.

Each micro-batch reduces its rows to the best candidate per key and stores the candidates as a
``BatchLog``. Every few batches the log is merged into one table with a row per key, so the current table
is read from that and the few batches since, however many there were.
"Best" is decided by the record's own ordering columns, never by arrival, so replaying a page
or response that was already applied changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.config import join_path
from orderlens.operators import customers as C
from orderlens.operators import weather as W
from orderlens.streaming.batches import BatchLog, run_available
from orderlens.streaming.orders import read_stream

CUSTOMER_ORDER = ["fetched_at", "page_id", "position"]
WEATHER_ORDER = ["requested_at", "request_id"]


def best_per_key(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*order, *fields), F.struct(*order))
    return df.groupBy(key).agg(best.alias("r")).select(key, "r.*")


def _schema_of(df_fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in df_fields])


CUSTOMER_LOG_SCHEMA = _schema_of(
    [("id", T.LongType()), ("fetched_at", T.TimestampNTZType()), ("page_id", T.LongType()),
     ("position", T.IntegerType())] + [(c, T.StringType()) for c in schemas.CUSTOMER_COLUMNS])


def run_customer_upsert(spark: SparkSession, source: str, root: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Current customer table kept up to date as customer pages stream in."""
    log = BatchLog(spark, join_path(root, "customers"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.compact(CUSTOMER_LOG_SCHEMA, lambda rows: best_per_key(
            rows, "id", CUSTOMER_ORDER, schemas.CUSTOMER_COLUMNS), batch_id - 1, BATCHES_MERGED)
        records = C.flatten_records(C.feed_records(batch)).where(F.col("id").isNotNull())
        log.write(best_per_key(records, "id", CUSTOMER_ORDER, schemas.CUSTOMER_COLUMNS), batch_id)

    stream = read_stream(spark, source, schemas.CUSTOMER_PAGE_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), join_path(root, "_checkpoint"))
    return current_customers(log)


def current_customers(log: BatchLog) -> DataFrame:
    stored = log.read(CUSTOMER_LOG_SCHEMA)
    return best_per_key(stored, "id", CUSTOMER_ORDER, schemas.CUSTOMER_COLUMNS).select(
        "id", *schemas.CUSTOMER_COLUMNS)


WEATHER_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
WEATHER_LOG_SCHEMA = _schema_of(
    [("customer_id", T.LongType()), ("requested_at", T.TimestampNTZType()),
     ("request_id", T.LongType())]
    + [(name, WEATHER_TYPES[t]) for (_, t), name in zip(schemas.WEATHER_FIELDS,
                                                        schemas.WEATHER_COLUMNS)])
BATCHES_MERGED = 4  # batches that are merged into the keyed table at once
LATEST_COLUMNS = ["customer_id", "weather_description", "main_temp", "main_feels_like",
                  "main_humidity", "wind_speed", "clouds_all", "dt"]


def run_weather_latest(spark: SparkSession, source: str, root: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Latest successful reading per customer as responses stream in; failures kept aside."""
    log = BatchLog(spark, join_path(root, "readings"))
    failed = BatchLog(spark, join_path(root, "failed_responses"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.compact(WEATHER_LOG_SCHEMA, lambda rows: best_per_key(
            rows, "customer_id", WEATHER_ORDER, schemas.WEATHER_COLUMNS), batch_id - 1, BATCHES_MERGED)
        batch = batch.persist()
        try:
            outcomes = W.outcomes(batch)
            failed.write(outcomes.where(F.col("outcome") != "ok").drop("doc"), batch_id)
            log.write(best_per_key(W.readings(batch), "customer_id", WEATHER_ORDER,
                                   schemas.WEATHER_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    stream = read_stream(spark, source, schemas.WEATHER_RESPONSE_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), join_path(root, "_checkpoint"))
    return current_weather(log)


def current_weather(log: BatchLog) -> DataFrame:
    """All 29 stored bronze_weather columns of the latest reading per customer."""
    stored = log.read(WEATHER_LOG_SCHEMA)
    return best_per_key(stored, "customer_id", WEATHER_ORDER, schemas.WEATHER_COLUMNS).select(
        "customer_id", *schemas.WEATHER_COLUMNS)
