"""Streaming jobs over order lines and order CSV drop files.

Each job reads a folder of Parquet files as a stream (``readStream``), processes it in
micro-batches and keeps its progress in a checkpoint folder, so a stopped job restarted on the
same folders neither loses nor repeats a line. Outputs are ``BatchLog`` tables (one folder per
micro-batch, replaced on replay).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.config import dropping_stages, join_path, stage
from orderlens.functions.columns import iso_date, line_amount, money
from orderlens.sources import csvfiles
from orderlens.streaming.batches import BatchLog, run_available

KEY = schemas.ORDER_COLUMNS


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first; None takes all files there are at once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# --- re-delivery removal -----------------------------------------------------------------------

def _same_line(left: str, right: str) -> Column:
    """Equal in all six order columns, null matching null (NaN matches NaN in Spark joins)."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in KEY])


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def _first_kept(candidates: DataFrame) -> DataFrame:
    """Per equal-line key the earliest candidate (loaded_at, then smallest source_file)."""
    first = F.min(F.struct("loaded_at", "source_file")).alias("f")
    return (candidates.groupBy(*KEY).agg(first)
            .select(*KEY, "f.source_file", "f.loaded_at"))


def dedup_batch(batch: DataFrame, batch_id: int, kept: BatchLog, window_days: int) -> None:
    """Keep the first deliveries of one micro-batch; the kept table itself is the state.

    One aggregation over the batch and the lines kept shortly before it settles every key whose
    copies all lie within ``window_days`` of one kept copy, so nearly all. Only the other keys' later
    copies are looked at again: every further step takes, per key, the earliest copy more than
    ``window_days`` after the key's last kept one. The number of steps is the largest count of kept
    copies of one key in the batch, not the time span of the batch. All aggregations combine
    map-side, so a key with very many copies never lands whole in one task. A replayed
    batch reads only batches before it, so it produces the same rows again.
    """
    names, spark = schemas.ORDER_LINE_SCHEMA.fieldNames(), batch.sparkSession
    lines = batch.select(*names)
    lo = lines.agg(F.min("loaded_at")).first()[0]
    if lo is None:
        kept.write(lines, batch_id)
        return
    start = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    before = (kept.read(schemas.ORDER_LINE_SCHEMA)
              .where((F.col("batch_id") < batch_id)
                     & (F.col("loaded_at") >= start - _days(window_days))))
    with dropping_stages(spark):
        steps = [stage(first_deliveries(lines, before, window_days), "first-deliveries")]
        later = steps[0].where("_more").select(*KEY, "_last")
        while not later.isEmpty():
            remaining = stage(lines.alias("b").join(later.alias("r"), _same_line("b", "r"))
                              .where(F.col("b.loaded_at") > F.col("r._last") + _days(window_days))
                              .select("b.*"), "later-copies")
            steps.append(stage(_first_kept(remaining).withColumn("_kept", F.lit(True)), "later-deliveries"))
            lines, later = remaining, steps[-1].select(*KEY, F.col("loaded_at").alias("_last"))
        kept.write(reduce(DataFrame.unionByName, [s.where("_kept").select(*names) for s in steps]), batch_id)


def first_deliveries(lines: DataFrame, before: DataFrame, window_days: int) -> DataFrame:
    """Per key of ``lines`` its earliest copy, whether that is kept (``_kept``), when the key's last kept copy
    came then (``_last``) and whether copies beyond its window are left (``_more``)."""
    at, new = F.col("loaded_at"), F.col("_new")
    per_key = (lines.withColumn("_new", F.lit(True)).unionByName(before.select(*lines.columns, F.lit(False).alias("_new")))
               .groupBy(*KEY).agg(F.min(F.when(new, F.struct("loaded_at", "source_file"))).alias("f"),
                                  F.max(F.when(new, at)).alias("_newest"), F.max(F.when(~new, at)).alias("_before"))
               .where(F.col("f").isNotNull()).select(*KEY, "f.source_file", "f.loaded_at", "_newest", "_before"))
    kept = F.col("_before").isNull() | (at > F.col("_before") + _days(window_days))
    return (per_key.withColumn("_kept", kept).withColumn("_last", F.when(F.col("_kept"), at).otherwise(F.col("_before")))
            .withColumn("_more", F.col("_newest") > F.col("_last") + _days(window_days)).drop("_newest", "_before"))


def run_order_ingest_dedup(spark: SparkSession, source: str, root: str,
                           window_days: int = 10, files_per_batch: int | None = 1) -> DataFrame:
    """Stream order lines from ``source``, keep first deliveries, append them to ``root/kept``.

    Files of one delivery that are in no order of arrival must come in one batch.
    """
    kept = BatchLog(spark, join_path(root, "kept"))
    stream = read_stream(spark, source, schemas.ORDER_LINE_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(
        lambda df, i: dedup_batch(df, i, kept, window_days)), join_path(root, "_checkpoint"))
    return kept.read(schemas.ORDER_LINE_SCHEMA).drop("batch_id")


# --- daily sales -------------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("n_lines", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DecimalType(38, 10))])


def _daily(lines: DataFrame) -> DataFrame:
    dated = lines.select(iso_date("order_date").alias("order_date"),
                         "quantity", line_amount().alias("amount"))
    return dated.where(F.col("order_date").isNotNull())


def _final_daily(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("order_date")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_sales")))


def run_daily_sales(spark: SparkSession, source: str, root: str,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Running daily totals: a streaming aggregation whose state holds one row per day.

    Each micro-batch emits the days it changed with their new totals (update mode); the stored
    table keeps, per day, the row of the latest batch.
    """
    log = BatchLog(spark, join_path(root, "daily"))
    totals = (_daily(read_stream(spark, source, schemas.ORDER_LINE_SCHEMA, files_per_batch))
              .groupBy("order_date")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
                   F.sum(money("amount")).alias("revenue")))
    run_available(totals.writeStream.outputMode("update")
                  .foreachBatch(lambda df, i: log.write(df, i)), join_path(root, "_checkpoint"))
    stored = log.read(DAILY_SCHEMA)
    latest = (stored.groupBy("order_date")
              .agg(F.max_by(F.struct("n_lines", "quantity", "revenue"), "batch_id").alias("r"))
              .select("order_date", "r.*"))
    return _final_daily(latest)


# --- late-line routing -------------------------------------------------------------------------

def route_batch(batch: DataFrame, batch_id: int, on_time: BatchLog, late: BatchLog,
                quarantine: BatchLog, late_after_days: int) -> None:
    """Split one micro-batch: bad dates → quarantine, late → late table, rest → daily partials."""
    batch = batch.withColumn("_d", iso_date("order_date")).persist()
    try:
        quarantine.write(batch.where(F.col("_d").isNull()).drop("_d"), batch_id)
        deadline = F.date_add(F.col("_d"), late_after_days + 1).cast("timestamp_ntz")
        valid = batch.where(F.col("_d").isNotNull())
        late.write(valid.where(F.col("loaded_at") >= deadline).drop("_d"), batch_id)
        timely = valid.where(F.col("loaded_at") < deadline)
        on_time.write(timely.select(F.col("_d").alias("order_date"), "quantity",
                                    line_amount().alias("amount"))
                      .groupBy("order_date")
                      .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
                           F.sum(money("amount")).alias("revenue")), batch_id)
    finally:
        batch.unpersist()


def run_late_order_routing(spark: SparkSession, source: str, root: str,
                           late_after_days: int = 3, files_per_batch: int | None = 1) -> DataFrame:
    """Daily sales of on-time lines; late lines and bad-date lines go to side tables.

    A line is late when it lands at or after midnight starting day ``late_after_days`` + 1
    after its order day.
    """
    on_time = BatchLog(spark, join_path(root, "on_time_daily"))
    late = BatchLog(spark, join_path(root, "late"))
    quarantine = BatchLog(spark, join_path(root, "quarantine"))
    stream = read_stream(spark, source, schemas.ORDER_LINE_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(
        lambda df, i: route_batch(df, i, on_time, late, quarantine, late_after_days)),
        join_path(root, "_checkpoint"))
    return _final_daily(on_time.read(DAILY_SCHEMA))


# --- CSV drop files ----------------------------------------------------------------------------

INGEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("order_date", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


class FileLedger:
    """Good lines, quarantined lines and processed file names, one folder set per batch.

    The file-name folder is written last; a batch counts only when it is present, so a batch
    stopped half-way is invisible and is redone on restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.good = BatchLog(spark, join_path(root, "good"))
        self.bad = BatchLog(spark, join_path(root, "quarantine"))
        self.files = BatchLog(spark, join_path(root, "files"))

    def seen(self, before_batch: int | None = None) -> DataFrame:
        files = self.files.read(LEDGER_SCHEMA)
        if before_batch is not None:
            files = files.where(F.col("batch_id") != before_batch)
        return files.select("file_name").distinct()

    def process(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            new = lines.join(self.seen(batch_id), "file_name", "left_anti")
            classified = csvfiles.classify_lines(new).persist()
            self.good.write(classified.where(F.col("status") == "good")
                            .select(*INGEST_SCHEMA.fieldNames()), batch_id)
            self.bad.write(classified.where(~F.col("status").isin("good", "empty"))
                           .select("file_name", "line_no", "line",
                                   F.col("status").alias("reason")), batch_id)
            classified.unpersist()
            self.files.write(new.select("file_name").distinct(), batch_id)
        finally:
            lines.unpersist()

    def committed(self, log: BatchLog, schema: T.StructType) -> DataFrame:
        done = self.files.read(LEDGER_SCHEMA).select("batch_id").distinct()
        return log.read(schema).join(done, "batch_id", "left_semi").drop("batch_id")


def run_csv_file_ingest(spark: SparkSession, source: str, root: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Ingest CSV drop files (stored as line rows) once per file name; bad lines quarantined."""
    ledger = FileLedger(spark, root)
    stream = read_stream(spark, source, schemas.ORDER_CSV_LINE_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda df, i: ledger.process(df, i)),
                  join_path(root, "_checkpoint"))
    return ledger.committed(ledger.good, INGEST_SCHEMA)
