"""Session settings and shared storage locations.

Jobs that store tables or cut lineage write below the folder the cluster names in
``spark.checkpoint.dir``. The library never picks a machine-local folder on a cluster: only a
``local[...]`` session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings that results or plans rely on; opening the raw tables sets them in any session.
REQUIRED_CONF = {
    # A JSON object with a repeated key keeps the key's last value instead of being rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split a hot customer's partition also where a per-customer aggregate follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Order lines take some twenty times their Parquet size in a task that sorts them with all attributes,
# so a task gets less of a file or a shuffle than Spark's defaults allow, unless the session has chosen
# sizes. Each setting has Spark's default (None: not set) and the value used in its place. A customer with
# far more lines than others is divided from 32 MB on, and shuffles start with enough parts to be small.
SPLIT_CONF, DEFAULT_SPLIT, SPLIT = "spark.sql.files.maxPartitionBytes", "134217728b", "33554432b"
TASK_SIZES = {
    SPLIT_CONF: (DEFAULT_SPLIT, SPLIT),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "16777216b"),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": ("268435456b", "33554432b"),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": (None, "400"),
}

# Settings the pipeline is planned for: adaptive execution re-plans joins from runtime sizes
# (broadcast only when the measured side is small), splits skewed join partitions (a single
# customer can hold a large share of the order lines) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    **REQUIRED_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "orderlens") -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks, the command line)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "16g")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the setting gets a new
    folder, which is then registered as the session's checkpoint folder.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not context.getCheckpointDir():
        if not current and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach before running jobs")
        context.setCheckpointDir(current or tempfile.mkdtemp(prefix="orderlens-"))
    return (current or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to one call of a job."""
    return join_path(shared_dir(spark), "orderlens-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


_staged: list[str] = []  # folders that this process has written


@contextmanager
def dropping_stages(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stage`` stores meanwhile. DataFrames made of it can't be used afterwards."""
    first = len(_staged)
    yield
    for path in _staged[first:]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    del _staged[first:]


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder below the shared folder and read back.

    Later uses read the stored rows instead of recomputing ``df`` (unlike an RDD checkpoint,
    the rows are computed once), the lineage is cut, and a lost executor costs no recomputation.
    Shuffle files of the write go as soon as it is done, since nothing reads them again.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    _staged.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with a number for each row that no other row has, in the column ``name``."""
    return stage(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def join_path(base: str, *parts: str) -> str:
    """Join URI-style paths (``file:/``, ``hdfs://``, ``s3a://`` or plain)."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
