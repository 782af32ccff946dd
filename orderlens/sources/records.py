"""Small JSON records that are replaced in one step, on any storage that Spark can write.

A record lives in a folder of its own. Each new value is a new file, written under a temporary name
and renamed once it is complete; the last name in order is the current value. A reader therefore sees
the old value or the new one, and a writer that stops half-way changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession

from orderlens.config import join_path

UNFINISHED = "_"  # first character of temporary names


def _storage(spark: SparkSession, path: str):
    """The file system behind ``path`` and the path in its own terms."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, in order; empty if there is no such folder."""
    storage, path = _storage(spark, folder)
    if not storage.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in storage.listStatus(path))


def current(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """The record's value, or None before the first one."""
    values = [n for n in names(spark, folder) if n.endswith(".json") and not n.startswith((UNFINISHED, "."))]
    if not values:
        return None
    storage, path = _storage(spark, join_path(folder, values[-1]))
    stream = storage.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace(spark: SparkSession, folder: str, value: dict[str, Any]) -> None:
    """Make ``value`` the record's value."""
    earlier = [int(n.split("-")[0]) for n in names(spark, folder) if n[0].isdigit()]
    # A clock that runs behind the last writer's must not make this value an old one.
    number = max([time.time_ns(), *(n + 1 for n in earlier)])
    name = f"{number:020d}-{uuid.uuid4().hex[:12]}.json"
    storage, written = _storage(spark, join_path(folder, UNFINISHED + name))
    stream = storage.create(written, False)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    if not storage.rename(written, _storage(spark, join_path(folder, name))[1]):
        raise OSError(f"cannot store a record in {folder}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove one file that this process has written."""
    storage, file = _storage(spark, path)
    storage.delete(file, False)
