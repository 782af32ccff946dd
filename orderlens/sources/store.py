"""Stored tables below one root folder, replaced in one step.

Every write goes to a new folder of Parquet files. Only when that is complete does the table's record
(see ``records``) name it, so a run that stops while replacing a table leaves the old one readable, and
readers never see a mixture. A table can be put back to an earlier state while the files are there.

Files of earlier states stay, because a reader may still be busy with them; ``unused_folders`` lists
those that no state in use names, for the storage's own clean-up.

A table can be written "keyed": key columns first and rows clustered by the keys inside each file, so
that min/max statistics let later scans skip row groups. With ``buckets`` it is also divided by the keys'
hash, and two tables with as many buckets are joined on their keys without a shuffle. A bucket is read by
one task, so tables whose keys repeat very often, such as order lines by customer, should not have buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.config import join_path
from orderlens.sources import records

WRITE_MODES = ("replace", "append", "fail")


class TableExists(RuntimeError):
    """A table was to be created that is there already."""


def keyed(df: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Key columns first, then the rest in their order; rows sorted by key within each task."""
    if not keys:
        return df
    rest = [c for c in df.columns if c not in keys]
    return df.select(*keys, *rest).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class TableStore:
    """Named Parquet tables below ``root``; one writer at a time for each table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def state(self, name: str) -> dict[str, Any] | None:
        """What the table consists of now: its ``folders``, number of ``rows`` and notes; None if there is none."""
        found = records.current(self.spark, join_path(self.path(name), "states"))
        return found if found and found["folders"] else None

    def put_back(self, name: str, state: dict[str, Any] | None) -> None:
        """Make the table what it was in an earlier ``state``; None takes it away."""
        before = self.state(name)
        if before != state:
            records.replace(self.spark, join_path(self.path(name), "states"), state or {"folders": []})
            for folder in (before or {}).get("folders", []):
                self.spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(folder)}")  # its files stay

    def write(self, df: DataFrame, name: str, mode: str = "replace",
              keys: list[str] | tuple[str, ...] = (), buckets: int | None = None, **notes: Any) -> int:
        """Write ``df`` as table ``name``; returns the number of rows written.

        ``replace`` makes the table hold these rows only, ``append`` adds them, and ``fail`` raises
        ``TableExists`` if there is such a table. ``notes`` are kept with the table's state. ``buckets``
        needs ``keys``; rows appended later have no buckets, and then the whole table is read without.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; use replace, append or fail")
        before = self.state(name)
        if before and mode == "fail":
            raise TableExists(f"table {name} exists in {self.root}")
        folder = self._new_folder()
        counted = Observation(f"rows of {name}")
        if buckets:
            df = df.repartition(buckets, *keys)  # one file for each bucket
            notes["buckets"] = {"number": buckets, "keys": list(keys)}
        written = keyed(df.observe(counted, F.count(F.lit(1)).alias("rows")), keys).write
        if buckets:
            (written.bucketBy(buckets, *keys).sortBy(*keys).option("path", join_path(self.path(name), folder))
             .saveAsTable(_catalog_name(folder), format="parquet"))
        else:
            written.parquet(join_path(self.path(name), folder))
        rows = int(counted.get["rows"])
        kept = before if before and mode == "append" else {"folders": [], "rows": 0}
        self.put_back(name, {"folders": [*kept["folders"], folder], "rows": kept["rows"] + rows, **notes})
        return rows

    def read(self, name: str) -> DataFrame:
        """The table as it is now; later writes don't change the rows of this DataFrame."""
        state = self.state(name)
        if state is None:
            raise LookupError(f"no table {name} in {self.root}")
        files = self.spark.read.parquet(*[join_path(self.path(name), f) for f in state["folders"]])
        if not state.get("buckets") or len(state["folders"]) > 1:
            return files
        # Only tables of the session's catalog can have buckets; another session may have written this one.
        table = _catalog_name(state["folders"][0])
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{c.replace('`', '``')}` {kind}" for c, kind in files.dtypes)
            names = ", ".join(f"`{k.replace('`', '``')}`" for k in state["buckets"]["keys"])
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({names}) "
                           f"SORTED BY ({names}) INTO {state['buckets']['number']} BUCKETS LOCATION :path",
                           args={"path": join_path(self.path(name), state["folders"][0])})
        return self.spark.table(table)

    def exists(self, name: str) -> bool:
        """True when the table was written to the end."""
        return self.state(name) is not None

    def _new_folder(self) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        _written.add(folder)
        return folder

    def change_rows(self, name: str, where: Column, change: Callable[[DataFrame], DataFrame]) -> int:
        """Write the files anew that have rows with ``where``, as ``change`` makes them; returns how many.

        All other files stay. The table changes in one step and has no buckets afterwards.
        """
        state = self.state(name)
        if state is None:
            return 0
        paths = [join_path(self.path(name), f) for f in state["folders"]]
        rows = self.spark.read.parquet(*paths)
        hit = {"/".join(r[0].split("/")[-2:]) for r in rows.where(where).select("_metadata.file_path").distinct().collect()}
        if not hit:
            return 0
        folder, kept = self._new_folder(), []
        change(self.spark.read.schema(rows.schema).parquet(*[join_path(self.path(name), f) for f in sorted(hit)])
               ).write.parquet(join_path(self.path(name), folder))
        for entry in state["folders"]:
            if any(f.startswith(entry) for f in hit):
                kept += [f for f in self._files(name, entry) if f not in hit]
            else:
                kept.append(entry)
        new = {**state, "folders": [*kept, folder], "buckets": None}
        self.put_back(name, new | {"rows": self.spark.read.parquet(
            *[join_path(self.path(name), f) for f in new["folders"]]).count()})
        return len(hit)

    def _files(self, name: str, entry: str) -> list[str]:
        """The data files of a folder, or the file itself."""
        if entry.endswith(".parquet"):
            return [entry]
        return [f"{entry}/{f}" for f in records.names(self.spark, join_path(self.path(name), entry))
                if f.endswith(".parquet")]

    def unused_folders(self, name: str, in_use: Iterable[dict[str, Any] | None] = ()) -> list[str]:
        """Data folders of the table that neither its current state nor those ``in_use`` name.

        Among them may be one that a running job is still writing.
        """
        named = {f.split("/")[0] for state in [self.state(name), *in_use] if state for f in state["folders"]}
        return [join_path(self.path(name), f) for f in records.names(self.spark, self.path(name))
                if f.startswith("data-") and f not in named]

    def remove_unused(self, name: str) -> list[str]:
        """Remove the data files that the table's state doesn't name, if this process has written them;
        returns the others, which are for the storage's own clean-up. Nothing else may be writing the table."""
        named = set((self.state(name) or {"folders": []})["folders"])
        left = []
        for folder in records.names(self.spark, self.path(name)):
            if folder.startswith("data-") and folder not in named:
                unused = [join_path(self.path(name), f) for f in self._files(name, folder) if f not in named]
                if folder in _written:
                    for path in unused:
                        records.remove(self.spark, path)
                else:
                    left += unused
        return left


_written: set[str] = set()  # data folders that this process has written


def _catalog_name(folder: str) -> str:
    """Name in the session's catalog of a table's data folder with buckets."""
    return f"orderlens_{folder.replace('-', '_')}"


def open_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root.rstrip("/"))
