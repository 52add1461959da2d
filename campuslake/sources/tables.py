"""Versioned Parquet tables in a shared folder.

Parquet has no row-level updates, so every change writes a new snapshot of a table to
`<root>/<table>/v<n>/`. Spark's commit protocol writes `_SUCCESS` only after all files
are in place, and readers take the newest version that has it: a reader never sees a
half-written snapshot, and the previous one stays readable until the new one is done.
Appends go to `<root>/<table>/part-<name>/` folders read together, which lets a
restarted job replace an unfinished part without touching committed ones. A table kept by
day has one folder per date, and a release can replace some of them and keep the others.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d+)$")


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.Path(path))

    def children(self, path: str) -> list[str]:
        p = self.Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory()]

    def delete(self, path: str) -> bool:
        return self.fs.delete(self.Path(path), True)


class TableStore:
    """Snapshots and append-only parts of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)
        self._written: set[str] = set()

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[int]:
        out = []
        for child in self._fs.children(self._table_dir(name)):
            m = _VERSION.match(child)
            if m and self._fs.exists(f"{self._table_dir(name)}/{child}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _next_version(self, name: str) -> int:
        taken = [int(m.group(1)) for c in self._fs.children(self._table_dir(name)) if (m := _VERSION.match(c))]
        return max(taken, default=0) + 1

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write df as the next snapshot of the table and return its folder."""
        path = f"{self._table_dir(name)}/v{self._next_version(name)}"
        self._written.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def has(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def write_by_day(self, name: str, df: DataFrame, day: str) -> str:
        """Write a snapshot with one folder per date of column `day`.

        Rows are brought together by date, so that a date has few files, and a busy date is
        divided by size among several tasks. Unlike ranges, this needs no sample of the
        rows, for which everything behind them would be computed twice.
        """
        return self.write(name, df.hint("rebalance", F.col(day)), partition_by=[day])

    def snapshots(self, name: str) -> list[str]:
        """The folders of all the table's snapshots, unfinished ones included."""
        return sorted(f"{self._table_dir(name)}/{c}" for c in self._fs.children(self._table_dir(name)) if _VERSION.match(c))

    def discard(self, folder: str) -> bool:
        """Delete a snapshot, or a slice of one, if this object wrote it; any other stays, and False is returned."""
        return any(f"{folder}/".startswith(f"{path}/") for path in self._written) and self._fs.delete(folder)

    def releases(self) -> list[str]:
        return sorted(self._fs.children(f"{self.root}/releases"))

    def slices(self, folder: str) -> list[str]:
        """The subfolders that hold one value each of the column a snapshot is partitioned by."""
        return sorted(c for c in self._fs.children(folder) if "=" in c)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed snapshot of the table; give the schema if it may hold no file."""
        versions = self.committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self._table_dir(name)}/v{versions[-1]}")

    def write_part(self, name: str, part: str, df: DataFrame) -> str:
        """Write (or rewrite) one named part of an append-only table."""
        path = f"{self._table_dir(name)}/part-{part}"
        df.write.mode("overwrite").parquet(path)
        return path

    def committed_parts(self, name: str) -> list[str]:
        return sorted(
            c[len("part-"):] for c in self._fs.children(self._table_dir(name))
            if c.startswith("part-") and self._fs.exists(f"{self._table_dir(name)}/{c}/_SUCCESS")
        )

    def read_parts(self, name: str, schema=None) -> DataFrame | None:
        """All committed parts of an append-only table, or None when there are none."""
        parts = self.committed_parts(name)
        if not parts:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[f"{self._table_dir(name)}/part-{p}" for p in parts])

    def publish(self, release: str, folders: dict[str, str]) -> None:
        """Make written snapshots the current ones of a release, all at once.

        The release is one small table naming each snapshot's folder; its commit is what
        readers see change.
        """
        rows = list(folders.items())
        self.write(f"releases/{release}", self.spark.createDataFrame(rows, "name string, folder string").coalesce(1))

    def write_release(self, release: str, tables: dict[str, DataFrame]) -> None:
        self.publish(release, {name: self.write(name, df) for name, df in tables.items()})

    def has_release(self, release: str) -> bool:
        return self.has(f"releases/{release}")

    def release_folders(self, release: str) -> dict[str, str]:
        """The folder of each table, or table and date, in the newest complete release."""
        if not self.has_release(release):
            return {}
        return {r["name"]: r["folder"] for r in self.read(f"releases/{release}").collect()}

    def read_days(self, folders: dict[str, str], name: str, days: list[dt.date], schema: T.StructType) -> DataFrame:
        """The rows of some dates of a table, given the release's folders; other dates aren't touched."""
        paths = [folders[f"{name}/{d}"] for d in days if f"{name}/{d}" in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_release(self, release: str, name: str) -> DataFrame:
        """A table as of the newest complete release."""
        folder = self.read(f"releases/{release}").where(F.col("name") == name).first()["folder"]
        return self.spark.read.parquet(folder)
