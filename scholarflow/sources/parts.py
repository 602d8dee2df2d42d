"""Tables that grow by committed parts on shared storage.

Each write goes to new folders ``<table>/v=<n>-<source>-<tag>`` and ends with a marker
of that name; a write that stops midway leaves folders that readers ignore.  A part replaces the earlier part of the same source, so loading or replaying something
twice equals doing it once.  What a write costs depends on its own rows alone:
readers merge the parts, and ``rebase`` folds them into one when they get many.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PART = re.compile(r"^v=(\d+)-([0-9a-f]{12}|base)-[0-9a-f]{8}$")
_COMMITTED = "_committed"


class SharedFolder:
    """Listing and marker files through the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._root = self._path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        path = self._path(self._root, folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def touch(self, *parts: str) -> None:
        self._fs.create(self._path(self._root, "/".join(parts)), True).close()


class Parts:
    """The committed parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folder = SharedFolder(spark, self.root)

    @staticmethod
    def _name(source: str) -> str:
        return hashlib.sha1(source.encode()).hexdigest()[:12]

    def _committed(self) -> list[tuple[int, str, str]]:
        """(number, source, name) of the parts that count, oldest first."""
        found = [(int(m.group(1)), m.group(2), m.group(0)) for m in map(_PART.match, self._folder.names(_COMMITTED)) if m]
        newest: dict[str, tuple[int, str, str]] = {}
        for part in sorted(found):
            if part[1] == "base":
                newest.clear()
            newest[part[1]] = part
        return sorted(newest.values())

    def names(self, only: str | None = None, but: str | None = None) -> list[str]:
        """Names of the parts that count, of one source or of all but one."""
        return [
            name for _, source, name in self._committed()
            if (only is None or source == self._name(only)) and (but is None or source != self._name(but))
        ]

    def __len__(self) -> int:
        return len(self._committed())

    def has(self, source: str) -> bool:
        return any(s == self._name(source) for _, s, _ in self._committed())

    def add(self, source: str, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> None:
        """Write and commit the tables of one source, in place of what it gave before."""
        self._write(self._name(source), tables, partition_by or {})

    def rebase(self, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> None:
        """Commit ``tables`` in place of all parts so far."""
        self._write("base", tables, partition_by or {})

    def _write(self, source: str, tables: dict[str, DataFrame], partition_by: dict[str, str]) -> None:
        number = max((n for n, _, _ in self._committed()), default=0) + 1
        part = f"v={number:09d}-{source}-{uuid.uuid4().hex[:8]}"
        for table, rows in tables.items():
            writer = rows.write
            if table in partition_by:
                writer = writer.partitionBy(partition_by[table])
            writer.parquet(f"{self.root}/{table}/{part}")
        self._folder.touch(_COMMITTED, part)

    def read(self, table: str, schema: str | StructType, parts: list[str] | None = None) -> DataFrame:
        """The rows of ``table`` in all parts, or in those named; none if no part has it."""
        empty = self.spark.createDataFrame([], schema)
        held = set(self._folder.names(table))
        paths = [f"{self.root}/{table}/{part}" for part in (self.names() if parts is None else parts) if part in held]
        if not paths:
            return empty
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths).select(*empty.columns)
