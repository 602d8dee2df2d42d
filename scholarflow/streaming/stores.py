"""Stores that streaming jobs write into, batch by batch.

A micro-batch is a part of its own, named by its id: one replayed after a stop takes
the place of what it wrote before, and so changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.operators.extraction import latest_by
from scholarflow.sources.graph_store import MANY_PARTS
from scholarflow.sources.parts import Parts


class KeyedStore:
    """A table with one row per key: the row with the largest ordering
    columns wins, whatever the order in which rows arrive."""

    def __init__(self, spark: SparkSession, root: str, key: str, order: list[str], schema: str):
        self.key, self.order, self.schema = key, order, schema
        self._parts = Parts(spark, root)

    def load(self) -> DataFrame:
        rows = self._parts.read("rows", self.schema)
        return latest_by(rows, self.key, self.order).select(*rows.columns)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        if len(self._parts) >= MANY_PARTS and not self._parts.has(str(batch_id)):
            self._parts.rebase({"rows": self.load()})
        self._parts.add(str(batch_id), {"rows": latest_by(batch, self.key, self.order)})


class BatchLog:
    """Append-only output: the rows of every batch, repeats kept."""

    def __init__(self, spark: SparkSession, root: str):
        self._parts = Parts(spark, root)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._parts.add(str(batch_id), {"rows": rows})

    def read(self, schema: str) -> DataFrame:
        return self._parts.read("rows", schema)
