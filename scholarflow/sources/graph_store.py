"""The node and edge tables of a graph on shared storage, upserted part by part.

A part holds the ``nodes`` (partitioned by label), ``edges`` (partitioned by
rel_type) and ``rejects`` of one load.  Reading merges them: edges as a set, node
properties from the newest version, so neither order nor repetition of loads matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scholarflow.model import EDGE_COLUMNS, NODE_COLUMNS
from scholarflow.operators.ingest import PropertyGraph, merge_repeats
from scholarflow.sources.parts import Parts

_NODES = ", ".join(f"{c} {'timestamp' if c == 'version' else 'string'}" for c in NODE_COLUMNS)
_EDGES = ", ".join(f"{c} string" for c in EDGE_COLUMNS)
_PARTITION_BY = {"nodes": "label", "edges": "rel_type"}

#: Parts from which on a store is folded into one before the next is added.
MANY_PARTS = 64


class GraphStore:
    """Node and edge tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.parts = Parts(spark, root)

    def load(self, only: str | None = None, but: str | None = None) -> PropertyGraph | None:
        """The merged graph, or None before the first load.

        ``only`` reads what one source brought, ``but`` what all others did."""
        if not len(self.parts):
            return None
        parts = self.parts.names(only, but)
        nodes = self.parts.read("nodes", _NODES, parts).select(*NODE_COLUMNS)
        graph = PropertyGraph(nodes=nodes, edges=self.parts.read("edges", _EDGES, parts).select(*EDGE_COLUMNS))
        return graph if len(parts) == 1 else merge_repeats(graph)

    def upsert(self, batch: PropertyGraph, source: str | None = None, rejects: DataFrame | None = None) -> PropertyGraph:
        """Add a batch and return the merged graph.

        ``source`` names what was loaded: loading it again replaces what it gave
        before.  ``rejects`` are rows that were set aside on the way.
        """
        source = source or uuid.uuid4().hex
        if len(self.parts) >= MANY_PARTS and not self.parts.has(source):
            self._fold(rejects)
        tables = {"edges": batch.edges.select(*EDGE_COLUMNS), "nodes": batch.nodes.select(*NODE_COLUMNS)}
        if rejects is not None:
            tables["rejects"] = rejects
        self.parts.add(source, tables, _PARTITION_BY)
        return self.load()

    def _fold(self, like: DataFrame | None) -> None:
        """Fold all parts into one, with rejects of the columns of ``like``."""
        graph = self.load()
        tables = {"edges": graph.edges, "nodes": graph.nodes}
        if like is not None:
            tables["rejects"] = self.parts.read("rejects", like.schema)
        self.parts.rebase(tables, _PARTITION_BY)

    def rejects(self, schema: str) -> DataFrame:
        """All rows set aside by the loads that count."""
        return self.parts.read("rejects", schema)
