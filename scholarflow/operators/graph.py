"""Graph views over the node and edge tables: projections, neighbourhoods,
sub-graphs and display elements.

Node ids are strings 'Label:key'.  Stored edges keep their direction; the
projections used by the algorithms are undirected, i.e. every edge appears
once per direction.  No two stored edges join the same two nodes (each type
joins its own pair of labels), so mirroring needs no de-duplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.model import DEFAULT_PROJECTION, FULL_PROJECTION, KEYWORD, PAPER, PERSON, VOLUME
from scholarflow.operators.ingest import PropertyGraph


def label_of(node_id_col: Column) -> Column:
    """The part of a node id before the first ':'."""
    return F.substring_index(node_id_col, ":", 1)


def key_of(node_id_col: Column) -> Column:
    """The part of a node id after the first ':'."""
    return F.substring(node_id_col, F.instr(node_id_col, ":") + 1, 1 << 30)


def edges_of(graph: PropertyGraph, rel_types: Iterable[str]) -> DataFrame:
    return graph.edges.where(F.col("rel_type").isin(list(rel_types)))


def nodes_of(graph: PropertyGraph, labels: Iterable[str]) -> DataFrame:
    return graph.nodes.where(F.col("label").isin(list(labels)))


def mirrored(edges: DataFrame) -> DataFrame:
    """Each edge once per direction: src_id, dst_id, weight 1.0."""
    fwd = edges.select("src_id", "dst_id")
    back = edges.select(F.col("dst_id").alias("src_id"), F.col("src_id").alias("dst_id"))
    return fwd.unionByName(back).withColumn("weight", F.lit(1.0))


def projection(
    graph: PropertyGraph, labels: Sequence[str], rel_types: Sequence[str]
) -> DataFrame:
    """Undirected projection on the chosen labels and relationship types."""
    edges = edges_of(graph, rel_types).where(
        F.col("src_label").isin(list(labels)) & F.col("dst_label").isin(list(labels))
    )
    return mirrored(edges)


def default_projection(graph: PropertyGraph) -> DataFrame:
    return projection(graph, *DEFAULT_PROJECTION)


def full_projection(graph: PropertyGraph) -> DataFrame:
    return projection(graph, *FULL_PROJECTION)


def graph_stats(graph: PropertyGraph) -> DataFrame:
    """Node and relationship counts of the default and the full projection.

    Nodes of a projection are all nodes of its labels (isolated included);
    relationships count each stored edge in both directions.  One pass over
    each table with conditional counts.
    """
    (d_labels, d_types), (f_labels, f_types) = DEFAULT_PROJECTION, FULL_PROJECTION
    items = graph.nodes.select(F.lit("n").alias("kind"), F.col("label").alias("t")).unionByName(
        graph.edges.select(F.lit("e").alias("kind"), F.col("rel_type").alias("t"))
    )

    def count_of(kind: str, values) -> Column:
        return F.count(F.when((F.col("kind") == kind) & F.col("t").isin(list(values)), 1))

    both = items.agg(
        count_of("n", d_labels).alias("d"),
        count_of("n", f_labels).alias("f"),
        count_of("e", d_types).alias("ed"),
        count_of("e", f_types).alias("ef"),
    )
    return both.selectExpr(
        "stack(2, 'default', d, 2 * ed, 'full', f, 2 * ef) as (projection, node_count, relationship_count)"
    ).select(
        "projection",
        F.col("node_count").cast("bigint").alias("node_count"),
        F.col("relationship_count").cast("bigint").alias("relationship_count"),
        ((F.col("node_count") > 0) & (F.col("relationship_count") > 0)).alias("valid"),
    )


def node_types(graph: PropertyGraph) -> DataFrame:
    return graph.nodes.select("label").distinct()


def relationship_types(graph: PropertyGraph) -> DataFrame:
    return graph.edges.select("rel_type").distinct()


def stored_edge_ids(edges: DataFrame) -> DataFrame:
    return edges.select("rel_type", "src_id", "dst_id")


def ego_network(graph: PropertyGraph, node: str, limit: int = 50) -> DataFrame:
    """Stored edges with ``node`` at either end, first ``limit`` by
    (rel_type, src_id, dst_id).  The filters use the key columns, so they reach
    the parquet scan of a stored graph; the cut is a top-k, not a sort."""
    label, _, key = node.partition(":")
    touching = graph.edges.where(
        ((F.col("src_label") == label) & (F.col("src_key") == key))
        | ((F.col("dst_label") == label) & (F.col("dst_key") == key))
    )
    return stored_edge_ids(touching).orderBy(
        "rel_type", "src_id", "dst_id"
    ).limit(limit)


def induced_subgraph(graph: PropertyGraph, ids: DataFrame, id_col: str = "node_id") -> DataFrame:
    """Stored edges whose two ends are both in ``ids`` (a DataFrame of node ids).

    Two left-semi joins; the id set may be as large as the graph, so no
    broadcast is forced -- adaptive execution broadcasts it when it is small.
    """
    s = ids.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull())
    kept = graph.edges.join(s, F.col("src_id") == F.col("_id"), "left_semi").join(
        s, F.col("dst_id") == F.col("_id"), "left_semi"
    )
    return stored_edge_ids(kept)


def element_nodes(graph: PropertyGraph, edge_rows: DataFrame) -> DataFrame:
    """Display nodes of an edge list: each end once, with a caption.

    caption = volnr for a Volume, title for a Paper, name for Person and Keyword.
    """
    ends = (
        edge_rows.select(F.col("src_id").alias("node_id"))
        .unionByName(edge_rows.select(F.col("dst_id").alias("node_id")))
        .distinct()
    )
    props = graph.nodes.select("node_id", "label", "key", "title")
    joined = ends.join(props, "node_id", "left")
    label = F.coalesce(F.col("label"), label_of(F.col("node_id")))
    key = F.coalesce(F.col("key"), key_of(F.col("node_id")))
    caption = F.when(label == PAPER, F.col("title")).when(
        label.isin(VOLUME, PERSON, KEYWORD), key
    )
    return joined.select("node_id", label.alias("label"), key.alias("key"), caption.alias("caption"))


def element_edges(edge_rows: DataFrame) -> DataFrame:
    """Display edges: id, type, source and target."""
    return edge_rows.select(
        F.concat_ws("", "rel_type", F.lit(":"), "src_id", F.lit("->"), "dst_id").alias("edge_id"),
        F.col("rel_type").alias("label"),
        F.col("src_id").alias("source"),
        F.col("dst_id").alias("target"),
    )


def subgraph_node_ids(edge_rows: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge list, with their label."""
    ids = (
        edge_rows.select(F.col("src_id").alias("node_id"))
        .unionByName(edge_rows.select(F.col("dst_id").alias("node_id")))
        .distinct()
    )
    return ids.select("node_id", label_of(F.col("node_id")).alias("label"))
