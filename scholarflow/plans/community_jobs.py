"""Community jobs on the full undirected projection of the graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.model import PERSON
from scholarflow.operators import communities as C
from scholarflow.operators import graph as G
from scholarflow.operators import linkpred as L
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.plans.graph_jobs import focus_node, load_graph


def lpa_assignment(graph: PropertyGraph) -> DataFrame:
    """(node_id, community) by label propagation on the full projection."""
    return C.label_propagation(G.full_projection(graph), C.node_table(graph))


def louvain_assignment(graph: PropertyGraph) -> DataFrame:
    """(node_id, community label) by Louvain on the full projection."""
    return C.louvain(G.full_projection(graph), C.node_table(graph))


#: Community detection by name.
ALGORITHMS = {"louvain": louvain_assignment, "labelPropagation": lpa_assignment}


def assignment(graph: PropertyGraph, algorithm: str) -> DataFrame:
    """(node_id, community) by the named algorithm on the full projection."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown community detection algorithm {algorithm!r}; one of {tuple(ALGORITHMS)}")
    return ALGORITHMS[algorithm](graph)


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its Louvain community (numbered 0.. by label)."""
    g = load_graph(spark, data_dir)
    return C.number_communities(louvain_assignment(g)).select("node_id", "community")


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its label-propagation community (a node id)."""
    return lpa_assignment(load_graph(spark, data_dir))


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community with its sorted members and size."""
    return C.community_members(lpa_assignment(load_graph(spark, data_dir)))


def communities_min_size(spark: SparkSession, data_dir: str, min_size: int = 5) -> DataFrame:
    """Communities of at least ``min_size`` members."""
    return C.min_size(C.community_members(lpa_assignment(load_graph(spark, data_dir))), min_size)


def communities_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: the consecutive id (0 = largest) and size of its community."""
    assign = lpa_assignment(load_graph(spark, data_dir))
    numbered = C.consecutive_ids(C.community_members(assign))
    return C.node_community_ids(assign, numbered)


def _subgraph(spark: SparkSession, data_dir: str, node: str | None) -> tuple[PropertyGraph, DataFrame]:
    g = load_graph(spark, data_dir)
    x = node or focus_node(g) or ""
    return g, C.community_subgraph(g, lpa_assignment(g), x)


def community_subgraph(spark: SparkSession, data_dir: str, node: str | None = None) -> DataFrame:
    """Stored edges inside the community of ``node`` (default: the most
    productive author), falling back to the largest community."""
    return _subgraph(spark, data_dir, node)[1]


def subgraph_ids(spark: SparkSession, data_dir: str, node: str | None = None) -> DataFrame:
    """Distinct node ids at the ends of the community sub-graph."""
    return G.subgraph_node_ids(_subgraph(spark, data_dir, node)[1])


def subgraph_person_ids(spark: SparkSession, data_dir: str, node: str | None = None) -> DataFrame:
    """The people of the community sub-graph."""
    ids = G.subgraph_node_ids(_subgraph(spark, data_dir, node)[1])
    return ids.where(F.col("label") == PERSON).select("node_id")


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the label-propagation communities on the stored graph."""
    g = load_graph(spark, data_dir)
    return C.modularity(g, lpa_assignment(g))


def compare_communities(
    spark: SparkSession, data_dir: str, algorithms: Sequence[str] = ("louvain", "labelPropagation"), min_size: int = 5
) -> DataFrame:
    """One row per named algorithm on how it divides the graph, to choose between them.

    ``communities`` and ``covered`` count those of at least ``min_size`` members and
    the nodes in them; ``largest`` and ``modularity`` are of the whole partition.
    """
    g = load_graph(spark, data_dir)
    rows = []
    for name in dict.fromkeys(algorithms):
        assigned = assignment(g, name).checkpoint()
        sizes = assigned.groupBy("community").agg(F.count("*").alias("n"))
        large = F.when(F.col("n") >= min_size, F.col("n"))
        found = sizes.agg(F.sum("n"), F.count(large), F.sum(large), F.max("n")).first()
        rows.append((name, *(n or 0 for n in found), C.modularity(g, assigned).first().modularity))
    columns = "algorithm string, nodes bigint, communities bigint, covered bigint, largest bigint, modularity double"
    return spark.createDataFrame(rows, columns)


def detect_communities(
    spark: SparkSession, data_dir: str, min_size: int = 5, algorithm: str = "louvain"
) -> DataFrame:
    """Communities of at least ``min_size`` members by the named algorithm, with members."""
    g = load_graph(spark, data_dir)
    members = C.min_size(C.community_members(assignment(g, algorithm)), min_size)
    numbered = C.consecutive_ids(members)
    return members.join(numbered.select("community", "community_id"), "community").select(
        "community_id", "node_ids", "item_count"
    )


def augmented_edges(
    spark: SparkSession, data_dir: str, node: str | None = None, threshold: float = 1.0
) -> DataFrame:
    """The community sub-graph of ``node`` plus predicted collaborations
    among its people (common neighbours over the whole graph > threshold)."""
    g, sub = _subgraph(spark, data_dir, node)
    people = G.subgraph_node_ids(sub).where(F.col("label") == PERSON).select("node_id")
    predicted = L.as_possibly_related(L.bulk_scores(g, people, PERSON, "commonNeighbors", threshold))
    base = sub.select("rel_type", "src_id", "dst_id", F.lit(None).cast("double").alias("weight"))
    return base.unionByName(predicted)
