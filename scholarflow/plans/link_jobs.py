"""Link-prediction jobs: pair scores by shared neighbours and the suggestions
built on them (collaborations, related papers, related volumes)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.model import PERSON
from scholarflow.operators import linkpred as L
from scholarflow.operators import reports as R
from scholarflow.operators.graph import label_of
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.plans.graph_jobs import FOCUS_CTE, focus_node, graph_sql, load_graph

# Neighbours, degrees and per-pair wedge aggregates for one label, as SQL.
_PAIR_CTES = """
nb AS (SELECT src_id AS node_id, dst_id AS nbr_id FROM edges UNION ALL SELECT dst_id, src_id FROM edges),
deg AS (SELECT node_id, count(*) AS deg FROM nb GROUP BY node_id),
pairs AS (
  SELECT a.node_id AS node1, b.node_id AS node2, count(*) AS cn,
         sum(1.0 / ln(d.deg)) AS aa, sum(1.0 / d.deg) AS ra
  FROM nb a JOIN nb b ON a.nbr_id = b.nbr_id AND a.node_id > b.node_id
  JOIN deg d ON d.node_id = a.nbr_id
  WHERE split_part(a.node_id, ':', 1) = '{label}' AND split_part(b.node_id, ':', 1) = '{label}'
  GROUP BY a.node_id, b.node_id
)
"""


def _pair_sql(select: str, label: str = "Person") -> str:
    return graph_sql(select, _PAIR_CTES.format(label=label))


def common_neighbors(spark: SparkSession, data_dir: str, label: str = PERSON) -> DataFrame:
    """Common-neighbour count of every pair of ``label`` nodes sharing one."""
    return L.pair_scores(load_graph(spark, data_dir), label, "commonNeighbors")


COMMON_NEIGHBORS_SQL = _pair_sql("SELECT node1, node2, CAST(cn AS DOUBLE) AS score FROM pairs")


def adamic_adar(spark: SparkSession, data_dir: str, label: str = PERSON) -> DataFrame:
    """Adamic-Adar score of every pair of ``label`` nodes sharing a neighbour."""
    return L.pair_scores(load_graph(spark, data_dir), label, "adamicAdar")


ADAMIC_ADAR_SQL = _pair_sql("SELECT node1, node2, aa AS score FROM pairs")


def resource_allocation(spark: SparkSession, data_dir: str, label: str = PERSON) -> DataFrame:
    """Resource-allocation score of every pair of ``label`` nodes sharing a neighbour."""
    return L.pair_scores(load_graph(spark, data_dir), label, "resourceAllocation")


RESOURCE_ALLOCATION_SQL = _pair_sql("SELECT node1, node2, ra AS score FROM pairs")


def preferential_attachment(spark: SparkSession, data_dir: str, label: str = PERSON) -> DataFrame:
    """Degree product of every pair of ``label`` nodes sharing a neighbour."""
    return L.pair_scores(load_graph(spark, data_dir), label, "preferentialAttachment")


PREFERENTIAL_ATTACHMENT_SQL = _pair_sql(
    """
SELECT p.node1, p.node2, CAST(d1.deg * d2.deg AS DOUBLE) AS score
FROM pairs p JOIN deg d1 ON d1.node_id = p.node1 JOIN deg d2 ON d2.node_id = p.node2
"""
)


def total_neighbors(spark: SparkSession, data_dir: str, label: str = PERSON) -> DataFrame:
    """Size of the neighbourhood union of every pair of ``label`` nodes sharing a neighbour."""
    return L.pair_scores(load_graph(spark, data_dir), label, "totalNeighbors")


TOTAL_NEIGHBORS_SQL = _pair_sql(
    """
SELECT p.node1, p.node2, CAST(d1.deg + d2.deg - p.cn AS DOUBLE) AS score
FROM pairs p JOIN deg d1 ON d1.node_id = p.node1 JOIN deg d2 ON d2.node_id = p.node2
"""
)


def second_focus_node(graph: PropertyGraph) -> str | None:
    """The second most productive author (a top-2; two rows reach the driver)."""
    rows = R.top_authors(graph, 2).collect()
    return f"{PERSON}:{rows[1]['name']}" if len(rows) > 1 else None


_FOCUS_PAIR_CTE = """
top2 AS (
  SELECT 'Person:' || src_key AS x, row_number() OVER (ORDER BY count(*) DESC, src_key ASC) AS r
  FROM edges WHERE rel_type = 'AUTHORED' GROUP BY src_key
)
"""


def link_score_pair(
    spark: SparkSession,
    data_dir: str,
    id1: str | None = None,
    id2: str | None = None,
    algorithm: str = "commonNeighbors",
) -> DataFrame:
    """Score of one pair (default: the two most productive authors)."""
    g = load_graph(spark, data_dir)
    id1 = id1 or focus_node(g) or ""
    id2 = id2 or second_focus_node(g) or ""
    return L.pair_score(g, id1, id2, algorithm)


LINK_SCORE_PAIR_SQL = graph_sql(
    """
SELECT a.x AS node1, b.x AS node2,
       CAST((SELECT count(*) FROM nb n1 JOIN nb n2 ON n1.nbr_id = n2.nbr_id
             WHERE n1.node_id = a.x AND n2.node_id = b.x) AS DOUBLE) AS score
FROM top2 a, top2 b WHERE a.r = 1 AND b.r = 2
""",
    _FOCUS_PAIR_CTE + ",\n" + "nb AS (SELECT src_id AS node_id, dst_id AS nbr_id FROM edges UNION ALL SELECT dst_id, src_id FROM edges)",
)


def two_hop_people(graph: PropertyGraph, node: str) -> DataFrame:
    """``node`` and every Person sharing a neighbour with it (its candidate
    collaborators), as a DataFrame of node ids."""
    nb = L.neighbours(graph)
    around = nb.where(F.col("node_id") == node).select(F.col("nbr_id").alias("z"))
    people = (
        nb.join(around, nb["nbr_id"] == around["z"], "left_semi")
        .where(label_of(F.col("node_id")) == PERSON)
        .select("node_id")
    )
    return people.unionByName(nb.sparkSession.range(1).select(F.lit(node).alias("node_id"))).distinct()


def bulk_link_prediction(
    spark: SparkSession,
    data_dir: str,
    ids: DataFrame | None = None,
    label: str = PERSON,
    algorithm: str = "commonNeighbors",
    threshold: float = 0.0,
) -> DataFrame:
    """Pairs within a list of nodes scoring above ``threshold`` (default list:
    the most productive author and the people around it)."""
    g = load_graph(spark, data_dir)
    if ids is None:
        x = focus_node(g)
        ids = two_hop_people(g, x) if x else spark.range(0).select(F.lit("").alias("node_id"))
    return L.bulk_scores(g, ids, label, algorithm, threshold)


BULK_LINK_PREDICTION_SQL = graph_sql(
    """
SELECT node1, node2, CAST(cn AS DOUBLE) AS score FROM pairs
WHERE node1 IN (SELECT id FROM s) AND node2 IN (SELECT id FROM s) AND cn > 0
""",
    _PAIR_CTES.format(label="Person")
    + ",\n"
    + FOCUS_CTE
    + """,
s AS (
  SELECT x AS id FROM focus
  UNION
  SELECT b.node_id FROM nb a JOIN nb b ON a.nbr_id = b.nbr_id, focus
  WHERE a.node_id = x AND split_part(b.node_id, ':', 1) = 'Person'
)
""",
)


def predict_collaborations(
    spark: SparkSession, data_dir: str, threshold: float = 1.0
) -> DataFrame:
    """Pairs of people sharing more than ``threshold`` neighbours (papers both
    authored, volumes both edited): the POSSIBLY_RELATED suggestions."""
    scores = L.pair_scores(load_graph(spark, data_dir), PERSON, "commonNeighbors")
    return scores.where(F.col("score") > threshold).select(
        F.col("node1").alias("person1"), F.col("node2").alias("person2"), "score"
    )


PREDICT_COLLABORATIONS_SQL = _pair_sql(
    "SELECT node1 AS person1, node2 AS person2, CAST(cn AS DOUBLE) AS score FROM pairs WHERE cn > 1"
)


def related_papers(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Pairs of papers sharing more than one neighbour (keyword, author, volume)."""
    least = max(1, math.floor(threshold) + 1)
    pairs = L.pairs_sharing_several(L.neighbours(load_graph(spark, data_dir)), "Paper", least)
    return pairs.select(F.col("node1").alias("paper1"), F.col("node2").alias("paper2"), F.col("cn").cast("double").alias("score"))


RELATED_PAPERS_SQL = _pair_sql(
    "SELECT node1 AS paper1, node2 AS paper2, CAST(cn AS DOUBLE) AS score FROM pairs WHERE cn > 1",
    label="Paper",
)


def related_volumes(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Pairs of volumes sharing more than one neighbour (editors, papers)."""
    scores = L.pair_scores(load_graph(spark, data_dir), "Volume", "commonNeighbors")
    return scores.where(F.col("score") > threshold).select(
        F.col("node1").alias("volume1"), F.col("node2").alias("volume2"), "score"
    )


RELATED_VOLUMES_SQL = _pair_sql(
    "SELECT node1 AS volume1, node2 AS volume2, CAST(cn AS DOUBLE) AS score FROM pairs WHERE cn > 1",
    label="Volume",
)
