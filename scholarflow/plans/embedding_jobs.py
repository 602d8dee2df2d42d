"""Embedding and similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.model import PERSON
from scholarflow.operators import classifier as Z
from scholarflow.operators import communities as C
from scholarflow.operators import embeddings as M
from scholarflow.operators import graph as G
from scholarflow.operators import keywords as K
from scholarflow.operators import linkpred as L
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.plans.community_jobs import lpa_assignment
from scholarflow.plans.graph_jobs import focus_node, load_graph
from scholarflow.sources.tables import read_table

# L1 distance up to which two embeddings count as similar.
THRESHOLD = 0.05


def fastrp_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-dimensional FastRP embedding (seed 42) of every node of the full projection."""
    g = load_graph(spark, data_dir)
    return M.fastrp(G.full_projection(g), C.node_table(g))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def default_vector_ids(emb: DataFrame) -> DataFrame:
    """A chosen set of vector ids: those sharing the class label of the
    smallest vec_id (vectors without a label form no set)."""
    first = emb.orderBy("vec_id").select("label").limit(1)
    return emb.join(first, "label", "left_semi").select("vec_id")


def embedding_subset(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Rows of ``embeddings`` whose vec_id is in ``ids`` (unchanged)."""
    emb = _embeddings(spark, data_dir)
    ids = default_vector_ids(emb) if ids is None else ids
    return emb.join(ids.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "embedding", "label")


EMBEDDING_SUBSET_SQL = """
SELECT vec_id, embedding, label FROM embeddings
WHERE label = (SELECT label FROM embeddings ORDER BY vec_id LIMIT 1)
"""

_VALID = """
v AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
d AS (
  SELECT a.vec_id AS nodeId1, b.vec_id AS nodeId2,
         coalesce(list_sum(list_transform(list_zip(a.embedding, b.embedding),
                  lambda p: abs(CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), 0.0) AS features_diff_sum
  FROM v a JOIN v b ON a.vec_id < b.vec_id AND len(a.embedding) = len(b.embedding)
)
"""


def similar_pairs(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """All vector pairs within L1 distance ``threshold``, exactly."""
    return M.similar_pairs(_embeddings(spark, data_dir), threshold)


# The SQL statements of both take the threshold by ``format``.
SIMILAR_PAIRS_SQL = f"WITH {_VALID} SELECT nodeId1, nodeId2, features_diff_sum FROM d WHERE features_diff_sum <= {{threshold}}"


def similar_edges(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Similar pairs as SIMILAR edges weighted 1 - distance."""
    return M.similar_edges(M.similar_pairs(_embeddings(spark, data_dir), threshold))


SIMILAR_EDGES_SQL = (
    f"WITH {_VALID} SELECT 'SIMILAR' AS rel_type, nodeId1 AS src, nodeId2 AS dst, "
    f"1.0 - features_diff_sum AS weight FROM d WHERE features_diff_sum <= {{threshold}}"
)


def approx_similar_pairs(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Most vector pairs within L1 distance ``threshold`` by hashing; every
    returned pair is exact."""
    return M.approx_similar_pairs(_embeddings(spark, data_dir), threshold)


def community_similarity(
    spark: SparkSession, data_dir: str, node: str | None = None, threshold: float = 0.05
) -> DataFrame:
    """Pairs of nodes of the community sub-graph of ``node`` (default: the
    most productive author) whose FastRP embeddings lie within L1 distance
    ``threshold``; the embedding is computed on the full projection."""
    g = load_graph(spark, data_dir)
    x = node or focus_node(g) or ""
    sub = C.community_subgraph(g, lpa_assignment(g), x)
    ids = G.subgraph_node_ids(sub).select("node_id")
    emb = M.fastrp(G.full_projection(g), C.node_table(g)).join(ids, "node_id", "left_semi")
    return M.similar_pairs(emb, threshold, id_col="node_id", vec_col="embedding")


def network_view(
    spark: SparkSession,
    data_dir: str,
    node: str | None = None,
    link_threshold: float = 1.0,
    similarity_threshold: float = 0.05,
) -> DataFrame:
    """One augmented edge set for a node: its community sub-graph, predicted
    collaborations among its people and embedding-similar node pairs."""
    g = load_graph(spark, data_dir)
    x = node or focus_node(g) or ""
    sub = C.community_subgraph(g, lpa_assignment(g), x)
    ids = G.subgraph_node_ids(sub)
    people = ids.where(F.col("label") == PERSON).select("node_id")
    predicted = L.as_possibly_related(L.bulk_scores(g, people, PERSON, "commonNeighbors", link_threshold))
    emb = M.fastrp(G.full_projection(g), C.node_table(g)).join(ids.select("node_id"), "node_id", "left_semi")
    similar = M.similar_edges(M.similar_pairs(emb, similarity_threshold, id_col="node_id")).select(
        "rel_type", F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "weight"
    )
    base = sub.select("rel_type", "src_id", "dst_id", F.lit(None).cast("double").alias("weight"))
    return base.unionByName(predicted).unionByName(similar)


def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of keyword variants (case, spacing, punctuation, plural) with
    the number of papers carrying any of them."""
    g = load_graph(spark, data_dir)
    edges = g.edges.where(F.col("rel_type") == "HAS_KEYWORD").select(
        F.col("src_key").alias("url"), F.col("dst_key").alias("keyword")
    )
    return K.keyword_groups(edges)


def _coauthors(graph: PropertyGraph) -> DataFrame:
    """Pairs of people sharing a paper (person1 > person2), through the salted
    shared-neighbour join over AUTHORED edges only."""
    authored = PropertyGraph(nodes=graph.nodes, edges=graph.edges.where(F.col("rel_type") == "AUTHORED"))
    return L.wedge_scores(L.neighbours(authored), PERSON).select(F.col("node1").alias("person1"), F.col("node2").alias("person2"))


def _people_vectors(graph: PropertyGraph) -> DataFrame:
    return M.fastrp(G.full_projection(graph), C.node_table(graph)).where(F.col("node_id").startswith("Person:")).checkpoint(eager=True)


def embedding_link_classifier(spark: SparkSession, data_dir: str, held_share: float = 0.2) -> DataFrame:
    """Collaboration probabilities for pairs of people who share a neighbour
    but never co-authored, from a logistic regression on FastRP embeddings
    trained on existing co-authorships; the held-out AUC is attached.

    A share of the papers is held out with all their edges before anything is embedded.
    The model learns from the rest, and the AUC says how well it tells the pairs who
    only wrote held-out papers together from pairs who never did.
    """
    g = load_graph(spark, data_dir)
    held = lambda column: F.col(column).startswith("Paper:") & (F.pmod(F.xxhash64(column), F.lit(1000)) < int(1000 * held_share))
    known = PropertyGraph(nodes=g.nodes, edges=g.edges.where(~held("src_id") & ~held("dst_id")))
    people = g.nodes.where(F.col("label") == PERSON).select("node_id")
    everyone, before = _coauthors(g).checkpoint(), _coauthors(known)
    later = everyone.join(before, ["person1", "person2"], "left_anti")
    model, auc = Z.fit(
        Z.training_pairs(before, people, everyone), Z.training_pairs(later, people, everyone), _people_vectors(known)
    )
    shared = L.pair_scores(g, PERSON, "commonNeighbors").select(F.col("node1").alias("person1"), F.col("node2").alias("person2"))
    return Z.score(model, auc, shared.join(everyone, ["person1", "person2"], "left_anti"), _people_vectors(g))
