"""Embeddings and similarity: SQL statements, brute force and stated laws."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.operators import vector_pairs as V
from scholarflow.plans import community_jobs
from scholarflow.plans import embedding_jobs as J

from .compare import assert_same

# Vectors of the tables lie much further apart than the default distance.
FAR = 7.5
SQL_CASES = [
    (J.embedding_subset, {}, J.EMBEDDING_SUBSET_SQL),
    (J.similar_pairs, {}, J.SIMILAR_PAIRS_SQL.format(threshold=0.05)),
    (J.similar_pairs, {"threshold": FAR}, J.SIMILAR_PAIRS_SQL.format(threshold=FAR)),
    (J.similar_edges, {"threshold": FAR}, J.SIMILAR_EDGES_SQL.format(threshold=FAR)),
]


@pytest.mark.parametrize("job,settings,sql", SQL_CASES, ids=[f"{c[0].__name__}{len(c[1])}" for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, settings, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir, **settings), data_dir, sql)


def _brute(rows, t):
    out = {}
    ok = [(i, v) for i, v in rows if v is not None and all(x is not None for x in v)]
    for (a, x), (b, y) in itertools.combinations(sorted(ok), 2):
        if len(x) == len(y):
            d = sum(abs(p - q) for p, q in zip(x, y))
            if d <= t:
                out[(a, b)] = d
    return out


def test_few_vectors_meet_at_a_small_threshold():
    """Of 20,000 random vectors, pieces leave less than a hundredth of the pairs to compare, and no close one is lost."""
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(20000, 64))
    x[:500] = x[500:1000] + rnd.normal(size=(500, 64)) * 0.005
    x[500:520] = x[520]
    x /= np.sqrt((x**2).sum(1))[:, None]
    assert sum(len(i) * len(j) for i, j in V.pieces(x, x, 0.05)) < len(x) ** 2 / 100
    for other in (None, x[::-1].copy()):
        found, expected = (
            sorted(tuple(sorted(p)) if other is None else p for i, j, _ in search(x, other, 0.05) for p in zip(i.tolist(), j.tolist()))
            for search in (V.close_in_pieces, V.close_in_tile)
        )
        assert found == expected and len(found) > 500


def test_approx_is_exact_subset_with_recall(spark, sf001):
    exact = {(r.nodeId1, r.nodeId2) for r in J.similar_pairs(spark, sf001, FAR).collect()}
    approx = [(r.nodeId1, r.nodeId2) for r in J.approx_similar_pairs(spark, sf001, FAR).collect()]
    assert len(approx) == len(set(approx)) and set(approx) <= exact
    assert len(set(approx)) >= 0.9 * len(exact)


def test_fastrp_laws(spark, sf0001):
    rows = J.fastrp_embedding(spark, sf0001).collect()
    assert len({r.node_id for r in rows}) == len(rows)
    for r in rows:
        assert len(r.embedding) == 64
        norm = sum(x * x for x in r.embedding)
        assert abs(norm - 1) < 1e-9 or norm == 0
    # The same input and seed give the same vectors to the last bit, whatever the partitioning.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.node_id: r.embedding for r in J.fastrp_embedding(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert all(again[r.node_id] == r.embedding for r in rows)


def test_community_views(spark, sf0001):
    pairs = J.community_similarity(spark, sf0001, threshold=5.0).collect()
    assert all(r.nodeId1 < r.nodeId2 and r.features_diff_sum <= 5.0 for r in pairs)
    # The view joins what its three parts give on their own.
    view = J.network_view(spark, sf0001, similarity_threshold=5.0).collect()
    assert sorted((r.src_id, r.dst_id) for r in view if r.rel_type == "SIMILAR") == sorted((r.nodeId1, r.nodeId2) for r in pairs)
    shown = community_jobs.augmented_edges(spark, sf0001).collect()
    assert sorted(map(str, shown)) == sorted(str(r) for r in view if r.rel_type != "SIMILAR")
    assert {r.rel_type for r in view} >= {"AUTHORED", "SIMILAR"}


def test_keyword_groups(spark, sf001):
    rows = J.keyword_groups(spark, sf001).collect()
    seen = set()
    for r in rows:
        assert r.variant_count == len(r.keywords) and r.keywords == sorted(set(r.keywords))
        assert not seen & set(r.keywords)
        seen |= set(r.keywords)
    keys = {r.group_key: set(r.keywords) for r in rows}
    # Case, trailing spaces and lost spaces fall together.
    assert any({"linked data", "Linked data"} <= v for v in keys.values())


def test_keyword_surface_key(spark):
    from scholarflow.operators.keywords import surface_key

    names = ["Knowledge Graphs", "knowledge graph", "knowledge graphs ", "knowledgegraphs", "analysis", "corpus"]
    df = spark.createDataFrame([(n,) for n in names], "k string")
    got = [r.g for r in df.select(surface_key(F.col("k")).alias("g")).collect()]
    assert got[:4] == ["knowledgegraph"] * 4 and got[4:] == ["analysis", "corpus"]


def test_embedding_link_classifier(spark, sf0001):
    rows = J.embedding_link_classifier(spark, sf0001).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 and r.person1 > r.person2 for r in rows)


def test_classifier_predicts_unseen_papers(spark, tmp_path):
    """People write within their group only, so papers held out can be foreseen (made up for the test)."""
    rng = random.Random(2)
    papers = []
    for i in range(400):
        group = i % 5
        authors = [(f"p{group}-{n}",) for n in rng.sample(range(16), 2)]
        papers.append((authors, [(f"topic {group} {rng.randrange(4)}",)], f"u{i}", None, None, None))
    editors = [(f"p{g}-0",) for g in range(5)]
    docs = spark.createDataFrame([(f"Vol-{v}", *[None] * 6, editors, papers[v::5], None) for v in range(5)], VOLUME_DOC_SCHEMA)
    docs.write.parquet(f"{tmp_path}/volume_docs.parquet")
    assert J.embedding_link_classifier(spark, str(tmp_path)).first().heldout_auc > 0.8
