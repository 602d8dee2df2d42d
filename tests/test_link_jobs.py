"""Link-prediction jobs against their SQL statements, plus worked examples."""

import math
import random

import pytest
from pyspark.sql import functions as F

from scholarflow.operators import ingest as I
from scholarflow.operators import linkpred as L
from scholarflow.plans import link_jobs as J

from .compare import assert_same

CASES = [
    (J.common_neighbors, J.COMMON_NEIGHBORS_SQL),
    (J.adamic_adar, J.ADAMIC_ADAR_SQL),
    (J.resource_allocation, J.RESOURCE_ALLOCATION_SQL),
    (J.preferential_attachment, J.PREFERENTIAL_ATTACHMENT_SQL),
    (J.total_neighbors, J.TOTAL_NEIGHBORS_SQL),
    (J.link_score_pair, J.LINK_SCORE_PAIR_SQL),
    (J.bulk_link_prediction, J.BULK_LINK_PREDICTION_SQL),
    (J.predict_collaborations, J.PREDICT_COLLABORATIONS_SQL),
    (J.related_papers, J.RELATED_PAPERS_SQL),
    (J.related_volumes, J.RELATED_VOLUMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _toy_graph(spark):
    docs = spark.createDataFrame(
        [
            ("Vol-1", "2020", [("Ada",), (None,), ("Bo",)],
             [([("Ada",), ("Cy",)], [("graphs",), ("spark",)], "p1", "Graph Mining", None, None),
              ([("Cy",), ("Bo",), (None,)], [("graphs",), ("",)], "p2", "graph search", None, None)]),
            ("Vol-2", "2021", [("Ada",), ("Cy",)],
             [([("Ada",), ("Cy",), ("Cy",)], [("spark",)], "p3", "Streams", None, None),
              ([], None, "p4", None, None, None)]),
            ("Vol-3", None, [("Dee",)], []),
            ("Vol-4", "999", [], None),
        ],
        "volnr string, pubyear string, voleditors array<struct<name:string>>, "
        "papers array<struct<authors:array<struct<name:string>>, keywords:array<struct<name:string>>, "
        "url:string, title:string, pages:string, abstract:string>>",
    )
    docs = docs.select(
        "volnr", F.lit(None).cast("string").alias("title"), "pubyear",
        *[F.lit(None).cast("string").alias(c) for c in ("volacronym", "voltitle", "fulltitle", "loctime")],
        "voleditors", "papers", F.lit("2025-01-01 00:00:00").cast("timestamp").alias("fetched_at"),
    )
    return I.build_graph(docs)


def test_worked_example_scores(spark):
    g = _toy_graph(spark)
    rows = {(r.node1, r.node2): r.score for r in L.pair_scores(g, "Person", "commonNeighbors").collect()}
    assert rows == {("Person:Cy", "Person:Ada"): 3.0, ("Person:Bo", "Person:Ada"): 1.0,
                    ("Person:Cy", "Person:Bo"): 1.0}
    def one(alg):
        return L.pair_score(g, "Person:Ada", "Person:Cy", alg).first().score
    assert one("resourceAllocation") == pytest.approx(0.7)
    assert one("adamicAdar") == pytest.approx(2.064030, abs=1e-6)
    assert one("preferentialAttachment") == 16.0
    assert one("totalNeighbors") == 5.0
    assert L.pair_score(g, "Person:Ada", "Person:Nobody").count() == 0
    assert L.pair_score(g, "Person:Ada", "Person:Dee").first().score == 0.0


def test_bulk_all_pairs_measures(spark):
    g = _toy_graph(spark)
    ids = spark.createDataFrame([("Person:Ada",), ("Person:Dee",), ("Person:Bo",), ("Paper:p1",)], "node_id string")
    pa = {(r.node1, r.node2): r.score for r in L.bulk_scores(g, ids, "Person", "preferentialAttachment").collect()}
    # Dee shares no neighbour with anyone but still has a positive degree product.
    assert pa[("Person:Dee", "Person:Ada")] == 4.0 * 1.0
    assert set(pa) == {("Person:Dee", "Person:Ada"), ("Person:Dee", "Person:Bo"), ("Person:Bo", "Person:Ada")}
    cn = L.bulk_scores(g, ids, "Person", "commonNeighbors", threshold=0.0).collect()
    assert {(r.node1, r.node2) for r in cn} == {("Person:Bo", "Person:Ada")}


def test_salted_wedges_equal_plain(spark, sf001):
    g = J.load_graph(spark, sf001)
    nb = L.neighbours(g)
    plain = L.wedge_scores(nb, "Paper", hub_chunk=1 << 30)
    salted = L.wedge_scores(nb, "Paper", hub_chunk=7)
    assert plain.exceptAll(salted).count() == 0
    assert salted.exceptAll(plain).count() == 0


def test_all_pairs_grid(spark):
    ids = spark.range(0, 57).select(F.format_string("n%03d", "id").alias("node_id"))
    pairs = L.all_pairs(ids, chunk=5).collect()
    assert len(pairs) == 57 * 56 // 2
    assert len(set(pairs)) == len(pairs)
    assert all(p.node1 > p.node2 for p in pairs)
    assert math.isclose(len(pairs), 1596)


def test_pairs_sharing_several_are_counted_where_they_meet(spark):
    """Neighbours drawn at random, one of them common to all (made up for the test)."""
    rng = random.Random(4)
    around = {f"Paper:{i}": {"Keyword:all", *(f"Keyword:{rng.randrange(12)}" for _ in range(4))} for i in range(40)}
    rows = [(paper, keyword) for paper, keywords in around.items() for keyword in keywords]
    nb = spark.createDataFrame(rows, "node_id string, nbr_id string")
    for least in (1, 2, 3):
        pairs = L.pairs_sharing_several(nb, "Paper", least, hub_chunk=7)
        # No join looks pairs up again, which would shuffle all of them.
        assert "Join [node1" not in pairs._jdf.queryExecution().executedPlan().toString()
        expect = {(a, b, len(around[a] & around[b])) for a in around for b in around if a > b and len(around[a] & around[b]) >= least}
        found = [tuple(r) for r in pairs.collect()]
        assert len(found) == len(expect) and set(found) == expect
