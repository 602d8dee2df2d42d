"""Approximate figures against exact counts and their stated guarantees."""

import math

import pytest

from scholarflow.plans import approx_jobs as J
from scholarflow.plans import graph_jobs as GJ

from .compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_people_within_two_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = GJ.person_nodes(spark, d).count()
    est = J.approx_distinct_people(spark, d).first().people_estimate
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_keyword_frequency_guarantees(spark, request, which):
    d = request.getfixturevalue(which)
    _, rows = duckdb_rows(d, J.KEYWORD_PAPER_COUNTS_SQL)
    exact = {k: n for k, n, _ in rows}
    p = rows[0][2] if rows else 0
    got = {r.keyword: r.paper_estimate for r in J.approx_keyword_frequencies(spark, d).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * p} <= set(got)
    assert all(exact[k] >= 0.009 * p for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * p + 1e-9 for k in got)


def test_small_summaries_keep_the_guarantee(spark, sf001):
    # Few counters force the summaries to prune; the bound must still hold.
    from scholarflow.operators import sketches as S
    g = GJ.load_graph(spark, sf001)
    kw = g.edges.where("rel_type = 'HAS_KEYWORD'").selectExpr("dst_key as keyword").repartition(4)
    exact = {r.keyword: r["count"] for r in kw.groupBy("keyword").count().collect()}
    rows = S.frequent_items(kw, "keyword", 5).collect()
    err = rows[0].error if rows else 0
    for r in rows:
        assert exact[r.item] - err - 1e-9 <= r.est <= exact[r.item]
    for k, n in exact.items():
        if n > err:
            assert k in {r.item for r in rows}


def test_quantiles_rank_error(spark, sf001):
    counts = sorted(r.paper_count for r in GJ.author_ranking(spark, sf001).collect())
    n = len(counts)
    got = {r.q: r.value for r in J.approx_author_output_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
