"""Trends, emerging topics and similar authors against their SQL and stated laws."""

import math
import random

import pytest

from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.operators.ingest import build_graph
from scholarflow.operators.similar_authors import similar_authors
from scholarflow.plans import research_jobs as J

from .compare import assert_same

CASES = [
    (J.collaboration_by_year, J.COLLABORATION_BY_YEAR_SQL),
    (J.volume_emerging_topics, J.VOLUME_EMERGING_TOPICS_SQL),
    (J.similar_authors, J.SIMILAR_AUTHORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("prolific", [1, 30])
def test_topics_count_each_paper_once(spark, odd_dir, monkeypatch, prolific):
    """However many people are counted by group, papers that they share count once."""
    monkeypatch.setattr(J.T, "PROLIFIC", prolific)
    assert assert_same(J.volume_emerging_topics(spark, odd_dir), odd_dir, J.VOLUME_EMERGING_TOPICS_SQL) > 0


def test_new_ones_sum_to_all(spark, sf001):
    rows = J.collaboration_by_year(spark, sf001).orderBy("year").collect()
    assert (rows[0].new_authors, rows[0].new_pairs) == (rows[0].authors, rows[0].pairs)
    graph = J.load_graph(spark, sf001)
    dated = J.T.dated_papers(graph)
    wrote = graph.edges.where("rel_type = 'AUTHORED'").join(dated, graph.edges.dst_key == dated.paper)
    assert sum(r.new_authors for r in rows) == wrote.select("src_key").distinct().count()


def test_similar_authors_skip_without_loss(spark):
    """Groups of like authors, so that most lists are skipped; all made up for the test."""
    rng = random.Random(4)
    papers = []
    for i in range(500):
        field = i % 25
        words = {f"field {field} word {rng.randrange(6)}" for _ in range(3)} | ({"hot"} if rng.random() < 0.3 else set())
        people = {f"person {field} {rng.randrange(12)}" for _ in range(rng.randint(1, 3))}
        papers.append(([(p,) for p in sorted(people)], [(w,) for w in sorted(words)], f"u{i}", None, None, None))
    docs = spark.createDataFrame([("Vol-1", *[None] * 6, None, papers, None)], VOLUME_DOC_SCHEMA)
    found = similar_authors(build_graph(docs), k=4, group=40).collect()

    profile, wrote = {}, {}
    for people, words, url, *_ in papers:
        for (p,) in people:
            wrote.setdefault(p, set()).add(url)
            for (w,) in words:
                profile.setdefault(p, {}).setdefault(w, 0)
                profile[p][w] += 1
    expected = []
    for a, x in profile.items():
        near = []
        for b, y in profile.items():
            dot = sum(n * y.get(w, 0) for w, n in x.items())
            if a != b and dot and not wrote[a] & wrote[b]:
                near.append((-round(dot / math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values())), 6), b))
        expected += [(a, rank, b, -s) for rank, (s, b) in enumerate(sorted(near)[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_documents(spark):
    graph = build_graph(spark.createDataFrame([], VOLUME_DOC_SCHEMA))
    assert similar_authors(graph).count() == 0
    assert J.T.collaboration_by_year(graph).count() == J.T.volume_emerging_topics(graph).count() == 0
