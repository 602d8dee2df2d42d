"""Graph loading, node tables, reports and views, each against its SQL statement."""

import pytest

from scholarflow.plans import graph_jobs as J

from .compare import assert_same

CASES = [
    (J.ingest_volume_graph, J.INGEST_VOLUME_GRAPH_SQL, False),
    (J.volume_nodes, J.VOLUME_NODES_SQL, False),
    (J.paper_nodes, J.PAPER_NODES_SQL, False),
    (J.person_nodes, J.PERSON_NODES_SQL, False),
    (J.keyword_nodes, J.KEYWORD_NODES_SQL, False),
    (J.quarantine_volume_docs, J.QUARANTINE_VOLUME_DOCS_SQL, False),
    (J.first_volumes, J.FIRST_VOLUMES_SQL, True),
    (J.relation_row_counts, J.RELATION_ROW_COUNTS_SQL, False),
    (J.node_types, J.NODE_TYPES_SQL, False),
    (J.relationship_types, J.RELATIONSHIP_TYPES_SQL, False),
    (J.graph_stats, J.GRAPH_STATS_SQL, False),
    (J.dashboard_overview, J.DASHBOARD_OVERVIEW_SQL, False),
    (J.papers_by_year, J.PAPERS_BY_YEAR_SQL, True),
    (J.top_authors, J.TOP_AUTHORS_SQL, True),
    (J.author_ranking, J.AUTHOR_RANKING_SQL, False),
    (J.top_editors, J.TOP_EDITORS_SQL, False),
    (J.paper_search, J.PAPER_SEARCH_SQL, False),
    (J.project_graph_edges, J.PROJECT_GRAPH_EDGES_SQL, False),
    (J.project_graph_full, J.PROJECT_GRAPH_FULL_SQL, False),
    (J.ego_network, J.EGO_NETWORK_SQL, False),
    (J.ego_elements_nodes, J.EGO_ELEMENTS_NODES_SQL, False),
    (J.ego_elements_edges, J.EGO_ELEMENTS_EDGES_SQL, False),
    (J.induced_subgraph, J.INDUCED_SUBGRAPH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered, tmp_path):
    data_dir = request.getfixturevalue(which)
    if job is J.ingest_volume_graph:
        df = job(spark, data_dir, store_root=str(tmp_path / "store"))
    else:
        df = job(spark, data_dir)
    assert_same(df, data_dir, sql, ordered=ordered)
