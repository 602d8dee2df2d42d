"""Jobs over the graph of the volume documents: loading, node tables, reports,
projections and neighbourhood views.

Each job takes ``(spark, data_dir, ...)``, reads ``volume_docs`` from the
folder and returns a lazy DataFrame.  Beside each job is the SQL (DuckDB
dialect, over a view ``volume_docs``) that states the same result; the test
suite compares the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scholarflow.model import KEYWORD, PAPER, PERSON, VOLUME, VOLUME_PROPERTIES
from scholarflow.operators import graph as G
from scholarflow.operators import ingest as I
from scholarflow.operators import reports as R
from scholarflow.session import scratch_path
from scholarflow.sources.graph_store import GraphStore
from scholarflow.sources.tables import input_key, read_volume_docs_table, table_path

log = logging.getLogger(__name__)


def load_graph(spark: SparkSession, data_dir: str) -> I.PropertyGraph:
    """The graph of all documents in ``data_dir``, materialised once.

    The node and edge tables are built with Spark and written to a store in
    the shared folder that belongs to this state of the input; later jobs over
    the same input read them back (partition pruning by label and relationship
    type) instead of rebuilding the graph inside every plan that uses it.
    """
    key = input_key(spark, table_path(data_dir, "volume_docs"))
    store = GraphStore(spark, scratch_path(spark, "graph-cache", key))
    graph = store.load()
    if graph is None:
        graph = store.upsert(I.build_graph(read_volume_docs_table(spark, data_dir)))
    return graph


def default_store_root(spark: SparkSession, data_dir: str, *tables: str, parameters: object = None) -> str:
    """A store of its own for each state of the input tables and each setting."""
    key = input_key(spark, *(table_path(data_dir, t) for t in tables), parameters=parameters)
    return scratch_path(spark, "graph-store", key)


# --------------------------------------------------------------------------
# Shared SQL: the graph of volume_docs as common table expressions.
# --------------------------------------------------------------------------

GRAPH_CTES = """
acc AS (
  SELECT * FROM volume_docs WHERE volnr IS NOT NULL AND volnr <> ''
),
pe AS (
  SELECT volnr, pubyear, fetched_at, unnest(papers) AS p FROM acc
),
pu AS (
  SELECT volnr, pubyear, fetched_at, p.url AS url, p.title AS title, p.pages AS pages,
         p.abstract AS abstract, p.authors AS authors, p.keywords AS keywords
  FROM pe WHERE p.url IS NOT NULL
),
pair_rows AS (
  SELECT 'CONTAINS' AS rel_type, 'Volume' AS src_label, volnr AS src_key, 'Paper' AS dst_label, url AS dst_key FROM pu
  UNION ALL
  SELECT 'EDITED', 'Person', e.name, 'Volume', volnr
  FROM (SELECT volnr, unnest(voleditors) AS e FROM acc) WHERE e.name IS NOT NULL
  UNION ALL
  SELECT 'AUTHORED', 'Person', a.name, 'Paper', url
  FROM (SELECT url, unnest(authors) AS a FROM pu) WHERE a.name IS NOT NULL
  UNION ALL
  SELECT 'HAS_KEYWORD', 'Paper', url, 'Keyword', k.name
  FROM (SELECT url, unnest(keywords) AS k FROM pu) WHERE k.name IS NOT NULL
),
edges AS (
  SELECT DISTINCT rel_type, src_label, src_key, dst_label, dst_key,
         src_label || ':' || src_key AS src_id, dst_label || ':' || dst_key AS dst_id
  FROM pair_rows
),
vol AS (
  SELECT volnr AS key, title, pubyear, volacronym, voltitle, fulltitle, loctime FROM (
    SELECT *, row_number() OVER (PARTITION BY volnr ORDER BY fetched_at DESC, title DESC NULLS LAST,
      pubyear DESC NULLS LAST, volacronym DESC NULLS LAST, voltitle DESC NULLS LAST,
      fulltitle DESC NULLS LAST, loctime DESC NULLS LAST) AS rn
    FROM acc
    WHERE len(list_filter(coalesce(papers, []), lambda x: x.url IS NOT NULL)) > 0
       OR len(list_filter(coalesce(voleditors, []), lambda x: x.name IS NOT NULL)) > 0
  ) WHERE rn = 1
),
pap AS (
  SELECT url AS key, title, pages, abstract, pubyear AS year FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, title DESC NULLS LAST,
      pages DESC NULLS LAST, abstract DESC NULLS LAST, pubyear DESC NULLS LAST) AS rn
    FROM pu
  ) WHERE rn = 1
),
nodes AS (
  SELECT 'Volume' AS label, key, 'Volume:' || key AS node_id, title FROM vol
  UNION ALL SELECT 'Paper', key, 'Paper:' || key, title FROM pap
  UNION ALL SELECT DISTINCT 'Person', src_key, 'Person:' || src_key, NULL FROM edges WHERE src_label = 'Person'
  UNION ALL SELECT DISTINCT 'Keyword', dst_key, 'Keyword:' || dst_key, NULL FROM edges WHERE dst_label = 'Keyword'
)
"""


def graph_sql(body: str, extra_ctes: str = "") -> str:
    """A query over the graph CTEs (``edges``, ``nodes``, ``vol``, ``pap``...)."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {GRAPH_CTES}{extra}\n{body}"


# --------------------------------------------------------------------------
# Loading.
# --------------------------------------------------------------------------


def ingest_volume_graph(
    spark: SparkSession, data_dir: str, store_root: str | None = None, limit: int = 0
) -> DataFrame:
    """Load the volume documents into the node and edge store; return its edges.

    Documents with a null or empty volnr are quarantined (written beside the
    graph); the pair rows per relation are counted while the edge table
    is written and logged.  ``limit > 0`` loads only the first documents in
    (volnr, fetched_at) order.  Loading the same table again leaves the graph
    unchanged.  Without ``store_root`` the graph holds this load alone; a store
    given by path keeps what other tables brought.
    """
    docs = read_volume_docs_table(spark, data_dir)
    if limit > 0:
        docs = I.first_volumes(docs, limit)
    root = store_root or default_store_root(spark, data_dir, "volume_docs", parameters=limit)
    return upsert_documents(spark, docs, root, source=f"{table_path(data_dir, 'volume_docs')}|{limit}")


def upsert_documents(
    spark: SparkSession, docs: DataFrame, store_root: str, source: str, rejects: DataFrame | None = None
) -> DataFrame:
    """Upsert the graph of ``docs`` into a store; return the edges it now holds.

    What the graph can't use is written beside it, with ``rejects`` if given
    (volnr, paper_pos, reason, fetched_at).
    """
    observation = Observation("relation_pair_rows")
    quarantined = I.quarantine(docs)
    if rejects is not None:
        quarantined = quarantined.unionByName(rejects)
    stored = GraphStore(spark, store_root).upsert(I.build_graph(docs, observation=observation), source, quarantined)
    if not stored.edges.isEmpty():  # nothing is counted where nothing is written
        log.info("pair rows per relation: %s", observation.get)
    return stored.edges.select("rel_type", "src_key", "dst_key")


INGEST_VOLUME_GRAPH_SQL = graph_sql("SELECT rel_type, src_key, dst_key FROM edges")


def volume_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume nodes with the properties of their latest usable document."""
    g = load_graph(spark, data_dir)
    return g.nodes.where(F.col("label") == VOLUME).select(
        "node_id", F.col("key").alias("volnr"), *VOLUME_PROPERTIES
    )


VOLUME_NODES_SQL = graph_sql(
    "SELECT 'Volume:' || key AS node_id, key AS volnr, title, pubyear, volacronym, voltitle, fulltitle, loctime FROM vol"
)


def paper_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper nodes with title, pages, abstract and year of their latest listing."""
    g = load_graph(spark, data_dir)
    return g.nodes.where(F.col("label") == PAPER).select(
        "node_id", F.col("key").alias("url"), "title", "pages", "abstract", "year"
    )


PAPER_NODES_SQL = graph_sql(
    "SELECT 'Paper:' || key AS node_id, key AS url, title, pages, abstract, year FROM pap"
)


def person_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per distinct author or editor name."""
    g = load_graph(spark, data_dir)
    return g.nodes.where(F.col("label") == PERSON).select("node_id", F.col("key").alias("name"))


PERSON_NODES_SQL = graph_sql("SELECT node_id, key AS name FROM nodes WHERE label = 'Person'")


def keyword_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per distinct keyword of a usable paper."""
    g = load_graph(spark, data_dir)
    return g.nodes.where(F.col("label") == KEYWORD).select("node_id", F.col("key").alias("name"))


KEYWORD_NODES_SQL = graph_sql("SELECT node_id, key AS name FROM nodes WHERE label = 'Keyword'")


def quarantine_volume_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and paper entries the graph cannot use, with a reason."""
    return I.quarantine(read_volume_docs_table(spark, data_dir))


QUARANTINE_VOLUME_DOCS_SQL = """
WITH acc AS (SELECT * FROM volume_docs WHERE volnr IS NOT NULL AND volnr <> '')
SELECT volnr, CAST(NULL AS INTEGER) AS paper_pos, 'no_volnr' AS reason, fetched_at
FROM volume_docs WHERE volnr IS NULL OR volnr = ''
UNION ALL
SELECT volnr, CAST(pos AS INTEGER), 'no_url', fetched_at FROM (
  SELECT volnr, fetched_at, unnest(papers) AS p, generate_subscripts(papers, 1) AS pos FROM acc
) WHERE p IS NULL OR p.url IS NULL
UNION ALL
SELECT volnr, CAST(NULL AS INTEGER), 'no_content', fetched_at FROM acc
WHERE len(list_filter(coalesce(papers, []), lambda x: x.url IS NOT NULL)) = 0
  AND len(list_filter(coalesce(voleditors, []), lambda x: x.name IS NOT NULL)) = 0
"""


def first_volumes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` documents for a trial load (n <= 0: all)."""
    return I.first_volumes(read_volume_docs_table(spark, data_dir), n).select("volnr", "fetched_at")


FIRST_VOLUMES_SQL = """
SELECT volnr, fetched_at FROM volume_docs
ORDER BY volnr ASC NULLS LAST, fetched_at ASC NULLS LAST LIMIT 5
"""


def relation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows per relation before duplicates merge."""
    return I.relation_row_counts(read_volume_docs_table(spark, data_dir))


RELATION_ROW_COUNTS_SQL = """
WITH counts AS (
  SELECT * FROM (
    SELECT 'CONTAINS' AS rel_type FROM (SELECT unnest(papers) AS p FROM volume_docs WHERE volnr <> '') WHERE p.url IS NOT NULL
    UNION ALL
    SELECT 'EDITED' FROM (SELECT unnest(voleditors) AS e FROM volume_docs WHERE volnr <> '') WHERE e.name IS NOT NULL
    UNION ALL
    SELECT 'AUTHORED' FROM (
      SELECT unnest(p.authors) AS a FROM (SELECT unnest(papers) AS p FROM volume_docs WHERE volnr <> '') WHERE p.url IS NOT NULL
    ) WHERE a.name IS NOT NULL
    UNION ALL
    SELECT 'HAS_KEYWORD' FROM (
      SELECT unnest(p.keywords) AS k FROM (SELECT unnest(papers) AS p FROM volume_docs WHERE volnr <> '') WHERE p.url IS NOT NULL
    ) WHERE k.name IS NOT NULL
  )
)
SELECT t.rel_type, CAST(count(c.rel_type) AS BIGINT) AS row_count
FROM (VALUES ('CONTAINS'), ('EDITED'), ('AUTHORED'), ('HAS_KEYWORD')) AS t(rel_type)
LEFT JOIN counts c ON c.rel_type = t.rel_type
GROUP BY t.rel_type
"""


# --------------------------------------------------------------------------
# Catalogue and reports.
# --------------------------------------------------------------------------


def node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_types(load_graph(spark, data_dir))


NODE_TYPES_SQL = graph_sql("SELECT DISTINCT label FROM nodes")


def relationship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.relationship_types(load_graph(spark, data_dir))


RELATIONSHIP_TYPES_SQL = graph_sql("SELECT DISTINCT rel_type FROM edges")


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.graph_stats(load_graph(spark, data_dir))


GRAPH_STATS_SQL = graph_sql(
    """
SELECT projection, node_count, relationship_count, node_count > 0 AND relationship_count > 0 AS valid FROM (
  SELECT 'default' AS projection,
         (SELECT count(*) FROM nodes WHERE label IN ('Keyword', 'Paper', 'Volume')) AS node_count,
         (SELECT 2 * count(*) FROM edges WHERE rel_type IN ('HAS_KEYWORD', 'CONTAINS')) AS relationship_count
  UNION ALL
  SELECT 'full', (SELECT count(*) FROM nodes), (SELECT 2 * count(*) FROM edges)
)
"""
)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dashboard_overview(load_graph(spark, data_dir))


DASHBOARD_OVERVIEW_SQL = graph_sql(
    """
SELECT papers, volumes, people, keywords, authored, edited, "contains", has_keyword, belongs_to,
       round(papers / greatest(volumes, 1), 1) AS avg_papers_per_volume
FROM (
  SELECT
    (SELECT count(*) FROM nodes WHERE label = 'Paper') AS papers,
    (SELECT count(*) FROM nodes WHERE label = 'Volume') AS volumes,
    (SELECT count(*) FROM nodes WHERE label = 'Person') AS people,
    (SELECT count(*) FROM nodes WHERE label = 'Keyword') AS keywords,
    (SELECT count(*) FROM edges WHERE rel_type = 'AUTHORED') AS authored,
    (SELECT count(*) FROM edges WHERE rel_type = 'EDITED') AS edited,
    (SELECT count(*) FROM edges WHERE rel_type = 'CONTAINS') AS "contains",
    (SELECT count(*) FROM edges WHERE rel_type = 'HAS_KEYWORD') AS has_keyword,
    CAST(0 AS BIGINT) AS belongs_to
)
"""
)


def papers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.papers_by_year(load_graph(spark, data_dir))


PAPERS_BY_YEAR_SQL = graph_sql(
    "SELECT year, count(*) AS paper_count FROM pap WHERE year IS NOT NULL GROUP BY year ORDER BY year"
)


def top_authors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_authors(load_graph(spark, data_dir), n)


TOP_AUTHORS_SQL = graph_sql(
    """
SELECT src_key AS name, count(*) AS paper_count FROM edges WHERE rel_type = 'AUTHORED'
GROUP BY src_key ORDER BY paper_count DESC, name ASC LIMIT 10
"""
)


def author_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_ranking(load_graph(spark, data_dir))


AUTHOR_RANKING_SQL = graph_sql(
    """
SELECT name, paper_count, row_number() OVER (ORDER BY paper_count DESC, name ASC) AS rank FROM (
  SELECT src_key AS name, count(*) AS paper_count FROM edges WHERE rel_type = 'AUTHORED' GROUP BY src_key
)
"""
)


def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_editors(load_graph(spark, data_dir))


TOP_EDITORS_SQL = graph_sql(
    """
SELECT name, volume_count, row_number() OVER (ORDER BY volume_count DESC, name ASC) AS rank FROM (
  SELECT src_key AS name, count(*) AS volume_count FROM edges WHERE rel_type = 'EDITED' GROUP BY src_key
)
"""
)


def paper_search(
    spark: SparkSession, data_dir: str, term: str | None = "graph", n: int = 25
) -> DataFrame:
    """Title search ignoring case, newest year first, first ``n`` hits."""
    return R.paper_search(load_graph(spark, data_dir), term, n)


PAPER_SEARCH_SQL = graph_sql(
    """
SELECT h.url, h.title, h.year, h.abstract,
       coalesce((SELECT list_sort(list(DISTINCT e.src_key)) FROM edges e
                 WHERE e.rel_type = 'AUTHORED' AND e.dst_key = h.url), []) AS authors
FROM (
  SELECT key AS url, title, year, abstract FROM pap
  WHERE contains(lower(title), lower('graph'))
  ORDER BY year DESC NULLS FIRST, url ASC LIMIT 25
) h
"""
)


# --------------------------------------------------------------------------
# Projections and neighbourhoods.
# --------------------------------------------------------------------------


def project_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default undirected projection: keywords, papers, volumes."""
    p = G.default_projection(load_graph(spark, data_dir))
    return p.select("src_id", "dst_id", "weight")


PROJECT_GRAPH_EDGES_SQL = graph_sql(
    """
SELECT src_id, dst_id, 1.0 AS weight FROM edges WHERE rel_type IN ('HAS_KEYWORD', 'CONTAINS')
UNION ALL
SELECT dst_id, src_id, 1.0 FROM edges WHERE rel_type IN ('HAS_KEYWORD', 'CONTAINS')
"""
)


def project_graph_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full undirected projection: all labels and relationship types."""
    p = G.full_projection(load_graph(spark, data_dir))
    return p.select("src_id", "dst_id", "weight")


PROJECT_GRAPH_FULL_SQL = graph_sql(
    """
SELECT src_id, dst_id, 1.0 AS weight FROM edges
UNION ALL
SELECT dst_id, src_id, 1.0 FROM edges
"""
)


def focus_node(graph: I.PropertyGraph) -> str | None:
    """A node to centre a view on: the most productive author.

    One row reaches the driver (a top-1), nothing else.
    """
    row = R.top_authors(graph, 1).first()
    return f"{PERSON}:{row['name']}" if row else None


FOCUS_CTE = """
focus AS (
  SELECT 'Person:' || src_key AS x FROM edges WHERE rel_type = 'AUTHORED'
  GROUP BY src_key ORDER BY count(*) DESC, src_key ASC LIMIT 1
)
"""


def ego_network(
    spark: SparkSession, data_dir: str, node: str | None = None, limit: int = 50
) -> DataFrame:
    """Edges touching ``node`` (default: the most productive author), first ``limit``."""
    g = load_graph(spark, data_dir)
    x = node or focus_node(g)
    return G.ego_network(g, x or "", limit)


EGO_CTE = (
    FOCUS_CTE
    + """,
ego AS (
  SELECT rel_type, src_id, dst_id FROM edges, focus WHERE src_id = x OR dst_id = x
  ORDER BY rel_type, src_id, dst_id LIMIT 50
)
"""
)

EGO_NETWORK_SQL = graph_sql("SELECT rel_type, src_id, dst_id FROM ego", EGO_CTE)


def ego_elements_nodes(
    spark: SparkSession, data_dir: str, node: str | None = None, limit: int = 50
) -> DataFrame:
    """Display nodes of the ego network: each end once, with a caption."""
    g = load_graph(spark, data_dir)
    x = node or focus_node(g)
    return G.element_nodes(g, G.ego_network(g, x or "", limit))


EGO_ELEMENTS_NODES_SQL = graph_sql(
    """
SELECT e.node_id, n.label, n.key,
       CASE WHEN n.label = 'Paper' THEN n.title ELSE n.key END AS caption
FROM (SELECT src_id AS node_id FROM ego UNION SELECT dst_id FROM ego) e
JOIN nodes n ON n.node_id = e.node_id
""",
    EGO_CTE,
)


def ego_elements_edges(
    spark: SparkSession, data_dir: str, node: str | None = None, limit: int = 50
) -> DataFrame:
    """Display edges of the ego network."""
    g = load_graph(spark, data_dir)
    x = node or focus_node(g)
    return G.element_edges(G.ego_network(g, x or "", limit))


EGO_ELEMENTS_EDGES_SQL = graph_sql(
    """
SELECT rel_type || ':' || src_id || '->' || dst_id AS edge_id, rel_type AS label,
       src_id AS source, dst_id AS target FROM ego
""",
    EGO_CTE,
)


def neighbourhood_ids(graph: I.PropertyGraph, node: str) -> DataFrame:
    """``node`` and all its neighbours, as a DataFrame of node ids."""
    nb = G.mirrored(graph.edges).where(F.col("src_id") == node).select(F.col("dst_id").alias("node_id"))
    return nb.unionByName(nb.sparkSession.range(1).select(F.lit(node).alias("node_id")))


def induced_subgraph(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None
) -> DataFrame:
    """Stored edges with both ends in ``ids`` (default: the focus node and
    its neighbours)."""
    g = load_graph(spark, data_dir)
    if ids is None:
        x = focus_node(g)
        ids = neighbourhood_ids(g, x) if x else spark.range(0).select(F.lit("").alias("node_id"))
    return G.induced_subgraph(g, ids)


INDUCED_SUBGRAPH_SQL = graph_sql(
    """
SELECT rel_type, src_id, dst_id FROM edges
WHERE src_id IN (SELECT id FROM s) AND dst_id IN (SELECT id FROM s)
""",
    FOCUS_CTE
    + """,
s AS (
  SELECT x AS id FROM focus
  UNION SELECT dst_id FROM edges, focus WHERE src_id = x
  UNION SELECT src_id FROM edges, focus WHERE dst_id = x
)
""",
)
