"""Jobs on how research develops: collaboration over time, emerging topics, and
authors with like interests.  Beside each is the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.operators import similar_authors as S
from scholarflow.operators import trends as T
from scholarflow.plans.graph_jobs import graph_sql, load_graph

_DATED = "dated AS (SELECT key AS paper, CAST(year AS INTEGER) AS year FROM pap WHERE regexp_full_match(year, '[0-9]{4}'))"


def collaboration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers, authors and co-author pairs of each year, and how many are new."""
    return T.collaboration_by_year(load_graph(spark, data_dir))


COLLABORATION_BY_YEAR_SQL = graph_sql(
    """
SELECT year, papers, coalesce(authors, 0) AS authors, coalesce(new_authors, 0) AS new_authors, coalesce(pairs, 0) AS pairs,
       coalesce(new_pairs, 0) AS new_pairs, coalesce(authorships, 0) / papers AS mean_authors
FROM (SELECT year, count(*) AS papers FROM dated GROUP BY year)
LEFT JOIN (SELECT year, count(*) AS authorships, count(DISTINCT name) AS authors FROM wrote GROUP BY year) USING (year)
LEFT JOIN (SELECT year, count(*) AS new_authors FROM (SELECT name, min(year) AS year FROM wrote GROUP BY name) GROUP BY year) USING (year)
LEFT JOIN (SELECT year, count(DISTINCT (a, b)) AS pairs FROM together GROUP BY year) USING (year)
LEFT JOIN (SELECT year, count(*) AS new_pairs FROM (SELECT a, b, min(year) AS year FROM together GROUP BY a, b) GROUP BY year) USING (year)
""",
    _DATED
    + """,
wrote AS (SELECT src_key AS name, paper, year FROM edges JOIN dated ON dst_key = paper WHERE rel_type = 'AUTHORED'),
together AS (SELECT x.year, x.name AS a, y.name AS b FROM wrote x JOIN wrote y ON x.paper = y.paper AND x.name < y.name)
""",
)


def volume_emerging_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing keywords that a volume lacks but its people already write about."""
    return T.volume_emerging_topics(load_graph(spark, data_dir))


VOLUME_EMERGING_TOPICS_SQL = graph_sql(
    """
SELECT c.volnr, c.keyword, growth, count(DISTINCT c.paper) AS score
FROM (
  SELECT p.volnr, w.paper, t.keyword FROM people p JOIN wrote w USING (name) JOIN tagged t ON t.paper = w.paper
) c JOIN rising USING (keyword)
WHERE NOT EXISTS (SELECT 1 FROM holds h WHERE h.volnr = c.volnr AND h.paper = c.paper)
  AND NOT EXISTS (SELECT 1 FROM holds h JOIN tagged t ON t.paper = h.paper WHERE h.volnr = c.volnr AND t.keyword = c.keyword)
GROUP BY ALL HAVING score > 1
""",
    _DATED
    + """,
holds AS (SELECT src_key AS volnr, dst_key AS paper FROM edges WHERE rel_type = 'CONTAINS'),
wrote AS (SELECT src_key AS name, dst_key AS paper FROM edges WHERE rel_type = 'AUTHORED'),
tagged AS (SELECT src_key AS paper, dst_key AS keyword FROM edges WHERE rel_type = 'HAS_KEYWORD'),
people AS (
  SELECT src_key AS name, dst_key AS volnr FROM edges WHERE rel_type = 'EDITED'
  UNION SELECT name, volnr FROM wrote JOIN holds USING (paper)
),
periods AS (SELECT paper, (SELECT max(year) FROM dated) - year AS age FROM dated),
sizes AS (SELECT count(*) FILTER (age < 3) AS recent, count(*) FILTER (age BETWEEN 3 AND 5) AS earlier FROM periods),
rising AS (
  SELECT keyword, coalesce(now / nullif(recent, 0), 0) - coalesce(past / nullif(earlier, 0), 0) AS growth FROM (
    SELECT keyword, count(*) FILTER (age < 3) AS now, count(*) FILTER (age BETWEEN 3 AND 5) AS past FROM tagged JOIN periods USING (paper) GROUP BY keyword
  ), sizes WHERE growth > 0
)
""",
)


def similar_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each author the ``k`` closest by keywords whom they haven't written with."""
    return S.similar_authors(load_graph(spark, data_dir), k)


SIMILAR_AUTHORS_SQL = graph_sql(
    """
SELECT a AS name, CAST(rank AS INTEGER) AS rank, b AS similar_name, similarity FROM (
  SELECT a, b, similarity, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM (
    SELECT x.name AS a, y.name AS b, round(sum(x.n * y.n) / sqrt(any_value(p.total) * any_value(q.total)), 6) AS similarity
    FROM profiles x JOIN profiles y ON x.keyword = y.keyword AND x.name <> y.name
    JOIN lengths p ON p.name = x.name JOIN lengths q ON q.name = y.name
    GROUP BY x.name, y.name
  ) s WHERE similarity > 0 AND NOT EXISTS (SELECT 1 FROM wrote v JOIN wrote w USING (paper) WHERE v.name = s.a AND w.name = s.b)
) WHERE rank <= 10
""",
    """
wrote AS (SELECT src_key AS name, dst_key AS paper FROM edges WHERE rel_type = 'AUTHORED'),
profiles AS (
  SELECT name, e.dst_key AS keyword, count(*) AS n FROM wrote JOIN edges e ON e.src_key = paper AND e.rel_type = 'HAS_KEYWORD' GROUP BY ALL
),
lengths AS (SELECT name, sum(n * n) AS total FROM profiles GROUP BY name)
""",
)
