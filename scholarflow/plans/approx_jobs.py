"""Approximate dashboard figures: distinct people, frequent keywords and the
spread of author productivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.model import AUTHORED, HAS_KEYWORD, PAPER, PERSON
from scholarflow.operators import ingest as I
from scholarflow.operators import sketches as S
from scholarflow.plans.graph_jobs import graph_sql, load_graph
from scholarflow.sources.tables import read_volume_docs_table


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of Person nodes (within 2%), straight from the pair
    rows: no de-duplicating shuffle of names is needed."""
    rows = I.edge_rows(I.accepted_documents(read_volume_docs_table(spark, data_dir)))
    names = rows.where(F.col("src_label") == PERSON).select(F.col("src_key").alias("name"))
    return S.approx_distinct(names, "name").select(F.col("estimate").alias("people_estimate"))


def approx_keyword_frequencies(
    spark: SparkSession, data_dir: str, support: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Keywords carried by at least ``support`` of the papers, with estimated
    paper counts off by at most ``tolerance`` x papers.

    The distinct HAS_KEYWORD edges feed Misra-Gries summaries sized so that
    the under-count is at most ``tolerance`` x papers; reporting the
    estimate plus that bound keeps every keyword at or above the support
    and none below support - tolerance.
    """
    g = load_graph(spark, data_dir)
    papers = g.nodes.where(F.col("label") == PAPER).count()
    edges = g.edges.where(F.col("rel_type") == HAS_KEYWORD).select(F.col("dst_key").alias("keyword"))
    k = S.counters_for(tolerance, edges.count(), papers)
    freq = S.frequent_items(edges, "keyword", k)
    reported = (F.col("est") + F.col("error")).cast("double")
    out = freq.select(F.col("item").alias("keyword"), reported.alias("paper_estimate")).where(
        F.col("paper_estimate") >= F.lit(support * papers)
    )
    return out


def approx_author_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of papers per author."""
    g = load_graph(spark, data_dir)
    counts = g.edges.where(F.col("rel_type") == AUTHORED).groupBy("src_key").agg(
        F.count(F.lit(1)).alias("paper_count")
    )
    return S.approx_quantiles(counts, "paper_count", (0.5, 0.9, 0.99))


KEYWORD_PAPER_COUNTS_SQL = graph_sql(
    """
SELECT dst_key AS keyword, count(*) AS papers,
       (SELECT count(*) FROM nodes WHERE label = 'Paper') AS total
FROM edges WHERE rel_type = 'HAS_KEYWORD' GROUP BY dst_key
"""
)
