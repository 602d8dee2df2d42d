"""Counts, rankings and search over the graph, as shown on a dashboard.

Every ranking has a total order (count, then name in byte order) so that a
cut by ``limit`` is well defined; Spark plans order-by + limit as a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.session import ensure_checkpoint_dir
from scholarflow.model import AUTHORED, CONTAINS, EDITED, HAS_KEYWORD, KEYWORD, PAPER, PERSON, VOLUME
from scholarflow.operators.ingest import PropertyGraph

SEARCH_LIMITS = (10, 25, 50, 100)


def dashboard_overview(graph: PropertyGraph) -> DataFrame:
    """One row: node counts per label, distinct edge counts per type,
    BELONGS_TO (never written, so 0) and papers per volume to one decimal.

    A single aggregation over the union of the two tables' type columns.
    """
    items = graph.nodes.select(F.col("label").alias("t")).unionByName(
        graph.edges.select(F.col("rel_type").alias("t"))
    )

    def n(value: str):
        return F.count(F.when(F.col("t") == value, 1)).cast("bigint")

    counts = items.agg(
        n(PAPER).alias("papers"),
        n(VOLUME).alias("volumes"),
        n(PERSON).alias("people"),
        n(KEYWORD).alias("keywords"),
        n(AUTHORED).alias("authored"),
        n(EDITED).alias("edited"),
        n(CONTAINS).alias("contains"),
        n(HAS_KEYWORD).alias("has_keyword"),
        n("BELONGS_TO").alias("belongs_to"),
    )
    avg = F.round(F.col("papers") / F.greatest(F.col("volumes"), F.lit(1)), 1).cast("double")
    return counts.withColumn("avg_papers_per_volume", avg)


def papers_by_year(graph: PropertyGraph) -> DataFrame:
    """Papers per distinct non-null year (as text), oldest first."""
    return (
        graph.nodes.where((F.col("label") == PAPER) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("paper_count"))
        .orderBy("year")
    )


def _person_counts(graph: PropertyGraph, rel_type: str, count_name: str) -> DataFrame:
    return (
        graph.edges.where(F.col("rel_type") == rel_type)
        .groupBy(F.col("src_key").alias("name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    )


def _ranked(counts: DataFrame, count_name: str) -> DataFrame:
    # A global rank needs one ordering of all rows: Spark range-partitions the
    # sort, but row_number over an unpartitioned window gathers one task.  The
    # ranking has one row per person, so we rank with a distributed sort and
    # a running count per range partition instead (see ``global_rank``).
    return global_rank(counts, [F.col(count_name).desc(), F.col("name").asc()], "rank")


def global_rank(df: DataFrame, order, rank_col: str) -> DataFrame:
    """1-based position of each row in a total order, computed distributed.

    The rows are range-partitioned and sorted by the order, and each notes its
    partition and place.  That copy is stored once in the shared folder; both
    the partitions' sizes and the result come from it, so they always agree.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # monotonically_increasing_id is (partition << 33) + place in the partition.
    placed = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    with_part = placed.withColumns(
        {"_part": F.shiftright("_id", 33), "_pos": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_id", "_part", "_pos", "_offset")
    )


def author_ranking(graph: PropertyGraph) -> DataFrame:
    """Every author with the number of distinct papers authored and its rank."""
    return _ranked(_person_counts(graph, AUTHORED, "paper_count"), "paper_count").select(
        "name", "paper_count", "rank"
    )


def top_authors(graph: PropertyGraph, n: int = 10) -> DataFrame:
    """The ``n`` most productive authors (a top-k, not a full sort)."""
    return (
        _person_counts(graph, AUTHORED, "paper_count")
        .orderBy(F.col("paper_count").desc(), F.col("name").asc())
        .limit(n)
    )


def top_editors(graph: PropertyGraph) -> DataFrame:
    """Every editor with the number of distinct volumes edited and its rank."""
    return _ranked(_person_counts(graph, EDITED, "volume_count"), "volume_count").select(
        "name", "volume_count", "rank"
    )


def paper_search(graph: PropertyGraph, term: str | None = None, n: int = 25) -> DataFrame:
    """Papers whose title contains ``term`` ignoring case, newest year first.

    Order: year descending as text with null years first, then url.  The
    first ``n`` hits (10, 25, 50 or 100) carry their sorted distinct author
    names; authors are joined only to the kept hits.
    """
    if n not in SEARCH_LIMITS:
        raise ValueError(f"n must be one of {SEARCH_LIMITS}")
    papers = graph.nodes.where(F.col("label") == PAPER).select(
        F.col("key").alias("url"), "title", "year", "abstract"
    )
    if term:
        papers = papers.where(F.lower(F.col("title")).contains(term.lower()))
    hits = papers.orderBy(F.col("year").desc_nulls_first(), F.col("url").asc()).limit(n)
    authors = (
        graph.edges.where(F.col("rel_type") == AUTHORED)
        .select(F.col("dst_key").alias("url"), F.col("src_key").alias("name"))
        .join(hits.select("url"), "url", "left_semi")
        .groupBy("url")
        .agg(F.array_sort(F.collect_set("name")).alias("authors"))
    )
    return hits.join(authors, "url", "left").select(
        "url",
        "title",
        "year",
        "abstract",
        F.coalesce(F.col("authors"), F.array().cast("array<string>")).alias("authors"),
    ).orderBy(F.col("year").desc_nulls_first(), F.col("url").asc())
