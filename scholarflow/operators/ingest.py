"""From nested volume documents to a property graph of node and edge tables.

A document is accepted when its ``volnr`` is neither null nor empty.  Over all
accepted documents the graph has four relations::

    CONTAINS     Volume -> Paper     every paper with a url
    EDITED       Person -> Volume    every editor with a name
    AUTHORED     Person -> Paper     every author with a name, of a paper with a url
    HAS_KEYWORD  Paper  -> Keyword   every keyword with a name, of a paper with a url

Keys compare byte for byte; the empty string is a valid name.  Nodes are the
ends of these edges.  Volume and Paper properties come from the latest
document (by ``fetched_at``) that supplies them; the choice is a ``max`` over
``struct(version, properties...)`` so it is deterministic, associative and
commutative -- the same reduction merges a new batch into a stored graph, and
loading twice equals loading once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scholarflow.model import (
    AUTHORED,
    CONTAINS,
    EDITED,
    HAS_KEYWORD,
    KEYWORD,
    NODE_COLUMNS,
    PAPER,
    PERSON,
    REL_TYPES,
    VOLUME,
    VOLUME_PROPERTIES,
)


def node_id(label: str | Column, key: str | Column) -> Column:
    label_col = F.lit(label) if isinstance(label, str) else label
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(label_col, F.lit(":"), key_col)


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Documents the graph can use at all: volnr neither null nor ''."""
    return docs.where(F.col("volnr").isNotNull() & (F.col("volnr") != ""))


def first_volumes(docs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` documents by (volnr in byte order, nulls last; fetched_at).

    ``n <= 0`` keeps every document.  The order is total up to identical rows,
    so the cut is well defined; Spark plans it as a top-k, not a full sort.
    """
    ordered = docs.orderBy(F.col("volnr").asc_nulls_last(), F.col("fetched_at").asc_nulls_last())
    return ordered.limit(n) if n > 0 else ordered


def paper_entries(accepted: DataFrame) -> DataFrame:
    """One row per papers element of an accepted document (null urls included).

    ``paper_pos`` is the 1-based position of the element in its document.
    """
    return accepted.select(
        "volnr",
        "pubyear",
        "fetched_at",
        F.posexplode("papers").alias("pos0", "paper"),
    ).select(
        "volnr",
        "pubyear",
        "fetched_at",
        (F.col("pos0") + 1).alias("paper_pos"),
        F.col("paper.url").alias("url"),
        F.col("paper.title").alias("title"),
        F.col("paper.pages").alias("pages"),
        F.col("paper.abstract").alias("abstract"),
        F.col("paper.authors").alias("authors"),
        F.col("paper.keywords").alias("keywords"),
    )


def _usable_papers(accepted: DataFrame) -> DataFrame:
    return paper_entries(accepted).where(F.col("url").isNotNull())


def edge_rows(accepted: DataFrame) -> DataFrame:
    """Pair rows of the four relations before duplicates merge.

    Columns: rel_type, src_label, src_key, dst_label, dst_key.
    """
    papers = _usable_papers(accepted).select("volnr", "url", "authors", "keywords")
    contains = papers.select(
        F.lit(CONTAINS).alias("rel_type"),
        F.lit(VOLUME).alias("src_label"),
        F.col("volnr").alias("src_key"),
        F.lit(PAPER).alias("dst_label"),
        F.col("url").alias("dst_key"),
    )
    authored = (
        papers.select("url", F.explode("authors").alias("a"))
        .where(F.col("a.name").isNotNull())
        .select(
            F.lit(AUTHORED).alias("rel_type"),
            F.lit(PERSON).alias("src_label"),
            F.col("a.name").alias("src_key"),
            F.lit(PAPER).alias("dst_label"),
            F.col("url").alias("dst_key"),
        )
    )
    has_keyword = (
        papers.select("url", F.explode("keywords").alias("k"))
        .where(F.col("k.name").isNotNull())
        .select(
            F.lit(HAS_KEYWORD).alias("rel_type"),
            F.lit(PAPER).alias("src_label"),
            F.col("url").alias("src_key"),
            F.lit(KEYWORD).alias("dst_label"),
            F.col("k.name").alias("dst_key"),
        )
    )
    edited = (
        accepted.select("volnr", F.explode("voleditors").alias("e"))
        .where(F.col("e.name").isNotNull())
        .select(
            F.lit(EDITED).alias("rel_type"),
            F.lit(PERSON).alias("src_label"),
            F.col("e.name").alias("src_key"),
            F.lit(VOLUME).alias("dst_label"),
            F.col("volnr").alias("dst_key"),
        )
    )
    return contains.unionByName(edited).unionByName(authored).unionByName(has_keyword)


def with_edge_ids(edges: DataFrame) -> DataFrame:
    return edges.withColumn("src_id", node_id(F.col("src_label"), "src_key")).withColumn(
        "dst_id", node_id(F.col("dst_label"), "dst_key")
    )


def distinct_edges(rows: DataFrame) -> DataFrame:
    """One row per distinct edge, with node ids."""
    return with_edge_ids(
        rows.select("rel_type", "src_label", "src_key", "dst_label", "dst_key").distinct()
    )


def _empty_props(*names: str) -> list[Column]:
    return [F.lit(None).cast("string").alias(n) for n in names]


def node_candidates(accepted: DataFrame) -> DataFrame:
    """Candidate node rows, several per node, each with its version.

    Reduced by :func:`reduce_nodes`.  Volume candidates come only from usable
    documents (a paper with a url or an editor with a name); Paper candidates
    from every listing of the url; Person and Keyword have no properties.
    """
    usable_doc = F.exists(F.coalesce(F.col("papers"), F.array()), lambda p: p["url"].isNotNull()) | F.exists(
        F.coalesce(F.col("voleditors"), F.array()), lambda e: e["name"].isNotNull()
    )
    volumes = accepted.where(usable_doc).select(
        F.lit(VOLUME).alias("label"),
        F.col("volnr").alias("key"),
        *[F.col(c) for c in VOLUME_PROPERTIES],
        *_empty_props("pages", "abstract", "year"),
        F.col("fetched_at").alias("version"),
    )
    papers = _usable_papers(accepted).select(
        F.lit(PAPER).alias("label"),
        F.col("url").alias("key"),
        F.col("title"),
        *_empty_props("pubyear", "volacronym", "voltitle", "fulltitle", "loctime"),
        F.col("pages"),
        F.col("abstract"),
        F.col("pubyear").alias("year"),
        F.col("fetched_at").alias("version"),
    )
    return volumes.unionByName(papers)


_PROPS = [c for c in NODE_COLUMNS if c not in ("label", "key", "node_id", "version")]


def reduce_nodes(candidates: DataFrame) -> DataFrame:
    """One row per (label, key): the candidate with the largest version.

    Ties on version are broken by the property values, so the result never
    depends on row order or partitioning.  Partial aggregation runs map-side,
    so a hot key never gathers its rows on one task.
    """
    best = F.max(F.struct(F.col("version"), *[F.col(c) for c in _PROPS])).alias("best")
    return candidates.groupBy("label", "key").agg(best).select(
        "label",
        "key",
        node_id(F.col("label"), "key").alias("node_id"),
        *[F.col(f"best.{c}").alias(c) for c in _PROPS],
        F.col("best.version").alias("version"),
    )


def name_nodes(edges: DataFrame) -> DataFrame:
    """Person and Keyword nodes: the distinct ends of the edges that name them."""
    ends = edges.select(F.col("src_label").alias("label"), F.col("src_key").alias("key")).where(
        F.col("label") == PERSON
    ).unionByName(
        edges.select(F.col("dst_label").alias("label"), F.col("dst_key").alias("key")).where(
            F.col("label") == KEYWORD
        )
    )
    return ends.distinct().select(
        "label",
        "key",
        node_id(F.col("label"), "key").alias("node_id"),
        *_empty_props(*_PROPS),
        F.lit(None).cast("timestamp").alias("version"),
    )


@dataclass(frozen=True)
class PropertyGraph:
    """Node and edge tables.

    nodes: label, key, node_id, title, pubyear, volacronym, voltitle, fulltitle,
           loctime, pages, abstract, year, version
    edges: rel_type, src_label, src_key, dst_label, dst_key, src_id, dst_id
    """

    nodes: DataFrame
    edges: DataFrame


def build_graph(docs: DataFrame, observation: Observation | None = None) -> PropertyGraph:
    """The graph of a set of volume documents (lazy; nothing runs here).

    With ``observation``, the pair rows per relation are counted as the edge
    table is computed (no extra scan); read them after the first action.
    """
    accepted = accepted_documents(docs)
    rows = edge_rows(accepted)
    if observation is not None:
        rows = rows.observe(
            observation,
            *[F.sum(F.when(F.col("rel_type") == t, 1).otherwise(0)).alias(t) for t in REL_TYPES],
        )
    edges = distinct_edges(rows)
    nodes = reduce_nodes(node_candidates(accepted)).unionByName(name_nodes(edges))
    return PropertyGraph(nodes=nodes, edges=edges)


def merge_repeats(graph: PropertyGraph) -> PropertyGraph:
    """One row per edge and node, from tables that may repeat them: node properties
    come from the newest version (a late, older document never wins)."""
    keyed = graph.nodes.where(F.col("label").isin(VOLUME, PAPER)).drop("node_id")
    named = graph.nodes.where(F.col("label").isin(PERSON, KEYWORD)).select(*NODE_COLUMNS)
    nodes = reduce_nodes(keyed).select(*NODE_COLUMNS).unionByName(named.dropDuplicates(["label", "key"]))
    return PropertyGraph(nodes=nodes, edges=graph.edges.distinct())


def relation_row_counts(docs: DataFrame) -> DataFrame:
    """Pair rows each relation writes before duplicates merge.

    One scan of the documents with array functions; nothing is exploded.
    Columns rel_type, row_count; a relation without rows shows 0.
    """
    accepted = accepted_documents(docs)
    papers_with_url = F.filter(F.coalesce(F.col("papers"), F.array()), lambda p: p["url"].isNotNull())

    def named(arr: Column) -> Column:
        return F.size(F.filter(F.coalesce(arr, F.array()), lambda x: x["name"].isNotNull()))

    def total_over_papers(field: str) -> Column:
        return F.aggregate(papers_with_url, F.lit(0), lambda acc, p: acc + named(p[field]))

    sums = accepted.agg(
        F.coalesce(F.sum(F.size(papers_with_url)), F.lit(0)).cast("bigint").alias(CONTAINS),
        F.coalesce(F.sum(named(F.col("voleditors"))), F.lit(0)).cast("bigint").alias(EDITED),
        F.coalesce(F.sum(total_over_papers("authors")), F.lit(0)).cast("bigint").alias(AUTHORED),
        F.coalesce(F.sum(total_over_papers("keywords")), F.lit(0)).cast("bigint").alias(HAS_KEYWORD),
    )
    stack = ", ".join(f"'{t}', `{t}`" for t in REL_TYPES)
    return sums.selectExpr(f"stack({len(REL_TYPES)}, {stack}) as (rel_type, row_count)")


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents and paper entries the graph cannot use, each with a reason.

    no_volnr    volnr null or ''                    (one row, nothing else)
    no_url      a papers element with a null url    (paper_pos = its position)
    no_content  no paper with a url and no editor with a name (makes no node)

    Repeated documents give repeated rejects.  Columns volnr, paper_pos,
    reason, fetched_at.
    """
    no_volnr = docs.where(F.col("volnr").isNull() | (F.col("volnr") == "")).select(
        "volnr",
        F.lit(None).cast("int").alias("paper_pos"),
        F.lit("no_volnr").alias("reason"),
        "fetched_at",
    )
    accepted = accepted_documents(docs)
    no_url = (
        accepted.select("volnr", "fetched_at", F.posexplode("papers").alias("pos0", "p"))
        .where(F.col("p").isNull() | F.col("p.url").isNull())
        .select(
            "volnr",
            (F.col("pos0") + 1).cast("int").alias("paper_pos"),
            F.lit("no_url").alias("reason"),
            "fetched_at",
        )
    )
    has_content = F.exists(F.coalesce(F.col("papers"), F.array()), lambda p: p["url"].isNotNull()) | F.exists(
        F.coalesce(F.col("voleditors"), F.array()), lambda e: e["name"].isNotNull()
    )
    no_content = accepted.where(~has_content).select(
        "volnr",
        F.lit(None).cast("int").alias("paper_pos"),
        F.lit("no_content").alias("reason"),
        "fetched_at",
    )
    return no_volnr.unionByName(no_url).unionByName(no_content)
