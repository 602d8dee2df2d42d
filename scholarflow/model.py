"""Data model: the nested volume document and the property graph built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# Node labels and relationship types of the graph.
VOLUME, PAPER, PERSON, KEYWORD = "Volume", "Paper", "Person", "Keyword"
LABELS = (VOLUME, PAPER, PERSON, KEYWORD)

CONTAINS, EDITED, AUTHORED, HAS_KEYWORD = "CONTAINS", "EDITED", "AUTHORED", "HAS_KEYWORD"
REL_TYPES = (CONTAINS, EDITED, AUTHORED, HAS_KEYWORD)

# Relationship type -> (source label, destination label).
REL_ENDS = {
    CONTAINS: (VOLUME, PAPER),
    EDITED: (PERSON, VOLUME),
    AUTHORED: (PERSON, PAPER),
    HAS_KEYWORD: (PAPER, KEYWORD),
}

# The two standard undirected projections used by the graph algorithms.
DEFAULT_PROJECTION = ((KEYWORD, PAPER, VOLUME), (HAS_KEYWORD, CONTAINS))
FULL_PROJECTION = (LABELS, REL_TYPES)

VOLUME_PROPERTIES = ("title", "pubyear", "volacronym", "voltitle", "fulltitle", "loctime")
PAPER_PROPERTIES = ("title", "pages", "abstract", "year")

_NAME = T.StructType([T.StructField("name", T.StringType())])

PAPER_SCHEMA = T.StructType(
    [
        T.StructField("authors", T.ArrayType(_NAME)),
        T.StructField("keywords", T.ArrayType(_NAME)),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("pages", T.StringType()),
        T.StructField("abstract", T.StringType()),
    ]
)

# Fixed schema of a volume document.  Fields outside it (such as the urn) are
# not carried into the graph.  fetched_at orders re-scrapes of one volume.
VOLUME_DOC_SCHEMA = T.StructType(
    [T.StructField("volnr", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in VOLUME_PROPERTIES]
    + [
        T.StructField("voleditors", T.ArrayType(_NAME)),
        T.StructField("papers", T.ArrayType(PAPER_SCHEMA)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Stored node table: one row per node, the union of all labels' properties.
NODE_COLUMNS = (
    "label",
    "key",
    "node_id",
    "title",
    "pubyear",
    "volacronym",
    "voltitle",
    "fulltitle",
    "loctime",
    "pages",
    "abstract",
    "year",
    "version",
)

EDGE_COLUMNS = ("rel_type", "src_label", "src_key", "dst_label", "dst_key", "src_id", "dst_id")


def node_id_sql(label: str, key_expr: str) -> str:
    """SQL text of a node id: 'Label:key'."""
    return f"concat('{label}:', {key_expr})"
