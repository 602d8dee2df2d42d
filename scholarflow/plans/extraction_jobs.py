"""Extraction jobs: volume metadata, editors, papers and authors from contents
pages, abstracts and keywords from paper texts, the rejects, the list of
volumes still to fetch, and the chain from pages to the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.operators import extraction as E
from scholarflow.plans.graph_jobs import default_store_root, upsert_documents
from scholarflow.session import scratch_path
from scholarflow.sources.parts import Parts
from scholarflow.sources.tables import input_key, read_table, table_path


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "volume_pages")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paper_texts")


# --------------------------------------------------------------------------
# SQL (DuckDB) building blocks for the same page rules, on pages that don't nest
# elements of one type.
# --------------------------------------------------------------------------


def _sql_decode(s: str) -> str:
    num = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"
    numeric = (
        f"list_transform([{s}], lambda v: array_to_string(list_transform("
        f"range(1, len(string_split_regex(v, '{num}')) + 1), lambda i: "
        f"string_split_regex(v, '{num}')[i] || coalesce(list_transform(regexp_extract_all(v, '{num}', 1), "
        f"lambda c: chr(CASE WHEN c[1] IN ('x', 'X') THEN ('0x' || c[2:])::INTEGER ELSE c::INTEGER END))[i], '')), ''))[1]"
    )
    out = f"CASE WHEN contains({s}, '&#') THEN {numeric} ELSE {s} END"
    for name, value in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "''"), ("nbsp", "\u00a0")):
        out = f"replace({out}, '&{name};', '{value}')"
    return f"replace({out}, '&amp;', '&')"


def _sql_text(c: str) -> str:
    stripped = "regexp_replace(c0, '<[^>]*>', '', 'g')"
    return (
        f"list_transform([{c}], lambda c0: CASE WHEN c0 IS NOT NULL "
        f"AND regexp_matches(c0, '^(?:<[A-Za-z][^>]*>)*[^<]+(?:</[A-Za-z][^>]*>)*$') "
        f"AND len(regexp_extract_all(c0, '<[A-Za-z]', 0)) = len(regexp_extract_all(c0, '</', 0)) "
        f"THEN {_sql_decode(stripped)} END)[1]"
    )


def _sql_pattern(tag: str, cls: str | None = None) -> str:
    """An element without others of its type inside."""
    of_class = "" if cls is None else f"class=\"(?:[^\"]* )?{cls}(?: [^\"]*)?\"[^>]*"
    return f"(?s)<{tag}\\b[^>]*{of_class}>(.*?)</{tag}>"


def _sql_first_text(html: str, tag: str, cls: str | None = None) -> str:
    p = _sql_pattern(tag, cls)
    return f"CASE WHEN regexp_matches({html}, '{p}') THEN {_sql_text(f'regexp_extract({html}, {chr(39)}{p}{chr(39)}, 1)')} END"


_GOOD = "SELECT * FROM volume_pages WHERE status = 200 AND html IS NOT NULL"

_ITEMS_CTE = f"""
items0 AS (
  SELECT page_id, volnr, url AS page_url,
         list_transform(string_split_regex(regexp_extract(html, '{_sql_pattern("div", "CEURTOC")}', 1), '(?i)<li\\b[^>]*>')[2:],
                        lambda it: regexp_replace(it, '(?is)</li\\s*>.*$', '')) AS items
  FROM ({_GOOD})
),
items1 AS (
  SELECT page_id, volnr, page_url, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos FROM items0
),
items AS (
  SELECT page_id, volnr, page_url, CAST(item_pos AS INTEGER) AS item_pos, item,
         regexp_matches(item, '(?is)<a\\b([^>]*)>') AS has_link,
         regexp_extract(item, '(?is)<a\\b([^>]*)>', 1) AS attrs,
         {_sql_first_text("item", "span", "CEURTITLE")} AS title,
         {_sql_first_text("item", "span", "CEURPAGES")} AS pages
  FROM items1
),
paper_items AS (
  SELECT *, CASE WHEN regexp_matches(attrs, '(?is)(?:^|\\s)href\\s*=\\s*"([^"]*)"')
                 THEN {_sql_decode("regexp_extract(attrs, '(?is)(?:^|\\s)href\\s*=\\s*\"([^\"]*)\"', 1)")}
                 WHEN regexp_matches(attrs, '(?is)(?:^|\\s)href\\s*=\\s*''([^'']*)''')
                 THEN {_sql_decode("regexp_extract(attrs, '(?is)(?:^|\\s)href\\s*=\\s*''([^'']*)''', 1)")}
            END AS href
  FROM items WHERE has_link AND title IS NOT NULL AND title <> ''
)
"""


# --------------------------------------------------------------------------
# Jobs.
# --------------------------------------------------------------------------


def extract_volume_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and metadata spans of every successfully fetched contents page."""
    return E.volume_metadata(_pages(spark, data_dir))


EXTRACT_VOLUME_METADATA_SQL = (
    "SELECT page_id, volnr, "
    + _sql_first_text("html", "title")
    + " AS title, "
    + ", ".join(f"{_sql_first_text('html', 'span', cls)} AS {name}" for name, cls in E.VOLUME_META_CLASSES.items())
    + f" FROM ({_GOOD})"
)


def extract_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors named on every good contents page, in page order."""
    return E.volume_editors(_pages(spark, data_dir))


EXTRACT_EDITORS_SQL = f"""
SELECT page_id, volnr, CAST(pos AS INTEGER) AS pos, {_sql_text("content")} AS name FROM (
  SELECT page_id, volnr,
         unnest(regexp_extract_all(html, '{_sql_pattern("span", "CEURVOLEDITOR")}', 1)) AS content,
         generate_subscripts(regexp_extract_all(html, '{_sql_pattern("span", "CEURVOLEDITOR")}', 1), 1) AS pos
  FROM ({_GOOD})
)
"""


def extract_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper items of every good contents page: address, title and pages."""
    return E.volume_papers(_pages(spark, data_dir))


EXTRACT_PAPERS_SQL = f"""
WITH {_ITEMS_CTE}
SELECT page_id, volnr, item_pos, page_url || href AS url, title, pages FROM paper_items WHERE href IS NOT NULL
"""


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of every paper item, in order."""
    return E.paper_authors(_pages(spark, data_dir))


EXTRACT_AUTHORS_SQL = f"""
WITH {_ITEMS_CTE}
SELECT page_id, item_pos, url, CAST(pos AS INTEGER) AS pos, {_sql_text("content")} AS name FROM (
  SELECT page_id, item_pos, page_url || href AS url,
         unnest(regexp_extract_all(item, '{_sql_pattern("span", "CEURAUTHOR")}', 1)) AS content,
         generate_subscripts(regexp_extract_all(item, '{_sql_pattern("span", "CEURAUTHOR")}', 1), 1) AS pos
  FROM paper_items WHERE href IS NOT NULL
)
"""


def extract_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract of every decoded paper text."""
    return E.paper_abstracts(_texts(spark, data_dir))


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords of every decoded paper text, one row each."""
    return E.paper_keywords(_texts(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str, root: str | None, tables: dict[str, DataFrame]) -> Parts:
    """Write a job's tables under ``root``, by default in the shared folder."""
    key = input_key(spark, table_path(data_dir, "volume_pages"), table_path(data_dir, "paper_texts"))
    parts = Parts(spark, root or scratch_path(spark, name, key))
    parts.add(data_dir, tables)
    return parts


def extraction_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Failed fetches, paper items without href and undecoded texts, written as a table
    of their own and read from there."""
    rejects = E.rejects(_pages(spark, data_dir), _texts(spark, data_dir))
    return _stored(spark, data_dir, "extraction-rejects", root, {"rejects": rejects}).read("rejects", rejects.schema)


EXTRACTION_REJECTS_SQL = f"""
WITH {_ITEMS_CTE}
SELECT 'volume_pages' AS source, page_id AS id, volnr, CAST(NULL AS INTEGER) AS item_pos, 'fetch_failed' AS reason
FROM volume_pages WHERE NOT (status = 200 AND html IS NOT NULL) OR status IS NULL OR html IS NULL
UNION ALL
SELECT 'volume_pages', page_id, volnr, item_pos, 'no_href' FROM paper_items WHERE href IS NULL
UNION ALL
SELECT 'paper_texts', text_id, volnr, CAST(NULL AS INTEGER), 'no_text' FROM paper_texts WHERE text IS NULL
"""


def find_new_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume ids on the index pages with no saved file yet."""
    return E.new_volumes(read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "saved_files"))


FIND_NEW_VOLUMES_SQL = """
SELECT v.volnr, v.page_id FROM (
  SELECT page_id, unnest(regexp_extract_all(html, '<[aA]\\s(?:[^>]*?\\s)?[nN][aA][mM][eE]\\s*=\\s*"(Vol-[^"]*)"', 1)) AS volnr
  FROM index_pages
) v
WHERE NOT EXISTS (
  SELECT 1 FROM saved_files s WHERE regexp_replace(s.file_name, '(.)\\.[^.]*$', '\\1') = v.volnr
)
"""


def scrape_volume_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Nested volume documents built from pages and paper texts.

    They are written as the table ``documents``, and beside them the volumes without
    a good page as ``failed`` (volnr, reason); both can be read with
    :class:`~scholarflow.sources.parts.Parts` under ``root``.
    """
    docs, failed = E.volume_documents(_pages(spark, data_dir), _texts(spark, data_dir))
    return _stored(spark, data_dir, "scraped-documents", root, {"documents": docs, "failed": failed}).read("documents", docs.schema)


def rebuild_graph_from_pages(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Pages and texts -> volume documents -> upsert into the graph store.

    Returns the stored edges (rel_type, src_key, dst_key).  Volumes set aside (no
    good page) and the graph's own quarantine are written beside the graph.
    """
    docs, failed = E.volume_documents(_pages(spark, data_dir), _texts(spark, data_dir))
    failed = failed.select("volnr", F.lit(None).cast("int").alias("paper_pos"), "reason", F.lit(None).cast("timestamp").alias("fetched_at"))
    root = store_root or default_store_root(spark, data_dir, "volume_pages", "paper_texts")
    return upsert_documents(spark, docs, root, source=f"{data_dir}|pages", rejects=failed)
