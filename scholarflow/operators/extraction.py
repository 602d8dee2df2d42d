"""Extraction of volumes and papers from fetched pages and paper texts.

Inputs are tables, one row per fetch: ``volume_pages`` (contents page of a
volume), ``paper_texts`` (decoded first page of a paper) and ``index_pages``
(the proceedings index).  A fetch that cannot be used is routed to a reject
table with a reason; one bad page or text never loses the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.functions import html as H
from scholarflow.functions import text as X

VOLUME_META_CLASSES = {
    "urn": "CEURURN",
    "pubyear": "CEURPUBYEAR",
    "volacronym": "CEURVOLACRONYM",
    "voltitle": "CEURVOLTITLE",
    "fulltitle": "CEURFULLTITLE",
    "loctime": "CEURLOCTIME",
}


def good_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def failed_pages(pages: DataFrame) -> DataFrame:
    return pages.where(~((F.col("status") == 200) & F.col("html").isNotNull()))


def volume_metadata(pages: DataFrame) -> DataFrame:
    """Page title and the first span of each metadata class, per good page."""
    html = F.col("html")
    return good_pages(pages).select(
        "page_id",
        "volnr",
        H.first_element_text(html, "title").alias("title"),
        H.first_texts(html, "span", VOLUME_META_CLASSES).alias("meta"),
    ).select("page_id", "volnr", "title", "meta.*")


def volume_editors(pages: DataFrame) -> DataFrame:
    """One row per editor span, in page order (pos from 1); names may be null."""
    spans = H.all_element_contents(F.col("html"), "span", "CEURVOLEDITOR")
    return good_pages(pages).select("page_id", "volnr", F.posexplode(spans).alias("p", "content")).select(
        "page_id",
        "volnr",
        (F.col("p") + 1).cast("int").alias("pos"),
        H.element_text(F.col("content")).alias("name"),
    )


def toc_items(pages: DataFrame) -> DataFrame:
    """Every ``<li>`` of the table-of-contents blocks, item_pos from 0, with the
    fields a paper item needs."""
    blocks = F.transform(H.all_element_contents(F.col("html"), "div", "CEURTOC"), H.list_items)
    items = good_pages(pages).select(
        "page_id", "volnr", "url", F.posexplode(F.flatten(blocks)).alias("item_pos", "item")
    )
    item = F.col("item")
    attrs = H.first_a_attributes(item)
    return items.select(
        "page_id",
        "volnr",
        F.col("url").alias("page_url"),
        F.col("item_pos").cast("int").alias("item_pos"),
        item,
        attrs.isNotNull().alias("has_link"),
        H.attribute_value(attrs, "href").alias("href"),
        H.first_element_text(item, "span", "CEURTITLE").alias("title"),
        H.first_element_text(item, "span", "CEURPAGES").alias("pages"),
    )


def _paper_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("has_link") & F.col("title").isNotNull() & (F.col("title") != ""))


def volume_papers(pages: DataFrame) -> DataFrame:
    """Paper items: a link with an href and a non-empty title."""
    papers = _paper_items(toc_items(pages)).where(F.col("href").isNotNull())
    return papers.select(
        "page_id",
        "volnr",
        "item_pos",
        F.concat(F.col("page_url"), F.col("href")).alias("url"),
        "title",
        "pages",
    )


def paper_authors(pages: DataFrame) -> DataFrame:
    """One row per author span of each paper item, in order (pos from 1)."""
    papers = _paper_items(toc_items(pages)).where(F.col("href").isNotNull())
    spans = H.all_element_contents(F.col("item"), "span", "CEURAUTHOR")
    return papers.select(
        "page_id",
        "item_pos",
        F.concat(F.col("page_url"), F.col("href")).alias("url"),
        F.posexplode(spans).alias("p", "content"),
    ).select(
        "page_id",
        "item_pos",
        "url",
        (F.col("p") + 1).cast("int").alias("pos"),
        H.element_text(F.col("content")).alias("name"),
    )


def paper_abstracts(texts: DataFrame) -> DataFrame:
    """Abstract of every text that was decoded (non-null)."""
    decoded = texts.where(F.col("text").isNotNull()).select("text_id", "url", "text")
    return X.with_text_fields(decoded, keywords_col=None).select("text_id", "url", "abstract")


def paper_keywords(texts: DataFrame) -> DataFrame:
    """One row per keyword of every decoded text, pos from 1."""
    decoded = texts.where(F.col("text").isNotNull()).select("text_id", "url", "text")
    with_kw = X.with_text_fields(decoded, abstract_col=None)
    # posexplode_outer: a plain posexplode makes the optimizer infer a
    # size(keywords) > 0 filter and push it below the staged projections,
    # where it would recompute the whole keyword rule a second time.
    exploded = with_kw.select("text_id", "url", F.posexplode_outer("keywords").alias("p", "keyword"))
    return exploded.where(F.col("p").isNotNull()).select(
        "text_id", "url", (F.col("p") + 1).cast("int").alias("pos"), "keyword"
    )


def rejects(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetches and items that cannot be extracted, with a reason.

    fetch_failed  a page with status other than 200 or without html
    no_href       a paper item whose first link has no href
    no_text       a paper text that could not be decoded
    """
    failed = failed_pages(pages).select(
        F.lit("volume_pages").alias("source"),
        F.col("page_id").alias("id"),
        "volnr",
        F.lit(None).cast("int").alias("item_pos"),
        F.lit("fetch_failed").alias("reason"),
    )
    no_href = _paper_items(toc_items(pages)).where(F.col("href").isNull()).select(
        F.lit("volume_pages").alias("source"),
        F.col("page_id").alias("id"),
        "volnr",
        "item_pos",
        F.lit("no_href").alias("reason"),
    )
    no_text = texts.where(F.col("text").isNull()).select(
        F.lit("paper_texts").alias("source"),
        F.col("text_id").alias("id"),
        "volnr",
        F.lit(None).cast("int").alias("item_pos"),
        F.lit("no_text").alias("reason"),
    )
    return failed.unionByName(no_href).unionByName(no_text)


def saved_stems(saved_files: DataFrame) -> DataFrame:
    """File names without their last '.suffix' (a leading dot is no suffix)."""
    return saved_files.select(F.regexp_replace("file_name", r"(.)\.[^.]*$", "$1").alias("stem"))


def index_volume_ids(index_pages: DataFrame) -> DataFrame:
    """Every volume id named by an anchor on the index pages, repeats kept."""
    return index_pages.select("page_id", F.explode(H.anchor_names(F.col("html"), "Vol-")).alias("volnr"))


def new_volumes(index_pages: DataFrame, saved_files: DataFrame) -> DataFrame:
    """Volume ids on the index pages without a saved file (left anti join;
    repeats stay, nothing is de-duplicated)."""
    found = index_volume_ids(index_pages)
    stems = saved_stems(saved_files)
    return found.join(stems, found["volnr"] == stems["stem"], "left_anti").select("volnr", "page_id")


def latest_by(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the largest (order_cols...) per key, chosen by one
    aggregation (no window sort); ties are broken by the remaining columns,
    so the choice is deterministic."""
    rest = [c for c in df.columns if c != key and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest])


def volume_documents(pages: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nested volume documents from pages and paper texts, and the volumes
    set aside (no successful page).

    Per volume the latest good page is used; per paper url the latest
    decoded text gives abstract and keywords.  Papers, editors and authors
    keep page order.  The document schema is that of the volume documents
    (with ``urn`` and ``fetched_at``).
    """
    good = good_pages(pages)
    latest = latest_by(good.select("volnr", "fetched_at", "page_id"), "volnr", ["fetched_at", "page_id"])
    chosen = pages.join(latest.select("page_id"), "page_id", "left_semi")
    meta = volume_metadata(chosen)
    editors = (
        volume_editors(chosen)
        .groupBy("page_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("eds"))
        .select("page_id", F.transform("eds", lambda e: F.struct(e["name"].alias("name"))).alias("voleditors"))
    )
    papers = volume_papers(chosen)
    authors = (
        paper_authors(chosen)
        .groupBy("page_id", "item_pos")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("au"))
        .select("page_id", "item_pos", F.transform("au", lambda a: F.struct(a["name"].alias("name"))).alias("authors"))
    )
    listed = papers.select("url").distinct()
    decoded = texts.where(F.col("text").isNotNull()).select("url", "fetched_at", "text_id", "text").join(listed, "url", "left_semi")
    newest_text = latest_by(decoded, "url", ["fetched_at", "text_id"])
    text_fields = X.with_text_fields(newest_text.select("url", "text")).select(
        "url",
        "abstract",
        F.transform("keywords", lambda k: F.struct(k.alias("name"))).alias("keywords"),
    )
    paper_rows = (
        papers.join(authors, ["page_id", "item_pos"], "left")
        .join(text_fields, "url", "left")
        .select(
            "page_id",
            "item_pos",
            F.struct(
                F.coalesce("authors", F.array().cast("array<struct<name:string>>")).alias("authors"),
                F.col("keywords"),
                "url",
                "title",
                "pages",
                "abstract",
            ).alias("paper"),
        )
    )
    nested_papers = paper_rows.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", "paper"))).alias("ps")
    ).select("page_id", F.transform("ps", lambda p: p["paper"]).alias("papers"))
    docs = (
        meta.join(latest.select("page_id", "fetched_at"), "page_id")
        .join(editors, "page_id", "left")
        .join(nested_papers, "page_id", "left")
        .select(
            "volnr",
            "title",
            "urn",
            "pubyear",
            "volacronym",
            "voltitle",
            "fulltitle",
            "loctime",
            F.coalesce("voleditors", F.array().cast("array<struct<name:string>>")).alias("voleditors"),
            F.coalesce(
                "papers",
                F.array().cast(
                    "array<struct<authors:array<struct<name:string>>,keywords:array<struct<name:string>>,"
                    "url:string,title:string,pages:string,abstract:string>>"
                ),
            ).alias("papers"),
            "fetched_at",
        )
    )
    set_aside = (
        pages.select("volnr").distinct().join(good.select("volnr"), "volnr", "left_anti")
        .select("volnr", F.lit("no_good_page").alias("reason"))
    )
    return docs, set_aside
