"""Jobs that bring saved and newly scraped volumes into the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.operators import extraction as E
from scholarflow.operators import ingest as I
from scholarflow.plans.graph_jobs import default_store_root, upsert_documents
from scholarflow.session import ensure_checkpoint_dir, fresh_scratch_path
from scholarflow.sources.graph_store import GraphStore
from scholarflow.sources.parts import Parts
from scholarflow.sources.saved_volumes import read_saved_volumes, save_volume_files
from scholarflow.sources.tables import input_key, read_table, read_volume_docs_table, table_path


def load_saved_volumes(spark: SparkSession, folder: str, store_root: str | None = None, limit: int = 0) -> DataFrame:
    """Load a folder of saved volume files into the graph; return the edges it then has.

    Each file is one JSON document.  Empty and unreadable files add nothing and
    never stop the load; :func:`unreadable_files` names them afterwards.  ``limit > 0``
    loads only the first documents by volnr.  Loading a folder again replaces what
    it gave before.  Without ``store_root`` the graph holds this folder alone.
    """
    ensure_checkpoint_dir(spark)
    docs, aside = read_saved_volumes(spark, folder)
    docs = docs.checkpoint()  # the files are read and parsed once
    if limit > 0:
        docs = I.first_volumes(docs, limit)
    root = store_root or fresh_scratch_path(spark, "saved-volumes")
    Parts(spark, f"{root}/unreadable").add(folder, {"files": aside})
    return upsert_documents(spark, docs, root, source=folder)


def unreadable_files(spark: SparkSession, store_root: str) -> DataFrame:
    """Files of the loaded folders that were set aside, with the reason."""
    return Parts(spark, f"{store_root}/unreadable").read("files", "file string, reason string")


def refresh_graph(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Scrape the volumes that have no saved file yet and load them beside the others.

    The index pages name the volumes, the listing of saved files those already had.
    New ones are put together from their latest good page and the texts of its
    papers, saved as one JSON file each, and read back into the graph.  Volumes
    without a good page are written to the store's rejects.  Returns the graph's
    edges; ``is_new`` marks those that only this refresh brought.

    A store keeps what earlier refreshes brought, and what one writes depends on the
    new volumes alone.  Running it twice over the same input changes nothing.
    """
    ensure_checkpoint_dir(spark)
    index, saved = read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "saved_files")
    wanted = E.new_volumes(index, saved).select("volnr").distinct()
    pages = read_table(spark, data_dir, "volume_pages").join(wanted, "volnr", "left_semi")
    docs, _ = E.volume_documents(pages, read_table(spark, data_dir, "paper_texts"))
    files = fresh_scratch_path(spark, "scraped-volumes")
    save_volume_files(docs, files)
    scraped = read_saved_volumes(spark, files)[0].checkpoint()

    inputs = ("index_pages", "saved_files", "volume_pages", "paper_texts")
    root = store_root or default_store_root(spark, data_dir, "volume_docs", *inputs, parameters="refresh")
    store, stored = GraphStore(spark, root), table_path(data_dir, "volume_docs")
    known = input_key(spark, stored)
    if not store.parts.has(known):
        upsert_documents(spark, read_volume_docs_table(spark, data_dir), root, source=known)
    source = input_key(spark, *(table_path(data_dir, t) for t in inputs))
    failed = wanted.join(scraped, "volnr", "left_anti").select(
        "volnr", F.lit(None).cast("int").alias("paper_pos"), F.lit("no_good_page").alias("reason"), F.lit(None).cast("timestamp").alias("fetched_at")
    )
    upsert_documents(spark, scraped, root, source=source, rejects=failed)

    edge = ["rel_type", "src_key", "dst_key"]
    before = store.load(but=source).edges.select(edge)
    added = store.load(only=source).edges.select(edge).join(before, edge, "left_anti")
    return before.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
