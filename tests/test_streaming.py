"""Streaming jobs: after all input, the stores equal the batch results, for
any split into files and arrival order, and a rerun changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from scholarflow.plans import extraction_jobs as XJ
from scholarflow.plans import graph_jobs as GJ
from scholarflow.streaming import jobs as S

from .compare import assert_same, spark_rows


def _split_copy(spark, src_dir, table, dst_dir, parts, order_col):
    """Write ``table`` as several files, newest rows first (late rows last)."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    (df.withColumn("_b", F.pmod(F.xxhash64(order_col), F.lit(parts)))
       .repartition(parts, "_b").drop("_b")
       .write.parquet(f"{dst_dir}/{table}.parquet"))


@pytest.fixture(scope="module")
def split_dir(spark, sf001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    for t, c in (("volume_docs", "fetched_at"), ("paper_texts", "text_id"), ("volume_pages", "page_id"),
                 ("index_pages", "page_id")):
        _split_copy(spark, sf001, t, d, 4, c)
    spark.read.parquet(f"{sf001}/saved_files.parquet").write.parquet(f"{d}/saved_files.parquet")
    return d


def test_incremental_ingest_equals_batch(spark, sf001, split_dir, tmp_path):
    root = str(tmp_path / "s")
    out = S.incremental_ingest(spark, split_dir, root=root)
    assert_same(out, sf001, GJ.INGEST_VOLUME_GRAPH_SQL)
    again = S.incremental_ingest(spark, split_dir, root=root)
    assert sorted(spark_rows(again)[1]) == sorted(spark_rows(out)[1])
    # Node properties follow fetched_at, not arrival.
    store = S.GraphStore(spark, f"{root}/graph").load()
    vols = store.nodes.where("label = 'Volume'").select("node_id", F.col("key").alias("volnr"), "title", "pubyear",
                                                          "volacronym", "voltitle", "fulltitle", "loctime")
    assert_same(vols, sf001, GJ.VOLUME_NODES_SQL)


def test_stream_graph_counts(spark, sf001, split_dir, tmp_path):
    assert_same(S.stream_graph_counts(spark, split_dir, root=str(tmp_path / "c")), sf001, GJ.DASHBOARD_OVERVIEW_SQL)


def test_stream_new_volumes(spark, sf001, split_dir, tmp_path):
    root = str(tmp_path / "n")
    assert_same(S.stream_new_volumes(spark, split_dir, root=root), sf001, XJ.FIND_NEW_VOLUMES_SQL)
    assert_same(S.stream_new_volumes(spark, split_dir, root=root), sf001, XJ.FIND_NEW_VOLUMES_SQL)


def test_stream_paper_extraction(spark, sf001, split_dir, tmp_path):
    got = {r.url: r for r in S.stream_paper_extraction(spark, split_dir, root=str(tmp_path / "p")).collect()}
    texts = spark.read.parquet(f"{sf001}/paper_texts.parquet").where("text is not null").collect()
    latest = {}
    for t in texts:
        if t.url not in latest or (t.fetched_at, t.text_id) > (latest[t.url].fetched_at, latest[t.url].text_id):
            latest[t.url] = t
    assert set(got) == set(latest)
    abstracts = {r.text_id: r.abstract for r in XJ.extract_abstract(spark, sf001).collect()}
    kws = {}
    for r in XJ.extract_keywords(spark, sf001).collect():
        kws.setdefault(r.text_id, []).append((r.pos, r.keyword))
    for url, row in got.items():
        assert row.fetched_at == latest[url].fetched_at
        assert row.abstract == abstracts[row.text_id]
        assert row.keywords == [k for _, k in sorted(kws.get(row.text_id, []))]


def test_stream_volume_extraction(spark, sf001, split_dir, tmp_path):
    got = {r.volnr: r for r in S.stream_volume_extraction(spark, split_dir, root=str(tmp_path / "v")).collect()}
    pages = spark.read.parquet(f"{sf001}/volume_pages.parquet").where("status = 200 and html is not null").collect()
    latest = {}
    for p in pages:
        if p.volnr not in latest or (p.fetched_at, p.page_id) > (latest[p.volnr].fetched_at, latest[p.volnr].page_id):
            latest[p.volnr] = p
    assert set(got) == set(latest)
    meta = {r.page_id: r for r in XJ.extract_volume_metadata(spark, sf001).collect()}
    n_papers = {}
    for r in XJ.extract_papers(spark, sf001).collect():
        n_papers[r.page_id] = n_papers.get(r.page_id, 0) + 1
    for v, row in got.items():
        assert row.page_id == latest[v].page_id
        assert row.title == meta[row.page_id].title and row.loctime == meta[row.page_id].loctime
        assert row.paper_count == n_papers.get(row.page_id, 0)
