"""Loading saved volume files, and refreshing the graph with newly scraped volumes."""

import json

from pyspark.sql import functions as F

from scholarflow.operators import extraction as E
from scholarflow.operators.ingest import build_graph
from scholarflow.plans import extraction_jobs, graph_jobs, refresh_jobs
from scholarflow.sources.graph_store import GraphStore
from scholarflow.sources.saved_volumes import read_saved_volumes, save_volume_files
from scholarflow.sources.tables import read_volume_docs_table

from .compare import assert_same


def test_one_bad_file_never_stops_the_load(spark, tmp_path):
    # Files as a crawler leaves them, some of them broken on purpose (made up for the test).
    good = {
        "volnr": "Vol-7", "urn": "urn:x", "title": 'says "é"\n', "voleditors": [{"name": " Ada "}],
        "papers": [{"url": "u1", "authors": [{"name": "Bo"}], "keywords": [{"name": "k"}]}, {"title": "no url"}],
    }
    folder = tmp_path / "a folder"
    (folder / "inner").mkdir(parents=True)
    files = {
        "Vol-7.json": json.dumps(good, indent=4), "inner/Vol-8.json": '{"volnr": "Vol-8", "papers": [{"url": "u2"}]}', "Vol-1.json": "",
        "Vol-2 (copy).json": " \n", "Vol-3.json": '{"volnr": "Vol-3", "papers": [{"url"', "Vol-4.json": "[1, 2]", "notes+.txt": "not a document",
        "Vol-5.json": '{"volnr": "Vol-5", "papers": "none", "voleditors": [{"name": "Cy"}]}',
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    expected = [("AUTHORED", "Bo", "u1"), ("CONTAINS", "Vol-7", "u1"), ("CONTAINS", "Vol-8", "u2"), ("EDITED", " Ada ", "Vol-7"),
                ("EDITED", "Cy", "Vol-5"), ("HAS_KEYWORD", "u1", "k")]
    root = str(tmp_path / "store")
    for _ in range(2):
        assert sorted(map(tuple, refresh_jobs.load_saved_volumes(spark, str(folder), root).collect())) == expected
    assert sorted(map(tuple, refresh_jobs.unreadable_files(spark, root).collect())) == [
        ("Vol-1.json", "empty"), ("Vol-2 (copy).json", "empty"), ("Vol-3.json", "unreadable"), ("Vol-4.json", "unreadable"),
        ("Vol-5.json", "damaged"), ("notes+.txt", "unreadable")
    ]
    volume = GraphStore(spark, root).load().nodes.where("node_id = 'Volume:Vol-7'").first()
    assert volume.title == good["title"] and volume.version is not None
    first = refresh_jobs.load_saved_volumes(spark, str(folder), limit=1)
    assert sorted(map(tuple, first.collect())) == [("EDITED", "Cy", "Vol-5")]
    (tmp_path / "nothing").mkdir()
    assert refresh_jobs.load_saved_volumes(spark, str(tmp_path / "nothing")).count() == 0


def test_saved_files_read_back_the_same(spark, odd_dir, tmp_path):
    docs = E.latest_by(read_volume_docs_table(spark, odd_dir).where("volnr <> ''"), "volnr", ["fetched_at"])
    save_volume_files(docs, str(tmp_path / "files"))
    back, aside = read_saved_volumes(spark, str(tmp_path / "files"))
    rows = [sorted(map(str, d.select(*sorted(docs.columns)).collect())) for d in (docs, back)]
    assert rows[0] == rows[1] and aside.count() == 0


def test_refresh_loads_new_volumes_beside_stored_ones(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    found = refresh_jobs.refresh_graph(spark, sf001, root)
    assert_same(found.where("not is_new").drop("is_new"), sf001, graph_jobs.INGEST_VOLUME_GRAPH_SQL)
    rows = set(map(tuple, found.collect()))
    assert set(map(tuple, refresh_jobs.refresh_graph(spark, sf001, root).collect())) == rows

    # What the extraction jobs give for the latest good page of each new volume.
    wanted = {r.volnr for r in extraction_jobs.find_new_volumes(spark, sf001).collect()}
    pages = {}
    for p in spark.read.parquet(f"{sf001}/volume_pages.parquet").where("status = 200 and html is not null").collect():
        if p.volnr in wanted and (p.fetched_at, p.page_id) > pages.get(p.volnr, (p.fetched_at, -1)):
            pages[p.volnr] = (p.fetched_at, p.page_id)
    volume = {page: v for v, (_, page) in pages.items()}
    expected = {("EDITED", r.name, r.volnr) for r in extraction_jobs.extract_editors(spark, sf001).collect() if r.page_id in volume and r.name is not None}
    urls = {r.url: r.volnr for r in extraction_jobs.extract_papers(spark, sf001).collect() if r.page_id in volume}
    expected |= {("CONTAINS", v, u) for u, v in urls.items()}
    expected |= {("AUTHORED", r.name, r.url) for r in extraction_jobs.extract_authors(spark, sf001).collect() if r.page_id in volume and r.name is not None}
    latest = {}
    for t in spark.read.parquet(f"{sf001}/paper_texts.parquet").where("text is not null").select("url", "fetched_at", "text_id").collect():
        latest[t.url] = max(latest.get(t.url, (t.fetched_at, -1)), (t.fetched_at, t.text_id))
    keywords = extraction_jobs.extract_keywords(spark, sf001).collect()
    expected |= {("HAS_KEYWORD", r.url, r.keyword) for r in keywords if r.url in urls and latest[r.url][1] == r.text_id}
    old = {row[:3] for row in rows if not row[3]}
    assert {row[:3] for row in rows if row[3]} == expected - old != set()
    failed = GraphStore(spark, root).rejects("volnr string, reason string").where("reason = 'no_good_page'")
    assert {r.volnr for r in failed.collect()} == wanted - set(pages)


def test_failed_volumes_are_written(spark, sf0001, tmp_path):
    docs = extraction_jobs.scrape_volume_documents(spark, sf0001, str(tmp_path / "scraped"))
    failed = extraction_jobs.Parts(spark, str(tmp_path / "scraped")).read("failed", "volnr string, reason string")
    pages = spark.read.parquet(f"{sf0001}/volume_pages.parquet")
    assert {r.volnr for r in pages.collect()} == {r.volnr for r in docs.collect()} | {r.volnr for r in failed.collect()}
    graph = extraction_jobs.rebuild_graph_from_pages(spark, sf0001, str(tmp_path / "graph"))
    assert sorted(map(tuple, graph.collect())) == sorted(map(tuple, build_graph(docs).edges.select(graph.columns).collect()))
