"""Reading and writing volume documents: an exact round trip through JSON."""

from pyspark.sql import functions as F

from scholarflow.plans import extraction_jobs as XJ
from scholarflow.sources.tables import read_volume_docs, read_volume_docs_table, write_volume_docs

from .compare import spark_rows


def _canon(df):
    return sorted(spark_rows(df.select(*sorted(df.columns)).withColumn("fetched_at", F.col("fetched_at").cast("string")))[1],
                  key=repr)


def test_json_round_trip_of_scraped_documents(spark, sf001, tmp_path):
    docs = XJ.scrape_volume_documents(spark, sf001).drop("urn")
    out = str(tmp_path / "docs")
    write_volume_docs(docs, out)
    back = read_volume_docs(spark, out, fmt="jsonl")
    assert _canon(back) == _canon(docs)


def test_json_round_trip_of_dirty_documents(spark, odd_dir, tmp_path):
    docs = read_volume_docs_table(spark, odd_dir).where(F.col("volnr").isNotNull() & (F.col("volnr") != ""))
    out = str(tmp_path / "docs")
    write_volume_docs(docs, out)
    back = read_volume_docs(spark, out, fmt="jsonl")
    assert _canon(back) == _canon(docs)


def test_pretty_printed_document_per_file(spark, tmp_path):
    # A crawler's file: one indented document (made up for the test).
    doc = (
        '{\n    "volnr": "Vol-7",\n    "urn": "urn:x",\n    "pubyear": "2021",\n'
        '    "voleditors": [{"name": "Ada"}],\n'
        '    "papers": [{"url": "u1", "title": "T", "authors": [{"name": "Bo"}], "keywords": []}]\n}\n'
    )
    (tmp_path / "Vol-7.json").write_text(doc)
    rows = read_volume_docs(spark, str(tmp_path), fmt="json").collect()
    assert len(rows) == 1 and rows[0].volnr == "Vol-7" and rows[0].papers[0].authors[0].name == "Bo"
    assert "urn" not in rows[0].asDict()
