"""Graph stores: batches without rows, repeated loads and replays, replaced tables."""

import pytest
from pyspark.sql import functions as F

from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.operators.ingest import build_graph
from scholarflow.plans import graph_jobs
from scholarflow.session import fresh_scratch_path
from scholarflow.sources import graph_store
from scholarflow.sources.graph_store import GraphStore
from scholarflow.streaming.stores import BatchLog, KeyedStore


def edges(df):
    return sorted(map(tuple, df.select("rel_type", "src_key", "dst_key").collect()))


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return spark.read.schema(VOLUME_DOC_SCHEMA).parquet(f"{sf0001}/volume_docs.parquet")


def test_empty_batch_first_then_rows(spark, docs):
    store = GraphStore(spark, fresh_scratch_path(spark, "empty-store"))
    none = store.upsert(build_graph(docs.limit(0)))
    assert none.nodes.count() == 0 and none.edges.count() == 0
    graph = build_graph(docs)
    assert store.upsert(graph).edges.count() == graph.edges.count() > 0


def test_parts_merge_to_one_load(spark, docs, monkeypatch):
    """Any split, order and repetition gives the graph of one load, folded or not."""
    monkeypatch.setattr(graph_store, "MANY_PARTS", 3)
    store = GraphStore(spark, fresh_scratch_path(spark, "split-store"))
    part = F.pmod(F.xxhash64("volnr", "fetched_at"), F.lit(4))
    for i in (2, 0, 3, 0, 1, 2):
        merged = store.upsert(build_graph(docs.where(F.coalesce(part, F.lit(0)) == i)), source=str(i))
    whole = build_graph(docs)
    assert edges(merged.edges) == edges(whole.edges)
    columns = ["node_id", "title", "year", "pubyear", "version"]
    assert sorted(map(str, merged.nodes.select(columns).collect())) == sorted(map(str, whole.nodes.select(columns).collect()))


def test_replaced_table_and_limit(spark, docs, tmp_path):
    path = f"{tmp_path}/volume_docs.parquet"
    docs.write.parquet(path)
    full = edges(graph_jobs.ingest_volume_graph(spark, str(tmp_path)))
    assert full == edges(build_graph(docs).edges)
    first = edges(graph_jobs.ingest_volume_graph(spark, str(tmp_path), limit=2))
    assert first == edges(build_graph(graph_jobs.I.first_volumes(docs, 2)).edges) != full
    docs.where("volnr < 'Vol-5'").write.mode("overwrite").parquet(path)
    assert edges(graph_jobs.ingest_volume_graph(spark, str(tmp_path))) == edges(build_graph(docs.where("volnr < 'Vol-5'")).edges)
    docs.limit(0).write.mode("overwrite").parquet(path)
    assert edges(graph_jobs.ingest_volume_graph(spark, str(tmp_path))) == []


def test_replayed_batches_count_once(spark):
    """A stop between writing and committing leaves rows that a replay writes again."""
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "key string, at int")
    log = BatchLog(spark, fresh_scratch_path(spark, "log"))
    rows.write.parquet(f"{log._parts.root}/rows/v=000000001-{log._parts._name('0')}-00000000")  # never committed
    log.append(rows, 0)
    log.append(rows, 0)
    log.append(rows, 1)
    assert log.read("key string, at int").count() == 6
    store = KeyedStore(spark, fresh_scratch_path(spark, "keyed"), "key", ["at"], "key string, at int")
    assert store.load().count() == 0
    store.upsert(rows, 0)
    store.upsert(spark.createDataFrame([("a", 1), ("c", 5)], "key string, at int"), 1)
    assert sorted(map(tuple, store.load().collect())) == [("a", 2), ("b", 1), ("c", 5)]
