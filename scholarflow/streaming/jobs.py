"""Streaming jobs: the graph and the extractions kept current as input arrives.

Each job reads its table as a file stream (any split into files and any
arrival order), keeps a durable checkpoint of processed input, and upserts
every micro-batch into a store.  Node properties and per-key rows are
chosen by the data's own timestamps, never by arrival, so a late, older row
cannot overwrite a newer one; restarting or replaying leaves the stores as
they would be after one clean pass.  ``trigger(availableNow=True)`` drains
what is there and stops; a long-running deployment uses a processing-time
trigger with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.functions import text as X
from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.operators import extraction as E
from scholarflow.operators import ingest as I
from scholarflow.operators import reports as R
from scholarflow.session import scratch_path
from scholarflow.sources.graph_store import GraphStore
from scholarflow.sources.tables import stream_key, table_path
from scholarflow.streaming.stores import BatchLog, KeyedStore

PAPER_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("volnr", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)
VOLUME_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("volnr", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
INDEX_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)
PAPER_FIELDS = "url string, volnr string, text_id bigint, fetched_at timestamp, abstract string, keywords array<string>"
VOLUME_FIELDS = (
    "page_id bigint, volnr string, title string, urn string, pubyear string, volacronym string, "
    "voltitle string, fulltitle string, loctime string, fetched_at timestamp, paper_count bigint"
)


def _root(spark: SparkSession, name: str, source: str, root: str | None) -> str:
    if root:
        return root.rstrip("/")
    return scratch_path(spark, "streams", name, stream_key(spark, source))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """Files arriving in the folder ``path``; a table stored as one file is
    streamed from its folder, filtered to that file name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def ingest_stream(
    spark: SparkSession, docs_path: str, root: str, files_per_batch: int = 1
) -> GraphStore:
    """Upsert volume documents arriving under ``docs_path`` into the graph
    store under ``root``; documents without a volnr are quarantined beside
    each snapshot."""
    store = GraphStore(spark, f"{root}/graph")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.upsert(I.build_graph(batch), source=str(batch_id), rejects=I.quarantine(batch))
        batch.unpersist()

    _run(_file_stream(spark, docs_path, VOLUME_DOC_SCHEMA, files_per_batch), upsert, f"{root}/checkpoint")
    return store


def incremental_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest ``volume_docs`` as a stream; return the stored edges."""
    path = table_path(data_dir, "volume_docs")
    store = ingest_stream(spark, path, _root(spark, "incremental_ingest", path, root))
    graph = store.load()
    if graph is None:
        return spark.createDataFrame([], "rel_type string, src_key string, dst_key string")
    return graph.edges.select("rel_type", "src_key", "dst_key")


def stream_graph_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Dashboard counts of the graph kept current by the document stream."""
    path = table_path(data_dir, "volume_docs")
    store = ingest_stream(spark, path, _root(spark, "stream_graph_counts", path, root))
    graph = store.load()
    if graph is None:
        empty = I.PropertyGraph(
            nodes=spark.createDataFrame([], "label string"), edges=spark.createDataFrame([], "rel_type string")
        )
        return R.dashboard_overview(empty)
    return R.dashboard_overview(graph)


def stream_paper_extraction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Abstract and keywords of each paper from its latest decoded text."""
    path = table_path(data_dir, "paper_texts")
    root = _root(spark, "stream_paper_extraction", path, root)
    store = KeyedStore(spark, f"{root}/papers", "url", ["fetched_at", "text_id"], PAPER_FIELDS)
    rejects = BatchLog(spark, f"{root}/rejects")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        results = X.with_text_fields(batch.where(F.col("text").isNotNull())).select(
            "url", "volnr", "text_id", "fetched_at", "abstract", "keywords"
        )
        store.upsert(results, batch_id)
        rejects.append(
            batch.where(F.col("text").isNull()).select(
                F.lit("paper_texts").alias("source"),
                F.col("text_id").alias("id"),
                "volnr",
                F.lit(None).cast("int").alias("item_pos"),
                F.lit("no_text").alias("reason"),
            ),
            batch_id,
        )
        batch.unpersist()

    _run(_file_stream(spark, path, PAPER_TEXT_SCHEMA, 1), upsert, f"{root}/checkpoint")
    return store.load()


def stream_volume_extraction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Metadata of each volume from its latest successful contents page."""
    path = table_path(data_dir, "volume_pages")
    root = _root(spark, "stream_volume_extraction", path, root)
    store = KeyedStore(spark, f"{root}/volumes", "volnr", ["fetched_at", "page_id"], VOLUME_FIELDS)
    rejects = BatchLog(spark, f"{root}/rejects")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        meta = E.volume_metadata(batch)
        counts = E.volume_papers(batch).groupBy("page_id").agg(F.count(F.lit(1)).alias("paper_count"))
        rows = (
            meta.join(E.good_pages(batch).select("page_id", "fetched_at"), "page_id")
            .join(counts, "page_id", "left")
            .select(
                "page_id", "volnr", "title", "urn", "pubyear", "volacronym", "voltitle", "fulltitle", "loctime",
                "fetched_at", F.coalesce(F.col("paper_count"), F.lit(0)).cast("bigint").alias("paper_count"),
            )
        )
        store.upsert(rows, batch_id)
        failed = E.failed_pages(batch).select(
            F.lit("volume_pages").alias("source"),
            F.col("page_id").alias("id"),
            "volnr",
            F.lit(None).cast("int").alias("item_pos"),
            F.lit("fetch_failed").alias("reason"),
        )
        rejects.append(failed, batch_id)
        batch.unpersist()

    _run(_file_stream(spark, path, VOLUME_PAGE_SCHEMA, 1), upsert, f"{root}/checkpoint")
    return store.load()


def stream_new_volumes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The to-scrape list, kept current as index pages arrive; the listing
    of saved files is read once as a static table."""
    path = table_path(data_dir, "index_pages")
    root = _root(spark, "stream_new_volumes", path, root)
    saved = spark.read.parquet(table_path(data_dir, "saved_files")).select("file_name")
    stems = E.saved_stems(saved)
    log = BatchLog(spark, f"{root}/new")

    def append(batch: DataFrame, batch_id: int) -> None:
        found = E.index_volume_ids(batch)
        log.append(found.join(stems, found["volnr"] == stems["stem"], "left_anti").select("volnr", "page_id"), batch_id)

    _run(_file_stream(spark, path, INDEX_PAGE_SCHEMA, 1), append, f"{root}/checkpoint")
    return log.read("volnr string, page_id bigint")
