"""Input tables.

Every table is a parquet dataset named ``<name>.parquet`` under a data folder;
readers select only the columns a job needs, so the scan's ReadSchema stays
narrow and filters reach the parquet reader.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scholarflow.model import VOLUME_DOC_SCHEMA


# Timestamps in JSON documents keep microseconds (the default keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def input_key(spark: SparkSession, *paths: str, parameters: object = None) -> str:
    """A short key of the present state of some inputs: their paths, sizes, file
    counts and modification times, and any parameters.

    What is stored under it belongs to exactly this input.
    """
    parts = [repr(parameters)]
    for path in paths:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary, status = fs.getContentSummary(hpath), fs.getFileStatus(hpath)
        parts.append(f"{path.rstrip('/')}|{status.getModificationTime()}-{summary.getLength()}-{summary.getFileCount()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def stream_key(spark: SparkSession, path: str) -> str:
    """A short key of a table that files are added to: its path and its oldest file.

    New files leave the key as it is; a table written anew gets another.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [(s.getModificationTime(), s.getPath().getName()) for s in fs.listStatus(hpath) if s.isFile() and s.getPath().getName()[0] not in "._"]
    return hashlib.sha1(f"{path.rstrip('/')}|{min(files, default=None)}".encode()).hexdigest()[:20]


def read_volume_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Volume documents under the fixed nested schema.

    ``fmt`` is ``parquet`` for a table of documents, ``json`` for a folder of
    one (possibly pretty-printed) JSON document per file, as a crawler
    saves them, or ``jsonl`` for JSON lines as :func:`write_volume_docs`
    writes them.  Nested fields are matched by
    name, so documents written with another field order read the same.
    """
    reader = spark.read.schema(VOLUME_DOC_SCHEMA)
    if fmt in ("json", "jsonl"):
        return (
            reader.option("multiLine", fmt == "json")
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .json(path)
        )
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown volume document format: {fmt}")


def read_volume_docs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_volume_docs(spark, table_path(data_dir, "volume_docs"))


def write_volume_docs(docs: DataFrame, path: str) -> None:
    """Write volume documents as JSON lines, one folder per volume
    (``volnr=<id>``); read them back with ``read_volume_docs(..., "jsonl")``.

    Documents of one volume are gathered in one task by the repartition on
    volnr, so each volume's folder holds one file.  ``path`` must not exist.
    """
    (
        docs.repartition("volnr")
        .write.mode("errorifexists")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .partitionBy("volnr")
        .json(path)
    )
