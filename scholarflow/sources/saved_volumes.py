"""Folders of saved volume files, one whole JSON document each."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.sources.tables import JSON_TIMESTAMP_FORMAT

_UNPARSED = "_unparsed"


def _file_name(path: str, folder: str) -> F.Column:
    """The path below ``folder``, from a file's URI."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, urlsplit(folder).path.rstrip("/") + "/", -1)


def read_saved_volumes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The volume documents of all files below ``folder``, and the files without one.

    A file holds one JSON document, indented or not; fields that it lacks are null,
    and fields that the graph doesn't use are left out.  A document without a
    ``fetched_at`` gets its file's time.  A file that is empty or can't be read gives
    no document; the second table names it, with the reason ``empty`` or
    ``unreadable``.  A document of which a part doesn't fit is kept without that
    part and named there too, as ``damaged``.
    """
    source = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    name = _file_name("_metadata.file_path", folder)
    files = source.select("value", name.alias("file"), F.col("_metadata.file_modification_time").alias("saved_at"))
    schema = T.StructType([*VOLUME_DOC_SCHEMA.fields, T.StructField(_UNPARSED, T.StringType())])
    options = {"columnNameOfCorruptRecord": _UNPARSED, "timestampFormat": JSON_TIMESTAMP_FORMAT}
    parsed = files.select("file", "saved_at", "value", F.from_json("value", schema, options).alias("doc"))
    fields = [f.name for f in VOLUME_DOC_SCHEMA.fields]
    misfit = F.col(f"doc.{_UNPARSED}").isNotNull()
    broken = misfit & F.try_parse_json("value").isNull()  # not JSON at all, such as half a document
    has_document = F.coalesce(*[F.when(F.col(f"doc.{c}").isNotNull(), True) for c in fields], F.lit(False)) & ~broken
    blank = F.regexp_replace("value", r"\s", "") == ""
    reason = F.when(blank, "empty").when(~has_document, "unreadable").when(misfit, "damaged")
    docs = parsed.where(has_document).select("doc.*", "saved_at").withColumn("fetched_at", F.coalesce("fetched_at", "saved_at"))
    # Spark doesn't read files without a byte; they are known from the listing alone.
    paths = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", source._jdf.inputFiles())
    listed = spark.createDataFrame([(p,) for p in paths.split("\n") if p], "path string").select(_file_name("path", folder).alias("file"))
    unread = listed.join(files.select("file"), "file", "left_anti").select("file", F.lit("empty").alias("reason"))
    return docs.select(*fields), parsed.select("file", reason.alias("reason")).where("reason is not null").unionByName(unread)


def save_volume_files(docs: DataFrame, folder: str) -> None:
    """Write each document as one indented JSON file below ``folder``, which must not
    exist yet.  The file of a volume lies under ``file=<volnr>.json``."""
    fields = [F.col(c) for c in docs.columns]
    body = F.to_json(F.struct(*fields), {"pretty": "true", "ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT})
    files = docs.select(body.alias("value"), F.concat("volnr", F.lit(".json")).alias("file"))
    files.repartition("file").write.mode("errorifexists").partitionBy("file").text(folder)
