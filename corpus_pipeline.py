"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table read from
storage, and applies one operator of ``scholarflow.llm`` to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm import cotraining, hyperminhash, mixing, packing, repeated_text
from scholarflow.session import fresh_scratch_path
from scholarflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = cotraining.judge_quality(docs.select(*COLUMNS), cotraining.label_table(spark, sf_dir))
    return judged.where("accepted").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; those without words all stay."""
    groups = hyperminhash.near_duplicates(docs, words=5)
    dropped = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once."""
    left = repeated_text.remove_passages(docs.select(*COLUMNS))
    text = F.col("kept").cast("string")
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of rarer languages repeated up to their target share."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality", "toxic"])
    rates = mixing.mix_to_targets(docs, mixing.labelled_languages(docs, labels), mixing.TARGETS, least=1.0)
    more = rates.where("copies > 1").select("doc_id", "copies").dropDuplicates(["doc_id"])
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int")))
    return docs.join(more, "doc_id", "left").withColumn("copy", copies).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_copies),
    ("repeated passages", cut_repeats),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_scratch_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
