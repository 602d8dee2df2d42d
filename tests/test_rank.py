"""The distributed rank keeps every row, whatever else the rows carry."""

from pyspark.sql import functions as F

from scholarflow.operators.reports import global_rank


def test_rank_keeps_all_rows(spark):
    rows = spark.range(300_000).select((F.col("id") % 1000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("carried"))
    ranked = global_rank(rows, [F.col("k").asc(), F.col("carried").asc()], "rank")
    found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("carried")).first()
    assert tuple(found) == (300_000, 300_000, 1, 300_000, 300_000)
