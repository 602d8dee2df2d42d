"""Approximate aggregates for live dashboards over very large inputs.

* Distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable and
  computed with partial aggregation, so repeated rows cost nothing extra.
* Frequent items: Misra-Gries summaries (Misra & Gries 1982; mergeable per
  Agarwal et al. 2012).  Each partition keeps at most ``k`` counters; the
  per-partition summaries are summed per item (a distributed ``groupBy``),
  which under-counts any item by at most N / (k + 1) for N input rows.
* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna style
  summary), with rank error at most 1 / accuracy of the population.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``col``."""
    return df.agg(F.coalesce(F.approx_count_distinct(col, rsd), F.lit(0)).cast("double").alias("estimate"))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        for pdf in batches:
            for item, c in pdf["item"].value_counts(dropna=True).items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {w: c - cut for w, c in counts.items() if c > cut}
        yield pd.DataFrame({"item": list(counts.keys()), "est": list(counts.values())}, columns=["item", "est"])

    return summarise


def frequent_items(items: DataFrame, col: str, k: int) -> DataFrame:
    """(item, est, error): Misra-Gries estimates, summed over partitions.

    ``est`` never exceeds the true count and falls short by at most
    ``error`` = N / (k + 1); items whose count is above ``error`` are
    always present.
    """
    n = items.count()
    error = n / (k + 1)
    summaries = items.select(F.col(col).cast("string").alias("item")).mapInPandas(
        _misra_gries(k), "item string, est long"
    )
    return summaries.groupBy("item").agg(F.sum("est").alias("est")).withColumn("error", F.lit(float(error)))


def counters_for(relative_error: float, rows: int, scale: int) -> int:
    """Counters needed so that rows / (k + 1) <= relative_error * scale."""
    if scale <= 0:
        return 1
    return max(1, math.ceil(rows / (relative_error * scale)))


def approx_quantiles(df: DataFrame, col: str, qs: tuple[float, ...], accuracy: int = 10000) -> DataFrame:
    """(q, value): approximate quantiles of ``col``; no rows for no values."""
    arr = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("vals"))
    return arr.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    ).where(F.col("value").isNotNull())
