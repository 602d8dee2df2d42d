"""Grouping of keyword variants.

Keywords are written by hand: case, spacing (doubled, lost or no-break
spaces), hyphens, punctuation and plural endings vary for the same concept.
Each keyword gets a surface key -- lower case, letters and digits only,
a plain plural 's' dropped -- and keywords sharing a key form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surface_key(name: Column) -> Column:
    """Lower case, only letters and digits, and a final plural 's' removed
    (not after 's', 'i' or 'u': 'analysis', 'corpus' keep theirs)."""
    letters = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")
    return F.regexp_replace(letters, r"(?<=[^siu])s$", "")


def keyword_groups(keyword_edges: DataFrame) -> DataFrame:
    """Groups of keyword variants with their papers.

    keyword_edges: (url, keyword), one row per distinct paper-keyword edge.
    Returns group_key, keywords (sorted distinct variants), variant_count,
    paper_count (distinct papers carrying any variant).  Keywords without a
    letter or digit form no group.
    """
    keyed = keyword_edges.withColumn("group_key", surface_key(F.col("keyword"))).where(F.col("group_key") != "")
    variants = keyed.select("group_key", "keyword").distinct().groupBy("group_key").agg(
        F.array_sort(F.collect_list("keyword")).alias("keywords")
    )
    papers = keyed.select("group_key", "url").distinct().groupBy("group_key").agg(
        F.count(F.lit(1)).alias("paper_count")
    )
    return variants.join(papers, "group_key").select(
        "group_key", "keywords", F.size("keywords").alias("variant_count"), "paper_count"
    )
