"""Authors with similar research focus: exact top-k cosine over an inverted index.

An author's profile counts their papers by keyword.  All authors ask, in groups; past
each group stream all authors again, batch by batch.  A batch is turned into lists
by keyword, each with the highest share that any author in it gives the keyword.  An
asking author reads the lists that can add most first, and stops taking in new
names once what is left can't lift anyone over the k-th best found so far: whole
batches are skipped where even their highest shares together stay below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.model import AUTHORED, HAS_KEYWORD
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.operators.reports import global_rank
from scholarflow.session import ensure_checkpoint_dir

#: Similarities are rounded to so many places; a bound has to allow for that.
PLACES = 6
_SLACK = 10.0**-PLACES


def author_profiles(graph: PropertyGraph) -> DataFrame:
    """One row per author with a keyword: author (their place by name, from 1), name,
    keywords (numbers), counts, and written_with (places of their co-authors)."""
    authored = graph.edges.where(F.col("rel_type") == AUTHORED).select(F.col("src_key").alias("name"), F.col("dst_key").alias("paper"))
    tagged = graph.edges.where(F.col("rel_type") == HAS_KEYWORD).select(F.col("src_key").alias("paper"), F.col("dst_key").alias("keyword"))
    numbers = global_rank(tagged.select("keyword").distinct(), [F.col("keyword").asc()], "number")
    counts = authored.join(tagged, "paper").groupBy("name", "keyword").agg(F.count("*").alias("papers")).join(numbers, "keyword")
    profiles = counts.groupBy("name").agg(F.sort_array(F.collect_list(F.struct(F.col("number").cast("int").alias("k"), F.col("papers").cast("int").alias("n")))).alias("profile"))
    ranked = global_rank(profiles, [F.col("name").asc()], "author").checkpoint()
    places = ranked.select("name", "author")
    wrote = authored.join(places, "name").select("paper", "author")
    together = wrote.join(wrote.withColumnRenamed("author", "other"), "paper").where("author <> other")
    written_with = together.groupBy("author").agg(F.collect_set("other").alias("written_with"))
    return ranked.join(written_with, "author", "left").select(
        "author",
        "name",
        F.col("profile.k").alias("keywords"),
        F.col("profile.n").alias("counts"),
        F.coalesce("written_with", F.array().cast("array<bigint>")).alias("written_with"),
    )


class _Lists:
    """A batch of profiles by keyword."""

    def __init__(self, authors: np.ndarray, sizes: np.ndarray, keywords: np.ndarray, counts: np.ndarray):
        self.authors = authors
        who = np.repeat(np.arange(len(authors)), sizes)
        self.norms = np.sqrt(np.bincount(who, counts.astype(np.float64) ** 2, len(authors)))
        order = np.argsort(keywords, kind="stable")
        self.who, self.counts = who[order], counts[order].astype(np.int64)
        self.keywords, starts = np.unique(keywords[order], return_index=True)
        self.ends = np.append(starts, len(order))
        self.most = np.maximum.reduceat(self.counts / self.norms[self.who], starts) if len(order) else np.zeros(0)

    def near(self, keywords: np.ndarray, counts: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Authors and their cosines with a profile, all of those that reach ``floor``."""
        norm = float(np.sqrt((counts.astype(np.float64) ** 2).sum()))
        place = np.minimum(np.searchsorted(self.keywords, keywords), len(self.keywords) - 1)
        here = self.keywords[place] == keywords
        place, counts = place[here], counts[here].astype(np.int64)
        gain = counts / norm * self.most[place]
        order = np.argsort(-gain, kind="stable")
        left = float(gain.sum())
        dots = np.zeros(len(self.authors), np.int64)
        alive = None
        for i in order.tolist():
            if left < floor and alive is None:
                if left == gain.sum():
                    return self.authors[:0], np.zeros(0)
                alive = dots / (norm * self.norms) + left >= floor
            rows = slice(self.ends[place[i]], self.ends[place[i] + 1])
            who, n = self.who[rows], self.counts[rows]
            if alive is not None:
                who, n = who[alive[who]], n[alive[who]]
            dots[who] += counts[i] * n
            left -= float(gain[i])
        found = np.flatnonzero(dots if alive is None else dots * alive)
        cosines = dots[found] / (norm * self.norms[found])
        return self.authors[found], cosines


def _split(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's sizes and members, end to end."""
    return column.value_lengths().to_numpy(), column.flatten().to_numpy()


class _Asking:
    """An author's profile and the best names found so far."""

    def __init__(self, author: int, keywords: np.ndarray, counts: np.ndarray, written_with: np.ndarray, k: int):
        self.author, self.keywords, self.counts, self.k = author, keywords, counts, k
        self.barred = np.append(written_with, author)
        self.names, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def visit(self, lists: _Lists) -> None:
        floor = self.scores[-1] - _SLACK if len(self.scores) == self.k else 0.0
        names, cosines = lists.near(self.keywords, self.counts, floor)
        close = cosines >= floor
        names, cosines = names[close], cosines[close]
        fresh = ~np.isin(names, self.barred)
        names = np.concatenate([self.names, names[fresh]])
        scores = np.concatenate([self.scores, np.minimum(np.round(cosines[fresh], PLACES), 1.0)])
        order = np.lexsort((names, -scores))[: self.k]
        self.names, self.scores = names[order], scores[order]


def similar_authors(graph: PropertyGraph, k: int = 10, group: int = 4096) -> DataFrame:
    """For each author the ``k`` closest by keywords among those they haven't yet
    written with: name, rank from 1, similar_name and similarity.

    Similarity is the cosine of two profiles, rounded to 6 places; equal ones go by
    name in byte order.  Only similarities above 0 count.  Authors without keywords
    give no rows.  ``group`` authors ask in one task; memory there holds a group's
    profiles and one batch of others, whatever the number of authors.
    """
    spark = graph.edges.sparkSession
    ensure_checkpoint_dir(spark)
    profiles = author_profiles(graph).checkpoint()
    count = profiles.count()
    groups = max(1, -(-count // min(group, max(256, count // (2 * spark.sparkContext.defaultParallelism)))))
    part = F.pmod(F.xxhash64("author"), F.lit(groups)).cast("int")
    asking = profiles.select(part.alias("part"), F.lit(False).alias("streams"), "author", "keywords", "counts", "written_with")
    # Like profiles together, so that a batch has few keywords with high shares.
    main = F.element_at("keywords", F.array_position("counts", F.array_max("counts")).cast("int"))
    streams = profiles.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("streams"), "author", "keywords", "counts",
        F.array().cast("array<bigint>").alias("written_with"),
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, queries = None, []

        def results() -> pa.RecordBatch:
            sizes = [len(q.names) for q in queries]
            columns = [
                np.repeat([q.author for q in queries], sizes), np.concatenate([np.arange(1, n + 1) for n in sizes]).astype(np.int32),
                np.concatenate([q.names for q in queries]), np.concatenate([q.scores for q in queries]),
            ]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["author", "rank", "other", "similarity"])

        for batch in batches:
            parts, flags = batch.column("part").to_numpy(), batch.column("streams").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (flags[1:] != flags[:-1]))) if len(parts) else []
            for start, end in zip(cuts, [*cuts[1:], len(parts)]):
                rows = batch.slice(start, end - start)
                authors = rows.column("author").to_numpy()
                sizes, keywords = _split(rows.column("keywords"))
                counts = _split(rows.column("counts"))[1]
                if flags[start]:
                    lists = _Lists(authors, sizes, keywords, counts)
                    for query in queries:
                        query.visit(lists)
                    continue
                if parts[start] != now:
                    if queries:
                        yield results()
                    now, queries = parts[start], []
                known_sizes, known = _split(rows.column("written_with"))
                at, known_at = np.cumsum(sizes)[:-1], np.cumsum(known_sizes)[:-1]
                pieces = zip(authors.tolist(), np.split(keywords, at), np.split(counts, at), np.split(known, known_at))
                queries.extend(_Asking(*piece, k) for piece in pieces)
        if queries:
            yield results()

    both = asking.unionByName(streams).withColumn("main", main)
    found = (
        both.repartition(groups, "part")
        .sortWithinPartitions("part", "streams", "main", "author")
        .drop("main")
        .mapInArrow(rank, "author long, rank int, other long, similarity double")
    )
    names = profiles.select("author", "name")
    others = names.select(F.col("author").alias("other"), F.col("name").alias("similar_name"))
    return found.join(names, "author").join(others, "other").select("name", "rank", "similar_name", "similarity")
