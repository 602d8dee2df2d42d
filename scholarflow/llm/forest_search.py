"""Nearest neighbours by cosine in a forest of random-projection trees.

Each tree splits space by random directions through the median of a sample, so
near vectors mostly share a leaf.  A query walks all trees at once: one priority
queue holds the branches not taken, nearest to their splits first, until enough
leaves are met.  Candidates in those leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.session import ensure_checkpoint_dir
from scholarflow.sources.tables import read_table


_DEPTH = 7
#: Queries that a task holds while it reads a leaf.
_QUERIES = 50_000


class Forest:
    """Random-projection trees of one depth, fitted on a sample.

    A tree is stored as a heap: node i has the children 2i + 1 and 2i + 2.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, self.trees, self.inner = depth, trees, (1 << depth) - 1
        self.planes = np.zeros((trees, self.inner, sample.shape[1]), np.float32)
        self.cuts = np.zeros((trees, self.inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(self.inner):
                rows = members.pop(node)
                if len(rows) > 1:  # between two of the node's points, as these lie where the data does
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    plane = a - b
                else:
                    plane = rng.normal(size=sample.shape[1])
                plane = plane / max(np.linalg.norm(plane), 1e-9)
                along = sample[rows] @ plane
                cut = np.median(along) if len(rows) else 0.0
                self.planes[tree, node], self.cuts[tree, node] = plane, cut
                members[2 * node + 1], members[2 * node + 2] = rows[along < cut], rows[along >= cut]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree, numbered over all trees."""
        found = np.empty((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, self.planes[tree, node])
                node = 2 * node + 1 + (along >= self.cuts[tree, node])
            found[:, tree] = node - self.inner + (tree << self.depth)
        return found

    def search(self, vector: np.ndarray, wanted: int) -> list[int]:
        """The ``wanted`` leaves nearest to a vector, over all trees together."""
        margin = np.einsum("tnd,d->tn", self.planes, vector) - self.cuts
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        found: list[int] = []
        while queue and len(found) < wanted:
            distance, tree, node = heapq.heappop(queue)
            while node < self.inner:
                side = float(margin[tree, node])
                near, far = (2 * node + 2, 2 * node + 1) if side >= 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(distance, abs(side)), tree, far))
                node = near
            found.append(node - self.inner + (tree << self.depth))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(
    vectors: DataFrame, is_query: F.Column, k: int = 5, trees: int = 12, leaf: int = 64, share: float = 0.12, sample: int = 16384
) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row that ``is_query`` names.

    Expects ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    query_id, rank from 1, vec_id and score, the exact cosine in double
    precision; ties go to the smaller id.  A row is no candidate of its own.
    Vectors that are null, zero, of another length than most, or with null or
    non-finite members take no part.

    The forest is fitted on at most ``sample`` vectors, but all are indexed.
    Trees are deep enough for leaves of about ``leaf`` vectors, but have 128 leaves at
    most: leaves then grow with the table, and what a query gathers from them doesn't.
    A query searches ``share`` of all leaves at every size.  Equal vectors are searched as one that
    stands for its k + 1 smallest ids: no query can have more of them among its
    k nearest.  A table of few vectors is one leaf, and so searched whole.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    members = F.col("embedding").cast("array<double>")
    sound = F.forall(members, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(members, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), members.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(sound)
    rows = rows.where("vec_id is not null")
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = size[0]
    rows = rows.where(F.size("embedding") == size).withColumn("same", F.xxhash64("embedding")).checkpoint()

    # One row for equal vectors, with the smallest ids; partial limits keep a common one small.
    ids = (
        rows.selectExpr("same", "vec_id", "row_number() over (partition by same order by vec_id) as nth")
        .where(F.col("nth") <= k + 1)
        .groupBy("same")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    distinct = rows.groupBy("same").agg(F.first("embedding").alias("embedding"), F.max("asks").alias("asks")).join(ids, "same").checkpoint()
    count = distinct.count()
    fit = distinct.where(F.pmod("same", F.lit(1 << 20)) < (1 << 20) * min(1.0, 2 * sample / count)).select("embedding").limit(sample)
    points = _unit(np.array([r[0] for r in fit.collect()]))
    depth = max(0, min(int(math.log2(max(1, count / leaf))), _DEPTH, int(math.log2(max(1, len(points) / 4)))))
    forest = spark.sparkContext.broadcast(Forest(points, trees, depth))
    wanted = max(trees, math.ceil(share * trees * (1 << depth)))

    def place(searching: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees_ = forest.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                units = _unit(_vectors(batch.column("embedding"), size)).astype(np.float32)
                found = [trees_.search(v, wanted) for v in units] if searching else trees_.leaves(units).tolist()
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                columns = [batch.column(c).take(pa.array(row)) for c in ("same", "embedding", "ids")]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.full(len(row), not searching)), *columns], ["leaf", "held", "same", "embedding", "ids"])

        return run

    schema = "leaf long, held boolean, same long, embedding array<double>, ids array<long>"
    held = distinct.select("same", "embedding", "ids").mapInArrow(place(False), schema)
    asked = distinct.where("asks").select("same", "embedding", "ids").mapInArrow(place(True), schema)

    # A leaf that very many queries search is read once for each slice of them.
    parts = math.ceil(distinct.where("asks").count() * share / _QUERIES)
    if parts > 1:
        asked = asked.withColumn("leaf", F.col("leaf") * parts + F.pmod("same", F.lit(parts)))
        held = held.withColumn("leaf", F.explode(F.sequence(F.col("leaf") * parts, F.col("leaf") * parts + parts - 1)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaf by leaf, its queries first, then what it holds in blocks."""
        leaf_now, queries, keys = None, [], []
        for batch in batches:
            leaves, flags = batch.column("leaf").to_numpy(), batch.column("held").to_numpy(zero_copy_only=False)
            points, same = _vectors(batch.column("embedding"), size), batch.column("same").to_numpy()
            cuts = np.flatnonzero(np.append(True, (leaves[1:] != leaves[:-1]) | (flags[1:] != flags[:-1])))
            for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(leaves)]):
                if leaves[start] != leaf_now:
                    leaf_now, queries, keys = leaves[start], [], []
                if not flags[start]:
                    queries.extend(points[start:end])
                    keys.extend(same[start:end].tolist())
                    continue
                out = []
                block = points[start:end]
                norms = np.sqrt((block * block).sum(axis=1))
                for query, key in zip(queries, keys):
                    score = (block * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))
                    # Ties at the last place are all kept; ids settle them later.
                    best = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1]) if len(score) > k + 1 else np.arange(len(score))
                    out.append((np.full(len(best), key), best + start, score[best]))
                if out:
                    key, best, score = (np.concatenate(c) for c in zip(*out))
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(score), batch.column("ids").take(pa.array(best))], ["asked", "score", "ids"])

    near = held.unionByName(asked).repartition("leaf").sortWithinPartitions("leaf", "held").mapInArrow(rank, "asked long, score double, ids array<long>")
    # The best vectors first, those that tie for the last place included, and then their ids.
    near = near.distinct().selectExpr("*", "rank() over (partition by asked order by score desc) as place").where(F.col("place") <= k + 1)
    near = near.select("asked", "score", F.explode("ids").alias("vec_id"))
    best = near.selectExpr("*", "row_number() over (partition by asked order by score desc, vec_id) as nth").where(F.col("nth") <= k + 1)
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("same").alias("asked")).distinct()
    return (
        queries.join(best, "asked")
        .where("query_id <> vec_id")
        .selectExpr("query_id", "cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank", "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth id, among all embeddings."""
    return nearest(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)
