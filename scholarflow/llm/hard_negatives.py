"""Hard negatives for contrastive training, by a vertical scan of the vectors.

Vectors are stored by dimension.  For each anchor a block is read one dimension after
another, those in which the anchor is largest first.  What the dimensions left can
still add, at least and at most, shrinks the set of rows that may count; the rows
left at the end have exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.components import stored
from scholarflow.sources.tables import read_table

#: Dimensions read between two looks at what can be left out.
_STRIDE = 8


class Block:
    """Some vectors by dimension, with ids and labels."""

    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        self.by_dimension = np.frombuffer(row["dimensions"], np.int32).reshape(-1, len(self.ids))
        self.low, self.high = self.by_dimension.min(axis=1).astype(np.int64), self.by_dimension.max(axis=1).astype(np.int64)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of ``anchor`` with those of ``rows`` that ``keep`` leaves.

        ``keep`` gets the sums so far, and the least and most the dimensions left can
        add to any of them; it says which rows may still count.
        """
        size = min(len(anchor), len(self.by_dimension))  # a missing dimension is 0
        anchor = anchor[:size]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low[:size], anchor * self.high[:size]]), axis=0)[:, order]
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
        sums = np.zeros(len(rows), np.int64)
        for start in range(0, size, _STRIDE):
            for d in order[start : start + _STRIDE].tolist():
                sums += anchor[d] * self.by_dimension[d][rows]
            left = min(start + _STRIDE, size)
            stay = keep(sums, int(least[left]), int(most[left]))
            rows, sums = rows[stay], sums[stay]
            if not len(rows):
                break
        return rows, sums


def _highest(values: np.ndarray, k: int) -> int | None:
    """The k-th highest value, or None if there are fewer."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else None


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


_NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Positives:
    """The best rows of an anchor's own label."""

    def __init__(self, anchor: tuple, k: int):
        (self.id, self.label, self.vector), self.k = anchor[:3], k
        self.best = _NONE

    def visit(self, block: Block) -> None:
        def keep(sums: np.ndarray, least: int, most: int) -> np.ndarray:
            # k rows reach the k-th highest sum plus the least that is still to come.
            floors = [f for f in (_highest(self.best[1], self.k), _highest(sums + least, self.k)) if f is not None]
            return sums + most >= max(floors) if floors else np.ones(len(sums), bool)

        rows, scores = block.scan(self.vector, np.flatnonzero((block.labels == self.label) & (block.ids != self.id)), keep)
        self.best = _best(np.concatenate([self.best[0], block.ids[rows]]), np.concatenate([self.best[1], scores]), self.k)

    def rows(self) -> list[tuple]:
        return [(self.id, None, None, int(i), int(s)) for i, s in zip(*self.best)]


class Negatives:
    """The best rows of other labels within a window of scores for each positive."""

    def __init__(self, anchor: tuple, k: int, window: tuple[int, int]):
        (self.id, self.label, self.vector, positives), self.k = anchor, k
        # low * positive <= 100 * negative <= high * positive, in whole numbers
        self.windows = [(p, score, -(-window[0] * score // 100), window[1] * score // 100) for p, score in positives]
        self.windows = [w for w in self.windows if w[2] <= w[3]]
        self.best = [_NONE for _ in self.windows]

    def visit(self, block: Block) -> None:
        if not self.windows:
            return
        floors = [max([w[2], *([int(b[1][-1])] if len(b[0]) == self.k else [])]) for w, b in zip(self.windows, self.best)]

        def keep(sums: np.ndarray, least: int, most: int) -> np.ndarray:
            stay = np.zeros(len(sums), bool)
            for (_, _, _, high), floor in zip(self.windows, floors):
                stay |= (sums + most >= floor) & (sums + least <= high)
            return stay

        rows, scores = block.scan(self.vector, np.flatnonzero((block.labels != self.label) & (block.ids != self.id)), keep)
        for i, (_, _, low, high) in enumerate(self.windows):
            inside = (scores >= low) & (scores <= high)
            ids, found = self.best[i]
            self.best[i] = _best(np.concatenate([ids, block.ids[rows[inside]]]), np.concatenate([found, scores[inside]]), self.k)

    def rows(self) -> list[tuple]:
        return [(self.id, p, score, int(i), int(s)) for (p, score, *_), best in zip(self.windows, self.best) for i, s in zip(*best)]


def vertical_blocks(rows: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Vectors of whole numbers (vec_id, label, vector) in blocks stored by dimension.

    Shorter vectors are filled up with zeros, which changes no inner product."""
    schema = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("dimensions", pa.binary())])

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, size = [], 0, 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
            dimensions = np.zeros((count, size), np.int32)
            dimensions[np.arange(size) < lengths[:, None]] = table["vector"].combine_chunks().flatten().to_numpy()
            row = {"ids": table["vec_id"].to_numpy().tobytes(), "labels": table["label"].to_numpy().tobytes(), "dimensions": dimensions.T.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            count, size = count + batch.num_rows, max(size, max(batch.column("vector").value_lengths().to_pylist()))
            if 4 * count * size >= block_bytes:
                yield flush()
                held, count, size = [], 0, 0
        if held:
            yield flush()

    return rows.select("vec_id", "label", "vector").mapInArrow(turn, "ids binary, labels binary, dimensions binary")


_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _scan(blocks: DataFrame, anchors: list[tuple], search: Callable[[tuple], Positives | Negatives], k: int) -> DataFrame:
    """The ``k`` best rows for each anchor, and positive if there are, over all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)
    names = [c.split()[0] for c in _FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [search(anchor) for anchor in shared.value]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                for one in searches:
                    one.visit(block)
        rows = [row for one in searches for row in one.rows()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names)

    found = blocks.mapInArrow(run, _FOUND)
    nth = "cast(row_number() over (partition by anchor_id, positive_id order by score desc, vec_id) as int) as rank"
    return found.selectExpr("*", nth).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: F.Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchor_block: int = 4096,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  Components
    are multiplied by ``scale`` and rounded down, and scores are inner products of
    these whole numbers, ties going to the smaller id.  For each row that ``is_anchor``
    names and each of its ``positives`` best rows of the same label, this returns
    the ``negatives`` best of the other labels whose score lies between the two
    percentages ``window`` of the positive's: anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score.

    Anchors are taken in blocks of ``anchor_block``, each in two passes over the
    stored dimensions.  Rows with a null id, label or vector, with a null or
    non-finite component, or with one beyond 2^27 after scaling take no part.  An
    empty table gives no rows.  Rows that repeat an id each count as a candidate;
    of anchors that do, the one with the smallest label and vector asks.
    """
    spark = vectors.sparkSession
    limit = (1 << 27) / scale
    members = F.col("embedding").cast("array<double>")
    sound = F.forall(members, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -limit) & (x < limit))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(members, lambda x: F.floor(x * scale).cast("int")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    blocks = stored(vertical_blocks(rows))
    asking = stored(rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    passes = max(1, math.ceil(asking.count() / anchor_block))
    results = []
    for part in range(passes):
        anchors = [(r.vec_id, r.label, np.array(r.vector, np.int64)) for r in asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).collect()]
        near: dict[int, list] = {a[0]: [] for a in anchors}
        for r in _scan(blocks, anchors, lambda a: Positives(a, positives), positives).collect():
            near[r.anchor_id].append((r.vec_id, r.score))
        found = _scan(blocks, [(*a, near[a[0]]) for a in anchors], lambda a: Negatives(a, negatives, window), negatives)
        results.append(found if passes == 1 else stored(found))
    return reduce(DataFrame.unionByName, results).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth id among all embeddings.

    Every seventh row first moves to the next of the ten labels, so that rows close to
    each other also differ in label.
    """
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
