"""Close pairs of vectors, compared a tile at a time.

Spark orders the vectors by length and sum, cuts them into blocks and deals every two
blocks that can hold a close pair to a task.  There numpy compares them, a few rows
against a strip of columns at a time, so that memory holds two blocks and one strip.  Blocks are first cut into pieces by further sums, with some
signs changed, which lie as close as the vectors do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.operators.reports import global_rank

#: Each vector is sent to as many tasks as there are blocks, at most.
MOST_BLOCKS = 48
_ROWS, _COLUMNS = 16, 2048
#: Pieces into which a block is cut by each choice of signs, and how many choices there are at most.
_PIECES, _AXES = 32, 4
#: So many pairs are compared sooner than cut.
_FEW_PAIRS = 1 << 16
#: Vectors by which the reach of a screen is set, and the fewest close pairs among them that will do.
_SAMPLE, _ENOUGH = 2000, 100


def _taxicab(x: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """L1 distances of rows to columns in the precision given: |a - b| is twice the
    larger less both."""
    total = np.zeros((len(x), columns.shape[1]), x.dtype)
    larger = np.empty_like(total)
    for k, column in enumerate(columns):
        np.maximum(column, x[:, k : k + 1], out=larger)
        total += larger
    return 2 * total - x.sum(1)[:, None] - columns.sum(0)


def close_in_tile(
    x: np.ndarray, y: np.ndarray | None, threshold: float, reach: float | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``x``, rows of ``y`` (None: later ones of ``x``) and the L1 distances of
    pairs within ``threshold``.

    Distances in single precision, with room for their error, leave few pairs to
    measure in double.  With ``reach``, only pairs within that Euclidean distance are.
    """
    same = y is None
    y = x if same else y
    order_x, order_y = np.argsort(x.sum(1), kind="stable"), np.argsort(y.sum(1), kind="stable")
    x, y = x[order_x], y[order_y]
    sums_x, sums_y = x.sum(1), y.sum(1)
    longest = max((np.abs(v).sum(1).max() for v in (x, y) if len(v)), default=0.0)
    limit = threshold + (x.shape[1] + 4) * 2.0**-22 * longest + 1e-40
    with np.errstate(over="ignore", invalid="ignore"):
        low_x, low_y = x.astype(np.float32), np.ascontiguousarray(y.T, np.float32)
        squares_x, squares_y = (low_x**2).sum(1), (low_y**2).sum(0)
        for row in range(0, len(x), _ROWS):
            rows = slice(row, row + _ROWS)
            first = np.searchsorted(sums_y, sums_x[row] - limit)
            last = np.searchsorted(sums_y, sums_x[rows][-1] + limit, "right")
            for column in range(max(first, row + 1) if same else first, last, _COLUMNS):
                columns = slice(column, min(column + _COLUMNS, last))
                if reach is None:
                    far = _taxicab(low_x[rows], low_y[:, columns]) > limit
                else:
                    far = squares_x[rows, None] + squares_y[columns] - 2 * (low_x[rows] @ low_y[:, columns]) > reach**2 * 1.0001 + 1e-5
                i, j = np.nonzero(~far)
                i, j = i + row, j + column
                if same:
                    i, j = i[j > i], j[j > i]
                distance = np.abs(x[i] - y[j]).sum(1)
                near = distance <= threshold
                yield order_x[i[near]], order_y[j[near]], distance[near]


def pieces(x: np.ndarray, y: np.ndarray, threshold: float, axis: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and rows of ``y`` that together hold all pairs within ``threshold``,
    each pair once.

    Like plain sums, sums with some signs changed differ by no more than the L1 distance.
    Pieces are cut by one choice of signs after the other, as long as that leaves out
    at least half of the pairs.
    """
    everything = np.arange(len(x)), np.arange(len(y))
    if axis == _AXES or len(x) < _PIECES or len(x) * len(y) <= _FEW_PAIRS:
        yield everything
        return
    signs = 1.0 - 2.0 * (np.arange(x.shape[1]) >> axis & 1)
    sums_x, sums_y = x @ signs, y @ signs
    order_x, order_y = np.argsort(sums_x, kind="stable"), np.argsort(sums_y, kind="stable")
    cuts = np.array_split(order_x, _PIECES)
    room = threshold + 1e-9 * (threshold + max(np.abs(x).sum(1).max(), np.abs(y).sum(1).max()))
    first = np.searchsorted(sums_y, [sums_x[cut[0]] - room for cut in cuts], sorter=order_y)
    last = np.searchsorted(sums_y, [sums_x[cut[-1]] + room for cut in cuts], "right", sorter=order_y)
    if not np.isfinite(room) or 2 * (last - first).sum() > _PIECES * len(y):
        yield everything
        return
    for rows, start, end in zip(cuts, first, last):
        columns = order_y[start:end]
        if len(columns):
            for i, j in pieces(x[rows], y[columns], threshold, axis + 1):
                yield rows[i], columns[j]


def close_in_pieces(
    x: np.ndarray, y: np.ndarray | None, threshold: float, reach: float | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What ``close_in_tile`` finds, piece by piece."""
    other = x if y is None else y
    for rows, columns in pieces(x, other, threshold):
        if len(rows) == len(x) and len(columns) == len(other):
            yield from close_in_tile(x, y, threshold, reach)
            continue
        for i, j, distance in close_in_tile(x[rows], other[columns], threshold, reach):
            i, j = rows[i], columns[j]
            kept = i < j if y is None else slice(None)
            yield i[kept], j[kept], distance[kept]


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), length)


def _euclidean_reach(vectors: DataFrame, total: int, threshold: float) -> float | None:
    """The largest Euclidean distance of close pairs in a sample spread over all vectors,
    or None if it holds too few of them to tell."""
    spread = vectors.where(F.pmod("rank", F.lit(-(-total // _SAMPLE))) == 0).select("v").toArrow()
    found = []
    lengths = spread.column("v").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        x = _matrix(spread.filter(pa.array(lengths == length)).column("v"), length)
        found += [np.sqrt(((x[i] - x[j]) ** 2).sum(1)) for i, j, _ in close_in_tile(x, None, threshold)]
    distances = np.concatenate(found) if found else np.zeros(0)
    return float(distances.max()) if len(distances) >= _ENOUGH else None


def close_pairs(vectors: DataFrame, threshold: float, block_rows: int, screened: bool = False) -> DataFrame:
    """nodeId1 < nodeId2 and features_diff_sum of the pairs of equally long vectors within
    L1 distance ``threshold``; ``vectors`` holds id, v, n (length) and s (sum).

    Sums of close vectors are close as well, so blocks whose sums lie apart never meet.
    ``screened`` leaves out pairs further apart by Euclidean distance than close pairs
    in a sample are, which loses few and is quicker than measuring all.
    """
    spark = vectors.sparkSession
    ranked = global_rank(vectors.where(F.abs("s") < float("inf")), ["n", "s"], "rank")
    total = ranked.count()
    size = max(block_rows, -(-total // MOST_BLOCKS))
    reach = _euclidean_reach(ranked, total, threshold) if screened and total else None
    ranked = ranked.withColumn("block", F.floor((F.col("rank") - 1) / size).cast("int"))
    ends = ranked.groupBy("block").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("n", "s") for f in (F.min, F.max)])
    blocks = sorted(ends.collect())
    tiles = []
    for a in blocks:
        for b in blocks[a.block :]:
            room = threshold + 1e-9 * (threshold + max(map(abs, (a.min_s, a.max_s, b.min_s, b.max_s))))
            if b.min_n <= a.max_n and b.min_s - a.max_s <= room and a.min_s - b.max_s <= room:
                number = a.block * len(blocks) + b.block
                tiles += [(a.block, number, False)] + [(b.block, number, True)] * (a is not b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for length in table.column("n").unique().to_pylist():
            alike = table.filter(pa.array(table.column("n").to_numpy() == length))
            second = alike.column("second").to_numpy()
            one, two = alike.filter(pa.array(~second)), alike.filter(pa.array(second))
            other = one if not table.column("second").to_numpy().any() else two
            x, y = _matrix(one.column("v"), length), None if other is one else _matrix(two.column("v"), length)
            ids, others = one.column("id").combine_chunks(), other.column("id").combine_chunks()
            for i, j, distance in close_in_pieces(x, y, threshold, reach):
                if len(i):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(i)), others.take(pa.array(j)), pa.array(distance)], ["a", "b", "d"])

    kind = vectors.schema["id"].dataType.simpleString()
    parts = min(max(len(tiles), 1), 8 * spark.sparkContext.defaultParallelism)
    dealt = ranked.join(F.broadcast(spark.createDataFrame(tiles, "block int, tile int, second boolean")), "block")
    found = dealt.select("tile", "second", "id", "v", "n").repartition(parts, "tile").groupBy("tile").applyInArrow(compare, f"a {kind}, b {kind}, d double")
    pairs = found.select(F.least("a", "b").alias("nodeId1"), F.greatest("a", "b").alias("nodeId2"), F.col("d").alias("features_diff_sum"))
    return pairs.where("nodeId1 < nodeId2")
