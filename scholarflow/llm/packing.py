"""Packing texts into training sequences of a fixed token capacity.

Texts are tokenized and cut into pieces no longer than a window.  Pieces then
meet in blocks of bounded size, each balanced by multiway differencing: partial
partitions are merged so that one's heavy windows meet the other's light ones,
which leaves near-equal windows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import binary_column, slices
from scholarflow.llm.tokens import encoder
from scholarflow.session import ensure_checkpoint_dir
from scholarflow.sources.tables import read_table

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def differencing(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``lengths`` into ``windows`` windows of near-equal sums.

    Returns each item's window and the windows' sums.  At first every item is a
    partition of its own: one window holds it, the others are empty.  The two
    partitions whose fullest and emptiest windows differ most are merged,
    fullest onto emptiest, until one is left.  Partitions list their non-empty
    windows by falling load.
    """
    n = len(lengths)
    order = np.argsort(-lengths, kind="stable")
    # Windows being joined form a tree: joined[k] are the parts of node n + k.
    joined: list[tuple[np.ndarray, np.ndarray]] = []
    nodes = n
    heap = [(-int(lengths[i]), k, lengths[i : i + 1], np.array([i])) for k, i in enumerate(order.tolist())]
    heapq.heapify(heap)
    serial = n
    while len(heap) > 1:
        _, _, a, at_a = heapq.heappop(heap)
        _, _, b, at_b = heapq.heappop(heap)
        if len(a) < len(b):
            a, at_a, b, at_b = b, at_b, a, at_a
        both = max(0, len(a) + len(b) - windows)
        if both:
            left, right = slice(len(a) - both, None), slice(len(b) - both, None)
            joined.append((at_a[left], at_b[right][::-1]))
            loads = np.concatenate([a[: len(a) - both], b[: len(b) - both], a[left] + b[right][::-1]])
            at = np.concatenate([at_a[: len(a) - both], at_b[: len(b) - both], np.arange(nodes, nodes + both)])
            nodes += both
        else:
            loads, at = np.concatenate([a, b]), np.concatenate([at_a, at_b])
        fall = np.argsort(-loads, kind="stable")
        loads, at = loads[fall], at[fall]
        gap = int(loads[0]) - (int(loads[-1]) if len(loads) == windows else 0)
        heapq.heappush(heap, (-gap, serial, loads, at))
        serial += 1
    if not heap:
        return np.zeros(0, np.int64), np.zeros(windows, np.int64)
    _, _, loads, at = heap[0]
    window = np.zeros(nodes, np.int64)
    window[at] = np.arange(len(at))
    for left, right in reversed(joined):
        nodes -= len(left)
        window[left] = window[right] = window[nodes : nodes + len(left)]
    return window[:n], loads


def balance(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each item such that no window holds more than ``capacity``.

    Begins with the fewest windows that could do, and takes more, in growing
    steps, for as long as one is over the capacity.
    """
    windows, step = max(1, -(-int(lengths.sum()) // capacity)), 1
    while True:
        window, loads = differencing(lengths, windows)
        if not len(lengths) or loads.max() <= capacity:
            return window
        windows += step
        step = max(step + 1, windows // 200)


def tokenize(
    texts: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, piece: int = CAPACITY // 8, end_id: int = END_ID
) -> DataFrame:
    """The token ids of each whole ``text``, cut into pieces.

    Returns the other columns with start, length, ids (little-endian unsigned
    32-bit) and doc_tokens.  A text fills whole windows first; what is left is
    cut into pieces of at most ``piece`` ids, for few large pieces don't fill
    windows evenly.  A null text counts as empty and has the end id alone.
    """
    own = ("text", "start", "length", "ids", "doc_tokens")
    kept = [f for f in texts.schema.fields if f.name not in own]
    names = [*(f.name for f in kept), *own[1:]]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "start long, length long, ids binary, doc_tokens long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for first, data, docs in slices(batch.column("text")):
                ids, at = encode(data, docs, end_id)
                sizes = np.diff(at)
                full = sizes // capacity
                rest = -(-(sizes - full * capacity) // piece)
                pieces = full + rest
                doc = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.minimum(nth, full[doc]) * capacity + np.maximum(nth - full[doc], 0) * piece
                ends = np.append(at[doc] + start, at[-1])
                columns = [batch.column(f.name).take(pa.array(doc + first)) for f in kept]
                columns += [pa.array(start), pa.array(np.diff(ends)), binary_column(ids, ends), pa.array(sizes[doc])]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.select(*(f"`{f.name}`" for f in kept), "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block: int = 8192) -> DataFrame:
    """Give each piece a place in a sequence: adds sequence_id and offset.

    ``length`` is a piece's size, at most ``capacity``.  A piece that fills a
    window is a sequence by itself.  The others are dealt at random into blocks
    of about ``block`` pieces, each packed by one task, so memory stays bounded
    and at most a window or so in each block is left part-filled.  Pieces are
    stored in the shared folder first: the blocks follow from their number.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    blocks = max(1, -(-pieces.count() // block))
    key = F.pmod(F.xxhash64(*[c for c, kind in pieces.dtypes if kind != "binary"]), F.lit(blocks))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields), "sequence_id long, `offset` long"])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        full = lengths >= capacity
        window = np.zeros(len(lengths), np.int64)
        window[~full] = balance(lengths[~full], capacity)
        taken = int(window.max()) + 1 if (~full).any() else 0
        window[full] = np.arange(taken, taken + full.sum())
        order = np.argsort(window, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        opens = np.append(True, window[order][1:] != window[order][:-1])
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.repeat(before[opens], np.diff(np.append(np.flatnonzero(opens), len(order))))
        # The block's number goes in the upper bits, the window's in the lower.
        sequence = (np.int64(key[0].as_py()) << 32) + window
        return table.drop_columns("block").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pieces.withColumn("block", key).groupBy("block").applyInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    The ids themselves are summed up by a checksum; ``tokenize`` and ``pack``
    keep them for a job that writes the sequences out.
    """
    return pack_table(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_dir)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the ``doc_id`` and ``text`` columns of a table."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize(docs.select("doc_id", "text"), path)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces)
