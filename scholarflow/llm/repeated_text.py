"""Removing long passages that occur more than once in a corpus.

A passage is a window of ``size`` bytes that also starts elsewhere.  Sorting the
suffixes at every byte would move hundreds of times the corpus.  Instead, every
window names an anchor: its run of ``ANCHOR`` bytes with the smallest hash.
Equal windows name equal anchors at equal places, so only suffixes at anchors
are sorted, and only where one anchor has different surroundings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import Words, binary_column, mix, running_sums, slices, stretch_hash, window_hash
from scholarflow.llm.components import stored
from scholarflow.llm.suffixes import deep_shallow_order, shared_lengths
from scholarflow.sources.tables import read_table

SIZE = 400
ANCHOR = 128
#: Surroundings that a task sorts at once.
BLOCK = 8192
#: Words of the shortest passage that counts as long, and bytes that stand for a word.
PASSAGE = 51
CODE = 8

_U = np.uint64
_PLACE = _U((1 << 31) - 1)
_KEY = ("doc", "digest")
#: Places in a bitmap of anchors, 16 MB; up to an eighth of them are used.
_SPOTS = 1 << 27


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _anchors(data: np.ndarray, docs: np.ndarray, sums: np.ndarray, size: int) -> np.ndarray:
    """Places of the anchors of all windows that lie within a document."""
    if len(data) < size:
        return np.zeros(0, np.int64)
    grams = mix(window_hash(sums, ANCHOR))
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    least = _least(ranked, size - ANCHOR + 1)
    # A window starting less than its size before a document's end isn't one.
    change = np.zeros(len(least) + 1, np.int64)
    np.add.at(change, np.clip(docs[:-1], 0, len(least)), 1)
    np.add.at(change, np.clip(np.maximum(docs[:-1], docs[1:] - size + 1), 0, len(least)), -1)
    found = least[np.cumsum(change[:-1]) > 0]
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return (found & _PLACE).astype(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key that holds without an id, and that repeated rows share."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64("text").alias("digest"),
        "text",
    )


def _located(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Anchors of a slice: their places, rows, hashes, the ends of what windows with
    them can reach, and the hashes of that."""
    sums = running_sums(data)
    place = _anchors(data, at, sums, size)
    row = np.searchsorted(at, place, "right") - 1
    low = np.maximum(place - (size - ANCHOR), at[row])
    high = np.minimum(place + size, at[row + 1])
    gram = mix(stretch_hash(sums, place, place + ANCHOR)).view(np.int64)
    around = mix(stretch_hash(sums, low, high) + mix((place - low).astype(np.uint64) * _U(1024) + (high - place).astype(np.uint64)))
    return place, row, gram, low, high, around.view(np.int64)


def _find_anchors(docs: DataFrame, size: int) -> DataFrame:
    """For each anchor its place, hash, and the hash of its surroundings: all that
    windows with this anchor can reach, as far as the document goes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in slices(batch.column("text")):
                place, row, gram, low, high, around = _located(data, at, size)
                keys = [batch.column(c).take(pa.array(row + first)) for c in _KEY]
                columns = [*keys, *(pa.array(c) for c in (place - at[row], low - at[row], high - at[row], gram, around))]
                yield pa.RecordBatch.from_arrays(columns, [*_KEY, "place", "low", "high", "gram", "around"])

    return docs.mapInArrow(run, "doc long, digest long, place long, low long, high long, gram long, around long")


def _in_place(wanted: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The surroundings of chosen anchors, read where the texts lie.

    A bitmap of fixed size names the chosen ones to all tasks, and the texts aren't
    shuffled.  It lets a few others through, which changes nothing: what their
    windows share with another anchor's is repeated indeed.
    """
    reach = size - ANCHOR
    # The same number is computed from numpy columns below.
    spot = F.expr(f"(digest ^ (place * 2654435761) ^ (pmod(doc, 2147483648) * 2246822519)) & {_SPOTS - 1}")
    words = wanted.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits"))
    marks = np.zeros(_SPOTS >> 6, np.int64)
    found = words.toArrow()
    marks[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks.view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        ahead = np.arange(reach)
        for batch in batches:
            doc, digest = (batch.column(c).to_numpy() for c in _KEY)
            for first, data, at in slices(batch.column("text")):
                place, row, gram, low, high, _ = _located(data, at, size)
                inside = place - at[row]
                spot = (digest[row + first] ^ (inside * 2654435761) ^ (doc[row + first] % (1 << 31) * 2246822519)) & (_SPOTS - 1)
                chosen = np.flatnonzero((marks[spot >> 6] >> (spot & 63).astype(np.uint64)) & _U(1))
                for some in np.array_split(chosen, len(chosen) // 4096 + 1):
                    p, a, b = (x[some, None] for x in (place, low, high))
                    before, after = p - 1 - ahead, p + ANCHOR + ahead
                    table = np.hstack([np.where(before >= a, data[np.maximum(before, 0)], 0), np.where(after < b, data[np.minimum(after, len(data) - 1)], 0)])
                    starts = at[row[some]]
                    keys = [batch.column(c).take(pa.array(row[some] + first)) for c in _KEY]
                    columns = [*keys, *(pa.array(c) for c in (gram[some], place[some] - starts, low[some] - starts, high[some] - starts))]
                    rows = np.arange(len(some) + 1) * 2 * reach
                    yield pa.RecordBatch.from_arrays([*columns, binary_column(table.astype(np.uint8).ravel(), rows)], [*_KEY, "gram", "place", "low", "high", "bytes"])

    return docs.mapInArrow(run, "doc long, digest long, gram long, place long, low long, high long, bytes binary")


def _surroundings(wanted: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The bytes before and after chosen anchors, nearest first, padded with zeros."""
    if wanted.count() <= _SPOTS // 8:
        return _in_place(wanted, docs, size)
    reach = size - ANCHOR
    spots = wanted.groupBy(*_KEY).agg(F.collect_list(F.struct("gram", "place", "low", "high")).alias("spots"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            for i in range(batch.num_rows):
                text = texts[i].as_buffer()
                data = np.frombuffer(text, np.uint8)
                spots = batch.column("spots")[i].values
                place, low, high = (spots.field(c).to_numpy() for c in ("place", "low", "high"))
                table = np.zeros((len(place), 2 * reach), np.uint8)
                for k, (p, a, b) in enumerate(zip(place.tolist(), low.tolist(), high.tolist())):
                    table[k, : p - a] = data[a:p][::-1]
                    table[k, reach : reach + b - p - ANCHOR] = data[p + ANCHOR : b]
                keys = [pa.array(np.full(len(place), batch.column(c)[i].as_py())) for c in _KEY]
                rows = np.arange(len(place) + 1) * 2 * reach
                columns = [*keys, *(spots.field(c) for c in ("gram", "place", "low", "high")), binary_column(table.ravel(), rows)]
                yield pa.RecordBatch.from_arrays(columns, [*_KEY, "gram", "place", "low", "high", "bytes"])

    schema = "doc long, digest long, gram long, place long, low long, high long, bytes binary"
    return docs.join(spots, list(_KEY)).dropDuplicates(list(_KEY)).select(*_KEY, "text", "spots").mapInArrow(run, schema)


def repeated_starts(grams: np.ndarray, table: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which windows around anchors occur around another one with the same hash.

    ``table`` holds each anchor's bytes before it, nearest first, then those
    after it; ``before`` and ``after`` say how many are text.  Entry ``[i, a]``
    of the result stands for the window that begins ``a`` bytes before anchor i.
    Both halves are sorted as suffixes; two windows are equal where the anchors
    lie in one run that shares ``a`` bytes before and the rest after.
    """
    reach = table.shape[1] // 2
    ranks = []
    for half in (table[:, :reach], table[:, reach:]):
        order = deep_shallow_order(half, grams)
        ranks.append((order, shared_lengths(half, order, grams)))
    found = np.zeros((len(grams), reach + 1), bool)
    runs = np.zeros((2, len(grams)), np.int64)
    for a in range(reach + 1):
        for k, (depth, (order, shared)) in enumerate(zip((a, reach - a), ranks)):
            runs[k, order] = np.cumsum(shared < depth)
        fits = np.flatnonzero((before >= a) & (after >= reach - a))
        pair = runs[0, fits] * (len(grams) + 1) + runs[1, fits]
        order = np.argsort(pair, kind="stable")
        same = pair[order][1:] == pair[order][:-1]
        found[fits[order], a] = np.append(False, same) | np.append(same, False)
    return found


def _resolve(rows: DataFrame, size: int, blocks: int) -> DataFrame:
    """Repeated stretches around anchors of one hash with different surroundings."""
    reach = size - ANCHOR
    schema = "doc long, digest long, low long, high long"

    def run(table: pa.Table) -> pa.Table:
        place, low, high = (table.column(c).to_numpy() for c in ("place", "low", "high"))
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(-1, 2 * reach)
        found = repeated_starts(table.column("gram").to_numpy(), data, place - low, high - place - ANCHOR)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        _, last = np.nonzero(edge == -1)
        keys = [table.column(c).take(pa.array(row)) for c in _KEY]
        return pa.table([*keys, pa.array(place[row] - last + 1), pa.array(place[row] - first + size)], [*_KEY, "low", "high"])

    return rows.groupBy(F.pmod("gram", F.lit(blocks))).applyInArrow(run, schema)


def _count_windows(rows: DataFrame, size: int) -> DataFrame:
    """The same stretches for anchors too common for one task: each window around
    them is hashed, and Spark counts the hashes."""
    reach = size - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                place, low, high, gram = (batch.column(c)[i].as_py() for c in ("place", "low", "high", "gram"))
                data = np.frombuffer(batch.column("bytes")[i].as_buffer(), np.uint8)
                text = np.concatenate([data[: place - low][::-1], data[reach : reach + high - place - ANCHOR]])
                windows = mix(window_hash(running_sums(text), reach))
                starts = low + np.arange(len(windows))
                # The anchor's own bytes are left out of the hash: its hash and place stand for them.
                windows = mix(windows + mix((place - starts).astype(np.uint64)) + _U(gram & 0xFFFFFFFFFFFFFFFF))
                keys = [pa.array(np.full(len(windows), batch.column(c)[i].as_py())) for c in _KEY]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(starts), pa.array(windows.view(np.int64))], [*_KEY, "low", "window"])

    windows = rows.mapInArrow(run, "doc long, digest long, low long, window long")
    often = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(often, "window").select(*_KEY, "low", (F.col("low") + size).alias("high"))


def _places(data: np.ndarray, docs: np.ndarray) -> Words:
    """The words of a slice; in scripts that set no spaces, each character is one."""
    after = np.append(data[1:], np.uint8(0))
    # Kana and Han take three bytes and begin with E3 to E9, Thai and Lao with E0 B8 to E0 BB.
    lone = np.flatnonzero(((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)))
    breaks = np.union1d(lone, lone + 3)
    return Words(data, docs, breaks[(breaks > 0) & (breaks < len(data))])


def _word_codes(docs: DataFrame) -> DataFrame:
    """Keyed texts with ``CODE`` bytes in place of each word, and no space between.

    Stretches of equal words are then stretches of equal bytes, of one length
    however long the words are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in slices(batch.column("text")):
                words = _places(data, at)
                codes = mix(stretch_hash(running_sums(data), words.starts, words.ends))
                keys = [batch.column(c).slice(first, len(at) - 1) for c in _KEY]
                yield pa.RecordBatch.from_arrays([*keys, binary_column(codes, words.offsets)], [*_KEY, "text"])

    return docs.mapInArrow(run, "doc long, digest long, text binary")


def _passages(text: bytes, stretches: list[dict]) -> list[dict]:
    """Where the stretches of a text's codes that hold a long passage lie in the text."""
    words = _places(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    whole = [(-(-s["low"] // CODE), s["high"] // CODE) for s in stretches]
    return [{"low": int(words.starts[a]), "high": int(words.ends[b - 1])} for a, b in whole if b - a >= PASSAGE]


def repeated_stretches(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Byte ranges covered by repeated windows, as a list for each keyed text."""
    anchors = stored(_find_anchors(docs, size))
    one = F.struct(*_KEY, "place", "low", "high")
    around = anchors.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(one).alias("one"))
    kinds = around.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1")
    around = stored(around.join(kinds.drop("n"), "gram"))
    # Equal surroundings: every window in them is repeated.
    whole = anchors.join(around.where("n > 1").select("gram", "around"), ["gram", "around"]).select(*_KEY, "low", "high")
    # Different ones: one of each kind is compared with the others.
    wanted = around.where("kinds > 1").select("gram", "one.*", (F.col("kinds") > BLOCK).alias("crowded"))
    few, many = wanted.where("not crowded"), wanted.where("crowded")
    parts = _resolve(_surroundings(few, docs, size), size, max(1, -(-few.count() // BLOCK)))
    if not many.isEmpty():
        parts = parts.unionByName(_count_windows(_surroundings(many, docs, size), size))
    return whole.unionByName(parts).groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("stretches"))


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Cut every byte covered by a window of ``size`` bytes that starts elsewhere too.

    Expects ``doc_id`` and ``text``; keeps the other columns but text, and adds
    kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed
    runs); columns of these names are replaced.  A null text counts as empty.
    Repeated rows are copies of each other and lose all windows.  Windows don't
    cross documents.  ``kept`` may begin or end inside a character.
    """
    return _cut(docs, repeated_stretches(_keyed(docs), size), lambda text, stretches: stretches)


def remove_passages(docs: DataFrame) -> DataFrame:
    """Cut every passage of ``PASSAGE`` or more words that starts elsewhere too.

    As :func:`remove_repeats`, but a window is that many words, whatever their
    length and the space between them.  Cuts begin and end with a word.
    """
    return _cut(docs, repeated_stretches(_word_codes(_keyed(docs)), PASSAGE * CODE), _passages)


def _cut(docs: DataFrame, stretches: DataFrame, places: Callable[[bytes, list[dict]], list[dict]]) -> DataFrame:
    """Texts without their stretches, which ``places`` turns into byte ranges."""
    own = ("text", "kept", "n_bytes", "n_removed", "n_spans")
    others = [f for f in docs.schema.fields if f.name not in own]
    names = [*(f.name for f in others), *own[1:]]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "kept binary, n_bytes long, n_removed long, n_spans long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            kept, removed, spans = [], [], []
            for text, stretches in zip(texts, batch.column("stretches").to_pylist()):
                pieces, at, n = [], 0, 0
                for stretch in places(text, stretches) if stretches else ():
                    low, high = stretch["low"], stretch["high"]
                    if low > at or not n:
                        pieces.append(text[at:low])
                        n += 1
                    at = max(at, high)
                pieces.append(text[at:])
                kept.append(b"".join(pieces))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            columns = [batch.column(f.name) for f in others]
            columns += [pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "__digest": F.xxhash64("text")}).join(
        stretches.withColumnsRenamed({"doc": "__doc", "digest": "__digest"}), ["__doc", "__digest"], "left"
    )
    return joined.select(*(f"`{f.name}`" for f in others), "text", "stretches").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are cut, as a digest."""
    left = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
