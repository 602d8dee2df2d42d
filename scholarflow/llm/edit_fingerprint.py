"""Document fingerprints that follow edit distance.

A text is read by a random walk that all texts share: at each time the walk
either stays at its character or moves to the next, as a table of random bits
says for that time and character.  Two texts that differ by few edits soon
walk in step again, so the characters seen at equal times are mostly equal.
A fingerprint samples what is seen at a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import mix
from scholarflow.session import shuffle_partitions
from scholarflow.sources.tables import read_table

#: Sampled times; each gives a hexadecimal digit.
SAMPLES = 256
#: Samples in a band, of which texts must share one to be compared.
BAND = 8
#: Characters seen at a sampled time.
GRAM = 4
#: Characters walked at once.
_BLOCK = 1 << 22

_U = np.uint64
_CLASSES, _PERIOD = 64, 4096
_random = np.random.default_rng(20)


def _waits() -> np.ndarray:
    """How long a walk stays at a character of each class from each time on."""
    moves = _random.random((_CLASSES, _PERIOD)) < 0.5
    moves[:, -1] = True
    waits = np.ones((_CLASSES, _PERIOD), np.int32)
    for t in range(_PERIOD - 2, -1, -1):
        waits[:, t] = np.where(moves[:, t], 1, waits[:, t + 1] + 1)
    return waits.ravel()


def _sample_times() -> np.ndarray:
    """For each sample a time, or none (-1), between each two powers of two.

    A text uses the latest that its walk reaches.  These times are spread over the
    whole walk, and a little more or less text changes only few of them.
    """
    low = np.int64(1) << np.arange(40, dtype=np.int64)
    times = low + (_random.random((SAMPLES, len(low))) * low).astype(np.int64)
    return np.where(_random.random(times.shape) < 0.5, times, -1)


_WAITS, _TIMES = _waits(), _sample_times()


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SAMPLES`` values from 0 to 15 for each text; an empty text has 16s."""
    lengths = np.array([len(t) for t in texts], np.int64)
    result = np.full((len(texts), SAMPLES), 16, np.uint8)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    first = 0
    while first < len(order):
        last = max(first + 1, first + int(np.searchsorted(np.cumsum(lengths[order[first:]]), _BLOCK, "right")))
        rows = order[first:last]
        result[rows] = _walk([texts[i] for i in rows.tolist()], lengths[rows])
        first = last
    return result


def _walk(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """Fingerprints of non-empty texts, longest first."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.cumsum(lengths) - lengths
    row_of = (mix(codes.astype(_U) + _U(1)) % _U(_CLASSES)).astype(np.int32) * _PERIOD
    left = np.empty(len(codes), np.int64)  # when the walk leaves each character
    now = np.zeros(len(texts), np.int64)
    still = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    for step, active in enumerate(still.tolist()):
        at = begin[:active] + step
        now[:active] += _WAITS[row_of[at] + (now[:active] & (_PERIOD - 1))]
        left[at] = now[:active]
    result = np.empty((len(texts), SAMPLES), np.uint8)
    for i, (start, n) in enumerate(zip(begin.tolist(), lengths.tolist())):
        times = np.where(_TIMES < now[i], _TIMES, 0).max(axis=1)
        seen = np.searchsorted(left[start : start + n], np.maximum(times, 0), "right")
        value = np.zeros(SAMPLES, _U)
        for k in range(GRAM):
            inside = seen + k < n
            value = mix(value + np.where(inside, codes[start + np.minimum(seen + k, n - 1)] + 1, 0).astype(_U))
        result[i] = value & _U(15)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of samples that agree, less what chance explains: 0 to 1, and 1 for equal texts."""
    agree = (a == b).mean(axis=-1)
    return np.clip((agree - 1 / 16) / (15 / 16), 0.0, 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal digits; an empty text's is empty."""
    digits = np.frombuffer(b"0123456789abcdef ", np.uint8)[prints]
    return [row.tobytes().decode().strip() for row in digits]


def from_text(texts: list[str]) -> np.ndarray:
    """The reverse of :func:`as_text`."""
    value = np.full(256, 16, np.uint8)
    value[list(b"0123456789abcdef")] = np.arange(16)
    return value[np.frombuffer("".join(t or " " * SAMPLES for t in texts).encode(), np.uint8)].reshape(-1, SAMPLES)


def in_order_with_ahead(docs: DataFrame) -> DataFrame:
    """Documents by falling ``doc_id``, each stretch followed by the row after it.

    Each part of the ids goes to one task in order.  The row that follows a part
    in the next one is sent along, marked ``ahead``; the last part is followed by
    the very first row.  A null id comes last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("key"))
    parts = shuffle_partitions(docs.sparkSession)
    bounds = ids.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 10_000), F.max("key")).first()
    ends, top = sorted(set(bounds[0] or [])), bounds[1]
    part = F.size(F.filter(F.array(*[F.lit(e) for e in ends]) if ends else F.array().cast("array<bigint>"), lambda e: e < F.col("key")))
    place = [F.struct(part.alias("part"), F.lit(False).alias("ahead"))]
    place.append(F.when(F.col("key").isin(ends), F.struct((part + 1).alias("part"), F.lit(True).alias("ahead"))))
    place.append(F.when(F.col("key") == top, F.struct(F.lit(0).alias("part"), F.lit(True).alias("ahead"))))
    rows = docs.select("doc_id", "text", key.alias("key")).withColumn("place", F.explode(F.array(*place))).where("place is not null")
    return (
        rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "key", "place.part", "place.ahead")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "ahead", F.desc("key"), "text")
        .select("doc_id", "text", "part", "ahead")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version of it with its second half replaced.

    Expects ``doc_id`` and ``text``; other columns are ignored.  The last half of
    the characters (rounded down) gives way to as many from the beginning of the
    document with the next smaller id, or to all it has.  Returns doc_id,
    n_chars, the edited text, both fingerprints, and the likeness of the
    text's to the edited one's and to the next document's.  A null text counts
    as empty.  Repeated rows follow each other; a single row follows itself.
    """
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                ids, texts, parts, ahead = (batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "ahead"))
                prints = fingerprints(texts)
                if held:
                    ids, texts, parts, ahead = ([h, *rest] for h, rest in zip(held, (ids, texts, parts, ahead)))
                    prints = np.concatenate([held[4], prints])
                held = ids[-1], texts[-1], parts[-1], ahead[-1], prints[-1:]
                rows = [i for i in range(len(ids) - 1) if not ahead[i] and parts[i] == parts[i + 1]]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in rows]
                after = fingerprints(edited)
                at = np.array(rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[i] for i in rows], pa.int64()),
                        pa.array([len(texts[i]) for i in rows], pa.int64()),
                        pa.array(edited, pa.string()),
                        pa.array(as_text(prints[at]), pa.string()),
                        pa.array(as_text(after), pa.string()),
                        pa.array(likeness(prints[at], after)),
                        pa.array(likeness(prints[at], prints[at + 1])),
                    ],
                    names,
                )

    return in_order_with_ahead(docs).mapInArrow(run, schema)


def similar_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """For each document an earlier one whose fingerprint is much like its own.

    Fingerprints that agree in a band of samples meet; each is compared with
    the smallest id in each of its bands, so a large group makes no pairs among
    itself.  Returns doc_id, copy_of and likeness for the matches at ``least``,
    one row each, the most alike first, then the smallest id.
    """
    prints = prints.select("doc_id", "fingerprint").where("doc_id is not null and fingerprint <> ''")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)), lambda k: F.xxhash64(k, F.substring("fingerprint", k * BAND + 1, F.lit(BAND)))
    )
    banded = prints.select("doc_id", F.explode(bands).alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("copy_of"))
    pairs = banded.join(first, "band").where("doc_id > copy_of").select("doc_id", "copy_of").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = likeness(from_text(batch.column("fingerprint").to_pylist()), from_text(batch.column("other").to_pylist()))
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy_of"), pa.array(near)], ["doc_id", "copy_of", "likeness"])
            yield rows.filter(pa.array(near >= least))

    other = prints.select(F.col("doc_id").alias("copy_of"), F.col("fingerprint").alias("other"))
    found = pairs.join(prints, "doc_id").join(other, "copy_of").mapInArrow(run, "doc_id long, copy_of long, likeness double")
    best = F.max_by(F.struct("copy_of", "likeness"), F.struct("likeness", -F.col("copy_of")))
    return found.groupBy("doc_id").agg(best.alias("best")).select("doc_id", "best.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they follow a large edit."""
    found = compare_with_edits(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
