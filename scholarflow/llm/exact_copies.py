"""Exact copies of texts, found in a minimal perfect hash of the digests seen so far.

The history is kept as a table of buckets.  Each bucket numbers its distinct digests
without gaps by a perfect hash of about three bits a digest; the numbered slots hold
the whole digest and where the text that stays is.  A new text is a copy only if the
digest in its slot equals its own, byte for byte; digests that no slot holds form
groups of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import mix
from scholarflow.llm.components import stored
from scholarflow.sources.tables import read_table

_U = np.uint64
_HISTORY = "bucket int, sizes array<long>, bits binary, digests binary, keepers binary, counts binary"
_GROUPS = "digest binary, keep_id long, group_size long"


class PerfectHash:
    """Numbers n distinct digests from 0 to n - 1.

    Each level gives every digest left over a place among twice as many.  Digests
    alone at their place stay there, the others go on to the next level.  A
    digest's number is the count of taken places before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = _U((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
        return (mix(digests[:, 0] + mix(digests[:, 1] ^ seed)) % _U(size)).astype(np.int64)

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            places = cls._places(digests, len(levels), 2 * len(digests))
            alone = np.bincount(places, minlength=2 * len(digests)) == 1
            levels.append(alone)
            digests = digests[~alone[places]]
        return cls(np.array([len(x) for x in levels], np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest; -1 or any number for one never added."""
        found = np.full(len(digests), -1, np.int64)
        left, first = np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = first + self._places(digests[left], level, size)
            taken = self.bits[places]
            found[left[taken]] = self.before[places[taken]]
            left, first = left[~taken], first + size
        return found


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """SHA-256 digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _longs(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as numbers; a null id comes after all others."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy()


def _binary(digests: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in digests], pa.binary())


def _groups(digests: np.ndarray, keepers: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table({"digest": _binary(digests), "keep_id": keepers, "group_size": counts})


def text_digest(text: str = "text") -> F.Column:
    """The SHA-256 digest of a text, runs of white space taken as one blank; a null
    text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _grouped(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest, with its bucket; partial sums keep a text with
    very many copies from gathering in one task."""
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def digest_history(rows: DataFrame, buckets: int) -> DataFrame:
    """The history of ``rows`` (doc_id, digest): one row per bucket of digests.

    Take as many buckets as keep some 50,000 digests, old or new, in each.
    """

    def build(group: pa.Table) -> pa.Table:
        digests = _digests(group["digest"])
        index = PerfectHash.of(digests)
        order = np.argsort(index.slots(digests))
        return pa.table(
            {
                "bucket": group["bucket"][:1],
                "sizes": pa.array([index.sizes.tolist()], pa.list_(pa.int64())),
                "bits": [np.packbits(index.bits).tobytes()],
                "digests": [digests[order].tobytes()],
                "keepers": [_longs(group["keep_id"])[order].tobytes()],
                "counts": [group["group_size"].to_numpy()[order].tobytes()],
            }
        )

    return _grouped(rows, buckets).groupBy("bucket").applyInArrow(build, _HISTORY)


def add_to_history(history: DataFrame, rows: DataFrame, buckets: int) -> DataFrame:
    """All groups of equal digests once ``rows`` (doc_id, digest) have joined a history.

    Returns digest, keep_id and group_size.  A digest that the history holds keeps
    the text found first, even if a later one has a smaller id; of new ones the
    smallest id stays.  ``buckets`` is the number the history was built with.
    """

    def look_up(old: pa.Table, new: pa.Table) -> pa.Table:
        if not old.num_rows:
            return _groups(_digests(new["digest"]), _longs(new["keep_id"]), new["group_size"].to_numpy())
        bucket = old.to_pylist()[0]
        sizes = np.array(bucket["sizes"], np.int64)
        index = PerfectHash(sizes, np.unpackbits(np.frombuffer(bucket["bits"], np.uint8), count=int(sizes.sum())).astype(bool))
        held = np.frombuffer(bucket["digests"], np.uint64).reshape(-1, 4)
        keepers, counts = np.frombuffer(bucket["keepers"], np.int64), np.frombuffer(bucket["counts"], np.int64).copy()
        if not new.num_rows:
            return _groups(held, keepers, counts)
        digests, sizes = _digests(new["digest"]), new["group_size"].to_numpy()
        slots = index.slots(digests)
        known = (slots >= 0) & (held[slots] == digests).all(axis=1)
        counts[slots[known]] += sizes[known]
        return _groups(
            np.concatenate([held, digests[~known]]),
            np.concatenate([keepers, _longs(new["keep_id"])[~known]]),
            np.concatenate([counts, sizes[~known]]),
        )

    groups = history.groupBy("bucket").cogroup(_grouped(rows, buckets).groupBy("bucket")).applyInArrow(look_up, _GROUPS)
    return groups.withColumn("keep_id", F.expr(f"nullif(keep_id, {np.iinfo(np.int64).max})"))


def mark_copies(docs: DataFrame, arrived: F.Column, bucket_size: int = 50_000) -> DataFrame:
    """Group documents with equal texts and name the one of each group that stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Rows for which
    ``arrived`` is false are the history, the others are looked up in it.  Returns
    one row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    A null text counts as empty, and empty texts equal each other.  Rows without an
    id count as arrived and never stay if their group has an id.  Repeated rows, of
    one id and text, count towards the group's size and stay or go together.
    """
    new = F.coalesce(arrived, F.lit(True)) | F.col("doc_id").isNull()
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"), new.alias("new")))
    total = rows.count()
    buckets = max(1, math.ceil(total / bucket_size))
    history = stored(digest_history(rows.where("not new"), buckets))
    groups = stored(add_to_history(history, rows.where("new"), buckets))
    # Fewer than 1,000 groups can each hold over a thousandth of all rows.
    large = F.col("group_size") > total / 1000
    many = F.broadcast(groups.where(large))
    rows = rows.drop("new")
    found = rows.join(many, "digest").unionByName(rows.join(many, "digest", "left_anti").join(groups.where(~large), "digest"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first one of equal text.

    Ids rise as documents come in: the older half is taken as the history, and the
    newer half is looked up in it.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return mark_copies(docs, F.col("doc_id") > F.lit(middle))
