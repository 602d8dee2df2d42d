"""The best documents for each query by weighted terms, with MaxScore over pairs of terms.

Documents lie in blocks, each with a small index of the queries' terms.  A query's
terms are taken in pairs.  For each pair a block lists the documents that hold both
and keeps their highest joint impact: no document gains more from the pair than that
or than either term alone gives.  This is often far less than the sum of both
maxima, so a query can stop reading whole lists sooner without losing a document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import LOWER, mix, running_sums, slices, stretch_hash
from scholarflow.llm.components import stored
from scholarflow.sources.tables import read_table

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Stands for a missing id, which counts in the statistics but is never found.
_NO_ID = (1 << 63) - 1

_BLOCK = "ids binary, lengths binary, terms array<int>, found array<long>, at binary, times binary, docs long, words long"


def term_hashes(data: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's terms, and where each document's begin among them.

    A term is a longest run of ASCII letters, digits and characters beyond ASCII;
    only A-Z are lower-cased."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _TERM[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = docs[(docs > 0) & (docs < len(data))]
    begins[inner] |= inside[1:-1][inner]  # a term ends with its document
    ends[inner - 1] |= inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = mix(stretch_hash(running_sums(LOWER[data]), starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, docs)


class Vocabulary:
    """Numbers for the terms of a block of queries."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.hashes & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms here, and their numbers."""
        where = np.flatnonzero(self.likely[hashes & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[where]), len(self.hashes) - 1)
        right = self.hashes[number] == hashes[where]
        return where[right], number[right]


def index_blocks(docs: DataFrame, vocabulary: Vocabulary, block: int = 32768) -> DataFrame:
    """Index whole texts by the terms of ``vocabulary``, in blocks of documents.

    A block holds at most ``block`` documents, or some four million entries.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, entries, times, held, count = [], [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            keys, tf = np.concatenate(entries), np.concatenate(times)
            order = np.argsort(keys, kind="stable")
            keys, tf = keys[order], tf[order]
            terms, found = np.unique(keys >> 32, return_counts=True)
            n = np.concatenate(lengths)
            row = {
                "ids": np.concatenate(ids).tobytes(), "lengths": n.tobytes(), "terms": terms.tolist(), "found": found.tolist(),
                "at": (keys & 0xFFFFFFFF).astype(np.uint32).tobytes(), "times": tf.tobytes(), "docs": int((n > 0).sum()), "words": int(n.sum()),
            }
            return pa.RecordBatch.from_pylist([row], _ARROW_BLOCK)

        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            for first, data, offsets in slices(batch.column("text")):
                hashes, begins = term_hashes(data, offsets)
                where, number = vocabulary.find(hashes)
                doc = np.searchsorted(begins, where, "right") - 1 + held
                keys, tf = np.unique(number.astype(np.int64) << 32 | doc, return_counts=True)
                ids.append(names[first : first + len(offsets) - 1])
                lengths.append(np.diff(begins))
                entries.append(keys)
                times.append(tf)
                held, count = held + len(offsets) - 1, count + len(keys)
                if held >= block or count >= 1 << 22:
                    yield flush()
                    ids, lengths, entries, times, held, count = [], [], [], [], 0, 0
        if held:
            yield flush()

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text").mapInArrow(index, _BLOCK)


_ARROW_BLOCK = pa.schema(
    [
        ("ids", pa.binary()), ("lengths", pa.binary()), ("terms", pa.list_(pa.int32())), ("found", pa.list_(pa.int64())),
        ("at", pa.binary()), ("times", pa.binary()), ("docs", pa.int64()), ("words", pa.int64()),
    ]
)


class Block:
    """One block's index, with the impact of every entry."""

    def __init__(self, row: dict, weights: np.ndarray, docs: int, words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        n = np.frombuffer(row["lengths"], np.int64)
        at, tf = np.frombuffer(row["at"], np.uint32).astype(np.int64), np.frombuffer(row["times"], np.int64)
        damping = 75 + (25 * n * docs) // max(words, 1)
        impact = (1_000_000_000 * tf) // (1000 * tf + 12 * damping[at]) * np.repeat(weights[row["terms"]], row["found"])
        ends = np.cumsum(row["found"]).tolist()
        self.lists = {t: (at[e - c : e], impact[e - c : e]) for t, c, e in zip(row["terms"], row["found"], ends)}
        self.pairs: dict[tuple, int] = {}

    def bound(self, pair: tuple[tuple[int, int], ...]) -> int:
        """The most that any document gains from a pair of (term, repeats)."""
        if pair not in self.pairs:
            held = [(self.lists[t][0], self.lists[t][1] * times) for t, times in pair if t in self.lists]
            most = max((int(impact.max()) for _, impact in held), default=0)
            if len(held) == 2:
                _, i, j = np.intersect1d(held[0][0], held[1][0], assume_unique=True, return_indices=True)
                if len(i):
                    most = max(most, int((held[0][1][i] + held[1][1][j]).max()))
            self.pairs[pair] = most
        return self.pairs[pair]

    def search(self, pairs: list[tuple[tuple[int, int], ...]], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that may be among the ``k`` best and
        score at least ``floor``."""
        bounds = sorted(((self.bound(p), p) for p in pairs), reverse=True)
        rest = sum(b for b, _ in bounds)
        scores = np.zeros(len(self.ids), np.int64)
        alive = None
        for bound, pair in bounds:
            if not bound:
                break
            if alive is None and len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            if rest < floor or alive is not None:
                # No document outside those already met can reach the floor.
                alive = np.flatnonzero(scores + rest >= floor) if alive is None else alive[scores[alive] + rest >= floor]
            for term, times in pair:
                if term not in self.lists:
                    continue
                at, impact = self.lists[term]
                if alive is None:
                    scores[at] += impact * times
                elif len(alive):
                    place = np.minimum(np.searchsorted(at, alive), len(at) - 1)
                    scores[alive] += np.where(at[place] == alive, impact[place] * times, 0)
            rest -= bound
        found = np.flatnonzero(scores >= floor) if alive is None else alive[scores[alive] >= floor]
        return found, scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(docs: DataFrame, items: list[list[str]], k: int) -> DataFrame:
    """query, doc_id and score of the best documents for some queries, by their places
    in ``items``; a query is a list of texts."""
    counted = []
    for texts in items:
        hashes = [term_hashes(data, at)[0] for _, data, at in slices(pa.array(texts, pa.string()))]
        counted.append(Counter(np.concatenate([np.zeros(0, np.uint64), *hashes]).tolist()))
    vocabulary = Vocabulary(np.array([h for c in counted for h in c], np.uint64))
    spark = docs.sparkSession
    blocks = stored(index_blocks(docs, vocabulary))
    filled, words = blocks.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = blocks.select(F.explode(F.arrays_zip("terms", "found")).alias("x")).groupBy("x.terms").agg(F.sum("x.found")).collect()
    weights = np.zeros(len(vocabulary.hashes), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
    queries = []
    for count in counted:
        terms = [(int(np.searchsorted(vocabulary.hashes, np.uint64(h))), times) for h, times in count.items()]
        terms.sort(key=lambda t: (-weights[t[0]] * t[1], t[0]))  # terms of like weight make a pair
        queries.append([tuple(terms[i : i + 2]) for i in range(0, len(terms), 2)])
    plan = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], weights, filled, words)
                for q, pairs in enumerate(queries):
                    ids, scores = best[q]
                    at, new = block.search(pairs, k, max(1, int(scores[-1])) if len(scores) == k else 1)
                    if len(at):
                        best[q] = _best(np.concatenate([ids, block.ids[at]]), np.concatenate([scores, new]), k)
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], ["query", "doc_id", "score"])

    found = blocks.drop("docs", "words").mapInArrow(search, "query long, doc_id long, score long")
    found = found.where(F.col("doc_id") != _NO_ID)
    # First among a part of the documents, so that no query's rows all meet in one task.
    part = "row_number() over (partition by query, pmod(doc_id, 61) order by score desc, doc_id) as nth"
    found = found.selectExpr("*", part).where(F.col("nth") <= k).drop("nth")
    whole = "cast(row_number() over (partition by query order by score desc, doc_id) as int) as rank"
    return found.selectExpr("query", whole, "doc_id", "score").where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, block_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` highest-scoring documents for each query, equal scores by smaller id.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    ignored.  Returns item_id, rank from 1, doc_id and score.  Queries are taken in
    blocks of about ``block_chars`` characters, each in one pass over the documents.

    A query's score sums, over its terms with repeats, the term's weight (higher for
    rarer terms) times a share that grows with its count in the document and falls
    with the document's length; all but the weights is exact integer arithmetic.

    Null and empty texts have no terms: such queries find nothing, such documents are
    never found and don't count.  Queries without an id find nothing; rows that
    share an item_id make one query of their distinct texts.  Documents without an
    id count but aren't returned, and repeated ones each take a rank.
    """
    spark = docs.sparkSession
    items = queries.where("item_id is not null and text is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_chars))
    kind = queries.schema["item_id"].dataType.simpleString()
    results = []
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], f"query long, item_id {kind}")
        found = _search(docs, [row.texts for row in asked], k)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to find leaked test questions."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return search(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
