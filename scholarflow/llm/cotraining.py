"""Judging documents by two classifiers that teach each other.

One view reads the words, the other only the page's metadata and layout.  Each
is trained on the labelled documents, labels all those it is sure of,
and learns from what the other was sure of.  Their calibrated scores are then
combined to judge every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import SPACE, Words, binary_column, mix, slices
from scholarflow.sources.tables import read_table

#: Hashed word features, and layout features cut into so many steps.
TEXT_BITS = 18
STEPS = 12
#: How clearly a word must tell good from bad documents to count.
CLEAR = 2.5
#: Labelled documents that the classifiers are fitted on at most, half of them good.
#: Beyond the labels, they learn from all documents that either is sure of.
LABELLED = 6000

_U = np.uint64
_LAYOUT = 10


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a slice's documents, and their offsets.

    A word counts as a whole and by its beginnings, so that words of one stem
    share what is learned of them.
    """
    kinds = np.stack([words.hashes, mix(words.prefixes(5) + _U(5)), mix(words.prefixes(7) + _U(7))], axis=1)
    return (kinds & _U((1 << TEXT_BITS) - 1)).astype(np.int64).ravel(), words.offsets * kinds.shape[1]


def layout_features(words: Words, raw: np.ndarray, docs: np.ndarray, metadata: list[np.ndarray]) -> np.ndarray:
    """What can be said of a document without reading it: its sizes, shares of
    characters of several kinds, and hashed metadata; one row a document."""
    size = np.diff(docs)
    total = np.maximum(size, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind))
        return (sums[docs[1:]] - sums[docs[:-1]]) / total

    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    mark = (raw > 32) & (raw < 127) & ~letter & ~((raw >= 48) & (raw <= 57))
    n_words = np.diff(words.offsets)
    return np.stack(
        [
            np.log1p(size), np.log1p(n_words), total / np.maximum(n_words, 1), share(mark), share((raw >= 65) & (raw <= 90)),
            share((raw >= 48) & (raw <= 57)), share(raw >= 128), share(raw == 10), *metadata,
        ],
        axis=1,
    ).astype(np.float32)


def fit_logistic(index: np.ndarray, value: np.ndarray, offsets: np.ndarray, target: np.ndarray, size: int, steps: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on sparse rows."""
    model = np.zeros(size + 1)
    row = np.repeat(np.arange(len(target), dtype=np.int32), np.diff(offsets))
    seen = np.full(size + 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, model[index] * value, len(target)) + model[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / len(target)
        slope = np.append(np.bincount(index, error[row] * value, size), error.sum()) + 1e-5 * model
        seen += slope * slope
        model -= 0.3 * slope / np.sqrt(seen)
    return model


@dataclass
class View:
    """One view's features of the documents at hand, as sparse rows."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray
    size: int

    def score(self, odds: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets))
        return np.bincount(row, odds[self.index] * self.value, len(self.offsets) - 1)

    def count(self, good: np.ndarray) -> np.ndarray:
        """How many bad and good documents have each feature and, last, how many
        there are; those where ``good`` is NaN don't count."""
        of = np.repeat(good, np.diff(self.offsets))
        return np.stack([np.append(np.bincount(self.index[of == k], minlength=self.size), (good == k).sum()) for k in (0, 1)])


def log_odds(counts: np.ndarray, clear: float = 0.0) -> np.ndarray:
    """Naive Bayes weights of features, from how many bad and good documents have them.

    Only features count that three documents have, and that differ ``clear``-fold
    (as a logarithm) between good and bad ones; others would only add noise.
    """
    bad, good = np.log((counts[:, :-1] + 0.5) / (counts[:, -1:] + 1))
    return np.where((counts[:, :-1].sum(axis=0) < 3) | (np.abs(good - bad) < clear), 0, good - bad).astype(np.float32)


@dataclass
class Judge:
    """Both views' weights, the layout's steps, what each view's score says alone
    (a factor and a constant), and how the scores combine."""

    text: np.ndarray
    layout: np.ndarray
    edges: np.ndarray
    alone: np.ndarray
    blend: np.ndarray

    def scores(self, index: np.ndarray, offsets: np.ndarray, scale: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Toned-down scores of a slice's documents, a row a view."""
        sums = np.append(0.0, np.cumsum(self.text[index], dtype=np.float64))
        return squash(np.stack([(sums[offsets[1:]] - sums[offsets[:-1]]) * scale, self.layout[steps].sum(axis=1)]))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return chance(self.blend[:2] @ scores + self.blend[2])

    def lessons(self, scores: np.ndarray, sure: float) -> np.ndarray:
        """What each view is sure of: 1 for good, 0 for bad, else NaN."""
        said = chance(self.alone[:, :1] * scores + self.alone[:, 1:])
        return np.where(said >= sure, 1.0, np.where(said <= 1 - sure, 0.0, np.nan))


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def squash(score: np.ndarray) -> np.ndarray:
    """Tone down large scores, which say little more than middling ones."""
    return np.arcsinh(score)


def _stepped(layout: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each layout value's step among that feature's edges, numbered over all features."""
    steps = (layout[:, :, None] >= edges[None, :, :]).sum(axis=2)
    return steps + np.arange(layout.shape[1]) * (STEPS + 1)


def _layout_view(steps: np.ndarray) -> View:
    return View(steps.ravel(), np.ones(steps.size), np.arange(len(steps) + 1) * steps.shape[1], _LAYOUT * (STEPS + 1))


def co_train(text: View, layout: np.ndarray, target: np.ndarray, share: float, teach: Callable[[Judge], list[np.ndarray]], rounds: int = 2) -> Judge:
    """Fit both views on labelled documents and on what they teach each other.

    ``teach`` has a judge label all documents, and returns each view's
    counts of those that the other one was sure of.  A fifth of the labelled rows
    is held back to calibrate the scores and to learn how to combine them.
    ``share`` is the share of good documents among all labelled ones, which the
    sample needn't have.
    """
    edges = np.quantile(layout, np.linspace(0, 1, STEPS + 2)[1:-1], axis=0).T
    views = [text, _layout_view(_stepped(layout, edges))]
    held = np.arange(len(target)) % 5 == 0 if len(target) >= 50 else np.ones(len(target), bool)
    own = [view.count(np.where(held, np.nan, target) if len(target) >= 50 else target) for view in views]
    n, known = held.sum(), target[held]
    odds = lambda p: np.log(max(p, 1e-6) / max(1 - p, 1e-6))
    shift = odds(share) - odds(known.mean())

    def judge(counts: list[np.ndarray]) -> Judge:
        weights = [log_odds(counts[0], CLEAR), log_odds(counts[1])]
        scores = np.stack([squash(view.score(w)[held]) for view, w in zip(views, weights)])
        alone = np.stack([fit_logistic(np.zeros(n, np.int64), row, np.arange(n + 1), known, 1) for row in scores])
        blend = fit_logistic(np.tile([0, 1], n), scores.T.ravel(), np.arange(n + 1) * 2, known, 2)
        alone[:, -1] += shift
        blend[-1] += shift
        return Judge(*weights, edges, alone, blend)

    found = judge(own)
    for _ in range(rounds):
        found = judge([a + b for a, b in zip(own, teach(found))])
    return found


def _views(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of a batch as first row, text features with offsets, document
    scale and layout features."""
    metadata = [(pa.array(batch.column(c)).fill_null("")).to_pandas() for c in ("source", "lang")]
    metadata = [np.array([hash_name(v) for v in column], np.float32) for column in metadata]
    for first, data, docs in slices(batch.column("text")):
        words = Words(data, docs)
        index, offsets = text_features(words)
        rows = slice(first, first + len(docs) - 1)
        scale = np.maximum(np.diff(words.offsets), 1) ** -0.25
        yield first, index, offsets, scale, layout_features(words, data, docs, [m[rows] for m in metadata])


def hash_name(name: str) -> float:
    """A fixed place between 0 and 1 for a source or language."""
    value = np.frombuffer(name.encode()[:64].ljust(64, b"\0"), np.uint64)
    return float(mix(np.array([np.bitwise_xor.reduce(mix(value + np.arange(8, dtype=np.uint64)))]))[0] >> _U(40)) / (1 << 24)


def _sample(docs: DataFrame, marked: DataFrame, labelled: int) -> tuple[View, np.ndarray, np.ndarray, float]:
    """Features of a bounded sample of labelled documents, chosen by hash, and their labels."""
    some = lambda share: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, share))
    sizes = dict(marked.groupBy("good").count().collect())
    # Rejects are rarer, so they are taken more often; the judge allows for it.
    chosen = marked.where(some(0))
    for good, size in sizes.items():
        chosen = chosen.unionByName(marked.where(F.col("good") == good).where(some(labelled / 2 / size)))
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")  # bounded by the limit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(np.float64)
            for first, index, offsets, scale, layout in _views(batch):
                row = np.repeat(np.arange(len(scale)), np.diff(offsets))
                key, count = np.unique((row << TEXT_BITS) | index, return_counts=True)
                at = np.searchsorted(key, np.arange(len(scale) + 1) << TEXT_BITS)
                value = (count * scale[key >> TEXT_BITS]).astype(np.float32)
                columns = [binary_column((key & ((1 << TEXT_BITS) - 1)).astype(np.int32), at), binary_column(value, at), binary_column(layout.ravel(), np.arange(len(scale) + 1) * _LAYOUT)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(good[first : first + len(scale)])], ["index", "value", "layout", "good"])

    found = rows.select("text", "source", "lang", "good").mapInArrow(run, "index binary, value binary, layout binary, good double").toArrow()
    parts = [found.column(c).to_pylist() for c in ("index", "value", "layout")]
    good = found.column("good").to_numpy().astype(np.float64)
    del found
    offsets = np.append(0, np.cumsum([len(x) // 4 for x in parts[0]])).astype(np.int64)
    index, value, layout = (np.frombuffer(b"".join(p), t) for p, t in zip(parts, (np.int32, np.float32, np.float32)))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return View(index, value, offsets, 1 << TEXT_BITS), layout.reshape(-1, _LAYOUT), good, share


def _teach(docs: DataFrame, judge: Judge, sure: float = 0.98) -> list[np.ndarray]:
    """Counts of all documents for each view, by what the other is sure of.

    Their labels play no part here.  Labelled documents, which are few, stay in:
    leaving them out would take a shuffle of all texts."""
    model = docs.sparkSession.sparkContext.broadcast(judge)
    sizes = (1 << TEXT_BITS, _LAYOUT * (STEPS + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = model.value
        counts = [np.zeros((2, size + 1), np.int64) for size in sizes]
        for batch in batches:
            for _, index, offsets, scale, layout in _views(batch):
                steps = _stepped(layout, judge.edges)
                by_text, by_layout = judge.lessons(judge.scores(index, offsets, scale, steps), sure)
                counts[1] += _layout_view(steps).count(by_text)
                row = np.repeat(np.arange(len(scale)), np.diff(offsets))
                taught = ~np.isnan(by_layout)[row]
                key = np.unique((row[taught] << TEXT_BITS) | index[taught])  # a word counts once a document
                at = np.searchsorted(key, np.arange(len(scale) + 1) << TEXT_BITS)
                counts[0] += View(key & (sizes[0] - 1), key, at, sizes[0]).count(by_layout)
        for view, table in enumerate(counts):
            feature = np.flatnonzero(table.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(feature), view)), *(pa.array(c) for c in (feature, *table[:, feature]))], ["view", "feature", "bad", "good"])

    rows = docs.select("text", "source", "lang").mapInArrow(run, "view long, feature long, bad long, good long")
    sums = rows.groupBy("view", "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    view, feature, bad, good = (sums.column(c).to_numpy() for c in ("view", "feature", "bad", "good"))
    found = [np.zeros((2, size + 1), np.int64) for size in sizes]
    for k, table in enumerate(found):
        table[:, feature[view == k]] = bad[view == k], good[view == k]
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, least: float = 0.5) -> DataFrame:
    """Score every document and decide which to keep.

    Expects ``doc_id``, ``text``, ``source`` and ``lang``, and labels with
    ``doc_id`` and ``good`` (1 or 0).  Returns the input columns with quality
    (the chance that a document is good) and accepted; columns of these names are replaced.
    The classifiers are fitted on the labels of a sample, of bounded size, and on what
    they make of all documents; every document is scored.  Null and empty texts are
    judged by their layout; a null source or language counts as an empty one.  Repeated
    rows are judged alike.  Without labels of both kinds nothing can be told apart,
    and all are accepted with a null score.
    """
    marked = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    text, layout, good, share = _sample(docs, marked, labelled)
    kept = [f for f in docs.schema.fields if f.name not in ("quality", "accepted")]
    if len(np.unique(good)) < 2:
        return docs.select(*(f"`{f.name}`" for f in kept), F.lit(None).cast("double").alias("quality"), F.lit(True).alias("accepted"))
    model = docs.sparkSession.sparkContext.broadcast(co_train(text, layout, good, share, lambda judge: _teach(docs, judge)))
    names = [*(f.name for f in kept), "quality", "accepted"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "quality double, accepted boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = model.value
        for batch in batches:
            for first, index, offsets, scale, layout in _views(batch):
                quality = judge.probability(judge.scores(index, offsets, scale, _stepped(layout, judge.edges)))
                columns = [batch.column(f.name).slice(first, len(scale)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(quality), pa.array(quality >= least)], names)

    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents marked good: of high quality and not toxic."""
    marks = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return marks.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source", "lang"])
    return judge_quality(docs, label_table(spark, data_dir)).select("doc_id", "quality", "accepted")
