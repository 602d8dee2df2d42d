"""Exact copies, ranked search and hard negatives against plain versions of their rules.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarflow.llm import exact_copies, hard_negatives, ranked_search


def make_texts():
    rng = random.Random(5)
    words = [a + b for a in ("ka", "Lo", "mi", "7u", "té", "zo") for b in ("n", "r", "S", "lt", "é", "")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(160)]
    texts += [t.replace(" ", "\n\t", 1) for t in texts[:40]] + [texts[3]] * 50
    return [*texts, "", None, None, " ", " ", "w " * 30000, "one,two;ONE", "--- ,"]


@pytest.mark.parametrize("bucket_size, share", [(50_000, 0.5), (20, 0.5), (20, 0.0), (20, 1.0)])
def test_exact_copies_match_grouping(spark, bucket_size, share):
    texts = make_texts()
    first, size = {}, Counter()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(plain):
        first.setdefault(t, i)
        size[t] += 1
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(4)
    found = exact_copies.mark_copies(docs, F.col("doc_id") >= len(texts) * share, bucket_size).collect()
    assert sorted(map(tuple, found)) == [
        (i, first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)
    ]


def test_exact_copies_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_copies.mark_copies(docs, F.col("doc_id") > 0)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found.collect()) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)
    ]
    assert exact_copies.mark_copies(docs.limit(0), F.col("doc_id") > 0).count() == 0


def test_perfect_hash_numbers_without_gaps():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    index = exact_copies.PerfectHash.of(digests)
    assert sorted(index.slots(digests).tolist()) == list(range(5000))


def ranked(texts, item, k):
    """Scores of all documents for one item, word by word."""

    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    held = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    scores = []
    for i, count in held.items():
        m = 75 + (25 * count.total() * n) // total
        score = 0
        for t in terms(item):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score += weight * ((1_000_000_000 * count[t]) // (1000 * count[t] + 12 * m))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("block_chars, k", [(4_000_000, 20), (60, 3)])
def test_ranked_search_matches_scoring_every_document(spark, block_chars, k):
    texts = make_texts()
    items = ["kan Lor mis 7ult tén zo", "ONE two", texts[5], texts[3] + " " + texts[9], "unheard", "", None, "w w w"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, rank int")
    found = ranked_search.search(docs, queries, k, block_chars)
    assert sorted(map(tuple, found.collect())) == [(q, *row) for q, item in enumerate(items) for row in ranked(texts, item, k)]
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


def test_ranked_search_skips_by_joint_impact():
    """Two terms that never meet bound a document by the larger one, not by both."""
    row = {
        "ids": np.arange(4).tobytes(), "lengths": np.ones(4, np.int64).tobytes(), "terms": [0, 1], "found": [2, 2],
        "at": np.array([0, 1, 2, 3], np.uint32).tobytes(), "times": np.ones(4, np.int64).tobytes(),
    }
    block = ranked_search.Block(row, np.array([5, 7]), 4, 4)
    assert block.bound(((0, 1), (1, 1))) == block.bound(((1, 1),)) < block.bound(((0, 1),)) + block.bound(((1, 1),))


def mined(rows, is_anchor, positives, negatives):
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows}
    out = []
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(i, -t) for t, i, l in scored if l != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 5])
def test_hard_negatives_match_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(size=24)).tolist(), int(rng.integers(0, 4))) for i in range(600)]
    rows += [(1000 + i, rows[i % 3][1], i % 4) for i in range(60)]  # copies, so that scores tie
    odd = [(2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan] * 24, 1), (2030, [math.inf] * 24, 2), (2040, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, anchor_block=block)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 10 == 0, 5, 10)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    short = spark.createDataFrame([(0, [1.0], 1), (1, [2.0, 3.0], 1), (2, [1.0], 2), (3, [], 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in hard_negatives.mine(short, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 512, 256 * 256)]
