"""Mixing a corpus to target weights by domain, with soft membership.

A document may belong to several domains in part.  A word classifier fitted on
labelled documents gives each document its chances by domain; projected gradient
steps then find how often to use each document so that the expected tokens by
domain meet the targets.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.session import ensure_checkpoint_dir
from scholarflow.sources.tables import read_table

#: Places for hashed words in the classifier.
PLACES = 4096
#: Labelled documents that the classifier is fitted on at most.
LABELLED = 10_000
#: Shares of tokens by language.
TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def _places(text: Column) -> Column:
    """The places of a text's words, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(PLACES)))


def word_evidence(labelled: DataFrame, domains: list[str]) -> tuple[list[list[float]], list[float]]:
    """What a word in each place adds to each domain's log chance, and the log
    chances to begin with.

    Naive Bayes on the ``text`` and ``domain`` of labelled documents.  The driver
    receives the counts by place and domain, whose number is fixed.
    """
    documents = {r[0]: r[1] for r in labelled.groupBy("domain").count().collect()}
    words = labelled.select("domain", F.explode(_places(F.col("text"))).alias("place")).groupBy("domain", "place").count()
    counts = {(r["domain"], r["place"]): r["count"] for r in words.collect()}
    evidence = []
    for domain in domains:
        row = [counts.get((domain, place), 0) + 0.5 for place in range(PLACES)]
        total = sum(row)
        evidence.append([math.log(n / total) for n in row])
    seen = [documents.get(domain, 0) + 0.5 for domain in domains]
    return evidence, [math.log(n / sum(seen)) for n in seen]


def domain_chances(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add tokens (words) and chances (an array in the order of ``domains``).

    A text without words has the domains' overall chances.
    """
    evidence, prior = word_evidence(labelled, domains)
    # The first domain is the yardstick, so each other needs one sum over the words.
    placed = docs.withColumn("places", _places(F.col("text"))).withColumn("tokens", F.size("places").cast("long"))

    def score(d: int) -> Column:
        gain = F.from_json(F.lit(json.dumps([a - b for a, b in zip(evidence[d], evidence[0])])), "array<double>")
        return F.aggregate("places", F.lit(prior[d] - prior[0]), lambda total, place: total + F.get(gain, place))

    scores = [F.lit(0.0), *(score(d) for d in range(1, len(domains)))]
    scored = placed.withColumn("scores", F.array(*scores)).drop("places")
    # Words of a text lean on each other, so evidence counts by the root of their number.
    raised = F.transform("scores", lambda s: F.exp((s - F.array_max("scores")) / F.sqrt(F.greatest("tokens", F.lit(1)))))
    scored = scored.withColumn("chances", raised).drop("scores")
    total = F.aggregate("chances", F.lit(0.0), lambda s, c: s + c)
    return scored.withColumn("chances", F.transform("chances", lambda c: c / total))


def fit_rates(
    docs: DataFrame, targets: Mapping[str, float], least: float = 0.0, rounds: int = 30, close: float = 1e-4
) -> DataFrame:
    """Add rate: how often to use each document, at least ``least``.

    Expects tokens and chances.  The rates minimise the squared distance of the
    expected tokens by domain from the targets, each measured by what the
    domain has.  Every round is one sum over all documents; the gradient is the
    same few numbers for all, so a document's rate follows from its chances and
    the rounds' gradients, and no rates need to be stored.  The mix keeps the
    corpus' size unless ``least`` asks for more.  Ends after ``rounds``, or when
    all domains are within the share ``close`` of their targets.
    """
    weights = [w / sum(targets.values()) for w in targets.values()]
    size = len(weights)

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * rate * F.col("chances")[d]) for d in range(size)]
        return [x or 0.0 for x in docs.agg(*[s.alias(f"d{i}") for i, s in enumerate(sums)]).first()]

    has = totals(F.lit(1.0))
    budget = max([sum(has), *(least * h / w for h, w in zip(has, weights) if w > 0)])
    slopes: list[list[float]] = []
    rate = F.lit(max(1.0, least))
    for _ in range(rounds):
        gaps = [t - budget * w for t, w in zip(totals(rate), weights)]
        if all(abs(g) <= close * max(budget * w, 1.0) for g, w in zip(gaps, weights)):
            break
        slopes.append([g / h if h else 0.0 for g, h in zip(gaps, has)])
        steps = F.from_json(F.lit(json.dumps(slopes)), "array<array<double>>")

        def step(rate: Column, slope: Column) -> Column:
            down = sum((F.col("chances")[d] * slope[d] for d in range(size)), F.lit(0.0))
            return F.greatest(F.lit(float(least)), rate - down)

        rate = F.aggregate(steps, F.lit(float(max(1.0, least))), step)
    return docs.withColumn("rate", rate)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """How often to use each document so that domains meet their target shares.

    Expects ``doc_id`` and ``text``, and labelled documents with ``text`` and
    ``domain``.  Returns doc_id, tokens, chances (one field a domain), rate and
    copies: the rate rounded up or down by a hash of the document, so that
    copies meet the rate on average.  Null and empty texts have no tokens and
    weigh nothing.  Repeated rows count one by one.  An empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    domains = list(targets)
    scored = domain_chances(docs.select("doc_id", "text"), labelled, domains)
    # The texts are read once; the rounds work on this small table.
    scored = scored.select("doc_id", "tokens", "chances", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("chance")).checkpoint()
    rated = fit_rates(scored, targets, least)
    named = F.struct(*[F.col("chances")[i].alias(d) for i, d in enumerate(domains)])
    copies = F.floor("rate") + (F.col("chance") < F.col("rate") - F.floor("rate")).cast("long")
    return rated.select("doc_id", "tokens", named.alias("chances"), "rate", copies.alias("copies"))


def labelled_languages(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """At most about ``most`` good labelled documents, with their language as domain."""
    good = labels.where("quality = 1 and toxic = 0").select("doc_id")
    share = min(1.0, most / max(1, good.count()))
    chosen = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.where("lang is not null").join(chosen, "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which to use all documents for the target shares of languages."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return mix_to_targets(docs, labelled_languages(docs, labels), TARGETS)
