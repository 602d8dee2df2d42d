"""Collaboration prediction from node embeddings (Spark ML).

Co-author pairs (two people sharing an AUTHORED paper) are positives; each
positive (a, b) is matched with one negative (a, c), where c is a person
picked by a hash of the pair among all people and never a co-author of a --
a deterministic negative sample, one per positive.  A pair's features are the
element-wise product of the two FastRP embeddings (symmetric in the pair).  A
logistic regression is fitted on pairs of known papers and scored (area under the
ROC curve, by the rank-sum formula) on pairs of papers it never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.operators.reports import global_rank


@dataclass(frozen=True)
class LinkModel:
    """Weights of a fitted regression.

    Plans carry these alone: a fitted Spark model holds on to its session, which
    can't be sent to executors once anything in it was observed."""

    weights: list[float]
    intercept: float

    def probability(self, features: Column) -> Column:
        weighted = F.zip_with(features, F.lit(self.weights), lambda x, w: x * w)
        return 1.0 / (1.0 + F.exp(-F.aggregate(weighted, F.lit(self.intercept), lambda total, x: total + x)))


def _pair_features(pairs: DataFrame, emb: DataFrame) -> DataFrame:
    e1 = emb.select(F.col("node_id").alias("person1"), F.col("embedding").alias("e1"))
    e2 = emb.select(F.col("node_id").alias("person2"), F.col("embedding").alias("e2"))
    return pairs.join(e1, "person1").join(e2, "person2").withColumn("features", F.zip_with("e1", "e2", lambda x, y: x * y))


def training_pairs(coauthors: DataFrame, people: DataFrame, everyone: DataFrame) -> DataFrame:
    """(person1, person2, label) with person1 > person2: positives and one
    hashed negative per positive that isn't among ``everyone`` who co-authored."""
    pos = coauthors.select("person1", "person2", F.lit(1.0).alias("label"))
    indexed = global_rank(people.select("node_id").distinct(), [F.col("node_id").asc()], "idx")
    n = indexed.agg(F.max("idx")).first()[0] or 0
    if n < 2:
        return pos.where(F.lit(False))
    pick = pos.select(
        F.col("person1").alias("a"),
        (F.pmod(F.xxhash64("person1", "person2"), F.lit(n)) + 1).alias("idx"),
    )
    cand = pick.join(indexed, "idx").select(
        F.greatest("a", "node_id").alias("person1"), F.least("a", "node_id").alias("person2")
    ).where(F.col("person1") != F.col("person2")).distinct()
    neg = cand.join(everyone.select("person1", "person2"), ["person1", "person2"], "left_anti").select(
        "person1", "person2", F.lit(0.0).alias("label")
    )
    return pos.unionByName(neg)


def area_under_roc(scored: DataFrame) -> float:
    """AUC of scores ``p`` against 0/1 ``label`` by the rank-sum formula
    (Mann-Whitney), ranking with a distributed sort; NaN without both classes."""
    ranked = global_rank(scored, [F.col("p").asc()], "r")
    # Equal scores share the mean of their ranks.
    ties = ranked.groupBy("p").agg(
        F.avg("r").alias("r"), F.count(F.when(F.col("label") == 1.0, 1)).alias("pos"), F.count(F.when(F.col("label") == 0.0, 1)).alias("neg")
    )
    row = ties.agg(F.sum(F.col("r") * F.col("pos")).alias("rank_sum"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()
    pos, neg = row["pos"] or 0, row["neg"] or 0
    if pos == 0 or neg == 0:
        return float("nan")
    return (row["rank_sum"] - pos * (pos + 1) / 2.0) / (pos * neg)


def fit(known: DataFrame, later: DataFrame, emb: DataFrame) -> tuple[LinkModel, float]:
    """A model fitted on labelled pairs, and its AUC on ``later`` ones."""
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = regression.fit(_pair_features(known, emb).withColumn("features", array_to_vector("features")))
    model = LinkModel([float(w) for w in fitted.coefficients], float(fitted.intercept))
    return model, area_under_roc(_pair_features(later, emb).select(model.probability(F.col("features")).alias("p"), "label"))


def score(model: LinkModel, auc: float, candidates: DataFrame, emb: DataFrame) -> DataFrame:
    """person1, person2, probability, heldout_auc for every candidate pair
    (person1 > person2) that has embeddings."""
    pairs = _pair_features(candidates.select("person1", "person2"), emb)
    return pairs.select("person1", "person2", model.probability(F.col("features")).alias("probability"), F.lit(float(auc)).alias("heldout_auc"))
