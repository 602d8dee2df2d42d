"""How collaboration and topics develop over the publication years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.model import AUTHORED, CONTAINS, EDITED, HAS_KEYWORD, PAPER
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.session import ensure_checkpoint_dir


def dated_papers(graph: PropertyGraph) -> DataFrame:
    """paper and year (int) of the papers whose year is four digits."""
    papers = graph.nodes.where((F.col("label") == PAPER) & F.col("year").rlike("^[0-9]{4}$"))
    return papers.select(F.col("key").alias("paper"), F.col("year").cast("int").alias("year"))


def _ends(graph: PropertyGraph, rel_type: str, source: str, target: str) -> DataFrame:
    return graph.edges.where(F.col("rel_type") == rel_type).select(F.col("src_key").alias(source), F.col("dst_key").alias(target))


def _by_first_year(rows: DataFrame, *who: str) -> DataFrame:
    """year, present and fresh: how many distinct ``who`` a year has, and for how many
    of them it is the first.

    One aggregation gathers the years in which someone occurs, which are few."""
    years = rows.groupBy(*who).agg(F.collect_set("year").alias("years"))
    each = years.select(F.array_min("years").alias("first"), F.explode("years").alias("year"))
    return each.groupBy("year").agg(F.count("*").alias("present"), F.count(F.when(F.col("year") == F.col("first"), 1)).alias("fresh"))


def collaboration_by_year(graph: PropertyGraph) -> DataFrame:
    """One row per year with a paper: papers, authors, new_authors, pairs, new_pairs and
    mean_authors.

    A pair are two people who wrote a paper of that year together; new are those who
    have no paper (together) in an earlier year.  Papers without a four-digit year
    count nowhere.
    """
    dated = dated_papers(graph)
    wrote = _ends(graph, AUTHORED, "name", "paper").join(dated, "paper")
    one, two = wrote.select("paper", "year", F.col("name").alias("a")), wrote.select("paper", F.col("name").alias("b"))
    together = one.join(two, "paper").where("a < b")

    names = ("papers", "authorships", "authors", "new_authors", "pairs", "new_pairs")

    def part(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.select("year", *[F.col(columns[n]) if n in columns else F.lit(0).cast("bigint").alias(n) for n in names]).toDF("year", *names)

    parts = (
        part(dated.groupBy("year").agg(F.count("*").alias("n")), papers="n")
        .unionByName(part(wrote.groupBy("year").agg(F.count("*").alias("n")), authorships="n"))
        .unionByName(part(_by_first_year(wrote, "name"), authors="present", new_authors="fresh"))
        .unionByName(part(_by_first_year(together, "a", "b"), pairs="present", new_pairs="fresh"))
    )
    total = parts.groupBy("year").agg(*[F.sum(n).alias(n) for n in names])
    return total.select(
        "year", "papers", "authors", "new_authors", "pairs", "new_pairs", (F.col("authorships") / F.col("papers")).alias("mean_authors")
    )


def emerging_keywords(graph: PropertyGraph, span: int = 3) -> DataFrame:
    """keyword and growth: keywords that a larger share of the papers of the latest
    ``span`` years carries than of the ``span`` years before."""
    dated = dated_papers(graph)
    latest = dated.agg(F.max("year")).first()[0]
    if latest is None:
        return graph.edges.sparkSession.createDataFrame([], "keyword string, growth double")
    recent, earlier = F.col("year") > latest - span, (F.col("year") <= latest - span) & (F.col("year") > latest - 2 * span)

    def counts(*columns: str) -> list[F.Column]:
        return [F.count(F.when(when, 1)).alias(c) for c, when in zip(columns, (recent, earlier))]

    papers = dated.agg(*counts("recent", "earlier")).first()
    shares = _ends(graph, HAS_KEYWORD, "paper", "keyword").join(dated, "paper").groupBy("keyword").agg(*counts("now", "before"))
    growth = F.col("now") / papers.recent - F.col("before") / max(papers.earlier, 1)
    return shares.select("keyword", growth.alias("growth")).where("growth > 0")


#: People with the most pairs of a volume and a paper, whose papers are counted by group.
PROLIFIC = 16


def _marks(people: DataFrame, prolific: DataFrame, by: str, mark: str) -> DataFrame:
    """The prolific people of each volume or paper, as bits of a number."""
    return people.join(F.broadcast(prolific), "name").groupBy(by).agg(F.bit_or("bit").alias(mark))


def volume_emerging_topics(graph: PropertyGraph, threshold: int = 1) -> DataFrame:
    """Emerging keywords that a volume lacks but its people write about elsewhere.

    People of a volume edited it or wrote a paper in it.  ``score`` is the number of
    papers outside the volume with the keyword and an author among them; pairs of
    volume and keyword with a score above ``threshold`` are returned.

    As no paper of the volume carries such a keyword, all papers of its people that do lie
    outside.  The most prolific people would bring thousands of papers to thousands of
    volumes.  Their papers are counted once for each set of them that volumes share;
    only papers of the others are paired with volumes.
    """
    spark = graph.edges.sparkSession
    ensure_checkpoint_dir(spark)
    rising = emerging_keywords(graph)
    holds = _ends(graph, CONTAINS, "volnr", "paper")
    wrote = _ends(graph, AUTHORED, "name", "paper")
    tagged = _ends(graph, HAS_KEYWORD, "paper", "keyword")
    people = _ends(graph, EDITED, "name", "volnr").unionByName(wrote.join(holds, "paper").select("name", "volnr")).distinct().checkpoint()
    # Only papers with an emerging keyword matter from here on; they go by a number.
    topical = tagged.join(rising.select("keyword"), "keyword", "left_semi")
    papers = topical.groupBy("paper").agg(F.collect_set("keyword").alias("keywords"))
    papers = papers.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    authors = wrote.join(papers.select("paper", "number"), "paper").select("name", "number").checkpoint()

    pairs = F.col("papers") * F.col("volumes")
    output = authors.groupBy("name").agg(F.count("*").alias("papers")).join(people.groupBy("name").agg(F.count("*").alias("volumes")), "name")
    most = output.orderBy(pairs.desc(), "name").limit(PROLIFIC).collect()
    prolific = spark.createDataFrame([(row.name, 1 << bit) for bit, row in enumerate(most)], "name string, bit int")
    on_volume, on_paper = _marks(people, prolific, "volnr", "present"), _marks(authors, prolific, "number", "signed")

    signed = on_paper.join(papers, "number").select("signed", F.explode("keywords").alias("keyword")).groupBy("signed", "keyword").agg(F.count("*").alias("n"))
    sets = on_volume.select("present").distinct().join(signed, F.col("present").bitwiseAND(F.col("signed")) != 0)
    by_set = sets.groupBy("present", "keyword").agg(F.sum("n").alias("n"))
    theirs = on_volume.join(by_set, "present").select("volnr", "keyword", "n")

    others = F.broadcast(prolific.select("name"))
    paired = people.join(others, "name", "left_anti").join(authors.join(others, "name", "left_anti"), "name").select("volnr", "number").distinct()
    counted = F.coalesce(F.col("present").bitwiseAND(F.col("signed")) != 0, F.lit(False))
    rest = paired.join(on_volume, "volnr", "left").join(on_paper, "number", "left").where(~counted).join(papers, "number")
    rest = rest.select("volnr", F.explode("keywords").alias("keyword")).groupBy("volnr", "keyword").agg(F.count("*").alias("n"))

    scores = theirs.unionByName(rest).groupBy("volnr", "keyword").agg(F.sum("n").alias("score")).where(F.col("score") > threshold)
    present = holds.join(topical, "paper").select("volnr", "keyword").distinct()
    return scores.join(present, ["volnr", "keyword"], "left_anti").join(rising, "keyword").select("volnr", "keyword", "growth", "score")
