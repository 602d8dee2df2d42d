"""Link prediction by shared neighbours.

N(v) is the set of nodes joined to v by a stored edge of any type, in either
direction.  Since no two stored edges join the same two nodes, the mirrored
edge list *is* the neighbour relation without de-duplication.

Pairs are found through their shared neighbours: for every neighbour z, the
nodes of the wanted label around z are paired (a "wedge" join on z), and
per pair the wedges are aggregated.  The work is the sum over z of d(z)^2,
the size of the answer's support, so nothing is sampled.  A hub z (say a
keyword on a tenth of all papers) would put d(z)^2 pairs on one task; the
join is therefore salted per hub: the left rows of z are split into
ceil(d(z) / hub_chunk) slices and the right rows are replicated to each
slice, so no task pairs more than ``hub_chunk`` x d(z) rows.

Measures (Liben-Nowell & Kleinberg 2003; Adamic & Adar 2003; Zhou, Lu &
Zhang 2009; Barabasi & Albert 1999)::

    commonNeighbors         |N(a) & N(b)|
    adamicAdar              sum over shared z of 1 / ln |N(z)|
    resourceAllocation      sum over shared z of 1 / |N(z)|
    preferentialAttachment  |N(a)| * |N(b)|
    totalNeighbors          |N(a) | N(b)|  =  |N(a)| + |N(b)| - common
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.operators.graph import label_of
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.operators.reports import global_rank

ALGORITHMS = (
    "commonNeighbors",
    "adamicAdar",
    "resourceAllocation",
    "preferentialAttachment",
    "totalNeighbors",
)
# Measures that are zero for a pair without a shared neighbour.
WEDGE_ALGORITHMS = ("commonNeighbors", "adamicAdar", "resourceAllocation")

DEFAULT_HUB_CHUNK = 2048


def neighbours(graph: PropertyGraph) -> DataFrame:
    """(node_id, nbr_id): one row per neighbour of each node."""
    e = graph.edges
    return e.select(F.col("src_id").alias("node_id"), F.col("dst_id").alias("nbr_id")).unionByName(
        e.select(F.col("dst_id").alias("node_id"), F.col("src_id").alias("nbr_id"))
    )


def degrees(nb: DataFrame) -> DataFrame:
    """(node_id, deg) with deg = |N(node)|."""
    return nb.groupBy("node_id").agg(F.count(F.lit(1)).alias("deg"))


def _score(algorithm: str, cn: Column, aa: Column, ra: Column, d1: Column, d2: Column) -> Column:
    if algorithm == "commonNeighbors":
        return cn.cast("double")
    if algorithm == "adamicAdar":
        return aa
    if algorithm == "resourceAllocation":
        return ra
    if algorithm == "preferentialAttachment":
        return (d1 * d2).cast("double")
    if algorithm == "totalNeighbors":
        return (d1 + d2 - cn).cast("double")
    raise ValueError(f"unknown link prediction algorithm {algorithm!r}; one of {ALGORITHMS}")


def wedge_scores(
    nb: DataFrame,
    label: str,
    members: DataFrame | None = None,
    hub_chunk: int = DEFAULT_HUB_CHUNK,
) -> DataFrame:
    """Per pair of ``label`` nodes with a shared neighbour: node1 > node2,
    cn (shared neighbours), aa (sum 1/ln deg z), ra (sum 1/deg z).

    ``members`` (a DataFrame with ``node_id``) restricts both ends of a pair;
    the neighbours z and their degrees still count over the whole graph.
    """
    side = nb.where(label_of(F.col("node_id")) == label)
    if members is not None:
        side = side.join(members.select("node_id").distinct(), "node_id", "left_semi")
    # Per neighbour z: its full degree, and how many wanted nodes surround it.
    zinfo = nb.groupBy(F.col("nbr_id").alias("z")).agg(
        F.count(F.lit(1)).alias("deg_z"),
        F.count(F.when(label_of(F.col("node_id")) == label, 1)).alias("fan"),
    )
    zinfo = zinfo.where(F.col("fan") >= 2).withColumn(
        "slices", F.greatest(F.lit(1), F.ceil(F.col("fan") / F.lit(hub_chunk))).cast("int")
    )
    around = side.select("node_id", F.col("nbr_id").alias("z")).join(zinfo, "z")
    left = around.select(
        "z",
        F.col("node_id").alias("node1"),
        "deg_z",
        F.pmod(F.xxhash64("node_id"), F.col("slices")).cast("int").alias("slice"),
    )
    right = around.select(
        "z",
        F.col("node_id").alias("node2"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
    )
    wedges = left.join(right, ["z", "slice"]).where(F.col("node1") > F.col("node2"))
    return wedges.groupBy("node1", "node2").agg(
        F.count(F.lit(1)).alias("cn"),
        F.sum(1.0 / F.log(F.col("deg_z"))).alias("aa"),
        F.sum(1.0 / F.col("deg_z")).alias("ra"),
    )


def pairs_sharing_several(nb: DataFrame, label: str, least: int = 2, hub_chunk: int = DEFAULT_HUB_CHUNK) -> DataFrame:
    """node1 > node2 and cn for pairs of ``label`` nodes that share at least ``least``
    neighbours, without pairing all nodes around the largest hubs.

    Neighbours are numbered in one order for all, rarest first.  Two nodes with
    ``least`` in common share one even when each leaves out its last ``least - 1``:
    those, the most common ones, never bring pairs about.  Nodes carry all their numbers
    to each neighbour, so a pair is counted where it meets, at the first one it shares,
    and pairs are never shuffled.
    """
    side = nb.where(label_of(F.col("node_id")) == label)
    fans = global_rank(side.groupBy("nbr_id").agg(F.count("*").alias("fan")), ["fan", "nbr_id"], "z")
    around = side.join(fans, "nbr_id").groupBy("node_id").agg(F.sort_array(F.collect_list("z")).alias("all"))
    around = around.where(F.size("all") >= least).checkpoint()
    first = around.select("node_id", "all", F.explode(F.slice("all", F.lit(1), F.size("all") - (least - 1))).alias("z"))
    slices = first.groupBy("z").agg(F.ceil(F.count("*") / hub_chunk).cast("int").alias("slices"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = first.join(slices, "z")
    left = placed.select("z", F.col("node_id").alias("node1"), F.col("all").alias("a1"), F.pmod(F.xxhash64("node_id"), "slices").cast("int").alias("slice"))
    right = placed.select("z", F.col("node_id").alias("node2"), F.col("all").alias("a2"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    shared = F.array_intersect("a1", "a2")
    met = left.join(right, ["z", "slice"]).where("node1 > node2").select("node1", "node2", "z", shared.alias("shared"))
    return met.where((F.size("shared") >= least) & (F.get("shared", F.lit(0)) == F.col("z"))).select("node1", "node2", F.size("shared").cast("long").alias("cn"))


def _with_degrees(pairs: DataFrame, deg: DataFrame) -> DataFrame:
    d1 = deg.select(F.col("node_id").alias("node1"), F.col("deg").alias("deg1"))
    d2 = deg.select(F.col("node_id").alias("node2"), F.col("deg").alias("deg2"))
    return pairs.join(d1, "node1").join(d2, "node2")


def pair_scores(
    graph: PropertyGraph,
    label: str = "Person",
    algorithm: str = "commonNeighbors",
    members: DataFrame | None = None,
    hub_chunk: int = DEFAULT_HUB_CHUNK,
) -> DataFrame:
    """node1, node2, score for every pair of ``label`` nodes (restricted to
    ``members`` if given) that shares at least one neighbour."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown link prediction algorithm {algorithm!r}; one of {ALGORITHMS}")
    nb = neighbours(graph)
    pairs = wedge_scores(nb, label, members, hub_chunk)
    if algorithm in WEDGE_ALGORITHMS:
        score = _score(algorithm, F.col("cn"), F.col("aa"), F.col("ra"), None, None)
        return pairs.select("node1", "node2", score.alias("score"))
    with_deg = _with_degrees(pairs, degrees(nb))
    score = _score(algorithm, F.col("cn"), F.col("aa"), F.col("ra"), F.col("deg1"), F.col("deg2"))
    return with_deg.select("node1", "node2", score.alias("score"))


def all_pairs(ids: DataFrame, id_col: str = "node_id", chunk: int = 4096) -> DataFrame:
    """Every unordered pair (node1 > node2) of the distinct ids, enumerated
    over a grid of hash chunks so that no task pairs more than chunk^2 rows.

    Used only where the answer is every pair of a given list (measures that
    are positive without a shared neighbour, or a negative threshold).
    """
    distinct_ids = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    n = distinct_ids.count()
    chunks = max(1, -(-n // chunk))
    tagged = distinct_ids.withColumn("c", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    left = tagged.select(
        F.col("id").alias("a"),
        F.col("c").alias("k1"),
        F.explode(F.sequence(F.col("c"), F.lit(chunks - 1))).alias("k2"),
    )
    right = tagged.select(
        F.col("id").alias("b"),
        F.explode(F.sequence(F.lit(0), F.col("c"))).alias("k1"),
        F.col("c").alias("k2"),
    )
    joined = left.join(right, ["k1", "k2"]).where((F.col("k1") < F.col("k2")) | (F.col("a") > F.col("b")))
    return joined.select(
        F.greatest("a", "b").alias("node1"), F.least("a", "b").alias("node2")
    )


def bulk_scores(
    graph: PropertyGraph,
    ids: DataFrame,
    label: str = "Person",
    algorithm: str = "commonNeighbors",
    threshold: float = 0.0,
    hub_chunk: int = DEFAULT_HUB_CHUNK,
) -> DataFrame:
    """Pairs of distinct members of ``ids`` (of ``label``, in the graph) with
    score > threshold; node1 > node2."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown link prediction algorithm {algorithm!r}; one of {ALGORITHMS}")
    label_nodes = graph.nodes.where(F.col("label") == label).select("node_id")
    members = ids.select("node_id").where(F.col("node_id").isNotNull()).distinct().join(
        label_nodes, "node_id", "left_semi"
    )
    if algorithm in WEDGE_ALGORITHMS and threshold >= 0:
        scored = pair_scores(graph, label, algorithm, members, hub_chunk)
    else:
        nb = neighbours(graph)
        shared = wedge_scores(nb, label, members, hub_chunk)
        pairs = all_pairs(members).join(shared, ["node1", "node2"], "left").na.fill(
            {"cn": 0, "aa": 0.0, "ra": 0.0}
        )
        with_deg = _with_degrees(pairs, degrees(nb))
        score = _score(algorithm, F.col("cn"), F.col("aa"), F.col("ra"), F.col("deg1"), F.col("deg2"))
        scored = with_deg.select("node1", "node2", score.alias("score"))
    return scored.where(F.col("score") > F.lit(threshold))


def pair_score(
    graph: PropertyGraph, id1: str, id2: str, algorithm: str = "commonNeighbors"
) -> DataFrame:
    """One row (node1=id1, node2=id2, score) if both ids are nodes, else none.

    Both neighbourhoods are filtered out of the neighbour table, the shared
    ones joined on z, and everything folded into one aggregate row.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown link prediction algorithm {algorithm!r}; one of {ALGORITHMS}")
    nb = neighbours(graph)
    n1 = nb.where(F.col("node_id") == id1).select(F.col("nbr_id").alias("z"))
    n2 = nb.where(F.col("node_id") == id2).select(F.col("nbr_id").alias("z"))
    zdeg = nb.join(n1.join(n2, "z", "left_semi"), nb["nbr_id"] == F.col("z"), "left_semi")
    shared = degrees(zdeg.select(F.col("nbr_id").alias("node_id")))
    present = graph.nodes.where(F.col("node_id").isin(id1, id2)).select("node_id")
    tagged = (
        n1.select(F.lit(1).alias("t"), F.lit(None).cast("long").alias("d"))
        .unionByName(n2.select(F.lit(2).alias("t"), F.lit(None).cast("long").alias("d")))
        .unionByName(shared.select(F.lit(3).alias("t"), F.col("deg").alias("d")))
        .unionByName(
            present.select(
                F.when(F.col("node_id") == id1, F.lit(4)).otherwise(F.lit(5)).alias("t"),
                F.lit(None).cast("long").alias("d"),
            )
        )
    )
    agg = tagged.agg(
        F.count(F.when(F.col("t") == 1, 1)).alias("deg1"),
        F.count(F.when(F.col("t") == 2, 1)).alias("deg2"),
        F.count(F.when(F.col("t") == 3, 1)).alias("cn"),
        F.coalesce(F.sum(F.when(F.col("t") == 3, 1.0 / F.log(F.col("d")))), F.lit(0.0)).alias("aa"),
        F.coalesce(F.sum(F.when(F.col("t") == 3, 1.0 / F.col("d"))), F.lit(0.0)).alias("ra"),
        F.max(F.when(F.col("t") == 4, 1)).alias("has1"),
        F.max(F.when(F.col("t") == 5, 1)).alias("has2"),
    )
    found = F.col("has1").isNotNull() & (
        F.col("has2").isNotNull() | F.lit(id1 == id2)
    )
    score = _score(algorithm, F.col("cn"), F.col("aa"), F.col("ra"), F.col("deg1"), F.col("deg2"))
    return agg.where(found).select(
        F.lit(id1).alias("node1"), F.lit(id2).alias("node2"), score.alias("score")
    )


def as_possibly_related(pairs: DataFrame, a: str = "node1", b: str = "node2") -> DataFrame:
    """Scored pairs as display edges of type POSSIBLY_RELATED."""
    return pairs.select(
        F.lit("POSSIBLY_RELATED").alias("rel_type"),
        F.col(a).alias("src_id"),
        F.col(b).alias("dst_id"),
        F.col("score").alias("weight"),
    )
