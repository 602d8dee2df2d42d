"""Community detection on an undirected projection, and what is built on it.

Both algorithms are loops of DataFrame rounds.  Per round only scalars reach
the driver (how many nodes changed, a gain in modularity); the state
(node -> community) stays distributed and is checkpointed to the shared
checkpoint folder every round so that the lineage stays short and a lost
executor recomputes at most one round.  Nodes go by their numbers in the order
of their ids: a round shuffles one row of numbers for each edge, and the
smallest number is the smallest id.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.operators.graph import label_of
from scholarflow.operators.ingest import PropertyGraph
from scholarflow.operators.reports import global_rank
from scholarflow.session import ensure_checkpoint_dir, fresh_scratch_path, shuffle_partitions

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
#: Rounds of moves that gain less than this share of what their level gained are left to the next level.
_LEVEL_SHARE = 0.05
#: Edges, seen from both ends, around the nodes that a task moves one after the other.
_BLOCK_ROWS = 1 << 20


def _numbered(adjacency: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes as node_id and node, their number in the order of ids, and the weighted
    adjacency (src, dst, w) between numbers."""
    ids = global_rank(nodes.select("node_id"), [F.col("node_id").asc()], "node").checkpoint()
    src, dst = (ids.select(F.col("node_id").alias(f"{end}_id"), F.col("node").alias(end)) for end in ("src", "dst"))
    weight = F.col("weight").cast("double") if "weight" in adjacency.columns else F.lit(1.0)
    return ids, adjacency.join(src, "src_id").join(dst, "dst_id").select("src", "dst", weight.alias("w"))


def _named(found: DataFrame, ids: DataFrame) -> DataFrame:
    """(node_id, community) with ids in place of the numbers in node and c."""
    names = ids.select(F.col("node_id").alias("community"), F.col("node").alias("c"))
    return found.join(ids, "node").join(names, "c").select("node_id", "community")


def _stored(df: DataFrame) -> DataFrame:
    """The same rows as a table.  A checkpoint keeps what the optimizer knew of its
    columns, which doubles with each round of joins."""
    path = fresh_scratch_path(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _adjacency(edges: DataFrame, key: str) -> DataFrame:
    spark = edges.sparkSession
    return edges.repartition(shuffle_partitions(spark), key).persist()


# --------------------------------------------------------------------------
# Label propagation (Raghavan, Albert & Kumara 2007), synchronous.
# --------------------------------------------------------------------------


def _links(table: pa.Table) -> pa.Table:
    """All edges over which one block of nodes hears another, as one row.

    ``wanted`` are the places of the heard nodes in their block.  Each edge has the place
    of its hearing node in ``ear``, and of the heard one among ``wanted`` in ``slot``.
    """
    wanted, slot = np.unique(table["heard"].to_numpy(), return_inverse=True)
    places = {"ear": table["ear"].to_numpy(), "slot": slot, "wanted": wanted}
    packed = {name: [values.astype(np.int32).tobytes()] for name, values in places.items()}
    return pa.table({"block": table["block"][:1], "other": table["other"][:1], **packed})


def _tell(links: pa.Table, chosen: np.ndarray, changed: int) -> pa.Table:
    """The labels of a block's nodes, for each block that hears them.  What it tells
    itself is its whole state, along with how many labels changed and a fingerprint."""
    me = links["block"][0].as_py()
    routes = links.filter(links["wanted"].is_valid())
    to = routes["other"].to_pylist()
    labels = [chosen[np.frombuffer(wanted, np.int32)].tobytes() for wanted in routes["wanted"].to_pylist()]
    state = int.from_bytes(blake2b(chosen.tobytes(), digest_size=8, salt=me.to_bytes(8)).digest(), signed=True)
    own = [block == me for block in to]
    columns = [to, [me] * len(to), labels, [changed if o else None for o in own], [state if o else None for o in own]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()))], _TOLD_COLUMNS)


_TOLD_COLUMNS = ["block", "sender", "labels", "changed", "state"]
_TOLD = "block int, sender int, labels binary, changed long, state long"


def _choose(links: pa.Table, told: pa.Table, most_label: int) -> pa.Table:
    """Let the nodes of a block take the label they hear most often, and tell it on."""
    heard = {sender: np.frombuffer(labels, np.int64) for sender, labels in zip(told["sender"].to_pylist(), told["labels"].to_pylist())}
    ears = links.filter(links["ear"].is_valid())
    edges = [(np.frombuffer(ear, np.int32), heard[other][np.frombuffer(slot, np.int32)])
             for other, ear, slot in zip(*(ears[c].to_pylist() for c in ("other", "ear", "slot")))]
    votes = np.concatenate([ear * np.int64(most_label + 1) + label for ear, label in edges])
    votes.sort()
    starts = np.flatnonzero(np.append(True, votes[1:] != votes[:-1]))
    counts = np.diff(np.append(starts, len(votes)))
    # Every node hears itself, so that none is missing here.
    node, label = np.divmod(votes[starts], most_label + 1)
    most = np.maximum.reduceat(counts, np.flatnonzero(np.append(True, node[1:] != node[:-1])))
    best = np.flatnonzero(counts == most[node])
    chosen = label[best[np.append(True, node[best][1:] != node[best][:-1])]]
    return _tell(links, chosen, int(np.count_nonzero(chosen != heard[links["block"][0].as_py()])))


def label_propagation(
    adjacency: DataFrame,
    nodes: DataFrame,
    max_rounds: int = MAX_ITERATIONS,
    block_rows: int = 1 << 18,
) -> DataFrame:
    """(node_id, community) by synchronous label propagation.

    Every node starts with its own id as label.  In a round each node takes
    the label most frequent among its neighbours' previous labels plus its
    own previous label once; ties go to the smallest label.  Stops after the
    first round without change, or after ``max_rounds``.  Deterministic.
    A state that repeats an earlier one (bipartite parts can oscillate) is
    recognised, and the state at ``max_rounds`` is taken from the cycle.

    Nodes are dealt to blocks of some ``block_rows`` edges.  In a round each block tells
    every other the labels of the nodes that it hears, once for all edges between them.

    adjacency: mirrored (src_id, dst_id); nodes: node_id of every node.
    """
    spark = adjacency.sparkSession
    ensure_checkpoint_dir(spark)
    ids, edges = _numbered(adjacency, nodes)
    total = ids.count()
    blocks = max(1, -(-(adjacency.count() + total) // block_rows))
    # A node hears itself as well.
    edges = edges.select("src", "dst").unionByName(ids.select(F.col("node").alias("src"), F.col("node").alias("dst")))
    block, place = (lambda end: ((F.col(end) - 1) % blocks).cast("int")), (lambda end: F.floor((F.col(end) - 1) / blocks).cast("int"))
    dealt = edges.select(block("src").alias("block"), block("dst").alias("other"), place("src").alias("ear"), place("dst").alias("heard"))
    links = _stored(dealt.groupBy("block", "other").applyInArrow(_links, "block int, other int, ear binary, slot binary, wanted binary"))
    back = links.select(F.col("other").alias("block"), F.col("block").alias("other"), "wanted")
    links = _adjacency(links.drop("wanted").unionByName(back, allowMissingColumns=True), "block")

    def start(table: pa.Table) -> pa.Table:
        me = table["block"][0].as_py()
        return _tell(table, np.arange(me + 1, total + 1, blocks, np.int64), 0)

    def choose(table: pa.Table, told: pa.Table) -> pa.Table:
        return _choose(table, told, total)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for me, labels in zip(*(column.to_pylist() for column in batch.columns)):
                node = np.arange(me + 1, total + 1, blocks, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.frombuffer(labels, np.int64))], ["node", "c"])

    told = _stored(links.groupBy("block").applyInArrow(start, _TOLD))
    # Recent states by round, to recognise a cycle: synchronous propagation
    # is deterministic, so once a state repeats, the state at max_rounds is
    # known without running the remaining rounds.
    recent: dict[int, tuple[int, DataFrame]] = {0: (told.agg(F.bit_xor("state")).first()[0], told)}
    for round_no in range(1, max_rounds + 1):
        told = _stored(links.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(choose, _TOLD))
        changed, fp = told.agg(F.sum("changed"), F.bit_xor("state")).first()
        log.info("label propagation round %d: %d labels changed", round_no, changed or 0)
        if not changed:
            break
        repeated = next((r for r, (old_fp, old) in sorted(recent.items()) if old_fp == fp and _same_state(old, told)), None)
        if repeated is not None:
            final_round = repeated + (max_rounds - round_no) % (round_no - repeated)
            log.info("label propagation: cycle of period %d from round %d", round_no - repeated, repeated)
            told = recent[final_round][1]
            break
        recent[round_no] = (fp, told)
        for r in [r for r in recent if r < round_no - _CYCLE_WINDOW]:
            del recent[r]
    links.unpersist()
    return _named(_states(told).mapInArrow(unpack, "node long, c long"), ids)


_CYCLE_WINDOW = 4


def _states(told: DataFrame) -> DataFrame:
    return told.where("block = sender").select("sender", "labels")


def _same_state(a: DataFrame, b: DataFrame) -> bool:
    other = _states(b).withColumnRenamed("labels", "other")
    return _states(a).join(other, "sender").where("labels <> other").isEmpty()


# --------------------------------------------------------------------------
# Louvain (Blondel, Guillaume, Lambiotte & Lefebvre 2008), in parallel rounds.
# --------------------------------------------------------------------------


def _takes(community: str, round_no: int) -> Column:
    """By a draw, each community either gives or takes nodes in a round."""
    return F.pmod(F.xxhash64(community, F.lit(round_no)), F.lit(2)) == 0


def _visit(table: pa.Table, m: float, least: float, enough: float, drawn: bool) -> pa.Table:
    """Let the nodes of a block move one after the other, as long as a pass over them
    raises modularity by more than ``enough``.

    A row holds an edge from a node of the block, the strength k of that node, and the
    other end's community c with its total strength.  Each node has a row to itself.
    ``drawn`` lets nodes only leave communities that give, for those that take.
    ``share`` is the node's part of the modularity before any move, times 2m.
    """
    table = table.sort_by([("src", "ascending"), ("dst", "ascending")])
    src, dst, w, k, c, total, takes = (table.column(n).to_numpy() for n in ("src", "dst", "w", "k", "c", "total", "takes"))
    nodes, starts, node = np.unique(src, return_index=True, return_inverse=True)
    others, other = np.unique(dst, return_inverse=True)
    labels, label = np.unique(c, return_inverse=True)
    at, totals, open_to = np.empty(len(others), np.int64), np.empty(len(labels)), np.empty(len(labels), bool)
    at[other], totals[label], open_to[label] = label, total, takes
    me, strength = np.searchsorted(others, nodes), k[starts]
    before = at[me]
    share = np.add.reduceat(np.where(label == before[node], w, 0.0), starts) - strength * totals[before] / (2.0 * m)

    movable = np.zeros(len(nodes), bool)
    weights, ends = np.where(src == dst, 0.0, w).tolist(), np.append(starts[1:], len(src)).tolist()
    other, at, totals, open_to = other.tolist(), at.tolist(), totals.tolist(), open_to.tolist()
    visits = list(zip(range(len(nodes)), me.tolist(), strength.tolist(), starts.tolist(), ends))
    gained = math.inf
    while gained > enough * m:
        gained = 0.0
        for i, mine, force, start, end in visits:
            here = at[mine]
            links = {here: 0.0}
            for j in range(start, end):
                near = at[other[j]]
                links[near] = links.get(near, 0.0) + weights[j]
            pull = force / (2.0 * m)
            stay = links.pop(here) - pull * (totals[here] - force)
            most, target = least * m, None
            for near, weight in links.items():
                gain = weight - pull * totals[near] - stay
                if gain > least * m:
                    movable[i] = True
                    if gain > most and (not drawn or (open_to[near] and not open_to[here])):
                        most, target = gain, near
            if target is not None:
                totals[here] -= force
                totals[target] += force
                at[mine] = target
                gained += most
    after = np.array(at)[me]
    return pa.table({"node": nodes, "c": labels[after], "k": strength, "movable": movable, "moved": after != before, "share": share})


def _round(rows: DataFrame, state: DataFrame, m: float, blocks: int, round_no: int, least: float, enough: float) -> DataFrame:
    """Each node's community after a round of moves within ``blocks`` blocks of nodes."""
    totals = state.groupBy("c").agg(F.sum("k").alias("total"))
    near = state.join(totals, "c").select(F.col("node").alias("dst"), "c", "total", _takes("c", round_no).alias("takes"))
    block = F.pmod(F.xxhash64("src", F.lit(round_no)), F.lit(blocks)).alias("block")
    around = rows.join(near, "dst").select(block, "src", "dst", "w", "k", "c", "total", "takes")

    def visit(table: pa.Table) -> pa.Table:
        return _visit(table, m, least, enough, drawn=blocks > 1)

    return around.groupBy("block").applyInArrow(visit, "node long, c long, k double, movable boolean, moved boolean, share double")


def louvain(
    adjacency: DataFrame,
    nodes: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
    min_gain: float = 1e-12,
    level_tolerance: float = 1e-5,
) -> DataFrame:
    """(node_id, community label) by multi-level Louvain.

    In a round, the nodes of each block move one after the other to the neighbouring
    community that raises modularity most; blocks hold some ``_BLOCK_ROWS`` edges and run
    side by side.  With several blocks a draw decides which communities give and which
    take nodes, and a round counts only if modularity rose.  A level ends when no
    node can move, or after two rounds that each gained less than ``level_tolerance``
    or a twentieth of the level's gain; what is left to move is taken up at the next
    level.  Levels aggregate each community into one node (internal weight becomes a
    self loop) until a level gains nothing.  At most ``max_iterations`` rounds in all.
    """
    ensure_checkpoint_dir(adjacency.sparkSession)
    ids, edges = _numbered(adjacency, nodes)
    # Each node has one row to itself, of weight 0 at first.
    loops = ids.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"))
    edges = edges.unionByName(loops).groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    membership = ids.select(F.col("node").alias("first"), "node")
    m = (edges.agg(F.sum("w")).first()[0] or 0.0) / 2.0
    rounds = level = 0
    while m > 0 and rounds < max_iterations:
        blocks = -(-edges.count() // _BLOCK_ROWS)
        strength = edges.groupBy("src").agg(F.sum("w").alias("k")).checkpoint()
        rows = _adjacency(edges.join(strength, "src"), "dst")
        # The best state so far and its modularity, and the one to go on from.
        best = state = strength.select(F.col("src").alias("node"), F.col("src").alias("c"), "k")
        start = reached = None
        small = 0
        while small < 2 and rounds < max_iterations:
            rounds += 1
            tried = _stored(_round(rows, state, m, blocks, rounds, min_gain, level_tolerance))
            counts = [F.count(F.when(F.col(c), 1)).alias(c) for c in ("movable", "moved")]
            said = tried.agg(*counts, F.count("*").alias("nodes"), F.sum("share").alias("share")).first()
            quality = said.share / (2.0 * m)
            found = f"{said.movable} of {said.nodes} nodes could move, {said.moved} did; modularity {quality:.6f} before"
            log.info("louvain level %d round %d: %s", level, rounds, found)
            if start is None:
                start = reached = quality
            elif state is not best:
                gain = quality - reached
                small = small + 1 if gain < max(level_tolerance, _LEVEL_SHARE * (quality - start)) else 0
                if gain <= min_gain:
                    state = best
                    continue
                best, reached = state, quality
            if said.movable == 0:
                break
            if said.moved:
                state = tried.select("node", "c", "k")
            if blocks == 1:
                # One after the other, moves never lower modularity.
                best = state
                break
        rows.unpersist()
        joined = best.select("node", "c")
        if joined.where("node != c").isEmpty():
            break
        # Aggregate: each community becomes one node.
        membership = membership.join(joined, "node").select("first", F.col("c").alias("node")).checkpoint()
        src, dst = (joined.select(F.col("node").alias(end), F.col("c").alias(f"{end}_c")) for end in ("src", "dst"))
        whole = edges.join(src, "src").join(dst, "dst").groupBy(F.col("src_c").alias("src"), F.col("dst_c").alias("dst"))
        edges = whole.agg(F.sum("w").alias("w")).checkpoint()
        level += 1
    return _named(membership.select(F.col("first").alias("node"), F.col("node").alias("c")), ids)


def number_communities(assign: DataFrame, label_col: str = "community") -> DataFrame:
    """Replace community labels by dense 0-based longs (ordered by label)."""
    labels = assign.select(F.col(label_col).alias("_label")).distinct()
    ranked = global_rank(labels, [F.col("_label").asc()], "_n")
    return assign.join(ranked, assign[label_col] == ranked["_label"]).select(
        *[c for c in assign.columns if c != label_col],
        (F.col("_n") - 1).cast("bigint").alias(label_col),
    )


# --------------------------------------------------------------------------
# Community tables.
# --------------------------------------------------------------------------


def community_members(assign: DataFrame) -> DataFrame:
    """One row per community: sorted member ids and their number."""
    return assign.groupBy("community").agg(
        F.array_sort(F.collect_list("node_id")).alias("node_ids"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
    )


def min_size(members: DataFrame, size: int = 5) -> DataFrame:
    return members.where(F.col("item_count") >= size)


def consecutive_ids(members: DataFrame) -> DataFrame:
    """Number communities 0.. by size descending, then smallest member."""
    keyed = members.select(
        "community", "item_count", F.col("node_ids").getItem(0).alias("first_member")
    )
    return global_rank(
        keyed, [F.col("item_count").desc(), F.col("first_member").asc()], "_n"
    ).select("community", "item_count", (F.col("_n") - 1).cast("bigint").alias("community_id"))


def node_community_ids(assign: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per node: its consecutive community id and the community's size."""
    return assign.join(numbered, "community").select("node_id", "community_id", "item_count")


def chosen_community(assign: DataFrame, node: str) -> tuple[object | None, bool]:
    """The community of ``node``, else the largest (size desc, label asc).

    Returns (label, matched); (None, False) when there are no communities.
    One row reaches the driver.
    """
    row = assign.where(F.col("node_id") == node).select("community").first()
    if row is not None:
        return row["community"], True
    sizes = assign.groupBy("community").agg(F.count(F.lit(1)).alias("n"))
    top = sizes.orderBy(F.col("n").desc(), F.col("community").asc()).first()
    return (top["community"], False) if top is not None else (None, False)


def community_subgraph(graph: PropertyGraph, assign: DataFrame, node: str) -> DataFrame:
    """Stored edges with both ends in the chosen community of ``node``."""
    label, matched = chosen_community(assign, node)
    members = assign.where(F.col("community") == F.lit(label)).select("node_id")
    if label is None:
        members = members.where(F.lit(False))
    s = members.select(F.col("node_id").alias("_id"))
    kept = graph.edges.join(s, F.col("src_id") == F.col("_id"), "left_semi").join(
        s, F.col("dst_id") == F.col("_id"), "left_semi"
    )
    return kept.select("rel_type", "src_id", "dst_id", F.lit(matched).alias("matched"))


def modularity(graph: PropertyGraph, assign: DataFrame) -> DataFrame:
    """One row: number of communities and Q on the stored graph as undirected.

    Q = sum over c of (e_c / m - (d_c / 2m)^2) with m stored edges.
    """
    comm = assign.select("node_id", "community")
    e = graph.edges.select("src_id", "dst_id")
    cs = comm.select(F.col("node_id").alias("src_id"), F.col("community").alias("cs"))
    cd = comm.select(F.col("node_id").alias("dst_id"), F.col("community").alias("cd"))
    ends = e.select(F.col("src_id").alias("node_id")).unionByName(e.select(F.col("dst_id").alias("node_id")))
    deg = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("deg"))
    per_comm_deg = comm.join(deg, "node_id", "left").groupBy("community").agg(
        F.coalesce(F.sum("deg"), F.lit(0)).alias("d")
    )
    m_col = e.agg(F.count(F.lit(1)).alias("m"))
    inner = e.join(cs, "src_id").join(cd, "dst_id").where(F.col("cs") == F.col("cd")).agg(
        F.count(F.lit(1)).alias("inner")
    )
    dsq = per_comm_deg.agg(
        F.count(F.lit(1)).alias("communities"), F.sum(F.col("d") * F.col("d")).alias("dsq")
    )
    parts = (
        m_col.select(F.lit("m").alias("k"), F.col("m").cast("double").alias("v"))
        .unionByName(inner.select(F.lit("inner").alias("k"), F.col("inner").cast("double").alias("v")))
        .unionByName(dsq.select(F.lit("dsq").alias("k"), F.col("dsq").cast("double").alias("v")))
        .unionByName(dsq.select(F.lit("n").alias("k"), F.col("communities").cast("double").alias("v")))
    )
    folded = parts.agg(
        F.max(F.when(F.col("k") == "m", F.col("v"))).alias("m"),
        F.max(F.when(F.col("k") == "inner", F.col("v"))).alias("inner"),
        F.max(F.when(F.col("k") == "dsq", F.col("v"))).alias("dsq"),
        F.max(F.when(F.col("k") == "n", F.col("v"))).alias("n"),
    )
    q: Column = F.when(
        F.col("m") > 0,
        F.col("inner") / F.col("m") - F.coalesce(F.col("dsq"), F.lit(0.0)) / (4.0 * F.col("m") * F.col("m")),
    ).otherwise(F.lit(0.0))
    return folded.select(
        F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("communities"),
        q.cast("double").alias("modularity"),
    )


def node_table(graph: PropertyGraph) -> DataFrame:
    return graph.nodes.select("node_id")


def person_ids(edge_rows: DataFrame) -> DataFrame:
    ids = edge_rows.select(F.col("src_id").alias("node_id")).unionByName(
        edge_rows.select(F.col("dst_id").alias("node_id"))
    )
    return ids.where(label_of(F.col("node_id")) == "Person").distinct()
