"""Community detection on toy graphs and on the test graph, checked against
plain-Python versions of the same rules and against the stated laws."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scholarflow.model import VOLUME_DOC_SCHEMA
from scholarflow.operators import communities as C
from scholarflow.operators import graph as G
from scholarflow.plans import community_jobs as J
from scholarflow.plans import graph_jobs as GJ


def _frames(spark, edges, nodes=None):
    nodes = sorted(nodes or {n for e in edges for n in e})
    rows = [(a, b, 1.0) for a, b in edges] + [(b, a, 1.0) for a, b in edges]
    adj = spark.createDataFrame(rows, "src_id string, dst_id string, weight double")
    nd = spark.createDataFrame([(n,) for n in nodes], "node_id string")
    return adj, nd


def _q(edges, assign):
    m = len(edges)
    if m == 0:
        return 0.0
    deg = Counter()
    inner = Counter()
    for a, b in edges:
        deg[a] += 1
        deg[b] += 1
        if assign[a] == assign[b]:
            inner[assign[a]] += 1
    dc = Counter()
    for v, d in deg.items():
        dc[assign[v]] += d
    return sum(inner[c] / m - (dc[c] / (2 * m)) ** 2 for c in set(assign.values()))


def _clique(names):
    return [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]


def _barbell():
    left = [f"n{i}" for i in range(5)]
    right = [f"n{i}" for i in range(5, 10)]
    return _clique(left) + _clique(right) + [("n0", "n5")]


def _lpa_python(edges, nodes, max_rounds=1000):
    nbrs = defaultdict(list)
    for a, b in edges:
        nbrs[a].append(b)
        nbrs[b].append(a)
    lab = {n: n for n in nodes}
    for _ in range(max_rounds):
        new = {}
        for n in nodes:
            votes = Counter(lab[u] for u in nbrs[n])
            votes[lab[n]] += 1
            top = max(votes.values())
            new[n] = min(l for l, c in votes.items() if c == top)
        changed = any(new[n] != lab[n] for n in nodes)
        lab = new
        if not changed:
            break
    return lab


def test_lpa_barbell(spark):
    adj, nodes = _frames(spark, _barbell())
    one = {r.node_id: r.community for r in C.label_propagation(adj, nodes, max_rounds=1).collect()}
    assert [one[f"n{i}"] for i in range(10)] == ["n0"] * 6 + ["n5"] * 4
    final = {r.node_id: r.community for r in C.label_propagation(adj, nodes).collect()}
    assert [final[f"n{i}"] for i in range(10)] == ["n0"] * 5 + ["n5"] * 5


def test_lpa_isolated_and_empty(spark):
    adj, nodes = _frames(spark, [("a", "b")], nodes={"a", "b", "z"})
    out = {r.node_id: r.community for r in C.label_propagation(adj, nodes).collect()}
    assert out["z"] == "z" and out["a"] == out["b"] == "a"


def test_lpa_over_many_blocks(spark):
    """Labels pass between blocks of a few edges each; the graph is made up for the test."""
    rng = random.Random(7)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(150)] + [(f"n{i}", "hub") for i in range(40)]
    edges = [(a, b) for a, b in edges if a != b]
    adj, nodes = _frames(spark, edges, nodes={n for e in edges for n in e} | {"alone"})
    for rounds in (2, 1000):
        out = {r.node_id: r.community for r in C.label_propagation(adj, nodes, rounds, block_rows=40).collect()}
        assert out == _lpa_python(edges, sorted(out), rounds) and len(out) == nodes.count()


def test_louvain_barbell(spark):
    edges = _barbell()
    adj, nodes = _frames(spark, edges)
    out = {r.node_id: r.community for r in C.louvain(adj, nodes).collect()}
    groups = {frozenset(n for n in out if out[n] == c) for c in out.values()}
    assert groups == {frozenset(f"n{i}" for i in range(5)), frozenset(f"n{i}" for i in range(5, 10))}
    assert _q(edges, out) == pytest.approx(0.452381, abs=1e-6)


def test_louvain_ring_of_cliques(spark):
    edges = []
    firsts = []
    for k in range(8):
        names = [f"c{k}_{i}" for i in range(5)]
        edges += _clique(names)
        firsts.append(names[0])
    edges += [(firsts[k], firsts[(k + 1) % 8]) for k in range(8)]
    adj, nodes = _frames(spark, edges)
    out = {r.node_id: r.community for r in C.louvain(adj, nodes).collect()}
    assert len(set(out.values())) == 8
    assert _q(edges, out) == pytest.approx(0.784091, abs=1e-6)


def test_louvain_takes_few_rounds(spark, sf0001, caplog):
    """Nodes move together, so the number of rounds doesn't follow the number of nodes."""
    g = GJ.load_graph(spark, sf0001)
    with caplog.at_level("INFO", logger=C.__name__):
        J.louvain_assignment(g)
    rounds = [r.getMessage() for r in caplog.records if r.getMessage().startswith("louvain level")]
    assert 0 < len(rounds) <= 60


def test_louvain_of_one_block_takes_a_round_a_level(spark, caplog):
    """A ring of 300 triangles: the nodes of a block settle in one round."""
    edges = [e for k in range(300) for e in _clique([f"t{k}_{i}" for i in range(3)]) + [(f"t{k}_0", f"t{(k + 1) % 300}_1")]]
    adj, nodes = _frames(spark, edges)
    with caplog.at_level("INFO", logger=C.__name__):
        out = {r.node_id: r.community for r in C.louvain(adj, nodes).collect()}
    rounds = [r.getMessage().split()[2] for r in caplog.records if r.getMessage().startswith("louvain level")]
    assert len(rounds) == len(set(rounds)) <= 8
    assert _q(edges, out) > 0.85


def test_louvain_in_many_blocks(spark, monkeypatch):
    """Blocks that see each other's moves a round late find as good communities."""
    monkeypatch.setattr(C, "_BLOCK_ROWS", 40)
    edges = [e for k in range(12) for e in _clique([f"c{k}_{i}" for i in range(5)]) + [(f"c{k}_0", f"c{(k + 1) % 12}_1")]]
    adj, nodes = _frames(spark, edges)
    out, again = ({r.node_id: r.community for r in C.louvain(adj, nodes).collect()} for _ in range(2))
    assert out == again and len(out) == 60
    assert _q(edges, out) > 0.7


def test_louvain_empty_graph(spark):
    adj, nodes = _frames(spark, [], nodes={"a"})
    out = C.louvain(adj.where(F.lit(False)), nodes).collect()
    assert [(r.node_id, r.community) for r in out] == [("a", "a")]


def _graph_lists(spark, data_dir):
    g = GJ.load_graph(spark, data_dir)
    edges = [(r.src_id, r.dst_id) for r in g.edges.select("src_id", "dst_id").collect()]
    nodes = [r.node_id for r in g.nodes.select("node_id").collect()]
    return g, edges, nodes


def test_lpa_matches_python_rules(spark, sf0001):
    g, edges, nodes = _graph_lists(spark, sf0001)
    expect = _lpa_python(edges, sorted(nodes))
    got = {r.node_id: r.community for r in J.label_propagation(spark, sf0001).collect()}
    assert got == expect


def test_modularity_matches_python(spark, sf0001):
    g, edges, nodes = _graph_lists(spark, sf0001)
    assign = {r.node_id: r.community for r in J.label_propagation(spark, sf0001).collect()}
    row = J.modularity(spark, sf0001).first()
    assert row.communities == len(set(assign.values()))
    assert row.modularity == pytest.approx(_q(edges, assign), abs=1e-9)


def test_louvain_laws(spark, sf0001):
    g, edges, nodes = _graph_lists(spark, sf0001)
    out = {r.node_id: r.community for r in J.louvain_communities(spark, sf0001).collect()}
    assert set(out) == set(nodes)
    q = _q(edges, out)
    assert q >= 0 and q >= _q(edges, {n: n for n in nodes})
    # No community can be merged whole into a neighbouring one to raise Q.
    nbr_comms = defaultdict(set)
    for a, b in edges:
        if out[a] != out[b]:
            nbr_comms[out[a]].add(out[b])
            nbr_comms[out[b]].add(out[a])
    for c, others in nbr_comms.items():
        for d in others:
            merged = {n: (d if k == c else k) for n, k in out.items()}
            assert _q(edges, merged) <= q + 1e-9


def test_community_tables(spark, sf0001):
    members = J.community_members(spark, sf0001).collect()
    all_ids = [n for r in members for n in r.node_ids]
    assert len(all_ids) == len(set(all_ids))
    assert all(r.item_count == len(r.node_ids) and r.node_ids == sorted(r.node_ids) for r in members)
    big = J.communities_min_size(spark, sf0001).collect()
    assert {r.community for r in big} == {r.community for r in members if r.item_count >= 5}
    cons = J.communities_consecutive(spark, sf0001).collect()
    ids = sorted({r.community_id for r in cons})
    assert ids == list(range(len(members)))
    by_id = {r.community_id: r.item_count for r in cons}
    assert all(by_id[i] >= by_id[i + 1] for i in range(len(ids) - 1))


def test_community_subgraph_and_augmented(spark, sf0001):
    sub = J.community_subgraph(spark, sf0001).collect()
    assert sub and all(r.matched for r in sub)
    aug = J.augmented_edges(spark, sf0001).collect()
    base = {(r.rel_type, r.src_id, r.dst_id) for r in aug if r.rel_type != "POSSIBLY_RELATED"}
    assert base == {(r.rel_type, r.src_id, r.dst_id) for r in sub}
    people = {r.node_id for r in J.subgraph_person_ids(spark, sf0001).collect()}
    assert all(r.src_id in people and r.dst_id in people and r.weight > 1
               for r in aug if r.rel_type == "POSSIBLY_RELATED")
    missing = J.community_subgraph(spark, sf0001, node="Person:nobody at all").collect()
    assert missing and not any(r.matched for r in missing)


def test_detect_communities(spark, sf0001):
    rows = J.detect_communities(spark, sf0001).collect()
    seen = set()
    for r in rows:
        assert r.item_count == len(r.node_ids) >= 5 and r.node_ids == sorted(r.node_ids)
        assert not seen & set(r.node_ids)
        seen |= set(r.node_ids)
    assert len({r.community_id for r in rows}) == len(rows)


def test_compare_communities(spark, tmp_path):
    """Two groups of five papers around a volume each, joined by nothing (made up for the test)."""
    papers = [[([], [], f"u{v}{i}", None, None, None) for i in range(5)] for v in range(2)]
    docs = spark.createDataFrame([(f"Vol-{v}", *[None] * 6, None, papers[v], None) for v in range(2)], VOLUME_DOC_SCHEMA)
    docs.write.parquet(f"{tmp_path}/some/volume_docs.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/volume_docs.parquet")
    names = ["labelPropagation", "louvain", "labelPropagation"]
    found = J.compare_communities(spark, f"{tmp_path}/some", names).collect()
    assert [tuple(r) for r in found] == [(name, 12, 2, 12, 6, 0.5) for name in names[:2]]
    assert [tuple(r) for r in J.compare_communities(spark, f"{tmp_path}/none").collect()] == [
        ("louvain", 0, 0, 0, 0, 0.0), ("labelPropagation", 0, 0, 0, 0, 0.0)
    ]
    with pytest.raises(ValueError):
        J.compare_communities(spark, f"{tmp_path}/some", ["leiden"])
