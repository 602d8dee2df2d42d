"""The corpus operators on small tables, against plain versions of their rules.

All texts, pages and conversations here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scholarflow.llm import cotraining, edit_fingerprint, forest_search, hyperminhash, mixing, packing, page_text, preferences
from scholarflow.llm import components, repeated_text, url_filter
from scholarflow.llm.suffixes import deep_shallow_order

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zo") for b in ("n", "r", "s", "lt", "é", "")]


def make_texts(n=60, seed=1):
    """Random texts with exact copies, near copies, and odd ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 260))) for _ in range(n)]
    for i in range(0, n, 4):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], "", None, "one", "One", "\n \t", "x" * 1500]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column whose name the operators use themselves.
    return spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("crowd", [256, 1])
def test_near_copies_match_all_pairs(docs, texts, crowd):
    sets = [shingles(t, 2) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in hyperminhash.near_duplicates(docs, words=2, hubs=1, block=2, crowd=crowd).collect()}
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(found[i].kept == (group[i] == i) for i in found)


def test_estimates_lose_fewer_links_than_bands():
    n, share = hyperminhash.REGISTERS, 0.8
    least = share - hyperminhash.SLACK * (share * (1 - share) / n) ** 0.5
    by_estimate = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(n + 1) if k / n < least)
    assert by_estimate < (1 - share**hyperminhash.BAND) ** (n // hyperminhash.BAND)


@pytest.mark.parametrize("block", [8192, 2])
def test_repeats_match_a_plain_search(docs, texts, block, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", block)
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(found[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert found[i].n_removed == gone.sum()
        assert found[i].n_spans == (np.diff(np.append(0, gone.astype(int))) == 1).sum()


def test_repeated_passages_are_counted_in_words(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(n)]
    short, long = fresh(50), fresh(51)  # both take fewer than 400 bytes
    han = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    ends = [(fresh(80), fresh(80)) for _ in range(6)]
    join = lambda i, middle: " ".join([*ends[i][0], *middle, *ends[i][1]])
    texts = [join(0, long), join(1, long).replace(" ", "\n"), join(2, short), join(3, short), join(4, ["é" + han]), join(5, ["à" + han]), None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_passages(table).collect()}
    assert [found[i].split() for i in (0, 1)] == [join(i, []).split() for i in (0, 1)]
    assert [found[i] for i in (2, 3, 6)] == [texts[2], texts[3], ""]
    assert [found[i] for i in (4, 5)] == [join(4, ["é"]), join(5, ["à"])]
    docs = table.selectExpr("doc_id", "text", "'en' as lang", "'s' as source", "0L as n_chars")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == found


def test_passages_match_a_plain_search(docs, texts):
    words = [(t or "").split() for t in texts]
    seen = {}
    for own in words:
        for i in range(len(own) - 50):
            seen[tuple(own[i : i + 51])] = seen.get(tuple(own[i : i + 51]), 0) + 1
    found = {r.doc_id: bytes(r.kept).decode().split() for r in repeated_text.remove_passages(docs).collect()}
    for i, own in enumerate(words):
        gone = set()
        for k in range(len(own) - 50):
            if seen[tuple(own[k : k + 51])] > 1:
                gone.update(range(k, k + 51))
        assert found[i] == [w for k, w in enumerate(own) if k not in gone]


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(3)
    table = rng.integers(0, 2, (300, 80)).astype(np.uint8)
    table[100:200, :60] = table[0, :60]
    table[150:160] = table[150]
    groups = rng.integers(0, 3, 300)
    keys = [(groups[i], table[i].tobytes()) for i in deep_shallow_order(table, groups)]
    assert keys == sorted(keys)


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.tokenize(docs.select("doc_id", "text"), path, capacity=128, piece=32), capacity=128, block=50).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128


def test_url_rules():
    trie = url_filter.UrlTrie(url_filter.RULES)
    cases = {
        "http://a.example.com/en/1": ("block", "example.com/en/"),
        "https://www.EXAMPLE.com/en/": ("allow", "www.example.com/en/"),
        "https://example.com/en": ("allow", "com/"),
        "https://notexample.com/en/x": ("allow", "com/"),
        "https://x.net/es/?q": ("block", "net/es/"),
        "https://x.net/de/": None,
        "https://x.com?en/": None,
        "x.com/en/": None,
        None: None,
    }
    assert {url: trie.match(*url_filter.split_url(url)) for url in cases} == cases


def test_fingerprints(spark, docs, texts):
    rows = {r.doc_id: r for r in edit_fingerprint.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""  # the last follows the first
        half = len(text) // 2
        assert rows[i].edited == text[: len(text) - half] + after[:half]
        assert rows[i].fingerprint == rows[texts.index(texts[i])].fingerprint
    assert edit_fingerprint.likeness(*edit_fingerprint.fingerprints([texts[8], texts[8] + "!"])) > 0.9
    near = {r.doc_id: r.copy_of for r in edit_fingerprint.similar_fingerprints(spark.createDataFrame(list(rows.values()))).collect()}
    assert near[75] == 0 and near[76] == 0


def test_nearest_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    points = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[10:40] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in forest_search.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    assert set(found) == set(range(0, 3000, 50))
    hits = sum(len(set(np.lexsort((np.arange(3000), -np.where(np.arange(3000) == q, -9, unit @ unit[q])))[:5]) & set(f)) for q, f in found.items())
    assert hits >= 0.9 * 5 * len(found)


def test_page_text_without_a_common_element_name(spark):
    page = (
        "<html><body><div class='top-menu'><a>Home</a></div><div class=cookie-notice>We use cookies</div>"
        "<div class='wrap'><div class=body><h2>{0} &eacute;</h2><p>Text  of\n<b>{0}</b><br>more<p>End {0}</div>"
        "<div class='comments'><p>Nice {0}</p></div></div><footer>{0}</footer>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(f"story{i}")) for i in range(4)] + [(9, None, None), (10, "http://h.example/x", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "story2 é\nText of story2 more\nEnd story2"
    assert found[9] == found[10] == ""


@pytest.mark.parametrize("open_, close", [
    ('<body class="single right-sidebar">', "</body>"), ('<body><div class="content-sidebar-wrap">', "</div></body>"), ("<body><form>", "</form></body>"),
])
def test_page_text_in_a_wrapper_named_after_a_box(spark, open_, close):
    rows = []
    for i in range(8):
        article = f"<h1>Title {i}</h1><p>{'first ' * 9}{i}</p><p>{'second ' * 9}{i}</p>"
        sides = '<div class="sidebar">Popular posts</div><div class="comments"><article class="comment">nice</article></div>'
        rows.append((i, f"http://h/{i}", f"<html>{open_}<div class=post>{article}</div>{sides}{close}</html>"))
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n{'first ' * 9}{i}\n{'second ' * 9}{i}" for i in range(8)}


def test_page_text_of_nested_articles_in_two_layouts(spark):
    one = (
        "<html><body><div class=tagline>All the news</div><div class=story><h1>Title {0}</h1><p>Lead {0}</p>"
        "<section><p>{1}</p></section><ul><li>Item {0}</li></ul></div></body></html>"
    )
    two = "<html><body><div class=brand>Daily</div><div class=page><h1>Head {0}</h1><div class=rest><p>{1}</p></div></div></body></html>"
    rows = [(i, f"http://h.example/{i}", (two if i % 4 == 3 else one).format(i, f"long text {i} " * 30)) for i in range(40)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(40):
        long = (f"long text {i} " * 30).strip()
        assert found[i] == (f"Head {i}\n{long}" if i % 4 == 3 else f"Title {i}\nLead {i}\n{long}\nItem {i}")


def test_page_text_leaves_out_what_a_layout_repeats(spark):
    """A fixed box amid each article goes; a lead that only one page has stays."""
    rows = []
    for i in range(60):
        lead = "<div class=lead>Only here</div>" if i == 41 else ""
        body = f"<div id=post-{i} class='post post-{i}'><h1>Title {i}</h1><div class=x1>Buy now</div><section><p>Text {i}</p></section></div>"
        rows.append((i, "http://h.example/", f"<div class=tagline>All the news</div><div class=story>{lead}{body}</div>", "made up"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: (r.text, r.host) for r in page_text.extract_text(pages).collect()}
    assert found == {i: (("Only here\n" if i == 41 else "") + f"Title {i}\nText {i}", "made up") for i in range(60)}


def test_page_text_of_odd_pages(spark):
    schema = "url string, html string"
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after"
    found = page_text.extract_text(spark.createDataFrame([("http://a/", deep), (None, "plain &lt;text"), (None, None)], schema)).collect()
    assert sorted((r.text, r.n_chars) for r in found) == [("", 0), ("deep\nafter", 10), ("plain <text", 11)]
    assert page_text.extract_text(spark.createDataFrame([], schema)).count() == 0


def test_trees_are_matched_in_order():
    """The largest alignment keeps order; what one side lacks stays."""
    tree = lambda *parts: ["", [[label, [[digest, 1]]] for label, digest in parts]]
    size, merged = page_text.match_trees(tree(("a", 1), ("b", 2), ("c", 3)), tree(("b", 2), ("a", 9), ("c", 4)))
    assert size == 5
    assert [part for part in merged[1] if part[0] == "c"] == [["c", [[None, 2]]]]
    assert len(merged[1]) == 4


def test_components_of_a_long_chain(spark, monkeypatch):
    """Texts that were each revised from the one before are joined in few steps."""
    steps = []
    write = components.stored
    monkeypatch.setattr(components, "stored", lambda rows: steps.append(1) or write(rows))
    links = [(i, i + 1) for i in range(100, 1100)] + [(7, 5000 + i) for i in range(50)] + [(3, 3), (None, 4), (9, 8), (8, 9)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 1101)} | {5000 + i: 7 for i in range(50)} | {7: 7, 8: 8, 9: 8}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert len(steps) < 40
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_pair(chosen, rejected):
    """Prompt and completions of one pair of conversations, turn by turn."""
    order = lambda rows: sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    place = lambda r: (r[0] is None, r[0] or 0)
    split = min((place(r) for r in set(chosen) ^ set(rejected)), default=(2, 0))
    text = lambda r: f"<|{r[1] or 'unknown'}|>\n{r[2] or ''}\n<|end|>\n"
    rest = lambda rows: [(text(r), r[1] == "assistant") for r in order(rows) if place(r) >= split]
    return "".join(text(r) for r in order(chosen) if place(r) < split), rest(chosen), rest(rejected)


@pytest.mark.parametrize("piece", [256, 2])
def test_preference_pairs(spark, piece):
    # Made-up chat turns.
    rng = random.Random(4)
    sides = {}
    for pair in range(40):
        turns = [(i, ("user", "assistant")[i % 2], f"said {i}") for i in range(rng.randint(1, 7))]
        other = [(i, role, "else" if rng.random() < 0.2 else text) for i, role, text in turns]
        sides[pair] = (turns, other)
    sides[40] = ([(0, "user", "hi"), (0, "user", "hi"), (None, "assistant", "late"), (3, None, None)], [(0, "user", "hi"), (3, None, None)])
    sides[41] = ([(0, "user", "alone"), (1, "assistant", "")], [])
    schema = "pair_id long, turn int, role string, text string, piece string"
    tables = [spark.createDataFrame([(p, *row, "extra") for p, both in sides.items() for row in both[k]] + [(None, 0, "user", "no pair", "")], schema) for k in (0, 1)]
    found = {}
    rows = preferences.format_pairs(*tables, piece).collect()
    for r in sorted(rows, key=lambda r: (r.pair_id, r.piece is None, r.piece)):
        prompt, chosen, rejected = found.get(r.pair_id, ("", [], []))
        found[r.pair_id] = (prompt + r.prompt, chosen + [tuple(t) for t in r.chosen], rejected + [tuple(t) for t in r.rejected])
    assert found == {pair: plain_pair(*both) for pair, both in sides.items()}


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:18] if i % 4 else WORDS[18:], k=50)), "a" if i % 4 else "b") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, domain string")
    mixed = mixing.mix_to_targets(docs, docs.where("doc_id < 100"), {"a": 0.5, "b": 0.5}).cache()
    a, b = mixed.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("chances.a")), F.sum(F.col("tokens") * F.col("rate") * F.col("chances.b"))).first()
    assert abs(a / (a + b) - 0.5) < 0.01
    least = mixing.mix_to_targets(docs, docs.where("doc_id < 100"), {"a": 0.5, "b": 0.5}, least=1.0)
    assert least.agg(F.min("copies")).first()[0] >= 1


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        words = rng.choices(WORDS, k=60)
        bad = i % 3 == 0
        rows.append((i, " ".join(words[:50] + ["grumble", "grouch", "snarl"] * 2 if bad else words), "s", "en", int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good int")
    judged = cotraining.judge_quality(docs, docs.where("doc_id < 600").select("doc_id", "good")).where("doc_id >= 600")
    assert judged.where("accepted = (good = 1)").count() >= 0.97 * 600
    assert cotraining.judge_quality(docs, docs.limit(0).select("doc_id", "good")).where("accepted").count() == 1200


def test_quality_learns_from_all_unlabelled_documents(spark):
    """Words that only a few unlabelled documents have, which their layout gives away."""
    rng = random.Random(6)
    rows = []
    for i in range(6600):
        words = rng.choices(WORDS, k=50)
        if i < 600:  # labelled; the bad ones shout
            rows.append((i, " ".join(words) if i % 3 else " ".join([*words, "grumble", "grouch", "snarl"]).upper(), int(i % 3 > 0)))
        elif i < 612:
            rows.append((i, " ".join([*words, "vex", "irk", "gall"]).upper(), None))
        else:
            rows.append((i, " ".join([*words, "vex", "irk", "gall"] if i == 6599 else words), None))
    docs = spark.createDataFrame([(i, t, "s", "en", g) for i, t, g in rows], "doc_id long, text string, source string, lang string, good int")
    judged = cotraining.judge_quality(docs.drop("good"), docs.select("doc_id", "good"))
    found = {r.doc_id: r.quality for r in judged.where("doc_id >= 6500").collect()}
    assert found.pop(6599) < min(found.values()) - 0.1


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert hyperminhash.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert edit_fingerprint.compare_with_edits(none).count() == 0
    assert packing.pack_table(none).count() == 0


def test_digest_of_kept_text(spark, data_root):
    rows = repeated_text.documents_without_repeats(spark, os.path.join(data_root, "sf0.001")).where("n_removed = n_bytes").collect()
    assert all(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in rows)
