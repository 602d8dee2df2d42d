"""Main text of web pages, by wrapper induction.

Pages of one host come from a few layouts.  All pages of each are aligned node by
node, as outlines that hold digests instead of texts.  What stays the same is the
layout's own; the part of the tree that holds all text that changes from page to
page is where articles are put.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.components import stored
from scholarflow.sources.tables import read_table

#: From so many pages on, a text that is the same on all of them is the layout's even
#: amid an article, and a text that only one page has is that page's own.
CERTAIN = 5
#: Parts in which the pages of a layout are aligned before the parts are.
SPREAD = 256
#: Elements nested deeper than this are read as part of the one around them.
DEEPEST = 120

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style title textarea noscript template iframe xmp".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dt dd td th figcaption".split())
#: Elements that never hold the article's own text.
_APART = frozenset("head nav footer aside form button select menu dialog svg canvas object audio video".split()) | _RAW
#: Elements that may wrap a whole page.
_WRAPPERS = frozenset("html body div section main article form table tbody tr td center".split())
#: Words in an element's class, id or role that say the same.
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe"
    " subscription sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments respond disqus reply replies share sharing social"
    " related recommended footer masthead toolbar widget widgets pagination pager contentinfo complementary search login".split()
)


class Node:
    """An element: tag, label (tag and classes, without those that hold a number, as
    these may name the page), and its texts and elements in order."""

    __slots__ = ("tag", "label", "parts", "apart")

    def __init__(self, tag: str, label: str, apart: bool):
        self.tag, self.label, self.apart = tag, label, apart
        self.parts: list[str | Node] = []


def _free_wrappers(root: Node) -> None:
    """Take back what a name or form says of elements that wrap the article itself.

    Themes name a whole page after its sidebar, and some servers put it in one form.
    Such an element holds over half of the page's text and its heading or main part.
    """
    sizes: dict[int, tuple[int, bool]] = {}

    def measure(node: Node) -> tuple[int, bool]:
        if node.tag in _RAW:
            return 0, False
        size, leads = 0, node.tag in ("main", "article", "h1") and not node.apart
        for part in node.parts:
            if isinstance(part, str):
                size += len(part.strip())
            else:
                inner = measure(part)
                size, leads = size + inner[0], leads or inner[1]
        sizes[id(node)] = size, leads
        return size, leads

    def free(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, Node) and part.tag not in _RAW:
                size, leads = sizes[id(part)]
                if part.apart and leads and 2 * size > total and part.tag in _WRAPPERS:
                    part.apart = False
                if not part.apart:
                    free(part)

    total = measure(root)[0]
    free(root)


def parse(page: str) -> Node:
    """The tree of a page; unclosed and misplaced tags do no harm."""
    root = Node("", "", False)
    stack, at = [root], 0
    flat: Counter[str] = Counter()
    while True:
        found = _TAG.search(page, at)
        if found is None:
            stack[-1].parts.append(page[at:])
            _free_wrappers(root)
            return root
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if flat[tag]:
                flat[tag] -= 1
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # The end of an inline element doesn't close the blocks around it.
            if depth and (tag not in _INLINE or all(n.tag in _INLINE for n in stack[depth:])):
                del stack[depth:]
            continue
        if tag not in _INLINE and tag not in _VOID:
            # A new block ends an open paragraph, and an item its forerunner.
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in _INLINE), 0)
            if depth and (stack[depth].tag == "p" or stack[depth].tag == tag == "li"):
                del stack[depth:]
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(found[3])] if found[3] else []
        names = " ".join(value for _, value in named)
        classes = " ".join(w for kind, value in named if kind == "class" for w in value.replace(">", " ").split() if not re.search(r"\d", w))
        apart = tag in _APART or (bool(names) and not _APART_NAMES.isdisjoint(re.split(r"[\s_-]+", names)))
        apart |= tag == "header" and all(n.tag not in ("article", "main") for n in stack)
        node = Node(tag, f"{tag}.{classes}" if classes else tag, apart)
        stack[-1].parts.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                flat[tag] += 1


def blocks(node: Node, path: str = "") -> Iterator[tuple[str, str]]:
    """The texts of an element's blocks in page order, each with the path of the
    element around the block; elements apart from the article are left out."""
    line: list[str] = []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            yield path, text

    def walk(parts: list) -> Iterator[tuple[str, str]]:
        for part in parts:
            if isinstance(part, str):
                line.append(part)
            elif part.apart:
                line.append(" ")
            elif part.tag in _INLINE:
                yield from walk(part.parts)
            elif part.tag in _VOID:
                line.append(" ")
            else:
                yield from flush()
                inner = path if part.tag in _PARAGRAPH else f"{path}>{part.label}"
                yield from blocks(part, inner)

    yield from walk(node.parts)
    yield from flush()


def runs(page: Node) -> Iterator[tuple[str, int, list[str]]]:
    """Blocks that follow each other under one path: the path, a digest and the texts.

    Taken together they are one slot, as lists and articles differ in length.
    """
    for path, found in groupby(blocks(page), lambda block: block[0]):
        texts = [text for _, text in found]
        digest = hashlib.blake2b("\n".join([path, *texts]).encode("utf-8", "replace"), digest_size=7).digest()
        yield path, int.from_bytes(digest, "big"), texts


def outline(page: Node) -> list:
    """A page's tree with digests for texts.

    An element is its label and a list of parts; a text is a digest, None once it
    differs between pages, and the number of pages that have it.
    """
    root: list = ["", []]
    for path, digest, _ in runs(page):
        at = root
        for label in path.split(">")[1:]:
            if not at[1] or at[1][-1][0] != label:
                at[1].append([label, []])
            at = at[1][-1]
        at[1].append([digest, 1])
    return root


def match_trees(a: list, b: list) -> tuple[int, list]:
    """Simple tree matching: the largest alignment that keeps order and labels.

    Returns its size and both outlines as one, where what only one has stays.
    """
    if not isinstance(a[0], str):
        return 1, [a[0] if a[0] == b[0] else None, a[1] + b[1]]
    left, right = a[1], b[1]
    sizes = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    pairs: dict[tuple[int, int], tuple[int, list]] = {}
    label = lambda part: part[0] if isinstance(part[0], str) else None
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            sizes[i + 1][j + 1] = max(sizes[i][j + 1], sizes[i + 1][j])
            if label(x) == label(y):
                pairs[i, j] = match_trees(x, y)
                sizes[i + 1][j + 1] = max(sizes[i + 1][j + 1], sizes[i][j] + pairs[i, j][0])
    i, j, parts = len(left), len(right), []
    while i or j:
        pair = pairs.get((i - 1, j - 1))
        if pair and sizes[i][j] == sizes[i - 1][j - 1] + pair[0]:
            i, j = i - 1, j - 1
            parts.append(pair[1])
        elif i and (not j or sizes[i - 1][j] >= sizes[i][j - 1]):
            i -= 1
            parts.append(left[i])
        else:
            j -= 1
            parts.append(right[j])
    return sizes[-1][-1] + 1, [a[0], parts[::-1]]


def layout(page: Node) -> str:
    """What tells the layouts of a host apart: the names of the blocks that make up the body."""
    for tag in ("html", "body"):
        page = next((p for p in page.parts if isinstance(p, Node) and p.tag == tag), page)
    own = (p for p in page.parts if isinstance(p, Node) and not p.apart and p.tag not in _INLINE | _VOID | _PARAGRAPH)
    return " ".join(sorted({p.label for p in own}))


def induce(tree: list) -> tuple[str, list[int]] | None:
    """Where the pages that an outline was made of hold their articles, and digests of
    the layout's own texts.

    The innermost element around all texts that differ is chosen, so that a title or
    lead beside the element with most of the text is kept.  None if nothing differs.
    """
    texts: list[tuple[list[str], int | None, int]] = []

    def walk(node: list, path: list[str]) -> None:
        for part in node[1]:
            if isinstance(part[0], str):
                walk(part, [*path, part[0]])
            else:
                texts.append((path, *part))

    walk(tree, [""])
    certain = max((seen for *_, seen in texts), default=0) >= CERTAIN
    common: list[str] | None = None
    for steps, digest, seen in texts:
        if digest is None or (certain and seen == 1):
            common = steps if common is None else [a for a, _ in takewhile(lambda s: s[0] == s[1], zip(common, steps))]
    if common is None:
        return None
    return ">".join(common), [digest for _, digest, seen in texts if digest is not None and seen >= CERTAIN]


def main_text(page: Node, contents: dict[str, tuple[str, list[int]]]) -> str:
    """The article of a page, a line a block.

    ``contents`` has the path of the articles and the fixed texts for each layout of
    the host.  A page of another layout may still have text under one of the paths.
    Otherwise the page's own article or main element is taken, or else the element
    that holds most text directly.
    """
    found = list(runs(page))
    if not found:
        return ""
    inside = lambda path, top: path == top or path.startswith(top + ">")
    own = contents.get(layout(page))
    known = [own] if own is not None else sorted(contents.values(), key=lambda c: (-c[0].count(">"), c[0]))
    content, fixed = next((c for c in known if any(inside(path, c[0]) for path, *_ in found)), (None, []))
    if content is None:
        sizes: dict[str, int] = defaultdict(int)
        for path, _, texts in found:
            sizes[path] += sum(map(len, texts))
        marked = {p[: m.end()]: 0 for p in sizes if (m := re.match(r".*?>(?:article|main)(?=[.>]|$)[^>]*", p))}
        for top in marked:
            marked[top] = sum(n for path, n in sizes.items() if inside(path, top))
        content = max(marked or sizes, key=(marked or sizes).get)
    return "\n".join(text for path, digest, texts in found if inside(path, content) and digest not in fixed for text in texts)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


_OUTLINES = "host string, layout string, part long, nth long, outline string"


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout and outline, dealt into parts by digest."""
    for batch in batches:
        trees = [parse(page or "") for page in batch.column("html").to_pylist()]
        outlines = [json.dumps(outline(tree), separators=(",", ":")) for tree in trees]
        digests = [int.from_bytes(hashlib.blake2b(o.encode(), digest_size=7).digest(), "big") for o in outlines]
        columns = [pa.array([layout(t) for t in trees], pa.string()), pa.array([d % SPREAD for d in digests], pa.int64())]
        columns += [pa.array(digests, pa.int64()), pa.array(outlines, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("host"), *columns], ["host", "layout", "part", "nth", "outline"])


def _aligned(outlines: DataFrame) -> DataFrame:
    """One outline for all of each part of a layout, and the parts as one part.

    Rows arrive in order and only the outline so far is held, so that a host with very
    many pages does no harm.  Equal pages count once.
    """
    keys = ["host", "layout", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, pages in groupby(rows, lambda row: tuple(row[k] for k in keys)):
            tree = None
            for _, equal in groupby(pages, lambda row: row["nth"]):
                one = json.loads(next(equal)["outline"])
                tree = one if tree is None else match_trees(tree, one)[1]
            found = {"host": key[0], "layout": key[1], "part": 0, "nth": key[2], "outline": json.dumps(tree, separators=(",", ":"))}
            yield pa.RecordBatch.from_pylist([found])

    return outlines.repartition(*keys).sortWithinPartitions(*keys, "nth").mapInArrow(run, _OUTLINES)


def host_layouts(pages: DataFrame) -> DataFrame:
    """Where each host puts its articles, and its fixed texts, by layout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [induce(json.loads(tree)) for tree in batch.column("outline").to_pylist()]
            columns = [pa.array([f and f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("layout"), *columns], ["host", "layout", "content", "fixed"])

    outlines = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(_outlines, _OUTLINES)
    found = _aligned(_aligned(outlines)).mapInArrow(run, "host string, layout string, content string, fixed array<long>")
    return found.where("content is not null").groupBy("host").agg(F.collect_list(F.struct("layout", "content", "fixed")).alias("contents"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main text of each page as text and its length as n_chars.

    Expects ``url`` and ``html``; keeps the other columns but html, and replaces
    text and n_chars.  A null or empty page has an empty text.  Repeated pages
    count once when a host's layout is learned.  A null address is a host of its own.

    The layouts are stored first.  Spark then knows their size, and sends them to the
    pages if they are small, or else joins them.
    """
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    names = [*(f.name for f in kept), "text", "n_chars"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_chars long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("html").to_pylist(), batch.column("contents").to_pylist()]
            texts = [main_text(parse(page or ""), {c["layout"]: (c["content"], c["fixed"]) for c in contents or ()}) for page, contents in zip(*columns)]
            added = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.column("row").flatten(), *added], names)

    row = F.struct(*(F.col(f"`{f.name}`") for f in kept)).alias("row")
    joined = pages.select(row, "html", host(F.col("url")).alias("host")).join(stored(host_layouts(pages)), "host", "left")
    return joined.select("row", "html", "contents").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every fetched page."""
    return extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"])).select("page_id", "url", "text", "n_chars")
