"""Allow and block rules for web addresses, looked up in a trie.

The rules are few and given by hand, so their trie travels with the tasks.
Hosts are stored by label from the right, then paths by segment: one walk over
an address meets every rule that fits it, and the longest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scholarflow.sources.tables import read_table

_LOWER = {c: c + 32 for c in range(65, 91)}

#: What the corpus lets in: verdict, host, path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


class UrlTrie:
    """Rules by reversed host labels, then path segments.

    A node maps a label or segment to its child.  A rule's last path segment
    may be the beginning of a longer one, so it is kept at its node as a tail
    with which the rest of the path must begin.
    """

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.hosts: dict = {}
        for verdict, host, path in rules:
            node = self.hosts
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            *segments, tail = path.split("/")
            node = node.setdefault(("paths",), {})
            for segment in segments:
                node = node.setdefault(segment, {})
            # Block wins where the same place is both allowed and blocked.
            tails = node.setdefault(("tails",), {})
            if tails.get(tail, ("allow",))[0] != "block":
                tails[tail] = (verdict, host + path)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, as (verdict, rule), or None.

        Length counts the characters of a rule's host and path together.
        """
        best, best_length = None, -1
        node = self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            place = node.get(("paths",))
            for i in range(len(segments)):
                if place is None:
                    break
                rest = None
                for tail, found in place.get(("tails",), {}).items():
                    rest = "/".join(segments[i:]) if rest is None else rest
                    if rest.startswith(tail) and len(found[1]) >= best_length:
                        best, best_length = found, len(found[1])
                place = place.get(segments[i])
        return best


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Judge each row's address; adds host, path, rule and verdict.

    The verdict is the longest fitting rule's, else ``default``, with a null
    rule.  A null address or one without ``://`` has an empty host and path,
    and so fits no rule.  Columns of the same names are replaced; repeated
    rows are judged alike.
    """
    trie = UrlTrie(rules)
    added = ("host", "path", "rule", "verdict")
    kept = [f for f in pages.schema.fields if f.name not in added]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} string" for c in added)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(u) for u in batch.column(url_column).to_pylist()]
            found = [trie.match(*place) for place in places]
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array([p[i] for p in places], pa.string()) for i in (0, 1)]
            columns.append(pa.array([f and f[1] for f in found], pa.string()))
            columns.append(pa.array([f[0] if f else default for f in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *added])

    return pages.select(*(f"`{f.name}`" for f in kept)).mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every fetched page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
