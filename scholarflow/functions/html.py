"""Column functions that read fetched pages by element, class and attribute.

A page is cut at the tags of one element type; counting opening and closing tags
from there finds where an element ends, however deeply others of its type lie in it.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes of a tag; a quoted value may hold '>'.
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


# --------------------------------------------------------------------------
# Character references.
# --------------------------------------------------------------------------


@cache
def _reference_pattern() -> str:
    """Numeric references, names with a semicolon, and the old names that need none."""
    old = sorted((n for n in html.entities.html5 if not n.endswith(";")), key=lambda n: (-len(n), n))
    return r"&(?:(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|(" + "|".join(old) + "))"


def _known_references() -> Column:
    """Values by name, and those of the numbers that mean Windows characters."""
    known = {name.rstrip(";"): value for name, value in html.entities.html5.items()}
    known |= {f"#{n}": bytes([n]).decode("cp1252", "replace") for n in range(128, 160)}
    return F.str_to_map(F.lit("\x01".join(f"{name}\x02{value}" for name, value in known.items())), F.lit("\x01"), F.lit("\x02"))


def decode_entities(s: Column) -> Column:
    """Decode all character references of HTML, each once: ``&amp;lt;`` gives ``&lt;``.

    Unknown names stay as they are."""
    pattern = _reference_pattern()
    known = _known_references()

    def decoded(reference: Column) -> Column:
        name = F.rtrim(F.substring(reference, 2, 64), F.lit(";"))
        hexadecimal = F.conv(F.substring(name, 3, 8), 16, 10)
        number = F.when(name.rlike("^#[xX]"), hexadecimal).when(name.startswith("#"), F.substring(name, 2, 8)).cast("long")
        character = F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")
        by_name = known[F.when(number.isNotNull(), F.concat(F.lit("#"), number)).otherwise(name)]
        return F.coalesce(by_name, character, reference)

    texts = F.split(s, pattern, -1)
    references = F.transform(F.regexp_extract_all(s, F.lit(pattern), 0), decoded)
    joined = F.array_join(F.zip_with(texts, references, lambda t, r: F.concat(t, F.coalesce(r, F.lit("")))), "")
    return F.when(s.contains("&"), joined).otherwise(s)


# --------------------------------------------------------------------------
# Elements.
# --------------------------------------------------------------------------


def _pieces(page: Column, *tags: str) -> Column:
    """A page without comments, cut before every opening and closing tag of some types."""
    plain = F.when(page.contains("<!--"), F.regexp_replace(page, r"(?s)<!--.*?-->", "")).otherwise(page)
    return F.split(plain, rf"(?i)(?=</?(?:{'|'.join(tags)})(?![\w-]))", -1)


def _opens(tag: str, cls: str | None) -> str:
    """Regex for a piece that begins with an opening tag of ``tag``, and of a class
    list that contains ``cls`` in exactly that case."""
    if cls is None:
        return rf"^<(?i:{tag})(?![\w-])"
    value = rf"""(?:"(?:[^"]*\s)?{cls}(?:\s[^"]*)?"|'(?:[^']*\s)?{cls}(?:\s[^']*)?'|{cls}(?=[\s>]))"""
    return rf"^<(?i:{tag})(?![\w-]){_ATTRIBUTES}?\s(?i:class)\s*=\s*{value}"


def _places(pieces: Column, tag: str, cls: str | None) -> Column:
    """Places (from 0) of the pieces at which a wanted element opens."""
    return F.filter(F.transform(pieces, lambda p, i: F.when(p.rlike(_opens(tag, cls)), i)), lambda i: i.isNotNull())


def _nesting(piece: Column) -> Column:
    return F.when(piece.startswith("</"), -1).otherwise(1)


def _content(pieces: Column, place: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What lies between the opening tag at ``place`` and the element's end.

    ``step`` gives the depth after a further piece; the element ends where it falls
    below 0, or with the page.
    """

    def walk(state: Column, piece: Column) -> Column:
        depth = state["depth"] + step(state["depth"], piece)
        return F.when(state["depth"] < 0, state).otherwise(F.struct(depth.alias("depth"), (state["length"] + 1).alias("length")))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"))
    following = F.slice(pieces, place + 2, F.size(pieces))
    length = F.aggregate(following, start, walk, lambda s: s["length"] + F.when(s["depth"] < 0, 0).otherwise(1))
    # Mostly the next tag ends the element, and nothing needs counting.
    ends_next = step(F.lit(0), F.get(pieces, place + 1)) < 0
    whole = F.when(ends_next, F.get(pieces, place)).otherwise(F.array_join(F.slice(pieces, place + 1, length), ""))
    return F.regexp_replace(whole, rf"^<{_ATTRIBUTES}>", "")


def element_text(content: Column) -> Column:
    """Text of an element from its raw content.

    The content's text with entities decoded, not trimmed, when the content
    is one text node, or one element wrapping such content (recursively):
    only opening tags, then text, then as many closing tags.  Null when
    nodes are mixed (text beside an element, two elements, a void element)
    or when the content is empty.
    """
    chain = content.rlike(r"^(?:<[A-Za-z][^>]*>)*[^<]+(?:</[A-Za-z][^>]*>)*$")
    opening = F.size(F.regexp_extract_all(content, F.lit(r"<[A-Za-z]"), 0))
    closing = F.size(F.regexp_extract_all(content, F.lit(r"</"), 0))
    text = decode_entities(F.regexp_replace(content, r"<[^>]*>", ""))
    return F.when(content.isNotNull() & chain & (opening == closing), text)


def first_texts(page: Column, tag: str, classes: dict[str, str]) -> Column:
    """A struct with the text of the first ``tag`` element of each class, by name."""

    def read(pieces: Column) -> Column:
        found = [_content(pieces, F.get(_places(pieces, tag, cls), F.lit(0)), lambda _, p: _nesting(p)) for cls in classes.values()]
        return F.struct(*[_let(content, element_text).alias(name) for name, content in zip(classes, found)])

    return _let(_pieces(page, tag), read)


def first_element_text(page: Column, tag: str, cls: str | None = None) -> Column:
    """Text of the first ``tag`` element (of class ``cls``), null if none."""
    content = _let(_pieces(page, tag), lambda p: _content(p, F.get(_places(p, tag, cls), F.lit(0)), lambda _, x: _nesting(x)))
    return _let(content, element_text)


def all_element_contents(page: Column, tag: str, cls: str) -> Column:
    """Raw contents of every ``tag`` element of class ``cls``, in order."""
    return _let(_pieces(page, tag), lambda p: F.transform(_places(p, tag, cls), lambda i: _content(p, i, lambda _, x: _nesting(x))))


def list_items(fragment: Column) -> Column:
    """Contents of the ``<li>`` items of a fragment, in order, those of inner lists
    included.  An item ends at its closing tag, at the next item of its list, or with
    the list."""

    def step(depth: Column, piece: Column) -> Column:
        item = piece.rlike(r"^</?(?i:li)(?![\w-])")
        return F.when(item, F.when(depth == 0, -1).otherwise(0)).otherwise(_nesting(piece))

    return _let(_pieces(fragment, "li", "ul", "ol"), lambda p: F.transform(_places(p, "li", None), lambda i: _content(p, i, step)))


def first_a_attributes(fragment: Column) -> Column:
    """Attribute text of the first ``<a>`` tag, or null without one."""
    pattern = rf"(?is)<a(?![\w-])({_ATTRIBUTES})>"
    return F.when(fragment.rlike(pattern), F.regexp_extract(fragment, pattern, 1))


def _unquoted(value: Column) -> Column:
    return decode_entities(F.regexp_replace(value, r"""^(["'])(.*)\1$""", "$2"))


def attribute_value(attributes: Column, name: str) -> Column:
    """Value of attribute ``name``, in any quotes or none, null when absent."""
    pattern = rf"""(?is)(?:^|\s){name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
    return F.when(attributes.rlike(pattern), _unquoted(F.regexp_extract(attributes, pattern, 1)))


def anchor_names(page: Column, prefix: str) -> Column:
    """Every ``name`` attribute value of an ``<a>`` tag that starts with
    ``prefix`` (case-sensitive), in any quotes or none, in document order,
    repeats kept."""
    value = rf"""("{prefix}[^"]*"|'{prefix}[^']*'|{prefix}[^\s"'>]*)"""
    pattern = rf"""<[aA]\s(?:{_ATTRIBUTES}?\s)?[nN][aA][mM][eE]\s*=\s*{value}"""
    return F.transform(F.regexp_extract_all(page, F.lit(pattern), 1), _unquoted)
