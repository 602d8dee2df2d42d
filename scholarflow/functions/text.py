"""Column functions that cut the abstract and the keywords out of the text of
a paper's first page, by line rules.

The text is lower-cased and split into lines; the rules walk the lines in
order.  All of it is built from Spark's array functions with lambdas
(``transform``, ``filter``, ``array_position``), so it runs inside the JVM
over whole texts, with no Python per row.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line breaks: \n, \r\n, \r, \v, \f, \x1c-\x1e, \x85, U+2028, U+2029.
LINE_BREAK = r"\r\n|[\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029]"

# White space as Python's str.isspace understands it (Java's \s is ASCII
# only; its Unicode White_Space lacks \x1c-\x1f).
WHITE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _char_class(predicate) -> str:
    """A regex character class of every code point meeting ``predicate``,
    written as ranges."""
    ranges = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )
    return f"[{body}]"


# Every character that counts as a digit: decimal digits plus superscripts,
# subscripts, circled digits and the like (Python's str.isdigit).
DIGIT = _char_class(str.isdigit)



def lines(text: Column) -> Column:
    """Lower-cased text split into lines; a final line break adds no line."""
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, "(?:" + LINE_BREAK + r")\z", "")
    return F.split(trimmed, LINE_BREAK, -1)


def strip(s: Column) -> Column:
    return F.regexp_replace(s, "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$", "")


def _with_section(df: DataFrame, lines_col: str, opener: str, stop_markers: tuple[str, ...], out: str) -> DataFrame:
    """Add ``out``: the lines after the first line containing ``opener``, up to
    (not including) the first later line that contains a stop marker and not
    the opener; lines containing the opener are never kept.

    Each intermediate array is its own column: higher-order functions are
    evaluated without common-subexpression elimination, so an array used
    twice inside one expression would be rebuilt (and the text re-split)
    each time.  Separate projections are computed once per row.
    """
    ls = F.col(lines_col)

    def stops(l: Column) -> Column:
        hit = l.contains(stop_markers[0])
        for marker in stop_markers[1:]:
            hit = hit | l.contains(marker)
        return ~l.contains(opener) & hit

    start, after, stop = f"_{out}_start", f"_{out}_after", f"_{out}_stop"
    return (
        df.withColumn(start, F.array_position(F.transform(ls, lambda l: l.contains(opener)), True))
        .withColumn(
            after,
            F.when(F.col(start) > 0, F.slice(ls, F.col(start) + 1, F.size(ls))).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .withColumn(stop, F.array_position(F.transform(F.col(after), stops), True))
        .withColumn(
            out,
            F.filter(
                F.when(F.col(stop) == 0, F.col(after)).otherwise(
                    F.slice(F.col(after), 1, F.greatest(F.col(stop) - 1, F.lit(0)))
                ),
                lambda l: ~l.contains(opener),
            ),
        )
        .drop(start, after, stop)
    )


def capitalise_sentences(s: Column) -> Column:
    """Upper-case each ASCII letter that begins the string or follows '.',
    '?' or '!' with only white space between."""
    segments = F.split(s, r"(?<=[.?!])", -1)

    def cap(g: Column) -> Column:
        lead = F.regexp_extract(g, "^(" + WHITE_SPACE + "*)", 1)
        n = F.length(lead)
        return F.when(
            g.rlike("^" + WHITE_SPACE + "*[a-zA-Z]"),
            F.concat(lead, F.upper(F.substring(g, n + 1, 1)), F.substring(g, n + 2, 1 << 30)),
        ).otherwise(g)

    return F.array_join(F.transform(segments, cap), "")


def with_text_fields(
    df: DataFrame,
    text_col: str = "text",
    abstract_col: str | None = "abstract",
    keywords_col: str | None = "keywords",
) -> DataFrame:
    """Add the abstract and/or the keyword list cut from ``text_col``.

    abstract: lines after the first 'abstract' line up to a line with
    'keywords' or 'introduction', stripped, joined by one space, sentence
    starts capitalised; '' when there is no 'abstract' line.

    keywords: lines after the first 'keywords' line up to a line with '.'
    or 'introduction', stripped and glued together, split at ';' and ',';
    digits deleted, empty pieces dropped, one leading white-space character
    removed; empty when there is no 'keywords' line.
    """
    out = df.withColumn("_lines", lines(F.col(text_col)))
    if abstract_col:
        out = _with_section(out, "_lines", "abstract", ("keywords", "introduction"), "_abs")
        out = out.withColumn("_abs_body", F.array_join(F.transform("_abs", strip), " "))
        out = out.withColumn(abstract_col, capitalise_sentences(F.col("_abs_body"))).drop("_abs", "_abs_body")
    if keywords_col:
        out = _with_section(out, "_lines", "keywords", (".", "introduction"), "_kw")
        out = out.withColumn("_kw_joined", F.array_join(F.transform("_kw", strip), ""))
        pieces = F.filter(F.split(F.col("_kw_joined"), "[;,]", -1), lambda p: p != "")
        no_digits = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, DIGIT, "")), lambda p: p != "")
        out = out.withColumn(
            keywords_col, F.transform(no_digits, lambda p: F.regexp_replace(p, "^" + WHITE_SPACE, ""))
        ).drop("_kw", "_kw_joined")
    return out.drop("_lines")
