"""Extraction from pages and paper texts: worked examples, SQL statements of
the page rules, and laws that hold over the whole table of texts."""

import html

import pytest
from pyspark.sql import functions as F

from scholarflow.functions import html as H
from scholarflow.functions import text as X
from scholarflow.operators import extraction as E
from scholarflow.plans import extraction_jobs as J

from .compare import assert_same

SQL_CASES = [
    (J.extract_volume_metadata, J.EXTRACT_VOLUME_METADATA_SQL),
    (J.extract_editors, J.EXTRACT_EDITORS_SQL),
    (J.extract_papers, J.EXTRACT_PAPERS_SQL),
    (J.extract_authors, J.EXTRACT_AUTHORS_SQL),
    (J.extraction_rejects, J.EXTRACTION_REJECTS_SQL),
    (J.find_new_volumes, J.FIND_NEW_VOLUMES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


# Worked first-page texts (made up for the test).
WORKED_TEXTS = [
    ("title\nabstract\nwe study graphs. they are big! really?\n yes\nkeywords\ngraph, spark; louvain2\n1 introduction\nfoo",
     "We study graphs. They are big! Really? Yes", ["graph", "spark", "louvain"]),
    ("abstract: inline text lost\nbody one.two\nkeywords: inline lost, too\nai,  two spaces\nmore;last \nend. stop",
     "Body one.Two", ["ai", " two spacesmore", "last"]),
    ("no markers here at all", "", []),
    ("abstract\n\nabstract twice is skipped\nonly body\n", " Only body", []),
    ("keywords before\nabstract\nx\nintroduction", "X", ["abstractx"]),
    ("abstract\nb\nkeywords\na,2024,b\nintroduction", "B", ["a", "b"]),
    ("ABSTRACT\r\nline one\x0cline two é. a²b\x1cKeywords\n x¹,y\n", "Line one line two é. A²b", ["x", "y"]),
]


def test_worked_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(WORKED_TEXTS)], "i int, text string")
    rows = X.with_text_fields(df).select("i", F.col("abstract").alias("a"), F.col("keywords").alias("k")).collect()
    got = {r.i: (r.a, r.k) for r in rows}
    for i, (t, a, k) in enumerate(WORKED_TEXTS):
        assert got[i] == (a, k), t


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_text_rules_hold_on_whole_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    texts = {r.text_id: r.text for r in spark.read.parquet(f"{data_dir}/paper_texts.parquet").collect()}
    abstracts = {r.text_id: r.abstract for r in J.extract_abstract(spark, data_dir).collect()}
    assert set(abstracts) == {k for k, v in texts.items() if v is not None}
    for k, a in abstracts.items():
        low = texts[k].lower()
        assert a == "" or "abstract" in low
        # Apart from joined lines and capitals, an abstract is a stretch of its text.
        assert "".join(a.lower().split()) in "".join(low.split())
    for r in J.extract_keywords(spark, data_dir).collect():
        assert "keywords" in texts[r.text_id].lower()
        assert not any(c.isdigit() or c in ",;." for c in r.keyword)


# A contents page and an index page in the proceedings layout (made up for the test).
PAGE = """<title>T</title><span class="CEURURN">urn:x</span><span class="CEURPUBYEAR">2021</span>
<span class="CEURVOLACRONYM">A</span><span class="CEURVOLTITLE">V &amp; W</span><span class="CEURFULLTITLE">F</span>
<span class="CEURVOLEDITOR">Ada</span><span class="CEURVOLEDITOR"><b>Bo</b></span><span class="CEURVOLEDITOR"><b>Cy</b> Dee</span>
<div class="CEURTOC"><ul>
<li><a href="paper1.pdf"><span class="CEURTITLE">One</span></a><span class="CEURPAGES">1-8</span><span class="CEURAUTHOR">Ada</span><span class="CEURAUTHOR">Cy</span></li>
<li><span class="CEURTITLE">no link: skipped</span></li>
<li><a href="preface.pdf">no title: skipped</a></li>
<li><a href="paper2.pdf"><span class="x CEURTITLE">Two &#38; &#x41;</span></a></li>
<li><a name="p3"><span class="CEURTITLE">Three</span></a></li>
</ul></div>"""


def test_worked_page(spark):
    pages = spark.createDataFrame(
        [(1, "Vol-9", "https://h.example.org/Vol-9/", 200, PAGE), (2, "Vol-8", "u/", 503, None)],
        "page_id long, volnr string, url string, status int, html string",
    )
    meta = E.volume_metadata(pages).collect()
    assert len(meta) == 1
    m = meta[0]
    assert (m.title, m.urn, m.pubyear, m.voltitle, m.loctime) == ("T", "urn:x", "2021", "V & W", None)
    eds = [(r.pos, r.name) for r in E.volume_editors(pages).orderBy("pos").collect()]
    assert eds == [(1, "Ada"), (2, "Bo"), (3, None)]
    papers = [(r.item_pos, r.url, r.title, r.pages) for r in E.volume_papers(pages).orderBy("item_pos").collect()]
    assert papers == [
        (0, "https://h.example.org/Vol-9/paper1.pdf", "One", "1-8"),
        (3, "https://h.example.org/Vol-9/paper2.pdf", "Two & A", None),
    ]
    authors = [(r.item_pos, r.pos, r.name) for r in E.paper_authors(pages).orderBy("item_pos", "pos").collect()]
    assert authors == [(0, 1, "Ada"), (0, 2, "Cy")]
    texts = spark.createDataFrame([(5, "u", "Vol-9", None)], "text_id long, url string, volnr string, text string")
    rej = {(r.source, r.id, r.item_pos, r.reason) for r in E.rejects(pages, texts).collect()}
    assert rej == {("volume_pages", 2, None, "fetch_failed"), ("volume_pages", 1, 4, "no_href"),
                   ("paper_texts", 5, None, "no_text")}


def test_class_names_compare_exactly(spark):
    page = '<SPAN CLASS="ceururn">no</SPAN><Span class="CEURURN">yes</Span>'
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(H.first_element_text(F.col("html"), "span", "CEURURN")).first()[0] == "yes"


def test_anchor_names_in_any_quotes(spark):
    page = """<a name='Vol-1'></a><a name=Vol-2></a><a name="Vol-3" href=x></a><a name="Vol-7 bis"></a><a title='a>b' name='Vol-8 "x"'></a>"""
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(H.anchor_names(F.col("html"), "Vol-")).first()[0] == ["Vol-1", "Vol-2", "Vol-3", "Vol-7 bis", 'Vol-8 "x"']


# A contents page with elements inside others of their type (made up for the test).
NESTED_PAGE = """<title>T &copy; &eacute;&amp;lt;</title><!-- <span class="CEURURN">commented out</span> -->
<span class="CEURURN"><span>urn:x</span></span><span class='a CEURPUBYEAR b'>2021</span><span class=CEURLOCTIME>Oslo</span>
<span class="CEURVOLTITLE">one <span>two</span></span><span data-class="CEURVOLACRONYM">not this</span>
<span class="CEURVOLEDITOR"><span><b>Ada</b></span></span><span class="CEURVOLEDITOR">Bo</span>
<div class="CEURTOC"><div class="session">Session 1</div><ol>
<li><a href="p1.pdf?a=1&amp;b=2"><span class="CEURTITLE"><span>One</span></span></a><div>note</div><span class="CEURAUTHOR"><span>Ada</span></span></li>
<li>Part <ul><li><a href='p2.pdf'><span class="CEURTITLE">Two</span></a><span class="CEURAUTHOR">Bo</span></ul></li>
<li><a href=p3.pdf><span class="CEURTITLE">Three</span></a><span class="CEURAUTHOR">Cy</span>
<li><a href="p4.pdf"><span class="CEURTITLE">Four</span></a></ol></div>
<ul><li><a href="other.pdf"><span class="CEURTITLE">outside</span></a></li></ul>
<DIV CLASS="CEURTOC"><UL><LI><A HREF="p5.pdf"><SPAN CLASS="CEURTITLE">Five</SPAN></A></LI></UL></DIV>"""


def test_nested_page(spark):
    pages = spark.createDataFrame([(1, "Vol-9", "h/", 200, NESTED_PAGE)], "page_id long, volnr string, url string, status int, html string")
    assert tuple(E.volume_metadata(pages).first()) == (1, "Vol-9", "T © é&lt;", "urn:x", "2021", None, None, None, "Oslo")
    assert [r.name for r in E.volume_editors(pages).orderBy("pos").collect()] == ["Ada", "Bo"]
    papers = [(r.item_pos, r.url, r.title) for r in E.volume_papers(pages).orderBy("item_pos").collect()]
    # The second item holds an inner list, whose paper is its first one too.
    assert papers == [(0, "h/p1.pdf?a=1&b=2", "One"), (1, "h/p2.pdf", "Two"), (2, "h/p2.pdf", "Two"), (3, "h/p3.pdf", "Three"),
                      (4, "h/p4.pdf", "Four"), (5, "h/p5.pdf", "Five")]
    authors = [(r.item_pos, r.name) for r in E.paper_authors(pages).orderBy("item_pos", "pos").collect()]
    assert authors == [(0, "Ada"), (1, "Bo"), (2, "Bo"), (3, "Cy")]


def test_character_references(spark):
    cases = ["a &amp; b", "&amp;amp;", "&#65;&#x42;&#128;", "&nosuch; &", "AT&T &copy 2020", "&nbsp;&hellip;&ngE;", "", "&#8203;x"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    assert [r[0] for r in df.select(H.decode_entities(F.col("c"))).collect()] == [html.unescape(c) for c in cases]


def test_index_and_saved_files(spark):
    index = spark.createDataFrame(
        [(1, '<a name="Vol-1"></a><a name="Vol-2"></a><a name="top"></a><a data-name="Vol-3"></a>'
             '<a href="x" name="Vol-2-errata">e</a><A NAME="Vol-4"></A><a name="vol-5"></a>')],
        "page_id long, html string",
    )
    saved = spark.createDataFrame(
        [("Vol-1.json",), ("Vol-4.JSON.part",), (".listing",), ("Vol-2.json.part",)], "file_name string"
    )
    got = sorted((r.volnr, r.page_id) for r in E.new_volumes(index, saved).collect())
    assert got == [("Vol-2", 1), ("Vol-2-errata", 1), ("Vol-4", 1)]


def test_element_text_rule(spark):
    cases = [("Ada", "Ada"), ("<b>Ada</b>", "Ada"), ("<b><i>A &amp; B</i></b>", "A & B"),
             ("<b>Ada</b> Lee", None), ("", None), (" ", " "), ("a<br>b", None), ("<b></b>", None),
             ("&lt;x&gt; &#8203;", "<x> ​")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r.t for r in df.select(H.element_text(F.col("c")).alias("t")).collect()]
    assert got == [e for _, e in cases]
