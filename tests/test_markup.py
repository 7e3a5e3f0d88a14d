"""Tests for the HTML scanner. The malformed markup in this file is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from productlake.functions import markup
from productlake.functions.markup import (
    TEXT,
    attribute,
    select_all,
    exists,
    extract,
    first,
    record,
)
from tests.support import dom
from tests.support.compare import assert_rows_equal


def read(html, field):
    return next(markup.read_pages([html], field))


@pytest.mark.parametrize(
    "html, expected",
    [
        ('<p class="a">one</p><p class="a">two</p>', "one"),
        ("<P CLASS='x a\ty'>upper</P>", "upper"),
        ('<p class="ab">longer</p><p class=A>case</p>', None),
        ("<p class=a></p>", ""),
        ('<p title="1 > 0" class=a>quoted</p>', "quoted"),
        ('<i title="<p class=a>">in an attribute</i>', None),
        ("<div><p class=a>ends with <b>its parent</div> after", "ends with its parent"),
        ("<p class=a>ends with the page<b", "ends with the page"),
        ("<p class=a>stray </i>end<br> tag</p> after", "stray end tag"),
        ("<p class=a>outer <p>inner</p> outer</p> after", "outer inner outer"),
        ("<p class=a />after", ""),
        ("<p class=a href=/x/>slash in a bare value</p>", "slash in a bare value"),
        ("<!-- <p class=a>no</p> --><p class=a>y<!-- </p> -->es</p>", "yes"),
        (
            "<SCRIPT>'<p class=a>no</p>'</Script ><style>p<p class=a>{}</style><p class=a>yes</p>",
            "yes",
        ),
        ("<script>never closed <p class=a>no</p>", None),
        ("<p class=a>1 < 2 &amp;&nbsp;&#x27;&lt;b&gt;</p>", "1 < 2 &\xa0'<b>"),
        ("<p class=a>a<script>b</script><style>c</style>d</p>", "abcd"),
        (
            "<p class=a>&lt;<SCRIPT type=x>'<b>&lt;</p>'</script >&gt;</p><script>no</script>",
            "<'<b>&lt;</p>'>",
        ),
        ("<p class=a>cut <style>off", "cut off"),
    ],
)
def test_extracts_text_of_first_match(html, expected):
    assert read(html, first("p.a")) == expected


def test_url_query_parameters_are_not_decoded_as_character_references():
    html = "<a href='?wid=1&currency=USD&copy=2&amp;reg&#38;x &lt'>"
    assert (
        read(html, first("a", attribute("href")))
        == "?wid=1&currency=USD&copy=2&reg&x <"
    )


def test_id_and_attribute_selectors():
    html = "<a id=x rel=no href=1></a><a rel=next class=c href='?a=1&amp;b=2'></a><a rel=next></a><a href></a>"
    assert read(html, select_all("a", attribute("href"))) == ["1", "?a=1&b=2", None, ""]
    assert read(html, select_all("a.c[rel=next]", attribute("href"))) == ["?a=1&b=2"]
    assert read(html, record(x=exists("a#x"), y=exists("a#y"))) == (True, False)


HTML_FRAGMENTS = [
    "<div>",
    "<div class=box>",
    "<DIV CLASS='x box'>",
    "</div>",
    "</DIV >",
    "<li class='row'>",
    "<li>",
    "</li>",
    "<li class=row />",
    '<a href="/a?b&amp;c" title="<li class=row>">',
    "<a href=/x/>",
    "</a>",
    "<br>",
    "</br>",
    "<img src='x'/>",
    "<!DOCTYPE html>",
    "<!-- <li class=row> -->",
    "<script>'</div><li class=row>'</script>",
    "text",
    " \n",
    "&lt;",
    "é",
    "a > b",
    "1 < 2",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=1, max_size=30).map("".join))
def test_scanner_matches_dom_parser_on_malformed_html(html):
    rows_field = select_all(
        "li.row", record(text=TEXT, link=first("a", attribute("href")))
    )
    expected = [
        [(row.text, row.one("a").get("href")) for row in box.all("li", "row")]
        for box in dom.parse_html(html).all("div", "box")
    ]
    assert read(html, select_all("div.box", rows_field)) == expected


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<", "<b></i>", "<a x=y "]
)
def test_pathological_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    assert read("<p class=a>first</p>" + piece * 200_000, first("p.a")) == "first"
    assert time.process_time() - start_time < 5


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.text("<>/=!-?&#;'\" apx0\n\0é", max_size=40))
def test_scanner_handles_arbitrary_text(fuzz_text):
    assert (
        read(
            f"<a href=1>{fuzz_text}",
            select_all("a", record(text=TEXT, url=attribute("href"))),
        )[0][1]
        == "1"
    )


def test_invalid_code_points_become_replacement_characters():
    assert (
        read(f"<p>&#{'9' * 5000};&#xD800;&#x110000;</p>", first("p"))
        == "\N{REPLACEMENT CHARACTER}" * 3
    )


def test_extract_returns_typed_columns(spark):
    pages_df = spark.createDataFrame(
        [(1, "<ul><li>a</li><li>b"), (2, "no list"), (3, ""), (4, None)],
        "id int, html string",
    )
    extracted_df = pages_df.select(
        "id", extract("html", record(rows=first("ul", select_all("li")))).alias("page")
    )
    assert dict(extracted_df.dtypes)["page"] == "struct<rows:array<string>>"
    assert_rows_equal(
        extracted_df, [(1, (["a", "b"],)), (2, (None,)), (3, None), (4, None)]
    )
