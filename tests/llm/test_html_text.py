"""Tests for rendering HTML pages as text. The malformed markup is synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from productlake.llm.html_layout import PaddingLimits
from productlake.llm.html_text import extract_text, render
from productlake.llm.queries import render_pages
from tests.support import dom
from tests.support.compare import assert_rows_equal, collect_rows

EXPECTED_TEXT_BY_HTML = {
    "<title>no</title><h1>Head</h1><p>one\n  <b>two</b> three<p>four<br>five<div>six</div>": (
        "Head\n\none two three\n\nfour\nfive\n\nsix"
    ),
    "a<script>'</p>'</script><style>b{}</style><!-- <p> -->b<noscript>c</noscript><template><p>d</template>": "ab",
    "<p hidden>a<p>b<span style='color: red; DISPLAY: none'>c</span><dialog>d</dialog>": "b",
    "<div style=visibility:hidden>a<b style='visibility: visible'>b</b></div>": "b",
    "<style>.x, #y {display: none}</style><i class='w x'>a</i><i id=y>b</i><i class=y>c": "c",
    "<style>@media print {.z {display: none}}</style><i class=z>c": "c",
    "<ol start=9><li>a<ul><li>b<li hidden>x<li>c</ul><li>d<br>e<li value=1>f</ol>g": (
        "9. a\n   * b\n   * c\n10. d\n    e\n1. f\n\ng"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<pre>\n  a  b\n\n c</pre>1 < 2 &amp;&nbsp;&#x27;": "  a  b\n\n c\n\n1 < 2 & '",
    "<table><caption>Cap<tr><th>Item<th>Price<tr><td>灯灯灯<td align=right>5<tr><td><td>x": (
        "Cap\nItem    Price\n灯灯灯      5\n        x"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>d<br>e<td>f</table>": (
        "a  b  c\n   wide one\nd  f\ne"
    ),
    "<table>stray<tr><td>a<table><td>b<td>c</table><td>d</table><td>e": "stray\na     d\n\nb  c\n\ne",
    "<table><td>menu<td><p>a<p>b<p>c<p>d</table>": "menu  a\n\n      b\n\n      c\n\n      d",
    "<table><tr><td>a</td></tr><table><tr><td>b</table>after": "a\n\nb\n\nafter",
    '<div display=none style="color:red">shown</div>': "shown",
    "<div class=x>a</div><p class=x>b</p><style>div.x {display: none}</style>": "b",
    "<style>.a .b, ul > li.c {display: none}</style><i class=a><u><b class=b>x</b></u></i><b class=b>y</b>": "y",
    "<style>p > b, body.dark i {display: none}</style><body class=dark><p><b>x</b><u><b>y</b><i>z": "y",
    "<style>#k {display: inline} b.x {display: none} a:hover {display: none}</style><b id=k class=x>a</b><a>b": "ab",
    "<style>b {display: none !important}</style>a<b style='display: inline'>b": "a",
    f"{'<font>' * 1_000}<span style=display:none>no</span><table><td>1<td>2<tr><td>3<td>4": "1  2\n3  4",
    "<b>a<p>b</b>c</p>d</i></p>e": "a\n\nbc\n\nd\n\ne",
    "<svg><title/><desc>no</desc><text>yes</text></svg><a title='1 > 0' href=/x/>!</a><b class=": "yes!",
    f"&#{'9' * 5_000};": "\N{REPLACEMENT CHARACTER}",
}
TAGS = "a b br caption dd div dl h1 li ol option p pre table tbody td tr ul".split()


@pytest.mark.parametrize(
    "html, text", EXPECTED_TEXT_BY_HTML.items(), ids=range(len(EXPECTED_TEXT_BY_HTML))
)
def test_layout(html, text):
    assert render(html) == text


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=40,
    )
)
def test_visible_text_appears_exactly_once_for_any_tag_order(tags):
    text = render("".join(f"{tag}[{n}]" for n, tag in enumerate(tags)))
    assert all(text.count(f"[{n}]") == 1 for n in range(len(tags)))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<table><td>x",
        "<ul><li>x",
        "<b>x</i>",
        "<td colspan=999>x",
        "x< ",
        "x&",
    ],
)
def test_deep_nesting_and_repetition_take_linear_time(piece):
    start_time = time.process_time()
    assert render("<table>" + piece * 10_000).count("x") == 10_000
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("columns", [1, 3, 65, 300])
def test_cells_are_padded_to_column_width_for_any_table_size(columns):
    rng = random.Random(columns)
    cells = [
        [["w" * rng.randint(1, 9)] * rng.randint(1, 9) for _ in range(columns)]
        for _ in range(4)
    ]
    widths = [max(len(row[column][0]) for row in cells) for column in range(columns)]
    expected = [
        "  ".join(
            "".join(cell[line : line + 1]).ljust(width)
            for cell, width in zip(row, widths)
        ).rstrip()
        for row in cells
        for line in range(max(map(len, row)))
    ]
    html = "".join(
        "<tr>" + "".join(f"<td>{'<br>'.join(cell)}" for cell in row) for row in cells
    )
    assert render(f"<table>{html}").splitlines() == expected


def test_padding_limits_preserve_rows_cells_and_list_markers():
    html = "<table><td>a<td><p>b<tr><td>longer<td>d</table><ul><li>e<ul><li>f"
    assert (
        render(html, PaddingLimits(indent=0, table_depth=0))
        == "a  b\nlonger  d\n\n* e\n* f"
    )


def test_extract_text_handles_nulls_duplicates_large_pages_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>a", None),
        (2, "<p>a", None),
        (3, "<p>word" * 100_000, None),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert_rows_equal(
        extract_text(pages_df),
        [(1, ""), (None, ""), (2, "a"), (2, "a"), (3, "\n\n".join(["word"] * 100_000))],
    )
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_sample_pages_preserve_all_body_text(spark, sample_shop):
    texts = dict(
        collect_rows(render_pages(spark, sample_shop).select("page_id", "text"))
    )
    for page_id, html in collect_rows(
        spark.read.parquet(f"{sample_shop}/pages.parquet").select("page_id", "html")
    ):
        actual, expected = (
            "".join(text.replace("*", "").split())
            for text in (texts[page_id], dom.parse_html(html).one("body").text)
        )
        assert actual == expected
