"""Compare the layout of random pages with a reference that stacks, indents and pads their boxes bottom-up."""

import random
from itertools import pairwise, zip_longest
from typing import NamedTuple

import pytest

from productlake.llm.html_layout import PaddingLimits
from productlake.llm.html_text import render

INVISIBLE_MARKUP = [
    "",
    "\n  ",
    "<!--<p>no-->",
    "<div hidden><p>no</div>",
    "<script>'<li>'</script>",
    "<ul class=off><li>no</ul>",
]
STYLE = "<style>ul.off {display: none}</style>"


class LayoutBox(NamedTuple):
    html: str
    lines: list[str]
    gap_above: bool
    gap_below: bool


def prefix_with_marker(marker, lines):
    return [
        (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


class PageGenerator(random.Random):
    def maybe_closed(self, tag, content):
        return f"<{tag}>{content}" + self.choice(["", f"</{tag}>"])

    def flow(self, depth, in_item=False):
        builders = [
            self.paragraph,
            *[self.division, self.quote, self.listing, self.table] * bool(depth),
        ]
        boxes = [
            self.choice(builders)(depth - 1, in_item) for _ in range(self.randint(1, 3))
        ]
        lines = list(boxes[0].lines)
        for above, below in pairwise(boxes):
            lines += [""] * (above.gap_below or below.gap_above) + below.lines
        html = "".join(box.html + self.choice(INVISIBLE_MARKUP) for box in boxes)
        return LayoutBox(
            html,
            [line.rstrip() for line in lines],
            boxes[0].gap_above,
            boxes[-1].gap_below,
        )

    def paragraph(self, depth, in_item):
        lines = [
            [f"w{self.randrange(2_000)}" for _ in range(self.randint(1, 3))]
            for _ in range(self.randint(1, 2))
        ]
        word_formats = ["{} ", " {}\n", "<b>{}</b>\t", "<a href=/>{} </a>"]
        html = "<br>".join(
            "".join(self.choice(word_formats).format(word) for word in words)
            for words in lines
        )
        html = self.choice(
            [self.maybe_closed("p", html), f"<h2>{html}</h2>", f"<div>{html}</div>"]
        )
        has_margin = not html.startswith("<div>")
        return LayoutBox(html, list(map(" ".join, lines)), has_margin, has_margin)

    def division(self, depth, in_item):
        inner = self.flow(depth, in_item)
        return inner._replace(html=f"<div>{inner.html}</div>")

    def quote(self, depth, in_item):
        inner = self.flow(depth)
        return LayoutBox(
            f"<blockquote>{inner.html}</blockquote>",
            prefix_with_marker("  ", inner.lines),
            True,
            True,
        )

    def listing(self, depth, in_item):
        items = [self.flow(depth, in_item=True) for _ in range(self.randint(1, 3))]
        tag = self.choice(["ol", "ul"])
        html = "".join(self.maybe_closed("li", item.html) for item in items)
        item_lines = (
            prefix_with_marker(f"{n}. " if tag == "ol" else "* ", item.lines)
            for n, item in enumerate(items, 9)
        )
        return LayoutBox(
            f"<{tag} start=9>{html}</{tag}>",
            sum(item_lines, []),
            not in_item,
            not in_item,
        )

    def table(self, depth, in_item):
        num_columns = self.randint(1, 3)
        rows = [
            [self.flow(depth) for _ in range(num_columns)]
            for _ in range(self.randint(1, 2))
        ]
        widths = [
            max(len(line) for cell in column for line in cell.lines)
            for column in zip(*rows)
        ]
        line_parts = (
            parts
            for row in rows
            for parts in zip_longest(*(cell.lines for cell in row), fillvalue="")
        )
        rows_html = (
            "".join(self.maybe_closed("td", cell.html) for cell in row) for row in rows
        )
        html = "".join(self.maybe_closed("tr", row) for row in rows_html)
        return LayoutBox(
            f"<table>{html}</table>",
            ["  ".join(map(str.ljust, parts, widths)) for parts in line_parts],
            True,
            True,
        )


@pytest.mark.parametrize("depth", range(4))
def test_nested_blocks_lists_and_tables_with_implied_tags_and_hidden_elements(depth):
    for seed in range(150):
        page = PageGenerator(seed).flow(depth)
        assert (
            render(page.html + STYLE, PaddingLimits(column_width=10**6)).split("\n")
            == page.lines
        ), page.html
