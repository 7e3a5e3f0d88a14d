"""Render an HTML element tree of any depth as plain text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from productlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    TABLE_STRUCTURE_TAGS,
    Element,
)

LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
INDENTS = {"blockquote": "  ", "dd": "  "}
WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
COLUMN_GAP = 2

# A generator that yields sub-generators, each run to completion before it resumes. This trampoline avoids recursion.
Steps = Iterator["Steps"]


class PaddingLimits(NamedTuple):
    """Limits on alignment padding, which could otherwise grow quadratically with page size.

    The limits never affect words, list markers, rows or cell order. ``indent`` caps list indentation, ``column_width``
    caps how far a cell can widen its column, and tables nested in ``table_depth`` or more other tables have their cells
    separated but not aligned.
    """

    indent: int = 128
    column_width: int = 60
    table_depth: int = 16


def render_tree(root: Element, padding: PaddingLimits = PaddingLimits()) -> str:
    """Render the tree as newline-separated text."""
    writer = _TextWriter(padding, 0)
    stack = [writer.add_all(root.children, False)]
    while stack:
        if (child_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_steps)
    return "\n".join(writer.lines())


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _TextWriter:
    """Output text buffer. Spaces, line breaks and list markers stay pending until more text is written."""

    def __init__(self, padding: PaddingLimits, table_depth: int):
        self._padding = padding
        self._table_depth = table_depth
        self._parts = []
        self._breaks = 1
        self._blanks = 0
        self._is_fixed = False
        self._margin = 0
        self._markers = []
        self._is_item = False
        self._next_number = None

    def lines(self) -> list[str]:
        text = "\n".join(
            line.rstrip() for line in "".join(self._parts).split("\n")
        ).strip("\n")
        return text.split("\n") if text else []

    def add_all(self, nodes: list, is_preformatted: bool) -> Steps:
        for node in nodes:
            if isinstance(node, Element):
                yield self._add_element(node, is_preformatted)
            elif is_preformatted:
                *complete_lines, last_line = node.split("\n")
                for line in complete_lines:
                    self._write(line.rstrip())
                    self._owe(self._breaks + 1)
                self._write(last_line)
            else:
                text = WHITESPACE_PATTERN.sub(" ", node)
                self._blanks = max(self._blanks, text[0] == " ")
                self._write(text.strip(" "))
                self._blanks = max(self._blanks, text[-1] == " ")

    def _owe(self, breaks: int) -> None:
        """Request at least ``breaks`` line breaks before the next text.

        The spacing above a box or cell is fixed when it opens, so its leading blocks add none.
        """
        if breaks > self._breaks and not self._is_fixed:
            self._breaks = breaks

    def _write(self, text: str) -> None:
        if text:
            markers = "".join(self._markers)
            indent = (
                min(self._margin - len(markers), self._padding.indent)
                if self._breaks
                else self._blanks
            )
            self._parts += "\n" * self._breaks + " " * indent + markers, text
            self._breaks, self._blanks, self._is_fixed, self._markers = 0, 0, False, []

    def _add_box(
        self,
        element: Element,
        is_preformatted: bool,
        marker: str = "",
        is_item: bool = False,
        breaks: int = 1,
    ) -> Steps:
        """Write the content on its own lines, indented after the marker, or on the current line if ``breaks`` is 0."""
        saved_spacing = (self._breaks, self._blanks, self._is_fixed)
        saved_context = (self._margin, self._is_item, self._next_number)
        initial_part_count = len(self._parts)
        self._owe(breaks)
        self._markers.append(marker)
        self._blanks, self._is_fixed = COLUMN_GAP, True
        self._margin, self._is_item, self._next_number = (
            self._margin + len(marker),
            is_item,
            None,
        )
        yield self.add_all(element.children, is_preformatted)
        self._margin, self._is_item, self._next_number = saved_context
        if len(self._parts) > initial_part_count:
            self._breaks = breaks
        else:
            self._breaks, self._blanks, self._is_fixed = saved_spacing
            self._markers.pop()

    def _spacing(self, element: Element) -> int:
        name = element.name
        display = element.styles.get("display", "")
        if display.startswith("inline") or display == "contents":
            return 0
        if name in BLANK_LINE_TAGS and not (self._is_item and name in LIST_TAGS):
            return 2
        return int(
            name in LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item", "table", "table-row")
        )

    def _add_element(self, element: Element, is_preformatted: bool) -> Steps:
        name = element.name
        spacing = self._spacing(element)
        white_space = element.styles.get("white-space")
        is_preformatted = (
            white_space.startswith("pre")
            if white_space
            else is_preformatted or name in PREFORMATTED_TAGS
        )
        self._owe(spacing)
        if name == "br":
            self._owe(self._breaks + 1)
        elif name == "table":
            yield self._add_table(element, is_preformatted)
        elif name == "li" and spacing:
            yield self._add_box(
                element, is_preformatted, self._marker(element), is_item=True
            )
        elif name in INDENTS or is_preformatted and spacing:
            yield self._add_box(element, is_preformatted, INDENTS.get(name, ""))
        elif name in LIST_TAGS:
            saved_number, self._next_number = self._next_number, (
                _get_int_attribute(element, "start", 1) if name == "ol" else None
            )
            yield self.add_all(element.children, is_preformatted)
            self._next_number = saved_number
        else:
            yield from self.add_all(element.children, is_preformatted)
        self._owe(spacing)

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "* "
        self._next_number = _get_int_attribute(item, "value", self._next_number) + 1
        return f"{self._next_number - 1}. "

    def _add_table(self, table: Element, is_preformatted: bool) -> Steps:
        """Write the caption and any content outside the cells, followed by the rows."""
        rows = []
        yield self.add_all(list(_collect_table_cells(table, rows)), is_preformatted)
        if self._table_depth >= self._padding.table_depth:
            for row in rows:
                self._owe(1)
                yield from (
                    self._add_box(cell, is_preformatted, breaks=0) for cell in row
                )
            return
        cell_writers = [
            [(cell, _TextWriter(self._padding, self._table_depth + 1)) for cell in row]
            for row in rows
        ]
        yield from (
            writer.add_all(cell.children, is_preformatted)
            for row in cell_writers
            for cell, writer in row
        )
        grid = _build_grid(
            [[(cell, writer.lines()) for cell, writer in row] for row in cell_writers]
        )
        for line in _align_rows(grid, self._padding.column_width):
            self._owe(1)
            self._write(line)
            self._owe(self._breaks + 1)


def _collect_table_cells(
    element: Element, rows: list[list[Element]]
) -> Iterator[Element | str]:
    """Append a table's cells to ``rows`` and yield its remaining content."""
    if element.name == "tr" or not rows:
        rows.append([])
    for child in element.children:
        if isinstance(child, str) or child.name not in TABLE_STRUCTURE_TAGS | CELL_TAGS:
            yield child
        elif child.name in CELL_TAGS:
            rows[-1].append(child)
        else:
            yield from _collect_table_cells(child, rows)


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]
    alignment: str


def _build_grid(rows: list[list[tuple[Element, list[str]]]]) -> list[list[_Cell]]:
    """Return each row's non-empty cells with the column ranges they span."""
    grid, row_spans = [], {}
    for row_index, row in enumerate(rows):
        column = 0
        grid.append([])
        for cell, lines in row:
            while (span := row_spans.get(column)) and row_index < span[0]:
                column = span[1]
            end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            row_spans[column] = row_index + _get_int_attribute(cell, "rowspan", 1), end
            if lines:
                alignment = (
                    cell.styles.get("text-align")
                    or cell.attributes.get("align", "").lower()
                )
                grid[-1].append(_Cell(column, end, lines, alignment))
            column = end
    return grid


def _compute_column_offsets(cells: list[_Cell], max_width: int) -> dict[int, int]:
    """Return the horizontal offset of each column boundary where a cell starts or ends."""
    cells_by_end = defaultdict(list, {cell.first: [] for cell in cells})
    offsets = {}
    offset = 0
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            offset = max(
                offset,
                offsets[cell.first]
                + min(max(map(_width, cell.lines)), max_width)
                + COLUMN_GAP,
            )
        offsets[column] = offset
    return offsets


def _align_rows(grid: list[list[_Cell]], max_width: int) -> Iterator[str]:
    """Yield lines with aligned columns. An oversized cell is not truncated; it shifts the rest of its line right."""
    offsets = _compute_column_offsets([cell for row in grid for cell in row], max_width)
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_index, text in (
                (line_index, text) for line_index, text in enumerate(cell.lines) if text
            ):
                free_space = max(
                    offsets[cell.end]
                    - COLUMN_GAP
                    - offsets[cell.first]
                    - (width := _width(text)),
                    0,
                )
                start = offsets[cell.first] + {
                    "right": free_space,
                    "center": free_space // 2,
                }.get(cell.alignment, 0)
                start = max(
                    start,
                    line_widths[line_index] + COLUMN_GAP * bool(lines[line_index]),
                )
                lines[line_index] += " " * (start - line_widths[line_index]), text
                line_widths[line_index] = start + width
        yield from map("".join, lines)


def _width(text: str) -> int:
    """Return the display width of the text in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 1 + (unicodedata.east_asian_width(c) in ("W", "F"))
        )
        for c in text
    )
