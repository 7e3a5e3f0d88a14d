"""Declarative field extraction from HTML, in a single pass over each page.

Spark's XPath functions reject pages with unclosed tags, so this step runs in Python. It only locates
elements and returns their raw text; all cleaning, casting and validation is done in Spark.

A selector is ``tag`` followed by any of ``.class``, ``#id`` and ``[name=value]``. Comments are ignored;
script and style contents are treated as raw text with no child elements. An unclosed element is implicitly
closed at the end of its parent or the page.
"""

import re
import sys
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from productlake.functions.batched import apply_to_batches

# HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Every branch can terminate at end of input and none backtracks, so even a truncated page is scanned only once.
_MARKUP = re.compile(
    r"""(<(?:
        /[A-Za-z][^>]*+>?
      | [sS](?i:cript)(?=[\s/>]) [^<]*+ (?:<(?!/(?i:script)\s*>)[^<]*+)*+ [^>]*+>?
      | [sS](?i:tyle)(?=[\s/>]) [^<]*+ (?:<(?!/(?i:style)\s*>)[^<]*+)*+ [^>]*+>?
      | [A-Za-z][^>=]*+ (?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+ >?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_OVERLONG_NUMERIC_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAMED_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*+[;=]?)")
_RAW_TEXT_START = re.compile(
    r"<(script|style)(?=[\s/>])[^>]*+>?", re.ASCII | re.IGNORECASE
)
_RAW_TEXT = re.compile(
    rf"{_RAW_TEXT_START.pattern}(.*?)(?:</\1\s*>)?\Z", _RAW_TEXT_START.flags | re.DOTALL
)
_SELECTOR_CONDITION = re.compile(r"\.([\w-]+)|#([\w-]+)|\[([\w-]+)=([^\]]*)\]")

_OPENS, _CLOSES, _STANDS_ALONE = range(3)
# Pseudo-selector under which script and style elements are indexed.
_RAW_TEXT_ROLE = "raw text"


class Field(NamedTuple):
    """A value to extract from an element or its descendants, with its Spark type and required selectors."""

    data_type: DataType
    selectors: tuple[str, ...]
    read: Callable


def _unescape_text(text):
    """Decode character references. Overlong numeric ones exceed Python's digit limit, so they become U+FFFD first."""
    return (
        unescape(_OVERLONG_NUMERIC_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _unescape_attribute_value(text):
    """Decode an attribute value. Entity names must match in full and not precede ``=``, preserving ``?a=1&currency=USD``."""
    if "&" not in text:
        return text
    return _unescape_text(
        _NAMED_REFERENCE.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", text
        )
    )


def _parse_attributes(tag):
    matches = _ATTRIBUTE.findall(tag, _TAG_NAME.match(tag).end())
    return {
        name.lower(): _unescape_attribute_value(
            double_quoted or single_quoted or unquoted
        )
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _matches_conditions(attributes, conditions):
    for css_class, element_id, name, value in conditions:
        if css_class:
            if css_class not in attributes.get("class", "").split():
                return False
        elif attributes.get(name or "id") != (element_id or value):
            return False
    return True


class _TagCache(dict):
    """Cache of tag text -> (name, role, matched selectors, attributes). Pages share templates, so most tags repeat."""

    def __init__(self, selectors):
        self.candidates = {}
        for selector in set(selectors):
            name = re.match(r"\w+", selector)[0]
            self.candidates.setdefault(name, []).append(
                (selector, _SELECTOR_CONDITION.findall(selector))
            )

    def __missing__(self, tag):
        self[tag] = tag_info = self._describe(tag)
        return tag_info

    def _describe(self, tag):
        if _RAW_TEXT_START.match(tag):
            return None, _STANDS_ALONE, (_RAW_TEXT_ROLE,), None
        name_match = _TAG_NAME.match(tag)
        name = (
            sys.intern(name_match[2].lower())
            if name_match and tag.endswith(">")
            else None
        )
        if name is None:
            return None, _STANDS_ALONE, (), None
        if name_match[1]:
            return name, _CLOSES, (), None
        self_closing = tag.endswith("/>") and _ATTRIBUTE.sub("", tag).endswith("/>")
        role = _STANDS_ALONE if self_closing or name in VOID_ELEMENTS else _OPENS
        if name not in self.candidates:
            return name, role, (), None
        attributes = _parse_attributes(tag)
        matched = [
            selector
            for selector, conditions in self.candidates[name]
            if _matches_conditions(attributes, conditions)
        ]
        return name, role, tuple(matched), attributes


class _TokenizedPage:
    """A page split into alternating text and markup tokens. Elements are identified by their start tag's position."""

    WHOLE = -1

    def __init__(self, html, tags):
        self.tags = tags
        self.parts = parts = _MARKUP.split(html)
        self.ends = ends = [len(parts)] * len(parts)
        self.matches = matches = defaultdict(list)
        # Each tag name has its own stack of open positions; open_elements references that stack once per open element.
        open_elements = []
        open_by_name = defaultdict(list)
        pos = -1
        for name, role, selectors, _ in map(tags.__getitem__, parts[1::2]):
            pos += 2
            tag_stack = open_by_name[name]
            if role == _OPENS:
                tag_stack.append(pos)
                open_elements.append(tag_stack)
            elif role == _STANDS_ALONE:
                ends[pos] = pos
            elif tag_stack:
                while (unclosed_stack := open_elements.pop()) is not tag_stack:
                    ends[unclosed_stack.pop()] = pos
                ends[tag_stack.pop()] = pos
            if selectors:
                for selector in selectors:
                    matches[selector].append(pos)

    def inside(self, element, selector):
        positions = self.matches[selector]
        return positions[
            bisect(positions, element) : bisect(positions, self.ends[element])
        ]

    def text(self, element):
        text_nodes = self.parts[element + 1 : self.ends[element] : 2]
        if raw_text_positions := self.inside(element, _RAW_TEXT_ROLE):
            text_nodes = list(map(_unescape_text, text_nodes))
            for pos in raw_text_positions:
                text_nodes[(pos - element) // 2 - 1] += _RAW_TEXT.match(
                    self.parts[pos]
                )[2]
            return "".join(text_nodes)
        text = "".join(text_nodes)
        return "".join(map(_unescape_text, text_nodes)) if "&" in text else text

    def attributes(self, element):
        return self.tags[self.parts[element]][3]


TEXT = Field(StringType(), (), _TokenizedPage.text)


def attribute(name: str) -> Field:
    """Extract the element's ``name`` attribute."""
    return Field(
        StringType(), (), lambda page, element: page.attributes(element).get(name)
    )


def has_class(name: str) -> Field:
    """Check whether the element has the CSS class ``name``."""
    return Field(
        BooleanType(),
        (),
        lambda page, element: name in page.attributes(element).get("class", "").split(),
    )


def exists(*selectors: str) -> Field:
    """Check whether any descendant matches one of the selectors."""
    return Field(
        BooleanType(),
        selectors,
        lambda page, element: any(page.inside(element, s) for s in selectors),
    )


def first(selector: str, field: Field = TEXT) -> Field:
    """Extract ``field`` from the first matching descendant, or null if there is none."""
    read = field.read

    def read_first(page, element):
        positions = page.matches[selector]
        index = bisect(positions, element)
        return (
            read(page, positions[index])
            if index < len(positions) and positions[index] < page.ends[element]
            else None
        )

    return Field(field.data_type, (selector, *field.selectors), read_first)


def select_all(selector: str, field: Field = TEXT) -> Field:
    """Extract ``field`` from every matching descendant, as an array in document order."""
    read = field.read

    def read_all(page, element):
        return [read(page, descendant) for descendant in page.inside(element, selector)]

    return Field(ArrayType(field.data_type), (selector, *field.selectors), read_all)


def record(**fields: Field) -> Field:
    """Combine several fields of one element into a struct."""
    readers = [field.read for field in fields.values()]
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        tuple(selector for field in fields.values() for selector in field.selectors),
        lambda page, element: tuple([read(page, element) for read in readers]),
    )


def read_pages(pages: Iterable[str | None], field: Field) -> Iterator:
    """Extract ``field`` from each page as plain Python values. Also useful for quickly testing a selector."""
    tags = _TagCache(field.selectors)
    return (
        field.read(_TokenizedPage(page, tags), _TokenizedPage.WHOLE) if page else None
        for page in pages
    )


def extract(html: Column | str, field: Field) -> Column:
    """Extract ``field`` from an HTML column. Null or empty pages return null."""

    def read_markup(pages):
        return read_pages(pages, field)

    return apply_to_batches(read_markup, html, field.data_type)
