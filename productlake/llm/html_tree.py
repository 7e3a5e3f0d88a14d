"""Parse an HTML page into a tree of its visible elements, inferring omitted optional tags.

Follows the parsing and rendering rules of the HTML standard where they affect the visibility and position of
text. Runs in linear time and accepts any input.
"""

import re
from collections import defaultdict
from html import unescape

from productlake.llm.html_styles import MatchContext, Stylesheet


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Groups of element names from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")
BLOCK_TAGS = HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
ROOT_TAGS = ("html", "body")
IGNORED_TAGS = _tag_set("body colgroup head html")
FOREIGN_TAGS = _tag_set("math svg")
SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
TABLE_SCOPE_TAGS = _tag_set("table template")
VISIBILITIES = {"collapse": False, "hidden": False, "visible": True}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | _tag_set("menu ol ul")),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    "table": ({"table"}, CELL_TAGS | {"caption", "template"}),
    "tr": ({"caption", "tr"}, TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
LAYOUT_ATTRIBUTE_PATTERN = re.compile(
    "align|hidden|open|span|start|style|value", re.IGNORECASE
)
NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}


class Element:
    """An HTML element with element and text children. The raw attributes in ``source`` are parsed only when needed."""

    def __init__(self, name: str, source: str = ""):
        self.name = name
        self.source = source
        self.attributes = {}
        self.styles = {}
        self.children = []


def parse(html: str) -> Element:
    """Parse a page into an element tree, excluding elements and text that a browser would not display."""
    builder = _TreeBuilder()
    stylesheet = Stylesheet()
    root_sources = {}
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        builder.add_text(_unescape_text(html[position : match.start()]))
        position = match.end()
        name = (match["name"] or "").lower()
        if not name or name in IGNORED_TAGS:
            root_sources.setdefault(name, match["attributes"])
        elif match["closing"]:
            builder.end(name)
        elif builder.start(name, match["attributes"]) and name in RAW_TEXT_TAGS:
            text = html[
                position : RAW_TEXT_END_PATTERNS[name].search(html, position).start()
            ]
            position += len(text)
            builder.add_text(text if name == "xmp" else _unescape_text(text))
            if name == "style" and "print" not in match["attributes"]:
                stylesheet.add_sheet(text)
    builder.add_text(_unescape_text(html[position:]))
    context = MatchContext()
    for name in ROOT_TAGS if stylesheet else ():
        _, context = stylesheet.cascade(
            name, _parse_attributes(root_sources.get(name, "")), context
        )
    _remove_hidden(builder.root, stylesheet, context)
    return builder.root


def _unescape_text(text: str) -> str:
    return (
        unescape(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        key.lower(): "".join(values)
        for key, *values in reversed(ATTRIBUTE_PATTERN.findall(source))
    }


def _remove_hidden(
    root: Element, stylesheet: Stylesheet, context: MatchContext
) -> None:
    """Apply styles and prune hidden nodes. Runs after parsing, since a rule also applies to elements that precede it."""
    stack = [(root, context, True)]
    while stack:
        parent, context, is_visible = stack.pop()
        children, parent.children = parent.children, []
        for child in children:
            if isinstance(child, str):
                if is_visible:
                    parent.children.append(child)
                continue
            child_context = context
            if stylesheet or LAYOUT_ATTRIBUTE_PATTERN.search(child.source):
                child.attributes = _parse_attributes(child.source)
                child.styles, child_context = stylesheet.cascade(
                    child.name, child.attributes, context
                )
            is_hidden = (
                "hidden" in child.attributes
                or child.name == "dialog"
                and "open" not in child.attributes
            )
            if (
                child.name not in NON_RENDERED_TAGS
                and child.styles.get("display", "none" if is_hidden else "") != "none"
            ):
                parent.children.append(child)
                stack.append(
                    (
                        child,
                        child_context,
                        VISIBILITIES.get(child.styles.get("visibility"), is_visible),
                    )
                )


class _TreeBuilder:
    """Builds the tree with a stack of open elements, whose depths are indexed by tag name to avoid scanning the stack."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._depths = defaultdict(list)
        self._inline_depths = []

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, name: str, source: str = "") -> bool:
        """Handle a start tag and return True if the element stays open."""
        if name in TABLE_PART_TAGS and not self._find({"table"}, {"template"}):
            return False
        self._imply_tags_before(name)
        self._open[-1].children.append(element := Element(name, source))
        if (
            name in VOID_TAGS
            or source.endswith("/")
            and (name in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS))
        ):
            return False
        self._depths[name].append(len(self._open))
        if name not in BLOCK_TAGS:
            self._inline_depths.append(len(self._open))
        self._open.append(element)
        return True

    def end(self, name: str) -> None:
        scope_tags = (
            TABLE_SCOPE_TAGS
            if name in TABLE_PART_TAGS or name == "table"
            else set() if name == "template" else SCOPE_TAGS
        )
        if depth := self._find(
            HEADING_TAGS if name in HEADING_TAGS else {name}, scope_tags
        ):
            # Closing an inline element does not close the block elements opened inside it.
            self._close_from(
                depth,
                name in BLOCK_TAGS
                or name in SCOPE_TAGS
                or name in TABLE_PART_TAGS
                or name in NON_RENDERED_TAGS,
            )
        elif name in ("br", "p"):
            self._open[-1].children.append(Element(name))

    def _imply_tags_before(self, name: str) -> None:
        if name in IMPLIED_END_TAGS and (depth := self._find(*IMPLIED_END_TAGS[name])):
            self._close_from(depth)
        if name in BLOCK_TAGS:
            if depth := self._find({"p"}, SCOPE_TAGS):
                self._close_from(depth)
            if name in HEADING_TAGS and self._open[-1].name in HEADING_TAGS:
                self._close_from(len(self._open) - 1)
        elif name in ROW_GROUP_TAGS or name == "caption":
            self._close_from(self._innermost({"table"}) + 1)
        elif name in CELL_TAGS and not self._find({"tr"}, TABLE_SCOPE_TAGS):
            self.start("tr")
        elif name in TABLE_PART_TAGS:
            self._close_from(self._innermost(TABLE_STRUCTURE_TAGS) + 1)

    def _innermost(self, names) -> int:
        """Return the depth of the innermost open element with one of the given names, or 0 if there is none."""
        return max(
            [depths[-1] for name in names if (depths := self._depths.get(name))],
            default=0,
        )

    def _find(self, names, scope_tags) -> int:
        depth = self._innermost(names)
        return (
            depth
            if depth
            and (depth == len(self._open) - 1 or depth >= self._innermost(scope_tags))
            else 0
        )

    def _close_from(self, depth: int, close_blocks: bool = True) -> None:
        """Close elements at ``depth`` or deeper, leaving None placeholders so that those still open keep their depths."""
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self._open[inline_depth].name].pop()
            self._open[inline_depth] = None
        while self._open[-1] is None or close_blocks and len(self._open) > depth:
            if block := self._open.pop():
                self._depths[block.name].pop()
