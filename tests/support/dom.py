"""A minimal DOM built on the standard library's HTML parser, used as a reference for productlake's HTML scanner."""

from html.parser import HTMLParser

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    def __bool__(self):
        return self.tag is not None

    def get(self, name):
        return self.attributes.get(name)

    def has_class(self, name):
        return name in self.attributes.get("class", "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, tag, css_class=None, **attributes):
        return [
            node
            for node in self.descendants()
            if node.tag == tag
            and (css_class is None or node.has_class(css_class))
            and all(
                node.get(name.replace("_", "-")) == value
                for name, value in attributes.items()
            )
        ]

    def one(self, tag, css_class=None, **attributes):
        """Return the first matching descendant, or a falsy null node whose text and attribute lookups are None."""
        return next(iter(self.all(tag, css_class, **attributes)), Node())

    @property
    def text(self):
        if not self:
            return None
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("document")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_endtag(self, tag):
        for depth in reversed(range(1, len(self.open))):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
