"""Resolve the CSS properties that control text visibility and layout from a page's embedded stylesheets.

Supports type, class and id selectors with descendant and child combinators. Rules with any other selector, and
rules inside conditional at-rules such as ``@media``, are ignored.
"""

import re
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

SUPPORTED_PROPERTIES = "display|text-align|visibility|white-space"
DECLARATION_PATTERN = re.compile(
    rf"(?:^|;)\s*+({SUPPORTED_PROPERTIES})\s*+:\s*+([a-z-]+)(\s*+!\s*+important)?"
)
STYLESHEET_TOKEN_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|[{}]|[^{}/]+|/", re.DOTALL)
COMPOUND_SELECTOR_PATTERN = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
QUALIFIER_PATTERN = re.compile(r"[.#][\w-]+")
INLINE_SPECIFICITY = (float("inf"),)


class SelectorStep(NamedTuple):
    """One compound selector in a chain. Steps are numbered across the page, so the next step is ``number + 1``."""

    number: int
    traits: frozenset[str]
    is_first: bool
    next_is_child: bool
    declarations: list[tuple] | None


class MatchContext(NamedTuple):
    """Pending steps of selectors partially matched by an element's ancestors (``descendant``) or parent (``child``)."""

    descendant: frozenset[int] = frozenset()
    child: frozenset[int] = frozenset()


class Stylesheet:
    """A page's CSS rules. Elements are matched top-down, which avoids traversing their ancestors."""

    def __init__(self):
        self._steps, self._count = defaultdict(list), 0

    def __bool__(self) -> bool:
        return self._count > 0

    def add_sheet(self, css: str) -> None:
        """Parse the contents of a ``style`` element and add its rules."""
        depth, selectors, text = 0, "", ""
        for token in STYLESHEET_TOKEN_PATTERN.findall(css):
            if token == "{":
                depth = depth + 1
                selectors = text.rpartition(";")[2]
                text = ""
            elif token == "}":
                for selector in (
                    selectors.split(",")
                    if depth == 1 and DECLARATION_PATTERN.search(text.lower())
                    else ()
                ):
                    self._add_rule(selector, text)
                depth, selectors, text = max(depth - 1, 0), "", ""
            elif not token.startswith("/*"):
                text += token

    def cascade(
        self, tag: str, attributes: dict[str, str], context: MatchContext
    ) -> tuple[dict[str, str], MatchContext]:
        """Return an element's styles, resolved by importance, specificity and order, and its children's match context."""
        declarations, descendant_steps, child_steps = (
            _parse_declarations(attributes.get("style", ""), INLINE_SPECIFICITY),
            set(),
            set(),
        )
        class_selectors = (
            f".{class_name}" for class_name in attributes.get("class", "").split()
        )
        simple_selectors = {"*", tag, f"#{attributes.get('id', '')}", *class_selectors}
        for step in (
            step
            for selector in simple_selectors
            for step in self._steps.get(selector, ())
        ):
            is_active = (
                step.is_first
                or step.number in context.descendant
                or step.number in context.child
            )
            if is_active and step.traits <= simple_selectors:
                if step.declarations is None:
                    (child_steps if step.next_is_child else descendant_steps).add(
                        step.number + 1
                    )
                else:
                    declarations += step.declarations
        inherited_steps = (
            context.descendant
            if descendant_steps <= context.descendant
            else context.descendant | descendant_steps
        )
        return {name: value for _, name, value in sorted(declarations)}, MatchContext(
            inherited_steps, frozenset(child_steps)
        )

    def _add_rule(self, selector: str, declaration_block: str) -> None:
        tokens = selector.replace(">", " > ").split()
        parts = [
            (COMPOUND_SELECTOR_PATTERN.fullmatch(token), next_token == ">")
            for token, next_token in pairwise([*tokens, ""])
            if token != ">"
        ]
        if not all(compound for compound, _ in parts):
            return
        num_type_selectors = sum(compound[1] not in ("", "*") for compound, _ in parts)
        priority = (
            selector.count("#"),
            selector.count("."),
            num_type_selectors,
            self._count,
        )
        for position, (compound, next_is_child) in enumerate(parts, 1):
            simple_selectors = [
                compound[1].lower() or "*",
                *QUALIFIER_PATTERN.findall(compound[2]),
            ]
            declarations = (
                _parse_declarations(declaration_block, priority)
                if position == len(parts)
                else None
            )
            step = SelectorStep(
                self._count,
                frozenset(simple_selectors),
                position == 1,
                next_is_child,
                declarations,
            )
            self._steps[simple_selectors[-1]].append(step)
            self._count += 1


def _parse_declarations(declaration_block: str, priority: tuple) -> list[tuple]:
    matches = enumerate(DECLARATION_PATTERN.findall(declaration_block.lower()))
    return [
        ((bool(important), priority, position), name, value)
        for position, (name, value, important) in matches
    ]
