"""Lenient HTML parser that builds a tree of layout nodes containing text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Tags grouped by role: prose and container tags start a text block; void tags have no end tag.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote figcaption caption address summary".split()
)
_CONTAINER_TAGS = set(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main
    menu nav ol section table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_IGNORED_TAGS = {"html", "head", "body", "tbody", "thead", "tfoot"}
# Elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS)

# Each alternative succeeds once its prefix matches, so unclosed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?: [^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z) )
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and a code point has at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """A parsed start tag. `names` holds the tokens in its class, id, role and itemprop."""

    tag: str
    names: frozenset[str]
    label: str
    hidden: bool
    empty: bool


@dataclass(slots=True)
class Branch:
    """A node in the layout tree. `path` is a hash shared by equivalent nodes on other pages."""

    element: Element
    parent: int
    path: int
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A line of visible text, with its branch index and the tag of its enclosing block element."""

    branch: int
    tag: str
    text: str
    link_chars: int

    @property
    def prose_chars(self) -> int:
        return len(self.text) - self.link_chars


class Page(NamedTuple):
    """A parsed page. Branches follow their parents, root first; blocks are in reading order."""

    branches: list[Branch]
    blocks: list[Block]

    def tagged(self, *tags: str) -> set[int]:
        return {
            index
            for index, branch in enumerate(self.branches)
            if branch.element.tag in tags
        }

    def below(self, roots: set[int]) -> set[int]:
        """Return the given branches and all their descendants."""
        descendants = set(roots)
        for index in range(min(roots, default=len(self.branches)), len(self.branches)):
            if self.branches[index].parent in descendants:
                descendants.add(index)
        return descendants

    def above(self, leaves: set[int]) -> set[int]:
        """Return the given branches and all their ancestors."""
        ancestors = set()
        for index in leaves:
            while index >= 0 and index not in ancestors:
                ancestors.add(index)
                index = self.branches[index].parent
        return ancestors

    def per_branch(
        self, blocks: list[Block], metric: Callable[[Block], float]
    ) -> list[float]:
        """Sum `metric` over `blocks`, grouped by the branch that directly contains each block."""
        sums = [0.0] * len(self.branches)
        for block in blocks:
            sums[block.branch] += metric(block)
        return sums

    def totals(self, values: Sequence[float]) -> list[float]:
        """Return the sum of `values` over each branch and its descendants."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.branches[index].parent] += totals[index]
        return totals


class _OpenElement(NamedTuple):
    tag: str
    block_depth: int
    branch: int
    hidden: bool
    in_link: bool


class PageParser:
    """Parses pages in linear time, even when the markup is deeply nested or malformed.

    Containers become branches, as do prose elements with their own class or id. Other prose belongs
    to the enclosing branch. A `<br>` ends a block, matching the rendered line break.
    """

    def __init__(self):
        self._elements: dict[tuple[str, str], Element] = {}

    def parse(self, markup: str) -> Page:
        self._page = Page([Branch(self._element("body", ""), -1, 0)], [])
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

        parts = _MARKUP.split(markup)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if closing:
                self._close(tag.lower())
            elif tag:
                self._open(
                    self._elements.get((tag, attributes))
                    or self._element(tag, attributes)
                )
            if text:
                self._add_text(text)
        self._end_block()
        return self._page

    def _element(self, tag: str, attributes: str) -> Element:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = frozenset(part.lower() for part in _NAME_PART.findall(identifiers))
        name = tag.lower()
        hidden = (
            name in _NON_TEXT_TAGS
            or "hidden" in values
            or _HIDDEN_STYLE.search(values.get("style", ""))
        )
        empty = name in _VOID_TAGS or (
            name in _NON_TEXT_TAGS and attributes.endswith("/")
        )
        element = Element(
            name, names, ".".join([name, *sorted(names)]), bool(hidden), empty
        )
        self._elements[tag, attributes] = element
        return element

    def _open(self, element: Element) -> None:
        tag, stack = element.tag, self._stack
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if element.empty or tag in _IGNORED_TAGS:
            return
        while is_block:
            enclosing_tag = stack[stack[-1].block_depth].tag
            if enclosing_tag != "p" and enclosing_tag not in _IMPLICIT_CLOSE_RULES.get(
                tag, ()
            ):
                break
            self._pop_to(stack[-1].block_depth)

        _, block_depth, branch, hidden, in_link = stack[-1]
        if is_block:
            block_depth = len(stack)
            branch = self._place(element, branch)
        self._depths[tag].append(len(stack))
        hidden = hidden or element.hidden
        in_link = in_link or tag == "a"
        stack.append(_OpenElement(tag, block_depth, branch, hidden, in_link))

    def _place(self, element: Element, parent_index: int) -> int:
        """Add a block element to its parent's style and return the branch index for its content."""
        branches = self._page.branches
        label = element.label
        parent = branches[parent_index]
        parent.style.append(label)
        if element.tag in PROSE_TAGS and not element.names:
            return parent_index
        # Siblings with the same label: containers are numbered, while prose elements share a path.
        ordinal = parent.children[label] = parent.children.get(label, 0) + (
            element.tag not in PROSE_TAGS
        )
        path = xxhash.xxh3_64_intdigest(f"{label}#{ordinal}".encode(), parent.path) >> 1
        branches.append(Branch(element, parent_index, path))
        return len(branches) - 1

    def _close(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
                self._end_block()
                self._pop_to(depths[-1])
            # A misnested formatting end tag must not close blocks opened inside that element.
            elif (
                depths[-1] > self._stack[-1].block_depth
                or self._stack[depths[-1]].hidden
            ):
                self._pop_to(depths[-1])

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._pieces.append(text)
            if current.in_link:
                self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                enclosing = self._stack[self._stack[-1].block_depth]
                link_chars = min(self._link_chars, len(text))
                self._page.blocks.append(
                    Block(enclosing.branch, enclosing.tag, text, link_chars)
                )
            self._pieces, self._link_chars = [], 0
