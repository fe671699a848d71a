"""A lenient, linear-time HTML parser that produces an element tree and its text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?  # a tag and its attributes
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                           # a comment
      | <[!?/][^>]*+>?                                                        # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``block`` is the element itself if it is block-level, or else its nearest block ancestor."""

    __slots__ = ("tag", "attributes", "parent", "block", "in_link")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.in_link = parent is not None and (
            parent.in_link or tag == "a" and "href" in attributes.lower()
        )


class Run(NamedTuple):
    """Text between two tags. Runs with the same ``block`` number have no block-level tag between them."""

    block: int
    element: Element
    text: str


class Page:
    """A parsed page with its ``elements`` (parents first) and decoded text ``runs``, both in document order."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", "", None)]
        self.runs: list[Run] = []
        self._current, self._block = self.elements[0], 0
        self._open: dict[str, list[Element]] = defaultdict(list)
        position = 0
        while match := _MARKUP.search(source, position):
            self._text(source[position : match.start()])
            closing, tag, attributes = match.groups("")
            position, tag = match.end(), tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(source, position)
                position = end_match.end() if end_match else len(source)
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, attributes)
        self._text(source[position:])

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if text:
            self.runs.append(Run(self._block, self._current, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            while (
                open_block := self._current.block
            ).tag == "p" or open_block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_block)
        elif tag == "br":
            self._text(" ")
        elif tag == "a":
            self._end(tag)
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Inline end tags cannot close a block, and unmatched end tags are ignored."""
        if not (open_elements := self._open.get(tag)):
            return
        if tag in _BLOCK_TAGS:
            self._block += 1
            self._close(open_elements[-1])
        elif open_elements[-1].block is self._current.block:
            self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
