"""A lenient HTML parser for extracting elements and text from a saved page.

Spark's XPath functions need well-formed XML, which web pages are not. This parser reads a page in
one pass, closes unclosed elements where a browser would, and accepts any input.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from itertools import pairwise
from operator import attrgetter

from vacantia.board import Selector

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN = re.compile(
    rf"""
    # Text, in which a '<' that starts nothing is an ordinary character.
      ((?:[^<]++|<(?![a-z/!?]))++)
    # A script or a style with all its content.
    | <(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    # A start or end tag.
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>
    # What makes neither text nor element: a comment, a cut-off tag, a declaration.
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | </?[a-z].*+ | <[^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[xX][0-9a-fA-F]{1,20};?|#[0-9]{1,20};?|[a-zA-Z0-9]+[;=]?)")
_WHITE_SPACE = re.compile("[ \t\n\f\r\xa0]+")

# Tags treated as whitespace in an element's text.
_SPACING_TAGS = frozenset("br p div ul li".split())
# From the HTML standard: void elements, start tags that implicitly close an open <p>, and scope
# boundaries that stop a new <li> from closing an outer one.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section
    summary table ul""".split()
)
_LIST_ITEM_SCOPE = _PARAGRAPH_CLOSING_TAGS - {"address", "dialog", "div", "li", "p"}
_LIST_TAGS = frozenset({"ol", "ul"})
_BUTTON_SCOPE = frozenset(
    "applet button caption marquee object table td template th".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_CLOSING_TAGS
    | _BUTTON_SCOPE
    | frozenset("body html tbody tfoot thead tr".split())
)
# Scope boundaries for each end tag, which cannot close an element outside them. An inline end tag,
# such as a stray </span>, stops at a list or list item.
_SCOPE_BY_TAG = dict.fromkeys(_BLOCK_TAGS, frozenset()) | {
    "p": _BUTTON_SCOPE,
    "li": _LIST_TAGS,
}
_INLINE_SCOPE = _LIST_TAGS | {"li"}


@dataclass
class Element:
    """An HTML element with its start and end token positions and its first direct text node."""

    tag: str
    attributes: str
    start: int
    end: int
    own_text: str = ""

    def attribute(self, name: str) -> str | None:
        """Return the attribute's decoded value, or None if it is absent."""
        for key, *value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return _ENTITY.sub(_decode_attribute_entity, "".join(value))
        return None


class Page:
    """A parsed HTML page with its elements indexed by tag, in document order."""

    def __init__(self, url: str, html: str | None) -> None:
        tokens = _TOKEN.findall(html or "")
        self.url = url
        self.elements: defaultdict[str, list[Element]] = defaultdict(list)
        self._texts = [""] * len(tokens)
        self._open: list[Element] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        for pos, (text, _, slash, tag, attributes) in enumerate(tokens):
            if text:
                self._texts[pos] = text = (
                    _ENTITY.sub(_decode_entity, text) if "&" in text else text
                )
                if self._open and not self._open[-1].own_text:
                    self._open[-1].own_text = text
            elif tag := tag.lower():
                if tag in _SPACING_TAGS:
                    self._texts[pos] = " "
                if slash:
                    self._end(tag, pos, _SCOPE_BY_TAG.get(tag, _INLINE_SCOPE))
                else:
                    self._start(tag, attributes, pos)

    def select(self, selector: Selector) -> list[Element]:
        """Return the elements that match a selector."""
        name, value = selector.attribute, selector.value
        matches = [
            elem
            for elem in self.elements[selector.tag]
            if selector.phrase in elem.own_text
        ]
        if name:
            # Prefilter on the raw string to avoid parsing attributes that cannot match.
            matches = [
                elem
                for elem in matches
                if value in elem.attributes or "&" in elem.attributes
            ]
            matches = [elem for elem in matches if elem.attribute(name) == value]
        return matches

    def first(self, tag: str, start: float, end: float = math.inf) -> Element | None:
        """Return the first element with this tag that starts in the token range, or None."""
        index = self._count_before(tag, start)
        return (
            self.elements[tag][index] if index < self._count_before(tag, end) else None
        )

    def descendants(self, parent: Element, tag: str) -> list[Element]:
        """Return all descendants of ``parent`` with this tag."""
        start, end = (
            self._count_before(tag, pos) for pos in (parent.start + 1, parent.end)
        )
        return self.elements[tag][start:end]

    def text(self, element: Element) -> str:
        """Return all visible text under an element, with whitespace collapsed."""
        return _WHITE_SPACE.sub(
            " ", "".join(self._texts[element.start : element.end])
        ).strip(" ")

    def text_spans(self, elements: list[Element]) -> tuple[str, list[tuple[int, int]]]:
        """Return one whitespace-collapsed string and each element's (start, end) offsets in it.

        Spans may include leading or trailing spaces. This runs in linear time even for nested
        elements, whose text overlaps.
        """
        boundaries = sorted(
            {pos for elem in elements for pos in (elem.start, elem.end)}
        )
        chunks = [" "]
        length = 1
        offsets = dict.fromkeys(boundaries[:1], 1)
        for start, end in pairwise(boundaries):
            chunk = _WHITE_SPACE.sub(" ", "".join(self._texts[start:end]))
            if chunk := chunk.removeprefix(" ") if chunks[-1].endswith(" ") else chunk:
                chunks.append(chunk)
            offsets[end] = length = length + len(chunk)
        return "".join(chunks), [
            (offsets[elem.start], offsets[elem.end]) for elem in elements
        ]

    def _count_before(self, tag: str, pos: float) -> int:
        return bisect_left(self.elements[tag], pos, key=attrgetter("start"))

    def _start(self, tag: str, attributes: str, pos: int) -> None:
        if tag == "li":
            self._end("li", pos, _LIST_ITEM_SCOPE)
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self._end("p", pos, _BUTTON_SCOPE)
        if tag not in _VOID_TAGS:
            element = Element(tag, attributes, pos, len(self._texts))
            self.elements[tag].append(element)
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str, pos: int, scope_tags: Iterable[str]) -> None:
        """Close the innermost open ``tag`` and its descendants unless a scope tag is open in it."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        for scope_tag in scope_tags if depth + 1 < len(self._open) else ():
            if self._depths[scope_tag] and self._depths[scope_tag][-1] > depth:
                return
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = pos
            self._depths[element.tag].pop()
            if element.tag in _SPACING_TAGS:
                self._texts[pos] = " "


def _decode_entity(entity: re.Match[str]) -> str:
    return unescape(entity[0])


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    """Decode only numeric and exact named entities, preserving '&copy=1' in a query string."""
    return (
        unescape(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )
