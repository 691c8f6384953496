"""Parse HTML into blocks of visible text, each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start a new text block, void tags have no content, and non-text tags hold no prose.
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# The open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``labels`` joins its class, id and role attribute values."""

    parent: "Element | None"
    tag: str
    classes: str = ""
    labels: str = ""


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    linked: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and blocks (in document order). Accepts malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element(None, "body")]
        self.blocks = []
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body") or tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag in _BLOCK_TAGS and self._stack[-1].tag not in _NON_TEXT_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)

        attributes = {name: value or "" for name, value in attrs}
        _, element, skip_text, in_link = self._stack[-1]
        if tag in _BLOCK_TAGS:
            labels = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            element = Element(element, tag, attributes.get("class", ""), labels)
            self.elements.append(element)
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        skip_text = skip_text or is_hidden or tag in _NON_TEXT_TAGS
        self._stack.append(
            _OpenElement(tag, element, skip_text, in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].unseen:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data):
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].linked

    def parse_marked_section(self, i, report=1):
        """Treat a malformed ``<![`` as a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(Block(self._stack[-1].element, text, self._link_chars))
        self._parts, self._link_chars = [], 0
