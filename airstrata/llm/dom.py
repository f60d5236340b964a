"""Lenient HTML parser that stores the element tree in flat lists to support any nesting depth."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tags(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _tags(
    """a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label
    mark noscript q s samp script small span strike strong style sub sup svg time tt u var wbr"""
)
HEADING_TAGS = _tags("h1 h2 h3 h4 h5 h6")
# A misnested end tag for one of these elements does not close blocks opened inside it.
_FORMATTING_TAGS = _tags("b big em font i s small span strike strong tt u")

# Maps elements with optional end tags to the start tags that close them. Any block closes ``p``.
_IMPLICITLY_CLOSED_BY = {
    "li": _tags("li"),
    "dt": _tags("dt dd"),
    "dd": _tags("dt dd"),
    "td": _tags("td th tr"),
    "th": _tags("td th tr"),
    "tr": _tags("tr"),
    "option": _tags("option"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# The root element represents all three tags, since pages often omit or repeat them.
_DOCUMENT_TAGS = _tags("html head body")
# Numbers this long are not valid code points and can exceed Python's int conversion digit limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{20,};?")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (the enclosing block) index ``Page.elements``."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int


@dataclass(slots=True)
class Text:
    """A decoded text node under element ``parent``. Nodes sharing a ``paragraph`` are concatenated."""

    parent: int
    paragraph: int
    content: str


class Page(HTMLParser):
    """A parsed page with ``elements`` and ``texts`` in document order. Element 0 is the body.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, 0, 0)]
        self.texts: list[Text] = []
        self._open = [0]
        self._open_tags = Counter()
        self._paragraph = 0
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
        # close() would emit unterminated markup as text, after scanning to the end for each "<".
        if not _MARKUP_START.match(self.rawdata):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data("\n")
        elif tag not in INLINE_TAGS:
            self._end_blocks_before(tag)
            self._paragraph += 1
        parent, index = self._open[-1], len(self.elements)
        block = self.elements[parent].block if tag in INLINE_TAGS else index
        self.elements.append(Element(tag, dict(attrs), parent, block))
        if tag not in VOID_TAGS:
            self._open.append(index)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._paragraph += 1
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            innermost_tag = self.elements[self._open[-1]].tag
            if tag in _FORMATTING_TAGS and innermost_tag not in INLINE_TAGS:
                return
            self._open.pop()
            self._open_tags[innermost_tag] -= 1

    def handle_data(self, data: str) -> None:
        self.texts.append(Text(self._open[-1], self._paragraph, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def _end_blocks_before(self, tag: str) -> None:
        while True:
            block_tag = self.elements[self.elements[self._open[-1]].block].tag
            if block_tag != "p" and tag not in _IMPLICITLY_CLOSED_BY.get(block_tag, ()):
                return
            self.handle_endtag(block_tag)
