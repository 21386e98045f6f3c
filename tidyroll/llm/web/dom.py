"""Parse HTML into elements and visible text, tolerating malformed markup as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags by category: inline, void (no content), and hidden (no visible prose).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area br col embed hr img input param source track wbr".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements that a start tag implicitly closes when one of them is the innermost open block.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
    "tbody": {"thead", "tbody", "tr", *_CELL_TAGS},
}
_DOCUMENT_TAGS = frozenset("base body head html link meta".split())
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """A DOM element whose subtree spans from its own index up to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    end: int = 0


@dataclass
class Page:
    """A parsed page, with `elements` in document order starting at the body.

    `pieces` holds (element index, text) pairs, where a text of None marks a block boundary.
    """

    elements: list[Element]
    pieces: list[tuple[int, str | None]]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references."""
    builder = _PageBuilder()
    builder.feed(html)
    # Any unparsed input is either trailing text or a truncated tag or comment.
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.close_to(0)
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("body", {}, 0)], [])
        self._open, self._open_tags = [0], Counter()
        # Indices into the `_open` stack for each open block and for the outermost hidden element.
        self._blocks, self._hidden_from = [0], None

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        attributes = dict(attrs)
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block and tag not in _VOID_TAGS:
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self.page.elements[self._open[self._blocks[-1]]].tag in tags_to_close:
                self.close_to(self._blocks[-1])
        elif tag == "a":
            self.handle_endtag(tag)
        if is_block:
            self.handle_data(None)
        if tag not in _INLINE_TAGS:
            self._blocks.append(len(self._open))
        if self._hidden_from is None and _is_hidden(tag, attributes):
            self._hidden_from = len(self._open)
        self.page.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(self.page.elements) - 1)
        self._open_tags[tag] += 1
        if tag in _VOID_TAGS:
            self.close_to(len(self._open) - 1)

    def handle_endtag(self, tag):
        if self._open_tags[tag] > 0:
            stop_depth = self._blocks[-1] if tag in _INLINE_TAGS else 0
            for depth in range(len(self._open) - 1, stop_depth, -1):
                if self.page.elements[self._open[depth]].tag == tag:
                    self.close_to(depth)
                    break
        elif tag in ("p", "br"):
            self.handle_data(None)

    def handle_data(self, data):
        if self._hidden_from is None:
            self.page.pieces.append((self._open[-1], data))

    def parse_marked_section(self, i, report=1):
        # Browsers treat `<![...]>` as a comment, whereas the standard library would raise.
        return self.parse_bogus_comment(i)

    def close_to(self, depth: int) -> None:
        """Close the open element at `depth` and all of its open descendants."""
        while len(self._open) > depth:
            element = self.page.elements[self._open[-1]]
            element.end = len(self.page.elements)
            if element.tag not in _INLINE_TAGS:
                self.handle_data(None)
                self._blocks.pop()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if self._hidden_from == len(self._open):
                self._hidden_from = None


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )
