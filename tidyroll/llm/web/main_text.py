"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). Prose has
many characters per tag and few links. The element with the highest sum of child densities contains
the article, and the lowest density on its path to the body is the threshold for further content.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tidyroll.llm.common.columns import coalesce_empty
from tidyroll.llm.web.dom import Element, Page, parse_page

# Markup that identifies boilerplate: tags, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments"
    " consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as `has-comments` or `category-social` describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_TAGS = frozenset(["article", "main"])
_HEADLINE_TAGS = frozenset(["h1", "h2"])
_CONTAINER_TAGS = frozenset(
    "article body center div dl form main ol section table td ul".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url`, the main `text` of its full `html`, and `n_chars` in code points.

    Whitespace within a block is collapsed to one space, and blocks are joined by newlines in document
    order. Null HTML and pages without main text produce an empty string. Malformed or deeply nested
    markup is parsed on a best-effort basis, and density ties go to the first element. Null IDs and
    URLs pass through, duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output. No shuffle is required.
    """
    extracted = pages.select(
        "page_id",
        "url",
        arrow_udf(_extract_text_batch, "string")(coalesce_empty("html")).alias("text"),
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    is_content = _Densities(page).content()
    pieces = (text for idx, text in page.pieces if text is None or is_content[idx])
    blocks = (
        "".join(texts)
        for is_text, texts in groupby(pieces, lambda text: text is not None)
        if is_text
    )
    return "\n".join(" ".join(words) for words in map(str.split, blocks) if words)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted to penalise link text and link tags.

    Returns 0 if there is no text. Other zero counts are treated as 1.
    """
    if not chars:
        return 0.0
    plain_chars, link_chars, tags, links = (
        max(count, 1) for count in (chars - link_chars, link_chars, tags, links)
    )
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())


class _Densities:
    """Character counts and text densities for every element of a page, by element index."""

    def __init__(self, page: Page):
        self.elements = elements = page.elements
        self.own_chars = [0] * len(elements)
        for element_idx, text in page.pieces:
            self.own_chars[element_idx] += len(text.strip()) if text else 0
        self.allowed = _flag_non_boilerplate(elements, self.own_chars)

        is_link = [
            element.tag == "a" and "href" in element.attributes for element in elements
        ]
        in_link = _inherit_flags(elements, is_link)
        self.chars = self._totals(self.own_chars)
        self.link_chars = self._totals(
            [chars * linked for chars, linked in zip(self.own_chars, in_link)]
        )
        tag_counts = (count - 1 for count in self._totals([1] * len(elements)))
        page_link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, tag_counts, self.link_chars, self._totals(is_link))
        self.density = [
            composite_density(*element_counts, page_link_ratio)
            for element_counts in counts
        ]

        # Treat an element's direct text as an additional child.
        self.own_density = [
            composite_density(chars * allowed, 1, chars * linked, 0, page_link_ratio)
            for chars, allowed, linked in zip(self.own_chars, self.allowed, in_link)
        ]
        self.density_sum = list(self.own_density)
        for idx in range(1, len(elements)):
            self.density_sum[elements[idx].parent] += self.density[idx]

        # Find the element with the highest density sum in each subtree, breaking ties by document order.
        self.densest = list(range(len(elements)))
        for idx in range(len(elements) - 1, 0, -1):
            candidates = sorted([self.densest[idx], self.densest[elements[idx].parent]])
            self.densest[elements[idx].parent] = max(
                candidates, key=self.density_sum.__getitem__
            )

    def content(self) -> list[bool]:
        """Flag the elements whose direct text belongs to the main text."""
        threshold = min(self.density[idx] for idx in self._path(self.densest[0]))
        roots, visited = self._search(threshold)
        selected = [False] * len(self.elements)
        for idx, element in enumerate(self.elements):
            if idx in roots or selected[element.parent]:
                selected[idx] = self.density[
                    idx
                ] >= threshold or not self._is_link_list(idx)
        for idx in visited:
            selected[idx] = selected[idx] or self.own_density[idx] >= threshold
        return [
            is_selected and allowed
            for is_selected, allowed in zip(selected, self.allowed)
        ]

    def _search(self, threshold: float) -> tuple[set[int], set[int]]:
        """Return the roots of the content subtrees and the elements traversed to find them.

        Descends into every element that meets the threshold and keeps the densest subtree of each.
        Small print separated from the article by a menu is skipped as site boilerplate.
        """
        article = self._article(self.densest[0])
        main = self._main_block(self.densest[0]) if article is None else article
        ancestors = set(self._path(main)) - {main}
        roots = {main}
        visited = set(ancestors)
        main_region = self._between_menus(main)
        for idx, element in enumerate(self.elements):
            if (
                element.parent in visited
                and idx not in ancestors
                and idx != main
                and self.chars[idx]
            ):
                is_headline = (
                    element.parent in ancestors
                    and idx < main
                    and self._is_headline(idx)
                )
                if is_headline or _are_related_sections(element, self.elements[main]):
                    roots.add(idx)
                elif self.density[idx] >= threshold and (
                    idx in main_region or not self._is_small_print(idx, main)
                ):
                    roots.add(self.densest[idx])
                    visited.add(idx)
        return roots, visited

    def _between_menus(self, main: int) -> range:
        """Return the index range between the nearest link lists before and after the main block."""
        menus = [*filter(self._is_link_list, range(len(self.elements)))]
        end = self.elements[main].end
        previous_menu = max(
            (idx for idx in menus if self.elements[idx].end <= main), default=0
        )
        return range(
            previous_menu,
            min((idx for idx in menus if idx >= end), default=len(self.elements)),
        )

    def _is_small_print(self, idx: int, main: int) -> bool:
        """Check whether an element is a `div` with no child elements and a lower density than the main block."""
        is_leaf_div = (
            self.elements[idx].tag == "div" and self.elements[idx].end == idx + 1
        )
        return is_leaf_div and self.density[idx] < self.density[main]

    def _main_block(self, densest: int) -> int:
        """Find the densest element's nearest container, preferring a subtree with an `h1` and most of its text."""
        descendants = self.elements[densest + 1 : self.elements[densest].end]
        headline_parents = (
            element.parent for element in descendants if element.tag == "h1"
        )
        start = next(
            (
                idx
                for idx in headline_parents
                if 2 * self.chars[idx] > self.chars[densest]
            ),
            densest,
        )
        return next(
            idx
            for idx in self._path(start)
            if self.elements[idx].tag in _CONTAINER_TAGS
        )

    def _article(self, densest: int) -> int | None:
        """Find the innermost article that holds most of the densest element's text or encloses it, if any."""
        descendants = range(self.elements[densest].end - 1, densest, -1)
        candidates = [
            *(idx for idx in descendants if 2 * self.chars[idx] > self.chars[densest]),
            *self._path(densest),
        ]
        return next(
            (idx for idx in candidates if self.elements[idx].tag in _ARTICLE_TAGS), None
        )

    def _path(self, idx: int) -> Iterator[int]:
        yield idx
        while idx:
            yield (idx := self.elements[idx].parent)

    def _is_headline(self, idx: int) -> bool:
        """Check whether all of an element's text is inside a single `h1`."""
        subtree = range(idx, self.elements[idx].end)
        return any(
            self.elements[node].tag == "h1" and self.chars[node] == self.chars[idx]
            for node in subtree
        )

    def _is_link_list(self, idx: int) -> bool:
        return (
            self.elements[idx].tag in _CONTAINER_TAGS
            and 2 * self.link_chars[idx] > self.chars[idx]
        )

    def _totals(self, counts: list[int]) -> list[int]:
        return _subtree_totals(
            self.elements,
            [count * allowed for count, allowed in zip(counts, self.allowed)],
        )


def _are_related_sections(left: Element, right: Element) -> bool:
    """Check whether two elements are siblings with the same tag and class. Only a `section` may have no class."""
    signatures = {
        (element.parent, element.tag, element.attributes.get("class"))
        for element in (left, right)
    }
    return len(signatures) == 1 and (
        left.tag == "section" or bool(left.attributes.get("class"))
    )


def _subtree_totals(elements: list[Element], counts: list[int]) -> list[int]:
    totals = list(counts)
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _inherit_flags(elements: list[Element], own_flags: list[bool]) -> list[bool]:
    flags = list(own_flags)
    for idx, element in enumerate(elements):
        flags[idx] = flags[idx] or flags[element.parent]
    return flags


def _name_words(element: Element) -> set[str]:
    """Split an element's class and id into lowercase words, ignoring modifier classes."""
    if not element.attributes:
        return set()
    names = _MODIFIER_CLASS.sub(
        "", f"{element.attributes.get('class')} {element.attributes.get('id')}"
    )
    return set(map(str.lower, _NAME_WORD.findall(names)))


def _boilerplate_markers(element: Element, name_words: set[str]) -> set[str]:
    """Return any tag, role, and class or id words that mark an element as boilerplate."""
    role = element.attributes.get("role")
    return (
        {element.tag} & _BOILERPLATE_TAGS
        | {role} & _BOILERPLATE_ROLES
        | name_words & _BOILERPLATE_WORDS
    )


def _flag_non_boilerplate(elements: list[Element], own_chars: list[int]) -> list[bool]:
    """Flag the elements outside any subtree marked as boilerplate, such as menus, adverts and comments.

    Two kinds of marker are ignored: those on a wrapper around the headline and much of the text
    (e.g. `sidebar-left`), and the `header` marker on a headline inside an article.
    """
    chars = _subtree_totals(elements, own_chars)
    landmarks = _subtree_totals(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    name_words = [_name_words(element) for element in elements]
    is_article = [
        node.tag in _ARTICLE_TAGS or bool(words & _ARTICLE_WORDS)
        for node, words in zip(elements, name_words)
    ]
    in_article = _inherit_flags(elements, is_article)
    in_headline = _inherit_flags(
        elements, [element.tag in _HEADLINE_TAGS for element in elements]
    )
    marker_sets = [set()] * len(elements)
    for idx, element in enumerate(elements):
        is_large = element.tag in _CONTAINER_TAGS and 3 * chars[idx] > chars[0]
        is_wrapper = landmarks[idx] and (is_large or element.tag in _ARTICLE_TAGS)
        marker_sets[idx] = marker_sets[element.parent] | (
            set() if is_wrapper else _boilerplate_markers(element, name_words[idx])
        )
    return [
        not markers or (markers == {"header"} and in_article[idx] and in_headline[idx])
        for idx, markers in enumerate(marker_sets)
    ]
