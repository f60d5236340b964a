"""Extract the main text of web pages using composite text density.

An element's density is its characters per tag, scaled down as its share of link text grows.
The element with the highest sum of child densities is the article. The minimum density on its
path to the body is the threshold for including other parts of the page. See Sun, Song and
Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011).

Density alone cannot distinguish long comments or notices from article text, so elements
identified as boilerplate by tag, role, class or id are treated as empty.
"""

import math
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from airstrata.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, Page
from airstrata.llm.rows import make_text_udf

# Elements whose content is never extracted as text.
IGNORED_TAGS = frozenset(
    """script style noscript template title svg canvas iframe object audio video select textarea
    button""".split()
)
# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar
    widget notice cookie cookies consent banner popup modal ad ads advert adverts advertisement
    sponsor sponsored promo newsletter subscribe signup login share social related comment
    comments reply replies""".split()
)

# Elements that can appear within an article but cannot be its root container.
_NON_CONTAINER_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
    )
)
_LINK_LIST_RATIO = 0.6
_CONTINUATION_RATIO = 0.5
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like ``has-sidebar`` or ``tag-social`` describe an element's context or topic, not its role.
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to the ``html`` column.

    Rows are processed independently, so duplicates are preserved. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup never raises, and a page
    truncated inside a tag or comment returns the preceding text.
    """
    return pages.withColumn("text", make_text_udf(main_text, "string")("html"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Whitespace within each block is collapsed. If elements tie on density sum, the first is
    selected as the article.
    """
    page = Page(html)
    content_mask = _select_content(
        page.elements, _compute_element_stats(page, _find_boilerplate(page))
    )
    content_texts = (text for text in page.texts if content_mask[text.parent])
    paragraphs = (
        " ".join("".join(text.content for text in texts).split())
        for _, texts in groupby(content_texts, lambda text: text.paragraph)
    )
    return "\n\n".join(filter(None, paragraphs))


@dataclass(slots=True)
class ElementStats:
    """Text and tag statistics for an element and its descendants."""

    is_hidden: bool
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(stats: ElementStats, body_stats: ElementStats) -> float:
    """Return characters per tag, scaled by a log factor that penalises link-heavy elements.

    Link counts use add-one smoothing to keep the logarithm finite on pages without links.
    """
    if not stats.characters:
        return 0.0
    num_tags = max(stats.tags, 1)
    link_chars = stats.link_characters + 1
    non_link_chars = max(stats.characters - stats.link_characters, 1)
    page_link_ratio = body_stats.link_characters / body_stats.characters
    base = math.log(
        stats.characters / non_link_chars * link_chars
        + page_link_ratio * stats.characters
        + math.e
    )
    inverse_link_ratio = (
        (stats.characters + 1) / link_chars * (num_tags + 1) / (stats.link_tags + 1)
    )
    return stats.characters / num_tags * math.log(max(inverse_link_ratio, 1), base)


def _compute_element_stats(page: Page, hidden_indices: set[int]) -> list[ElementStats]:
    """Compute counts for each element, excluding the subtrees rooted at ``hidden_indices``.

    Formatting tags such as ``b`` are not counted, so emphasis does not lower a paragraph's density.
    """
    all_stats = [ElementStats(False)]
    in_link = [False]
    for index, element in enumerate(page.elements[1:], 1):
        all_stats.append(
            ElementStats(index in hidden_indices or all_stats[element.parent].is_hidden)
        )
        in_link.append(_is_link(element) or in_link[element.parent])
    for text in page.texts:
        if not (stats := all_stats[text.parent]).is_hidden:
            length = len(text.content.strip())
            stats.characters += length
            stats.link_characters += length * in_link[text.parent]
    for element, stats in zip(page.elements[:0:-1], all_stats[:0:-1]):
        if not stats.is_hidden:
            parent_stats = all_stats[element.parent]
            is_link = _is_link(element)
            parent_stats.characters += stats.characters
            parent_stats.link_characters += stats.link_characters
            parent_stats.tags += stats.tags + (
                is_link or element.tag not in INLINE_TAGS
            )
            parent_stats.link_tags += stats.link_tags + is_link
            parent_stats.has_title |= stats.has_title or element.tag in ("h1", "main")
    return all_stats


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _find_boilerplate(page: Page) -> set[int]:
    """Return the indices of elements to exclude regardless of their density."""
    elements = page.elements
    ignored_indices = {
        index for index, element in enumerate(elements) if _is_ignored(element)
    }
    all_stats = _compute_element_stats(page, ignored_indices)

    def has_main_content(element: Element, stats: ElementStats) -> bool:
        """Check for an article header, or a form or layout container wrapping most of the page."""
        if element.tag == "header" or elements[element.parent].tag == "article":
            return stats.has_title and elements[element.parent].tag in (
                "article",
                "main",
            )
        return (
            stats.has_title
            and stats.tags > 1
            and 2 * stats.characters > all_stats[0].characters
        )

    return ignored_indices | {
        index
        for index, element in enumerate(elements)
        if _has_boilerplate_name(element)
        and not has_main_content(element, all_stats[index])
    }


def _is_ignored(element: Element) -> bool:
    if element.tag in IGNORED_TAGS or "hidden" in element.attributes:
        return True
    return (
        "display:none"
        in (element.attributes.get("style") or "").replace(" ", "").lower()
    )


def _has_boilerplate_name(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    # Skip heading ids, which are usually generated from the heading text.
    keys = ("class",) if element.tag in HEADING_TAGS else ("class", "id")
    return any(
        word.lower() in BOILERPLATE_WORDS
        for key in keys
        for name in (attributes.get(key) or "").split()
        if not _MODIFIER.search(name)
        for word in _NAME_WORD.findall(name)
    )


def _add_densities(elements: list[Element], all_stats: list[ElementStats]) -> None:
    """Set each element's density and each block's sum of child densities in place.

    Text directly inside a block counts as one additional child.
    """
    body_stats = all_stats[0]
    direct_stats = [
        ElementStats(False, s.characters, s.link_characters, 0, s.link_tags)
        for s in all_stats
    ]
    for index, (element, stats) in enumerate(zip(elements, all_stats)):
        stats.density = composite_density(stats, body_stats)
        if index and stats.characters and element.tag not in INLINE_TAGS:
            block = elements[element.parent].block
            all_stats[block].density_sum += stats.density
            direct_stats[block].characters -= stats.characters
            direct_stats[block].link_characters -= stats.link_characters
            direct_stats[block].link_tags -= stats.link_tags
    for stats, text_stats in zip(all_stats, direct_stats):
        text_stats.tags = text_stats.link_tags
        stats.density_sum += composite_density(text_stats, body_stats)


def _find_article(elements: list[Element], all_stats: list[ElementStats]) -> int:
    """Return the article container's index, chosen by density sum and refined by semantic markup.

    Density sum alone can favour an article's longest section, or a wrapper around a short article
    and other content.
    """
    containers = (
        i
        for i, element in enumerate(elements)
        if element.tag not in _NON_CONTAINER_TAGS
    )
    densest = max(containers, key=lambda index: all_stats[index].density_sum)
    visible = [
        (i, element) for i, element in enumerate(elements) if not all_stats[i].is_hidden
    ]
    articles = {i for i, element in visible if element.tag == "article"}
    title_parents = {
        element.parent
        for _, element in visible
        if element.tag == "h1" and element.parent
    }
    candidate_roots = (
        articles if all_stats[densest].has_title else articles | title_parents
    )
    for index in _path_to_body(elements, densest):
        if index in candidate_roots:
            return index
    titled_articles = [index for index in articles if all_stats[index].has_title]
    if len(titled_articles) == 1 and densest in _path_to_body(
        elements, titled_articles[0]
    ):
        return titled_articles[0]
    return densest


def _path_to_body(elements: list[Element], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path


def _select_content(
    elements: list[Element], all_stats: list[ElementStats]
) -> list[bool]:
    """Return a boolean mask of the elements whose direct text is main content.

    Selects the article, its title, and any siblings of the article or its ancestors that meet the
    density threshold and continue the article. Link lists below the threshold are excluded.
    """
    _add_densities(elements, all_stats)
    path = _path_to_body(elements, _find_article(elements, all_stats))
    threshold = min(all_stats[index].density for index in path)
    ancestor_to_child = dict(zip(path[1:], path))

    def continues_article(element: Element, stats: ElementStats) -> bool:
        """Check if the element shares its on-path sibling's class, or is large with several blocks."""
        if elements[path[0]].tag == "article":
            return False
        css_class = element.attributes.get("class")
        sibling = elements[ancestor_to_child[element.parent]]
        if css_class and css_class == sibling.attributes.get("class"):
            return True
        return (
            stats.tags > 1
            and stats.characters > _CONTINUATION_RATIO * all_stats[path[0]].characters
        )

    content_mask = [not ancestor_to_child]
    for index, (element, stats) in enumerate(zip(elements[1:], all_stats[1:]), 1):
        is_dense = stats.density >= threshold
        if element.parent in ancestor_to_child:
            is_title = element.tag == "h1" and not all_stats[path[0]].has_title
            is_continuation = (
                index not in ancestor_to_child
                and is_dense
                and continues_article(element, stats)
            )
            is_candidate = index == path[0] or is_title or is_continuation
        else:
            is_candidate = content_mask[element.parent]
        is_link_list = (
            not is_dense
            and element.tag not in INLINE_TAGS
            and stats.link_tags > 1
            and stats.link_characters > _LINK_LIST_RATIO * stats.characters
        )
        content_mask.append(is_candidate and not stats.is_hidden and not is_link_list)
    return content_mask
