"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its share of link text and link tags. The element with
the highest sum of child densities is the content root. The lowest density on the path from there to the body is the
threshold that other elements must reach to also count as content.

Density cannot distinguish a long notice or user comment from a paragraph, so tags and names that suggest boilerplate
lower an element's weight. These hints are not decisive: a hinted element that still contains the content root is
treated as a wrapper, and prose inside the main content is kept if its name is ambiguous. The remaining boilerplate
is then scored like link text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from enum import IntEnum
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from sharechatter.llm.arrays import map_batches
from sharechatter.llm.markup import BLOCK_TAGS, HEADING_TAGS, Page, parse_html

# Tags, and words in a class, id or role, that indicate boilerplate or a page region around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "comment comments consent cookie cookies newsletter replies subscribe".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary contentinfo dialog footer header masthead menu modal nav navbar"
    " navigation notice pagination popup related share sidebar social widget".split()
)

# Words that describe an element's layout or position rather than its content.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inner item left links list main outer page posts primary right"
    " secondary section site slot top wrap wrapper".split()
)

# Minimum link count and minimum share of link text for a block to be classified as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.8

_PROSE_TAGS = HEADING_TAGS | {"p"}
_CONTAINER_TAGS = BLOCK_TAGS - _PROSE_TAGS

# A single block of up to this many characters is treated as a notice, not as content, if it is named like one.
_NOTICE_CHARS = 160

# If articles contain at least this share of the dense text, they are the main content and other text is dropped.
_ARTICLE_SHARE = 1 / 3

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _BoilerplateHint(IntEnum):
    """How strongly an element's tag or attributes suggest that it is boilerplate."""

    NONE, AMBIGUOUS, LIKELY, FIRM = range(4)


# Density multiplier for each hint level, applied when locating the content root.
_HINT_WEIGHTS = (1.0, 0.5, 0.2, 0.1)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    newlines in document order. A null page, or one without content, yields an empty text. On a density tie, the
    first element is the content root. Null IDs, null URLs and duplicate rows pass through.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [html_to_main_text(html or "") for html in batch["html"].to_pylist()]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": pa.array(texts, pa.string()),
        }

    rows = pages.selectExpr("bigint(page_id) AS page_id", "url", "html")
    return map_batches(
        rows, extract_batch, "page_id long, url string, text string", sized_by="html"
    )


def html_to_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_html(html)
    articles = _find_outermost_articles(page)
    is_boilerplate = _mark_boilerplate(page, articles)
    subtree_counts, own_counts = _count_chars_and_tags(page, is_boilerplate)
    selected = _select_main_content(
        page,
        _find_dense_elements(page, subtree_counts, own_counts),
        articles,
        subtree_counts,
    )

    is_content, in_menu = [0 in selected], [False]
    for element in range(1, len(page.tags)):
        parent = page.parents[element]
        is_container = page.tags[element] in _CONTAINER_TAGS
        is_menu = in_menu[parent] or is_container and subtree_counts[element].is_menu()
        is_content.append(
            not is_boilerplate[element] and (is_content[parent] or element in selected)
        )
        in_menu.append(is_menu and not articles[element] and element not in selected)
    content_nodes = [node for node in page.texts if is_content[node[0]]]

    # Drop link lists that precede the main content as menus. If the content has no container of its own, drop them all.
    first_line = next(
        (
            line
            for element, line, text in content_nodes
            if not in_menu[element] and text.strip()
        ),
        math.inf,
    )
    output_nodes = (
        node
        for node in content_nodes
        if not in_menu[node[0]] or node[1] > first_line and 0 not in selected
    )
    lines = (
        " ".join("".join(map(itemgetter(2), nodes)).split())
        for _, nodes in groupby(output_nodes, itemgetter(1))
    )
    return "\n".join(filter(None, lines))


@dataclass(slots=True)
class ElementCounts:
    """Character and tag counts under an element, for plain text, links and boilerplate (``furniture_*``)."""

    plain_chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    furniture_tags: int = 0

    def add(self, other: ElementCounts) -> None:
        """Add the counts of ``other`` in place."""
        self.plain_chars += other.plain_chars
        self.link_chars += other.link_chars
        self.furniture_chars += other.furniture_chars
        self.tags += other.tags
        self.links += other.links
        self.furniture_tags += other.furniture_tags

    def density(self, body: ElementCounts) -> float:
        """Return the composite text density, given the page totals in ``body``. Zero denominators are treated as 1."""
        if self.plain_chars == 0:
            return 0.0
        noise = self.link_chars + self.furniture_chars
        page_noise = max(body.link_chars + body.furniture_chars, 1)
        chars = self.plain_chars + noise
        tags = max(self.tags, 1)
        noise_tags = max(self.links + self.furniture_tags, 1)
        expected_noise = page_noise / (page_noise + body.plain_chars) * chars
        base = math.log(chars / self.plain_chars * noise + expected_noise + math.e)
        return chars / tags * math.log(chars / max(noise, 1) * tags / noise_tags, base)

    def is_menu(self) -> bool:
        """Return whether the element consists mostly of links."""
        return self.links >= _MENU_LINKS and self.link_chars >= _MENU_SHARE * (
            self.link_chars + self.plain_chars
        )


def _count_chars_and_tags(
    page: Page, is_boilerplate: list[bool]
) -> tuple[list[ElementCounts], list[ElementCounts]]:
    """Return each element's subtree counts and its own counts, which exclude nested blocks."""
    own_counts = [ElementCounts() for _ in page.tags]
    in_link = [False]
    for element in range(1, len(page.tags)):
        in_link.append(in_link[page.parents[element]] or _is_link(page, element))
    for element, _, text in page.texts:
        if is_boilerplate[element]:
            own_counts[element].furniture_chars += len(text.strip())
        elif in_link[element]:
            own_counts[element].link_chars += len(text.strip())
        else:
            own_counts[element].plain_chars += len(text.strip())

    subtree_counts = [ElementCounts() for _ in page.tags]
    for element in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[element]
        is_block = page.blocks[element] == element
        subtree_counts[parent].add(subtree_counts[element])
        parent_counts = subtree_counts[parent] if is_block else own_counts[parent]
        parent_counts.add(own_counts[element])
        parent_counts.tags += 1
        parent_counts.furniture_tags += is_boilerplate[element]
        parent_counts.links += (
            in_link[element] and not in_link[parent] and not is_boilerplate[element]
        )
        subtree_counts[element].add(own_counts[element])
    subtree_counts[0].add(own_counts[0])
    return subtree_counts, own_counts


def _compute_density_sums(
    page: Page,
    densities: list[float],
    own_counts: list[ElementCounts],
    body: ElementCounts,
) -> list[float]:
    """Sum each block's child densities. Its own text counts as a child, so a paragraph never outscores its parent."""
    density_sums = [
        own_counts[element].density(body) if block == element else 0.0
        for element, block in enumerate(page.blocks)
    ]
    for element in range(1, len(page.tags)):
        if page.blocks[element] == element:
            density_sums[page.blocks[page.parents[element]]] += densities[element]
    return density_sums


def _find_dense_elements(
    page: Page, subtree_counts: list[ElementCounts], own_counts: list[ElementCounts]
) -> list[int]:
    """Return the elements whose entire subtree counts as content, starting with the content root."""
    body = subtree_counts[0]
    elements = range(len(page.tags))
    densities = [counts.density(body) for counts in subtree_counts]
    density_sums = _compute_density_sums(page, densities, own_counts, body)
    best_in_subtree = list(elements)
    for element in reversed(elements[1:]):
        parent = page.parents[element]
        if (
            0
            < density_sums[best_in_subtree[element]]
            >= density_sums[best_in_subtree[parent]]
        ):
            best_in_subtree[parent] = best_in_subtree[element]

    path = _path_to_body(page, best_in_subtree[0])
    threshold = min(densities[element] for element in path)
    dense_elements = {
        next((element for element in path if page.tags[element] == "main"), 0)
    }
    for element in elements[1:]:
        if (
            page.parents[element] in dense_elements
            and densities[element] >= threshold > 0
        ):
            dense_elements.add(element)
    return (
        [
            best_in_subtree[0],
            *(
                best_in_subtree[element]
                for element in dense_elements
                if density_sums[best_in_subtree[element]] > 0
            ),
        ]
        if body.plain_chars
        else []
    )


def _select_main_content(
    page: Page,
    dense_elements: list[int],
    articles: list[int],
    subtree_counts: list[ElementCounts],
) -> set[int]:
    """Select the dense elements, each expanded to its enclosing article, plus a headline located outside them.

    If articles contain the content root or a large enough share of the dense text, the text outside them is dropped:
    it is mostly user comments that cannot be identified by name.
    """
    if not dense_elements:
        return set()
    candidates = {articles[element] or element for element in dense_elements}
    in_candidate = [0 in candidates]
    dense_chars = subtree_counts[0].plain_chars * (0 in candidates)
    for element in range(1, len(page.tags)):
        in_candidate.append(
            in_candidate[page.parents[element]] or element in candidates
        )
        dense_chars += subtree_counts[element].plain_chars * (
            in_candidate[element] > in_candidate[page.parents[element]]
        )
    content_articles = {
        article
        for article in articles
        if article and in_candidate[article] and subtree_counts[article].plain_chars
    }
    article_chars = sum(
        subtree_counts[article].plain_chars for article in content_articles
    )
    articles_only = (
        articles[dense_elements[0]] in content_articles
        or article_chars >= _ARTICLE_SHARE * dense_chars > 0
    )
    content = content_articles if articles_only else candidates

    start = min(content)
    first_text_element = next(
        (
            element
            for element, _, text in page.texts
            if element >= start and text.strip()
        ),
        0,
    )
    headlines = (
        element for element in range(start - 1, 0, -1) if page.tags[element] == "h1"
    )
    headline = next(
        (element for element in headlines if subtree_counts[element].plain_chars), 0
    )
    if (
        not headline
        or page.tags[page.blocks[first_text_element]] in HEADING_TAGS
        or articles_only
        and not articles[headline]
    ):
        return content
    return content | {articles[headline] or headline}


def _find_outermost_articles(page: Page) -> list[int]:
    """Return each element's outermost enclosing article (possibly itself), or 0 if there is none."""
    articles = [0]
    for element in range(1, len(page.tags)):
        articles.append(
            articles[page.parents[element]]
            or (element if page.tags[element] == "article" else 0)
        )
    return articles


def _path_to_body(page: Page, element: int) -> list[int]:
    path = [element]
    while path[-1]:
        path.append(page.parents[path[-1]])
    return path


def _count_marked_in_subtrees(page: Page, is_marked: list[bool]) -> list[int]:
    """Count the marked elements in each element's subtree, including the element itself."""
    counts = list(map(int, is_marked))
    for element in range(len(page.tags) - 1, 0, -1):
        counts[page.parents[element]] += counts[element]
    return counts


def _mark_boilerplate(page: Page, articles: list[int]) -> list[bool]:
    """Flag hinted elements and their descendants, except the content root's ancestors and main content sections."""
    hints = list(map(_classify_element, page.tags, page.attributes, articles))
    if not any(hints):
        return [False] * len(hints)
    subtree_counts, own_counts = _count_chars_and_tags(page, [False] * len(hints))
    is_prose = [
        tag in _PROSE_TAGS and counts.plain_chars > 0
        for tag, counts in zip(page.tags, subtree_counts, strict=True)
    ]
    prose_counts = _count_marked_in_subtrees(page, is_prose)
    weights = _compute_hint_weights(page, hints, subtree_counts, is_prose, prose_counts)
    # A hinted element adds nothing to its parent's sum, so any content it wraps is scored with that element's weight.
    densities = [
        0.0 if hint else counts.density(subtree_counts[0])
        for hint, counts in zip(hints, subtree_counts, strict=True)
    ]
    density_sums = _compute_density_sums(page, densities, own_counts, subtree_counts[0])
    for element in range(1, len(hints)):
        weights[element] = min(weights[element], weights[page.parents[element]])
    content_root = max(
        range(len(hints)), key=lambda element: density_sums[element] * weights[element]
    )
    wrappers = (
        set(_path_to_body(page, content_root))
        if density_sums[content_root] * weights[content_root]
        else set()
    )

    is_boilerplate = [False]
    in_content = [content_root == 0]
    for element in range(1, len(hints)):
        parent, counts = page.parents[element], subtree_counts[element]
        in_content.append(
            in_content[parent] or element == (articles[content_root] or content_root)
        )
        is_section = (
            in_content[element]
            and prose_counts[element]
            and counts.plain_chars > counts.link_chars
        )
        is_exempt = (
            element in wrappers
            or is_section
            and hints[element] == _BoilerplateHint.AMBIGUOUS
        )
        is_boilerplate.append(
            is_boilerplate[parent]
            or hints[element] > _BoilerplateHint.NONE
            and not is_exempt
        )
    return is_boilerplate


def _compute_hint_weights(
    page: Page,
    hints: list[_BoilerplateHint],
    subtree_counts: list[ElementCounts],
    is_prose: list[bool],
    prose_counts: list[int],
) -> list[float]:
    """Return the weight of each element's own hint, or 0 if a hinted element cannot wrap the main content.

    An element is ruled out if it is clearly named as boilerplate and has too little content, or if the page has an
    article with its own heading and text, outside any firm hint, and the element neither contains nor is inside one.
    """
    heading_counts = _count_marked_in_subtrees(
        page,
        [
            has_prose and tag in HEADING_TAGS
            for tag, has_prose in zip(page.tags, is_prose, strict=True)
        ],
    )
    landmark_counts = _count_marked_in_subtrees(
        page, [tag in ("article", "main") for tag in page.tags]
    )
    outside_firm_hint = [True]
    is_titled_article = [False]
    in_titled_article = [False]
    for element in range(1, len(hints)):
        outside_firm_hint.append(
            outside_firm_hint[page.parents[element]]
            and hints[element] < _BoilerplateHint.FIRM
        )
        is_titled_article.append(
            page.tags[element] == "article"
            and outside_firm_hint[element]
            and prose_counts[element] > heading_counts[element] > 0
        )
        in_titled_article.append(
            in_titled_article[page.parents[element]] or is_titled_article[element]
        )
    titled_article_counts = _count_marked_in_subtrees(page, is_titled_article)

    def can_wrap_content(element: int, hint: _BoilerplateHint) -> bool:
        if titled_article_counts[0]:
            return (
                titled_article_counts[element] > 0
                or in_titled_article[element]
                and hint == _BoilerplateHint.AMBIGUOUS
            )
        has_enough_text = (
            prose_counts[element] > 1
            or subtree_counts[element].plain_chars > _NOTICE_CHARS
        )
        return (
            landmark_counts[element] > 0
            or hint == _BoilerplateHint.AMBIGUOUS
            or hint == _BoilerplateHint.LIKELY
            and has_enough_text
        )

    return [
        _HINT_WEIGHTS[hint] if not hint or can_wrap_content(element, hint) else 0.0
        for element, hint in enumerate(hints)
    ]


def _classify_element(tag: str, attributes: str, article: int) -> _BoilerplateHint:
    """Return the boilerplate hint for an element's tag and attributes.

    A header inside an article is part of that article. The class, id and role of a heading are ignored because they
    tend to be derived from its text.
    """
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and article):
        return _BoilerplateHint.FIRM
    hints = [_BoilerplateHint.LIKELY if tag == "form" else _BoilerplateHint.NONE]
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        match name.lower():
            case "hidden":
                return _BoilerplateHint.FIRM
            case "style" if _HIDDEN_STYLE_PATTERN.search(value):
                return _BoilerplateHint.FIRM
            case "class" | "id" | "role" if tag not in HEADING_TAGS and tag != "header":
                hints += (
                    _classify_name(token, tag in BLOCK_TAGS)
                    for token in _DESCRIPTIVE_NAME_PATTERN.sub("", value).split()
                )
    return max(hints)


def _classify_name(name: str, is_block: bool) -> _BoilerplateHint:
    """Return the boilerplate hint for a single class, id or role name.

    ``comment-list`` is firm, ``sidebar-left`` and ``comments-open`` are likely, and ``social-history`` is ambiguous.
    Inline elements are usually named for their styling, so only advertising words count for them.
    """
    words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
    if words.isdisjoint(_BOILERPLATE_WORDS if is_block else _ADVERT_WORDS):
        return _BoilerplateHint.NONE
    return _BoilerplateHint(
        _BoilerplateHint.AMBIGUOUS
        + (words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS)
        + bool(words & _STRONG_BOILERPLATE_WORDS)
    )


def _is_link(page: Page, element: int) -> bool:
    return page.tags[element] == "a" and "href" in page.attributes[element].lower()
