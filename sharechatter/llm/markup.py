"""A lenient HTML parser that runs in linear time without recursion, even on malformed or deeply nested pages."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Matches a decimal character reference with more digits than any valid code point.
_OVERLONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass
class Page:
    """A parsed page: elements in document order, with the body at index 0, and the decoded text nodes.

    ``blocks`` holds the index of each element's nearest enclosing block, which may be the element itself. Each entry of
    ``texts`` is (element index, line number, text); a new line starts at every block boundary and at ``<br>``.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    blocks: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse an HTML page, skipping comments, scripts, styles and the title, and inferring missing end tags."""
    page, open_by_tag = Page(), defaultdict(list)
    tags = page.tags
    parents = page.parents
    blocks = page.blocks
    current = line = offset = 0

    def close_element(element: int) -> int:
        innermost = current
        while innermost >= element:
            open_by_tag[tags[innermost]].pop()
            innermost = parents[innermost]
        return innermost

    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            page.texts.append(
                (current, line, _decode_entities(html[offset : match.start()]))
            )
        offset = match.end()
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        is_block = tag in BLOCK_TAGS
        open_elements = open_by_tag[tag]
        line += is_block or tag == "br"
        if closing:
            if open_elements and (
                is_block or tag == "a" or open_elements[-1] > blocks[current]
            ):
                current = close_element(open_elements[-1])
            continue
        while is_block and (
            tags[blocks[current]] == "p"
            or tags[blocks[current]] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            current = close_element(blocks[current])
        element = len(tags)
        tags.append(tag)
        page.attributes.append(attributes)
        parents.append(current)
        blocks.append(element if is_block else blocks[current])
        if tag not in _VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            open_elements.append(element)
            current = element
    if offset < len(html):
        page.texts.append((current, line, _decode_entities(html[offset:])))
    return page


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric references that could exceed Python's int digit limit."""
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )
