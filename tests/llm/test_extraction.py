"""Tests for main text extraction. All HTML pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import math
import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sharechatter.llm.extraction import (
    ElementCounts,
    extract_main_text,
    html_to_main_text,
)
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour was quiet that morning, and the boats lay still in the grey water below the wall."
SECOND_PARAGRAPH = "By noon the wind had turned, and every crew was out on the quay to look at the coming weather."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "Weather")
)
HTML_FRAGMENTS = "<p> </p> <a href=x> </a> <li> <td> </div> <div> <nav> <article> <br> x &#0; <".split()
HTML_FRAGMENTS += [
    "<h1>",
    "<form>",
    "<main>",
    "<b>",
    "</article>",
    "<div id=social-life>",
    "<div class=ad>",
    "some words",
]


def generate_block(rng, depth):
    """Generate a random block: a list of child blocks for a ``div``, or (plain text, link text) for a paragraph."""
    if depth and rng.random() < 0.6:
        return [generate_block(rng, depth - 1) for _ in range(rng.randint(1, 4))]
    return f"{rng.random()}{'x' * rng.choice([0, 0, 40, 300])}", "link" * rng.choice(
        [0, 0, 2, 12]
    )


def as_html(block):
    if isinstance(block, list):
        return f"<div>{''.join(map(as_html, block))}</div>"
    return f"<p>{block[0]}{block[1] and f'<a href=x>{block[1]}</a>'}</p>"


def extract_paragraphs_recursively(body):
    """Return the paragraphs selected by a direct reference implementation of composite text density."""

    def get_children(block):
        return block if isinstance(block, list) else []

    def flatten_subtree(block):
        return [
            node for child in get_children(block) for node in flatten_subtree(child)
        ] + [block]

    def compute_counts(block):
        paragraphs = [node for node in flatten_subtree(block) if not get_children(node)]
        link_count = sum(link != "" for _, link in paragraphs)
        plain_chars, link_chars = (
            sum(len(paragraph[index]) for paragraph in paragraphs) for index in (0, 1)
        )
        return ElementCounts(
            plain_chars,
            link_chars,
            tags=len(flatten_subtree(block)) - 1 + link_count,
            links=link_count,
        )

    def compute_density(block):
        return compute_counts(block).density(compute_counts(body))

    def find_densest_block(block):
        return max(
            flatten_subtree(block),
            key=lambda node: sum(map(compute_density, get_children(node) or [node])),
        )

    def select_blocks(block):
        dense_children = (
            child
            for child in get_children(block)
            if compute_density(child) >= threshold
        )
        return flatten_subtree(find_densest_block(block)) + [
            node for child in dense_children for node in select_blocks(child)
        ]

    densest_block = find_densest_block(body)
    threshold = min(
        compute_density(block)
        for block in flatten_subtree(body)
        if densest_block in flatten_subtree(block)
    )
    selected_blocks = select_blocks(body)
    return [
        "".join(block)
        for block in flatten_subtree(body)
        if not get_children(block) and block in selected_blocks
    ]


def test_density_matches_formula():
    node = ElementCounts(plain_chars=90, link_chars=10, tags=4, links=1)
    body = ElementCounts(plain_chars=300, link_chars=100)
    base = math.log(100 / 90 * 10 + 100 / 400 * 100 + math.e)
    assert node.density(body) == pytest.approx(
        100 / 4 * math.log(100 / 10 * 4 / 1) / math.log(base)
    )


def test_density_finds_main_content_without_semantic_markup():
    content = (
        f"<div><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p></div>"
    )
    advert = '<div>Buy <a href="/shop">boats at half price</a></div>'
    footer = '<div><a href="/">Top</a> 2020</div>'
    page = f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{content}{advert}</div>{footer}"
    assert html_to_main_text(page) == f"{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"


def test_second_dense_block_passes_threshold():
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div><ul>{NAV_LINKS_HTML}</ul><div><p>{SECOND_PARAGRAPH}</p></div>"
    assert (
        html_to_main_text(page)
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_removes_boilerplate_regardless_of_length():
    filler = f"<p>{SECOND_PARAGRAPH * 5}</p>"
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>x("</p><p>")</script></head>
        <body class="has-sidebar"><header><h1>Site</h1>{filler}</header><div id="cookieNotice">{filler}</div>
        <form><div class="with-sidebar"><article><header><h1>Title</h1></header>
        <p>See <a href="/a?b>c">this</a>, <em>now</em>.<div class='ad top'>{filler}</div><ul role=menu>{NAV_LINKS_HTML}</ul>
        <!-- <p>gone</p> --><p hidden>{SECOND_PARAGRAPH}<p>End.<section id=comments><article>{filler}</article></section>
        </article><aside>{filler}</aside></div></form><form>{filler}</form><footer>{filler}</footer>"""
    assert html_to_main_text(page) == "Title\nSee this, now.\nEnd."


def test_keeps_densest_text_next_to_title_and_byline():
    article = '<article class="tag-social"><h1>Title</h1><div class="has-ads">By Al<span class="ad">Buy</span></div>'
    assert (
        html_to_main_text(
            f"{article}</article><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
        )
        == f"Title\nBy Al\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>",
        "<div class='widget Blog'>",
        "<h1>Site</h1><div class='content-sidebar-wrap'>",
        f"<nav>{NAV_LINKS_HTML}</nav><p>Since 1901</p><form><div id=main-header-wrap><div class='post comments-open'>",
    ],
)
def test_keeps_densest_text_inside_wrapper_with_boilerplate_name(wrapper, container):
    page = f"{wrapper}<{container}><h2>Title</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</{container}><div class=sidebar><p>{SECOND_PARAGRAPH}"
    # Without an <article> delimiting the main content, a nearby line with no class or id may pass the threshold.
    assert (
        html_to_main_text(page).removeprefix("Since 1901\n" * (container == "div"))
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_sections_and_link_lists_inside_main_content(container):
    section = (
        f"<section id='social-history'><h2>Past</h2><p>{SECOND_PARAGRAPH}</section>"
    )
    related = (
        f"<div class='related-stories'><h2>More</h2><ul>{NAV_LINKS_HTML}</ul></div>"
    )
    page = f"<ul>{NAV_LINKS_HTML}</ul><{container}><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}{section}<ul>{NAV_LINKS_HTML}</ul>{related}</{container}>"
    assert (
        html_to_main_text(page)
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\nPast\n{SECOND_PARAGRAPH}\nHome\nWorld\nSport\nWeather"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form><div>", "<form><p>", "<div class='widget Blog'>"]
)
def test_keeps_single_block_content_inside_wrapper(wrapper):
    assert (
        html_to_main_text(
            f"<nav>{NAV_LINKS_HTML}</nav>{wrapper}{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_removes_menus_around_content_without_container():
    assert (
        html_to_main_text(
            f"<ul>{NAV_LINKS_HTML}</ul><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<ul>{NAV_LINKS_HTML}</ul>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_boilerplate_only_page_returns_empty_text():
    page = f"<div class=ad>{FIRST_PARAGRAPH}</div><article></article><form><p>{FIRST_PARAGRAPH}</form><footer><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
    assert html_to_main_text(page) == ""


@pytest.mark.parametrize("seed", range(5))
def test_pages_without_semantic_tags_match_recursive_reference(seed):
    rng = random.Random(seed)
    for _ in range(60):
        body = [generate_block(rng, 3) for _ in range(rng.randint(2, 4))]
        assert html_to_main_text("".join(map(as_html, body))) == "\n".join(
            extract_paragraphs_recursively(body)
        )


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>", "<main>{}</main>"])
def test_keeps_content_split_across_sibling_articles(wrapper):
    content = f"<article><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</article><article><h2>Noon</h2><p>{SECOND_PARAGRAPH}</article>"
    assert (
        html_to_main_text(f"<ul>{NAV_LINKS_HTML}</ul>{wrapper.format(content)}")
        == f"Title\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\nNoon\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("title", "lines"),
    [
        ("<h1><b>Title</b></h1> ", "Title"),
        ("<header><h1>Title</h1>Monday</header>", "Title\nMonday"),
    ],
)
def test_keeps_content_next_to_title_only_article(title, lines):
    page = f"<ul>{NAV_LINKS_HTML}</ul><article>{title}</article><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert html_to_main_text(page) == f"{lines}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "comments",
    [
        f"<p>{SECOND_PARAGRAPH}",
        f"<p>{SECOND_PARAGRAPH}" * 3,
        f"<div><b>Al</b><p>{SECOND_PARAGRAPH}</div>" * 3,
    ],
)
def test_removes_unlabelled_comments_after_article(comments):
    page = f"<ul>{NAV_LINKS_HTML}</ul><article><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</article><div>{comments}</div>"
    assert html_to_main_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"


def test_keeps_dense_article_after_short_article():
    page = f"<article><h1>Title</h1><p>Short</article><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>"
    assert (
        html_to_main_text(page)
        == f"Title\nShort\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_missing_end_tags():
    page = (
        "<article><h1>A &amp; B</h1><P><b>1 &lt; 2\n  &#233;&#x20AC; &amp;amp; &am<br>"
    )
    page += "<p>x < y<ul><li>one<li>t<i>w</i>o"
    assert html_to_main_text(page) == "A & B\n1 < 2 é€ &amp; &am\nx < y\none\ntwo"


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b><p>", "</i>", "<a href='", "<!--", "<script>", "<", "<p id=a b", "&"],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    assert html_to_main_text(f"<p>{FIRST_PARAGRAPH}</p>" + piece * 50_000) != ""
    assert time.perf_counter() - start_time < 20


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in html_to_main_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    long_html = f"<p>{FIRST_PARAGRAPH}" * 30_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "bare"),
        (2, "u", "bare"),
        (3, "u", long_html),
    ]
    rows += [(4, "u", f"<nav>{NAV_LINKS_HTML}"), (5, "u", f"&#{'9' * 5_000};")]
    expected = [
        (None, ""),
        (1, ""),
        (2, "bare"),
        (2, "bare"),
        (3, "\n".join([FIRST_PARAGRAPH] * 30_000)),
        (4, ""),
        (5, "\ufffd"),
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, rows, schema)), "page_id", "text"
        )
        == expected
    )
    assert extract_main_text(make_df(spark, [], schema)).collect() == []
