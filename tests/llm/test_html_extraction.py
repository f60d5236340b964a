import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm.html_extraction import extract_main_text, main_text
from airstrata.llm.queries import page_main_text
from airstrata.llm.rows import read_table
from tests.llm.texts import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 150)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(30))
    + "</ul>"
)

LAYOUTS = {
    "no markup around": ARTICLE_HTML,
    "unnamed boxes": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Call us <a href=x>today</a></div>",
    "unnamed notice": f"<div>{LINKS_HTML}</div><div>{generate_text(4, 12)}</div><div>{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
    "comments": f'<main>{ARTICLE_HTML}<section id="userComments"><p>{OTHER}<p>{OTHER}</section></main>',
    "named furniture": (
        f'<header><h1>Site</h1></header><div class="cookie-notice">{OTHER}</div>'
        f"<article>{ARTICLE_HTML}<form><label>{OTHER}</label></form></article><aside>{OTHER}</aside>"
    ),
    "links inside": f"<article>{ARTICLE_HTML}{LINKS_HTML}<p hidden>{OTHER}</p></article>",
    "form around all": f'<form><div class="has-sidebar"><nav>{LINKS_HTML}</nav>{ARTICLE_HTML}</div></form>',
    "title apart": f"<nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "sections": (
        f"<article><header><h1>Title</h1></header><section><p>{FIRST}</p></section>"
        f"<section><p>Short.</p></section><section><p>{SECOND}</p></section></article>"
    ),
    "boxes as paragraphs": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "one long section": (
        f"<main><h1>Title</h1><section><p>{FIRST}</p><p>Short.</p></section>"
        f"<table><tr><td>{SECOND}</table></main>"
    ),
    "prose beside the article": f"<main><article>{ARTICLE_HTML}</article><div>{OTHER}</div></main>",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_entities_whitespace_and_malformed_markup():
    page = """<title>Tab</title><script>var end = "</p>";</script><style>p {}</style><!-- <p>no -->
        <p> caf&eacute; &amp;lt;\n&#x1F600; <b>bo<i>ld</b> <a href=x>link</a><br>next
        <p>second</i>"""
    assert main_text(page) == "café &lt; 😀 bold link next\n\nsecond"


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=x> </a> <li> <td> <b> </b> <nav> <h1> <![ <!-- < > & &#"
            " word 99999999999 <script> <br/> <article> <header> <form>".split()
        )
    )
)
def test_arbitrary_markup_parses_with_normalized_whitespace(parts):
    blocks = main_text("".join(parts)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 5000
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "&#" + "9" * 5000,
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    ]
    pages_df = spark.createDataFrame(
        [(page, "own") for page in pages], "html string, text string"
    )
    expected = [
        "",
        "",
        "",
        "\ufffd",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST] * 5000),
    ]
    assert [row.text for row in extract_main_text(pages_df).collect()] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_sample_articles_with_and_without_article_tags(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert sorted(page_main_text(spark, sample_dir).collect()) == sorted(expected)
    assert all(
        main_text(p.html.replace("article>", "div>")) == extract_article(p.html)
        for p in pages
    )


@pytest.mark.parametrize(
    "unfinished", ["<!-- note ", "<a href=", '<img alt="', "</p", "<?php "]
)
@pytest.mark.parametrize("times", [1, 100_001])
def test_unterminated_markup_is_dropped(unfinished, times):
    assert (
        main_text(f"<article><p>Rain &amp; 1 < 2. {unfinished * times}")
        == "Rain & 1 < 2."
    )


def test_truncated_page_preserves_trailing_text():
    assert main_text("<p>Fish &amp chips &amp") == "Fish & chips &"
    assert main_text("<p>1 <") == "1 <"
