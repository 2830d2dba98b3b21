"""Tests for main-text extraction on synthetic and sample HTML pages."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.html_text import (
    find_dense_regions,
    extract_main_text,
    extract_article_text,
)
from creditloom.llm.jobs import page_texts, read_corpus_table
from creditloom.session import create_local_dataframe
from tests.llm.corpus import (
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

BLOCKS = ["The headline", generate_text(1, 90), "Short.", generate_text(2, 70), "End."]
OPENING = f"<h1>{BLOCKS[0]}</h1>\n<p>{BLOCKS[1]}<p>{BLOCKS[2]}</p>"
CLOSING = f"<p>{BLOCKS[3]}</p><ul><li>{BLOCKS[4]}</ul>"
LINKS = "".join(f'<li><a href="/{index}">Section {index}</a>' for index in range(8))
ADVERT = f'<div class="inlineAd slot"><div>{generate_text(3, 40)}</div></div>'
COMMENTS = "".join(
    f"<article><p>{generate_text(seed, 120)}</p></article>" for seed in range(4, 9)
)
FRAGMENTS = '< > </ <p> </p> <div <nav> </div> <li> <main> <!-- = " & &#55296; <script x'.split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article class="comments-open">
        {OPENING}{ADVERT * 4}<ul>{LINKS}</ul><div><div><div>{CLOSING}</div></div></div><footer>Tags</footer></article>
        <section id="comments">{COMMENTS}</section></main><aside>{generate_text(9, 200)}</aside><footer>Legal</footer>""",
    "named boxes": f"""<div id="header">Site</div><div class="page has-sidebar"><div class="cookie-notice">
        {generate_text(9, 60)}</div><div>{OPENING}{ADVERT}{CLOSING}</div><div class="comment-list">{COMMENTS}</div></div>
        <form><label>Your name</label><textarea><p>{generate_text(10, 60)}</textarea></form>""",
    "nameless boxes": f"""<div><div>Site</div><ul>{LINKS}</ul></div><div>{generate_text(9, 20)}</div>
        <div>{OPENING}{CLOSING}</div><div><div>{generate_text(10, 70)}</div><div>{generate_text(11, 70)}</div></div>
        <div>{generate_text(12, 30)}</div>""",
    "interrupted by links": f"<ul>{LINKS}</ul><div>{OPENING}<div><ul>{LINKS}</ul></div>{CLOSING}</div><div>Legal</div>",
    "a box per block": "".join(
        f"<div><div><div>{block}</div></div></div><div></div>" for block in BLOCKS
    )
    + LINKS,
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{OPENING}{CLOSING}<tr><td class=footer>Legal</table>",
    "wrapped in a form": f"<form><ul>{LINKS}</ul><main>{OPENING}<p hidden>Secret<p style='display: none'>No{CLOSING}",
    "a form around everything": f"""<form id="page"><nav>{LINKS}</nav><div>{OPENING}{ADVERT}{CLOSING}</div>
        <div class="cookie-notice">{generate_text(9, 60)}</div></form>""",
    "wrappers named after their neighbours": f"""<div class="menu-push"><div class="sidebar-left"><article>{OPENING}
        {CLOSING}</article><div class="comments">{COMMENTS}</div><div class="sidebar">{generate_text(9, 200)}</div>""",
    "an article with a misleading name": f"<nav>{LINKS}</nav><article class='social-news'>{OPENING}{CLOSING}</article>",
    "teasers with headlines": f"""<article>{OPENING}{CLOSING}</article>
        <div class="related"><article><h1>Other</h1><p>{generate_text(9, 300)}<p>{generate_text(10, 300)}</article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Title</title><style>p{}</style><script>let a = "</p><p>no";</script></head>'
    assert extract_article_text(
        f"{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        f'<div id="header"><h1>Site</h1><p>{generate_text(1, 40)}</div><div class="comments">{COMMENTS}</div>',
        f"<header><h1>Site</h1><p>{generate_text(1, 40)}<p>{generate_text(2, 40)}</header>",
        "<form><h1>Sign in</h1><p>Name<p>Password</form>",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_article_text(page) == ""


def test_dense_regions_span_from_density_rise_to_next_drop():
    weights = [9, 0, 0, 0, 5, 80, 0, 0, 70, 4, 0, 0, 0, 20, 0, 0, 0, 60]
    assert [sum(weights[region]) for region in find_dense_regions(weights, 3, 50)] == [
        159,
        60,
    ]
    assert [sum(weights[region]) for region in find_dense_regions(weights, 2, 500)] == [
        85
    ]


def test_handles_entities_whitespace_and_inline_markup():
    page = '<P title="a > b"> Caf&eacute;&nbsp;&amp;\n\t<b>bo</b>ld <a href=x>link</a> &lt;p&gt; 1 < 2'
    page += "<br>&#x1F600;<br> <br>next"
    assert extract_article_text(page) == "Café & bold link <p> 1 < 2 😀\n\nnext"


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_returns_trimmed_text(fragments):
    text = extract_article_text(" ".join(fragments))
    assert text.encode().decode() == text.strip()


@pytest.mark.parametrize(
    "part", ["<div>", "</b>", '<a b="', "<!--", "<script ", "<", "<p>a</p>", "9"]
)
def test_parses_very_long_pages(part):
    assert extract_article_text("<p>kept</p>&#" + part * 100_000).startswith("kept")


def test_handles_null_empty_and_duplicate_pages_with_extra_columns(spark):
    pages = [
        (0, None),
        (1, ""),
        (2, "<nav>menu</nav>"),
        (None, "plain"),
        (None, "plain"),
    ]
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, pages, "page_id long, html string"), "text"
    )
    assert [
        row["text"]
        for row in collect_sorted_records(extract_main_text(pages_df), "page_id")
    ] == ["", "", "", "plain", "plain"]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark):
    data_dir = get_sample_data_dir("sf0.1")
    pages = collect_sorted_records(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    for row, page in zip(
        collect_sorted_records(page_texts(spark, data_dir), "page_id"),
        pages,
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
