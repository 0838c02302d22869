"""Test main text extraction on synthetic pages in several layouts and on the dataset's pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boardflow.llm.html_extraction import extract_main_text, main_text, page_main_text
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_prose, stored_rows, table

ONE, TWO, THREE, OTHER = (
    " ".join(generate_prose(60, seed).split()) for seed in range(4)
)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Short.</p>"
EXPECTED_TEXT = f"Title\n{ONE}\n{TWO}\nShort."
LINKS = "".join(
    f'<li><a href="/{i}">Section number {i}, and more</a>' for i in range(30)
)
COMMENTS = f"<article><p>{OTHER}</p><p>{OTHER}</p></article>" * 8
TEASERS = (
    '<article><h2><a href="/next">Next</a></h2><p>What else happened this week, in short.</p></article>'
    * 2
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "named": f'<div id="cookieNotice">{OTHER}</div><div class="post">{ARTICLE}</div>'
    f"<div class=sidebar><p>{OTHER}</div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div>Buy now, pay later</div></div>"
    "<div>© us</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>© us</table>",
    "longer_comments": f'<div>{ARTICLE}</div><section id="comments">{COMMENTS}</section>',
    "titled_comments": f"<div>{ARTICLE}</div><div><h3>Comments (8)</h3>{COMMENTS}</div>",
    "wrapped_body": f"<div><h1>Title</h1><div><div><p>{ONE}<p>{TWO}<p>Short.</div></div></div>",
    "misnamed_wrapper": f'<form><div class="has-sidebar"><div>{ARTICLE}</div><aside>{OTHER}</aside></div></form>',
    "interrupted": f'<article><h1>Title</h1><p>{ONE}<div class="ad-slot">{OTHER}</div><ul>{LINKS}</ul><p>{TWO}'
    f'<form><p>Subscribe</p></form><p hidden>x<p style="display: none">y<p>Short.</article>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section><section>Short.</section>",
    "siblings": f"<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><p>Short.</p><div><ul>{LINKS}</ul></div></div>",
    "teasers": f"<div><div>{ARTICLE}</div></div><div>{TEASERS}</div>",
    "comment_list": f'<div>{ARTICLE}<ol class="commentlist"><li><p>{OTHER}</p></li></ol></div>',
    "line_breaks": f"<div><ul>{LINKS}</ul></div><div>Title<br>{ONE}<br><br>{TWO}<BR/>Short.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; 1 < 2", "a &lt; b éA 1 < 2"),
        (
            "<p> in<b>side</b>\n\t<a href='/?a>b'>a link</a>, and <i>more",
            "inside a link, and more",
        ),
        (
            '<script>t="</p><p>no"</script><style>p{}</style><p>yes<!-- <p>no --></p><!-- cut',
            "yes",
        ),
        ("<p><b>one<br><p>two</b></div></p>three", "one\ntwo\nthree"),
        (
            "<article><ul><li>one<li>two</ul><blockquote>three</blockquote></article>",
            "one\ntwo\nthree",
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    ],
    ids=range(8),
)
def test_converts_markup_to_text_blocks(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="share-prices">Share prices</h2>', "Share prices"),
        (
            '<h2 class="section-header"><span id="Cookies">Cookies</span></h2>',
            "Cookies",
        ),
        (
            "<section><header><h2>Method</h2></header><p>Stir.</section>",
            "Method\nStir.",
        ),
        ('<table><tr class="header"><th>Year<tr><td>1999</table>', "Year\n1999"),
        (
            '<pre><code>x = 1 <span class="token comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
    ],
    ids=["anchor", "inner_anchor", "section_header", "table_header", "code_comment"],
)
def test_preserves_article_elements_named_like_boilerplate(part, text):
    assert (
        main_text(f"<article>{ARTICLE}{part}</article><footer>{OTHER}</footer>")
        == f"{EXPECTED_TEXT}\n{text}"
    )


@given(
    st.lists(
        st.sampled_from([*'<>/pa"= ', "li", "td", "<div>", "<article>", "</", "<!--"])
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_extracts_complete_articles_from_dataset(spark, medium_data):
    expected = []
    for page_id, url, page in stored_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    result_df = page_main_text(spark, medium_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        "<p>😀",
        "<p>😀",
        "<div>" * 20_000 + "deep",
        f"<p>{THREE}" * 5000,
    ]
    pages_df = table(
        spark, [(None, page) for page in pages], "page_id long, html string"
    ).withColumn("Text", lit(1))
    texts = ["", "", "😀", "😀", "deep", "\n".join([THREE] * 5000)]
    assert_same_rows(
        extract_main_text(pages_df).select("text", "n_chars"),
        [(text, len(text)) for text in texts],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
