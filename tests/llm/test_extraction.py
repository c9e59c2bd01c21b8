"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leashline.llm.corpus import SCHEMAS, read_corpus
from leashline.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    train_token_weights,
)
from leashline.llm.html_tokens import LINK_WORDS, WORDS
from leashline.llm.queries import page_texts
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import assert_extra_columns_preserved, with_conflicting_columns

FIRST_PARAGRAPH = "The first paragraph tells at some length how the dog was walked through the park on a wet morning."
SECOND_PARAGRAPH = "The second one adds that it came home tired, ate all of its food and slept until the evening."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li><li><a href='/c'>Contact</a></li></ul>"
COMMENTS_HTML = "<p>" + "What a lovely story that was. " * 20 + "</p>"
HTML_FRAGMENTS = [
    *"<>/=\"' x&",
    "<p",
    "</p>",
    "<!--",
    "<article>",
    "<nav>",
    "</nav>",
    "<script>",
    "<li>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<aside>{COMMENTS_HTML}</aside><section id='comments'><article>{COMMENTS_HTML}</article></section></main>"
    "<footer>All rights reserved</footer>",
    "classes": f"<body class='has-sidebar'><div class='cookieNotice'>{COMMENTS_HTML}</div><div id='header'>Our site</div>"
    f"<div class='post'>{BODY_HTML}</div><div class='comment-list'>{COMMENTS_HTML}</div><div role='contentinfo'>Imprint</div>",
    "no hints": f"<div>{MENU_HTML}</div><div>Buy now</div><div>{BODY_HTML}</div><div>{MENU_HTML}</div><div>Small print</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<td>{MENU_HTML}</table>",
    "divs as paragraphs": f"<div>{MENU_HTML}</div><div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>",
    "furniture inside": f"<article><p>{FIRST_PARAGRAPH}<div class='ad'><div>{MENU_HTML * 9}{COMMENTS_HTML}</div></div><script>'<p>x'</script>"
    f"<form>Subscribe <input value='a>b'></form><p hidden>no</p><!-- <p>no</p> --><p>{SECOND_PARAGRAPH}</article>{COMMENTS_HTML}",
    "wrapped in a form": f"<form><nav>{MENU_HTML}<div class='sidebar-left'><main>{BODY_HTML}</main></div></form>",
    "undeclared menu inside": f"<article><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}<div><a>Like</a> | <a>Mail</a></div><p>{SECOND_PARAGRAPH}</p></article>",
    "cut off": f"<HTML><TITLE>a <b> title</TITLE></div><ARTICLE><P><B>{FIRST_PARAGRAPH}<BR><P>{SECOND_PARAGRAPH}<a href='x",
}


def extract_article_with_regex(page_html: str) -> str:
    parts = re.split(
        r"</?(?:h1|p|br)>",
        page_html.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
    )
    return "\n".join(
        " ".join(html.unescape(part).split()) for part in parts if part.strip()
    )


@pytest.fixture(scope="module")
def weights(spark, sample_corpus):
    return train_token_weights(
        label_by_markup(
            read_corpus(spark, sample_corpus, "pages").where("page_id % 2 = 0")
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end, score = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:end]) == score == max(sums)


def test_extracted_articles_match_regex_reference(spark, sample_corpus):
    pages = read_corpus(spark, sample_corpus, "pages").collect()
    expected = [
        (page_id, url, text := extract_article_with_regex(page_html), len(text))
        for page_id, url, page_html in pages
    ]
    assert_same_rows(page_texts(spark, sample_corpus).collect(), expected)


def test_learned_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == (token_type in (WORDS, LINK_WORDS))
        for (_, token_type), weight in weights.learned.items()
    )
    assert weights.learned["unmarked", "li"] < -1 < weights.learned["unmarked", "p"]


def test_extracts_held_out_articles_without_semantic_markup(
    spark, sample_corpus, weights
):
    scores = []
    for page in (
        read_corpus(spark, sample_corpus, "pages").where("page_id % 2 = 1").collect()
    ):
        unmarked_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page.html
        )
        actual, expected = (
            set(text.split("\n"))
            for text in (
                weights.main_text(unmarked_html),
                extract_article_with_regex(page.html),
            )
        )
        scores.append(
            sum(map(len, actual & expected)) / sum(map(len, actual | expected))
        )
    assert np.mean(scores) > 0.9


def test_manual_labels_change_extracted_text(spark):
    page = f"<div>{BODY_HTML}</div><blockquote>Short quote</blockquote>"
    labels = [
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nShort quote",
    ]
    for label in labels:
        rows = [(page, label)] * 100 + [(None, "x"), (page, None)]
        labelled_pages = create_local_table(
            spark, rows, "html string, main_text string"
        )
        assert train_token_weights(labelled_pages).main_text(page) == label


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_across_layouts(weights, layout):
    assert (
        weights.main_text(LAYOUTS[layout])
        == TokenWeights({}).main_text(LAYOUTS[layout])
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_wrapper_with_title_and_most_words_is_not_boilerplate(weights):
    page_html = f"<div class='sidebar-layout'><h1><a href='/'>A walk in the rain</a></h1>{BODY_HTML}<nav>{MENU_HTML}</nav></div>"
    assert weights.main_text(page_html).endswith(
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_block_elements(weights):
    page_html = """<article><header><h1> A &amp;\n B </h1></header><p><a href=/x>Link</a> to un<i>broken</i>
        1 < 2&nbsp;&#233; &#x41; &lt;p&gt; &#0000000066;</p> <p> </p><ul><li>one<li>two</ul></article>"""
    assert (
        weights.main_text(page_html)
        == "A & B\nLink to unbroken 1 < 2 é A <p> B\none\ntwo"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(weights, fragments):
    assert all(
        line == " ".join(line.split())
        for line in weights.main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, weights):
    long_html = "<article>" + "<div><b>many words here" * 50_000 + "&#" + "9" * 5_000
    html_inputs = [
        None,
        "",
        "<nav>menu</nav>",
        f"<article></article>{COMMENTS_HTML}",
        *["no markup at all"] * 2,
        long_html,
    ]
    pages = create_local_table(
        spark, [(None, None, page_html) for page_html in html_inputs], SCHEMAS["pages"]
    )
    result = extract_main_text(
        with_conflicting_columns(pages, "text", "n_chars"), weights
    )
    assert_extra_columns_preserved(result)
    expected = [
        "",
        "",
        "",
        "",
        *html_inputs[4:6],
        "\n".join(["many words here"] * 50_000) + "\ufffd",
    ]
    assert result.select("text", "n_chars").collect() == [
        (text, len(text)) for text in expected
    ]
    assert "Exchange" not in physical_plan(result)
