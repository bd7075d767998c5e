"""Tests for main text extraction. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from insightmill.llm.line_blocks import (
    extract_main_text,
    extract_page_text,
    find_dense_spans,
)
from insightmill.sources.datasets import read_table
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows, make_df, explain_plan

FIRST_PARAGRAPH = "The river rose overnight and covered the lower meadows, where the sheep had grazed since the spring."
SECOND_PARAGRAPH = "By noon the water had turned, and the farmers walked the banks to count what the fences had caught."
READER_COMMENT = (
    "A reader remarks at length that the same thing happened before, and that nobody had listened then. "
    * 4
)
MENU = "".join(
    f'<li><a href="/{name}">{name} and more</a></li>'
    for name in ("Home", "News", "Sport", "Weather")
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{BODY}</article></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>{READER_COMMENT}</footer>""",
    "no hints at all": f"""<div><div>Site name</div><div><ul>{MENU}</ul></div></div><div><div>{BODY}</div></div>
        <div><div><ul>{MENU}</ul></div><div>All rights reserved.</div></div>""",
    "named boxes": f"""<div id="cookie-bar">{READER_COMMENT}</div><div class="page has-sidebar"><div class="text">{BODY}</div>
        <div class="sidebar_left">{READER_COMMENT}</div><div id="comments"><p>{READER_COMMENT}</p></div></div>""",
    "an advert inside": f"""<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class="ad"><div><div>Buy now</div></div></div>
        <p>Yes.</p><form><p>Join us</p><textarea></p>x</textarea></form><p>{SECOND_PARAGRAPH}</p></div>""",
    "comments as articles": f"""<article><header><h1><a href="/">Flood</a></h1></header><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}
        <section class="comments"><article><p>{READER_COMMENT}</p></article></section></article>""",
    "a table layout": f"<table><tr><td><ul>{MENU}</ul></td><td>{BODY}</td></tr></table>",
    "hidden parts": f"""<title>Site</title><script>a = "<p>{READER_COMMENT}</p>"</script><style>p > a {{}}</style>
        <!-- <p>{READER_COMMENT}</p> --><P hidden>{READER_COMMENT}</P>{BODY}<p style="display: none">{READER_COMMENT}</p>""",
    "meaningless names": f"""<div class="q1"><div class="q2">{READER_COMMENT}</div><div class="q3">{BODY}</div><div class="q4">
        {f'<div class="q5"><b>Name</b><p>{READER_COMMENT}</p></div>' * 9}</div><div class="q6"><p>{READER_COMMENT}</p></div></div>""",
    "a division for each paragraph": f"""<div><div class="top"><h1>Flood</h1></div><div><div class="t">{FIRST_PARAGRAPH}</div>
        <div class="t">Yes.</div><div class="adSlot">Buy</div><div class="t">{SECOND_PARAGRAPH}</div></div>
        <div>Imprint</div></div>""",
    "line breaks for paragraphs": f"""<table><tr><td>{MENU}</td><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br> <br/>Yes.<br><br>{SECOND_PARAGRAPH}
        </td><td><p>{READER_COMMENT}</p></td></tr></table>""",
    "sections and a table": f"""<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p><table><tr><td>Yes.</td></tr></table>
        </section><section><p>{SECOND_PARAGRAPH}</p></section></div><div><p>{READER_COMMENT}</p></div>""",
    "a form around the page": f"<form id='all'><ul>{MENU}</ul><div class='content'>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


MISLEADING_NAMES = {
    "a section of an article": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class="share">Share</div>
        <section id="related-work"><h2>Yes.</h2><div class="ad">Buy now</div><p>{SECOND_PARAGRAPH}</p></section></article>""",
    "one of a row of sections": f"""<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section id="social-effects"><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></section></div>""",
    "a wrapper around an article": f"""<div class="content-sidebar-wrap"><article>{BODY}</article>
        <div class="sidebar"><p>{READER_COMMENT * 9}</p></div></div><div><p>{READER_COMMENT}</p></div>""",
    "a wrapper around a division": f"""<div id="cookie-bar">{READER_COMMENT}</div><div class="content-sidebar-wrap">
        <div>{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</p></div></div><div>Imprint</div>""",
    "the article itself": f'<article class="sponsored">{BODY}</article><div id="comments">{READER_COMMENT}</div>',
    "a heading": f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2 id="social">Yes.</h2><p>{SECOND_PARAGRAPH}</p></article>',
    "code": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><pre><span class="hljs-comment">Yes</span><i class="comment">.</i>
        <div class="comment">{SECOND_PARAGRAPH}</div></pre></article>""",
    "a wrapper named for its layout": f'<div class="sidebar-right"><article>{BODY}</article></div>',
    "a paragraph": f'<div><h1>Flood</h1><p class="notice">{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>',
}


@pytest.mark.parametrize("layout", MISLEADING_NAMES)
def test_keeps_content_with_misleading_class_or_id(layout):
    assert (
        extract_page_text(f"<html><body>{MISLEADING_NAMES[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "text",
    ["Short.", FIRST_PARAGRAPH, READER_COMMENT * 9, f"<h1>Title</h1>{READER_COMMENT}"],
    ids=len,
)
@pytest.mark.parametrize(
    "name",
    [
        'id="comments"',
        'class="advertisement"',
        'class="cookie-notice"',
        "class=sidebar",
    ],
)
def test_removes_explicitly_named_boilerplate_of_any_length(container, name, text):
    assert (
        extract_page_text(
            f"<{container}>{BODY}<div {name}><p>{text}</p></div></{container}>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_links_within_content_bounds(container):
    title = '<h2><a href="/t">Flood</a></h2>'
    trailing_link = '<p><a href="/m">See the map of the meadows</a></p>'
    links = "".join(f'<li><a href="/{name}">{name}</a></li>' for name in "abc")
    page = f"<{container}>{title}<p>{FIRST_PARAGRAPH}</p><ul>{links}</ul><p>{SECOND_PARAGRAPH}</p>{trailing_link}</{container}><ul>{MENU}</ul>"
    assert extract_page_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *"abc",
        SECOND_PARAGRAPH,
        "See the map of the meadows",
    ]


def test_threshold_and_window_control_bounds_without_markup_hints():
    lines = [
        "Menu",
        "Log in",
        "Monday",
        "By a walker of the banks",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "a",
        "b",
        "Imprint",
    ]
    page = "<br><br>".join(
        f'<a href="/">{line}</a>' if len(line) == 1 else line for line in lines
    )
    expected_bounds = {
        (3, 1): (0, 9),
        (3, 80): (2, 9),
        (3, 200): (3, 9),
        (2, 80): (3, 6),
        (1, 80): (4, 6),
        (1, 20): (3, 6),
    }
    for (window, threshold), (start, stop) in expected_bounds.items():
        assert (
            extract_page_text(page, window, threshold).split("\n\n")
            == lines[start:stop]
        )


def test_breaks_score_ties_by_document_order():
    for first, second in (
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper()),
        (FIRST_PARAGRAPH.upper(), FIRST_PARAGRAPH),
    ):
        assert (
            extract_page_text(
                f'<div class="a"><p>{first}</p></div><div class="b"><p>{second}</p></div>'
            )
            == first
        )


def test_long_page_is_not_truncated():
    blocks = [f"{i} {FIRST_PARAGRAPH}" for i in range(20_000)]
    assert extract_page_text(
        f"<ul>{MENU}</ul><div><p>{'<p>'.join(blocks)}</div><ul>{MENU}</ul>"
    ) == "\n\n".join(blocks)


@pytest.mark.parametrize("wrapper", ["page", "content-sidebar-wrap"])
def test_prefers_short_article_over_long_boilerplate(wrapper):
    page = f'<div class="{wrapper}"><article><p>Yes.</p></article></div><div id="comments"><p>{READER_COMMENT * 9}</p></div>'
    assert extract_page_text(page) == "Yes."


@pytest.mark.parametrize(
    ("surge", "stretches"),
    [(1, [(1, 2), (5, 10), (14, 15)]), (80, [(5, 10)]), (1_000, [(5, 10)])],
)
def test_dense_spans_start_at_threshold_and_end_at_density_drop(surge, stretches):
    spans = find_dense_spans([0, 5, 0, 0, 0, 9, 90, 0, 0, 70, 0, 0, 0, 0, 1], 3, surge)
    assert [(span.start, span.stop) for span in spans] == stretches


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("bare words", "bare words"),
        (
            "<p> a\n\t b<br>c&nbsp;&amp;lt; &#233;&#x1F600; &lt;p&gt; </p>",
            "a b c &lt; é😀 <p>",
        ),
        ("<p>un<b>bro</b>ken <a href='x'>link</a> 1 < 2</p>", "unbroken link 1 < 2"),
        ('<p title="a > b">quoted</p>', "quoted"),
        ("<p>cut <b", "cut"),
        ("<p>open<script>never closed", "open"),
        ("</div></article><p>stray</b></p>", "stray"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        (f"<nav><ul>{MENU}</ul></nav><footer>{READER_COMMENT}</footer>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "<p",
                "</",
                "<a href=",
                '"',
                "'",
                "<!--",
                "&#",
                "<div>",
                "<li>",
                "x",
                " ",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "</b>", "<!--", '<p a="', "<", "<p>word</p>", "<p a b "]
)
def test_pathological_pages_parse_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start < 10


def test_extracts_text_for_every_row_without_shuffle(spark):
    rows = [
        (1, "u", BODY, 5),
        (1, "u", BODY, 5),
        (None, None, None, 5),
        (2, "v", "", None),
    ]
    pages = make_df(spark, "page_id bigint, url string, html string, text int", rows)
    result = extract_main_text(pages)
    assert_rows(
        result, [(1, "u", ARTICLE), (1, "u", ARTICLE), (None, None, ""), (2, "v", "")]
    )
    assert "Exchange" not in explain_plan(result)
    assert extract_main_text(pages.limit(0)).count() == 0


def reference_line_blocks(page: str, window: int, threshold: int) -> str:
    """Minimal line-block extractor. Assumes boilerplate is not nested and all other text is in the article."""
    page = re.sub(
        r'(?s)<(head|nav|aside|footer|form|script)\b.*?</\1>|<!--.*?-->|<div class=".*?</div>',
        "",
        page,
    )
    lines = list(
        filter(
            None,
            (
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", page)
            ),
        )
    )
    window_sums = [
        sum(len(line) + 80 for line in lines[start : start + window])
        for start in range(len(lines) + 1)
    ]
    start = next(
        i
        for i, total in enumerate(window_sums)
        if total >= min(threshold, max(window_sums))
    )
    return "\n\n".join(lines[start : window_sums.index(0, start)])


@pytest.mark.parametrize(("window", "surge"), [(3, 80), (1, 400), (2, 1_000_000)])
def test_sample_pages_match_reference_extractor(spark, data_dir, window, surge):
    pages = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, reference_line_blocks(page, window, surge))
        for page_id, url, page in pages
    ]
    assert_rows(
        extract_main_text(read_table(spark, data_dir, "pages"), window, surge), expected
    )
