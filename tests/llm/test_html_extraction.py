"""Tests for HTML main-text extraction. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barriometer.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import sort_rows, table

ONE = "The first paragraph is long enough to count, and has a comma or two, as prose tends to have them."
SECOND_PARAGRAPH = "A second paragraph goes on, at some length, about the same matter as the first one did before it."
USER_COMMENTS_HTML = (
    "<p>Great post, thanks, really, truly, though I must say, at length, that I disagree, in part.</p>"
    * 9
)
NAV_MENU_HTML = (
    "<ul>"
    + "<li><a href='/x'>A rather long, wordy, link to somewhere else entirely</a></li>"
    * 12
    + "</ul>"
)
COMMENT_SECTION_HTML = "<h2>Comments</h2><div>x</div>"
HTML_FRAGMENTS = "<p>|</p>|<a href=x>|</a>|<li>|<article>|</div>|<div>|<h1>|<header>|x|&|<|<br>| ".split(
    "|"
)

PAGES = {
    "semantic tags": (
        f"<head><title>T</title><script>var p='</p>'</script><style>p{{}}</style></head><header>Site</header>"
        f"<nav>{NAV_MENU_HTML}</nav><article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}<aside>Box</aside>"
        f"<div class='ad-slot'>Buy</div><form><p>Sign up</p></form><p>{SECOND_PARAGRAPH}</article><footer>{ONE}</footer>",
        ["Title", ONE, SECOND_PARAGRAPH],
    ),
    "no names at all": (
        f"<div>{NAV_MENU_HTML}</div><div><p>{ONE}</p><p>Short.</p></div><div>© me</div>",
        [ONE, "Short."],
    ),
    "comments longer than the article": (
        f"<div class=post><p>{ONE}</p></div><section id='userComments'><article>{USER_COMMENTS_HTML}</article></section>",
        [ONE],
    ),
    "an article in sibling boxes": (
        f"<h1>Title</h1><div class=part><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p></div><div>{NAV_MENU_HTML}</div><div class=part><p>End</div>",
        ["Title", ONE, SECOND_PARAGRAPH, "End"],
    ),
    "sections, lists and tables": (
        f"<article><h2>Head</h2><section><p>{ONE}<p>{SECOND_PARAGRAPH}</section><ul><li>a<li>b</ul>{NAV_MENU_HTML}"
        "<table><tr><td>c<td>d<tr><td>e</table>tail</article>",
        ["Head", ONE, SECOND_PARAGRAPH, *"abcde", "tail"],
    ),
    "a page inside a form": (
        f"<form><div class='left-sidebar'><h1>Title</h1><p>{ONE}</div></form>",
        ["Title", ONE],
    ),
    "a tiny article": (
        f"<div class='ad'>{ONE}</div><article><h1>A.</h1><p><b>A.<br></article>",
        ["A.", "A."],
    ),
    "inline markup and references": (
        "<article><p title='a>b'> x<b>y</b>\n &amp;lt;<br>&#233;&#x20AC; <!-- <p>no --> 1 < 2 <i hidden>no</i>",
        ["xy &lt; é€ 1 < 2"],
    ),
    "a cut-off page": (
        f"<article><b><p>{ONE[:9]}</b>{ONE[9:]}</span><p>{SECOND_PARAGRAPH}<a href='",
        [ONE, SECOND_PARAGRAPH],
    ),
    "nothing but furniture": (
        f"<nav>{NAV_MENU_HTML}</nav><div class='cookie-notice'>{ONE}</div><article> </article>",
        [],
    ),
    "plain text": ("just words", ["just words"]),
    "comments known only by their heading": (
        f"<div><h1>Title</h1><p>{ONE}</p></div><div><div><h3>18 Comments</h3></div>{f'<div>{USER_COMMENTS_HTML}</div>' * 2}</div>",
        ["Title", ONE],
    ),
    "teasers inside the article": (
        f"<article><p>{ONE}<h2>Related stories</h2><div><h3>Else</h3>{USER_COMMENTS_HTML}</div><h2>On</h2><p>{SECOND_PARAGRAPH}</article>",
        [ONE, "On", SECOND_PARAGRAPH],
    ),
    "a section about comments": (
        f"<article><p>{ONE}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</article>",
        [ONE, "Comments", SECOND_PARAGRAPH],
    ),
    "bare text that ends in such a heading": (
        f"<div>{ONE}<h3>Replies</h3></div><div>None</div>",
        [ONE, "Replies"],
    ),
    "comments marked by microdata": (
        f"<div itemprop=articleBody><p>{ONE}</div><div itemprop=comment>{USER_COMMENTS_HTML}</div>",
        [ONE],
    ),
    "a list and a quotation between two parts": (
        f"<div>Home</div><div class=text><p>{ONE}<p>{SECOND_PARAGRAPH}</div><ul><li>a<li>b</ul><blockquote><p>So</blockquote>"
        f"<div class=text><p>{SECOND_PARAGRAPH}</div><div>© me</div>",
        [ONE, SECOND_PARAGRAPH, "a", "b", "So", SECOND_PARAGRAPH],
    ),
    "a headline in a box of its own": (
        f"<div><h1>Title</h1><span>By someone</span></div><div class=story><p>{ONE}<p>{SECOND_PARAGRAPH}</div>",
        ["Title", ONE, SECOND_PARAGRAPH],
    ),
    "the name of the site above a headline": (
        f"<div><h1>Site</h1></div><div class=story><h2>Title</h2><p>{ONE}</div>",
        ["Title", ONE],
    ),
    "a layout named after its sidebar": (
        f"<div class=content-sidebar-wrap><article><h2>Title</h2><p>{ONE}<p>{SECOND_PARAGRAPH}</article>"
        f"<div class=sidebar><p>{SECOND_PARAGRAPH}</div></div>",
        ["Title", ONE, SECOND_PARAGRAPH],
    ),
    "a sidebar of long teasers": (
        f"<article><p>{ONE}</article><div class=sidebar><article>{USER_COMMENTS_HTML}</article></div>",
        [ONE],
    ),
}


@pytest.mark.parametrize("source, blocks", PAGES.values(), ids=PAGES)
def test_extracts_article_text(source, blocks):
    assert main_text(source) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>",
        "</p>",
        "<a x='",
        "<!--",
        "<",
        "&#9",
        "9",
        "<p>a, b",
        COMMENT_SECTION_HTML,
    ],
)
def test_parses_repetitive_markup_in_linear_time(piece):
    assert ONE in main_text(f"<article><p>{ONE}</p>&#{piece * 40_000}")


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_extraction_preserves_rows_and_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"<p>{ONE}"),
        (None, f"<p>{ONE}"),
        (3, f"<p>{SECOND_PARAGRAPH}" * 5000),
    ]
    pages = table(spark, rows, ("page_id", "html"))
    result = extract_main_text(pages)
    assert result.columns == [*pages.columns, "text"]
    expected = [
        (1, ""),
        (2, ""),
        (None, ONE),
        (None, ONE),
        (3, "\n\n".join([SECOND_PARAGRAPH] * 5000)),
    ]
    assert sort_rows(result.select("page_id", "text").collect()) == sort_rows(expected)
