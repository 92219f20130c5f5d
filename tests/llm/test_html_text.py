"""Tests that extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.html_text import extract_article, extract_main_text
from ledgerloom.operators.literals import create_literal_df
from tests.rows import collect_tuples

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, and by morning the bridge was closed."
SECOND_PARAGRAPH = "Engineers expect it to reopen on Friday, once the piers, decks and cables are inspected."
COMMENT_TEXT = (
    "Well, honestly, I think, and always have, that bridges, all of them, are overrated. "
    * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOTH = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, the {n}th, to read</a>' for n in range(30)
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>Home</nav><main><article><header><h1>Flood</h1>"
        f"</header>{BODY}<aside>{COMMENT_TEXT}</aside><footer>Tags</footer></article></main>",
        f"Flood {BOTH}",
    ),
    "class names": (
        f'<div class="page has-sidebar"><div id="cookieNotice"><p>{COMMENT_TEXT}</div><div class="post">'
        f'<p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy</div><p>{SECOND_PARAGRAPH}</div><div id="sidebar">{COMMENT_TEXT}</div></div>',
        BOTH,
    ),
    "a wrapper that is named like furniture": (
        f'<div class="sidebar-layout"><div class="post"><div class="post-header"><h2>Flood</h2>'
        f'</div>{BODY}</div><div class="sidebar"><p>{COMMENT_TEXT}</div></div>',
        f"Flood {BOTH}",
    ),
    "a title beside the body": (
        f'<div class="story"><div><h1>Flood</h1></div><div class="story-body">{BODY}</div></div>',
        f"Flood {BOTH}",
    ),
    "loose lines around the article": (
        f'<body><p>We use cookies.</p><div id="content">{BODY}</div><p>Printed in Lyon.</p></body>',
        BOTH,
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Printed in Lyon.</div>",
        BOTH,
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Printed in Lyon.</table>",
        BOTH,
    ),
    "comments longer than the article": (
        f'<article>{BODY}</article><section id="comments"><article><p>{COMMENT_TEXT}</article></section>',
        BOTH,
    ),
    "an article in several containers": (
        f'<div class="part">{BODY}</div><div class="promo">{COMMENT_TEXT}</div>'
        f'<div class="part"><p>The end.</div><div>{LINKS}</div>',
        f"{BOTH} The end.",
    ),
    "sections, lists and tables": (
        f"<article><section>{BODY}</section><section><h2>Facts</h2><ul><li>One<li>Two</ul>"
        f"<table><tr><td>1<td>2</table><pre>a\n  b</pre></section><ul>{LINKS}</ul></article>",
        f"{BOTH} Facts One Two 1 2 a b",
    ),
    "a page inside a form": (
        f'<form><div id="content">{BODY}</div></form><form><p>{COMMENT_TEXT}<button>Go</button></form>',
        BOTH,
    ),
    "inline markup and references": (
        "<article><p> A<b>B</b> &amp;lt; &#233;&nbsp;\n<a href=x>link</a><!-- no -->.</article>",
        "AB &lt; é link.",
    ),
    "what is never shown": (
        f'<title>Tab</title><article>{BODY}<script>x = "</p>"</script><style>p {{}}</style>'
        f'<p hidden>{COMMENT_TEXT}<p style="display: none">{COMMENT_TEXT}</article>',
        BOTH,
    ),
    "broken markup": (
        f"</div><![x]><article><p><b>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</i><a href='",
        BOTH,
    ),
    "a tie": ("<article><p>First</p></article><main><p>Other</p></main>", "First"),
    "plain text": ("Just words", "Just words"),
    "only furniture": (
        f"<nav>{LINKS}</nav><article></article><footer>{COMMENT_TEXT}</footer>",
        "",
    ),
    "great depth": ("<div>" * 20_000 + BODY, BOTH),
    "great length": (f"<article>{BODY * 10_000}</article>", " ".join([BOTH] * 10_000)),
}


@pytest.mark.parametrize("kind", PAGES)
def test_extracts_article_text(kind):
    page, expected = PAGES[kind]
    assert extract_article(page) == expected


def test_job_extracts_text_of_each_article_element(spark, sample_source):
    expected = []
    for page_id, url, page in collect_tuples(Corpus(spark, sample_source).pages):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(jobs.page_texts(spark, sample_source)) == expected


def test_handles_null_empty_and_duplicate_pages_and_empty_input(spark):
    rows = [(None, "kept"), ("", "kept"), (BODY, "kept"), (BODY, "kept")]
    pages_df = create_literal_df(spark, rows, "html string, text string")
    extracted_df = pages_df.select(extract_main_text("html").alias("article"), "text")
    assert collect_tuples(extracted_df) == [("", "kept")] * 2 + [(BOTH, "kept")] * 2
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
