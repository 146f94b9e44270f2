"""Test main text extraction on synthetic HTML pages."""

import html
import re

import pytest

from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.queries import page_texts
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows, read_stored_rows

FILLER_TEXT = "Plenty of words that are not the article. " * 20
BOILERPLATE_HTML = f"""<header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookieNotice">{FILLER_TEXT}</div><aside>{FILLER_TEXT}</aside><form><p>{FILLER_TEXT}</p></form>
    <section class="comments"><article class="comment-body"><p>{FILLER_TEXT}</p></article></section>
    <div><a href="/1">{FILLER_TEXT}</a></div><footer>{FILLER_TEXT}</footer>"""
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"&#233;&#xE9;&#{'9' * 5000};": "éé\N{REPLACEMENT CHARACTER}",
    "just &lt;text&gt; &amp;amp; a < b": "just <text> &amp; a < b",
    "<nav>Menu</nav><div class='ad'>Buy</div><article></article>": "",
    f"{BOILERPLATE_HTML}<div class=x><h1>Title</h1><p>One short line of text.": (
        "Title\n\nOne short line of text."
    ),
    "<article><p>a\n b&nbsp;<b>c</b>d<br>e<p title='1>2'>f<ul><li>g<li>h</ul>i</article>": (
        "a b cd e\n\nf\n\ng\n\nh\n\ni"
    ),
    "<title>T</title><SCRIPT>x='<p>no'</SCRIPT><!-- <p>no --><p>yes<style>p{}</style><p cla": "yes",
    "<article><header><h1>Title</h1><p>Posted today</p></header><div class=entry-content><p>Text"
    "<span class=ad>Buy</span>.</p><div class=share>Share</div><p hidden>no</p></div></article>": (
        "Title\n\nText."
    ),
    "<form><div class='page has-sidebar'><main><p>Inside</p></main></div></form>": "Inside",
    "<div class=post><h1>Title</h1><div class=body><p>"
    + "word " * 99
    + "</p></div></div>": ("Title\n\n" + " ".join(["word"] * 99)),
    "<div>Buy now</div><div><p>The text of the story itself</div>": "The text of the story itself",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>many</p>" * 30_000: "\n\n".join(["many"] * 30_000),
}


@pytest.fixture
def extract(spark):
    def run(rows):
        pages = documents(spark, rows, "page_id bigint, url string, html string")
        return extract_main_text(pages).select("page_id", "url", "text", "n_chars")

    return run


def test_extracts_text_without_host_consensus(extract):
    urls = [None, "not a url", *(f"http://{i}.example.com" for i in range(99))]
    rows = [(i, urls[i], page) for i, page in enumerate(SINGLE_PAGE_CASES)]
    rows += [(None, None, None)] * 2
    expected = [(*row[:2], SINGLE_PAGE_CASES[row[2]]) for row in rows]
    assert_same_rows(extract(rows), [(*row, len(row[2])) for row in expected])


def test_host_consensus_selects_article_over_longer_teaser(extract, no_broadcasts):
    def make_page(page_id, text):
        return f"<div class='k c-{page_id}'><p>{text}</p></div><div class=q>A teaser text</div>"

    rows = [
        (n, f"https://News.example.com/{n}", make_page(n, FILLER_TEXT))
        for n in range(3)
    ]
    rows += [
        (3, "http://news.example.com:80/3", make_page(3, "Brief")),
        (4, "//b.example", make_page(4, "Brief")),
    ]
    rows += [(5, "http://news.example.com/5", "<article>Another template</article>")]
    texts = dict(collect_rows(extract(rows).select("page_id", "text")))
    assert [texts[n] for n in (2, 3, 5)] == [
        FILLER_TEXT.strip(),
        "Brief",
        "Another template",
    ]
    assert "teaser" in texts[4]


def test_extracts_articles_from_stored_pages(spark, medium_dir):
    def parse_article(page):
        inner = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner)
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], parse_article(row["html"]))
        for row in read_stored_rows(medium_dir, "pages")
    ]
    assert_same_rows(page_texts(spark, medium_dir).select("page_id", "text"), expected)
