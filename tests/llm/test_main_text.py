"""Test main-text extraction on synthetic pages and on sample pages with known article text."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import PAGES, make_dataframe, get_executed_plan
from tests.support.tables import assert_same_rows, read_table_rows
from tidyroll.llm.queries import html_main_text
from tidyroll.llm.web.main_text import composite_density, extract_main_text, main_text

PARAGRAPHS = [
    f"Paragraph {number} tells " + "a long and winding story " * 6 + "to its end."
    for number in range(4)
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEXT = "\n".join(PARAGRAPHS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Another page {number}</a>' for number in range(8)
    )
    + "</ul>"
)
LONG_COMMENT_HTML = "<p>" + "I disagree with every word of this. " * 40 + "</p>"
HTML_FRAGMENTS = (
    "<p>|</p>|<a href=x>|</a>|<div>|</div>|<li>|<td>|<tr>|<nav>|<svg>|</svg>|<b>|</b>|<br/>|<h1>|<article>|<header>"
    "|</body>|<script>|<!--|<![|<?|<|>|&|&#x110000;|&#xD800;|word| "
).split("|")

CASES = {
    "no hints at all": (
        f"<div>{LINK_LIST_HTML}</div><div><div>{BODY}</div><div>{LINK_LIST_HTML}</div></div><div>All rights kept.</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINK_LIST_HTML}<td>{'<br><br>'.join(PARAGRAPHS)}<tr><td>Small print</table>",
        TEXT,
    ),
    "headline beside the text": (
        f"{LINK_LIST_HTML}<h1>Title</h1><div>{BODY}</div>",
        f"Title\n{TEXT}",
    ),
    "text in two blocks": (
        f"{LINK_LIST_HTML}<div>{BODY}</div>{LINK_LIST_HTML}<div>{BODY}</div>",
        f"{TEXT}\n{TEXT}",
    ),
    "a long and a short block": (
        f"{LINK_LIST_HTML}<div>{BODY * 3}</div>{LINK_LIST_HTML}<div>{BODY}</div>",
        "\n".join([TEXT] * 4),
    ),
    "text beside the article": (
        f"{LINK_LIST_HTML}<article>{BODY * 2}</article><div>{BODY}</div>",
        "\n".join([TEXT] * 3),
    ),
    "bare text beside the article": (
        f"{LINK_LIST_HTML}<article>{BODY}</article>{PARAGRAPHS[0]}",
        f"{TEXT}\n{PARAGRAPHS[0]}",
    ),
    "two further blocks in one wrapper": (
        f"{LINK_LIST_HTML}<main>{BODY * 3}</main>{LINK_LIST_HTML}<div><div>{BODY}</div><div>{BODY}</div></div>",
        "\n".join([TEXT] * 5),
    ),
    "a long and a short section": (
        f"{LINK_LIST_HTML}<section>{BODY}</section><section><p>End.</section>",
        f"{TEXT}\nEnd.",
    ),
    "unmarked notice and comments": (
        f"<div>This site stores small files on your device.</div>{LINK_LIST_HTML}<div><h1>Title</h1>{BODY}</div><div>"
        + '<div><a href="/user">Someone</a><p>I read this twice and I still disagree with it.</p></div>'
        * 6,
        f"Title\n{TEXT}",
    ),
    "a short article among unmarked blocks": (
        f"<div>Welcome to our site and all of its pages.</div><div><h1>Title</h1><p>{PARAGRAPHS[0]}</div>"
        "<div>Nothing on this site may be copied without our written consent, so please ask us first.</div>",
        f"Title\n{PARAGRAPHS[0]}",
    ),
    "comments longer than the article": (
        f'<article><p>Brief.</p></article><div id="userComments">{LONG_COMMENT_HTML * 5}</div>',
        "Brief.",
    ),
    "furniture inside the article": (
        f'<article><header><h1>Title</h1><p>By someone</p></header><div class="ad-slot">Buy now</div>{BODY}'
        f"<aside>{LONG_COMMENT_HTML}</aside><form><label>Mail</label></form>{LINK_LIST_HTML}<p hidden>No</p><p>End.</p></article>",
        f"Title\n{TEXT}\nEnd.",
    ),
    "a wrapper with a misleading name": (
        f'<form><div class="has-sidebar"><h1>Title</h1>{BODY}</div></form>',
        f"Title\n{TEXT}",
    ),
    "a wrapper named after its layout": (
        f'<div class="sidebar-left"><h1>Title</h1>{BODY}</div>',
        f"Title\n{TEXT}",
    ),
    "classes that only describe the article": (
        f'{LINK_LIST_HTML}<article class="category-social tag-ads has-comments"><h2>Title</h2>{BODY}</article>'
        f'<ol class="commentlist"><li>{LONG_COMMENT_HTML}</ol>',
        f"Title\n{TEXT}",
    ),
    "the site's header and the post's": (
        f'<div class="site-header"><h1>A site</h1>{LINK_LIST_HTML}</div><div><div class="entry-header"><h1>Title</h1>'
        f'<p>By someone</p></div><div class="entry-content">{BODY}</div></div>',
        f"Title\n{TEXT}",
    ),
    "lists, tables and quotations": (
        f"<main>{BODY}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
        "<blockquote>e</blockquote><pre>f\n g</pre></main>",
        f"{TEXT}\na\nb\nc\nd\ne\nf g",
    ),
    "inline markup": (
        '<p>un<b>bro</b>ken, <a href="/x">linked</a>\n\t &lt;p&gt; &amp;amp; caf&eacute; &#128512;',
        "unbroken, linked <p> &amp; café 😀",
    ),
    "unclosed and stray tags": (
        "<article><p><b>one<br><p>two</i></div></p></p>three",
        "one\ntwo\nthree",
    ),
    "scripts and comments": (
        '<title>T</title><script>a="</p><p>"</script><!-- <p>x --><![what]><p>kept<style>p{}</style>',
        "kept",
    ),
    "cut inside a tag": ('<p>kept</p><a href="/cut', "kept"),
    "no markup": ("AT&T: 1 < 2", "AT&T: 1 < 2"),
    "only furniture": (f"<nav>{LINK_LIST_HTML}</nav><footer>Small print</footer>", ""),
    "deep nesting": ("<div><span>" * 20_000 + "deep", "deep"),
}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_layout(name):
    page, expected = CASES[name]
    assert main_text(page) == expected


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.25) == pytest.approx(
        50 * math.log(10 * 2) / math.log(base)
    )
    no_links, some_links, only_links = (
        composite_density(200, 4, *links, 0.25) for links in [(0, 0), (20, 2), (200, 4)]
    )
    assert no_links > some_links > only_links


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text.encode() or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_extracts_text_from_edge_case_rows(spark):
    long_text = "\n".join([PARAGRAPHS[0]] * 10_000)
    cases = [(1, "u", None, ""), (2, None, "", ""), *[(None, "u", "<p>😀", "😀")] * 2]
    cases += [(3, "u", long_text.replace("\n", "<p>"), long_text)]
    result_df = extract_main_text(
        make_dataframe(spark, [case[:3] for case in cases], PAGES)
    )
    expected = [
        {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        for page_id, url, _, text in cases
    ]
    assert_same_rows(result_df, expected)
    assert extract_main_text(make_dataframe(spark, [], PAGES)).collect() == []


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        {"page_id": page["page_id"], "text": extract_article_text(page["html"])}
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        html_main_text(spark, sample_dir).select("page_id", "text"), expected
    )
    assert "Exchange" not in get_executed_plan(
        extract_main_text(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    )
