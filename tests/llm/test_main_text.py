"""All pages in this module are synthetic test data."""

import html
import re
import time

import pytest

from cartflow.llm import queries
from cartflow.llm.html_blocks import extract_block_features, parse_page
from cartflow.llm.main_text import fit_block_labeller
from tests.llm.samples import (
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import values

PAGE_SCHEMA = "page_id long, html string"
HEADLINE = "Tides turn early this year"
PARAGRAPHS = [
    " ".join(generate_text(seed, n_words).split())
    for seed, n_words in enumerate([70, 3, 45, 90, 20])
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in "Home News Sport Weather".split()
    )
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><b>Reader {seed}</b><p>{generate_text(seed, 100)}</p></div>"
    for seed in range(10, 14)
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Coast Post</h1><nav>{NAV_LINKS}</nav></header><main><article><header>
        <h1>{HEADLINE}</h1></header>{BODY}<aside><p>{generate_text(7)}</p></aside><footer>Filed under sea</footer></article>
        <section id="comments"><h2>Comments</h2>{READER_COMMENTS}</section></main><footer><p>{generate_text(8)}</p></footer>""",
    "class names": f"""<div class="cookieBanner"><p>{generate_text(7, 30)}</p><button>OK</button></div>
        <div class="wrap has-sidebar"><div id="menu">{NAV_LINKS}</div><div class="post"><h2>{HEADLINE}</h2>
        <div class="ad-slot">{generate_text(8, 12)}</div><div class="entry-content">{BODY}</div></div>
        <div class="comment-list">{READER_COMMENTS}</div><div class="sidebar"><p>{generate_text(9)}</p></div></div>""",
    "no cues": f"""<div class="a1">{NAV_LINKS}</div><div class="a2"><div class="a3"><h1>{HEADLINE}</h1>{BODY}</div>
        <div class="a4"><h3>Have your say</h3>{READER_COMMENTS}</div></div><div class="a5"><h3>More</h3>{NAV_LINKS}</div>
        <div class="a6">{generate_text(7, 15)}</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS}<td><h1>{HEADLINE}</h1>{BODY}</table><div>{generate_text(7, 8)} <a>Terms</a></div>""",
    "framed": f"""<table><tr><td>{NAV_LINKS}<tr><td><h1>{HEADLINE}</h1>{BODY}<td>{generate_text(7, 15)}
        <tr><td>{generate_text(8, 8)} <a>Terms</a></table>""",
    "one form": f"""<form><nav>{NAV_LINKS}</nav><div><h1>{HEADLINE}</h1>{BODY}</div>
        <footer>{generate_text(7, 9)}</footer></form>""",
    "bare": f"<h1>{HEADLINE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def extract(spark, medium_shop):
    labeller = fit_block_labeller(queries.read_table(spark, medium_shop, "pages"))

    def extract_articles(html_pages):
        pages_df = with_conflicting_columns(
            table(spark, PAGE_SCHEMA, enumerate(html_pages)), "text"
        )
        return [
            text for _, text in values(labeller.extract(pages_df), "page_id", "text")
        ]

    return extract_articles


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x41;\n c<p>d<b>e</b>f<br>g<br> <br>h",
            ["a &lt; b A c", "def g", "h"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes</P>',
            ["yes"],
        ),
        (
            "<div hidden><p>no</div>1 < 2<svg><text>no</text></svg><svg/> end</i></div><p",
            ["1 < 2 end"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "x &#" + "9" * 5000 + ";<script>never closed",
            ["x \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["references", "unseen", "broken", "implied ends", "unfinished"],
)
def test_parse_page_extracts_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<div>x", "<b>", "</b>", "<!--", '<a b="', "<a b='>", "<p><b>x", "&"],
)
def test_adversarial_markup_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    extract_block_features([parse_page(unit * 30_000)])
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("title", [f"{HEADLINE} - Post", ""])
def test_extracts_article_from_unseen_layouts(extract, title):
    actual = extract(f"<title>{title}</title>{layout}" for layout in LAYOUTS.values())
    assert dict(zip(LAYOUTS, actual)) == dict.fromkeys(
        LAYOUTS, "\n\n".join([HEADLINE, *PARAGRAPHS])
    )


def test_extract_handles_edge_case_and_very_long_pages(extract):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{BODY * 2000}</article><footer>The end</footer>"
    actual = extract(
        [
            None,
            "",
            "<html></html>",
            f"<nav>{NAV_LINKS}</nav>",
            "just &quot;text&quot;",
            long_page,
            long_page,
        ]
    )
    assert actual == [
        "",
        "",
        "",
        "",
        'just "text"',
        *["\n\n".join(PARAGRAPHS * 2000)] * 2,
    ]


def test_fit_block_labeller_handles_empty_input(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    assert (
        fit_block_labeller(pages_df, practice_pages=10).extract(pages_df).collect()
        == []
    )


def test_page_articles_match_reference_on_sample_pages(spark, medium_shop):
    expected = []
    for page in read_parquet_rows(medium_shop, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(queries.page_articles(spark, medium_shop)) == sorted(expected)
