"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from draftlens.llm import queries
from draftlens.llm.dom import parse_page
from draftlens.llm.extraction import (
    extract_main_text,
    build_weakly_labelled_pages,
    train_extractor,
)
from draftlens.llm.layouts import typeset
from draftlens.llm.recipe import read_table
from tests.llm.corpora import make_prose, with_clashing_columns

STORY = [
    "A headline",
    make_prose(70, 1),
    "Short one.",
    make_prose(90, 2),
    make_prose(40, 3),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in STORY[1:])
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
PAGE_LAYOUTS = {
    "landmarks": f"""<header><h1>The Site</h1>{MENU}</header>
        <main><article><header><h1>{STORY[0]}</h1></header>
        {BODY}<footer>Filed under things.</footer></article><section id=comments><h2>2 comments</h2>
        <article><p>{make_prose(150, 4)}</article><article><p>{make_prose(150, 5)}</article></section></main>
        <aside><p>{make_prose(50, 6)}</aside><footer>{make_prose(20, 7)}</footer>""",
    "class names": f"""<div id=cookieBanner><p>{make_prose(25, 4)}<button>OK</button></div>
        <div class=navbar>{MENU}</div><div class="page has-sidebar"><div class=entry><h1>{STORY[0]}</h1>
        <div class="ad-slot">{make_prose(9, 5)}</div>{BODY}<form><p>Join our list today.<input></form></div>
        <div class=sidebar>{make_prose(60, 6)}</div></div>""",
    "bare divisions": f"""<div>{MENU}</div><div><div><h1>{STORY[0]}</h1>{BODY}</div>
        <div><h3>More</h3>{MENU}</div></div><div>&copy; 2026 Someone</div>""",
    "tables in a form": f"""<form><table><tr><td>{MENU}<td><h1>{STORY[0]}</h1>{BODY}</table>
        <div class=footer>{make_prose(12, 4)}</div></form>""",
    "table rows": f"""<table><tr><td colspan=2>The Site<tr><td>{MENU}<td><h1>{STORY[0]}</h1>{BODY}
        <tr><td>&copy; Someone</table>""",
    "nested comments": f"""<div class=with-sidebar><article><h2><a href=x>{STORY[0]}</a></h2>{BODY}
        <section><article><p>{make_prose(400, 4)}</article></section></article></div>""",
    "two headers": f"""<div class=site-header><h1>The Site</h1><p>{make_prose(8, 4)}</div>
        <div class=post><header><h1>{STORY[0]}</h1></header>{BODY}<div role=alert>{make_prose(20, 5)}</div>""",
    "more than the article in main": f"""<main><div>{make_prose(14, 4)}</div><article><h1>{STORY[0]}</h1>{BODY}
        </article><section><h2>Readers</h2><div><p>{make_prose(40, 5)}</div></section></main>""",
}


@pytest.fixture(scope="module")
def model(spark, season):
    return train_extractor(
        build_weakly_labelled_pages(read_table(spark, season, "pages"))
    )


def extract(spark, model, pages):
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    return [row.text for row in extract_main_text(pages_df, model).collect()]


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, model, design):
    assert extract(spark, model, [PAGE_LAYOUTS[design]])[0].split("\n") == STORY


def test_extracts_article_from_every_crawled_page(spark, large_season):
    expected = []
    for page in pq.read_table(f"{large_season}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_main_text(spark, large_season).collect()) == sorted(
        expected
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages, expected_texts = zip(*(typeset([], seed) for seed in range(10_000, 10_300)))
    correct_chars = extracted_chars = expected_chars = 0
    for text, expected in zip(extract(spark, model, pages), expected_texts):
        correct_chars += sum(
            len(line) + 1 for line in text.splitlines() if line in expected.splitlines()
        )
        extracted_chars = extracted_chars + len(text) + 1
        expected_chars = expected_chars + len(expected) + 1
    assert (
        correct_chars / extracted_chars > 0.97 and correct_chars / expected_chars > 0.97
    )


def test_training_labels_determine_extracted_blocks(spark):
    pages = [
        (f"<h2>{make_prose(8, n)}</h2><p>{make_prose(8, n + 99)}</p>", make_prose(8, n))
        for n in range(1, 40)
    ]
    model = train_extractor(
        spark.createDataFrame([*pages, (None, None)] * 2, "html string, text string")
    )
    assert extract(spark, model, ["<h2>Only this one.</h2><p>Never that one.</p>"]) == [
        "Only this one."
    ]


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark, model):
    paragraphs = [make_prose(30, seed) for seed in range(5_000)]
    long_page = "<article>" + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    nested_page = "<div>" * 5_000 + f"<article><p>{STORY[1]}"
    pages = [None, "", f"<nav>{MENU}</nav>", STORY[1], STORY[1], nested_page, long_page]
    assert extract(spark, model, pages) == [
        "",
        "",
        "",
        *[STORY[1]] * 3,
        "\n".join(paragraphs),
    ]


def test_replaces_invalid_utf8_bytes(spark, model):
    payload = f"<article><p>{STORY[1]} Un café noir.".encode("latin-1")
    extracted_df = extract_main_text(
        spark.createDataFrame([(payload,)], "html binary"), model
    )
    assert extracted_df.first().text == f"{STORY[1]} Un caf\ufffd noir."


def test_handles_clashing_columns(spark, model):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(BODY,)], "html string"), "TEXT", "lot", "seed"
    )
    assert extract_main_text(pages_df, model).collect() == [
        (BODY, *["extra"] * 3, "\n".join(STORY[1:]))
    ]
    assert build_weakly_labelled_pages(pages_df, filler_pages=3).count() == 3


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a &amp;amp;\n <b>b</b>c&#233;&nbsp;d<br>e<p>f", ["a &amp; bcé d e", "f"]),
        (
            "<title>t</title><script>x = '</p><p>'</SCRIPT><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<a title='1 > 0' href=x>1 < 2</a></div>&lt;p&gt;", ["1 < 2<p>"]),
        (
            "a<div>b<p hidden>c</p><span style='display: none'>d</span></div>e<svg><text>f</svg>",
            [*"abe"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table><p class=",
            [*"abcde"],
        ),
    ],
)
def test_parses_malformed_markup_into_blocks(markup, blocks):
    assert parse_page(markup)[1] == blocks


def test_decodes_character_references_of_any_length():
    references = [
        "9" * 5_000,
        "0" * 5_000 + "65",
        "0" * 5_000,
        "x" + "f" * 5_000,
        "1114109",
        "11141090",
    ]
    markup = "".join(f"&#{code_point};" for code_point in references)
    assert parse_page(markup)[1] == ["\ufffdA\ufffd\ufffd\U0010fffd\ufffd"]


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", "<a b='", '<a b="x>', "<b></i>", "<script>", "&", "<"]
)
def test_parses_adversarial_markup_in_linear_time(fragment):
    start_time = time.process_time()
    parse_page(fragment * 100_000)
    assert time.process_time() - start_time < 10
