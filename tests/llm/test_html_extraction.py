"""Tests for main text extraction across page layouts. All pages and their comments are synthetic."""

import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duetally.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    find_dense_regions,
)
from tests.llm.corpus import LONG_TEXT, prose
from tests.support import make_df, sorted_tuples

BLOCKS = ["Title", "Hi.", prose(1, 90), prose(2, 40), "No.", prose(3, 70), "End."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ASIDE = f"<p>{prose('aside', 50)}</p>"

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"<header>Site</header><nav><ul>{MENU}</ul></nav><main><article>{ARTICLE}</article>"
    f"<section id=comments><article>{ASIDE * 9}</article></section></main>"
    f"<aside>{ASIDE * 9}</aside><footer>&copy; Site</footer>",
    "named by class": f"<body class=has-sidebar><div class='cookie-notice'>{ASIDE}</div>"
    f"<div class='with-sidebar'><div class=story>{ARTICLE}</div>"
    f"<div id=rightSidebar>{ASIDE * 9}</div></div>",
    "unnamed": f"<div class=a><ul>{MENU}</ul></div><div class=b>Buy now!</div>"
    f"<div class=c>{ARTICLE}</div><div class=d>{ASIDE}</div><div class=e>Contact us</div>",
    "nothing but divs": f"<div><ul>{MENU}</ul></div><div>Buy now!</div><div>{ARTICLE}</div>"
    "<div>Contact us</div>",
    "table": f"<table><tr><td class=l><ul>{MENU}</ul><td class=m>{ARTICLE}<td class=r>{ASIDE}",
    "wrapped blocks": "".join(
        f"<div class=row><div><p>{block}</div></div>" for block in BLOCKS
    ),
    "breaks": f"<div class=post>{'<br> <br/>'.join(BLOCKS)}</div><div class=z>Thanks</div>",
    "inside a form": f"<form><input name=q><label>Find</label><main>{ARTICLE}</main></form>",
    "no main in a form": f"<body><form><div id=content>{ARTICLE}</div></form><form>Log in</form>",
    "category in its class": f"<div class='post category-social'>{ARTICLE}</div>",
    "sidebar's wrapper": f"<div class=content-sidebar-wrap><div>{ARTICLE}</div>"
    f"<div class=sidebar-second>{ASIDE * 3}</div></div><div>Contact us</div>",
    "wrapper named like furniture": f"<div class=sidebar-left><div>{ARTICLE}</div></div>",
    "teaser": f"<div>{ARTICLE}</div><article><p>{prose('teaser', 7)}</article>",
    "form inside": ARTICLE.replace("<p>No.", f"<form>{ASIDE}</form><p>No."),
    "advert inside": ARTICLE.replace(
        "<p>No.", "<div><div class=ad-slot>Sale</div></div><p>No."
    ),
    "article header": f"<article><header><h1>Title</h1><p>By A. Writer</header>{ARTICLE[14:]}"
    "<footer>Filed under tests</footer></article>",
    "hidden": f"{ARTICLE}<p hidden>a</p><div style='display: none'>b</div><noscript>c</noscript>",
    "code and comments": '<!DOCTYPE html><title>Site</title><style>p{}</style><script>x="</p>a"'
    f"</SCRIPT ><!-- <p>b</p> --><img alt='c > d'>{ARTICLE}<script>never closed <p>e",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_including_short_blocks(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&#33;\n\t&eacute;&nbsp;&#x4e2d; </p>", "a &lt; b! é 中"),
        ("<p>un<b>brok</b>en<br>line &lt;i&gt; 1 < 2", "unbroken line <i> 1 < 2"),
        ("<p><b>one<br><p>two</b></i></div>three", "one\n\ntwo\n\nthree"),
        (f"<div>{prose(0, 30)}</div><article>Short text.</article>", "Short text."),
        ("<article><h1><a href=/>Linked</a></h1><p>Text</article>", "Linked\n\nText"),
        (f"<nav>{MENU}</nav><div class=ad>Sale</div>", ""),
        (f"<ul>{MENU}</ul>", ""),
    ],
)
def test_extracts_block_text(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "part",
    [
        "<section id=social-history><p>{}</section>",
        "<section id=related-work><p>{}</section>",
        "<section id=navigation><p>{}</section>",
        "<h2 id=binary-search>{}</h2>",
        "<h2 id=side-effects>{}</h2>",
        "<h2 id=cookies>{}</h2>",
        "<p><span class=hljs-comment>{}</span>",
        "<pre><span class='token comment'>{}</span></pre>",
        "<section><header><h2>{}</h2><p>Two minutes to read</header></section>",
        "<p>{}<div class=related-posts><header><h2>More</h2></header></div>",
        "<p>{}<div class=share-buttons>Share</div><section id=comments>First!</section>",
    ],
)
def test_boilerplate_keyword_in_id_or_class_does_not_drop_article_content(part):
    page = f"<article>{ARTICLE}{part.format('Kept.')}</article>"
    assert extract_page_text(page).split("\n\n") == [*BLOCKS, "Kept."]


def test_link_list_does_not_truncate_article():
    sources = "<ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul>"
    page = f"<ul>{MENU}</ul><article>{ARTICLE}{sources}<p>Last words.</article>"
    assert extract_page_text(page).split("\n\n") == [
        *BLOCKS,
        "One",
        "Two",
        "Last words.",
    ]


@pytest.mark.parametrize("words", [2, 150])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><p>{long}</p>{links}<p>{short}</p></main>",
        "<main><div class=a><div>{short}</div></div><div class=b><div>{long}</div></div></main>",
        "<div class=post><p>{long}</p>{links}<p>{short}</p></div>",
        "<div><p>{short}</p>{links}<p>{long}</p></div>",
        "<div><p>{long}</p><div class=a><div class=b><p>{short}</div></div></div>",
        "<div id=content><div class=a>{long}</div><div class=b>{short}</div></div>",
        "<div><div class=a><p>{long}</div><div class=b><p>{short}</div></div>",
        "<div class=lead>{short}</div><div class=body><p>{long}</div>",
        "<div class=post><div class=a>{short}</div><div class=b><div><p>{long}</div></div></div>",
    ],
)
def test_split_article_keeps_shorter_part(layout, words):
    parts = {"long": prose("long", 300), "short": prose("short", words)}
    article = layout.format(links=f"<ul>{MENU}</ul>", **parts)
    page = f"<ul>{MENU}</ul>{article}<div class=other><p>{prose('other', 150)}</div>"
    assert extract_page_text(page).split("\n\n") == sorted(
        parts.values(), key=article.index
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div class=a><p>{}</div><div class=b><p>{}</div><div class=c>Buy now!</div></div>",
        f"<body><p>{{}}<ul>{MENU}</ul><p>{{}}<ul>{MENU}</ul><p>Contact us",
        f"<div class=row><p>{{}}</div><ul>{MENU}</ul><div class=row><p>{{}}</div>",
    ],
)
def test_keeps_dense_region_next_to_largest_without_semantic_hints(layout):
    parts = [prose("short", 150), prose("long", 300)]
    assert extract_page_text(layout.format(*parts)).split("\n\n") == parts


def test_text_density_finds_sample_articles_without_semantic_hints(small):
    pages = pq.read_table(f"{small}/pages.parquet")["html"].to_pylist()
    hint_tags = re.compile("<(/?)(?:nav|article|footer|div)[^>]*>")
    matches = [
        extract_page_text(hint_tags.sub(r"<\1div>", page)) == extract_page_text(page)
        for page in pages
    ]
    assert sum(matches) >= 0.95 * len(pages)


def test_dense_region_boundaries():
    lengths = [9, 0, 0, 3, 0, 200, 150, 0, 4, 0, 0, 20, 0, 0, 90]
    assert list(find_dense_regions(lengths)) == [slice(3, 9), slice(14, 15)]
    assert list(find_dense_regions([])) == []


@given(st.lists(st.sampled_from([0, 0, 0, 1, 9, 40, 200])))
@settings(max_examples=300, deadline=None, database=None)
def test_dense_regions_match_brute_force(lengths):
    def peak_density(start: int, stop: int) -> int:
        return max((sum(lengths[i : i + 2]) for i in range(start, stop)), default=0)

    mask = "".join("x" if length else " " for length in lengths)
    runs = [match.span() for match in re.finditer("x( ?x)*", mask)]
    expected = [
        slice(*run)
        for run in runs
        if 4 * peak_density(*run) >= peak_density(0, len(lengths))
    ]
    assert list(find_dense_regions(lengths)) == expected


@given(
    st.lists(
        st.sampled_from("< > / = \" ' & # x p a div nav script !-- article br".split())
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(tokens):
    text = extract_page_text("".join(tokens))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "unit", ["<", "<a b='", "<div>x", "<!--", "</b>", "<script ", "<p a", "9"]
)
def test_pathological_html_takes_linear_time(unit):
    start = time.process_time()
    extract_page_text("&#" + unit * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>{line}" for line in LONG_TEXT.split("\n"))
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>\U0001f600"),
        (3, "<p>\U0001f600"),
        (None, long_page),
    ]
    schema = "page_id long, html string, text int, n_chars string"
    long_text = LONG_TEXT.replace("\n", "\n\n")
    assert sorted_tuples(
        extract_main_text(make_df(spark, schema, rows)).drop("html")
    ) == [
        (1, "", 0),
        (2, "", 0),
        *[(3, "\U0001f600", 1)] * 2,
        (None, long_text, len(long_text)),
    ]
    assert extract_main_text(make_df(spark, schema, [])).collect() == []
