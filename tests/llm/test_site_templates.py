"""Tests for main text extraction on synthetic pages."""

from __future__ import annotations

from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entityforge.llm.html_outline import read_outline
from entityforge.llm.site_templates import extract_main_text
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Maps each HTML page to the content blocks expected from its markup alone.
MARKUP_CASES = {
    "plain &amp; a < b &#x41;&copy": ["plain & a < b A©"],
    "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x": ["x"],
    "<p> a\n\t<b>b</b>c&nbsp; <p>d<br>e<br> <br>f<hr>g": ["a bc", "d e", "f", "g"],
    "<p title='a > b'>&lt;p&gt;</div></p>b<ul><li>c<li>d</ul>": ["<p>", "b", "c", "d"],
    "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f": ["a"],
    "<div class='cookieNotice'>c</div><div hidden>h</div><div class='shadow'>a</div>": [
        "a"
    ],
    "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>it</a>": [
        "See it"
    ],
    "x<article><header><h1>t</h1></header>a<div class=ad>b</div>c</article>y": [
        "t",
        "a",
        "c",
    ],
    "<article>a<button>b</button><span class=ad><span>c</span>d</span>e</article>": [
        "ae"
    ],
    "<article>a</article><section id=comments><article>long comment</article></section>": [
        "a"
    ],
    "<body class=has-sidebar><form><main><h2 id=cookies>a</h2></main>b</form>": ["a"],
    "<pre>x <span class=comment># y</span></pre><p>cut off <a href='": [
        "x # y",
        "cut off",
    ],
    "<html class=nav-fixed><body class='page sidebar-left'><p>a": ["a"],
    "<form><nav>n</nav><h2>t</h2><p>story</p></form>": ["t", "story"],
    "<div class=content-sidebar-wrap><article><h2>t</h2>story</article><aside>s": [
        "t",
        "story",
    ],
    "<div class=sidebar><h2>t</h2>long list</div>a": ["a"],
    "<article></article><div class=sidebar><h2>t</h2>long list</div>": [],
    "<div class=comments><h2>t</h2>long comment</div>": [],
    "<article class='post comments-open'>a<div class=comments>c</div></article>": ["a"],
    "<div><h1>t</h1>story</div><article><a href=/b>Next</a></article>": ["t", "story"],
    "<article><h1>t</h1>long story</article><article><h2>u</h2>teaser": [
        "t",
        "long story",
    ],
    "<article><h2>t</h2>a</article><article><h2>u</h2>b</article>": [
        "t",
        "a",
        "u",
        "b",
    ],
    "<main><h1>t</h1><article>a</article>b</main>": ["t", "a"],
}


def content(html: str) -> list[str]:
    return list(compress(*read_outline(html)[:2]))


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = create_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


@pytest.mark.parametrize(("html", "blocks"), MARKUP_CASES.items())
def test_separates_content_from_boilerplate_using_markup(html, blocks):
    assert content(html) == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;a1", *"<p </p <li <nav <b <!-- <script".split()])
    )
)
def test_arbitrary_markup_parses_to_normalized_nonempty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != "" for block in content("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a ", '<a b="', "<!--", "<script ", "<", "9"]
)
def test_long_malformed_markup_parses_in_subquadratic_time(piece):
    assert content("<p>first</p>&#" + piece * 100_000)[0] == "first"


def test_removes_unmarked_boilerplate_only_from_hosts_that_repeat_it(spark):
    def build_page(index: int) -> str:
        body = f"<div><h1>Title {index}</h1><p>{generate_text(index, 30)}</p><p>Tell a friend</p></div>"
        return f"<div id=x{index}>Welcome</div>{body}<div>Offer {index % 2}</div>"

    pages = [(f"http://{'aA'[i % 2]}.test/{i}", build_page(i)) for i in range(8)]
    articles = [f"Title {i}\n\n{generate_text(i, 30)}" for i in range(8)]
    full_text = f"Welcome\n\n{articles[0]}\n\nTell a friend\n\nOffer 0"
    other_pages = [
        ("http://b.test/", build_page(0)),
        (None, build_page(0)),
        ("http://a.test/", "<div>Welcome"),
    ]
    assert extract_texts(spark, pages + other_pages) == [
        *articles,
        full_text,
        full_text,
        "",
    ]


def test_preserves_duplicate_articles_and_frequently_quoted_paragraphs(spark):
    articles = [["Copied", generate_text(0, 20)]] * 50
    articles += [
        [generate_text(seed, 20), *["Often quoted"] * (seed % 3 == 0)]
        for seed in range(1, 31)
    ]
    pages = [
        (f"http://a.test/{i}", f"<div>Advert {i}</div><article><p>{'<p>'.join(blocks)}")
        for i, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n\n".join(blocks) for blocks in articles]


def test_returns_one_row_per_input_for_null_duplicate_and_long_pages(spark):
    long_page = (1, "http://a.test/", "<p>word" * 100_000)
    pages_df = create_df(
        spark,
        [long_page, long_page, (2, "", ""), (3, "http://a.test/", None), (None,) * 3],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(with_clashing_columns(pages_df)).selectExpr(
        "page_id", "length(text)"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 599_998),
        (1, 599_998),
        (2, 0),
        (3, 0),
        (None, 0),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
