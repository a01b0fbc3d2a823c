"""Tests for URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import pytest

from entityforge.llm.queries import URL_RULES
from entityforge.llm.url_filter import classify_pages
from tests.building import create_df
from tests.llm.corpora import with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, action string"


def canonical(target_url: str) -> str:
    return f'<LINK href="{target_url}" REL="Canonical">'


# Maps each URL to its expected (host, path, rule, verdict).
RULE_CASES = {
    "http://WWW.Example.NET/en/a?b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "https://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "https://a.org/fr/x://b.net/": ("a.org", "/fr/x://b.net/", "org/fr/", "allow"),
    "https://planet/": ("planet", "/", None, "allow"),
    "https://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
    "example.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

# Maps each URL to its HTML and expected verdict.
ALIAS_CASES = {
    "http://mirror.test/1": (canonical("http://spam.net/1"), "block"),
    "http://mirror.test/a/2": (canonical("../1#top"), "block"),
    "http://jump.test/": (
        "<meta http-equiv=refresh content=\"0; URL='//spam.net/2'\">",
        "block",
    ),
    "http://long.test/": (
        "<p>text</p>" * 200_000 + canonical("https://spam.net/3"),
        "block",
    ),
    "http://short.test/0?utm_source=x": (None, "block"),
    "http://user@spam.net.:80": ("", "block"),
    "http://both.test/": (
        canonical("http://spam.net/4") + canonical("http://a.org/fr/"),
        "allow",
    ),
    "http://spam.net/4": ("", "block"),
    "http://a.org/fr/": ("", "allow"),
    "http://quote.test/": (f"<!-- {canonical('http://spam.net/1')} -->", "allow"),
    "http://code.test/": (
        f"<script>'{canonical('http://spam.net/1')}'</script>",
        "allow",
    ),
    "http://spam.net/5": (
        canonical("about:blank") + canonical("http://[broken"),
        "block",
    ),
    "http://blank.test/": (canonical("about:blank") + "<link rel=canonical>", "allow"),
}


@pytest.fixture(scope="module")
def judged(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("test", None, "block"),
        ("test", "/", "ban"),
    ]
    conflicting_rules = [("tie.test", "/", "block"), ("TIE.test", "/", "allow")]
    pages = [(url, None) for url in RULE_CASES] + [
        (url, page[0]) for url, page in ALIAS_CASES.items()
    ]
    redirects = [
        (f"http://short.test/{i}", f"http://short.test/{i + 1}") for i in range(100)
    ]
    redirects += [
        ("http://short.test/100", "http://spam.net/6"),
        (None, "http://spam.net/6"),
    ]
    duplicated_pages = [(page_id, *page) for page_id, page in enumerate(pages)] * 2
    rows = classify_pages(
        with_clashing_columns(create_df(spark, duplicated_pages, PAGES_SCHEMA)),
        create_df(
            spark,
            [*URL_RULES, *URL_RULES, *invalid_rules, *conflicting_rules],
            RULES_SCHEMA,
        ),
        create_df(spark, redirects, "source string, target string"),
    ).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(pages)
    return {pages[row.page_id][0]: row for row in rows}


@pytest.mark.parametrize("url", RULE_CASES)
def test_longest_matching_rule_takes_precedence(judged, url):
    assert judged[url][1:5] == RULE_CASES[url]


@pytest.mark.parametrize("url", ALIAS_CASES)
def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(judged, url):
    assert judged[url].verdict == ALIAS_CASES[url][1]


def test_inherited_block_reports_rule_and_alias_count(judged):
    row = judged["http://short.test/0?utm_source=x"]
    assert (row.rule, row.inherited_rule, row.n_aliases) == (None, "net/", 103)


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    pages_df = create_df(spark, [(None, "http://a.net/", "")], PAGES_SCHEMA)
    rules_df = create_df(spark, URL_RULES, RULES_SCHEMA)
    assert classify_pages(pages_df.limit(0), rules_df).isEmpty()
    assert [
        row.verdict for row in classify_pages(pages_df, rules_df.limit(0)).collect()
    ] == ["allow"]
