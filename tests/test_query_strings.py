"""Tests for the classic Lucene-style query string syntax."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from entityforge.operators.query_strings import execute_query_strings
from entityforge.queries.usage import saved_query_strings, search_query_string
from entityforge.sources.tables import load_table
from tests.building import create_df, create_index

TITLES = dict(
    a="red fox", b="red hen", c="blue fox jumps over red", d="1999-04", e="and"
)
AUTHORS = {"a": "Vale", "b": "Fox", "d": "Vale"}

# Query string -> expected book IDs (one per character). The default field is the title.
CASES = {
    "red hen": "abc",
    "red AND fox": "ac",
    "red && fox || hen": "ac",
    "hen OR blue": "bc",
    "hen and blue": "bce",
    "+red -fox": "b",
    "red NOT fox": "b",
    "red AND !blue": "ab",
    "-fox": "",
    "*:* -red": "de",
    "author:fox": "b",
    "(hen OR blue) AND author:fox": "b",
    "author:(+vale +(title:red fox))": "a",
    "((((red))) -(fox AND (blue)))": "ab",
    'author:"vale" AND "red fox"': "a",
    '"fox red"~1': "",
    '"fox red"~2': "ac",
    '"blue jumps red"~2^3': "c",
    "j*s h?n": "bc",
    r"re\*": "",
    r"\(red\:hen\)": "abc",
    "fax~1": "ac",
    "rex~0": "",
    "jmups~": "c",
    "/h.n|blue/": "bc",
    "[blue TO fox]": "ac",
    "{blue TO hen}": "ac",
    "{Fox TO *]": "abc",
    "[* TO 2000}": "d",
    "+2000-04 -red": "d",
    '+... +"" +(, ;) hen': "b",
    "unknown:red": "",
    "...": "",
    "jumpz~0.8": "c",
    "fax~0.6": "ac",
    "fax~0.8": "",
    "+jxxxs~3": "c",
    "fax^2~1": "ac",
    '"red fox"^2~1': "a",
    '"fox red" ~2.9 ^ 2': "ac",
    "fox ^2": "ac",
    "fax ~1": "ac",
    "author :\N{IDEOGRAPHIC SPACE}fox": "b",
    "\\u0072ed": "abc",
    "\\u0072e*": "abc",
    "r*\\u002a": "",
    "hen - blue + !\tand": "bce",
    "*:(*) -fox-hen": "de",
}
MALFORMED_QUERIES = [None, "", " ", "(red", "red)", ") (", "()", '"red', "[a TO", "\\"]
MALFORMED_QUERIES += ["AND red", "red OR", "red +", "red^", "a:"]
MALFORMED_QUERIES += ["fax~1.5", "(red)~1", "[a TO b]~1", "red^2^3", "/[a/", "\\u00zz"]


def answers(spark, index, queries) -> tuple[dict, dict]:
    searches = create_df(
        spark, [(n, "title", text) for n, text in enumerate(queries)], "saved_searches"
    )
    statuses, scores = {}, defaultdict(dict)
    for row in execute_query_strings(index, searches).collect():
        statuses[queries[row.search_id]] = row.status
        if row.book_id:
            scores[queries[row.search_id]][row.book_id] = row.score
    return statuses, scores


@pytest.fixture(scope="module")
def answered(spark):
    scoring_queries = [
        "(red hen)",
        "(red hen)^2.5",
        "hen",
        "hen^4",
        '"red fox"',
        '+"red fox"',
    ]
    return answers(
        spark,
        create_index(spark, title=TITLES, author=AUTHORS),
        [*CASES, *MALFORMED_QUERIES, *scoring_queries],
    )


@pytest.mark.parametrize(("text", "books"), CASES.items())
def test_query_returns_expected_books(answered, text, books):
    statuses, scores = answered
    assert (statuses[text], set(scores[text])) == (
        "ok" if books else "no_hits",
        set(books),
    )


@pytest.mark.parametrize("text", MALFORMED_QUERIES)
def test_malformed_query_reports_syntax_error_without_failing_batch(answered, text):
    assert answered[0][text] == "syntax_error"


def test_scores_equal_plain_search_scores_times_boost(answered):
    scores = answered[1]
    assert scores["(red hen)"] == pytest.approx(scores["red hen"])
    assert scores['+"red fox"'] == pytest.approx(scores['"red fox"'])
    assert scores["hen^4"]["b"] == pytest.approx(4 * scores["hen"]["b"])
    assert scores["(red hen)^2.5"]["b"] == pytest.approx(2.5 * scores["red hen"]["b"])


@pytest.mark.parametrize(("text", "status"), [("fox", "ok"), ("+...", "no_hits")])
def test_batch_without_operator_clauses_succeeds(spark, text, status):
    assert answers(spark, create_index(spark, title=TITLES), [text])[0] == {
        text: status
    }


def test_random_nested_queries_match_set_operations(spark):
    rng = Random(3)
    books = {f"m.{number}": set(rng.choices("abcdef", k=3)) for number in range(40)}

    def generate_query(depth: int) -> tuple[str, set[str]]:
        if depth == 0 or rng.random() < 0.3:
            word = rng.choice("abcdefg")
            return word, {book_id for book_id, words in books.items() if word in words}
        clauses = [
            (rng.choice(["+", "-", "", ""]), *generate_query(depth - 1))
            for _ in range(3)
        ]
        must, should, must_not = (
            [ids for sign, _, ids in clauses if sign == op] for op in ("+", "", "-")
        )
        hits = set.intersection(*must) if must else set().union(*should)
        return (
            f"({' '.join(sign + text for sign, text, _ in clauses)})",
            hits.difference(*must_not),
        )

    expected = dict(generate_query(3) for _ in range(60))
    index = create_index(
        spark, title={book_id: " ".join(words) for book_id, words in books.items()}
    )
    _, scores = answers(spark, index, list(expected))
    assert {text: set(scores[text]) for text in expected} == expected


def test_request_counts_match_deduplicated_search_log(spark, samples):
    data_dir = str(samples / "sf0.001")
    top_rows = (
        search_query_string(spark, data_dir)
        .filter("coalesce(hit_rank, 1) = 1")
        .collect()
    )
    n_requests = load_table(spark, data_dir, "search_log").distinct().count()
    assert sum(row.n_requests for row in top_rows) == n_requests
    assert all((row.status == "ok") == (row.book_id is not None) for row in top_rows)


def test_nesting_depth_does_not_change_write_count_or_scores(spark, monkeypatch):
    index = create_index(spark, title=TITLES)
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )

    def get_write_count_and_scores(depth: int) -> tuple[int, dict]:
        writes.clear()
        (scores,) = answers(spark, index, ["(" * depth + "+red fox" + ")" * depth])[
            1
        ].values()
        return len(writes), scores

    assert get_write_count_and_scores(40) == get_write_count_and_scores(1)


def test_every_saved_query_string_gets_a_status(spark, samples):
    data_dir = str(samples / "sf0.001")
    top_rows = (
        saved_query_strings(spark, data_dir)
        .filter("coalesce(hit_rank, 1) = 1")
        .collect()
    )
    assert len(top_rows) == load_table(spark, data_dir, "query_strings").count()
    assert {row.status for row in top_rows} == {"ok", "no_hits", "syntax_error"}
