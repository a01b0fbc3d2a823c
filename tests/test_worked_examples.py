"""Tests comparing query results on a small synthetic book catalog with hand-computed values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import log, log2

import pytest

from entityforge import vocabulary as v
from entityforge.operators.graph import pagerank
from entityforge.queries import catalog, clauses, graph, search, triples, usage
from tests.building import create_df, link_triple, collect_sorted_rows, text
from tests.odd_tables import START

XSD_YEAR = "http://std.example/2001/XMLSchema#gYear"
ISBN = "9780000000002"


def publication_triple(book_id: str, date: str) -> tuple:
    return (book_id, v.FIRST_PUBLISHED, date, v.LITERAL, None, XSD_YEAR)


def request(
    request_id: int, user_id: int | None, query_text: str, opened_book_id: str | None
) -> tuple:
    return (request_id, user_id, START, START, v.NAME, query_text, opened_book_id)


TABLES = {
    "triples": [
        link_triple("m.b1", v.TYPE, v.BOOK),
        *[text("m.b1", v.NAME, "Red fox")] * 2,
        text("m.b1", v.NAME, "Fuchs", "de"),
        text("m.b1", v.ALIAS, "The fox"),
        link_triple("m.b1", v.BOOK_AUTHOR, "m.a1"),
        link_triple("m.b1", v.BOOK_GENRE, "m.g2"),
        link_triple("m.b1", v.BOOK_EDITIONS, "m.e1"),
        publication_triple("m.b1", "1955"),
        link_triple("m.b2", v.TYPE, v.BOOK),
        text("m.b2", v.NAME, "Hen", "en-GB"),
        text("m.b2", v.DESCRIPTION, "By no book.author"),
        link_triple("m.b2", v.BOOK_AUTHOR, "m.old"),
        link_triple("m.b2", v.BOOK_GENRE, "m.g1"),
        publication_triple("m.b2", "1961-02-30"),
        link_triple("m.a1", v.TYPE, v.AUTHOR),
        text("m.a1", v.NAME, "Martha Vale"),
        link_triple("m.a1", v.WORKS_WRITTEN, "m.b2"),
        link_triple("m.a1", v.INFLUENCED_BY, "m.lost"),
        link_triple("m.old", v.REPLACED_BY, "m.a1"),
        link_triple("m.e1", v.TYPE, v.EDITION),
        link_triple("m.e1", v.EDITION_OF, "m.b1"),
        text("m.e1", v.ISBN13, "978-0000000002", None),
        text("m.e1", v.ISBN13, "9780000000003", None),
        *(link_triple(genre, v.TYPE, v.GENRE) for genre in ("m.g1", "m.g2")),
        link_triple("m.g2", v.GENRE_PARENT, "m.g1"),
    ],
    "name_patterns": [(1, "f.x$", "^Mar"), (2, "Hen", "vale")],
    "field_values": [
        ("a", v.NAME, 0, "Red fox"),
        *[("a", v.NAME, 1, "red")] * 2,
        ("b", v.NAME, 0, "Fox, red"),
        ("c", v.NAME, 0, "fog"),
        *((book_id, v.BOOK_GENRE, 0, "Tales") for book_id in "abc"),
        ("a", v.BOOK_AUTHOR, 0, "Vale"),
        ("a", v.DESCRIPTION, 0, "sea"),
        ("b", v.DESCRIPTION, 0, "sea"),
        ("c", v.DESCRIPTION, 0, "war"),
    ],
    "saved_searches": [
        (1, v.NAME, "RED"),
        (2, v.NAME, '"red fox"'),
        (3, v.NAME, "fog hen"),
    ],
    "search_clauses": [(1, 1, "must", "near", v.NAME, "red", "fox", 2, None)],
    "relevance_labels": [
        (1, 1, "a", 1),
        (2, 1, "b", 3),
        (3, 1, "b", 2),
        (4, 1, "c", 0),
    ],
    "search_log": [
        *[request(1, 7, "Hen!", "a")] * 2,
        request(2, None, "hen", "x"),
        request(3, 7, '"fog red"', "a"),
        request(4, 8, "fog", None),
    ],
}

# BM25 IDF for terms in two titles ("red", "fox") and in one title ("fog").
# The three titles have 3, 2 and 1 terms, so the average field length is 2.
IN_TWO = log(1 + 1.5 / 2.5)
IN_ONE = log(1 + 2.5 / 1.5)
# The labeled books rank a, b, c with relevance gains 1, 2.5 and 0; the ideal order is b, a, c.
DCG = 1 + 2.5 / log2(3)

# Each case is (query, filter expression, expected rows).
CASES = [
    (triples.triple_dedupe, "n_copies > 1", [(*text("m.b1", v.NAME, "Red fox"), 2)]),
    (
        triples.typed_dates,
        "true",
        [
            ("m.b1", v.FIRST_PUBLISHED, "1955", XSD_YEAR, "year", 1955, None, None),
            (
                "m.b2",
                v.FIRST_PUBLISHED,
                "1961-02-30",
                XSD_YEAR,
                "invalid",
                None,
                None,
                None,
            ),
        ],
    ),
    (
        triples.english_labels,
        "true",
        [
            ("m.a1", "Martha Vale", 1, ["en"]),
            ("m.b1", "Red fox", 1, ["de", "en"]),
            ("m.b2", None, 0, ["en-GB"]),
        ],
    ),
    (
        triples.property_value_lists,
        "n_values > 1",
        [
            ("m.b1", v.NAME, 0, ["Fuchs", "Red fox"], 2),
            ("m.e1", v.ISBN13, 0, ["978-0000000002", "9780000000003"], 2),
        ],
    ),
    (triples.dangling_references, "true", [(v.INFLUENCED_BY, "m.lost", 1, "m.a1")]),
    (
        triples.inverse_link_audit,
        "true",
        [
            ("authorship", "m.b1", "m.a1", "backward"),
            ("authorship", "m.b2", "m.a1", "forward"),
            ("authorship", "m.b2", "m.old", "backward"),
        ],
    ),
    (
        triples.isbn_validation,
        "true",
        [
            ("m.e1", "978-0000000002", ISBN, "valid", 1),
            ("m.e1", "9780000000003", "9780000000003", "bad_check_digit", 1),
        ],
    ),
    (
        triples.type_property_profile,
        f"entity_type = '{v.BOOK}' AND predicate IN ('{v.NAME}', '{v.ALIAS}')",
        [(v.BOOK, v.ALIAS, 1, 1, 1, 0.5), (v.BOOK, v.NAME, 2, 3, 2, 1.0)],
    ),
    (
        catalog.book_titles_and_aliases,
        "true",
        [
            ("m.b1", "de", "Fuchs", []),
            ("m.b1", "en", "Red fox", ["The fox"]),
            ("m.b2", "en-GB", "Hen", []),
        ],
    ),
    (
        catalog.author_bibliography,
        "true",
        [("m.a1", ["Martha Vale"], 2, 1, 1955, 1961)],
    ),
    (
        catalog.genre_decade_counts,
        "true",
        [("m.g1", 1960, 1, 1, "m.old"), ("m.g2", 1950, 1, 1, "m.a1")],
    ),
    (
        catalog.type_members,
        "entity_role = 'named'",
        [
            ("named", "m.a1", True, True),
            ("named", "m.b2", False, True),
            ("named", "m.g1", True, False),
            ("named", "m.g2", True, False),
        ],
    ),
    (
        catalog.entity_property_selection,
        f"predicate IS NULL OR predicate = '{v.NAME}'",
        [
            ("book", "m.b1", v.NAME, "Red fox"),
            ("named", "m.a1", v.NAME, "Martha Vale"),
            ("named", "m.g1", None, None),
            ("named", "m.g2", None, None),
        ],
    ),
    (
        catalog.edition_properties,
        "true",
        [("m.e1", [], ["978-0000000002", "9780000000003"], [], ["m.b1"])],
    ),
    (
        catalog.catalog_sql_views,
        "true",
        [
            (v.BOOK_EDITIONS, 1, 1, 1, 0, 1),
            (v.BOOK_GENRE, 2, 0, 2, 2, 0),
            (v.BOOK_AUTHOR, 2, 0, 2, 1, 0),
            (v.FIRST_PUBLISHED, 2, 0, 2, 0, 0),
            (v.DESCRIPTION, 1, 1, 1, 0, 0),
            (v.NAME, 1, 1, 1, 0, 0),
        ],
    ),
    (catalog.books_by_name, "true", [(1, "m.b1", "Red fox", None)]),
    (catalog.works_of_author, "true", [(1, "m.a1", "Martha Vale", "m.b2", None)]),
    (graph.genre_hierarchy_rollup, "true", [("m.g1", 1, 1, 2), ("m.g2", 0, 1, 1)]),
    (
        graph.author_neighborhood,
        "true",
        [
            (entity, hops, "m.a1")
            for entity, hops in {
                "m.a1": 0,
                "m.b1": 1,
                "m.b2": 1,
                "m.lost": 1,
                "m.old": 2,
            }.items()
        ],
    ),
    (
        graph.graph_repair,
        "origin != 'kept' OR 'm.old' IN (subject, object)",
        [
            (*link_triple("m.a1", v.WORKS_WRITTEN, "m.b1"), "completed"),
            (*link_triple("m.b2", v.BOOK_AUTHOR, "m.a1"), "redirected"),
            (*link_triple("m.old", v.REPLACED_BY, "m.a1"), "kept"),
        ],
    ),
    (
        search.search_any_word,
        "true",
        [(1, "a", ["red"]), (1, "b", ["red"]), (3, "c", ["fog"])],
    ),
    (
        search.search_all_words,
        "true",
        [(1, "a", 2), (1, "b", 1), (2, "a", 3), (2, "b", 2)],
    ),
    (
        search.search_ranked,
        "true",
        [
            (1, 1, "a", IN_TWO * 2 / (2 + 1.2 * 1.375)),
            (1, 2, "b", 0.2136380),
            (2, 1, "a", 2 * IN_TWO / (1 + 1.2 * 1.375)),
            (3, 1, "c", IN_ONE / (1 + 1.2 * 0.625)),
        ],
    ),
    (
        search.search_facets,
        "search_id = 1",
        [(1, v.BOOK_GENRE, 1, "Tales", 2), (1, v.BOOK_AUTHOR, 1, "Vale", 1)],
    ),
    (search.ranking_quality, "true", [(1, 3, 2, DCG, DCG / (2.5 + 1 / log2(3)))]),
    (clauses.search_proximity, "true", [(1, "a", 0), (1, "b", 2)]),
    (usage.similar_books, "true", [("a", 1, "b", IN_TWO / 2.2)]),
    (
        usage.title_completions,
        "prefix IN ('fo', 'red')",
        [("fo", 1, "fox", 2), ("fo", 2, "fog", 1), ("red", 1, "red", 2)],
    ),
    (
        usage.zero_hit_searches,
        "true",
        [(v.NAME, False, "hen", 2, 1), (v.NAME, True, "fog red", 1, 1)],
    ),
    (
        usage.book_lookup_by_id,
        "true",
        [("a", 2, True, "Red fox", ["Vale"], "sea"), ("x", 1, False, None, [], None)],
    ),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("library")
    for name, rows in TABLES.items():
        create_df(spark, rows, name).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tables):
    """Map each query to a future holding its filtered, sorted rows.

    Queries run concurrently because they spend most of their time waiting on tables this small.
    """

    def run_query(query, filter_expr: str) -> list[tuple]:
        return collect_sorted_rows(query(spark, tables).filter(filter_expr))

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query, filter_expr)
            for query, filter_expr, _ in CASES
        }


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_query_returns_expected_rows(results, case):
    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    query, _, expected = case
    assert results[query].result() == [*map(to_approx_row, expected)]


def test_pagerank_iteration_redistributes_dangling_node_rank(spark):
    edges_df = create_df(
        spark, [("a", "b"), ("a", "b"), ("b", "b")], "source string, target string"
    )
    # Both nodes get the teleport term (0.15 / 2) and half of dangling node b's damped rank
    # (0.85 * 0.5). Node b also gets a's damped rank (0.85 * 0.5).
    expected = [("a", pytest.approx(0.2875), 0, 1), ("b", pytest.approx(0.7125), 1, 0)]
    assert collect_sorted_rows(pagerank(edges_df, iterations=1)) == expected
    assert pagerank(edges_df.limit(0)).isEmpty()
