"""Tests that approximate queries stay within their error bounds relative to exact results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from entityforge.operators.sketches import QUANTILES, estimate_predicate_cardinality
from entityforge.queries import estimates
from entityforge.queries.indexing_sql import TERM_STATISTICS
from entityforge.queries.search_sql import SEARCH_HIT_COUNTS
from entityforge.queries.shared_sql import index, is_phrase, build_query, terms
from entityforge.sources.tables import load_table
from tests.building import collect_sorted_rows
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "odd"])
def tables(request, samples, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(samples / "sf0.1")


def compute_exact_rows(sql: str, tables_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist()]


def is_close(estimate: int, true: int) -> bool:
    return abs(estimate - true) <= max(2, 0.05 * true)


def test_predicate_cardinalities(spark, tables):
    rows = estimates.approx_predicate_cardinality(spark, tables).collect()
    approx_counts = {row[0]: row[1:] for row in rows}
    exact_rows = compute_exact_rows(
        "SELECT predicate, count(*), count(DISTINCT subject), count(DISTINCT object) "
        "FROM triples GROUP BY ROLLUP (predicate)",
        tables,
    )
    assert len(approx_counts) == len(exact_rows)
    for predicate, n_rows, *distinct_counts in exact_rows:
        assert approx_counts[predicate][0] == n_rows
        assert all(map(is_close, approx_counts[predicate][1:], distinct_counts))


def test_cardinality_estimates_are_invariant_to_duplicates_and_row_order(spark, tables):
    triples = load_table(spark, tables, "triples")
    shuffled = triples.union(triples).repartition(5)
    baseline = estimate_predicate_cardinality(triples)
    assert collect_sorted_rows(
        estimate_predicate_cardinality(shuffled)
    ) == collect_sorted_rows(baseline.withColumn("n_rows", baseline.n_rows * 2))


def test_frequent_terms(spark, tables):
    approx_counts = {
        row[:2]: row[2:]
        for row in estimates.approx_frequent_terms(spark, tables).collect()
    }
    for field, term, _, exact_count, n_books, avg_len, _ in compute_exact_rows(
        TERM_STATISTICS, tables
    ):
        n_tokens = round(n_books * avg_len)
        if (field, term) in approx_counts:
            estimate, reported_tokens = approx_counts.pop((field, term))
            assert reported_tokens == n_tokens
            assert abs(estimate - exact_count) <= 0.001 * n_tokens <= exact_count
        else:
            assert exact_count < 0.002 * n_tokens
    assert not approx_counts


def test_field_length_quantiles(spark, tables):
    lengths_by_field = defaultdict(list)
    lengths_sql = build_query(index(), select="SELECT field, length FROM lengths")
    for field, length in compute_exact_rows(lengths_sql, tables):
        lengths_by_field[field].append(length)
    for row in estimates.approx_field_length_quantiles(spark, tables).collect():
        sorted_lengths = sorted(lengths_by_field.pop(row.field))
        assert (row.n_books, row.max_len) == (len(sorted_lengths), sorted_lengths[-1])
        for name, quantile in QUANTILES.items():
            n_smaller = sorted_lengths.index(row[name])
            assert n_smaller / len(sorted_lengths) <= quantile + 0.005
            assert (n_smaller + sorted_lengths.count(row[name])) / len(
                sorted_lengths
            ) >= quantile - 0.005
    assert not lengths_by_field


def test_hit_counts(spark, tables):
    exact_counts = {
        search_id: n_hits
        for search_id, _, n_hits, _ in compute_exact_rows(SEARCH_HIT_COUNTS, tables)
    }
    term_counts = compute_exact_rows(
        f"SELECT search_id, list_unique({terms('query_text')}) FROM saved_searches "
        f"WHERE NOT {is_phrase('query_text')}",
        tables,
    )
    approx_rows = estimates.approx_hit_counts(spark, tables).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(term_counts)
    for search_id, _, estimate in approx_rows:
        assert is_close(estimate, exact_counts[search_id])
        assert (estimate == 0) == (exact_counts[search_id] == 0)
