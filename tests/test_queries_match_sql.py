"""Tests that each query with DuckDB reference SQL returns the same rows as its reference."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_same_rows, run_sql

MODULES = "dumps triples catalog indexing search clauses usage streams graph".split()


def _generate_cases():
    for name in MODULES:
        query_module = import_module(f"entityforge.queries.{name}")
        for attr_name, sql in vars(
            import_module(f"entityforge.queries.{name}_sql")
        ).items():
            query = getattr(query_module, attr_name.lower(), None)
            if attr_name.isupper() and callable(query):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, samples, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(samples / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected query. Small queries mostly wait, so run them concurrently."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, tables).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_generate_cases()))
def test_query_matches_sql(results, tables, query, sql):
    expected = run_sql(sql, tables)
    assert expected.num_rows > 0, "the tables should exercise the query"
    assert_same_rows(results[query].result(), expected)
