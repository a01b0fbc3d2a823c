"""Queries that run structured searches defined in a table of clauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.operators import clause_search
from entityforge.operators.clause_search import filter_exact_queries, filter_by_form
from entityforge.queries.indexing import load_field_index
from entityforge.sources.outputs import log_skipped_rows
from entityforge.sources.tables import load_table


def _load_clauses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "search_clauses")


def search_boolean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hits for boolean queries (must, should, must_not) of term and match-all clauses."""
    clauses = filter_exact_queries(_load_clauses(spark, sf_dir))
    return clause_search.query_hits(load_field_index(spark, sf_dir), clauses).drop(
        "clause_ids"
    )


def search_boosted_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 books for each multi-field query, applying per-term boosts."""
    clauses = filter_exact_queries(_load_clauses(spark, sf_dir))
    return clause_search.get_top_query_hits(load_field_index(spark, sf_dir), clauses)


def search_wildcard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find books with a term that matches a wildcard pattern (``*`` and ``?``)."""
    clauses = filter_by_form(_load_clauses(spark, sf_dir), "wildcard")
    return clause_search.find_pattern_hits(load_field_index(spark, sf_dir), clauses)


def search_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find books with a term that matches a regex. Invalid patterns are logged and skipped."""
    clauses = filter_by_form(_load_clauses(spark, sf_dir), "regex")
    log_skipped_rows(
        clause_search.find_invalid_regex_clauses(clauses), "invalid regular expressions"
    )
    return clause_search.find_pattern_hits(load_field_index(spark, sf_dir), clauses)


def search_fuzzy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find books with a fuzzy match for the query term, up to an edit distance of two."""
    return clause_search.find_fuzzy_hits(
        load_field_index(spark, sf_dir), _load_clauses(spark, sf_dir)
    )


def search_term_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find books with a term between two bounds, such as a range of years or ISBNs."""
    return clause_search.find_range_hits(
        load_field_index(spark, sf_dir), _load_clauses(spark, sf_dir)
    )


def search_proximity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find books in which two terms occur within a given distance of each other."""
    return clause_search.find_proximity_hits(
        load_field_index(spark, sf_dir), _load_clauses(spark, sf_dir)
    )


def search_mixed_clauses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hits and their matching clause IDs for queries with any mix of clause forms."""
    hits = clause_search.query_hits(
        load_field_index(spark, sf_dir), _load_clauses(spark, sf_dir)
    )
    return hits.drop("n_should")
