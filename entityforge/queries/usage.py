"""Search log analytics and search suggestion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.operators import search_log, suggestions
from entityforge.operators.query_strings import execute_query_strings
from entityforge.queries.indexing import load_field_index, build_field_index_store
from entityforge.sources.tables import load_table
from entityforge.vocabulary import DESCRIPTION


def _load_search_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "search_log")


def book_lookup_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the title, authors and description of each opened book, flagging unknown IDs."""
    open_counts = search_log.count_book_opens(_load_search_log(spark, sf_dir))
    return search_log.with_book_details(load_field_index(spark, sf_dir), open_counts)


def title_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the autocomplete table: the 10 most frequent title terms for each short prefix."""
    return suggestions.suggest_completions(load_field_index(spark, sf_dir))


def spelling_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each logged query term missing from the index."""
    return suggestions.suggest_corrections(
        load_field_index(spark, sf_dir), _load_search_log(spark, sf_dir)
    )


def zero_hit_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logged searches that match no books."""
    return search_log.find_zero_result_searches(
        load_field_index(spark, sf_dir), _load_search_log(spark, sf_dir)
    )


def similar_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most similar books by description for each of the 100 most opened books."""
    index = load_field_index(spark, sf_dir)
    source_books = search_log.get_most_opened_books(
        index, _load_search_log(spark, sf_dir), DESCRIPTION, limit=100
    )
    return suggestions.find_similar_books(index, source_books)


def search_query_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 books per distinct logged query, using the full classic query syntax."""
    index = build_field_index_store(spark, sf_dir).open()
    return search_log.execute_logged_queries(index, _load_search_log(spark, sf_dir))


def saved_query_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status and top 50 books per saved search, using the full classic query syntax."""
    searches = load_table(spark, sf_dir, "query_strings").withColumnRenamed(
        "query_no", "search_id"
    )
    results = execute_query_strings(
        build_field_index_store(spark, sf_dir).open(), searches
    )
    return results.withColumnRenamed("search_id", "query_no")
