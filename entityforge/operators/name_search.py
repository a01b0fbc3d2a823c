"""Regex search for books by title or author name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from entityforge import vocabulary as v
from entityforge.functions.patterns import anywhere
from entityforge.functions.triples import has_predicate, is_text_of, states_type
from entityforge.operators.matching import is_valid_pattern, join_patterns
from entityforge.operators.triples import select_links
from entityforge.plans.joins import skew_join, union_all


def summaries(
    triples: DataFrame, entity_type: str, id_column: str, **text_predicates: str
) -> DataFrame:
    """Return one row per entity of a type, with one non-empty English text per ``column=predicate``.

    Triples are unordered, so the first text in code-point order is chosen for each entity.
    """
    is_text = is_text_of(*text_predicates.values()) & (col("object") != "")
    text_aggs = (
        F.min(when(has_predicate(predicate), col("object"))).alias(column)
        for column, predicate in text_predicates.items()
    )
    return (
        triples.filter(states_type(entity_type) | is_text)
        .groupBy(col("subject").alias(id_column))
        .agg(bool_or(has_predicate(v.TYPE)).alias("is_member"), *text_aggs)
        .filter("is_member")
        .drop("is_member")
    )


def _select_nonempty_patterns(patterns: DataFrame, column: str) -> DataFrame:
    return patterns.filter(col(column) != "").select(
        "pattern_id", col(column).alias("pattern")
    )


def find_invalid_patterns(patterns: DataFrame, column: str) -> DataFrame:
    """Return ``(pattern_id, pattern)`` for the invalid patterns in ``column``, which searches skip."""
    return _select_nonempty_patterns(patterns, column).filter(
        ~is_valid_pattern(col("pattern"), anywhere)
    )


def join_books(works: DataFrame, books: DataFrame) -> DataFrame:
    """Join deduplicated ``works`` (``book_id`` plus author columns) to ``books``.

    Unmatched books are dropped, but an author with no matches keeps one row with null book columns.
    """
    author_columns = [column for column in works.columns if column != "book_id"]
    joined = skew_join(
        works.distinct(), books.withColumn("known", lit(True)), "book_id", "left"
    )
    without_books = (
        joined.groupBy(*author_columns).agg(count("known").alias("n")).filter("n = 0")
    )
    with_books = joined.filter("known").select(*author_columns, *books.columns)
    return union_all([with_books, without_books.drop("n")])


def find_books(triples: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the books whose name matches each ``book_name`` regex."""
    books = summaries(
        triples, v.BOOK, "book_id", name=v.NAME, description=v.DESCRIPTION
    )
    return join_patterns(
        books, "name", _select_nonempty_patterns(patterns, "book_name"), anywhere
    ).select("pattern_id", *books.columns)


def find_works(triples: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the books written by authors whose name matches each ``author_name`` regex."""
    authors = summaries(triples, v.AUTHOR, "author_id", author=v.NAME)
    matched_authors = join_patterns(
        authors, "author", _select_nonempty_patterns(patterns, "author_name"), anywhere
    )
    author_book_links = select_links(triples, v.WORKS_WRITTEN, "author_id", "book_id")
    works = skew_join(author_book_links, matched_authors, "author_id")
    return join_books(
        works.select("pattern_id", "author_id", "author", "book_id"),
        summaries(triples, v.BOOK, "book_id", title=v.NAME),
    )
