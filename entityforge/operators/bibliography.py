"""Reports on books, authors and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from entityforge import vocabulary as v
from entityforge.functions.arrays import collect_sorted_set
from entityforge.functions.dates import extract_leading_year
from entityforge.functions.triples import (
    has_predicate,
    is_literal,
    is_text_of,
    states_type,
)
from entityforge.operators.entities import filter_by_entity_type
from entityforge.operators.overlaps import compute_union_sizes
from entityforge.operators.triples import select_links
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.scratch import materialize


def get_publication_years(triples: DataFrame) -> DataFrame:
    """Return each book with its earliest first-publication ``year``, or null if unknown."""
    year = when(has_predicate(v.FIRST_PUBLISHED), extract_leading_year("object"))
    return (
        triples.filter(states_type(v.BOOK) | has_predicate(v.FIRST_PUBLISHED))
        .groupBy(col("subject").alias("book_id"))
        .agg(bool_or(has_predicate(v.TYPE)).alias("is_book"), F.min(year).alias("year"))
        .filter("is_book")
        .drop("is_book")
    )


def _get_book_editions(triples: DataFrame) -> DataFrame:
    edition_links = select_links(triples, v.BOOK_EDITIONS, "book_id", "edition_id")
    return filter_by_entity_type(
        edition_links, "edition_id", triples, v.EDITION
    ).distinct()


def collect_titles_by_language(triples: DataFrame) -> DataFrame:
    """Collect each book's title and its other names, aliases and edition titles by language."""
    texts = triples.filter(
        has_predicate(v.NAME, v.ALIAS)
        & is_literal()
        & col("lang").isNotNull()
        & (col("object") != "")
    )
    book_titles = texts.select(
        col("subject").alias("book_id"),
        "lang",
        "object",
        has_predicate(v.NAME).alias("is_title"),
    )
    edition_names = texts.filter(has_predicate(v.NAME)).select(
        col("subject").alias("edition_id"), "lang", "object"
    )
    inherited_titles = skew_join(
        edition_names, _get_book_editions(triples), "edition_id"
    ).drop("edition_id")
    return (
        filter_by_entity_type(
            union_all([book_titles, inherited_titles]), "book_id", triples, v.BOOK
        )
        .groupBy("book_id", "lang")
        .agg(
            F.min(when(col("is_title"), col("object"))).alias("title"),
            collect_sorted_set("object").alias("alternatives"),
        )
        .withColumn("alternatives", array_except("alternatives", array("title")))
    )


def summarize_authors(triples: DataFrame) -> DataFrame:
    """Return each author's names, book and edition counts, and first and last publication years.

    Authorship links in either direction are included.
    """
    authorships = select_links(
        triples, v.BOOK_AUTHOR, "book_id", "author_id"
    ).unionByName(select_links(triples, v.WORKS_WRITTEN, "author_id", "book_id"))
    author_books = materialize(
        skew_join(authorships.distinct(), get_publication_years(triples), "book_id")
    )
    book_stats = author_books.groupBy("author_id").agg(
        count("*").alias("n_books"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    book_editions = materialize(_get_book_editions(triples))
    edition_counts = compute_union_sizes(
        author_books.select("author_id", "book_id").toDF("owner", "group"),
        book_editions.select("book_id", "edition_id").toDF("group", "item"),
    ).toDF("author_id", "n_editions")
    names = triples.filter(is_text_of(v.NAME) | states_type(v.AUTHOR)).select(
        col("subject").alias("author_id"),
        when(has_predicate(v.NAME), col("object")).alias("name"),
    )
    return (
        filter_by_entity_type(
            union_all([names, book_stats, edition_counts]),
            "author_id",
            triples,
            v.AUTHOR,
        )
        .groupBy("author_id")
        .agg(
            collect_sorted_set("name").alias("names"),
            coalesce(F.max("n_books"), lit(0)).alias("n_books"),
            coalesce(F.max("n_editions"), lit(0)).alias("n_editions"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def summarize_genres_by_decade(triples: DataFrame) -> DataFrame:
    """Count books and authors per genre and decade, and find the author with the most books."""
    group_keys = ["genre_id", "decade"]
    decades = get_publication_years(triples).select(
        "book_id", (col("year") - col("year") % 10).alias("decade")
    )
    genres = select_links(triples, v.BOOK_GENRE, "book_id", "genre_id").distinct()
    authors = select_links(triples, v.BOOK_AUTHOR, "book_id", "author_id").distinct()
    books = skew_join(genres, decades, "book_id")
    author_stats = (
        skew_join(books, authors, "book_id")
        .groupBy(*group_keys, "author_id")
        .agg(struct((-count("*")).alias("fewer_books"), "author_id").alias("standing"))
    )
    return (
        union_all([books, author_stats])
        .groupBy(*group_keys)
        .agg(
            count("book_id").alias("n_books"),
            count("author_id").alias("n_authors"),
            F.min("standing")["author_id"].alias("top_author_id"),
        )
    )
