"""The type dictionary: for each book-related type, its entities with all their properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_like,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from entityforge import vocabulary as v
from entityforge.functions.arrays import collect_sorted_map, collect_sorted_set
from entityforge.functions.patterns import anywhere
from entityforge.functions.triples import is_link, is_text_of, links_by
from entityforge.operators.name_search import join_books
from entityforge.plans.joins import skew_join, union_all

# Stripped from IRIs outside the namespace, and from predicates, to keep the dictionary compact.
IRI_PREFIX_PATTERN = (
    r"\A(?:http://rdf\.graph\.example/|http://std\.example/[0-9]*/[0-9]*/[0-9]*-*)"
)
SCHEMA_PATH_PATTERN = r"type\.\w+\."

# Column name to predicate. Each column holds the entity's first non-empty English value.
_TEXT_PREDICATES = {"name": v.NAME, "description": v.DESCRIPTION}


def shorten_predicate(predicate: Column) -> Column:
    """Strip the schema path from a predicate: ``type.object.name`` becomes ``name``."""
    return regexp_replace(predicate, SCHEMA_PATH_PATTERN, "")


def build_dictionary_entries(
    triples: DataFrame,
    type_substring: str = "book",
    iri_start: str = IRI_PREFIX_PATTERN,
) -> DataFrame:
    """Build one entry per entity and ``entity_type`` that contains ``type_substring``.

    ``triples`` must have a ``line_no``: ``properties`` lists each property's values in that order,
    including duplicates. An entity's lines need not be adjacent. This display format merges
    predicates and doesn't distinguish links from literals, so searches use the exact ``name``,
    ``description`` and ``works`` columns instead.
    """

    def text_with_line_no(predicate: str) -> Column:
        is_text = is_text_of(predicate) & (col("object") != "")
        return when(is_text, struct("line_no", "object"))

    def shorten_iri(iri_column: str) -> Column:
        return regexp_replace(iri_column, iri_start, "")

    quoted = concat(lit('"'), "object", lit('"'))
    display_value = (
        when(is_link(), shorten_iri("object"))
        .when(col("datatype").isNotNull(), col("object"))
        .otherwise(concat_ws("@", quoted, "lang"))
    )
    types = (
        triples.filter(links_by(v.TYPE))
        .select(
            shorten_iri("subject").alias("entity_id"),
            shorten_iri("object").alias("entity_type"),
        )
        .filter(col("entity_type").contains(type_substring))
        .distinct()
    )
    property_values = triples.select(
        shorten_iri("subject").alias("entity_id"),
        shorten_predicate(shorten_iri("predicate")).alias("property"),
        struct("line_no", display_value.alias("item")).alias("numbered"),
        *(
            text_with_line_no(predicate).alias(column)
            for column, predicate in _TEXT_PREDICATES.items()
        ),
        when(links_by(v.WORKS_WRITTEN), display_value).alias("work"),
    )
    entities = (
        skew_join(
            property_values,
            types.select("entity_id").distinct(),
            "entity_id",
            "left_semi",
        )
        .groupBy("entity_id", "property")
        .agg(
            sort_array(collect_list("numbered"))["item"].alias("items"),
            *(F.min(column).alias(column) for column in _TEXT_PREDICATES),
            collect_sorted_set("work").alias("works"),
        )
        .groupBy("entity_id")
        .agg(
            collect_sorted_map("property", "items").alias("properties"),
            *(F.min(column)["object"].alias(column) for column in _TEXT_PREDICATES),
            flatten(collect_list("works")).alias("works"),
        )
    )
    return entities.join(types, "entity_id")


def require_pattern(book_name: str | None, author_name: str | None) -> None:
    """Raise ``ValueError`` if neither search pattern is provided."""
    if not book_name and not author_name:
        raise ValueError(
            "Give a pattern for the book's name, the author's name or both"
        )


def search_entries(
    book_entries: DataFrame,
    author_entries: DataFrame,
    book_name: str | None = None,
    author_name: str | None = None,
) -> DataFrame:
    """Find books matching the ``book_name`` regex and works by authors matching ``author_name``.

    ``found_by`` records which pattern matched; a book that matches both appears under both.
    """
    require_pattern(book_name, author_name)

    def filter_by_pattern(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
        return df.filter(regexp_like(column, anywhere(lit(pattern or None))))

    books = book_entries.select(col("entity_id").alias("book_id"), *_TEXT_PREDICATES)
    works = filter_by_pattern(author_entries, "name", author_name).selectExpr(
        "entity_id AS author_id", "name AS author", "explode(works) AS book_id"
    )
    return union_all(
        [
            join_books(works, books).select(lit("author_name").alias("found_by"), "*"),
            filter_by_pattern(books, "name", book_name).withColumn(
                "found_by", lit("book_name")
            ),
        ]
    )
