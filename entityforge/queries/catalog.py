"""Queries that build the book catalog, search it by name and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from entityforge.jobs.catalog import (
    build_catalog,
    export_display_catalog,
    export_legacy_records,
    export_record_files,
    refresh_catalog,
    store_catalog,
)
from entityforge.jobs.type_dictionary import build_dictionary, search_dump
from entityforge.operators import bibliography, catalog, entities, name_search
from entityforge.plans.scratch import materialize, new_scratch_path
from entityforge.queries.dumps import write_dump_files
from entityforge.sources.outputs import log_skipped_rows
from entityforge.sources.tables import load_table, register_views

# Spark SQL query over the catalog views that measures the completeness of each book property.
PROPERTY_COMPLETENESS = """
WITH targets AS (
    SELECT id, bool_or(is_named) AS is_named
    FROM (
        SELECT entity_id AS id, true AS is_named FROM author_genre_names
        UNION ALL
        SELECT edition_id, false FROM editions
    )
    GROUP BY id
),
uses AS (
    SELECT predicate, CASE kind WHEN 'iri' THEN object END AS id, count(*) AS n
    FROM book_properties
    GROUP BY ALL
),
counts AS (
    SELECT predicate, 0 AS n_books, n, is_named FROM uses LEFT JOIN targets USING (id)
    UNION ALL
    SELECT predicate, count(DISTINCT book_id), 0, NULL FROM book_properties GROUP BY predicate
    UNION ALL
    SELECT explode(:predicates), 0, 0, NULL
)
SELECT predicate,
       sum(n_books) AS n_books,
       (SELECT count(*) FROM book_ids) - sum(n_books) AS n_missing,
       sum(n) AS n_values,
       sum(if(is_named, n, 0)) AS n_named,
       sum(if(NOT is_named, n, 0)) AS n_edition
FROM counts
GROUP BY predicate
"""


def book_catalog_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a JSON catalog from dump files and read it back as one nested record per book."""
    return build_catalog(
        spark, write_dump_files(spark, sf_dir), new_scratch_path(spark, "catalog")
    ).rows


def book_catalog_single_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dump as a single-file display catalog and return a row per book and predicate."""
    dump_path = write_dump_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "catalog")
    records = export_display_catalog(
        spark, dump_path, output_path, single_file=True
    ).rows
    return records.select("book_id", explode("properties").alias("predicate", "items"))


def catalog_record_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the graph's catalog as record files for indexing and return their lines."""
    books = catalog.build_book_records(load_table(spark, sf_dir, "triples"))
    return export_record_files(books, new_scratch_path(spark, "records"))


def legacy_record_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dump's catalog in the legacy literal format and read back each book's record."""
    dump_path = write_dump_files(spark, sf_dir)
    return export_legacy_records(
        spark, dump_path, new_scratch_path(spark, "records")
    ).rows


def catalog_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the catalog, refresh it from the change feed and return the books that changed."""
    triples = load_table(spark, sf_dir, "triples")
    store_path = new_scratch_path(spark, "catalog")
    store_catalog(triples, store_path)
    return refresh_catalog(
        triples, load_table(spark, sf_dir, "triple_changes"), store_path
    )


def catalog_sql_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the catalog views and query the completeness of each book property with SQL."""
    catalog_triples = load_table(spark, sf_dir, "triples").filter(
        catalog.is_catalog_relevant()
    )
    register_views(catalog.build_catalog_views(materialize(catalog_triples)))
    return spark.sql(
        PROPERTY_COMPLETENESS, {"predicates": list(entities.BOOKS.predicates)}
    )


def type_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare exact-type and pattern-based membership for books, editions, authors and genres."""
    return entities.get_role_membership(load_table(spark, sf_dir, "triples"))


def entity_property_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the properties the catalog rules select for each book, edition, author and genre."""
    return entities.get_role_properties(load_table(spark, sf_dir, "triples"))


def entity_catalog_by_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build nested film records, with directors and source books, from an entity specification."""
    return entities.assemble_entities(
        load_table(spark, sf_dir, "triples"), entities.FILMS
    )


def edition_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per edition with its titles, ISBNs, dates and referencing books."""
    return catalog.build_edition_records(load_table(spark, sf_dir, "triples"))


def resolve_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each book's author, genre and edition IDs to names."""
    return catalog.resolve_book_references(load_table(spark, sf_dir, "triples"))


def type_dictionary_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dump's type dictionary and return one row per type, entity and property."""
    dump_lines = load_table(spark, sf_dir, "dump_lines")
    entries = build_dictionary(dump_lines, new_scratch_path(spark, "dictionary")).rows
    return entries.select(
        "entity_type", "entity_id", explode("properties").alias("property", "items")
    )


def type_dictionary_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dump's type dictionary, then search titles for "grade" and authors for "Martha"."""
    dump_lines = load_table(spark, sf_dir, "dump_lines")
    path = new_scratch_path(spark, "dictionary")
    return search_dump(dump_lines, path, book_name="grade", author_name="Martha")


def books_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the books whose English title matches each regex in a batch."""
    patterns = load_table(spark, sf_dir, "name_patterns")
    log_skipped_rows(
        name_search.find_invalid_patterns(patterns, "book_name"),
        "invalid title patterns",
    )
    return name_search.find_books(load_table(spark, sf_dir, "triples"), patterns)


def works_of_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the books by authors whose English name matches each regex in a batch."""
    patterns = load_table(spark, sf_dir, "name_patterns")
    log_skipped_rows(
        name_search.find_invalid_patterns(patterns, "author_name"),
        "invalid name patterns",
    )
    return name_search.find_works(load_table(spark, sf_dir, "triples"), patterns)


def book_titles_and_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's title and alternative titles per language."""
    return bibliography.collect_titles_by_language(load_table(spark, sf_dir, "triples"))


def author_bibliography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author's names, book and edition counts, and publication year range."""
    return bibliography.summarize_authors(load_table(spark, sf_dir, "triples"))


def genre_decade_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return book and author counts and the author with the most books per genre and decade."""
    return bibliography.summarize_genres_by_decade(load_table(spark, sf_dir, "triples"))
