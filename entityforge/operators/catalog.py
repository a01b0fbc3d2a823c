"""The book catalog: one record per book, with authors, genres and editions resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    map_filter,
    map_from_arrays,
    size,
    struct,
    when,
)

from entityforge import vocabulary as v
from entityforge.functions.arrays import format_list, empty_if_null, collect_sorted_set
from entityforge.functions.triples import (
    has_predicate,
    is_link,
    is_text_of,
    links_by,
    tagged_object,
)
from entityforge.operators.entities import (
    BOOKS,
    CATALOG_ROLES,
    EDITIONS,
    NAMED,
    get_ids_by_type,
    filter_by_entity_type,
    select_properties,
)
from entityforge.operators.triples import select_links
from entityforge.plans.joins import skew_join, union_all

# The ``resolved_as`` value of a reference whose target is neither a named entity nor an edition.
RAW = "raw"

# Columns of catalog records and resolved entries, mapped to their source predicates.
TEXT_COLUMNS = {
    "names": v.NAME,
    "descriptions": v.DESCRIPTION,
    "first_published": v.FIRST_PUBLISHED,
}
ENTRY_COLUMNS = {
    "authors": v.BOOK_AUTHOR,
    "genres": v.BOOK_GENRE,
    "editions": v.BOOK_EDITIONS,
}
TARGET_COLUMNS = {"names": v.NAME, "isbn13": v.ISBN13, "dates": v.EDITION_DATE}

_ENTRIES = (
    "array<struct<id:string,kind:string,"
    "names:array<string>,isbn13:array<string>,dates:array<string>>>"
)
CATALOG_SCHEMA = (
    "book_id string, names array<string>, descriptions array<string>, "
    f"first_published array<string>, authors {_ENTRIES}, genres {_ENTRIES}, editions {_ENTRIES}"
)


def is_catalog_relevant(loose: bool = False) -> Column:
    """Return whether a triple can affect the catalog. Most triples in a general dump cannot."""
    text_predicates = {predicate for spec in CATALOG_ROLES for predicate in spec.texts}
    other_predicates = {
        predicate
        for spec in CATALOG_ROLES
        for predicate in spec.values + spec.references
    }
    is_relevant = has_predicate(*sorted(other_predicates)) | is_text_of(
        *sorted(text_predicates)
    )
    for spec in CATALOG_ROLES:
        is_relevant |= spec.marks_member(loose)
    return is_relevant


def _build_list_aggregations(
    columns: dict[str, str], value: Column | str
) -> list[Column]:
    return [
        collect_sorted_set(value, where=has_predicate(predicate)).alias(name)
        for name, predicate in columns.items()
    ]


def build_reference_targets(triples: DataFrame, loose: bool = False) -> DataFrame:
    """Return ``(id, resolved_as, names, isbn13, dates)`` for every author, genre and edition.

    An entity that is both named and an edition resolves as named. ``loose`` mode, used by the
    display catalog, applies loose type checks and keeps language tags on text values.
    """
    is_named = NAMED.marks_member(loose)
    is_edition = EDITIONS.marks_member(loose)
    roles = (
        triples.filter(is_named | is_edition)
        .groupBy("subject")
        .agg(
            when(bool_or(is_named), NAMED.role)
            .otherwise(EDITIONS.role)
            .alias("resolved_as")
        )
    )
    values = skew_join(triples.filter(EDITIONS.selects()), roles, "subject").filter(
        NAMED.selects() | (col("resolved_as") == EDITIONS.role)
    )
    return (
        union_all([values, roles])
        .groupBy(col("subject").alias("id"), "resolved_as")
        .agg(
            *_build_list_aggregations(
                TARGET_COLUMNS, tagged_object() if loose else "object"
            )
        )
    )


def join_reference_targets(references: DataFrame, targets: DataFrame) -> DataFrame:
    """Enrich triples with their target's ``resolved_as`` and array columns, preserving row count.

    Literals and links to unknown ids resolve as raw, with empty arrays. One genre may be the
    target of a large share of all references, hence the skew join.
    """
    joined = skew_join(
        references,
        targets.withColumnRenamed("id", "object").withColumn("kind", lit(v.LINK)),
        ["object", "kind"],
        "left",
    )
    return joined.withColumns(
        {"resolved_as": coalesce("resolved_as", lit(RAW))}
        | {name: empty_if_null(name) for name in TARGET_COLUMNS}
    )


def build_book_records(triples: DataFrame) -> DataFrame:
    """Build a ``CATALOG_SCHEMA`` record for every book with at least one selected property.

    Only references are joined to their targets. Descriptions, the bulk of the data, skip that
    join and go straight to the final aggregation.
    """
    book_properties = select_properties(triples, BOOKS)
    entry = struct(
        col("object").alias("id"), col("resolved_as").alias("kind"), *TARGET_COLUMNS
    )
    entries = join_reference_targets(
        book_properties.filter(has_predicate(*BOOKS.references)),
        build_reference_targets(triples),
    ).select("subject", "predicate", entry.alias("entry"))
    texts = book_properties.filter(BOOKS.selects_own_value()).select(
        "subject", "predicate", "object"
    )
    return (
        union_all([texts, entries])
        .groupBy(col("subject").alias("book_id"))
        .agg(
            *_build_list_aggregations(TEXT_COLUMNS, "object"),
            *_build_list_aggregations(ENTRY_COLUMNS, "entry"),
        )
    )


def resolve_book_references(triples: DataFrame) -> DataFrame:
    """Resolve each book's distinct author, genre and edition references and add display text."""
    references = (
        filter_by_entity_type(
            triples.filter(has_predicate(*BOOKS.references)), "subject", triples, v.BOOK
        )
        .select(col("subject").alias("book_id"), "predicate", "object", "kind")
        .distinct()
    )
    display = when(col("resolved_as") == RAW, col("object")).otherwise(
        format_list("names")
    )
    return join_reference_targets(references, build_reference_targets(triples)).select(
        *references.columns, "resolved_as", "names", display.alias("display")
    )


def build_display_records(triples: DataFrame) -> DataFrame:
    """Build the flat ``(book_id, properties)`` catalog, with each value as a display string.

    Roles use loose type checks. A named entity is formatted as ``[a@en, b@en]`` and an edition as
    ``['property':['a', 'b'], ...]``.
    """
    edition_parts = [
        when(
            size(name) > 0,
            concat(lit(f"'{predicate}':['"), array_join(name, "', '"), lit("']")),
        )
        for name, predicate in sorted(
            TARGET_COLUMNS.items(), key=lambda column: column[1]
        )
    ]
    display = (
        when(col("resolved_as") == NAMED.role, format_list("names"))
        .when(col("resolved_as") == EDITIONS.role, format_list(array(*edition_parts)))
        .otherwise(tagged_object())
    )
    book_properties = select_properties(triples, BOOKS, loose=True).select(
        *v.TRIPLE_COLUMNS
    )
    resolved_links = join_reference_targets(
        book_properties.filter(is_link()), build_reference_targets(triples, loose=True)
    )
    # Keep one item per distinct triple, even when two triples have the same display string.
    entry = struct(
        display.alias("item"), when(is_link(), col("object")), "lang", "datatype"
    )
    predicates = sorted(BOOKS.predicates)
    property_map = map_from_arrays(
        lit(predicates),
        array(
            *(
                collect_sorted_set("shown", where=has_predicate(p))["item"]
                for p in predicates
            )
        ),
    )
    return (
        union_all([resolved_links, book_properties.filter(~is_link())])
        .select(col("subject").alias("book_id"), "predicate", entry.alias("shown"))
        .groupBy("book_id")
        .agg(
            map_filter(property_map, lambda _, items: size(items) > 0).alias(
                "properties"
            )
        )
    )


def build_edition_records(triples: DataFrame) -> DataFrame:
    """Build one record per edition with its titles, ISBNs, dates and the books that link to it."""
    book_links = filter_by_entity_type(
        select_links(triples, v.BOOK_EDITIONS, "object", "subject"),
        "object",
        triples,
        v.BOOK,
    ).withColumn("predicate", lit(v.BOOK_EDITIONS))
    edition_triples = triples.filter(EDITIONS.selects() | EDITIONS.marks_member())
    return (
        filter_by_entity_type(
            union_all([edition_triples, book_links]), "subject", triples, v.EDITION
        )
        .groupBy(col("subject").alias("edition_id"))
        .agg(
            *_build_list_aggregations(
                TARGET_COLUMNS | {"book_ids": v.BOOK_EDITIONS}, "object"
            )
        )
    )


def extract_book_subgraph(triples: DataFrame, book_ids: DataFrame) -> DataFrame:
    """Return all triples for the given ``subject`` ids and their authors, genres and editions."""
    targets = skew_join(
        triples.filter(links_by(*BOOKS.references)), book_ids, "subject", "left_semi"
    ).select(col("object").alias("subject"))
    return skew_join(
        triples, book_ids.unionByName(targets).distinct(), "subject", "left_semi"
    )


def build_catalog_views(triples: DataFrame) -> dict[str, DataFrame]:
    """Return the catalog's intermediate DataFrames, keyed by SQL view name."""
    named_entities = build_reference_targets(triples).filter(
        col("resolved_as") == NAMED.role
    )
    return {
        "book_ids": get_ids_by_type(triples, v.BOOK, name="book_id"),
        "book_properties": select_properties(triples, BOOKS)
        .select(col("subject").alias("book_id"), "predicate", "object", "kind")
        .distinct(),
        "editions": build_edition_records(triples),
        "author_genre_names": named_entities.select(
            col("id").alias("entity_id"), "names"
        ),
    }
