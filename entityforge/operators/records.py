"""Normalize catalog records of every format to the common schema used for indexing.

The *books* schema has ``book_id``, ``record_no`` (higher is newer) and ``fields``, an array of
``(field, values)`` with the values in code-point order. Records are converted row by row, without
a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from entityforge.functions.arrays import (
    format_list,
    flat_map,
    group_pairs,
    empty_if_null,
    make_pair,
)
from entityforge.functions.legacy import (
    format_flattened_edition,
    parse_flattened_edition,
    parse_flattened_names,
    parse_legacy_record,
)
from entityforge.functions.records import (
    ENGLISH_SUFFIX,
    to_field_pairs,
    flatten_edition_pairs,
    parse_record,
    strip_english_suffix,
    add_id_pair,
)
from entityforge.operators.catalog import (
    ENTRY_COLUMNS,
    RAW,
    TARGET_COLUMNS,
    TEXT_COLUMNS,
)
from entityforge.operators.entities import BOOKS, EDITIONS
from entityforge.vocabulary import BOOK_EDITIONS, NAME


def _parse_valid_lines(lines: DataFrame, record: Column) -> DataFrame:
    # Exploding the single-entry map drops invalid lines; a filter would parse each line twice.
    numbered_lines = lines.filter(col("record_no").isNotNull())
    return numbered_lines.select(
        "record_no", explode(record).alias("book_id", "properties")
    )


def _find_invalid_lines(lines: DataFrame, record: Column) -> DataFrame:
    return lines.filter(col("record_no").isNull() | record.isNull())


def _group_fields(pairs: Column, is_tagged: bool = True) -> Column:
    pairs = add_id_pair(col("book_id"), pairs)
    return group_pairs(
        strip_english_suffix(pairs) if is_tagged else pairs, "field", "values"
    ).alias("fields")


def find_invalid_records(lines: DataFrame) -> DataFrame:
    """Return the invalid lines that ``books_from_records`` drops."""
    return _find_invalid_lines(lines, parse_record(col("line")))


def books_from_records(lines: DataFrame) -> DataFrame:
    """Parse each valid ``(record_no, line)`` into a book, flattening its editions' properties."""
    records = _parse_valid_lines(lines, parse_record(col("line")))
    return records.select("book_id", "record_no", _group_fields(col("properties")))


def parse_books_with_errors(lines: DataFrame) -> DataFrame:
    """Parse like ``books_from_records``, capturing bad lines in the ``invalid`` struct in one pass."""
    record = when(col("record_no").isNotNull(), parse_record(col("line")))
    parsed = lines.select("*", explode_outer(record).alias("book_id", "properties"))
    invalid = when(isnull("book_id"), struct(*lines.columns)).alias("invalid")
    return parsed.select(
        "book_id", "record_no", _group_fields(col("properties")), invalid
    )


def find_invalid_legacy_records(lines: DataFrame) -> DataFrame:
    """Return the invalid lines that ``parse_legacy_items`` and ``books_from_legacy_records`` drop."""
    return _find_invalid_lines(lines, parse_legacy_record(col("line")))


def parse_legacy_items(lines: DataFrame) -> DataFrame:
    """Return one row per item of each valid legacy record, with flattened editions parsed."""
    edition = when(
        col("property") == BOOK_EDITIONS, parse_flattened_edition(col("item"))
    )
    return (
        _parse_valid_lines(lines, parse_legacy_record(col("line")))
        .select("record_no", "book_id", inline("properties").alias("property", "items"))
        .select(
            "record_no",
            "book_id",
            "property",
            posexplode("items").alias("item_no", "item"),
        )
        .withColumn(
            "edition_values",
            empty_if_null(edition).cast("array<struct<property:string,value:string>>"),
        )
    )


def books_from_legacy_records(lines: DataFrame) -> DataFrame:
    """Parse each valid legacy record into a book with the same fields as its JSON equivalent."""

    def item_to_pairs(field: Column, item: Column) -> Column:
        return coalesce(
            when(
                field == BOOK_EDITIONS,
                flatten_edition_pairs(field, parse_flattened_edition(item)),
            ),
            when(
                field.isin(*ENTRY_COLUMNS.values()),
                to_field_pairs(field, parse_flattened_names(item)),
            ),
            array(make_pair(field, item)),
        )

    pairs = flat_map(
        "properties",
        lambda entry: flat_map(
            entry["value"], lambda item: item_to_pairs(entry["key"], item)
        ),
    )
    records = _parse_valid_lines(lines, parse_legacy_record(col("line")))
    return records.select("book_id", "record_no", _group_fields(pairs))


def books_from_catalog(catalog: DataFrame) -> DataFrame:
    """Convert each nested catalog record to a book, using the first of its names as ``title``.

    Unresolved entries are searchable by id.
    """

    def entries_to_pairs(column: str, predicate: str) -> Column:
        field = lit(predicate)

        def entry_to_pairs(entry: Column) -> Column:
            entry_pairs = concat(
                *(to_field_pairs(lit(p), entry[c]) for c, p in TARGET_COLUMNS.items())
            )
            return (
                when(entry["kind"] == RAW, array(make_pair(field, entry["id"])))
                .when(
                    entry["kind"] == EDITIONS.role,
                    flatten_edition_pairs(field, entry_pairs),
                )
                .otherwise(to_field_pairs(field, entry["names"]))
            )

        return flat_map(column, entry_to_pairs)

    pairs = concat(
        *(
            to_field_pairs(lit(predicate), col(name))
            for name, predicate in TEXT_COLUMNS.items()
        ),
        *(
            entries_to_pairs(name, predicate)
            for name, predicate in ENTRY_COLUMNS.items()
        ),
    )
    return catalog.select(
        "book_id",
        lit(None).cast("bigint").alias("record_no"),
        _group_fields(pairs, is_tagged=False),
        get("names", 0).alias("title"),
    )


def _append_tag(texts: Column, predicate: str) -> Column:
    suffix = lit(ENGLISH_SUFFIX if predicate in BOOKS.texts else "")
    return transform(texts, lambda text: concat(text, suffix))


def _to_sorted_map(arrays: dict[str, Column]) -> Column:
    """Build a map of the non-empty arrays, sorted by key."""
    entries = map_from_arrays(
        lit(sorted(arrays)), array(*map(arrays.get, sorted(arrays)))
    )
    return map_filter(entries, lambda _, items: size(items) > 0)


def _edition_to_map(entry: Column) -> Column:
    return _to_sorted_map(
        {p: _append_tag(entry[name], p) for name, p in TARGET_COLUMNS.items()}
    )


def catalog_to_record_lines(catalog: DataFrame) -> DataFrame:
    """Serialize each nested catalog record to ``(book_id, line)`` in the JSON record file format."""

    def entry_to_item(entry: Column) -> Column:
        return (
            when(entry["kind"] == RAW, entry["id"].cast("variant"))
            .when(
                entry["kind"] == EDITIONS.role,
                to_variant_object(_edition_to_map(entry)),
            )
            .otherwise(to_variant_object(_append_tag(entry["names"], NAME)))
        )

    properties = _to_sorted_map(
        {
            p: _append_tag(col(name), p).cast("array<variant>")
            for name, p in TEXT_COLUMNS.items()
        }
        | {p: transform(name, entry_to_item) for name, p in ENTRY_COLUMNS.items()}
    )
    return catalog.select(
        "book_id", to_json(create_map("book_id", properties)).alias("line")
    )


def catalog_to_legacy_items(catalog: DataFrame) -> DataFrame:
    """Convert each record to ``(book_id, properties)`` with legacy ``(property, items)`` pairs."""

    def entry_to_item(entry: Column) -> Column:
        return (
            when(entry["kind"] == RAW, entry["id"])
            .when(
                entry["kind"] == EDITIONS.role,
                format_flattened_edition(map_entries(_edition_to_map(entry))),
            )
            .otherwise(format_list(_append_tag(entry["names"], NAME)))
        )

    properties = _to_sorted_map(
        {p: _append_tag(col(name), p) for name, p in TEXT_COLUMNS.items()}
        | {p: transform(name, entry_to_item) for name, p in ENTRY_COLUMNS.items()}
    )
    return catalog.select("book_id", map_entries(properties).alias("properties"))


def get_latest_versions(books: DataFrame) -> DataFrame:
    """Return the version of each book with the highest ``record_no``."""
    return books.groupBy("book_id").agg(
        F.max("record_no").alias("record_no"),
        max_by("fields", "record_no").alias("fields"),
    )


def explode_field_values(books: DataFrame) -> DataFrame:
    """Return one row per record, field and value, with a zero-based ``value_no``."""
    return books.select("record_no", "book_id", inline_outer("fields")).select(
        "record_no", "book_id", "field", posexplode("values").alias("value_no", "value")
    )
