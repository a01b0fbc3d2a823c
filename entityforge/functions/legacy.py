"""The legacy record format: one ``{'id': {'property': ['item', ...], ...}}`` per line.

Lines are parsed with regular expressions and never evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    create_map,
    lit,
    overlay,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from entityforge.functions.arrays import format_list, flat_map, let, make_pair
from entityforge.functions.records import ENGLISH_SUFFIX, to_field_pairs
from entityforge.functions.text import unescaped, strip_delimiters


def _comma_separated_pattern(element: str) -> str:
    return rf"(?:{element}(?:, *+{element})*+)?+"


_ESCAPE = r"\\['\\nrt]|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}"
_STRING = rf"""(?:'(?:[^'\\]+|{_ESCAPE})*+'|"(?:[^"\\]+|{_ESCAPE})*+")"""
_PROPERTY = rf"{_STRING}: *+\[{_comma_separated_pattern(_STRING)}\]"
_RECORD_PREFIX = rf"\A\{{({_STRING}): *+\{{"
_RECORD = rf"{_RECORD_PREFIX}{_comma_separated_pattern(_PROPERTY)}\}}\}}\z"
_EDITION = rf"\A\[{_PROPERTY}(?:, *+{_PROPERTY})*+\]\z"
_NAME_LIST = rf"(?s)\A\[(?:.*{ENGLISH_SUFFIX})?\]\z"

# Replacements that convert legacy escape sequences to JSON escapes. Order matters.
_JSON_REPLACEMENTS = (("\\\\", "\\u005c"), ("\\x", "\\u00"), ('"', '\\"'))

# Characters with a named escape sequence, and unprintable characters escaped by code point.
_NAMED_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"))
_UNPRINTABLE = r"[[\p{C}\p{Z}]&&[\x00-\x1f\x21-\x{ffff}]]"
_EMPTY_EDITION = "['None':[]]"


def _decode_string_literal(string: Column) -> Column:
    text = strip_delimiters(string)
    for old, new in _JSON_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    return let(text, unescaped)


def _parse_properties(text: Column) -> Column:
    """Parse a validated property list into ``(property, items)`` pairs, preserving order."""

    def parse_property(match: Column) -> Column:
        strings = transform(
            regexp_extract_all(match, lit(_STRING), 0), _decode_string_literal
        )
        return let(
            strings,
            lambda tokens: make_pair(tokens[0], F.slice(tokens, 2, size(tokens))),
        )

    return transform(regexp_extract_all(text, lit(_PROPERTY), 0), parse_property)


def parse_legacy_record(line: Column) -> Column:
    """Parse a line into a single-entry map from book id to ``(property, items)`` pairs.

    Returns null if the line is malformed or has duplicate properties.
    """

    def to_map_if_unique(properties: Column) -> Column:
        book_id = _decode_string_literal(regexp_extract(line, _RECORD_PREFIX, 1))
        has_unique_keys = size(array_distinct(properties["key"])) == size(properties)
        return when(has_unique_keys, create_map(book_id, properties))

    body = regexp_replace(line, _RECORD_PREFIX, "")
    return when(line.rlike(_RECORD), let(_parse_properties(body), to_map_if_unique))


def parse_flattened_edition(item: Column) -> Column:
    """Parse ``['property':['value', ...], ...]`` to ``(property, value)`` pairs; null if invalid."""
    pairs = flat_map(
        _parse_properties(item),
        lambda entry: to_field_pairs(entry["key"], entry["value"]),
    )
    return when(item.rlike(_EDITION), pairs)


def parse_flattened_names(item: Column) -> Column:
    """Parse ``[A@en, B@en]`` into an array of names, or return null if invalid.

    Language tags are preserved, and commas within a name are not treated as delimiters.
    """
    names = split(strip_delimiters(item), f"(?<={ENGLISH_SUFFIX}), ")
    return when(item.rlike(_NAME_LIST), array_remove(names, ""))


def quoted(text: Column) -> Column:
    """Escape and quote text as a legacy string literal.

    Uses single quotes unless the text contains single quotes and no double quotes.
    """

    def escape_unprintable(chunk: Column) -> Column:
        code_point = F.ascii(chunk)
        escape = printf(
            when(code_point <= 0xFF, "\\x%02x").otherwise("\\u%04x"), code_point
        )
        starts_unprintable = substring(chunk, 1, 1).rlike(_UNPRINTABLE)
        return when(starts_unprintable, overlay(chunk, escape, 1, 1)).otherwise(chunk)

    def add_quotes(escaped: Column) -> Column:
        needs_double = escaped.contains("'") & ~escaped.contains('"')
        single_quoted = concat(
            lit("'"), replace(escaped, lit("'"), lit("\\'")), lit("'")
        )
        return when(needs_double, concat(lit('"'), escaped, lit('"'))).otherwise(
            single_quoted
        )

    for character, escape in _NAMED_ESCAPES:
        text = replace(text, lit(character), lit(escape))
    chunks = regexp_extract_all(
        text, lit(rf"(?s).(?:[ -~]++|(?!{_UNPRINTABLE}).)*+"), 0
    )
    return let(array_join(transform(chunks, escape_unprintable), ""), add_quotes)


def _format_properties(properties: Column, separator: str) -> Column:
    def format_property(entry: Column) -> Column:
        items = format_list(transform(entry["value"], quoted))
        return concat(quoted(entry["key"]), lit(separator), items)

    return transform(properties, format_property)


def format_flattened_edition(properties: Column) -> Column:
    """Serialize ``(property, values)`` pairs in the format read by ``parse_flattened_edition``."""
    item = format_list(_format_properties(properties, ":"))
    return when(size(properties) > 0, item).otherwise(_EMPTY_EDITION)


def format_legacy_record(book_id: Column, properties: Column) -> Column:
    """Serialize a book id and ``(property, items)`` pairs. Inverse of ``parse_legacy_record``."""
    body = array_join(_format_properties(properties, ": "), ", ")
    return concat(lit("{"), quoted(book_id), lit(": {"), body, lit("}}"))
