"""The record format: one JSON object ``{book id: {property: [item, ...]}}`` per line.

An item is a string, a list of names, or an edition (an object mapping properties to string lists).
Lines are parsed with regular expressions because Spark's JSON readers either cannot distinguish
these mixed item types or fail on very long strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    create_map,
    flatten,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

from entityforge.functions.arrays import flat_map, let, make_pair
from entityforge.functions.text import trim_bytes, unescaped, strip_delimiters
from entityforge.vocabulary import ENGLISH, ID_FIELD

ENGLISH_SUFFIX = f"@{ENGLISH}"

_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_KEY = rf"{_JSON_STRING}{_SPACE}:{_SPACE}"
# Faster than the strict pattern for matching strings in an already validated line.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'


def _comma_separated_pattern(element: str) -> str:
    return rf"{_SPACE}(?:(?:{element}){_SPACE}(?:,{_SPACE}(?![\]}}])|(?=[\]}}])))*+"


def _array_pattern(element: str) -> str:
    return rf"\[{_comma_separated_pattern(element)}\]"


def _object_pattern(value: str) -> str:
    return rf"\{{{_comma_separated_pattern(_KEY + value)}\}}"


_ITEM = f"{_JSON_STRING}|{_array_pattern(_JSON_STRING)}|{_object_pattern(_array_pattern(_JSON_STRING))}"
_RECORD = rf"\A{_SPACE}\{{{_SPACE}{_KEY}{_object_pattern(_array_pattern(_ITEM))}{_SPACE}\}}{_SPACE}\z"

_FLAT = rf'[^"\[\]]++|{_QUOTED}'
# Matches a key and its array value, or the book id, which has no array.
_MEMBER = rf"{_QUOTED}(?:{_SPACE}:{_SPACE}\[(?:{_FLAT}|\[(?:{_FLAT})*+\])*+\])?+"
_TEXT_OR_EDITION = rf'{_QUOTED}|\{{(?:[^"}}]++|{_QUOTED})*+\}}'


def _decode_json_string(quoted: Column) -> Column:
    return let(strip_delimiters(quoted), unescaped)


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, size(values))


def _members_to_pairs(
    members: Column, to_pairs: Callable[[Column, Column], Column]
) -> Column:
    """Flat-map ``to_pairs(key, item)`` over all members' items. Return null on duplicate keys."""

    def parse_member(tokens: Column) -> Column:
        return let(
            _decode_json_string(tokens[0]),
            lambda key: make_pair(
                key, flat_map(_array_tail(tokens), lambda item: to_pairs(key, item))
            ),
        )

    def flatten_if_unique(entries: Column) -> Column:
        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)
        return when(has_unique_keys, flatten(entries["value"]))

    tokens = transform(
        members, lambda m: regexp_extract_all(m, lit(_TEXT_OR_EDITION), 0)
    )
    return let(transform(tokens, parse_member), flatten_if_unique)


def parse_record(line: Column) -> Column:
    """Parse a line into a single-entry map from book id to ``(field, text)`` pairs.

    Returns null if the line is invalid.
    """

    def extract_members(json_text: Column) -> Column:
        return regexp_extract_all(json_text, lit(_MEMBER), 0)

    def parse_string(field: Column, text: Column) -> Column:
        return array(make_pair(field, _decode_json_string(text)))

    def parse_item(field: Column, item: Column) -> Column:
        edition = flatten_edition_pairs(
            field, _members_to_pairs(extract_members(item), parse_string)
        )
        return when(item.startswith("{"), edition).otherwise(parse_string(field, item))

    def build_record(members: Column) -> Column:
        return let(
            _members_to_pairs(_array_tail(members), parse_item),
            lambda pairs: when(
                pairs.isNotNull(), create_map(_decode_json_string(members[0]), pairs)
            ),
        )

    return when(line.rlike(_RECORD), let(extract_members(line), build_record))


def to_field_pairs(field: Column, texts: Column) -> Column:
    """Convert an array of strings to ``(field, text)`` pairs."""
    return transform(texts, lambda text: make_pair(field, text))


def flatten_edition_pairs(field: Column, edition_pairs: Column) -> Column:
    """Emit each edition value twice: keyed by its own property and by the parent field."""
    return flat_map(
        edition_pairs, lambda pair: array(pair, make_pair(field, pair["value"]))
    )


def strip_english_suffix(pairs: Column) -> Column:
    """Strip a single trailing ``@en`` from each pair's value, if present."""

    def strip_suffix(text: Column) -> Column:
        stripped = trim_bytes(text, 0, len(ENGLISH_SUFFIX))
        return when(text.endswith(ENGLISH_SUFFIX), stripped).otherwise(text)

    return transform(
        pairs, lambda entry: make_pair(entry["key"], strip_suffix(entry["value"]))
    )


def add_id_pair(book_id: Column, pairs: Column) -> Column:
    """Append the book id to the pairs as the ``id`` field."""
    return array_append(pairs, make_pair(lit(ID_FIELD), book_id))
