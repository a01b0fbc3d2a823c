"""Text analysis shared by indexing and search, so both produce the same terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from entityforge.functions.arrays import group_pairs, make_pair

# A term is a maximal run of letters or numbers.
TERM_PATTERN = r"[\p{L}\p{N}]+"

# By default, the JSON reader rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, in order, with no stop word removal or stemming.

    Null input returns an empty array.
    """
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)


def tokenize_values(values: Column | str) -> Column:
    """Tokenize an array of strings into one term list, with no position gap between values."""
    return terms(array_join(values, " "))


def term_positions(term_list: Column | str, start: Column | int = 0) -> Column:
    """Invert a term list into ``(term, positions)`` structs, counting from ``start``."""
    occurrences = transform(
        term_list, lambda term, position: make_pair(term, position + start)
    )
    return group_pairs(occurrences, "term", "positions")


def is_phrase(query_text: Column) -> Column:
    """Check whether a query starts and ends with a double quote. Returns false for null."""
    return coalesce(query_text.startswith('"') & query_text.endswith('"'), lit(False))


def trim_bytes(text: Column, leading: Column | int, trailing: int = 0) -> Column:
    """Trim ``leading`` and ``trailing`` UTF-8 bytes, which is faster than counting characters."""
    byte_length = octet_length(text) - leading - trailing
    return substring(text.cast("binary"), leading + 1, byte_length).cast("string")


def strip_delimiters(text: Column) -> Column:
    """Strip the enclosing quotes or brackets."""
    return trim_bytes(text, 1, 1)


def unescaped(text: Column) -> Column:
    r"""Decode the escapes ``\" \' \\ \n \r \t \uXXXX`` in text with no unescaped double quotes.

    Decoding uses the JSON reader, which supports these escapes, including surrogate pairs. It only
    runs on strings that contain a backslash.
    """
    decoded = from_json(
        concat(lit('["'), text, lit('"]')),
        "array<string>",
        {
            "allowUnquotedControlChars": "true",
            "allowSingleQuotes": "true",
            **UNLIMITED_STRING_OPTIONS,
        },
    )
    return when(text.contains("\\"), get(decoded, 0)).otherwise(text)
