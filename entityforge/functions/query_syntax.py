"""Tokenizer for the classic query syntax, implemented as a single regular expression.

A token is a word, ``"phrase"``, ``[low TO high]``, ``/regex/`` or a parenthesis, plus optional
prefixes (``AND`` or ``OR``, then ``+``, ``-`` or ``NOT``, then ``field:``) and suffixes
(``~distance`` and ``^boost``, in either order). Whitespace is allowed between these parts.
A backslash escapes the next character, or starts a Unicode escape with ``u`` and four hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from entityforge.functions.arrays import let
from entityforge.functions.text import unescaped

_WHITESPACE_CHARS = r" \t\r\n\x{3000}"
_SPACE = rf"[{_WHITESPACE_CHARS}]*+"
_ESCAPE = r"\\(?:u[0-9A-Fa-f]{4}|[^u])"
_WORD_CHARACTER = rf'(?:[^{_WHITESPACE_CHARS}!():^\[\]"{{}}~\\/]|{_ESCAPE})'
_WORD_END = rf"(?!{_WORD_CHARACTER})"
_STANDALONE_OPERATOR = rf"[+!-](?=[{_WHITESPACE_CHARS}])"
_WORD = rf"{_STANDALONE_OPERATOR}|(?![+-]|(?:AND|OR|NOT|&&|\|\|){_WORD_END}){_WORD_CHARACTER}++"
_QUOTED = rf'"(?:[^"\\]++|{_ESCAPE})*+"'
_RANGE_BOUND = rf"{_QUOTED}|(?:[^{_WHITESPACE_CHARS}\]}}\\]++|{_ESCAPE})++"
_NUMBER = r"[0-9]++(?:\.[0-9]++)?+"
_BOOST = rf"{_SPACE}\^{_SPACE}{_NUMBER}"
_DISTANCE = rf"{_SPACE}~(?:{_NUMBER})?+"

# Names of the capture groups in ``_TOKEN``, in order.
TOKEN_PARTS = (
    "conjunction modifier field_name parenthesis phrase regex "
    "low_bracket low high high_bracket word suffixes"
).split()
_TOKEN = (
    rf"(?s)\G{_SPACE}(?:(AND|OR|&&|\|\|){_WORD_END}{_SPACE})?+"
    rf"(?:(?!{_STANDALONE_OPERATOR})([+!-]|NOT{_WORD_END}){_SPACE})?+"
    rf"(?:({_WORD}){_SPACE}:{_SPACE})?+"
    rf"(?:([()])|({_QUOTED})|(/(?:[^/\\]++|\\.)*+/)"
    rf"|([\[{{]){_SPACE}({_RANGE_BOUND})[{_WHITESPACE_CHARS}]++TO[{_WHITESPACE_CHARS}]++({_RANGE_BOUND}){_SPACE}([\]}}])|({_WORD}))"
    rf"({_BOOST}(?:{_DISTANCE})?+|{_DISTANCE}(?:{_BOOST})?+)?+"
)


def is_simple_query(text: Column) -> Column:
    """Check whether a query is a single phrase or one or more plain words. Never returns null."""
    plain_word = r"(?!(?:AND|OR|NOT)(?!\S))[\p{L}\p{N}][\p{L}\p{N}.,'_-]*+"
    pattern = rf'\A(?:"[^"\\]*+"|(?:\s*+{plain_word})++\s*+)\z'
    return coalesce(text, lit("")).rlike(pattern)


def tokenize_query(text: Column) -> Column:
    """Split a query into raw tokens, stopping at the first position where no token matches."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def parse_token(token: Column | str) -> dict[str, Column]:
    """Parse a token into ``TOKEN_PARTS``, splitting its suffixes into ``boost`` and ``distance``.

    ``distance`` includes the tilde. Missing parts are empty strings.
    """
    parts = {
        name: regexp_extract(token, _TOKEN, group)
        for group, name in enumerate(TOKEN_PARTS, 1)
    }
    suffixes = parts.pop("suffixes")
    return parts | {
        "boost": regexp_extract(suffixes, rf"\^{_SPACE}({_NUMBER})", 1),
        "distance": regexp_extract(suffixes, rf"~(?:{_NUMBER})?+", 0),
    }


def _normalize_backslashes(text: Column | str) -> Column:
    """Rewrite escaped backslashes as Unicode escapes, so every backslash starts an escape."""
    return replace(text, lit("\\\\"), lit("\\u005c"))


def unescape_text(text: Column | str) -> Column:
    """Replace each escape sequence with its literal character."""
    normalized = regexp_replace(_normalize_backslashes(text), r"\\([^u])", "$1")
    return let(replace(normalized, lit('"'), lit('\\"')), unescaped)


def to_wildcard_pattern(word: Column) -> Column:
    """Unescape a word. An escaped ``*`` or ``?`` becomes a space, since no term can contain it."""
    escaped_wildcard = r"\\(?:[*?]|u002[Aa]|u003[Ff])"
    return unescape_text(
        regexp_replace(_normalize_backslashes(word), escaped_wildcard, " ")
    )


def has_wildcard(word: Column) -> Column:
    """Check whether a word contains an unescaped ``*`` or ``?``."""
    return word.rlike(r"(?s)\A(?:[^*?\\]++|\\.)*+[*?]")
