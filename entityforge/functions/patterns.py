"""Regular expressions and wildcards that arrive as data rather than as code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    translate,
    try_reflect,
    when,
)

from entityforge.functions.arrays import let

# A gram is up to three letters or numbers. Before them, ^ stands for the start of a text.
NGRAM_LENGTH = 3
_START_MARKER = "^"
_ESCAPE_OR_CLASS = r"\\[\p{Punct} dDsSwWbBAzZnrt]|\[\^?+[^\[\]\\]++\]"
# Patterns with flags, look-arounds, quoting or nested classes are not looked into.
_SUPPORTED_SYNTAX = rf"\A(?:[^\\\[(]++|{_ESCAPE_OR_CLASS}|\((?:\?:|(?!\?)))*+\z"
# Rewrites, in this order, that leave only alternatives of required literals between other signs.
_LITERAL_EXTRACTION_RULES = (
    (_ESCAPE_OR_CLASS, "."),
    (r"\(\?:", "("),
    (r"\{0++(?:,[0-9]*+)?+\}", "*"),
    (r"\{[^}]*+\}", "+"),
    (r"\A\^?+\(([^()]*+)\)\$?+\z", "$1"),
    *[(r"\(([^()|]*+)\)(?![?*])|\([^()]*+\)", ".$1.")] * 3,
    (r"(?s)\A.*[()].*", ""),
    (r"[^|][?*]", "."),
)
# Everything up to the next dollar sign that is neither escaped nor inside brackets.
_UP_TO_END_ANCHOR = r"(?s)\G((?:[^$\\\[]++|\\.|\[\^?+\]?+(?:[^\]\\]++|\\.)*+\])*+)\$"


def is_valid_regex(pattern: Column) -> Column:
    """Whether the pattern compiles in the engine that will run it. Null is not valid."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def anywhere(pattern: Column) -> Column:
    """The pattern with ``$`` meaning the very end, not also the place before a last line break."""
    return regexp_replace(pattern, _UP_TO_END_ANCHOR, r"$1\\z")


def whole(pattern: Column) -> Column:
    """The pattern, with every alternative made to cover a whole text."""
    return concat(lit(r"\A(?:"), pattern, lit(r")\z"))


def wildcard_to_regex(wildcard: Column) -> Column:
    """Translate ``*`` and ``?``; every other character stands for itself."""
    literal = regexp_replace(wildcard, r"[\p{Punct}&&[^*?]]", r"\\$0")
    return regexp_replace(translate(literal, "?", "."), r"\*+", ".*")


def extract_required_ngrams(pattern: Column, from_start: bool = False) -> Column:
    """Grams of which every match has at least one: that of each alternative's longest literal.

    ``from_start`` says that a match must begin with the text. If an alternative has no literal,
    the only gram is the start itself, which every text has.
    """

    def of_alternative(alternative: Column) -> Column:
        anchored = concat(lit(_START_MARKER if from_start else ""), alternative)
        literals = regexp_extract_all(anchored, lit(r"\^?+[\p{L}\p{N}]++"), 0)
        by_length = transform(
            literals, lambda text: struct(length(text), text.alias("text"))
        )
        longest = coalesce(array_max(by_length)["text"], lit(_START_MARKER))
        return right(longest, lit(NGRAM_LENGTH))

    def simplified(grams: Column) -> Column:
        return when(
            array_contains(grams, _START_MARKER), lit([_START_MARKER])
        ).otherwise(grams)

    outline = when(pattern.rlike(_SUPPORTED_SYNTAX), pattern).otherwise("")
    for written, simpler in _LITERAL_EXTRACTION_RULES:
        outline = regexp_replace(outline, written, simpler)
    return let(
        array_distinct(transform(split(outline, r"\|"), of_alternative)), simplified
    )


def has_ngram(text: Column, gram: Column) -> Column:
    """Whether the gram is among the text's ``offered_grams``."""
    return concat(lit(_START_MARKER), text).contains(gram)


def extract_text_ngrams(text: Column) -> Column:
    """All distinct grams of a text."""
    marked = concat(lit(_START_MARKER), text)
    grams = (rf"(?=([\^\p{{L}}\p{{N}}]{{{n}}}))" for n in range(1, NGRAM_LENGTH + 1))
    return array_distinct(
        concat(*(regexp_extract_all(marked, lit(g), 1) for g in grams))
    )
