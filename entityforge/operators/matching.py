"""Regex, range and fuzzy joins on text columns.

Each join derives a blocking key that every true match is guaranteed to share, equi-joins on it, and
then applies the exact predicate to the full text. This prunes most pairs without losing a match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    regexp_like,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from entityforge.functions.patterns import (
    has_ngram,
    is_valid_regex,
    extract_text_ngrams,
    extract_required_ngrams,
    whole,
)
from entityforge.plans.joins import measured, skew_join

MAX_EDITS = 2
# Deletion keys are built from a prefix of this length, which caps the number of keys per word.
_DELETION_WINDOW = 16
_LONG_WORD_LENGTH = 64
_STEM_LENGTH = 3
_MAX_PREFIX_BUCKET = 384


def is_valid_pattern(pattern: Column, match_mode: Callable[[Column], Column]) -> Column:
    """Check that the pattern is a valid regex both before and after applying ``match_mode``."""
    return is_valid_regex(pattern) & is_valid_regex(match_mode(pattern))


def join_patterns(
    texts: DataFrame,
    text_column: str,
    patterns: DataFrame,
    match_mode: Callable[[Column], Column],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the valid regexes (column ``pattern``) that match its ``text_column``.

    ``match_mode`` is ``anywhere`` or ``whole``. Patterns are deduplicated and evaluated only on
    texts containing an n-gram of one of their literals. A pattern with no literal must be evaluated
    on every text.
    """
    pattern = col("pattern")
    text = col(text_column)
    valid_patterns = patterns.filter(is_valid_pattern(pattern, match_mode))
    pattern_ngrams = (
        valid_patterns.select(*on, pattern)
        .distinct()
        .withColumns(
            {
                "regex": match_mode(pattern),
                "grams": extract_required_ngrams(pattern, match_mode is whole),
            }
        )
        .withColumn("gram", explode_outer("grams"))
    )
    text_ngrams = texts.withColumn("gram", explode(extract_text_ngrams(text)))
    first_shared_ngram = get(F.filter("grams", lambda gram: has_ngram(text, gram)), 0)
    matches = (
        skew_join(text_ngrams, measured(pattern_ngrams), [*on, "gram"])
        .filter(regexp_like(text, "regex") & (col("gram") == first_shared_ngram))
        .drop("gram", "grams", "regex")
    )
    return skew_join(matches, valid_patterns, [*on, "pattern"]).drop("pattern")


def join_ranges(dictionary: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each ``(field, term)`` to the ranges ``(field, low, high)`` that contain it.

    Bounds are inclusive, and null means unbounded. Every term in a range starts with the common
    prefix of its bounds, so that prefix is the join key. A range with no common prefix gets one key
    per first-character bucket between its bounds.
    """
    low = col("low")
    high = col("high")
    term = col("term")
    lengths = range(_STEM_LENGTH, 0, -1)
    common_prefixes = [
        when(low.substr(1, n) == high.substr(1, n), low.substr(1, n)) for n in lengths
    ]
    prefix = coalesce(*common_prefixes, lit(""))
    low_bucket = zeroifnull(_prefix_bucket(low))
    high_bucket = coalesce(_prefix_bucket(high), lit(_MAX_PREFIX_BUCKET))
    bucket_keys = transform(
        sequence(low_bucket, greatest(low_bucket, high_bucket)), lambda n: xxhash64(n)
    )
    range_keys = when(prefix != "", array(xxhash64(prefix))).otherwise(bucket_keys)
    term_prefixes = [term.substr(1, n) for n in lengths]
    term_keys = array_distinct(
        array(*map(xxhash64, [*term_prefixes, _prefix_bucket(term)]))
    )
    return (
        skew_join(
            dictionary.withColumn("stem", explode(term_keys)),
            measured(ranges.withColumn("stem", explode(range_keys))),
            ["field", "stem"],
        )
        .filter((low.isNull() | (low <= term)) & (high.isNull() | (term <= high)))
        .drop("stem", "low", "high")
    )


def _prefix_bucket(text: Column) -> Column:
    """Bucket by first character, in sort order: one per ASCII character or 256 other code points."""
    code_point = F.ascii(text)
    non_ascii_bucket = least(128 + shiftright(code_point, 8), lit(_MAX_PREFIX_BUCKET))
    return when(code_point >= 128, non_ascii_bucket).otherwise(code_point)


def _with_deletion_keys(
    df: DataFrame, word_column: str, max_edits: Column
) -> DataFrame:
    """Emit one row per way of deleting up to ``max_edits`` characters, keyed by the result's hash."""

    def delete_char(text: Column, position: Column) -> Column:
        return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))

    remaining = col("_kept")
    first_pos = col("_first")
    second_pos = col("_second")
    max_first_pos = when(max_edits >= 1, F.length(remaining)).otherwise(0)
    max_second_pos = when((max_edits >= 2) & (first_pos > 0), first_pos - 1).otherwise(
        0
    )
    return (
        df.withColumn("_kept", substring(word_column, 1, _DELETION_WINDOW))
        .withColumn("_first", explode(sequence(lit(0), max_first_pos)))
        .withColumn("_kept", delete_char(remaining, first_pos))
        .withColumn("_second", explode(sequence(lit(0), max_second_pos)))
        .select(
            *df.columns,
            xxhash64(delete_char(remaining, second_pos)).alias("deletion_key"),
        )
    )


def fuzzy_join_terms(dictionary: DataFrame, words: DataFrame) -> DataFrame:
    """Fuzzy-join ``(field, term)`` to ``(field, word, max_edits)``, adding the distance ``edits``.

    Uses symmetric deletion: two words within k edits become equal after at most k deletions from
    each, as do their equal-length prefixes. Above ``MAX_EDITS`` this would generate too many keys,
    so the word is compared with terms of similar length instead.
    """
    length = F.length("word")
    max_edits = col("max_edits")
    low_edit_words = words.filter(max_edits <= MAX_EDITS)
    high_edit_words = words.filter(max_edits > MAX_EDITS)
    pairs = skew_join(
        _with_deletion_keys(dictionary, "term", lit(MAX_EDITS)),
        measured(_with_deletion_keys(low_edit_words, "word", max_edits)),
        ["field", "deletion_key"],
    )
    pairs = pairs.drop("deletion_key").withColumn(
        "edits", levenshtein("term", "word", MAX_EDITS)
    )
    if not high_edit_words.isEmpty():
        min_length = greatest(length - max_edits, lit(0))
        max_length = length + max_edits
        buckets = explode(
            sequence(_length_bucket(min_length), _length_bucket(max_length))
        )
        length_pairs = skew_join(
            dictionary.withColumn("class", _length_bucket(F.length("term"))),
            measured(high_edit_words.withColumn("class", buckets)),
            ["field", "class"],
        )
        length_pairs = length_pairs.drop("class").withColumn(
            "edits", levenshtein("term", "word")
        )
        pairs = pairs.unionByName(length_pairs)
    return pairs.filter(col("edits").between(0, max_edits)).drop("max_edits").distinct()


def _length_bucket(length: Column) -> Column:
    return least(length, lit(_LONG_WORD_LENGTH))
