"""Sloppy phrase (proximity) search for phrases of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from entityforge.functions.scoring import bm25_saturation
from entityforge.operators.index import TextIndex
from entityforge.operators.keyword_search import (
    HIT_KEY,
    fetch_postings,
    find_phrase_candidates,
)


def find_sloppy_phrase_hits(index: TextIndex, phrases: DataFrame) -> DataFrame:
    """Return ``(search_id, book_id, score)`` for ``(search_id, field, query_text, slop)`` phrases.

    A term's *shift* is its position minus its offset in the phrase. The phrase matches where its
    terms occupy distinct positions whose shifts differ by at most ``slop``, so 0 or null requires
    an exact match and transposing adjacent terms costs 2. Each match adds ``1 / (1 + spread of the
    shifts)`` to the frequency used for BM25 scoring.

    Shifts are grouped into overlapping buckets about twice as wide as the slop, so the work per
    bucket is bounded regardless of text length. Most buckets have too few terms and are filtered
    out before aggregation.
    """
    quoted = concat(lit('"'), "query_text", lit('"'))
    slop = coalesce("slop", lit(0)).cast("bigint")
    query_terms, postings = fetch_postings(
        index, phrases.withColumns({"query_text": quoted, "slop": slop}), weighted=True
    )

    shift = col("position") - col("offset")
    bucket = _shift_bucket(shift)
    hit_columns = [*HIT_KEY, "weight", "length", "avg_len"]
    bucket_window = Window.partitionBy("book_id", "search_id", "block")
    starts = F.filter(
        array_distinct("found.shift"),
        lambda start: _shift_bucket(start) == col("block"),
    )
    return (
        find_phrase_candidates(query_terms, postings)
        .withColumn("offset", explode("offsets"))
        .select(
            *hit_columns,
            "n_words",
            "slop",
            "offset",
            explode("positions").alias("position"),
        )
        .withColumn("block", explode(array(bucket - 1, bucket)))
        .withColumn("n_found", count("*").over(bucket_window))
        .filter("n_found >= n_words")
        .groupBy(*hit_columns, "n_words", "slop", "block")
        .agg(
            sort_array(collect_list(struct("offset", shift.alias("shift")))).alias(
                "found"
            )
        )
        .select(
            *hit_columns, explode(transform(starts, _min_spread_from)).alias("spread")
        )
        .filter(col("spread").isNotNull())
        .groupBy(*hit_columns)
        .agg(
            (col("weight") * bm25_saturation(F.sum(1 / (1 + col("spread"))))).alias(
                "score"
            )
        )
        .select(*HIT_KEY, "score")
    )


def _shift_bucket(shift: Column) -> Column:
    return floor(shift / (col("slop") + 1))


def _min_spread_from(start: Column) -> Column:
    """Return the smallest spread of a match whose minimum shift is ``start``, or null if none.

    Each term is greedily assigned its first position within the slop that no earlier term uses.
    """

    def assign_position(positions: Column, occurrence: Column) -> Column:
        position = occurrence["shift"] + occurrence["offset"]
        is_valid = (
            (occurrence["offset"] == size(positions))
            & occurrence["shift"].between(start, start + col("slop"))
            & ~array_contains(positions, position)
        )
        return when(is_valid, array_append(positions, position)).otherwise(positions)

    def compute_spread(positions: Column) -> Column:
        shifts = transform(positions, lambda position, offset: position - offset)
        is_match = (size(positions) == col("n_words")) & (array_min(shifts) == start)
        return when(is_match, array_max(shifts) - start)

    return aggregate(
        "found", array().cast("array<int>"), assign_position, compute_spread
    )
