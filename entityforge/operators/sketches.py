"""Approximate aggregations using bounded-size sketches that each task builds before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from entityforge.functions.text import terms
from entityforge.operators.index import TERM_KEY, TextIndex
from entityforge.operators.keyword_search import filter_word_searches
from entityforge.plans.joins import skew_join

# 2^14 HyperLogLog registers: 8 KB at most per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has an error below 0.03% of the total item count.
MAX_TRACKED_TERMS = 10_000
# Minimum share of a field's tokens for a term to be reported: midway between 0.1% and 0.2%.
MIN_REPORTED_SHARE = 0.0015
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_hll_sketch(column: str) -> Column:
    # Hash first so that the sketch counts empty strings, which it would otherwise ignore.
    return hll_sketch_agg(xxhash64(column), HLL_PRECISION)


def _estimate_cardinality(sketch_column: str) -> Column:
    # Union the sketch with itself so that the estimate is deterministic regardless of input order.
    merged = hll_union_agg(sketch_column)
    return hll_sketch_estimate(hll_union(merged, merged))


def estimate_predicate_cardinality(triples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct subjects and objects per predicate.

    The row with a null predicate is the total for the graph. It merges the per-predicate
    sketches, so the graph is scanned only once.
    """
    return (
        triples.groupBy("predicate")
        .agg(
            count("*").alias("n"),
            _build_hll_sketch("subject").alias("subjects"),
            _build_hll_sketch("object").alias("objects"),
        )
        .rollup("predicate")
        .agg(
            F.sum("n").alias("n_rows"),
            _estimate_cardinality("subjects").alias("est_subjects"),
            _estimate_cardinality("objects").alias("est_objects"),
        )
    )


def find_frequent_terms(index: TextIndex) -> DataFrame:
    """Find each field's frequent terms: all with at least 0.2% of its tokens, none below 0.1%."""
    max_candidates = int(1 / MIN_REPORTED_SHARE) * 2
    return (
        index.occurrences()
        .groupBy("field")
        .agg(
            expr(f"approx_top_k(term, {max_candidates}, {MAX_TRACKED_TERMS})").alias(
                "leading"
            ),
            count("*").alias("n_tokens"),
        )
        .select("field", inline("leading").alias("term", "est_count"), "n_tokens")
        .filter(col("est_count") >= MIN_REPORTED_SHARE * col("n_tokens"))
    )


def estimate_length_quantiles(index: TextIndex, accuracy: int = 10_000) -> DataFrame:
    """Return each field's book count, approximate length quantiles and maximum length in terms."""
    length = col("length").cast("bigint")
    estimates = percentile_approx(length, list(QUANTILES.values()), accuracy)
    return (
        index.field_lengths()
        .groupBy("field")
        .agg(
            count("*").alias("n_books"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max(length).alias("max_len"),
        )
    )


def build_term_sketches(field_values: DataFrame) -> DataFrame:
    """Build an HLL sketch of the ``books`` for each field and term. Duplicates have no effect."""
    return (
        field_values.select("field", "book_id", explode(terms("value")).alias("term"))
        .groupBy(*TERM_KEY)
        .agg(_build_hll_sketch("book_id").alias("books"))
    )


def estimate_hit_counts(term_sketches: DataFrame, searches: DataFrame) -> DataFrame:
    """Count each word search's distinct terms and estimate how many books contain any of them."""
    query_terms = filter_word_searches(searches).select(
        "search_id",
        "field",
        explode_outer(array_distinct(terms("query_text"))).alias("term"),
    )
    matched_sketches = skew_join(
        term_sketches, query_terms.select(*TERM_KEY).distinct(), TERM_KEY, "left_semi"
    )
    return (
        skew_join(query_terms, matched_sketches, TERM_KEY, "left")
        .groupBy("search_id")
        .agg(
            count("term").cast("int").alias("n_terms"),
            _estimate_cardinality("books").alias("est_hits"),
        )
    )
