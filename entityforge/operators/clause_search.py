"""Boolean queries defined by a table of must, should and must_not clauses.

A clause has a unique ``clause_id``, a ``query_id``, ``occur``, ``form``, ``field``, ``term``,
``term2``, ``distance`` and ``boost``. Wildcard, regex, range and fuzzy clauses are first expanded
against the vocabulary, which is far smaller than the postings. There is no limit on the number of
expanded terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from entityforge.functions.arrays import let, collect_sorted_set
from entityforge.functions.patterns import whole, wildcard_to_regex
from entityforge.functions.scoring import bm25_saturation
from entityforge.operators.index import TERM_KEY, TextIndex, filter_by_terms, with_idf
from entityforge.operators.keyword_search import rank_hits
from entityforge.operators.matching import (
    MAX_EDITS,
    is_valid_pattern,
    join_patterns,
    join_ranges,
    fuzzy_join_terms,
)
from entityforge.plans.joins import measured, skew_join, union_all
from entityforge.plans.partitioning import spread
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import HIT_LIMIT

MATCH_KEY = ("clause_id", "book_id")
EXACT_FORMS = ("term", "all")
FORMS = (*EXACT_FORMS, "wildcard", "regex", "range", "fuzzy", "near")

# Number of hash buckets used to join match-all clauses to books.
_BOOK_BUCKETS = 1024


def filter_by_form(clauses: DataFrame, *forms: str) -> DataFrame:
    """Return the clauses whose form is one of ``forms``."""
    return clauses.filter(col("form").isin(*forms))


def filter_exact_queries(clauses: DataFrame) -> DataFrame:
    """Return the clauses of queries that use only exact terms and match-all."""
    inexact_query_ids = (
        clauses.filter(~col("form").isin(*EXACT_FORMS)).select("query_id").distinct()
    )
    return skew_join(clauses, inexact_query_ids, "query_id", "left_anti")


def find_invalid_regex_clauses(clauses: DataFrame) -> DataFrame:
    """Return ``(clause_id, term)`` for regex clauses that fail to compile and so match nothing."""
    regex_clauses = filter_by_form(clauses, "regex").filter(col("term").isNotNull())
    return regex_clauses.filter(~is_valid_pattern(col("term"), whole)).select(
        "clause_id", "term"
    )


def _get_exact_terms(clauses: DataFrame) -> DataFrame:
    return filter_by_form(clauses, "term").select(
        "clause_id", "field", lower("term").alias("term")
    )


def _expand_pattern_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    pattern = when(col("form") == "regex", col("term")).otherwise(
        wildcard_to_regex(lower("term"))
    )
    patterns = filter_by_form(clauses, "wildcard", "regex").select(
        "clause_id", "field", pattern.alias("pattern")
    )
    return join_patterns(vocabulary, "term", patterns, whole, on=["field"])


def _expand_range_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Expand ranges. Bounds are inclusive unless listed in the optional ``excluded`` column."""
    excluded = col("excluded") if "excluded" in clauses.columns else lit([""])
    ranges = filter_by_form(clauses, "range").select(
        "clause_id",
        "field",
        lower("term").alias("low"),
        lower("term2").alias("high"),
        excluded.alias("excluded"),
    )
    terms_in_range = join_ranges(vocabulary, ranges)
    return terms_in_range.filter(~array_contains("excluded", col("term"))).drop(
        "excluded"
    )


def _expand_fuzzy_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Expand fuzzy terms. Edit distance is capped at two unless a ``max_edits`` column is given."""
    if "max_edits" not in clauses.columns:
        clauses = clauses.withColumn("max_edits", least("distance", lit(MAX_EDITS)))
    word = lower("term").alias("word")
    fuzzy_terms = filter_by_form(clauses, "fuzzy").select(
        "clause_id", "field", word, "max_edits"
    )
    return fuzzy_join_terms(vocabulary, fuzzy_terms).drop("word")


_TERM_EXPANDERS = {
    "wildcard": _expand_pattern_terms,
    "regex": _expand_pattern_terms,
    "range": _expand_range_terms,
    "fuzzy": _expand_fuzzy_terms,
}


def _get_proximity_terms(clauses: DataFrame) -> DataFrame:
    return filter_by_form(clauses, "near").select(
        "clause_id",
        "field",
        coalesce("distance", lit(0)).alias("max_slack"),
        posexplode(array(lower("term"), lower("term2"))).alias("side", "term"),
    )


def _expand_terms(
    index: TextIndex, clauses: DataFrame, forms: Sequence[str]
) -> DataFrame:
    """Expand clauses of the given forms into the indexed terms they match."""
    vocabulary = index.vocabulary(filter_by_form(clauses, *forms))
    expanders = dict.fromkeys(_TERM_EXPANDERS[form] for form in forms)
    if len(expanders) > 1:
        vocabulary = spread(materialize(vocabulary), "term")
    return union_all(expand(vocabulary, clauses) for expand in expanders)


def _join_clause_mentions(
    index: TextIndex, clauses: DataFrame, *forms: str
) -> DataFrame:
    clause_terms = materialize(_expand_terms(index, clauses, forms))
    return skew_join(
        filter_by_terms(index.mentions(), clause_terms), clause_terms, TERM_KEY
    )


def _min_slop(first: Column, second: Column) -> Column:
    """Minimize ``abs(q - p - 1)`` over distinct positions p in ``first`` and q in ``second``.

    The closest pair is adjacent in the merged list, so one sort avoids comparing all pairs.
    """

    def tag_positions(positions: Column, is_first: bool) -> Column:
        return transform(
            positions,
            lambda pos: struct(pos.alias("at"), lit(is_first).alias("is_first")),
        )

    def compute_slop(left: Column, right: Column) -> Column:
        gap = right["at"] - left["at"]
        is_pair = (left["is_first"] != right["is_first"]) & (gap > 0)
        return when(is_pair, when(left["is_first"], gap - 1).otherwise(gap + 1))

    return let(
        sort_array(concat(tag_positions(first, True), tag_positions(second, False))),
        lambda merged: array_min(
            zip_with(merged, F.slice(merged, 2, size(merged)), compute_slop)
        ),
    )


def _match_proximity(postings: DataFrame) -> DataFrame:
    first_positions, second_positions = (
        F.max(when(col("side") == side, col("positions"))).alias(name)
        for side, name in enumerate(("first", "second"))
    )
    return (
        postings.groupBy(*MATCH_KEY, "max_slack")
        .agg(first_positions, second_positions)
        .withColumn("min_slack", _min_slop(col("first"), col("second")))
        .filter("min_slack <= max_slack")
        .select(*MATCH_KEY, "min_slack")
    )


def _match_all(index: TextIndex, clauses: DataFrame) -> DataFrame:
    buckets = explode(sequence(lit(0), lit(_BOOK_BUCKETS - 1)))
    return skew_join(
        index.books().withColumn("slice", pmod(F.hash("book_id"), lit(_BOOK_BUCKETS))),
        measured(
            filter_by_form(clauses, "all").select("clause_id", buckets.alias("slice"))
        ),
        "slice",
    ).select(*MATCH_KEY)


def find_pattern_hits(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return the fully ``matched`` terms for each wildcard or regex clause and book."""
    mentions = _join_clause_mentions(index, clauses, "wildcard", "regex")
    return mentions.groupBy(*MATCH_KEY).agg(collect_sorted_set("term").alias("matched"))


def find_range_hits(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return the distinct in-range term count and smallest term for each range clause and book."""
    mentions = _join_clause_mentions(index, clauses, "range")
    return mentions.groupBy(*MATCH_KEY).agg(
        count_distinct("term").cast("int").alias("n_terms"),
        F.min("term").alias("first_term"),
    )


def find_fuzzy_hits(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return the closest match per fuzzy clause and book. Edits are capped at two by default."""
    return (
        _join_clause_mentions(index, clauses, "fuzzy")
        .groupBy(*MATCH_KEY)
        .agg(F.min(struct("edits", "term")).alias("best"))
        .select(*MATCH_KEY, col("best.term").alias("best_term"), "best.edits")
    )


def find_proximity_hits(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return the minimum slop for each near clause and book, if it is within ``distance``."""
    clause_terms = _get_proximity_terms(clauses)
    return _match_proximity(
        skew_join(index.postings_of(clause_terms), clause_terms, TERM_KEY)
    )


def _get_clause_terms(
    index: TextIndex, clauses: DataFrame, forms: set[str]
) -> DataFrame:
    """Return each clause's search terms, reading the vocabulary only for forms that need it."""
    exact_terms = _get_exact_terms(clauses).withColumn("edits", lit(0))
    literal_terms = union_all([exact_terms, _get_proximity_terms(clauses)])
    forms_to_expand = sorted(forms & _TERM_EXPANDERS.keys())
    if not forms_to_expand:
        return literal_terms
    return materialize(
        union_all([literal_terms, _expand_terms(index, clauses, forms_to_expand)])
    )


def match_clauses(
    index: TextIndex, clauses: DataFrame, scored: bool = False
) -> DataFrame:
    """Return ``(clause_id, book_id, score)`` for clauses of all forms, reading the postings once.

    If ``scored``, an exact term scores by BM25 and a fuzzy one by the BM25 of its best term
    divided by ``1 + edits``. Every other match scores 1. An unknown form matches nothing.
    """
    forms = set(filter_by_form(clauses, *FORMS).agg(collect_set("form")).first()[0])
    clause_terms = _get_clause_terms(index, clauses, forms)
    score = lit(1.0)
    if scored:
        postings, statistics = index.ranking_inputs(clause_terms)
        doc_frequencies = postings.groupBy(*TERM_KEY).agg(count("*").alias("df"))
        matched_terms = skew_join(clause_terms, doc_frequencies, TERM_KEY)
        clause_terms = materialize(with_idf(matched_terms, statistics))
        score = coalesce(
            col("idf") * bm25_saturation(col("tf")) / (1 + col("edits")), score
        )
    elif "near" in forms:
        postings = materialize(index.postings_of(clause_terms))
    else:
        postings = filter_by_terms(index.mentions(), clause_terms)

    matched_postings = skew_join(postings, clause_terms, TERM_KEY)
    is_near = col("side").isNotNull()
    matches = [
        matched_postings.filter(~is_near)
        .groupBy(*MATCH_KEY)
        .agg(F.max(score).alias("score"))
    ]
    if "near" in forms:
        matches.append(
            _match_proximity(matched_postings.filter(is_near)).drop("min_slack")
        )
    if "all" in forms:
        matches.append(_match_all(index, clauses))
    return union_all(matches).fillna({"score": 1.0})


def combine_clauses(matches: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return ``(query_id, book_id, n_should, clause_ids, score)`` for the hits of each query.

    A hit matches every must clause and no must_not clause. Without must clauses, it has to match
    at least one should clause. Its score is the sum of the boosted clause scores.
    """

    def count_clauses(occur: str) -> Column:
        return count_if(col("occur") == occur).alias(f"n_{occur}")

    valid_clauses = clauses.filter(
        col("occur").isin("must", "should", "must_not")
    ).select(
        "clause_id", "query_id", "occur", coalesce("boost", lit(1.0)).alias("boost")
    )
    required_counts = (
        valid_clauses.groupBy("query_id")
        .agg(count_clauses("must"))
        .toDF("query_id", "n_required")
    )
    match_stats = (
        skew_join(matches, valid_clauses, "clause_id")
        .groupBy("query_id", "book_id")
        .agg(
            *map(count_clauses, ("must", "should", "must_not")),
            collect_sorted_set("clause_id").alias("clause_ids"),
            F.sum(col("boost") * col("score")).alias("score"),
        )
    )
    return (
        skew_join(match_stats.filter("n_must_not = 0"), required_counts, "query_id")
        .filter("n_must = n_required")
        .select(
            "query_id", "book_id", col("n_should").cast("int"), "clause_ids", "score"
        )
    )


def query_hits(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return all hits for each query, with ``n_should`` and the matching ``clause_ids``."""
    return combine_clauses(match_clauses(index, clauses), clauses).drop("score")


def get_top_query_hits(
    index: TextIndex, clauses: DataFrame, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` hits per query. Boosts affect scores but not which books match."""
    scored_hits = combine_clauses(match_clauses(index, clauses, scored=True), clauses)
    return rank_hits(scored_hits, "query_id", limit)
