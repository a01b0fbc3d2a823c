"""Batch evaluation of word and phrase searches.

``searches`` has a unique ``search_id``, a ``field`` and a ``query_text``. A double-quoted query is
a phrase, whose terms must appear consecutively; other queries match on any of their terms. The
batch is joined with the postings, so its cost scales with the number of postings it matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from entityforge.functions.arrays import collect_sorted_set
from entityforge.functions.scoring import score_desc_order, round_score, bm25_saturation
from entityforge.functions.signatures import might_contain_all, signature_over_group
from entityforge.functions.text import is_phrase, term_positions, terms
from entityforge.operators.index import TERM_KEY, TextIndex, filter_by_terms, with_idf
from entityforge.operators.word_scores import (
    score_all_matches,
    score_top_k_candidates,
    sum_term_scores,
)
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import HIT_LIMIT

HIT_KEY = ("search_id", "book_id")
# Signature prefiltering costs an extra shuffle, so it only runs above this many phrase lookups.
SCREEN_ABOVE = 500_000


def filter_phrase_searches(searches: DataFrame) -> DataFrame:
    """Return the phrase searches."""
    return searches.filter(is_phrase(col("query_text")))


def filter_word_searches(searches: DataFrame) -> DataFrame:
    """Return the non-phrase searches, including those with no query text."""
    return searches.filter(~is_phrase(col("query_text")))


def tokenize_searches(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct term, with the term's ``offsets`` in the query.

    All columns except ``query_text`` are passed through.
    """
    return searches.withColumn("words", terms("query_text")).select(
        *(column for column in searches.columns if column != "query_text"),
        is_phrase(col("query_text")).alias("is_phrase"),
        size("words").alias("n_words"),
        inline(term_positions("words")).alias("term", "offsets"),
    )


def fetch_postings(
    index: TextIndex, searches: DataFrame, weighted: bool
) -> tuple[DataFrame, DataFrame]:
    """Read the index once and return a batch's query terms and their postings, both materialized.

    Each term gets its ``df``, plus ``is_rarest`` and ``max_df`` within its search. If ``weighted``,
    it also gets ``avg_len`` and a ``weight``: idf times query term frequency, summed over all
    terms in the case of a phrase.
    """
    query_terms = tokenize_searches(searches)
    if weighted:
        postings, field_stats = index.ranking_inputs(query_terms)
    else:
        postings = materialize(index.postings_of(query_terms))
    doc_freqs = postings.groupBy(*TERM_KEY).agg(count("*").alias("df"))
    query_terms = skew_join(query_terms, doc_freqs, TERM_KEY, "left").fillna({"df": 0})
    search_window = Window.partitionBy("search_id")
    if weighted:
        weight = col("idf") * size("offsets")
        query_terms = with_idf(query_terms, field_stats).withColumn(
            "weight",
            when(col("is_phrase"), F.sum(weight).over(search_window)).otherwise(weight),
        )
    per_search_cols = {
        "is_rarest": row_number().over(search_window.orderBy("df", "term")) == 1,
        "max_df": F.max("df").over(search_window),
    }
    return materialize(query_terms.withColumns(per_search_cols)), postings


def find_phrase_candidates(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the postings of each phrase's terms, limited to books containing its rarest term.

    Starting from the rarest term avoids joining all postings of a term like "the" to every phrase
    that uses it. They are looked up by term and book instead, an evenly distributed join key. If
    the number of lookups exceeds both the terms' posting count and ``SCREEN_ABOVE``, a signature
    prefilter first drops books that cannot contain all terms.
    """
    phrase_terms = query_terms.filter("is_phrase")
    lookup_count = F.sum(when(col("is_rarest"), col("df") * col("n_words")))
    term_stats = phrase_terms.groupBy(*TERM_KEY).agg(
        lookup_count.alias("n"), F.max("df").alias("df")
    )
    n_lookups, n_postings = term_stats.agg(
        *(zeroifnull(F.sum(c)) for c in ("n", "df"))
    ).first()
    if n_lookups > max(n_postings, SCREEN_ABOVE):
        postings = skew_join(
            postings, term_stats.select(*TERM_KEY), TERM_KEY, "left_semi"
        )
        with_signatures = postings.withColumn(
            "signature", signature_over_group("book_id", "field")
        )
        rarest_terms = phrase_terms.withColumn(
            "wanted", signature_over_group("search_id")
        ).filter("is_rarest")
        is_candidate = might_contain_all(col("signature"), col("wanted"))
        candidates = skew_join(with_signatures, rarest_terms, TERM_KEY).filter(
            is_candidate
        )
    else:
        candidates = skew_join(postings, phrase_terms.filter("is_rarest"), TERM_KEY)
    lookups = skew_join(candidates.select(*HIT_KEY), phrase_terms, "search_id")
    return lookups.join(postings, [*TERM_KEY, "book_id"])


def _match_phrases(candidates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per phrase and matching book, with the match positions in ``starts``."""
    aligned_positions = transform(
        "offsets",
        lambda offset: transform("positions", lambda position: position - offset),
    )
    position_lists = col("lists")
    phrase_starts = aggregate(
        position_lists, position_lists[0], lambda acc, x: array_intersect(acc, x)
    )
    return (
        candidates.groupBy(*HIT_KEY, "n_words", *carry)
        .agg(
            flatten(collect_list(aligned_positions))
            .cast("array<array<int>>")
            .alias("lists")
        )
        .filter(size(position_lists) == col("n_words"))
        .withColumn("starts", phrase_starts)
        .filter(size("starts") > 0)
        .drop("lists")
    )


def hits(index: TextIndex, searches: DataFrame) -> DataFrame:
    """Return all distinct matching ``(search_id, book_id)`` pairs."""
    query_terms, postings = fetch_postings(index, searches, weighted=False)
    word_hits = skew_join(
        postings, query_terms.filter("NOT is_phrase"), TERM_KEY
    ).select(*HIT_KEY)
    phrase_hits = _match_phrases(find_phrase_candidates(query_terms, postings)).select(
        *HIT_KEY
    )
    return word_hits.distinct().unionByName(phrase_hits)


def find_searches_with_hits(index: TextIndex, searches: DataFrame) -> DataFrame:
    """Return each ``search_id`` with at least one hit, without enumerating word search hits."""
    query_terms, postings = fetch_postings(index, searches, weighted=False)
    word_search_ids = query_terms.filter("NOT is_phrase AND df > 0").select("search_id")
    phrase_search_ids = _match_phrases(
        find_phrase_candidates(query_terms, postings)
    ).select("search_id")
    return word_search_ids.unionByName(phrase_search_ids).distinct()


def _score_phrases(candidates: DataFrame) -> DataFrame:
    return _match_phrases(candidates, carry=["weight", "length", "avg_len"]).select(
        *HIT_KEY, (col("weight") * bm25_saturation(size("starts"))).alias("score")
    )


def score_pairs(index: TextIndex, searches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the hits among distinct ``(search_id, book_id)`` pairs, with their BM25 ``score``.

    A phrase is scored as a single term using the sum of its terms' idf. Books outside ``pairs``
    contribute only to the corpus statistics.
    """
    query_terms, postings = fetch_postings(index, searches, weighted=True)
    lookups = skew_join(pairs.select(*HIT_KEY), query_terms, "search_id")
    matches = lookups.join(postings, [*TERM_KEY, "book_id"])
    word_scores = sum_term_scores(matches.filter("NOT is_phrase"))
    return word_scores.unionByName(_score_phrases(matches.filter("is_phrase")))


def rank_hits(scored: DataFrame, query_key: str, limit: int = HIT_LIMIT) -> DataFrame:
    """Return ``(query_key, hit_rank, book_id, score)`` for the top ``limit`` hits per query."""
    ranked = top_per_group(scored, [query_key], score_desc_order(), limit, "hit_rank")
    return ranked.select(query_key, "hit_rank", "book_id", "score")


def best_hits(
    index: TextIndex, searches: DataFrame, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` hits per search by score, breaking ties by book id."""
    query_terms, postings = fetch_postings(index, searches, weighted=True)
    word_scores = score_top_k_candidates(
        query_terms.filter("NOT is_phrase"), postings, limit
    )
    phrase_scores = _score_phrases(find_phrase_candidates(query_terms, postings))
    return rank_hits(word_scores.unionByName(phrase_scores), "search_id", limit)


def get_top_hit_per_search(
    index: TextIndex, searches: DataFrame, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return the top hit, its score and the hit count ``found`` for each search with hits.

    ``found`` is capped at ``limit``. A word search with a term in at least ``limit`` books is known
    to reach the cap, so its hits are not counted and all but the top one can be pruned.
    """
    query_terms, postings = fetch_postings(index, searches, weighted=True)
    non_phrase_terms = query_terms.filter("NOT is_phrase")
    reaches_limit = col("max_df") >= limit
    partial_results = [
        non_phrase_terms.filter(reaches_limit).select("search_id", "max_df"),
        score_top_k_candidates(non_phrase_terms.filter(reaches_limit), postings, 1),
        score_all_matches(non_phrase_terms.filter(~reaches_limit), postings),
        _score_phrases(find_phrase_candidates(query_terms, postings)),
    ]
    hit = when(
        isnotnull("book_id"), struct(-round_score(col("score")), "book_id", "score")
    )
    hit_count = least(coalesce(F.max("max_df"), count("book_id")), lit(limit))
    return (
        union_all(partial_results)
        .groupBy("search_id")
        .agg(hit_count.cast("int").alias("found"), F.min(hit).alias("top"))
        .selectExpr(
            "search_id", "found", "top.book_id AS top_book_id", "top.score AS top_score"
        )
    )


def count_hits(
    index: TextIndex, searches: DataFrame, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return each search's ``status``, total ``n_hits``, and ``n_returned`` capped at ``limit``."""
    status = (
        when(col("is_known").isNull(), "unknown_field")
        .when(size(terms("query_text")) == 0, "no_terms")
        .otherwise("ok")
    )
    hit_counts = (
        hits(index, searches).groupBy("search_id").agg(count("*").alias("n_hits"))
    )
    return (
        skew_join(
            searches, index.fields().withColumn("is_known", lit(True)), "field", "left"
        )
        .join(hit_counts, "search_id", "left")
        .fillna({"n_hits": 0})
        .select(
            "search_id",
            status.alias("status"),
            "n_hits",
            least("n_hits", lit(limit)).cast("int").alias("n_returned"),
        )
    )


def match_any_terms(index: TextIndex, searches: DataFrame) -> DataFrame:
    """Return all hits for the word searches, with the matching terms in ``matched``."""
    query_terms = tokenize_searches(filter_word_searches(searches))
    return (
        skew_join(filter_by_terms(index.mentions(), query_terms), query_terms, TERM_KEY)
        .groupBy(*HIT_KEY)
        .agg(collect_sorted_set("term").alias("matched"))
    )


def match_all_terms(index: TextIndex, searches: DataFrame) -> DataFrame:
    """Return the books containing all terms of a search, with their total occurrence count.

    Term order and quotes are ignored.
    """
    query_terms = tokenize_searches(searches)
    return (
        skew_join(index.postings_of(query_terms), query_terms, TERM_KEY)
        .groupBy(*HIT_KEY, "n_words")
        .agg(
            F.sum(size("offsets")).alias("n_found"), F.sum("tf").alias("n_occurrences")
        )
        .filter("n_found = n_words")
        .select(*HIT_KEY, "n_occurrences")
    )


def extract_phrase_snippets(
    index: TextIndex, searches: DataFrame, context: int = 3
) -> DataFrame:
    """Return each phrase hit with ``context`` terms on either side of its first occurrence."""
    query_terms, postings = fetch_postings(
        index, filter_phrase_searches(searches), weighted=False
    )
    first_position = array_min("starts")
    matches = _match_phrases(
        find_phrase_candidates(query_terms, postings), carry=["field"]
    ).select(
        *HIT_KEY,
        "field",
        size("starts").alias("n_occurrences"),
        first_position.alias("first_position"),
        (first_position + col("n_words") + context).alias("snippet_end"),
    )
    matches = materialize(matches)
    begin = greatest(col("first_position") - context - col("start"), lit(0))
    end = least(col("snippet_end") - col("start"), col("n_terms"))
    fragment = struct("start", F.slice("terms", begin + 1, end - begin).alias("terms"))
    snippet = array_join(flatten(sort_array(collect_list(fragment))["terms"]), " ")
    return (
        skew_join(index.passages_of(matches), matches, ["book_id", "field"])
        .filter(begin < end)
        .groupBy(*HIT_KEY, "n_occurrences", "first_position")
        .agg(snippet.alias("snippet"))
    )
