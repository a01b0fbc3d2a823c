"""BM25 scoring for word searches, with pruning of books that cannot rank in the top k.

``query_terms`` has one row per search and term: ``search_id``, ``field``, ``term``, ``df``, a
positive ``weight`` and the field's ``avg_len``. A posting contributes ``weight`` times its
*impact*, the saturated term frequency, which is independent of the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from entityforge.functions.arrays import collect_sorted_map
from entityforge.functions.scoring import RANKING_DECIMALS, bm25_saturation
from entityforge.functions.signatures import (
    might_contain,
    signature_over_group,
    term_bit,
)
from entityforge.operators.index import TERM_KEY
from entityforge.plans.joins import measured, skew_join
from entityforge.plans.partitioning import repartition_for_fan_out
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize

# Pruning adds overhead that pays off above roughly this many (search, posting) pairs.
PRUNE_ABOVE = 2_000_000
# Impacts range from 0 to 1 and are bucketed into this many bands for the join.
_BANDS = 16
# Number of other query terms checked against a book's signature; the rest are assumed present.
_PROBES = 3
# Scores this far below the threshold can still tie with it after rounding.
_MARGIN = 2 * 10.0**-RANKING_DECIMALS


def sum_term_scores(found: DataFrame) -> DataFrame:
    """Compute ``(search_id, book_id, score)`` from query terms joined to their postings."""
    term_score = col("weight") * bm25_saturation(col("tf"))
    return found.groupBy("search_id", "book_id").agg(F.sum(term_score).alias("score"))


def score_all_matches(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Score every book that contains any of a search's terms, using ``sum_term_scores``."""
    return sum_term_scores(skew_join(postings, query_terms, TERM_KEY))


def score_top_k_candidates(
    query_terms: DataFrame, postings: DataFrame, limit: int
) -> DataFrame:
    """Return a subset of ``score_all_matches`` covering each search's top ``limit`` and ties."""
    n_pairs = query_terms.agg(F.sum("df")).first()[0] or 0
    if n_pairs <= PRUNE_ABOVE:
        return score_all_matches(query_terms, postings)
    return score_with_maxscore(query_terms, postings, limit)


def score_with_maxscore(
    query_terms: DataFrame, postings: DataFrame, limit: int
) -> DataFrame:
    """Compute ``score_top_k_candidates`` with exact MaxScore (Turtle and Flood, 1995) using joins.

    Without pruning, a batch pairs every search for "the" with every book. The *threshold* is a
    score that ``limit`` books reach on a single term. Non-essential (weak) terms, which together
    cannot reach it, are only looked up for books matched by essential terms. An essential term's
    posting is skipped if its book would miss the threshold even with the maximum impact for every
    other term that its signature might contain.

    Postings are partitioned by book first. As long as the searches are small enough for Spark to
    broadcast, (search, book) pairs are never shuffled before they are scored.
    """
    avg_lengths = query_terms.select("field", "avg_len").distinct()
    impacts = skew_join(postings, avg_lengths, "field").select(
        *TERM_KEY, "book_id", bm25_saturation(col("tf")).alias("impact")
    )
    query_terms = materialize(_with_score_bounds(query_terms, impacts, limit))
    document_key = ["book_id", "field"]
    impacts = repartition_for_fan_out(impacts, *document_key)

    min_term_score = col("threshold") - col("others_bound")
    min_impact = min_term_score / col("weight")
    bands = sequence(_impact_band(greatest(min_impact, lit(0.0))), lit(_BANDS - 1))
    essential_terms = query_terms.filter("NOT is_weak").select(
        *("search_id", *TERM_KEY, "weight", "probes"),
        min_term_score.alias("least_gain"),
        (col("threshold") - col("weak_bound")).alias("needed"),
        explode(bands).alias("band"),
    )
    banded_impacts = impacts.withColumns(
        {
            "band": _impact_band(col("impact")),
            "signature": signature_over_group(*document_key),
        }
    )
    candidates = (
        skew_join(banded_impacts, measured(essential_terms), [*TERM_KEY, "band"])
        .filter(
            col("weight") * col("impact")
            >= col("least_gain") + _sum_missing_term_bounds()
        )
        .groupBy("search_id", "needed", *document_key)
        .agg(F.sum(col("weight") * col("impact")).alias("partial"))
        .filter("partial >= needed")
    )

    nonessential_impacts = (
        skew_join(
            impacts,
            query_terms.filter("is_weak").select(*TERM_KEY).distinct(),
            TERM_KEY,
            "semi",
        )
        .groupBy(*document_key)
        .agg(collect_sorted_map("term", "impact").alias("impacts"))
    )
    nonessential_term = when(col("is_weak"), struct("term", "weight"))
    searches = query_terms.groupBy("search_id", "threshold").agg(
        collect_list(nonessential_term).alias("weak")
    )

    def add_term_score(score: Column, term: Column) -> Column:
        return score + term["weight"] * zeroifnull(
            try_element_at("impacts", term["term"])
        )

    return (
        skew_join(candidates, searches, "search_id")
        .join(nonessential_impacts, document_key, "left")
        .withColumn("score", aggregate("weak", "partial", add_term_score))
        .filter("score >= threshold")
        .select("search_id", "book_id", "score")
    )


def _impact_band(impact: Column) -> Column:
    return floor(impact * _BANDS).cast("int")


def _sum_missing_term_bounds() -> Column:
    """Sum the upper bounds of the terms in ``probes`` that the book's ``signature`` rules out."""
    probes = (get("probes", i) for i in range(_PROBES))
    return sum(
        when(~might_contain(col("signature"), probe["bit"]), probe["bound"]).otherwise(
            0.0
        )
        for probe in probes
    )


def _with_score_bounds(
    query_terms: DataFrame, impacts: DataFrame, limit: int
) -> DataFrame:
    """Add each term's upper score ``bound``, its search's threshold and the pruning columns."""
    impact_bounds = (
        top_per_group(impacts, TERM_KEY, [desc("impact")], limit, "place")
        .groupBy(*TERM_KEY)
        .agg(
            F.max("impact").alias("highest"),
            when(count("*") == limit, F.min("impact")).otherwise(0.0).alias("assured"),
        )
    )
    search_window = Window.partitionBy("search_id")
    threshold = F.max(col("weight") * col("assured")).over(search_window) - _MARGIN
    term_bounds = collect_list(struct("bound", term_bit().alias("bit"))).over(
        search_window
    )
    other_terms = F.filter(
        sort_array(term_bounds, asc=False), lambda term: term["bit"] != term_bit()
    )
    return (
        skew_join(query_terms, impact_bounds, TERM_KEY)
        .withColumn("bound", col("weight") * col("highest"))
        .select(
            *("search_id", *TERM_KEY, "weight", "bound"),
            threshold.alias("threshold"),
            F.slice(other_terms, 1, _PROBES).alias("probes"),
            (F.sum("bound").over(search_window) - col("bound")).alias("others_bound"),
            (
                F.sum("bound").over(search_window.orderBy("bound", "term")) < threshold
            ).alias("is_weak"),
        )
        .withColumn(
            "weak_bound",
            F.sum(col("bound") * col("is_weak").cast("int")).over(search_window),
        )
    )
