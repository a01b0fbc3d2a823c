"""Search result enrichment, faceting and relevance evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    struct,
    to_json,
    try_divide,
)

from entityforge import vocabulary as v
from entityforge.functions.scoring import score_desc_order
from entityforge.operators.index import TextIndex
from entityforge.operators.keyword_search import HIT_KEY, best_hits, hits, score_pairs
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize

# Maps each output column of a hit to its stored field.
HIT_COLUMNS = {
    "names": v.NAME,
    "authors": v.BOOK_AUTHOR,
    "descriptions": v.DESCRIPTION,
    "first_published": v.FIRST_PUBLISHED,
    "editions": v.BOOK_EDITIONS,
}


def get_hits_with_fields(
    index: TextIndex, searches: DataFrame, limit: int = v.HIT_LIMIT
) -> DataFrame:
    """Return each search's top hits with their count as ``found`` and the books' ``HIT_COLUMNS``."""
    hit_count = F.max("hit_rank").over(Window.partitionBy("search_id"))
    top_hits = materialize(
        best_hits(index, searches, limit).withColumn("found", hit_count)
    )
    return index.with_stored_fields(top_hits, HIT_COLUMNS)


def with_hit_json(
    index: TextIndex, ranked_hits: DataFrame, fields: Sequence[str] = v.RETURNED_FIELDS
) -> DataFrame:
    """Add ``hit_json``, a JSON object mapping each of ``fields`` to the book's values."""
    columns = {f"field_{i}": field for i, field in enumerate(fields)}
    document = struct(*(col(column).alias(field) for column, field in columns.items()))
    return index.with_stored_fields(materialize(ranked_hits), columns).select(
        *ranked_hits.columns, to_json(document).alias("hit_json")
    )


def compare_rankings(
    old_hits: DataFrame, new_hits: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each hit in either ranking with both ranks and scores and its book's ``outcome``.

    ``outcomes`` records how each book changed between rankings; missing books are ``unchanged``.
    """
    old, new = (
        df.selectExpr(
            *HIT_KEY, f"hit_rank AS {prefix}_rank", f"score AS {prefix}_score"
        )
        for df, prefix in ((old_hits, "old"), (new_hits, "new"))
    )
    joined = old.join(new, list(HIT_KEY), "full")
    return (
        skew_join(joined, outcomes.select("book_id", "outcome"), "book_id", "left")
        .fillna({"outcome": "unchanged"})
        .select(*HIT_KEY, "outcome", "old_rank", "old_score", "new_rank", "new_score")
    )


def compute_facets(
    index: TextIndex,
    searches: DataFrame,
    fields: Sequence[str] = (v.BOOK_GENRE, v.BOOK_AUTHOR),
    limit: int = 10,
) -> DataFrame:
    """Return the most frequent values per search and facet across all hits, not just the top hits."""
    facet_values = (
        index.passages.filter(col("field").isin(*fields))
        .select(
            "book_id", col("field").alias("facet"), explode("values").alias("value")
        )
        .distinct()
    )
    counts = (
        skew_join(hits(index, searches), facet_values, "book_id")
        .groupBy("search_id", "facet", "value")
        .agg(count("*").alias("n_books"))
    )
    order = [desc("n_books"), "value"]
    return top_per_group(
        counts, ["search_id", "facet"], order, limit, "value_rank"
    ).select("search_id", "facet", "value_rank", "value", "n_books")


def compute_mean_grades(labels: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute ``mean_grade`` for each graded search-book pair whose search is in ``searches``."""
    mean_grades = (
        labels.dropna(subset="grade")
        .groupBy(*HIT_KEY)
        .agg(avg("grade").alias("mean_grade"))
    )
    return skew_join(
        mean_grades, searches.select("search_id"), "search_id", "left_semi"
    )


def compute_ndcg(
    index: TextIndex, searches: DataFrame, labels: DataFrame, depth: int = 10
) -> DataFrame:
    """Compute DCG and NDCG at ``depth`` for each judged search, ranking its judged books by BM25."""
    mean_grades = materialize(compute_mean_grades(labels, searches))
    judgments = materialize(
        mean_grades.join(
            score_pairs(index, searches, mean_grades), list(HIT_KEY), "left"
        )
    )

    def compute_discounted_gains(order: list[Column], output_column: str) -> DataFrame:
        gain = col("mean_grade") / log2(col("place") + 1)
        top_ranked = top_per_group(judgments, ["search_id"], order, depth, "place")
        return top_ranked.select("search_id", gain.alias(output_column))

    actual_gains = compute_discounted_gains(
        score_desc_order(coalesce("score", lit(0.0))), "achieved"
    )
    ideal_gains = compute_discounted_gains([desc("mean_grade")], "ideal")
    return (
        union_all([judgments, actual_gains, ideal_gains])
        .groupBy("search_id")
        .agg(
            count("book_id").alias("n_judged"),
            count("score").alias("n_judged_hits"),
            F.sum("achieved").alias("dcg"),
            try_divide(F.sum("achieved"), F.sum("ideal")).alias("ndcg"),
        )
    )
