"""Execute searches written in the classic query syntax as one batch of structured clauses.

Clauses are deduplicated across searches before matching. Matches are aggregated per search, book
and group, and nested groups are then evaluated within a single row, so the query plan is the same
at any nesting depth. Queries without operators use the faster keyword or phrase search path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from entityforge.functions.arrays import let
from entityforge.functions.query_syntax import is_simple_query
from entityforge.operators.clause_search import match_clauses, filter_by_form
from entityforge.operators.index import TextIndex
from entityforge.operators.keyword_search import best_hits, rank_hits
from entityforge.operators.query_trees import (
    CLAUSE_DEFINITION_COLUMNS,
    find_invalid_searches,
    tokenize_query_strings,
    build_tree_nodes,
)
from entityforge.operators.sloppy_phrases import find_sloppy_phrase_hits
from entityforge.plans.joins import null_safe_join_condition, skew_join, union_all
from entityforge.plans.partitioning import repartition_for_fan_out
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import HIT_LIMIT

_TALLIES_SCHEMA = (
    "array<struct<parent: bigint, n_required: bigint, n_must: bigint, "
    "is_forbidden: boolean, score: double>>"
)


def execute_query_strings(
    index: TextIndex, searches: DataFrame, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return ``(search_id, status, hit_rank, book_id, score)`` for the top hits of each search.

    Clauses are optional unless required by ``+`` or an adjacent ``AND``, or prohibited by ``-`` or
    ``NOT``. A search with no hits returns one row with status ``no_hits`` or ``syntax_error``
    instead of ``ok``.
    """
    is_simple = is_simple_query(col("query_text"))
    tokens = materialize(tokenize_query_strings(searches.filter(~is_simple)))
    invalid_searches = find_invalid_searches(tokens)
    valid_tokens = tokens.join(invalid_searches, "search_id", "left_anti")
    results = [best_hits(index, searches.filter(is_simple), limit)]
    if not valid_tokens.isEmpty():
        results.append(
            _get_top_tree_hits(
                index, materialize(build_tree_nodes(valid_tokens)), limit
            )
        )
    top_hits = materialize(union_all(results))
    unmatched_searches = (
        searches.select("search_id")
        .join(top_hits, "search_id", "left_anti")
        .join(
            invalid_searches.withColumn("status", lit("syntax_error")),
            "search_id",
            "left",
        )
        .fillna({"status": "no_hits"})
    )
    return union_all([unmatched_searches, top_hits.withColumn("status", lit("ok"))])


def _score_clause_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    matches = match_clauses(
        index, clauses.withColumn("max_edits", col("distance")), scored=True
    )
    phrases = filter_by_form(clauses, "phrase").selectExpr(
        "clause_id AS search_id", "field", "term AS query_text", "distance AS slop"
    )
    return (
        matches
        if phrases.isEmpty()
        else matches.union(find_sloppy_phrase_hits(index, phrases))
    )


def _get_top_tree_hits(index: TextIndex, nodes: DataFrame, limit: int) -> DataFrame:
    is_group = col("form") == "group"
    occur = col("occur")
    clause_id = monotonically_increasing_id()
    clauses = nodes.filter(~is_group).select(*CLAUSE_DEFINITION_COLUMNS).distinct()
    clauses = materialize(clauses.withColumn("clause_id", clause_id))
    matches = materialize(_score_clause_matches(index, clauses))

    sibling_window = Window.partitionBy("search_id", "parent")
    nodes = (
        nodes.fillna({"boost": 1.0})
        .withColumn(
            "is_flat", F.max("level").over(Window.partitionBy("search_id")) == 1
        )
        .withColumn("n_required", count_if(occur == "must").over(sibling_window))
    )
    join_condition = null_safe_join_condition(
        CLAUSE_DEFINITION_COLUMNS, "leaf", "clause"
    )
    leaves = nodes.alias("leaf").join(clauses.alias("clause"), join_condition)
    leaf_matches = _match_leaf_clauses(leaves.drop(*CLAUSE_DEFINITION_COLUMNS), matches)
    # These rows are small but expensive to evaluate, so size-based partitioning gives too few tasks.
    group_stats = (
        repartition_for_fan_out(leaf_matches, "search_id", "book_id")
        .groupBy("search_id", "book_id", "is_flat", "parent", "n_required")
        .agg(
            count_if(occur == "must").alias("n_must"),
            bool_or(occur == "must_not").alias("is_forbidden"),
            F.sum(col("boost") * col("score")).alias("score"),
        )
    )
    flat_hits = group_stats.filter(
        "is_flat AND n_must = n_required AND NOT is_forbidden"
    )
    nested_hits = _evaluate_groups(
        group_stats.filter("NOT is_flat"), nodes.filter(is_group)
    )
    return rank_hits(
        flat_hits.select(*nested_hits.columns).union(nested_hits), "search_id", limit
    )


def _match_leaf_clauses(leaves: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each clause of a search to its matching books, pruning books that cannot be hits.

    If a search has required top-level clauses, only books matching the most selective one are
    checked against the other clauses.
    """
    counted_leaves = skew_join(
        leaves, matches.groupBy("clause_id").count(), "clause_id", "left"
    )
    cost = struct(zeroifnull("count"), "clause_id")
    min_required_cost = F.min(when(expr("level = 1 AND occur = 'must'"), cost))
    lead_clause_id = min_required_cost.over(Window.partitionBy("search_id"))[
        "clause_id"
    ]
    leaves = materialize(counted_leaves.withColumn("lead", lead_clause_id))

    lead_clauses = leaves.selectExpr("search_id", "lead AS clause_id").distinct()
    candidates = skew_join(matches, lead_clauses, "clause_id").select(
        "search_id", "book_id"
    )
    candidate_matches = skew_join(candidates, leaves, "search_id").join(
        matches, ["clause_id", "book_id"]
    )
    return candidate_matches.unionByName(
        skew_join(matches, leaves.filter("lead IS NULL"), "clause_id")
    )


def _evaluate_groups(group_stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(search_id, book_id, score)`` for books whose match stats satisfy the root group.

    Groups are evaluated bottom-up, and each satisfied group propagates its stats to its parent.
    """

    def reduce_group(acc: Column, group: Column) -> Column:
        def build_parent_stats(current_stats: Column) -> Column:
            n_must = aggregate(
                current_stats["n_must"], lit(0).cast("bigint"), lambda a, b: a + b
            )
            score = aggregate(current_stats["score"], lit(0.0), lambda a, b: a + b)
            is_hit = (n_must == array_max(current_stats["n_required"])) & ~array_max(
                current_stats["is_forbidden"]
            )
            parent_stats = struct(
                group["parent"].alias("parent"),
                group["n_required"].alias("n_required"),
                (group["occur"] == "must").cast("bigint").alias("n_must"),
                (group["occur"] == "must_not").alias("is_forbidden"),
                (group["boost"] * score).alias("score"),
            )
            return array_compact(array(when(is_hit, parent_stats)))

        current_stats = F.filter(acc, lambda stats: stats["parent"] == group["node"])
        other_stats = F.filter(acc, lambda stats: stats["parent"] != group["node"])
        return concat(other_stats, let(current_stats, build_parent_stats))

    group = struct(-col("level"), "node", "parent", "n_required", "occur", "boost")
    trees = groups.groupBy("search_id").agg(
        sort_array(collect_list(group)).alias("groups")
    )
    stats = struct("parent", "n_required", "n_must", "is_forbidden", "score")
    book_stats = group_stats.groupBy("search_id", "book_id").agg(
        collect_list(stats).alias("tallies")
    )
    root_stats = aggregate("groups", col("tallies").cast(_TALLIES_SCHEMA), reduce_group)
    return skew_join(book_stats, trees, "search_id").select(
        "search_id", "book_id", explode(root_stats["score"]).alias("score")
    )
