"""Exact computations over overlapping groups that avoid enumerating all pairs in a large group.

Joining two tables on a group produces the Cartesian product of the group's rows. The output stays
linear as long as one side is small, so only *hot keys*, which are large on both sides, need a
separate strategy. That strategy is also exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.scratch import materialize

LARGE_GROUP_THRESHOLD = 64


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect the ``node`` values of each ``group`` with one edge per member instead of per pair."""
    centers = (
        memberships.groupBy("group")
        .agg(F.min("node").alias("target"), F.max("node").alias("last"))
        .filter("target != last")
    )
    return skew_join(memberships, centers, "group").select(
        col("node").alias("source"), "target"
    )


def compute_union_sizes(
    owner_groups: DataFrame,
    items: DataFrame,
    crowded_above: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return ``(owner, n_items)``, the distinct item count across all of each owner's groups.

    ``owner_groups`` has distinct ``(owner, group)`` rows and ``items`` has distinct
    ``(group, item)`` rows. Owners with no items are omitted.
    """
    hot_groups = _find_hot_keys("group", owner_groups, items, crowded_above)
    if hot_groups.isEmpty():
        return _count_distinct_items(skew_join(owner_groups, items, "group"))

    def collect_hot_groups(key: str, df: DataFrame, output_column: str) -> DataFrame:
        groups_by_size = sort_array(collect_list(struct("size", "group")), asc=False)[
            "group"
        ]
        return (
            skew_join(df, hot_groups, "group")
            .groupBy(key)
            .agg(groups_by_size.alias(output_column))
        )

    owner_hot_groups = collect_hot_groups("owner", owner_groups, "picked")
    item_hot_groups = collect_hot_groups("item", items, "holding")
    cold_items = skew_join(
        skew_join(owner_groups, hot_groups, "group", "left_anti"), items, "group"
    )
    cold_items = skew_join(
        skew_join(cold_items, owner_hot_groups, "owner", "left"),
        item_hot_groups,
        "item",
        "left",
    )
    shares_hot_group = arrays_overlap("picked", "holding").eqNullSafe(True)
    return (
        _count_distinct_items(cold_items.filter(~shares_hot_group))
        .unionByName(_count_marginal_items(owner_hot_groups, item_hot_groups))
        .groupBy("owner")
        .agg(F.sum("n_items").alias("n_items"))
    )


def build_shared_group_edges(
    left: DataFrame, right: DataFrame, crowded_above: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Build edges connecting all nodes that share both a group in ``left`` and one in ``right``.

    Both inputs have distinct ``(node, group)`` rows. Group pairs are enumerated for each node except
    hot nodes, which are only checked against the pairs enumerated for other nodes.
    """
    left, right = left.withColumnRenamed("group", "a"), right.withColumnRenamed(
        "group", "b"
    )
    group_pair = struct("a", "b").alias("group")
    hot_nodes = _find_hot_keys("node", left, right, crowded_above)
    if hot_nodes.isEmpty():
        return build_star_edges(
            skew_join(left, right, "node").select("node", group_pair)
        )

    cold_pairs = skew_join(
        skew_join(left, hot_nodes, "node", "left_anti"), right, "node"
    )
    left, right = (
        skew_join(df, hot_nodes, "node", "left_semi") for df in (left, right)
    )
    hot_pairs = skew_join(cold_pairs.select("a", "b").distinct(), left, "a").join(
        right, ["node", "b"]
    )
    edges = build_star_edges(
        cold_pairs.unionByName(hot_pairs).select("node", group_pair)
    )
    return edges.union(_build_high_degree_edges(left, right, crowded_above))


def _build_high_degree_edges(
    left: DataFrame, right: DataFrame, threshold: int
) -> DataFrame:
    """Build shared-group edges from ``(node, a)`` and ``(node, b)``, linear in the number of nodes.

    Small groups are self-joined, and each node pair is checked for a shared group on the other
    side. Group pairs are enumerated per node only when both groups are large.
    """

    def with_group_size(df: DataFrame, key: str) -> DataFrame:
        sizes = df.groupBy(key).count().filter("count > 1")
        return materialize(skew_join(df, sizes, key).select("node", key, "count"))

    def to_endpoints(df: DataFrame) -> list[DataFrame]:
        return [
            df.drop("count").withColumnRenamed("node", endpoint)
            for endpoint in ("source", "target")
        ]

    def build_small_group_edges(
        df: DataFrame, key: str, other: DataFrame, other_key: str
    ) -> DataFrame:
        pairs = skew_join(
            *to_endpoints(df.filter(col("count") <= threshold)), key
        ).filter("source < target")
        source_groups, target_groups = to_endpoints(other)
        candidates = skew_join(source_groups, pairs.drop(key).distinct(), "source")
        return candidates.join(target_groups, ["target", other_key]).select(
            "source", "target"
        )

    left, right = with_group_size(left, "a"), with_group_size(right, "b")
    large_groups = (
        df.filter(col("count") > threshold).drop("count") for df in (left, right)
    )
    group_pairs = skew_join(*large_groups, "node").select(
        "node", struct("a", "b").alias("group")
    )
    small_group_edges = build_small_group_edges(
        left, "a", right, "b"
    ), build_small_group_edges(right, "b", left, "a")
    return union_all([build_star_edges(group_pairs), *small_group_edges])


def _find_hot_keys(
    key: str, left: DataFrame, right: DataFrame, threshold: int
) -> DataFrame:
    """Return keys with over ``threshold`` rows on each side, with the right side's count as ``size``."""
    tagged_keys = union_all(
        df.select(key, lit(1).alias(side)) for df, side in ((left, "l"), (right, "r"))
    )
    counts = tagged_keys.groupBy(key).agg(
        count("l").alias("n_left"), count("r").alias("size")
    )
    return materialize(
        counts.filter(least("n_left", "size") > threshold).select(key, "size")
    )


def _count_distinct_items(owner_items: DataFrame) -> DataFrame:
    return owner_items.groupBy("owner").agg(count_distinct("item").alias("n_items"))


def _count_marginal_items(
    owner_hot_groups: DataFrame, item_hot_groups: DataFrame
) -> DataFrame:
    """Count, per owner and hot group, the items not in any of the owner's larger groups.

    The count depends only on the group and those preceding it, so owners whose group lists share a
    prefix reuse the result, and a very large group is counted once instead of once per owner.
    """
    prefixes = owner_hot_groups.select(
        "owner", "picked", posexplode("picked").alias("step", "group")
    ).select("owner", "group", F.slice("picked", 1, col("step")).alias("earlier"))
    item_counts = (
        item_hot_groups.groupBy("holding")
        .count()
        .withColumn("group", explode("holding"))
    )
    marginal_counts = (
        skew_join(item_counts, prefixes.drop("owner").distinct(), "group")
        .filter(~arrays_overlap("holding", "earlier"))
        .groupBy("group", "earlier")
        .agg(F.sum("count").alias("n_items"))
    )
    return skew_join(prefixes, marginal_counts, ["group", "earlier"]).select(
        "owner", "n_items"
    )
