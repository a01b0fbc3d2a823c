"""Tests for graph algorithms on worst-case inputs: long chains, hubs and very large groups."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from entityforge.operators import graph, overlaps
from entityforge.plans.scratch import new_scratch_path, scratch_scope
from tests.building import create_df, collect_sorted_rows


def test_long_chain_hub_and_isolated_node_form_three_components(spark):
    chain = spark.range(0, 999).selectExpr("id AS source", "id + 1 AS target")
    hub = spark.range(1000, 3000).selectExpr("2500L AS source", "id AS target")
    components = graph.connected_components(
        spark.range(3001).toDF("node"), chain.union(hub)
    )
    sizes = components.groupBy("component", "size").count()
    assert set(collect_sorted_rows(sizes)) == {
        (0, 1000, 1000),
        (1000, 2000, 2000),
        (3000, 1, 1),
    }


def generate_random_sets(seed: int, n_sets: int, n_members: int) -> list[set[int]]:
    rng = Random(seed)
    sizes = rng.choices([0, 1, 2, 3, 8, 9, 20], k=n_sets)
    return [set(rng.sample(range(n_members), size)) for size in sizes]


def sets_to_df(spark, sets: list[set[int]], schema: str):
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    return create_df(spark, rows, schema)


@pytest.mark.parametrize("crowded_above", [0, 4, 1000])
def test_union_sizes_are_exact_for_any_skew_threshold(spark, crowded_above):
    owners = generate_random_sets(1, 40, 60)
    items = generate_random_sets(2, 40, 60)
    sizes = overlaps.compute_union_sizes(
        sets_to_df(spark, owners, "group int, owner int"),
        sets_to_df(spark, items, "group int, item int"),
        crowded_above,
    )
    items_by_owner = {
        o: set().union(*(items[g] for g in range(40) if o in owners[g]))
        for o in range(60)
    }
    assert dict(sizes.collect()) == {
        owner: len(item_set) for owner, item_set in items_by_owner.items() if item_set
    }


def test_union_sizes_scale_to_large_overlapping_groups(spark):
    first_group = spark.range(0, 100_000).selectExpr("1 AS group", "id")
    groups = first_group.union(spark.range(50_000, 150_000).selectExpr("2", "id"))
    sizes = overlaps.compute_union_sizes(
        groups.toDF("group", "owner"), groups.toDF("group", "item")
    )
    assert dict(sizes.groupBy("n_items").count().collect()) == {
        100_000: 100_000,
        150_000: 50_000,
    }


@pytest.mark.parametrize("crowded_above", [0, 4, 1000])
def test_nodes_sharing_both_groups_are_connected_for_any_skew_threshold(
    spark, crowded_above
):
    def label_components(edges) -> list[int]:
        labels = list(range(80))
        for a, b in edges:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
        return labels

    first_groups = generate_random_sets(3, 80, 300)
    second_groups = generate_random_sets(4, 80, 300)
    actual_edges = overlaps.build_shared_group_edges(
        *(
            sets_to_df(spark, sets, "node int, group int")
            for sets in (first_groups, second_groups)
        ),
        crowded_above,
    )
    pairs = combinations(range(80), 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if first_groups[a] & first_groups[b] and second_groups[a] & second_groups[b]
    ]
    assert expected_edges and label_components(
        actual_edges.collect()
    ) == label_components(expected_edges)


def test_edge_count_is_linear_for_high_degree_nodes_sharing_one_group(spark):
    group_expr = "explode(array(-1L, 4 * id, 4 * id + 1, 4 * id + 2)) AS group"
    groups = spark.range(50_000).selectExpr("id AS node", group_expr)
    edges = overlaps.build_shared_group_edges(groups, groups, crowded_above=2)
    assert collect_sorted_rows(edges.groupBy("target").count()) == [(0, 50_000)]


def test_iterative_algorithms_delete_intermediate_tables(spark):
    chain = spark.range(200).selectExpr("id AS source", "id + 1 AS target")
    with scratch_scope(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "probe").removeprefix("file://")
        ).parent
        graph.connected_components(spark.range(201).toDF("node"), chain)
        graph.resolve_chains(chain.toDF("node", "next"))
        graph.pagerank(chain, iterations=4)
        assert len(list(scratch_dir.iterdir())) == 4


def test_long_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    successors = create_df(
        spark, [(n, n + 1) for n in range(1000)] + cyclic_edges, "node int, next int"
    )
    expected = {(n, 1000, 1000 - n) for n in range(1000)} | {
        (n, None, None) for n, _ in cyclic_edges
    }
    assert set(collect_sorted_rows(graph.resolve_chains(successors))) == expected
