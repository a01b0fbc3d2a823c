"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration's result is materialized to shared storage, which truncates lineage and limits
recomputation after an executor failure to part of one iteration. It is released once the next
result is written. To handle skew, messages to a hub (a high-degree node) are combined before the
shuffle, and joins on its edges are split.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from entityforge.plans.joins import skew_join
from entityforge.plans.partitioning import repartition_by_work
from entityforge.plans.scratch import (
    release_materialized,
    materialize,
    replace_materialized,
)

_STEPS_PER_PLAN = 5
EDGES_PER_TASK = 2_000_000
# A hub's outgoing edges are salted into slices of about this size.
EDGES_PER_SLICE = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` edge and its reverse in a single scan."""
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)))


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = skew_join(df, leaders.toDF(node_col, "new_name"), node_col, "left")
    return joined.withColumn(node_col, coalesce("new_name", node_col)).select(
        *df.columns
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node in ``edges`` a leader: the node with the smallest hash within two hops."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    adjacency = symmetrize_edges(edges)
    one_hop_min = adjacency.groupBy("target").agg(
        F.min(least(hash_priority("source"), hash_priority("target"))).alias("lot")
    )
    return (
        skew_join(adjacency, one_hop_min, "target")
        .groupBy(col("source").alias("node"))
        .agg(F.min("lot")["id"].alias("leader"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)``, labeling each component with its smallest node id.

    ``nodes`` must be distinct. Nodes with the same randomly chosen leader are contracted, which
    shrinks any graph by a constant fraction (Łącki, Mirrokni and Włodarczyk, 2018).
    Chains therefore take a logarithmic number of progressively cheaper iterations, and a star
    takes one. The result does not depend on which leaders are chosen.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = ("source", "target")
        canonical = df.filter("source != target").select(
            least(*endpoints), greatest(*endpoints)
        )
        return canonical.toDF(*endpoints).distinct()

    leader_maps = [nodes.select("node", col("node").alias("leader"))]
    edges = materialize(normalize_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", leaders), "target", leaders
        )
        edges = replace_materialized(edges, normalize_edges(contracted))

    *earlier_maps, roots = leader_maps
    for step, leaders in enumerate(reversed(earlier_maps), start=1):
        roots = _relabel_nodes(leaders, "leader", roots)
        if step % _STEPS_PER_PLAN == 0 or step == len(earlier_maps):
            roots = materialize(roots)
    release_materialized(edges, *leader_maps[1:])
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(roots, components, "leader").drop("leader")


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve ``(node, next)`` links, unique by node, to ``(node, end, hops)``.

    Uses pointer jumping, so each iteration doubles the distance covered. While any acyclic chain
    is unresolved, every iteration resolves at least one node. Once progress stops, the remaining
    nodes lead into cycles and get a null ``end`` and ``hops``.
    """
    chains = successors.select(
        "node", col("next").alias("end"), lit(1).cast("bigint").alias("hops")
    ).withColumn("is_done", lit(False))
    chains = materialize(chains)
    n_unresolved = chains.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        next_links = chains.toDF("end", "further_end", "further_hops", "further_done")
        extended = skew_join(
            chains.filter("NOT is_done"), next_links, "end", "left"
        ).select(
            "node",
            coalesce("further_end", "end"),
            col("hops") + coalesce("further_hops", lit(0)),
            coalesce("further_done", lit(True)),
        )
        chains = replace_materialized(chains, chains.filter("is_done").union(extended))
        n_unresolved, prev_n_unresolved = (
            chains.filter("NOT is_done").count(),
            n_unresolved,
        )
    resolved_cols = (
        when(col("is_done"), col(name)).alias(name) for name in ("end", "hops")
    )
    return chains.select("node", *resolved_cols)


def breadth_first_search(
    start_nodes: DataFrame,
    edges: DataFrame,
    max_hops: int | None = None,
    per_start: bool = False,
) -> DataFrame:
    """Return ``(node, start, hops)`` for all nodes reachable over directed edges.

    ``start_nodes`` must be distinct. Each node is assigned its nearest start node, with ties
    broken by smallest id. With ``per_start``, it gets one row per start node that reaches it.
    """
    key_cols = ["node", "start"] if per_start else ["node"]
    edges = materialize(edges.distinct())
    frontier = start_nodes.select(
        "node", col("node").alias("start"), lit(0).alias("hops")
    )
    visited = frontier = materialize(frontier)
    for hops in count(1) if max_hops is None else range(1, max_hops + 1):
        if frontier.isEmpty():
            break
        neighbors = skew_join(
            edges, frontier.withColumnRenamed("node", "source"), "source"
        ).select(col("target").alias("node"), "start")
        neighbors = neighbors.groupBy(*key_cols).agg(F.min("start").alias("least"))
        neighbors = neighbors.select("node", col("least").alias("start"))
        frontier = materialize(
            neighbors.join(visited, key_cols, "left_anti").withColumn("hops", lit(hops))
        )
        visited = visited.unionByName(frontier)
        if hops % (2 * _STEPS_PER_PLAN) == 0:
            visited = materialize(visited)
    return visited


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank and return ``(node, rank, in_degree, out_degree)``.

    Edges are deduplicated and self-loops are dropped. Rank that is not propagated along an edge,
    due to damping or dangling nodes, is distributed evenly across all nodes. That share is a
    scalar derived from the total propagated rank, so only nodes with incoming edges need a row
    between iterations.

    Edges are partitioned once and cached, so each iteration shuffles only ranks and their sums.
    """
    edges = materialize(edges.filter("source != target").distinct())
    nodes = materialize(
        edges.select(posexplode(array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(F.sum("end").alias("in_degree"), F.sum(1 - col("end")).alias("out_degree"))
        .withColumn("number", monotonically_increasing_id())
    )
    n_nodes, n_edges = nodes.agg(F.count("*"), zeroifnull(F.sum("out_degree"))).first()
    sources = nodes.select(col("node").alias("source"), "number", "out_degree")
    targets = nodes.select(col("node").alias("target"), col("number").alias("to"))
    n_slices = ceil(col("out_degree") / EDGES_PER_SLICE).cast("int")
    salt = pmod(F.hash("to"), n_slices).alias("slice")
    indexed_edges = skew_join(skew_join(edges, sources, "source"), targets, "target")
    salted_edges = replace_materialized(
        edges, indexed_edges.select("number", salt, "to", "out_degree")
    )
    all_salts = explode(sequence(lit(0), n_slices - 1)).alias("slice")
    hub_salts = materialize(nodes.filter(n_slices > 1).select("number", all_salts))

    inflows = materialize(nodes.select("number", lit(0.0).alias("inflow")).limit(0))
    rank = lit(1 / max(n_nodes, 1))
    cached_edges = repartition_by_work(
        salted_edges, n_edges, EDGES_PER_TASK, "number", "slice"
    ).persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        cached_edges.count()
        for _ in range(iterations if n_nodes else 0):
            observation = Observation()
            salted_inflows = inflows.join(hub_salts, "number", "left").fillna(
                {"slice": 0}
            )
            new_inflows = (
                cached_edges.join(
                    salted_inflows.hint("shuffle_hash"), ["number", "slice"], "left"
                )
                .groupBy(col("to").alias("number"))
                .agg(F.sum(rank * (damping / col("out_degree"))).alias("inflow"))
            )
            inflows = replace_materialized(
                inflows,
                new_inflows.observe(observation, F.sum("inflow").alias("flowed")),
            )
            rank = zeroifnull("inflow") + (1 - observation.get["flowed"]) / n_nodes
    finally:
        cached_edges.unpersist()
    release_materialized(salted_edges, hub_salts)
    return nodes.join(inflows, "number", "left").select(
        "node", rank.alias("rank"), "in_degree", "out_degree"
    )
