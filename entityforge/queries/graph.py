"""Graph traversal queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.jobs.dump import repair_graph
from entityforge.operators import book_graph
from entityforge.plans.scratch import new_scratch_path
from entityforge.sources.tables import load_table


def redirect_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each deprecated ID to its current ID so that stale references can be repaired."""
    return book_graph.resolve_redirects(load_table(spark, sf_dir, "triples"))


def graph_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph with redirects resolved and missing inverse links added, and read it back."""
    return repair_graph(
        load_table(spark, sf_dir, "triples"), new_scratch_path(spark, "triples")
    )


def genre_hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the books in each genre, including all of its subgenres."""
    return book_graph.roll_up_genres(load_table(spark, sf_dir, "triples"))


def coauthor_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return book_graph.find_coauthor_components(load_table(spark, sf_dir, "triples"))


def same_work_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster book entities that describe the same work."""
    return book_graph.cluster_books_by_work(load_table(spark, sf_dir, "triples"))


def author_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all books and people within six hops of authors whose name contains "Martha"."""
    return book_graph.find_author_neighborhood(
        load_table(spark, sf_dir, "triples"), "Martha", max_hops=6
    )


def entity_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the link graph as a prior for ranking search results."""
    return book_graph.compute_entity_pagerank(load_table(spark, sf_dir, "triples"))
