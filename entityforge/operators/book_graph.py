"""Graph analytics over the links between books, authors, genres and retired ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, when

from entityforge import vocabulary as v
from entityforge.functions.isbn import normalize_isbn, has_isbn13_format
from entityforge.functions.text import terms
from entityforge.functions.triples import has_predicate, is_link, is_text_of, links_by
from entityforge.operators import graph
from entityforge.operators.entities import get_ids_by_type, filter_by_entity_type
from entityforge.operators.overlaps import (
    build_shared_group_edges,
    build_star_edges,
    compute_union_sizes,
)
from entityforge.operators.triples import select_links
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.scratch import materialize


def _as_edges(triples: DataFrame) -> DataFrame:
    return triples.select(col("subject").alias("source"), col("object").alias("target"))


def resolve_redirects(triples: DataFrame) -> DataFrame:
    """Return ``(old_id, final_id, hops)`` per retired id, with nulls if its chain has a cycle.

    An id with multiple replacements redirects to the smallest one.
    """
    successors = (
        select_links(triples, v.REPLACED_BY, "node", "next")
        .groupBy("node")
        .agg(F.min("next").alias("next"))
    )
    chains = graph.resolve_chains(successors).withColumn(
        "hops", col("hops").cast("int")
    )
    return chains.toDF("old_id", "final_id", "hops")


def roll_up_genres(triples: DataFrame) -> DataFrame:
    """Count each genre's descendants, direct books and distinct books across its whole subtree."""
    subtrees = graph.breadth_first_search(
        get_ids_by_type(triples, v.GENRE, name="node"),
        select_links(triples, v.GENRE_PARENT, "target", "source"),
        per_start=True,
    )
    genre_links = select_links(triples, v.BOOK_GENRE, "book_id", "node")
    book_genres = filter_by_entity_type(genre_links, "book_id", triples, v.BOOK)
    books = (
        skew_join(book_genres, subtrees, "node")
        .groupBy("start", "book_id")
        .agg((F.min("hops") == 0).alias("is_direct"))
    )
    return (
        union_all([subtrees, books])
        .groupBy(col("start").alias("genre_id"))
        .agg(
            count_if(col("hops") > 0).alias("n_descendants"),
            count_if("is_direct").alias("n_direct"),
            count("book_id").alias("n_total"),
        )
    )


def find_coauthor_components(triples: DataFrame) -> DataFrame:
    """Return each author's co-authorship connected component and direct co-author count."""
    authorships = materialize(
        select_links(triples, v.BOOK_AUTHOR, "group", "node").distinct()
    )
    components = graph.connected_components(
        authorships.select("node").distinct(), build_star_edges(authorships)
    )
    author_counts = compute_union_sizes(
        authorships.toDF("group", "owner"), authorships.toDF("group", "item")
    )
    coauthor_counts = author_counts.select(
        col("owner").alias("node"), col("n_items") - 1
    )
    return components.join(coauthor_counts, "node").toDF(
        "author_id", "circle_id", "circle_size", "n_coauthors"
    )


def cluster_books_by_work(triples: DataFrame) -> DataFrame:
    """Cluster books connected by a shared edition, a shared ISBN, or the same title and author."""
    facts = triples.filter(
        links_by(v.BOOK_EDITIONS, v.BOOK_AUTHOR) | is_text_of(v.NAME)
    )
    match_key = when(is_link(), col("object")).otherwise(
        array_join(terms("object"), " ")
    )
    facts = materialize(
        filter_by_entity_type(facts, "subject", triples, v.BOOK)
        .select("predicate", col("subject").alias("node"), match_key.alias("group"))
        .distinct()
    )
    editions, authors, titles = (
        facts.filter(has_predicate(predicate)).drop("predicate")
        for predicate in (v.BOOK_EDITIONS, v.BOOK_AUTHOR, v.NAME)
    )

    # Books sharing an edition are already connected, so one representative suffices for its ISBNs.
    representatives = editions.groupBy(col("group").alias("subject")).agg(
        F.min("node").alias("node")
    )
    isbn_triples = triples.filter(
        has_predicate(v.ISBN13) & has_isbn13_format(normalize_isbn("object"))
    )
    isbns = skew_join(isbn_triples, representatives, "subject").select(
        "node", normalize_isbn("object").alias("group")
    )

    title_author_edges = build_shared_group_edges(titles.filter("group != ''"), authors)
    edges = union_all(
        [build_star_edges(editions), build_star_edges(isbns), title_author_edges]
    )
    clusters = graph.connected_components(
        get_ids_by_type(triples, v.BOOK, name="node"), edges
    )
    return clusters.toDF("book_id", "work_id", "n_books")


def find_author_neighborhood(
    triples: DataFrame, name_part: str, max_hops: int
) -> DataFrame:
    """Find books and people within ``max_hops`` of authors whose English name has ``name_part``.

    Authorship and influence links are traversed in both directions.
    """
    name_matches = triples.filter(
        is_text_of(v.NAME) & col("object").contains(name_part)
    )
    start_nodes = (
        get_ids_by_type(triples, v.AUTHOR)
        .join(name_matches, "subject", "left_semi")
        .toDF("node")
    )
    edges = _as_edges(
        triples.filter(links_by(v.BOOK_AUTHOR, v.WORKS_WRITTEN, v.INFLUENCED_BY))
    )
    return graph.breadth_first_search(
        start_nodes, graph.symmetrize_edges(edges), max_hops
    ).select(col("node").alias("entity_id"), "hops", col("start").alias("start_id"))


def compute_entity_pagerank(triples: DataFrame) -> DataFrame:
    """Compute each linked entity's PageRank, in-degree and out-degree over all links."""
    ranks = graph.pagerank(_as_edges(triples.filter(is_link())))
    return ranks.toDF("entity_id", "importance", "in_degree", "out_degree")
