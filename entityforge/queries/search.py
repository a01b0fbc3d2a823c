"""Queries that run the saved keyword and phrase searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.jobs.catalog import (
    index_stored_catalog,
    refresh_catalog,
    store_catalog,
)
from entityforge.jobs.indexing import index_legacy_records
from entityforge.jobs.search import search_from_dump, search_record_files
from entityforge.operators import keyword_search, results
from entityforge.plans.partitioning import spread
from entityforge.plans.scratch import materialize, new_scratch_path
from entityforge.queries.dumps import write_dump_files
from entityforge.queries.indexing import load_field_index, stage_record_files
from entityforge.sources.index_store import IndexStore
from entityforge.sources.outputs import write_records
from entityforge.sources.tables import load_table


def _load_saved_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "saved_searches")


def search_any_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return books matching any term of each keyword search, along with the matched terms."""
    return keyword_search.match_any_terms(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def search_all_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return books matching all terms of each search, in any order."""
    return keyword_search.match_all_terms(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return books containing a quoted phrase or date, with a snippet around the first match."""
    return keyword_search.extract_phrase_snippets(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def search_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 books by BM25 score for each keyword or phrase search."""
    return keyword_search.best_hits(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def search_hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each search's validation status, total hit count and returned hit count."""
    return keyword_search.count_hits(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def search_hits_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the result fields of each search's top hits as JSON documents and read them back."""
    index = load_field_index(spark, sf_dir)
    top_hits = keyword_search.best_hits(
        index, _load_saved_searches(spark, sf_dir)
    ).drop("score")
    return write_records(
        results.with_hit_json(index, top_hits), new_scratch_path(spark, "hits")
    )


def search_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top genre and author facets over all hits of each search, for result filters."""
    return results.compute_facets(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir)
    )


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-search NDCG of the BM25 ranking over books with human relevance labels."""
    labels = load_table(spark, sf_dir, "relevance_labels")
    return results.compute_ndcg(
        load_field_index(spark, sf_dir), _load_saved_searches(spark, sf_dir), labels
    )


def catalog_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the record files and return each search's top 50 books with their stored fields."""
    return search_record_files(
        spark,
        stage_record_files(spark, sf_dir),
        new_scratch_path(spark, "index"),
        _load_saved_searches(spark, sf_dir),
        new_scratch_path(spark, "hits"),
        numbered=True,
    )


def legacy_record_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index records in the legacy literal format and return each search's top 50 books."""
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    lines = spread(load_table(spark, sf_dir, "legacy_records"), "record_no")
    index_legacy_records(lines, store.path)
    return keyword_search.best_hits(store.open(), _load_saved_searches(spark, sf_dir))


def dump_to_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the catalog and text index from dump files, then return ranked hits with titles."""
    dump_path = write_dump_files(spark, sf_dir)
    work_path = new_scratch_path(spark, "chain")
    return search_from_dump(
        spark, dump_path, _load_saved_searches(spark, sf_dir), work_path
    )


def graph_edits_to_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate graph edits to the stored catalog and index, then compare old and new rankings."""
    triples, changes = (
        load_table(spark, sf_dir, name) for name in ("triples", "triple_changes")
    )
    catalog_path = new_scratch_path(spark, "catalog")
    index_path = new_scratch_path(spark, "index")

    def index_and_search() -> DataFrame:
        index_stored_catalog(spark, catalog_path, index_path)
        index = IndexStore(spark, index_path).open()
        return materialize(
            keyword_search.best_hits(index, _load_saved_searches(spark, sf_dir))
        )

    store_catalog(triples, catalog_path)
    old_hits = index_and_search()
    outcomes = refresh_catalog(triples, changes, catalog_path)
    return results.compare_rankings(old_hits, index_and_search(), outcomes)
