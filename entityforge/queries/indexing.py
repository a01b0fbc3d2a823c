"""Queries that read catalog records and build, update and summarize inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from entityforge.jobs import indexing
from entityforge.operators import records
from entityforge.operators.index import TERM_KEY, TextIndex, ValueIndex, with_idf
from entityforge.operators.keyword_search import count_hits, filter_phrase_searches
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.partitioning import iter_batches, repartition_for_fan_out, spread
from entityforge.plans.scratch import new_scratch_path
from entityforge.sources.index_store import IndexStore
from entityforge.sources.lines import list_files
from entityforge.sources.record_files import read_record_lines, write_numbered_records
from entityforge.sources.tables import load_table


def load_field_index(spark: SparkSession, sf_dir: str) -> TextIndex:
    """Return a lazily computed index over the ``field_values`` table."""
    return ValueIndex(load_table(spark, sf_dir, "field_values"))


def build_field_index_store(spark: SparkSession, sf_dir: str) -> IndexStore:
    """Index the ``field_values`` table into a new store and return the store."""
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    store.rebuild(load_field_index(spark, sf_dir))
    return store


def stage_record_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the ``record_lines`` table as numbered record files and return their directory."""
    staging_dir = new_scratch_path(spark, "records")
    write_numbered_records(load_table(spark, sf_dir, "record_lines"), staging_dir)
    return staging_dir


def _load_record_lines(
    spark: SparkSession, sf_dir: str, table_name: str = "record_lines"
) -> DataFrame:
    return spread(load_table(spark, sf_dir, table_name), "record_no")


def record_field_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten valid records into searchable field values and quarantine invalid lines."""
    books, _ = indexing.stage_books(
        _load_record_lines(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )
    return records.explode_field_values(books)


def legacy_record_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import records in the legacy literal format into a typed table, unpacking their editions."""
    lines = _load_record_lines(spark, sf_dir, "legacy_records")
    return indexing.import_legacy_records(lines, new_scratch_path(spark, "items")).rows


def record_index_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store a positional index of the record files, then read back its postings."""
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    lines = read_record_lines(spark, stage_record_files(spark, sf_dir), numbered=True)
    indexing.rebuild_index(lines, store.path)
    return store.open().postings().select(*TERM_KEY, "book_id", "tf", "positions")


def record_index_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the record files in two halves, rerun the job, and return per-field statistics."""
    records_dir = stage_record_files(spark, sf_dir)
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    first_batch_size = (list_files(spark, records_dir).count() + 1) // 2
    for max_files in (first_batch_size, None, None):
        indexing.index_record_files(
            spark, records_dir, store.path, numbered=True, max_files=max_files
        )
    index = store.open()
    return (
        union_all([index.dictionary(), index.field_statistics()])
        .groupBy("field")
        .agg(
            F.max("n_books").alias("n_books"),
            count("term").alias("n_terms"),
            F.sum("df").alias("n_postings"),
            F.sum("total_tf").alias("n_tokens"),
        )
    )


def index_rebuild_phrase_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild an existing index from the record files and count hits per saved phrase search."""
    store = build_field_index_store(spark, sf_dir)
    lines = read_record_lines(spark, stage_record_files(spark, sf_dir), numbered=True)
    indexing.rebuild_index(lines, store.path)
    phrase_searches = filter_phrase_searches(
        load_table(spark, sf_dir, "saved_searches")
    )
    return count_hits(store.open(), phrase_searches).select(
        "search_id", col("n_returned").alias("found")
    )


def index_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a batch's new books to a stored index twice and return the term dictionary."""
    store = build_field_index_store(spark, sf_dir)
    batch = _load_record_lines(spark, sf_dir)
    for _ in range(2):
        indexing.append_records(batch, store.path)
    return (
        store.open()
        .postings()
        .groupBy(*TERM_KEY)
        .agg(
            count("*").alias("df"),
            F.sum("tf").alias("total_tf"),
            count_if(col("origin") == "added").alias("df_added"),
        )
    )


def index_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert records into a stored index and return its postings with their origin."""
    store = build_field_index_store(spark, sf_dir)
    indexing.upsert_records(_load_record_lines(spark, sf_dir), store.path)
    return store.open().postings().select(*TERM_KEY, "book_id", "tf", "origin")


def index_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert records in eight batches, compact the index, and return postings with statistics."""
    store = build_field_index_store(spark, sf_dir)
    for batch in iter_batches(_load_record_lines(spark, sf_dir), col("record_no"), 8):
        # Repartition because a batch may come from a single file, limiting parsing to one task.
        indexing.upsert_records(repartition_for_fan_out(batch, "record_no"), store.path)
    indexing.compact_index(spark, store.path)
    index = store.open()
    term_stats = with_idf(index.dictionary(), index.field_statistics())
    return skew_join(index.postings(), term_stats, TERM_KEY).selectExpr(
        *TERM_KEY,
        "book_id",
        "tf",
        "positions",
        "length AS field_len",
        "df",
        "n_books",
        "avg_len",
    )


def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the term dictionary with the per-field collection statistics used for ranking."""
    index = load_field_index(spark, sf_dir)
    return with_idf(index.dictionary(), index.field_statistics())


def document_index_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store positional postings for a flat table of long documents."""
    documents = spread(load_table(spark, sf_dir, "documents"), "doc_id")
    return indexing.index_documents(documents, new_scratch_path(spark, "postings"))
