"""Jobs that build the book catalog from a dump and incrementally update a stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct, to_json

from entityforge.functions.legacy import format_legacy_record, parse_legacy_record
from entityforge.jobs.dump import stage_triples
from entityforge.operators import catalog
from entityforge.operators.changes import (
    find_affected_subjects,
    diff_catalogs,
    last_changes,
    extract_updated_subgraph,
)
from entityforge.operators.index import BookIndex
from entityforge.operators.records import (
    books_from_catalog,
    catalog_to_legacy_items,
    catalog_to_record_lines,
)
from entityforge.plans.checksums import checksum
from entityforge.plans.scratch import materialize, scratch_scope
from entityforge.sources.filesystem import require_empty_path
from entityforge.sources.index_store import IndexStore
from entityforge.sources.lines import read_lines, write_lines
from entityforge.sources.outputs import (
    JobResult,
    Quarantine,
    get_quarantine_path,
    read_records,
    write_records,
)
from entityforge.sources.store import RETIRED, Store
from entityforge.vocabulary import NAMESPACE

CATALOG_TABLE = "books"


def build_catalog(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    namespace: str = NAMESPACE,
    file_format: str = "json",
) -> JobResult:
    """Convert dump files to a new directory of nested records, one book per line or Parquet row."""
    require_empty_path(spark, output_path)
    with scratch_scope(spark):
        triples, quarantine = _stage_catalog_triples(
            spark, dump_path, output_path, namespace
        )
        write_records(catalog.build_book_records(triples), output_path, file_format)
    return JobResult(read_catalog(spark, output_path, file_format), quarantine)


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read the records written by ``build_catalog``."""
    return read_records(spark, path, catalog.CATALOG_SCHEMA, file_format)


def export_display_catalog(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    namespace: str = NAMESPACE,
    single_file: bool = False,
) -> JobResult:
    """Convert dump files to the flat display catalog, as JSON with one book per line.

    Each task writes its own file. With ``single_file``, one final task streams all lines to
    storage; all upstream work, including JSON serialization, still runs in parallel.
    """
    require_empty_path(spark, output_path)
    with scratch_scope(spark):
        triples, quarantine = _stage_catalog_triples(
            spark, dump_path, output_path, namespace, loose=True
        )
        records = catalog.build_display_records(triples)
        lines = records.select(to_json(struct("*")).alias("line"))
        write_lines(lines.repartition(1) if single_file else lines, output_path)
    return JobResult(read_records(spark, output_path, records.schema), quarantine)


def export_record_files(books: DataFrame, output_path: str) -> DataFrame:
    """Write nested catalog records as record files for batch and streaming indexing jobs."""
    require_empty_path(books.sparkSession, output_path)
    write_lines(catalog_to_record_lines(books), output_path)
    return read_lines(books.sparkSession, output_path).select("line")


def export_legacy_records(
    spark: SparkSession, dump_path: str, output_path: str, namespace: str = NAMESPACE
) -> JobResult:
    """Convert dump files to text files in the legacy literal format, one book per line.

    The output is read back with the import parser to verify that the items round-trip. The result
    contains ``(book_id, line)`` rows.
    """
    require_empty_path(spark, output_path)
    with scratch_scope(spark):
        triples, quarantine = _stage_catalog_triples(
            spark, dump_path, output_path, namespace
        )
        items = materialize(
            catalog_to_legacy_items(catalog.build_book_records(triples))
        )
        line = format_legacy_record(col("book_id"), col("properties"))
        write_lines(items.select(line.alias("line")), output_path)
        record = explode(parse_legacy_record(col("line"))).alias(
            "book_id", "properties"
        )
        written = read_lines(spark, output_path).select(record, "line")
        if checksum(written.drop("line")) != checksum(items):
            raise OSError(
                f"The records in {output_path} do not read back as they were written"
            )
    return JobResult(written.drop("properties"), quarantine)


def store_catalog(triples: DataFrame, store_path: str) -> None:
    """Build a graph's full catalog and write it to a store that ``refresh_catalog`` can update."""
    with Store(triples.sparkSession, store_path).commit(replace=True) as commit:
        commit.append(CATALOG_TABLE, catalog.build_book_records(triples))


def read_stored_catalog(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current records of a stored catalog."""
    return Store(spark, store_path).read(CATALOG_TABLE)


def refresh_catalog(
    triples: DataFrame, changes: DataFrame, store_path: str
) -> DataFrame:
    """Apply a change feed to the stored catalog of ``triples`` and return the diff.

    Only books affected by a change, directly or through an author, genre or edition, are
    rebuilt, and only records that actually differ are written. Returns ``(book_id, outcome,
    changed_columns)``.
    """
    store = Store(triples.sparkSession, store_path)
    relevant_triples = triples.filter(catalog.is_catalog_relevant())
    latest_changes = materialize(
        last_changes(changes.filter(catalog.is_catalog_relevant()))
    )
    affected_ids = materialize(find_affected_subjects(relevant_triples, latest_changes))
    subgraph = materialize(
        extract_updated_subgraph(relevant_triples, latest_changes, affected_ids)
    )
    # Keep only affected books: a link target may be an unaffected book with an incomplete subgraph.
    old_records, new_records = (
        records.join(affected_ids.toDF("book_id"), "book_id", "left_semi")
        for records in (store.read(CATALOG_TABLE), catalog.build_book_records(subgraph))
    )
    diff = materialize(diff_catalogs(old_records, new_records))
    if not diff.isEmpty():
        outcome = col("outcome")
        with store.commit() as commit:
            commit.append(
                CATALOG_TABLE, diff.filter(outcome != "deleted").select("record.*")
            )
            commit.retire(diff.filter(outcome != "inserted").select("book_id"))
    return diff.drop("record")


def index_stored_catalog(spark: SparkSession, store_path: str, index_path: str) -> None:
    """Sync an index with a stored catalog, building the index if it does not exist.

    The index tracks the last catalog version it processed. A single commit indexes the books
    written since that version and removes the retired ones. The job can therefore resume after any
    interruption, and is a no-op if the index is up to date.
    """
    catalog_store = Store(spark, store_path)
    index_store = IndexStore(spark, index_path)
    snapshot = catalog_store.snapshot()
    indexed_version = index_store.snapshot().progress.get("catalog_version", 0)
    progress = {"catalog_version": snapshot.version}
    delta = snapshot.written_by(range(indexed_version + 1, snapshot.version + 1))
    if delta.batches == snapshot.batches:
        all_books = books_from_catalog(catalog_store.read(CATALOG_TABLE, snapshot))
        index_store.rebuild(BookIndex(all_books), progress=progress)
    elif delta.batches:
        changed_books = books_from_catalog(catalog_store.read(CATALOG_TABLE, delta))
        index_store.exchange(
            catalog_store.read(RETIRED, delta), changed_books, progress
        )


def _stage_catalog_triples(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    namespace: str,
    loose: bool = False,
) -> tuple[DataFrame, Quarantine]:
    lines = read_lines(spark, dump_path)
    is_relevant = catalog.is_catalog_relevant(loose)
    return stage_triples(
        lines, get_quarantine_path(output_path), is_relevant, namespace
    )
