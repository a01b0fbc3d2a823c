"""Jobs that read catalog records and build or update a stored index.

``lines`` are ``(record_no, file_name, line)`` rows, as returned by ``read_record_lines``. Invalid
lines are quarantined next to the index and never supersede an older version of their book.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from entityforge.operators import records
from entityforge.operators.index import BookIndex, build_document_postings
from entityforge.plans.checksums import checksum
from entityforge.plans.scratch import materialize, scratch_scope
from entityforge.sources.index_store import IndexStore, StoredIndex
from entityforge.sources.lines import list_files
from entityforge.sources.outputs import (
    JobResult,
    Quarantine,
    get_quarantine_path,
    write_quarantine,
    write_records,
)
from entityforge.sources.record_files import read_record_lines
from entityforge.sources.store import Snapshot


def stage_books(lines: DataFrame, quarantine_path: str) -> tuple[DataFrame, Quarantine]:
    """Parse the lines exactly once into a scratch table of books and quarantine invalid lines."""
    staged = materialize(records.parse_books_with_errors(lines))
    invalid = staged.filter("book_id IS NULL").select("invalid.*")
    return staged.filter("book_id IS NOT NULL").drop("invalid"), write_quarantine(
        invalid, quarantine_path
    )


def _validate_and_write(
    lines: DataFrame, store: IndexStore, write: Callable[[DataFrame], None]
) -> Quarantine:
    with scratch_scope(lines.sparkSession):
        books, quarantine = stage_books(lines, get_quarantine_path(store.path))
        write(records.get_latest_versions(books))
    store.compact_recent()
    return quarantine


def rebuild_index(lines: DataFrame, index_path: str) -> Quarantine:
    """Index the latest version of each book, replacing any existing index."""
    store = IndexStore(lines.sparkSession, index_path)
    return _validate_and_write(
        lines, store, lambda books: store.rebuild(BookIndex(books))
    )


def append_records(lines: DataFrame, index_path: str) -> Quarantine:
    """Insert new books, skipping those that are already indexed."""
    store = IndexStore(lines.sparkSession, index_path)
    return _validate_and_write(lines, store, store.append)


def upsert_records(
    lines: DataFrame, index_path: str, files: DataFrame | None = None
) -> Quarantine:
    """Upsert books into the index. Replaced versions are no longer searchable."""
    store = IndexStore(lines.sparkSession, index_path)
    return _validate_and_write(lines, store, lambda books: store.upsert(books, files))


def compact_index(spark: SparkSession, index_path: str) -> None:
    """Compact all batches of an index into one, dropping superseded versions.

    The compacted index is published only if its postings and statistics match the original,
    which stays readable until then.
    """
    store = IndexStore(spark, index_path)

    def compute_checksums(index: StoredIndex) -> tuple[str, str]:
        return checksum(index.postings()), checksum(index.field_statistics())

    def verify_unchanged(compacted: Snapshot) -> None:
        if compute_checksums(StoredIndex(store, compacted)) != compute_checksums(
            original_index
        ):
            raise OSError(
                f"Compacting {index_path} would change its postings or statistics"
            )

    original_index = store.open()
    store.compact(verify=verify_unchanged)


def index_record_files(
    spark: SparkSession,
    records_path: str,
    index_path: str,
    numbered: bool = False,
    files_per_commit: int = 10_000,
    max_files: int | None = None,
) -> int:
    """Index unprocessed files under a path or glob pattern and return how many were indexed.

    Each commit records its files, so the next run resumes after an interruption or after reaching
    ``max_files``. If there are no new files, an existing index is not modified.
    """
    store = IndexStore(spark, index_path)
    n_indexed = 0
    with scratch_scope(spark):
        pending = materialize(store.missing_files(list_files(spark, records_path)))
        n_files = (
            pending.count() if max_files is None else min(pending.count(), max_files)
        )
        while n_indexed < n_files:
            files = pending.orderBy("file_path").limit(
                min(files_per_commit, n_files - n_indexed)
            )
            paths = [file.file_path for file in files.collect()]
            record_offset = 0 if numbered else _get_max_record_no(store)
            with scratch_scope(spark):
                upsert_records(
                    read_record_lines(spark, paths, numbered, record_offset),
                    index_path,
                    files,
                )
            pending = pending.filter(col("file_path") > paths[-1])
            n_indexed += len(paths)
    if not store.exists():
        rebuild_index(read_record_lines(spark, [], numbered), index_path)
    return n_indexed


def index_documents(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the postings of a ``(doc_id, text)`` table, sorted by term within each file."""
    postings = build_document_postings(documents).sortWithinPartitions("term")
    return write_records(postings, output_path, "parquet")


def import_legacy_records(lines: DataFrame, output_path: str) -> JobResult:
    """Parse records in the legacy literal format and write their items as a typed Parquet table."""
    items = write_records(records.parse_legacy_items(lines), output_path, "parquet")
    invalid = records.find_invalid_legacy_records(lines)
    return JobResult(items, write_quarantine(invalid, get_quarantine_path(output_path)))


def index_legacy_records(lines: DataFrame, index_path: str) -> Quarantine:
    """Rebuild the index from records in the legacy literal format, without converting the files."""
    quarantine = write_quarantine(
        records.find_invalid_legacy_records(lines), get_quarantine_path(index_path)
    )
    books = records.get_latest_versions(records.books_from_legacy_records(lines))
    IndexStore(lines.sparkSession, index_path).rebuild(BookIndex(books))
    return quarantine


def _get_max_record_no(store: IndexStore) -> int:
    if not store.exists():
        return 0
    return store.open().passages.agg(F.max("record_no")).first()[0] or 0
