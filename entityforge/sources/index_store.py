"""A Parquet-backed text index that supports appending and upserting books."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from entityforge.functions.text import tokenize_values
from entityforge.operators.index import (
    TERM_KEY,
    BookIndex,
    TextIndex,
    invert,
    filter_by_terms,
    is_field_start,
)
from entityforge.plans.joins import filter_new_rows, skew_join, union_all
from entityforge.plans.partitioning import repartition_by_work
from entityforge.plans.scratch import materialize, scratch_scope
from entityforge.sources.store import RETIRED, Commit, TableLayout, Snapshot, Store
from entityforge.vocabulary import ID_FIELD

PASSAGES = "passages"
POSTINGS = "postings"
STATISTICS = "statistics"
FILES = "files"
# Approximate limit on terms inverted per task, since each task sorts its postings in memory.
TERMS_PER_TASK = 1_000_000
_LAYOUTS = {
    PASSAGES: TableLayout(sort_by=["field", "book_id"], bucket_by=["book_id"]),
    POSTINGS: TableLayout(sort_by=TERM_KEY, split_by=["book_id"]),
    RETIRED: TableLayout(bucket_by=["book_id"]),
}
_PASSAGE_COLUMNS = (
    "book_id",
    "field",
    "passage_no",
    "values",
    "n_terms",
    "start",
    "length",
)


def _with_terms(passages: DataFrame) -> DataFrame:
    return passages.withColumn("terms", tokenize_values("values"))


class StoredIndex(TextIndex):
    """A snapshot of an ``IndexStore``. Searches read stored postings instead of raw text."""

    has_split_fields = True

    def __init__(self, store: Store, snapshot: Snapshot) -> None:
        self._store, self._snapshot = store, snapshot
        self._postings = store.read(POSTINGS, snapshot)

    @cached_property
    def passages(self) -> DataFrame:
        """The stored passages of all books, with their tokenized ``terms``."""
        return _with_terms(self._store.read(PASSAGES, self._snapshot))

    def passages_of(self, df: DataFrame) -> DataFrame:
        """Return the passages of the books in ``df``, using bucket pruning."""
        book_ids = df.select("book_id").distinct()
        candidate_passages = self._store.read_near(PASSAGES, book_ids, self._snapshot)
        return _with_terms(
            skew_join(candidate_passages, book_ids, "book_id", "left_semi")
        )

    def with_titles(self, df: DataFrame) -> DataFrame:
        """Add the indexed ``title`` of each row's book. ``df`` is evaluated twice."""
        titles = (
            self.passages_of(df)
            .filter(col("field") == ID_FIELD)
            .select("book_id", "title")
        )
        return skew_join(df, titles, "book_id", "left").select(*df.columns, "title")

    def field_statistics(self) -> DataFrame:
        """Return the book count and average length per field from the stored statistics."""
        totals = self._store.read(STATISTICS, self._snapshot)
        return totals.selectExpr("field", "n_books", "n_terms / n_books AS avg_len")

    def ranking_inputs(self, query_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return postings for ``query_terms`` and field statistics without reading passages."""
        return materialize(self.postings_of(query_terms)), self.field_statistics()

    def mentions(self) -> DataFrame:
        """Return the key columns of the stored postings."""
        return self._postings.select(*TERM_KEY, "book_id")

    def postings(self) -> DataFrame:
        """Return the stored postings, including each book's ``origin``."""
        return self._postings

    def frequencies(self) -> DataFrame:
        """Return the stored postings without ``positions`` and ``origin``."""
        return self._postings.drop("positions", "origin")

    def dictionary(self) -> DataFrame:
        """Aggregate the stored postings into the term dictionary."""
        agg_exprs = (count("*").alias("df"), F.sum("tf").alias("total_tf"))
        return self._postings.groupBy(*TERM_KEY).agg(*agg_exprs)

    def postings_of(self, query_terms: DataFrame) -> DataFrame:
        """Return the stored postings for the ``(field, term)`` pairs in ``query_terms``."""
        return filter_by_terms(self._postings.drop("origin"), query_terms)

    def versions(self) -> DataFrame:
        """Return the stored ``record_no`` and ``origin`` of each book.

        The origin is ``kept`` for a book unchanged since the last rebuild, ``replaced`` for a
        newer version of such a book, and ``added`` for a book inserted after the rebuild.
        """
        return self.passages.select("book_id", "record_no", "origin").distinct()


class IndexStore(Store):
    """A store for passages, postings and field statistics, committed together atomically.

    Postings are distributed across files by book and sorted by term within each file. This avoids
    a shuffle by term on write, spreads frequent terms over all files, and lets a search for a few
    terms skip most of each file.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        super().__init__(spark, path, _LAYOUTS, n_buckets)

    def open(self) -> StoredIndex:
        """Open the index at its latest snapshot."""
        return StoredIndex(self, self.snapshot())

    def missing_files(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``file_path`` has not been ingested since the last rebuild."""
        if FILES not in self.snapshot().batches:
            return files
        return files.join(self.read(FILES), "file_path", "left_anti")

    def rebuild(
        self,
        index: TextIndex,
        files: DataFrame | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the index. The old index stays searchable until the new one is committed."""
        with self.commit(replace=True) as commit:
            self._write(commit, index, "kept", files=files)
            commit.progress.update(progress or {})

    def append(self, books: DataFrame) -> None:
        """Insert books with new IDs, leaving existing books and files unchanged."""
        with scratch_scope(self.spark):
            new_books = materialize(
                filter_new_rows(books, self.read_near(PASSAGES, books), ["book_id"])
            )
            if not new_books.isEmpty():
                with self.commit() as commit:
                    self._write(
                        commit, BookIndex(new_books), "added", self.read(STATISTICS)
                    )

    def upsert(self, books: DataFrame, files: DataFrame | None = None) -> None:
        """Insert new books and fully replace those whose stored ``record_no`` is lower or null."""
        if not self.exists():
            self.rebuild(BookIndex(books), files)
            return
        with scratch_scope(self.spark):
            books = materialize(books)
            existing = materialize(
                self.open().passages_of(books).drop("values", "terms", "title")
            )
            existing_versions = existing.groupBy("book_id").agg(
                F.max("record_no").alias("held_no"),
                F.max("origin").alias("held_origin"),
            )
            is_newer = col("held_no").isNull() | (col("record_no") > col("held_no"))
            upserts = books.join(existing_versions, "book_id", "left").filter(is_newer)
            if files is None and upserts.isEmpty():
                return
            with self.commit() as commit:
                base_stats = self._remove(
                    commit, existing.join(upserts, "book_id", "left_semi")
                )
                self._write(
                    commit, BookIndex(upserts), _upsert_origin(), base_stats, files
                )

    def exchange(
        self, delete_ids: DataFrame, books: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        """Delete the books in ``delete_ids`` and insert ``books`` in a single commit.

        Each ``book_id`` in ``books`` must be new or listed in ``delete_ids``.
        """
        with scratch_scope(self.spark), self.commit() as commit:
            existing = materialize(
                self.open().passages_of(delete_ids).drop("values", "terms", "title")
            )
            existing_origins = existing.groupBy("book_id").agg(
                F.max("origin").alias("held_origin")
            )
            index = BookIndex(books.join(existing_origins, "book_id", "left"))
            self._write(commit, index, _upsert_origin(), self._remove(commit, existing))
            commit.progress.update(progress)

    def _remove(self, commit: Commit, passages: DataFrame) -> DataFrame:
        """Tombstone the books in ``passages`` and return the statistics with negative deltas.

        Summing the returned rows by field gives the totals for the remaining books.
        """
        commit.retire(passages.select("book_id").distinct())
        return self.read(STATISTICS).unionByName(
            _compute_field_stat_deltas(passages, sign=-1)
        )

    def _write(
        self,
        commit: Commit,
        index: TextIndex,
        origin: Column | str,
        base_stats: DataFrame | None = None,
        files: DataFrame | None = None,
    ) -> None:
        def col_or_null(name: str, dtype: str) -> Column:
            return (col(name) if name in index.passages.columns else lit(None)).cast(
                dtype
            )

        passages = index.passages.select(
            *_PASSAGE_COLUMNS,
            col_or_null("record_no", "bigint").alias("record_no"),
            when(col("field") == ID_FIELD, col_or_null("title", "string")).alias(
                "title"
            ),
            lit(origin).alias("origin"),
        )
        written = commit.append(PASSAGES, passages)
        n_terms = written.agg(F.sum("n_terms")).first()[0] or 0
        repartitioned = repartition_by_work(
            written, n_terms, TERMS_PER_TASK, "book_id", "passage_no"
        )
        tokenized = _with_terms(repartitioned)
        commit.append(
            POSTINGS, invert(tokenized, index.has_split_fields, carry=["origin"])
        )
        counts = union_all(
            df
            for df in (_compute_field_stat_deltas(written), base_stats)
            if df is not None
        )
        totals = counts.groupBy("field").agg(
            *(F.sum(c).alias(c) for c in ("n_books", "n_terms"))
        )
        commit.overwrite(STATISTICS, totals.filter("n_books > 0"))
        if files is not None:
            commit.append(FILES, files.select("file_path"))


def _compute_field_stat_deltas(passages: DataFrame, sign: int = 1) -> DataFrame:
    """Return signed ``n_books`` and ``n_terms`` deltas, one row per book and field."""
    return passages.filter(is_field_start()).select(
        "field", lit(sign).alias("n_books"), (sign * col("length")).alias("n_terms")
    )


def _upsert_origin() -> Column:
    return when(col("held_origin") != "added", "replaced").otherwise("added")
