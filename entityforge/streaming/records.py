"""Streaming jobs over catalog records: incremental index updates and saved-search alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from entityforge.operators.index import BookIndex
from entityforge.operators.keyword_search import HIT_KEY, hits
from entityforge.operators.records import (
    books_from_records,
    find_invalid_records,
    get_latest_versions,
)
from entityforge.plans.joins import filter_new_rows
from entityforge.plans.scratch import materialize
from entityforge.sources.index_store import IndexStore
from entityforge.sources.outputs import get_quarantine_path
from entityforge.sources.store import TableLayout, Store
from entityforge.sources.tables import SCHEMAS
from entityforge.streaming.feed import FileStreamSource

ALERTS_TABLE = "alerts"


def update_index(source: FileStreamSource, store: IndexStore) -> list[StreamingQuery]:
    """Upsert records into a stored index in any arrival order, and quarantine invalid lines."""
    lines_df = source.rows(SCHEMAS["record_lines"])

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(get_latest_versions(books_from_records(batch_df)))

    return [
        source.merge_into("index", lines_df, store, upsert_batch),
        source.append_to(
            "quarantine",
            find_invalid_records(lines_df),
            get_quarantine_path(store.path),
        ),
    ]


def find_first_matches(lines_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return ``(search_id, book_id, record_no)`` for the first match per search and book."""
    # Index on the composite key (book_id, record_no) so each version is matched independently.
    versions_df = books_from_records(lines_df).withColumn(
        "book_id", struct("book_id", "record_no")
    )
    return (
        hits(BookIndex(versions_df), searches_df)
        .select("search_id", "book_id.*")
        .groupBy(*HIT_KEY)
        .agg(F.min("record_no").alias("record_no"))
    )


def emit_alerts(
    source: FileStreamSource, searches_df: DataFrame, store: Store
) -> list[StreamingQuery]:
    """Append an alert to ``ALERTS_TABLE`` the first time a book matches a saved search."""
    store = store.with_layouts({ALERTS_TABLE: TableLayout(bucket_by=["book_id"])})

    def append_new_alerts(batch_df: DataFrame) -> None:
        alerts_df = find_first_matches(batch_df, searches_df)
        if store.exists():
            alerts_df = materialize(alerts_df)
            alerts_df = filter_new_rows(
                alerts_df, store.read_near(ALERTS_TABLE, alerts_df), HIT_KEY
            )
        with store.commit() as commit:
            commit.append(ALERTS_TABLE, alerts_df)

    return [
        source.merge_into(
            "alerts", source.rows(SCHEMAS["record_lines"]), store, append_new_alerts
        )
    ]
