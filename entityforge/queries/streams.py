"""Queries that replay a table through a streaming job, with restarts, and read its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, unix_micros

from entityforge.functions.triples import is_link
from entityforge.plans.joins import union_all
from entityforge.plans.scratch import new_scratch_path
from entityforge.queries.indexing import build_field_index_store
from entityforge.sources.index_store import IndexStore
from entityforge.sources.lines import write_lines
from entityforge.sources.store import Store
from entityforge.sources.tables import load_table
from entityforge.sources.triple_store import TripleStore
from entityforge.streaming import graph, records, requests
from entityforge.streaming.feed import replay_as_stream
from entityforge.vocabulary import ENGLISH


def _arrival_micros() -> Column:
    return unix_micros("received_at")


def stream_dump_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse incoming dump files and count lines per predicate (null for malformed lines)."""
    output_path = new_scratch_path(spark, "triples")
    lines = load_table(spark, sf_dir, "dump_lines")
    replay_as_stream(
        lines,
        col("line_no"),
        lambda source: graph.ingest_dump(source, output_path),
        land=write_lines,
    )
    return (
        union_all(graph.read_ingested(spark, output_path))
        .groupBy("predicate")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_link()).alias("n_links"),
            count_if(col("lang") == ENGLISH).alias("n_english"),
        )
    )


def stream_triple_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each edited triple's latest state, handling late, duplicate and out-of-order edits."""
    store = TripleStore(spark, new_scratch_path(spark, "graph"))
    changes = load_table(spark, sf_dir, "triple_changes")
    replay_as_stream(
        changes, _arrival_micros(), lambda source: graph.apply_changes(source, store)
    )
    return store.edited()


def stream_index_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update an index as records arrive and return each book's version and posting statistics."""
    store = IndexStore(spark, new_scratch_path(spark, "index"))
    lines = load_table(spark, sf_dir, "record_lines")
    replay_as_stream(
        lines, col("record_no"), lambda source: records.update_index(source, store)
    )
    index = store.open()
    book_stats = (
        index.postings()
        .groupBy("book_id")
        .agg(
            count_distinct("field").cast("int").alias("n_fields"),
            count("*").alias("n_postings"),
            F.sum("tf").alias("n_tokens"),
        )
    )
    return index.versions().drop("origin").join(book_stats, "book_id", "left").fillna(0)


def stream_search_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per (saved search, book) pair when the first matching record arrives."""
    store = Store(spark, new_scratch_path(spark, "alerts"))
    searches = load_table(spark, sf_dir, "saved_searches")
    lines = load_table(spark, sf_dir, "record_lines")
    replay_as_stream(
        lines,
        col("record_no"),
        lambda source: records.emit_alerts(source, searches, store),
    )
    return store.read(records.ALERTS_TABLE)


def stream_search_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer each logged request exactly once with its top hit from a stored index."""
    store = Store(spark, new_scratch_path(spark, "answers"))
    index = build_field_index_store(spark, sf_dir).open()
    search_log = load_table(spark, sf_dir, "search_log")
    replay_as_stream(
        search_log,
        _arrival_micros(),
        lambda source: requests.answer_requests(source, index, store),
    )
    return store.read(requests.ANSWERS_TABLE)


def stream_search_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests, phrase searches and opened books per hour and field.

    Events that exceed the allowed lateness are excluded.
    """
    store = Store(spark, new_scratch_path(spark, "traffic"))
    late_path = new_scratch_path(spark, "late")
    search_log = load_table(spark, sf_dir, "search_log")
    replay_as_stream(
        search_log,
        _arrival_micros(),
        lambda source: requests.aggregate_traffic(source, store, late_path),
    )
    return store.read(requests.TRAFFIC_TABLE)


def stream_search_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's searches, counting opened books to identify abandoned sessions."""
    store = Store(spark, new_scratch_path(spark, "sessions"))
    search_log = load_table(spark, sf_dir, "search_log")
    replay_as_stream(
        search_log,
        _arrival_micros(),
        lambda source: requests.track_sessions(source, store),
    )
    return store.read(requests.SESSIONS_TABLE)
