"""Streaming jobs over search requests: answers, hourly traffic and user sessions.

The traffic and session jobs detect late requests from each request's two timestamps, so results
don't depend on batch boundaries. No watermark is used: processed request ids are partitioned by day
and stored in the same commit as the aggregates. Each request is therefore counted exactly once,
regardless of when or how often its file is delivered.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from entityforge.functions.text import is_phrase
from entityforge.operators.index import TextIndex
from entityforge.operators.search_log import (
    SEARCH_KEY,
    TRAFFIC_KEY,
    aggregate_hourly_traffic,
    is_late,
    merge_sessions,
    build_partial_sessions,
    get_top_results,
    with_search_key,
)
from entityforge.plans.joins import (
    null_safe_join_condition,
    filter_new_rows,
    null_safe_semi_join,
)
from entityforge.plans.scratch import materialize
from entityforge.sources.store import Commit, TableLayout, Store
from entityforge.sources.tables import SCHEMAS
from entityforge.streaming.feed import FileStreamSource

ANSWERS_TABLE = "answers"
ANSWERED_SEARCHES_TABLE = "searches"
TRAFFIC_TABLE = "traffic"
SESSIONS_TABLE = "sessions"
PROCESSED_REQUESTS_TABLE = "counted"
_LAYOUTS = {
    ANSWERS_TABLE: TableLayout(sort_by=["request_id"], bucket_by=["request_id"]),
    ANSWERED_SEARCHES_TABLE: TableLayout(bucket_by=SEARCH_KEY),
    PROCESSED_REQUESTS_TABLE: TableLayout(partition_by=["day"], sort_by=["request_id"]),
}

ALLOWED_LATENESS = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


def answer_requests(
    source: FileStreamSource, index: TextIndex, store: Store
) -> list[StreamingQuery]:
    """Append one answer per request id to ``ANSWERS_TABLE``, even for late or duplicate requests.

    The index is static, so each distinct search runs once and its result is cached for all later
    requests. Repeated searches need only a lookup, and identical requests get identical answers.
    """
    store = store.with_layouts(_LAYOUTS)

    def answer_batch(batch_df: DataFrame) -> None:
        requests_df = (
            with_search_key(batch_df).select("request_id", *SEARCH_KEY).distinct()
        )
        searches_df = requests_df.select(*SEARCH_KEY).distinct()
        results_df = None
        if store.exists():
            results_df = store.read_near(ANSWERED_SEARCHES_TABLE, searches_df)
            existing_answers_df = _filter_to_batch_range(
                store.read_near(ANSWERS_TABLE, batch_df), batch_df, "request_id"
            )
            requests_df = filter_new_rows(
                requests_df, existing_answers_df, ["request_id"]
            )
            searches_df = filter_new_rows(searches_df, results_df, SEARCH_KEY)
        with store.commit() as commit:
            new_results_df = commit.append(
                ANSWERED_SEARCHES_TABLE, get_top_results(index, searches_df)
            )
            results_df = (
                new_results_df
                if results_df is None
                else results_df.unionByName(new_results_df)
            )
            answers_df = requests_df.alias("request").join(
                results_df.alias("search"),
                null_safe_join_condition(SEARCH_KEY, "request", "search"),
            )
            commit.append(ANSWERS_TABLE, answers_df.drop(*SEARCH_KEY))

    requests_df = source.rows(SCHEMAS["search_log"]).select(
        "request_id", "field", "query_text"
    )
    return [source.merge_into("answers", requests_df, store, answer_batch)]


def _filter_to_batch_range(
    stored_df: DataFrame, batch_df: DataFrame, *columns: str
) -> DataFrame:
    """Filter stored rows to the batch's min/max range on each column to enable file skipping."""
    bounds = batch_df.agg(
        *(struct(F.min(name), F.max(name)) for name in columns)
    ).first()
    for name, (low, high) in zip(columns, bounds, strict=True):
        stored_df = stored_df.filter(col(name).between(lit(low), lit(high)))
    return stored_df


def _start_deduplicated_stream(
    name: str,
    source: FileStreamSource,
    store: Store,
    allowed_lateness: timedelta,
    merge_fn: Callable[[DataFrame, Commit], None],
) -> StreamingQuery:
    """Start a query that passes on-time requests to ``merge_fn``, deduplicated across batches."""
    store = store.with_layouts(_LAYOUTS)

    def merge_new_requests(batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        if store.exists():
            processed_df = _filter_to_batch_range(
                store.read(PROCESSED_REQUESTS_TABLE), batch_df, "day", "request_id"
            )
            new_df = filter_new_rows(new_df, processed_df, ["request_id"])
        new_df = materialize(new_df)
        with store.commit() as commit:
            commit.append(PROCESSED_REQUESTS_TABLE, new_df.select("request_id", "day"))
            merge_fn(new_df, commit)

    on_time_df = source.rows(SCHEMAS["search_log"]).filter(~is_late(allowed_lateness))
    requests_df = on_time_df.select(
        *("request_id", "user_id", "requested_at", "field", "opened_id"),
        is_phrase(col("query_text")).alias("is_phrase"),
        floor(unix_seconds("requested_at") / timedelta(days=1).total_seconds()).alias(
            "day"
        ),
    )
    return source.merge_into(name, requests_df, store, merge_new_requests)


def aggregate_traffic(
    source: FileStreamSource,
    store: Store,
    late_path: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Update ``TRAFFIC_TABLE``, including open windows, and write late requests to ``late_path``."""

    def upsert_counts(requests_df: DataFrame, commit: Commit) -> None:
        counts_df = aggregate_hourly_traffic(requests_df)
        if store.exists():
            existing_counts_df = null_safe_semi_join(
                store.read(TRAFFIC_TABLE), counts_df, TRAFFIC_KEY
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in counts_df.drop(*TRAFFIC_KEY).columns
            )
            counts_df = (
                counts_df.unionByName(existing_counts_df)
                .groupBy(*TRAFFIC_KEY)
                .agg(*sum_exprs)
            )
        commit.upsert(TRAFFIC_TABLE, counts_df, TRAFFIC_KEY)

    late_df = source.rows(SCHEMAS["search_log"]).filter(is_late(allowed_lateness))
    return [
        _start_deduplicated_stream(
            "traffic", source, store, allowed_lateness, upsert_counts
        ),
        source.append_to("late", late_df, late_path),
    ]


def track_sessions(
    source: FileStreamSource,
    store: Store,
    gap: timedelta = SESSION_GAP,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Sessionize requests from known users into ``SESSIONS_TABLE``, including open sessions.

    Spark's session windows emit a session only after it closes, so the table itself holds the
    state: each batch is merged with the stored sessions it could affect.
    """

    def update_sessions(requests_df: DataFrame, commit: Commit) -> None:
        requests_df = requests_df.dropna(subset="user_id")
        partial_sessions_df = build_partial_sessions(requests_df, gap)
        if store.exists():
            cutoff = requests_df.agg(F.min("requested_at") - lit(gap)).scalar()
            recent_df = store.read(SESSIONS_TABLE).filter(col("ended_at") >= cutoff)
            users_df = requests_df.select("user_id").distinct()
            affected_df = materialize(recent_df.join(users_df, "user_id", "left_semi"))
            commit.retire(affected_df.select("user_id", "started_at"))
            partial_sessions_df = partial_sessions_df.unionByName(affected_df)
        commit.append(SESSIONS_TABLE, merge_sessions(partial_sessions_df, gap))

    return [
        _start_deduplicated_stream(
            "sessions", source, store, allowed_lateness, update_sessions
        )
    ]
