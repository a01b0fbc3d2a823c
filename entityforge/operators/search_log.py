"""Analytics over the search request log, on its own and joined with the index.

A request has ``request_id``, ``user_id``, ``requested_at``, ``received_at``, ``field``,
``query_text`` and ``opened_id``. Rows with the same id are duplicates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    monotonically_increasing_id,
    unix_micros,
    when,
    window,
)

from entityforge import vocabulary as v
from entityforge.functions.arrays import empty_if_null
from entityforge.functions.text import is_phrase, terms
from entityforge.operators.index import (
    TextIndex,
    collect_field_values,
    first_field_value,
)
from entityforge.operators.keyword_search import (
    get_top_hit_per_search,
    find_searches_with_hits,
)
from entityforge.operators.query_strings import execute_query_strings
from entityforge.plans.joins import skew_join
from entityforge.plans.scratch import materialize

# Requests that match on these columns are the same search, regardless of case or punctuation.
SEARCH_KEY = ("field", "is_phrase", "terms")
TRAFFIC_KEY = ("hour_start", "field")


def with_search_key(requests: DataFrame) -> DataFrame:
    """Add ``is_phrase`` and ``terms``, the query's terms joined by spaces."""
    return requests.withColumns(
        {
            "is_phrase": is_phrase(col("query_text")),
            "terms": array_join(terms("query_text"), " "),
        }
    )


def keys_to_searches(distinct_keys: DataFrame) -> DataFrame:
    """Add ``search_id`` and ``query_text`` to each ``SEARCH_KEY`` row.

    The result is materialized to keep the generated ids stable.
    """
    quote = when(col("is_phrase"), '"').otherwise("")
    return materialize(
        distinct_keys.withColumns(
            {
                "search_id": monotonically_increasing_id(),
                "query_text": concat(quote, "terms", quote),
            }
        )
    )


def _select_search_columns(searches: DataFrame) -> DataFrame:
    return searches.select("search_id", "field", "query_text")


def count_book_opens(requests: DataFrame) -> DataFrame:
    """Count the distinct requests that opened each ``book_id``."""
    return (
        requests.dropna(subset="opened_id")
        .groupBy(col("opened_id").alias("book_id"))
        .agg(count_distinct("request_id").alias("n_requests"))
    )


def get_most_opened_books(
    index: TextIndex, requests: DataFrame, field: str, limit: int
) -> DataFrame:
    """Return the ``limit`` most opened books among those with terms in ``field``."""
    books_with_field = index.field_lengths().filter(col("field") == field)
    return (
        count_book_opens(requests)
        .join(books_with_field, "book_id", "left_semi")
        .orderBy(desc("n_requests"), "book_id")
        .limit(limit)
    )


def with_book_details(index: TextIndex, books: DataFrame) -> DataFrame:
    """Add ``found``, ``name``, ``authors`` and ``description`` to rows with a ``book_id``."""
    details = (
        index.passages_of(books)
        .groupBy("book_id")
        .agg(
            first_field_value(v.NAME).alias("name"),
            collect_field_values(v.BOOK_AUTHOR).alias("authors"),
            first_field_value(v.DESCRIPTION).alias("description"),
        )
    )
    return skew_join(books, details, "book_id", "left").select(
        *books.columns,
        col("authors").isNotNull().alias("found"),
        "name",
        empty_if_null("authors").alias("authors"),
        "description",
    )


def find_zero_result_searches(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return the distinct searches that match no books, with their request and user counts."""
    searches = keys_to_searches(
        with_search_key(requests)
        .filter(col("field").isNotNull() & (col("terms") != ""))
        .groupBy(*SEARCH_KEY)
        .agg(
            count_distinct("request_id").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    searches_with_hits = find_searches_with_hits(
        index, _select_search_columns(searches)
    )
    return searches.join(searches_with_hits, "search_id", "left_anti").drop(
        "search_id", "query_text"
    )


def get_top_results(index: TextIndex, distinct_keys: DataFrame) -> DataFrame:
    """Return the capped hit count ``found`` and the top hit, if any, per ``SEARCH_KEY``."""
    searches = keys_to_searches(distinct_keys)
    top_hits = get_top_hit_per_search(index, _select_search_columns(searches))
    return (
        searches.join(top_hits, "search_id", "left")
        .fillna({"found": 0})
        .select(*SEARCH_KEY, "found", "top_book_id", "top_score")
    )


def execute_logged_queries(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Run ``execute_query_strings`` for each distinct field and query, adding ``n_requests``."""
    searches = materialize(
        requests.groupBy("field", "query_text")
        .agg(count_distinct("request_id").alias("n_requests"))
        .withColumn("search_id", monotonically_increasing_id())
    )
    results = execute_query_strings(index, _select_search_columns(searches))
    return skew_join(searches, results, "search_id").drop("search_id")


def is_late(allowed_delay: timedelta) -> Column:
    """Check whether a request arrived more than ``allowed_delay`` after it was made."""
    delay = unix_micros("received_at") - unix_micros("requested_at")
    return delay > _to_microseconds(allowed_delay)


def aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Count requests, phrase searches and book opens per UTC hour and field.

    ``requests`` must already be deduplicated.
    """
    hour_start = window("requested_at", "1 hour")["start"]
    return (
        requests.withColumn("hour_start", hour_start)
        .groupBy(*TRAFFIC_KEY)
        .agg(
            count("*").alias("n_requests"),
            count_if("is_phrase").alias("n_phrases"),
            count("opened_id").alias("n_opened"),
        )
    )


def build_partial_sessions(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate deduplicated requests into partial sessions per user and time bucket.

    A bucket is as long as the session gap, so its requests always belong to one session. Even a
    bot that sends most of the traffic produces only one row per bucket.
    """
    time_bucket = floor(unix_micros("requested_at") / _to_microseconds(gap)).alias(
        "slot"
    )
    return (
        requests.groupBy("user_id", time_bucket)
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("n_requests"),
            count("opened_id").alias("n_opened"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(max_previous_end)
    return (
        sessions.withColumn("is_new", idle_micros > _to_microseconds(gap))
        .withColumn("session_no", count_if("is_new").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_opened").alias("n_opened"),
        )
        .drop("session_no")
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
