"""DuckDB batch SQL that reproduces the final results of the ``streams`` queries."""

from entityforge.queries.shared_sql import (
    CHANGES_CTES,
    DUMP_CTES,
    RECORDS_CTES,
    TRIPLE_COLUMNS_SQL,
    index,
    is_phrase,
    build_search_ctes,
    build_query,
)
from entityforge.queries.usage_sql import LOG_REPLAY_CTES

_ON_TIME_REQUESTS_CTE = """
timely AS (
    SELECT DISTINCT * FROM search_log
    WHERE epoch_us(received_at) - epoch_us(requested_at) <= 3600e6
)"""

STREAM_DUMP_INGEST = build_query(
    DUMP_CTES,
    select="""
SELECT predicate, count(*) AS n_lines, count(*) FILTER (kind = 'iri') AS n_links,
       count(*) FILTER (lang = 'en') AS n_english
FROM dump_lines LEFT JOIN decoded USING (line_no) GROUP BY predicate""",
)

STREAM_TRIPLE_CHANGES = build_query(
    CHANGES_CTES,
    select=f"SELECT {TRIPLE_COLUMNS_SQL}, edit = 'add' AS is_present, change_id, changed_at FROM last_changes",
)

STREAM_INDEX_UPDATES = build_query(
    RECORDS_CTES,
    index("newest_values"),
    select="""
SELECT book_id, record_no, count(DISTINCT field)::INT AS n_fields, count(tf) AS n_postings,
       coalesce(sum(tf), 0)::BIGINT AS n_tokens
FROM postings RIGHT JOIN (SELECT DISTINCT book_id, record_no FROM newest_values) USING (book_id)
GROUP BY ALL""",
)

STREAM_SEARCH_ALERTS = build_query(
    RECORDS_CTES,
    "versions AS (SELECT record_no AS book_id, field, value_no, value FROM record_values)",
    index("versions"),
    build_search_ctes(),
    select="""
SELECT search_id, records.book_id, min(record_no) AS record_no
FROM hits JOIN records ON record_no = hits.book_id GROUP BY ALL""",
)

STREAM_SEARCH_ANSWERS = build_query(
    *LOG_REPLAY_CTES,
    select="""
SELECT request_id, count(book_id)::INT AS found, arg_min(book_id, hit_rank) AS top_book_id,
       arg_min(score, hit_rank) AS top_score
FROM requests LEFT JOIN best USING (search_id) GROUP BY request_id""",
)

STREAM_SEARCH_TRAFFIC = build_query(
    _ON_TIME_REQUESTS_CTE,
    select=f"""
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, field,
       count(*) AS n_requests, count(*) FILTER ({is_phrase("query_text")}) AS n_phrases,
       count(opened_id) AS n_opened
FROM timely GROUP BY ALL""",
)

STREAM_SEARCH_SESSIONS = build_query(
    _ON_TIME_REQUESTS_CTE,
    """
pauses AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
                  OVER (PARTITION BY user_id ORDER BY requested_at) AS pause
    FROM timely WHERE user_id IS NOT NULL
)""",
    select="""
SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS n_requests, count(opened_id) AS n_opened
FROM (SELECT *, count(*) FILTER (pause > 1800e6)
                    OVER (PARTITION BY user_id ORDER BY requested_at) AS session_no
      FROM pauses)
GROUP BY user_id, session_no""",
)
