"""DuckDB SQL equivalents of the queries in ``usage``."""

from entityforge.queries.shared_sql import (
    BM25,
    edit_distance,
    index,
    is_phrase,
    build_top_k_sql,
    build_search_ctes,
    build_query,
    terms,
)

# ``requests``: deduplicated requests with their search ID. ``logged``: distinct searches.
_LOGGED_SEARCHES_CTES = """
requests AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY field, query_text) AS search_id FROM search_log
),
logged AS (SELECT DISTINCT search_id, field, query_text FROM requests)"""

LOG_REPLAY_CTES = (index(), _LOGGED_SEARCHES_CTES, build_search_ctes("logged"))

BOOK_LOOKUP_BY_ID = build_query(
    index(),
    select="""
SELECT book_id, n_requests, count(field) > 0 AS found,
       arg_min(value, value_no) FILTER (field = 'type.object.name') AS name,
       coalesce(list(value ORDER BY value_no)
                FILTER (field = 'book.written_work.author' AND value IS NOT NULL), []) AS authors,
       arg_min(value, value_no) FILTER (field = 'common.topic.description') AS description
FROM (SELECT opened_id AS book_id, count(DISTINCT request_id) AS n_requests
      FROM search_log WHERE opened_id IS NOT NULL GROUP BY ALL)
LEFT JOIN stored USING (book_id) GROUP BY book_id, n_requests""",
)

TITLE_COMPLETIONS = build_query(
    index(),
    select="""
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term))::INT AS term_rank,
       term, df
FROM (SELECT DISTINCT unnest([term[:n] FOR n IN range(1, 7)]) AS prefix, term, df
      FROM dictionary WHERE field = 'type.object.name')
QUALIFY term_rank <= 10""",
)

SPELLING_SUGGESTIONS = build_query(
    index(),
    f"""
unknown AS (
    SELECT field, term, count(DISTINCT request_id) AS n_requests
    FROM (SELECT request_id, field, unnest({terms("query_text")}) AS term FROM search_log)
    ANTI JOIN dictionary USING (field, term)
    WHERE field IN (SELECT field FROM stored) GROUP BY ALL
),
nearest AS (
    SELECT field, u.term, d.term AS suggestion, {edit_distance("u.term", "d.term")} AS edits
    FROM unknown u JOIN dictionary d USING (field)
    WHERE abs(length(u.term) - length(d.term)) <= 2 AND edits <= 2
    QUALIFY row_number() OVER (PARTITION BY field, u.term ORDER BY edits, df DESC, d.term) = 1
)""",
    select="SELECT * FROM unknown LEFT JOIN nearest USING (field, term)",
)

ZERO_HIT_SEARCHES = build_query(
    *LOG_REPLAY_CTES,
    select=f"""
SELECT field, {is_phrase("query_text")} AS is_phrase,
       array_to_string({terms("query_text")}, ' ') AS terms,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM requests SEMI JOIN search_terms USING (search_id) ANTI JOIN hits USING (search_id)
WHERE field IS NOT NULL GROUP BY ALL""",
)

SIMILAR_BOOKS = build_query(
    index(),
    f"""
weights AS (
    FROM postings JOIN dictionary USING (field, term) JOIN lengths USING (field, book_id)
    WHERE field = 'common.topic.description'
),
sources AS (
    SELECT opened_id FROM search_log WHERE opened_id IN (SELECT book_id FROM weights)
    GROUP BY opened_id ORDER BY count(DISTINCT request_id) DESC, opened_id LIMIT 100
),
key_terms AS (
    SELECT book_id AS source_id, term FROM weights WHERE book_id IN (FROM sources) AND df >= 2
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY round(tf * idf, 6) DESC, term) <= 25
),
scored AS (
    SELECT source_id, book_id, sum({BM25}) AS score
    FROM key_terms JOIN weights USING (term) WHERE book_id <> source_id GROUP BY ALL
)""",
    select=build_top_k_sql("scored", "source_id", limit=10),
)
