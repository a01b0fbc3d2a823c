"""DuckDB SQL equivalents of the ``indexing`` queries."""

from entityforge.queries.shared_sql import (
    RECORDS_CTES,
    index,
    is_phrase,
    build_search_ctes,
    build_query,
    terms,
)

RECORD_FIELD_VALUES = build_query(RECORDS_CTES, select="SELECT * FROM record_values")

RECORD_INDEX_BUILD = build_query(
    RECORDS_CTES, index("newest_values"), select="SELECT * FROM postings"
)

RECORD_INDEX_RESUME = build_query(
    RECORDS_CTES,
    index("newest_values"),
    select="""
SELECT field, count(DISTINCT book_id) AS n_books, count(DISTINCT term) AS n_terms,
       count(*) AS n_postings, sum(tf)::BIGINT AS n_tokens
FROM postings GROUP BY field""",
)

INDEX_REBUILD_PHRASE_CHECK = build_query(
    RECORDS_CTES,
    index("newest_values"),
    build_search_ctes(),
    select=f"""
SELECT search_id, count(book_id)::INT AS found
FROM saved_searches LEFT JOIN best USING (search_id)
WHERE {is_phrase("query_text")} GROUP BY search_id""",
)

INDEX_APPEND = build_query(
    RECORDS_CTES,
    """
appended AS (
    FROM field_values
    UNION ALL
    SELECT book_id, field, value_no, value FROM newest_values
    WHERE book_id NOT IN (SELECT book_id FROM field_values)
)""",
    index("appended"),
    select="""
SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
       count(*) FILTER (book_id NOT IN (SELECT book_id FROM field_values)) AS df_added
FROM postings GROUP BY field, term""",
)

_UPSERT_CTES = (
    RECORDS_CTES,
    """
upserted AS (
    SELECT book_id, field, value_no, value FROM newest_values
    UNION ALL
    FROM field_values WHERE book_id NOT IN (SELECT book_id FROM newest_values)
)""",
    index("upserted"),
)

INDEX_UPSERT = build_query(
    *_UPSERT_CTES,
    select="""
SELECT field, term, book_id, tf,
       CASE WHEN book_id NOT IN (SELECT book_id FROM newest_values) THEN 'kept'
            WHEN book_id NOT IN (SELECT book_id FROM field_values) THEN 'added'
            ELSE 'replaced' END AS origin
FROM postings""",
)

INDEX_COMPACTION = build_query(
    *_UPSERT_CTES,
    select="""
SELECT postings.*, length::INT AS field_len, df, n_books, avg_len
FROM postings JOIN lengths USING (field, book_id) JOIN dictionary USING (field, term)""",
)

TERM_STATISTICS = build_query(index(), select="SELECT * FROM dictionary")

DOCUMENT_INDEX_BUILD = f"""
SELECT term, doc_id, count(*)::INT AS tf, list_sort(list(place::INT)) AS positions, doc_len
FROM (SELECT doc_id, len(terms)::INT AS doc_len, unnest(terms) AS term,
             generate_subscripts(terms, 1) - 1 AS place
      FROM (SELECT doc_id, {terms("text")} AS terms FROM documents))
GROUP BY ALL"""
