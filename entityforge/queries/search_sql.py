"""DuckDB SQL equivalents of the ``search`` queries."""

from entityforge.queries.catalog_sql import CATALOG_INCREMENTAL_REFRESH
from entityforge.queries.shared_sql import (
    CHANGES_CTES,
    DUMP_CTES,
    RECORDS_CTES,
    catalog,
    index,
    build_search_ctes,
    build_query,
)

_SEARCH_CTES = (index(), build_search_ctes())


def _values(field: str) -> str:
    return (
        "coalesce(list(value ORDER BY value_no) "
        f"FILTER (field = '{field}' AND value IS NOT NULL), [])"
    )


SEARCH_ANY_WORD = build_query(
    *_SEARCH_CTES,
    select="""
SELECT search_id, book_id, list_sort(list(DISTINCT term)) AS matched
FROM search_terms JOIN postings USING (field, term) WHERE NOT is_phrase GROUP BY ALL""",
)

SEARCH_ALL_WORDS = build_query(
    *_SEARCH_CTES,
    select="""
SELECT search_id, book_id, sum(tf)::BIGINT AS n_occurrences
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS n_terms
      FROM (SELECT DISTINCT search_id, field, term FROM search_terms))
JOIN postings USING (field, term)
GROUP BY search_id, book_id, n_terms HAVING count(*) = n_terms""",
)

SEARCH_PHRASE = build_query(
    *_SEARCH_CTES,
    select="""
SELECT search_id, book_id, n_occurrences, first_position,
       string_agg(term, ' ' ORDER BY position) AS snippet
FROM (SELECT search_id, field, book_id, n_words, count(*)::INT AS n_occurrences,
             min(start)::INT AS first_position
      FROM phrase_starts GROUP BY ALL)
JOIN tokens USING (field, book_id)
WHERE position BETWEEN first_position - 3 AND first_position + n_words + 2
GROUP BY ALL""",
)

SEARCH_RANKED = build_query(*_SEARCH_CTES, select="SELECT * FROM best")

SEARCH_HIT_COUNTS = build_query(
    *_SEARCH_CTES,
    select="""
SELECT search_id,
       CASE WHEN field IS NULL OR field NOT IN (SELECT field FROM stored) THEN 'unknown_field'
            WHEN search_id NOT IN (SELECT search_id FROM search_terms) THEN 'no_terms'
            ELSE 'ok' END AS status,
       n_hits, least(n_hits, 50)::INT AS n_returned
FROM (SELECT search_id, field, count(book_id) AS n_hits
      FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY ALL)""",
)

SEARCH_HITS_JSON = build_query(
    *_SEARCH_CTES,
    select=f"""
SELECT search_id, hit_rank, book_id, json_object(
    'book.book.editions', {_values("book.book.editions")},
    'id', {_values("id")},
    'book.written_work.author', {_values("book.written_work.author")},
    'common.topic.description', {_values("common.topic.description")},
    'type.object.name', {_values("type.object.name")},
    'book.written_work.date_of_first_publication',
        {_values("book.written_work.date_of_first_publication")}
)::VARCHAR AS hit_json
FROM best JOIN stored USING (book_id) GROUP BY search_id, hit_rank, book_id""",
)

SEARCH_FACETS = build_query(
    *_SEARCH_CTES,
    select="""
SELECT search_id, facet,
       (row_number() OVER (PARTITION BY search_id, facet ORDER BY n_books DESC, value))::INT
           AS value_rank,
       value, n_books
FROM (SELECT search_id, field AS facet, value, count(DISTINCT book_id) AS n_books
      FROM hits JOIN stored USING (book_id)
      WHERE field IN ('book.book.genre', 'book.written_work.author') AND value IS NOT NULL
      GROUP BY ALL)
QUALIFY value_rank <= 10""",
)

RANKING_QUALITY = build_query(
    *_SEARCH_CTES,
    """
judged AS (
    SELECT *,
           row_number() OVER (search ORDER BY round(coalesce(score, 0), 6) DESC, book_id) AS place,
           row_number() OVER (search ORDER BY gain DESC) AS ideal_place
    FROM (SELECT search_id, book_id, avg(grade) AS gain FROM relevance_labels
          WHERE grade IS NOT NULL AND search_id IN (SELECT search_id FROM saved_searches)
          GROUP BY ALL)
    LEFT JOIN hits USING (search_id, book_id)
    WINDOW search AS (PARTITION BY search_id)
)""",
    select="""
SELECT search_id, count(*) AS n_judged, count(score) AS n_judged_hits,
       sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / nullif(sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0) AS ndcg
FROM judged GROUP BY search_id""",
)

CATALOG_SEARCH = build_query(
    RECORDS_CTES,
    index("newest_values"),
    build_search_ctes(),
    select=f"""
SELECT search_id, hit_rank, book_id, score, found,
       {_values("type.object.name")} AS names,
       {_values("book.written_work.author")} AS authors,
       {_values("common.topic.description")} AS descriptions,
       {_values("book.written_work.date_of_first_publication")} AS first_published,
       {_values("book.book.editions")} AS editions
FROM (SELECT *, (count(*) OVER (PARTITION BY search_id))::INT AS found FROM best)
JOIN stored USING (book_id) GROUP BY search_id, hit_rank, book_id, score, found""",
)

# Index and search the catalog's fields. Requires a ``records`` CTE containing the nested catalog.
_CATALOG_SEARCH_CTES = (
    """
record_entries AS (
    SELECT book_id, 'book.written_work.author' AS field, unnest(authors) AS e FROM records
    UNION ALL SELECT book_id, 'book.book.genre', unnest(genres) FROM records
    UNION ALL SELECT book_id, 'book.book.editions', unnest(editions) FROM records
),
edition_entries AS (FROM record_entries WHERE e.kind = 'edition'),
value_lists AS (
    SELECT book_id, 'id' AS field, [book_id] AS texts FROM records
    UNION ALL SELECT book_id, 'type.object.name', names FROM records
    UNION ALL SELECT book_id, 'common.topic.description', descriptions FROM records
    UNION ALL SELECT book_id, 'book.written_work.date_of_first_publication', first_published
              FROM records
    UNION ALL SELECT book_id, field, if(e.kind = 'raw', [e.id], e.names || e.isbn13 || e.dates)
              FROM record_entries
    UNION ALL SELECT book_id, 'type.object.name', e.names FROM edition_entries
    UNION ALL SELECT book_id, 'media_common.cataloged_instance.isbn13', e.isbn13
              FROM edition_entries
    UNION ALL SELECT book_id, 'book.book_edition.publication_date', e.dates FROM edition_entries
),
catalog_values AS (
    SELECT *, row_number() OVER (PARTITION BY book_id, field ORDER BY value) AS value_no
    FROM (SELECT book_id, field, unnest(texts) AS value FROM value_lists)
)""",
    index("catalog_values"),
    build_search_ctes(),
)

DUMP_TO_SEARCH = build_query(
    DUMP_CTES,
    f"records AS ({catalog('decoded')})",
    *_CATALOG_SEARCH_CTES,
    select="SELECT best.*, names[1] AS title FROM best JOIN records USING (book_id)",
)


def _build_top_hits_sql(triples_table: str) -> str:
    return build_query(
        f"records AS ({catalog(triples_table)})",
        *_CATALOG_SEARCH_CTES,
        select="FROM best",
    )


GRAPH_EDITS_TO_SEARCH = build_query(
    CHANGES_CTES,
    f"outcomes AS ({CATALOG_INCREMENTAL_REFRESH})",
    f"old_hits AS ({_build_top_hits_sql('triples')})",
    f"new_hits AS ({_build_top_hits_sql('merged')})",
    select="""
SELECT search_id, book_id, coalesce(outcome, 'unchanged') AS outcome,
       a.hit_rank AS old_rank, a.score AS old_score, b.hit_rank AS new_rank, b.score AS new_score
FROM old_hits a FULL JOIN new_hits b USING (search_id, book_id)
LEFT JOIN outcomes USING (book_id)""",
)
