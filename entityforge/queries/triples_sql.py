"""DuckDB SQL equivalents of the ``triples`` queries."""

from entityforge.queries.shared_sql import (
    TRIPLE_COLUMNS_SQL,
    graph,
    collect_sorted_set,
    build_query,
)

TRIPLE_DEDUPE = (
    f"SELECT {TRIPLE_COLUMNS_SQL}, count(*) AS n_copies FROM triples GROUP BY ALL"
)

TYPED_DATES = """
WITH stated AS (
    SELECT DISTINCT subject, predicate, object AS date_text, datatype FROM triples
    WHERE kind = 'lit' AND regexp_matches(datatype, 'XMLSchema#(date|gYearMonth|gYear)$')
),
checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_text, '[0-9]{4}(-[0-9]{2}){0,2}') AND date_text[:4] <> '0000'
             AND try_cast((date_text || '-01-01')[:10] AS DATE) IS NOT NULL
        THEN try_cast(string_split(date_text, '-') AS INT[])
    END AS parts
    FROM stated
)
SELECT * EXCLUDE (parts), coalesce(['year', 'month', 'day'][len(parts)], 'invalid') AS grain,
       parts[1] AS date_year, parts[2] AS date_month, parts[3] AS date_day
FROM checked"""

ENGLISH_LABELS = f"""
SELECT subject, min(object) FILTER (lang = 'en' AND object <> '') AS label,
       (count(DISTINCT object) FILTER (lang = 'en' AND object <> ''))::INT AS n_english,
       {collect_sorted_set("lang")} AS langs
FROM triples WHERE predicate = 'type.object.name' AND kind = 'lit' GROUP BY subject"""

PROPERTY_VALUE_LISTS = """
SELECT subject, predicate, page_no, list_sort(list(object)) AS objects, n_values
FROM (
    SELECT *, ((row_number() OVER (property ORDER BY object) - 1) // 1000)::INT AS page_no,
           count(*) OVER property AS n_values
    FROM (SELECT DISTINCT subject, predicate, object FROM triples)
    WINDOW property AS (PARTITION BY subject, predicate)
)
GROUP BY ALL"""

DANGLING_REFERENCES = """
SELECT predicate, object AS missing_id, count(DISTINCT subject) AS n_subjects,
       min(subject) AS first_subject
FROM triples
WHERE kind = 'iri' AND starts_with(object, 'm.') AND object NOT IN (SELECT subject FROM triples)
GROUP BY ALL"""

INVERSE_LINK_AUDIT = build_query(
    graph(),
    """
relations (relation, forward, backward) AS (VALUES
    ('authorship', 'book.written_work.author', 'book.author.works_written'),
    ('edition', 'book.book.editions', 'book.book_edition.book'),
    ('membership', 'type.object.type', 'type.type.instance')
),
forwards AS (
    SELECT relation, subject AS left_id, object AS right_id
    FROM links JOIN relations ON predicate = forward
    WHERE relation <> 'membership'
       OR object IN (SELECT subject FROM links WHERE predicate = 'type.type.instance')
),
backwards AS (
    SELECT relation, object, subject FROM links JOIN relations ON predicate = backward
)""",
    select="""
SELECT *, 'backward' AS missing FROM (FROM forwards EXCEPT FROM backwards)
UNION ALL
SELECT *, 'forward' FROM (FROM backwards EXCEPT FROM forwards)""",
)

ISBN_VALIDATION = """
SELECT *, CASE
        WHEN NOT regexp_full_match(isbn, '[0-9]{13}') THEN 'bad_format'
        WHEN isbn[:3] NOT IN ('978', '979') THEN 'bad_prefix'
        WHEN list_sum([try_cast(isbn[i] AS INT) * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]) % 10
             <> 0 THEN 'bad_check_digit'
        ELSE 'valid'
    END AS status,
    count(DISTINCT edition_id) OVER (PARTITION BY isbn) AS n_editions
FROM (SELECT DISTINCT subject AS edition_id, object AS raw_isbn,
             regexp_replace(object, '[- ]', '', 'g') AS isbn
      FROM triples WHERE predicate = 'media_common.cataloged_instance.isbn13')"""

TYPE_PROPERTY_PROFILE = build_query(
    graph(),
    select="""
SELECT type AS entity_type, predicate, count(*) AS n_entities, sum(n)::BIGINT AS n_values,
       max(n) AS max_values, count(*) / max(type_size) AS coverage
FROM (SELECT *, count(*) OVER (PARTITION BY type) AS type_size FROM typed)
JOIN (SELECT subject AS id, predicate, count(*) AS n FROM facts GROUP BY ALL) USING (id)
GROUP BY ALL""",
)
