"""DuckDB SQL equivalents of the ``catalog`` queries."""

from entityforge.queries.shared_sql import (
    CHANGES_CTES,
    DUMP_CTES,
    REFERENCES_CTES,
    TRIPLE_COLUMNS_SQL,
    catalog,
    graph,
    collect_sorted_set,
    build_query,
    valid_regex_or_null,
)

_RULES_CTE = """
rules (entity_role, predicate, english_only) AS (VALUES
    ('book', 'type.object.name', true),
    ('book', 'common.topic.description', true),
    ('book', 'book.written_work.author', false),
    ('book', 'book.book.genre', false),
    ('book', 'book.book.editions', false),
    ('book', 'book.written_work.date_of_first_publication', false),
    ('edition', 'type.object.name', true),
    ('edition', 'media_common.cataloged_instance.isbn13', false),
    ('edition', 'book.book_edition.publication_date', false),
    ('named', 'type.object.name', true)
)"""

_SELECTED_CTES = f"""{_RULES_CTE},
roles AS (
    SELECT DISTINCT entity_role, id AS subject
    FROM typed JOIN (VALUES ('book.book', 'book'), ('book.book_edition', 'edition'),
                            ('book.author', 'named'), ('media_common.literary_genre', 'named'))
               AS role_types (type, entity_role) USING (type)
),
selected AS (
    SELECT DISTINCT entity_role, subject, predicate, object, kind
    FROM facts JOIN roles USING (subject) JOIN rules USING (entity_role, predicate)
    WHERE NOT english_only OR (kind = 'lit' AND lang = 'en')
)"""

_YEARS_CTE = """
years AS (
    SELECT id, min(try_cast(regexp_extract(object, '^[0-9]{4}') AS INT)) AS year
    FROM books LEFT JOIN facts
        ON subject = id AND predicate = 'book.written_work.date_of_first_publication'
    GROUP BY id
)"""


def _build_works_ctes(source_table: str, agg_expr: str) -> str:
    """Build the ``summaries`` CTE (typed entities) and the ``works`` CTE (books per author).

    An author whose linked works include no books gets one row with null book columns.
    """
    return f"""
summaries AS (
    SELECT id, type, {agg_expr} FILTER (predicate = 'type.object.name') AS name,
           {agg_expr} FILTER (predicate = 'common.topic.description') AS description
    FROM typed LEFT JOIN {source_table}
        ON subject = id AND kind = 'lit' AND lang = 'en' AND object <> ''
    GROUP BY ALL
),
works AS (
    SELECT DISTINCT a.id AS author_id, a.name AS author, b.id AS book_id, b.name, b.description
    FROM summaries a
    JOIN links ON subject = a.id AND predicate = 'book.author.works_written'
    LEFT JOIN summaries b ON b.id = object AND b.type = 'book.book'
    WHERE a.type = 'book.author'
    QUALIFY b.id IS NOT NULL OR count(b.id) OVER (PARTITION BY a.id) = 0
)"""


def _shorten_iri(iri: str) -> str:
    prefix_pattern = (
        r"^(http://rdf\.graph\.example/|http://std\.example/[0-9]*/[0-9]*/[0-9]*-*)"
    )
    return f"regexp_replace({iri}, '{prefix_pattern}', '')"


BOOK_CATALOG_BUILD = build_query(
    DUMP_CTES, select=f"SELECT * FROM ({catalog('decoded')})"
)

BOOK_CATALOG_SINGLE_FILE = build_query(
    DUMP_CTES,
    _RULES_CTE,
    f"""
texts AS (SELECT DISTINCT {TRIPLE_COLUMNS_SQL}, object || coalesce('@' || lang, '') AS text FROM decoded),
kept AS (FROM texts JOIN rules USING (predicate) WHERE NOT english_only OR lang = 'en'),
text_lists AS (
    SELECT entity_role, subject, predicate, {collect_sorted_set("text")} AS items FROM kept GROUP BY ALL
),
shown AS (
    SELECT subject AS object,
           max(array_to_string(items, ', ')) FILTER (entity_role = 'named') AS as_named,
           string_agg('''' || predicate || ''':[''' || array_to_string(items, ''', ''') || ''']',
                      ', ' ORDER BY predicate) FILTER (entity_role = 'edition') AS as_edition
    FROM text_lists GROUP BY subject
),
items AS (
    SELECT subject AS book_id, predicate, CASE
        WHEN kind <> 'iri' THEN text
        WHEN object IN (SELECT subject FROM texts
                        WHERE contains(text, 'book.author') OR contains(text, 'book.book.genre'))
            THEN concat('[', as_named, ']')
        WHEN object IN (SELECT subject FROM texts WHERE contains(text, 'book.book_edition'))
            THEN concat('[', as_edition, ']')
        ELSE text
    END AS item
    FROM kept LEFT JOIN shown USING (object)
    WHERE entity_role = 'book' AND subject IN (SELECT subject FROM texts WHERE text = 'book.book')
)""",
    select="SELECT book_id, predicate, list_sort(list(item)) AS items FROM items GROUP BY ALL",
)

CATALOG_INCREMENTAL_REFRESH = build_query(
    CHANGES_CTES,
    f"earlier AS ({catalog('triples')})",
    f"later AS ({catalog('merged')})",
    select="""
SELECT book_id,
       CASE WHEN a.names IS NULL THEN 'inserted' WHEN b.names IS NULL THEN 'deleted'
            ELSE 'updated' END AS outcome,
       list_filter([
           CASE WHEN a.authors <> b.authors THEN 'authors' END,
           CASE WHEN a.descriptions <> b.descriptions THEN 'descriptions' END,
           CASE WHEN a.editions <> b.editions THEN 'editions' END,
           CASE WHEN a.first_published <> b.first_published THEN 'first_published' END,
           CASE WHEN a.genres <> b.genres THEN 'genres' END,
           CASE WHEN a.names <> b.names THEN 'names' END
       ], lambda name: name IS NOT NULL) AS changed_columns
FROM earlier a FULL JOIN later b USING (book_id)
WHERE outcome <> 'updated' OR len(changed_columns) > 0""",
)

CATALOG_SQL_VIEWS = build_query(
    graph(),
    _SELECTED_CTES,
    "targets AS (SELECT subject AS object, max(entity_role) AS target FROM roles "
    "WHERE entity_role <> 'book' GROUP BY ALL)",
    select="""
SELECT predicate, count(DISTINCT subject) AS n_books,
       (SELECT count(*) FROM books) - count(DISTINCT subject) AS n_missing,
       count(subject) AS n_values,
       count(*) FILTER (kind = 'iri' AND target = 'named') AS n_named,
       count(*) FILTER (kind = 'iri' AND target = 'edition') AS n_edition
FROM rules LEFT JOIN selected USING (entity_role, predicate) LEFT JOIN targets USING (object)
WHERE entity_role = 'book' GROUP BY predicate""",
)

TYPE_MEMBERS = build_query(
    graph(),
    _SELECTED_CTES,
    """
loose AS (
    SELECT 'book' AS entity_role, subject FROM facts WHERE object = 'book.book' AND lang IS NULL
    UNION
    SELECT 'edition', subject FROM facts WHERE contains(object, 'book.book_edition')
    UNION
    SELECT 'named', subject FROM facts
    WHERE contains(object, 'book.author') OR contains(object, 'book.book.genre')
)""",
    select="""
SELECT entity_role, subject, roles.subject IS NOT NULL AS by_type,
       loose.subject IS NOT NULL AS by_pattern
FROM roles FULL JOIN loose USING (entity_role, subject)""",
)

ENTITY_PROPERTY_SELECTION = build_query(
    graph(),
    _SELECTED_CTES,
    select="""
SELECT DISTINCT entity_role, subject, predicate, object
FROM roles LEFT JOIN selected USING (entity_role, subject)
WHERE entity_role <> 'book' OR predicate IS NOT NULL""",
)

ENTITY_CATALOG_BY_SPEC = build_query(
    graph(),
    REFERENCES_CTES,
    """
parts AS (
    SELECT subject, {predicate: predicate, objects: list_sort(list(DISTINCT object))} AS property
    FROM facts
    WHERE predicate = 'film.film.initial_release_date'
       OR (predicate IN ('type.object.name', 'common.topic.description')
           AND kind = 'lit' AND lang = 'en')
    GROUP BY subject, predicate
    UNION ALL BY NAME
    SELECT subject, {predicate: predicate, id: object, names: coalesce(names, [])} AS ref
    FROM links LEFT JOIN lists ON id = object
    WHERE predicate IN ('film.film.directed_by', 'film.film.adapted_from')
)""",
    select=f"""
SELECT subject AS entity_id, {collect_sorted_set("property")} AS properties, {collect_sorted_set("ref")} AS refs
FROM parts WHERE subject IN (SELECT id FROM typed WHERE type = 'film.film') GROUP BY subject""",
)

EDITION_PROPERTIES = build_query(
    graph(),
    REFERENCES_CTES,
    select=f"""
SELECT id AS edition_id, names, isbn13, dates, {collect_sorted_set("book_id")} AS book_ids
FROM typed JOIN lists USING (id)
LEFT JOIN book_references ON object = id AND kind = 'iri' AND predicate = 'book.book.editions'
WHERE type = 'book.book_edition' GROUP BY ALL""",
)

RESOLVE_REFERENCES = build_query(
    graph(),
    REFERENCES_CTES,
    select="""
SELECT book_id, predicate, object, kind, resolved_as, names,
       if(resolved_as = 'raw', object, concat('[', array_to_string(names, ', '), ']')) AS display
FROM resolved""",
)

TYPE_DICTIONARY_BUILD = build_query(
    DUMP_CTES,
    select=rf"""
SELECT entity_type, entity_id, property, list(item ORDER BY line_no) AS items
FROM (SELECT line_no, {_shorten_iri("subject")} AS entity_id,
             regexp_replace({_shorten_iri("predicate")}, 'type\.\w+\.', '', 'g') AS property,
             CASE WHEN kind = 'iri' THEN {_shorten_iri("object")}
                  WHEN datatype IS NOT NULL THEN object
                  ELSE concat('"', object, '"', '@' || lang) END AS item
      FROM decoded)
JOIN (SELECT DISTINCT {_shorten_iri("subject")} AS entity_id, {_shorten_iri("object")} AS entity_type
      FROM decoded WHERE predicate = 'type.object.type' AND kind = 'iri') USING (entity_id)
WHERE contains(entity_type, 'book') GROUP BY ALL""",
)

TYPE_DICTIONARY_SEARCH = build_query(
    DUMP_CTES,
    graph("decoded"),
    _build_works_ctes("decoded", "arg_min(object, line_no)"),
    select="""
SELECT 'author_name' AS found_by, * FROM works WHERE contains(author, 'Martha')
UNION ALL
SELECT 'book_name', NULL, NULL, id, name, description
FROM summaries WHERE type = 'book.book' AND contains(name, 'grade')""",
)

BOOKS_BY_NAME = build_query(
    graph(),
    _build_works_ctes("facts", "min(object)"),
    select=f"""
SELECT pattern_id, id AS book_id, name, description
FROM summaries JOIN name_patterns ON regexp_matches(name, {valid_regex_or_null("book_name")})
WHERE type = 'book.book' AND book_name <> ''""",
)

WORKS_OF_AUTHOR = build_query(
    graph(),
    _build_works_ctes("facts", "min(object)"),
    select=f"""
SELECT pattern_id, author_id, author, book_id, name AS title
FROM works JOIN name_patterns ON regexp_matches(author, {valid_regex_or_null("author_name")})
WHERE author_name <> ''""",
)

BOOK_TITLES_AND_ALIASES = build_query(
    graph(),
    """
texts AS (FROM facts WHERE kind = 'lit' AND lang IS NOT NULL AND object <> ''),
titles AS (
    SELECT subject AS book_id, lang, object AS text, predicate = 'type.object.name' AS is_own
    FROM texts WHERE predicate IN ('type.object.name', 'common.topic.alias')
    UNION ALL
    SELECT links.subject, lang, texts.object, false
    FROM links JOIN texts ON texts.subject = links.object JOIN typed ON id = links.object
    WHERE links.predicate = 'book.book.editions' AND texts.predicate = 'type.object.name'
      AND type = 'book.book_edition'
)""",
    select=f"""
SELECT book_id, lang, title, {collect_sorted_set("text", "text IS DISTINCT FROM title")} AS alternatives
FROM (SELECT *, min(text) FILTER (is_own) OVER (PARTITION BY book_id, lang) AS title FROM titles)
WHERE book_id IN (FROM books) GROUP BY book_id, lang, title""",
)

AUTHOR_BIBLIOGRAPHY = build_query(
    graph(),
    REFERENCES_CTES,
    _YEARS_CTE,
    """
written AS (
    SELECT author_id, id AS book_id, year
    FROM (SELECT object AS author_id, subject AS id FROM links
          WHERE predicate = 'book.written_work.author'
          UNION
          SELECT subject, object FROM links WHERE predicate = 'book.author.works_written')
    JOIN years USING (id)
),
listed AS (
    SELECT subject AS book_id, id AS edition_id FROM links JOIN typed ON id = object
    WHERE predicate = 'book.book.editions' AND type = 'book.book_edition'
)""",
    select="""
SELECT id AS author_id, names, count(DISTINCT book_id) AS n_books,
       count(DISTINCT edition_id) AS n_editions, min(year) AS first_year, max(year) AS last_year
FROM typed JOIN lists USING (id)
LEFT JOIN written ON author_id = id LEFT JOIN listed USING (book_id)
WHERE type = 'book.author' GROUP BY id, names""",
)

GENRE_DECADE_COUNTS = build_query(
    graph(),
    _YEARS_CTE,
    """
shelved AS (
    SELECT g.object AS genre_id, year // 10 * 10 AS decade, id, a.object AS author_id
    FROM years JOIN links g ON g.subject = id AND g.predicate = 'book.book.genre'
    LEFT JOIN links a ON a.subject = id AND a.predicate = 'book.written_work.author'
)""",
    select="""
SELECT genre_id, decade, count(DISTINCT id) AS n_books, count(DISTINCT author_id) AS n_authors,
       first(author_id ORDER BY n DESC, author_id) AS top_author_id
FROM (SELECT *, count(author_id) OVER (PARTITION BY genre_id, decade, author_id) AS n FROM shelved)
GROUP BY genre_id, decade""",
)
