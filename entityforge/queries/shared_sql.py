"""DuckDB common table expressions (CTEs) and SQL helpers shared across query modules."""

TRIPLE_COLUMNS_SQL = "subject, predicate, object, kind, lang, datatype"


def build_query(*ctes: str, select: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


def terms(text_expr: str) -> str:
    """Return an expression that tokenizes text into a list of lowercase terms."""
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\pL\pN]+')"


def is_phrase(text_expr: str) -> str:
    """Return an expression that checks whether the search text is a quoted phrase."""
    return f"""coalesce(starts_with({text_expr}, '"') AND ends_with({text_expr}, '"'), false)"""


def collect_sorted_set(value_expr: str, where: str = "true") -> str:
    """Return an aggregate that lists sorted, distinct non-null values (empty if there are none)."""
    return (
        f"coalesce(list_sort(list(DISTINCT {value_expr}) "
        f"FILTER (({where}) AND {value_expr} IS NOT NULL)), [])"
    )


def _strip_namespace(iri: str) -> str:
    return rf"regexp_replace({iri}[2:-2], '^http://rdf\.graph\.example/ns/', '')"


# ``screened``: each dump line with its validation error, if any.
# ``decoded``: triples parsed from the valid lines.
DUMP_CTES = rf"""
screened AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN f[4] <> '.' THEN 'terminator'
        WHEN NOT regexp_full_match(f[1], '<[^<> ]+>') THEN 'subject'
        WHEN NOT regexp_full_match(f[2], '<[^<> ]+>') THEN 'predicate'
        WHEN NOT regexp_full_match(f[3], '<[^<> ]+>|"([^"\\]|\\["''\\nrt]|\\u[0-9a-fA-F]{{4}})*"'
                                         || '(@[A-Za-z0-9-]+|\^\^<[^<> ]+>)?') THEN 'object'
    END AS reason
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM dump_lines)
),
decoded AS (
    SELECT line_no,
           {_strip_namespace("f[1]")} AS subject,
           {_strip_namespace("f[2]")} AS predicate,
           CASE WHEN f[3][1] = '<' THEN {_strip_namespace("f[3]")}
                ELSE json_extract_string(
                    '"' || replace(replace(part.text, '\\', '\u005c'), '\''', '''') || '"', '$')
           END AS object,
           if(f[3][1] = '<', 'iri', 'lit') AS kind,
           nullif(part.tag, '') AS lang,
           CASE WHEN part.type <> '' THEN {_strip_namespace("part.type")} END AS datatype
    FROM (
        SELECT *, regexp_extract(f[3], '^"((?:[^"\\]|\\.)*)"(?:@(.*)|\^\^(.*))?$',
                                 ['text', 'tag', 'type']) AS part
        FROM screened WHERE reason IS NULL
    )
)"""

# ``last_changes``: the latest change per triple. ``merged``: the graph with changes applied.
CHANGES_CTES = f"""
last_changes AS (
    SELECT * FROM triple_changes WHERE edit IN ('add', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY {TRIPLE_COLUMNS_SQL} ORDER BY changed_at DESC, change_id DESC, edit = 'add') = 1
),
merged AS (
    SELECT {TRIPLE_COLUMNS_SQL}, changed_at AS last_changed_at FROM last_changes WHERE edit = 'add'
    UNION ALL
    SELECT *, NULL FROM (SELECT {TRIPLE_COLUMNS_SQL} FROM triples EXCEPT SELECT {TRIPLE_COLUMNS_SQL} FROM last_changes)
)"""


def graph(triples_table: str = "triples") -> str:
    """Build CTEs ``facts`` (distinct triples), ``links``, ``typed``, ``books`` and ``english``."""
    return f"""
facts AS (SELECT DISTINCT {TRIPLE_COLUMNS_SQL} FROM {triples_table}),
links AS (SELECT DISTINCT subject, predicate, object FROM facts WHERE kind = 'iri'),
typed AS (SELECT subject AS id, object AS type FROM links WHERE predicate = 'type.object.type'),
books AS (SELECT id FROM typed WHERE type = 'book.book'),
english AS (
    SELECT DISTINCT subject, predicate, object FROM facts WHERE kind = 'lit' AND lang = 'en'
)"""


_IS_ENGLISH_LITERAL = "kind = 'lit' AND lang = 'en'"

# Requires the CTEs from ``graph``.
# ``lists``: catalog attributes aggregated per subject. ``resolved``: resolved book references.
REFERENCES_CTES = f"""
lists AS (
    SELECT subject AS id,
        {collect_sorted_set("object", f"predicate = 'type.object.name' AND {_IS_ENGLISH_LITERAL}")} AS names,
        {collect_sorted_set("object", f"predicate = 'common.topic.description' AND {_IS_ENGLISH_LITERAL}")}
            AS descriptions,
        {collect_sorted_set("object", "predicate = 'book.written_work.date_of_first_publication'")}
            AS first_published,
        {collect_sorted_set("object", "predicate = 'media_common.cataloged_instance.isbn13'")} AS isbn13,
        {collect_sorted_set("object", "predicate = 'book.book_edition.publication_date'")} AS dates
    FROM facts GROUP BY subject
),
book_references AS (
    SELECT DISTINCT subject AS book_id, predicate, object, kind, CASE
        WHEN kind <> 'iri' THEN 'raw'
        WHEN object IN (SELECT id FROM typed
                        WHERE type IN ('book.author', 'media_common.literary_genre')) THEN 'named'
        WHEN object IN (SELECT id FROM typed WHERE type = 'book.book_edition') THEN 'edition'
        ELSE 'raw'
    END AS resolved_as
    FROM facts
    WHERE subject IN (FROM books)
      AND predicate IN ('book.written_work.author', 'book.book.genre', 'book.book.editions')
),
resolved AS (
    SELECT r.*,
           if(resolved_as = 'raw', [], names) AS names,
           if(resolved_as = 'edition', isbn13, []) AS isbn13,
           if(resolved_as = 'edition', dates, []) AS dates
    FROM book_references r LEFT JOIN lists ON id = object
)"""


def catalog(triples_table: str) -> str:
    """Return a complete query that builds the nested book catalog from a triples table."""
    entries_cte = f"""
entries AS (
    SELECT book_id AS id,
           {collect_sorted_set("entry", "predicate = 'book.written_work.author'")} AS authors,
           {collect_sorted_set("entry", "predicate = 'book.book.genre'")} AS genres,
           {collect_sorted_set("entry", "predicate = 'book.book.editions'")} AS editions
    FROM (SELECT *, {{id: object, kind: resolved_as, names: names, isbn13: isbn13, dates: dates}}
                    AS entry
          FROM resolved)
    GROUP BY book_id
)"""
    return build_query(
        graph(triples_table),
        REFERENCES_CTES,
        entries_cte,
        select="""
SELECT id AS book_id, names, descriptions, first_published, coalesce(authors, []) AS authors,
       coalesce(genres, []) AS genres, coalesce(editions, []) AS editions
FROM books JOIN lists USING (id) LEFT JOIN entries USING (id)
WHERE entries.authors IS NOT NULL OR len(names || descriptions || first_published) > 0""",
    )


_IS_STRING_ARRAY = """(json_type({0}) = 'ARRAY'
        AND len(list_filter(json_type({0}, '$[*]'), lambda t: t <> 'VARCHAR')) = 0)"""

# ``record_values``: field values of all valid records.
# ``newest_values``: field values of the latest valid record per book.
RECORDS_CTES = f"""
records AS (
    SELECT record_no, json_keys(doc)[1] AS book_id, json_extract(doc, '$.*')[1] AS body
    FROM (SELECT record_no, if(json_valid(line), line, 'null')::JSON AS doc FROM record_lines)
    WHERE json_type(doc, '$.*') = ['OBJECT']
),
record_properties AS (
    SELECT record_no, book_id, unnest(json_keys(body)) AS property,
           unnest(json_extract(body, '$.*')) AS items
    FROM records
),
record_items AS (
    SELECT record_no, book_id, property, unnest(json_extract(items, '$[*]')) AS item
    FROM record_properties
),
edition_parts AS (
    SELECT record_no, book_id, property, unnest(json_keys(item)) AS own_property,
           unnest(json_extract(item, '$.*')) AS texts
    FROM record_items
),
misshapen AS (
    SELECT record_no FROM record_properties WHERE json_type(items) <> 'ARRAY'
    UNION ALL
    SELECT record_no FROM record_items
    WHERE json_type(item) NOT IN ('VARCHAR', 'OBJECT') AND NOT {_IS_STRING_ARRAY.format("item")}
    UNION ALL
    SELECT record_no FROM edition_parts WHERE NOT {_IS_STRING_ARRAY.format("texts")}
),
tagged_values AS (
    SELECT record_no, book_id, property AS field,
           unnest(if(json_type(item) = 'VARCHAR', [item ->> '$'], item ->> '$[*]')) AS text
    FROM record_items
    UNION ALL
    SELECT record_no, book_id, field, unnest(texts ->> '$[*]')
    FROM (SELECT *, unnest([property, own_property]) AS field FROM edition_parts)
    UNION ALL
    SELECT record_no, book_id, 'id', book_id FROM records
),
record_values AS (
    SELECT record_no, book_id, field,
           (row_number() OVER (PARTITION BY record_no, field ORDER BY value) - 1)::INT AS value_no,
           value
    FROM (SELECT *, regexp_replace(text, '@en$', '') AS value FROM tagged_values)
    WHERE record_no NOT IN (FROM misshapen)
),
newest_values AS (
    SELECT * FROM record_values QUALIFY record_no = max(record_no) OVER (PARTITION BY book_id)
)"""


def index(values_table: str = "field_values") -> str:
    """Build index CTEs: ``stored``, ``tokens``, ``postings``, ``lengths`` and ``dictionary``."""
    return f"""
stored AS (SELECT DISTINCT book_id, field, value_no, value FROM {values_table}),
tokens AS (
    SELECT book_id, field, term,
           (row_number() OVER (PARTITION BY book_id, field ORDER BY value_no, place) - 1)::INT
               AS position
    FROM (SELECT book_id, field, value_no, unnest(terms) AS term,
                 generate_subscripts(terms, 1) AS place
          FROM (SELECT *, {terms("value")} AS terms FROM stored))
),
postings AS (
    SELECT field, term, book_id, count(*)::INT AS tf, list_sort(list(position)) AS positions
    FROM tokens GROUP BY ALL
),
lengths AS (SELECT field, book_id, count(*) AS length FROM tokens GROUP BY ALL),
field_sizes AS (
    SELECT field, count(*) AS n_books, avg(length) AS avg_len FROM lengths GROUP BY ALL
),
dictionary AS (
    SELECT *, ln(1 + (n_books - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf
    FROM (SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf
          FROM postings GROUP BY ALL)
    JOIN field_sizes USING (field)
)"""


BM25 = "idf * tf / (tf + 1.2 * (0.25 + 0.75 * length / avg_len))"


def build_search_ctes(searches_table: str = "saved_searches") -> str:
    """Build CTEs ``search_terms``, ``phrase_starts``, ``hits`` (scored) and ``best`` (top 50).

    Requires the CTEs from ``index``.
    """
    return f"""
search_terms AS (
    SELECT search_id, field, is_phrase, len(terms) AS n_words, unnest(terms) AS term,
           generate_subscripts(terms, 1) - 1 AS place
    FROM (SELECT search_id, field, {is_phrase("query_text")} AS is_phrase,
                 {terms("query_text")} AS terms
          FROM {searches_table})
),
phrase_starts AS (
    SELECT search_id, field, book_id, n_words, position - place AS start, sum(idf) AS idf
    FROM search_terms JOIN tokens USING (field, term) JOIN dictionary USING (field, term)
    WHERE is_phrase GROUP BY ALL HAVING count(*) = n_words
),
hits AS (
    SELECT search_id, book_id, sum({BM25}) AS score
    FROM search_terms JOIN postings USING (field, term) JOIN dictionary USING (field, term)
    JOIN lengths USING (field, book_id)
    WHERE NOT is_phrase GROUP BY ALL
    UNION ALL
    SELECT search_id, book_id, {BM25}
    FROM (SELECT search_id, field, book_id, count(*) AS tf, max(idf) AS idf
          FROM phrase_starts GROUP BY ALL)
    JOIN lengths USING (field, book_id) JOIN field_sizes USING (field)
),
best AS ({build_top_k_sql("hits", "search_id")})"""


def build_top_k_sql(scores_table: str, partition_key: str, limit: int = 50) -> str:
    """Return a query for the top hits per key from a table with ``book_id`` and ``score``."""
    return f"""
    SELECT {partition_key},
           (row_number() OVER (PARTITION BY {partition_key} ORDER BY round(score, 6) DESC, book_id))::INT
               AS hit_rank,
           book_id, score
    FROM {scores_table} QUALIFY hit_rank <= {limit}"""


def valid_regex_or_null(pattern: str) -> str:
    """Return an expression that yields the pattern, or null if it has an unclosed bracket."""
    stripped_pattern = rf"regexp_replace({pattern}, '\\.|\[[^\]]+\]', '', 'g')"
    is_balanced = (
        f"NOT contains({stripped_pattern}, '[') "
        f"AND length(replace({stripped_pattern}, '(', '')) = length(replace({stripped_pattern}, ')', ''))"
    )
    return f"CASE WHEN {is_balanced} THEN {pattern} END"


def edit_distance(left: str, right: str) -> str:
    """Return an expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so non-ASCII characters are first mapped to uppercase ASCII letters.
    """
    non_ascii_chars = rf"regexp_replace({left} || {right}, '[\x00-\x7f]', '', 'g')"
    left, right = (
        f"translate({word}, {non_ascii_chars}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
        for word in (left, right)
    )
    return f"levenshtein({left}, {right})::INT"
