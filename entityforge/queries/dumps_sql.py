"""DuckDB SQL equivalents of the ``dumps`` queries."""

from entityforge.queries.shared_sql import (
    CHANGES_CTES,
    DUMP_CTES,
    TRIPLE_COLUMNS_SQL,
    graph,
    build_query,
)

DUMP_FILE_SCAN = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (line = '') AS n_blank,
       sum(strlen(line))::BIGINT AS n_bytes, max(length(line))::INT AS max_chars
FROM dump_lines GROUP BY file_name"""

NTRIPLES_PARSE = build_query(DUMP_CTES, select="SELECT * FROM decoded")

MALFORMED_LINE_QUARANTINE = build_query(
    DUMP_CTES,
    select="""
SELECT line_no, file_name, line, len(f)::INT AS n_fields, reason
FROM screened WHERE reason IS NOT NULL""",
)

TRIPLE_STORE_LOAD = build_query(
    DUMP_CTES,
    select=f"""
SELECT if(contains(predicate, '://'), 'external', split_part(predicate, '.', 1)) AS area,
       count(*) AS n_triples, count(*) FILTER (kind = 'iri') AS n_links,
       count(DISTINCT subject) AS n_subjects, count(DISTINCT predicate) AS n_predicates
FROM (SELECT DISTINCT {TRIPLE_COLUMNS_SQL} FROM decoded) GROUP BY area""",
)

TRIPLE_CHANGES_MERGE = build_query(CHANGES_CTES, select="SELECT * FROM merged")


def _format_iri(column: str) -> str:
    return f"if(contains({column}, '://'), '<', '<http://rdf.graph.example/ns/') || {column} || '>'"


BOOK_SUBGRAPH_EXPORT = build_query(
    graph(),
    select=rf"""
SELECT DISTINCT concat_ws(chr(9), {_format_iri("subject")}, {_format_iri("predicate")},
    CASE WHEN kind = 'iri' THEN {_format_iri("object")}
         ELSE '"' || object.replace('\', '\\').replace('"', '\"').replace(chr(10), '\n')
                           .replace(chr(13), '\r').replace(chr(9), '\t')
              || '"' || coalesce('@' || lang, '^^' || {_format_iri("datatype")}, '')
    END, '.') AS line
FROM facts
WHERE subject IN (FROM books) OR subject IN (
    SELECT object FROM links
    WHERE subject IN (FROM books)
      AND predicate IN ('book.written_work.author', 'book.book.genre', 'book.book.editions'))""",
)
