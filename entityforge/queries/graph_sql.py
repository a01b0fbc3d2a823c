"""DuckDB SQL equivalents of the ``graph`` queries."""

from entityforge.queries.shared_sql import graph, build_query, terms

# Requires a preceding ``ties (a, b)`` CTE with symmetric edges and a self-loop on every node.
_COMPONENTS_CTES = """
reach (node, root) AS (
    SELECT a, a FROM ties GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, root FROM reach JOIN ties ON a = node WHERE root < b
),
components AS (
    SELECT node, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS size
    FROM reach GROUP BY node
)"""

REDIRECT_RESOLUTION = build_query(
    graph(),
    """
successors AS (
    SELECT subject AS id, min(object) AS next_id FROM links
    WHERE predicate = 'common.topic.replaced_by' GROUP BY subject
),
walks (old_id, id, seen) AS (
    SELECT id, next_id, [id] FROM successors
    UNION ALL
    SELECT old_id, next_id, seen || [id] FROM walks JOIN successors USING (id)
    WHERE NOT list_contains(seen, id)
)""",
    select="""
SELECT s.id AS old_id, ends.id AS final_id, len(seen)::INT AS hops
FROM successors s
LEFT JOIN (FROM walks ANTI JOIN successors USING (id)) AS ends ON old_id = s.id""",
)

GRAPH_REPAIR = build_query(
    f"finals AS ({REDIRECT_RESOLUTION})",
    """
rewritten AS (
    SELECT DISTINCT coalesce(s.final_id, subject) AS subject, predicate,
           coalesce(o.final_id, object) AS object, kind, lang, datatype
    FROM (SELECT *, kind = 'iri' AND predicate = 'common.topic.replaced_by' AS stays FROM triples)
    LEFT JOIN finals s ON s.old_id = if(stays, NULL, subject)
    LEFT JOIN finals o ON o.old_id = if(stays OR kind <> 'iri', NULL, object)
),
opposites AS (
    SELECT unnest([a, b]) AS predicate, unnest([b, a]) AS opposite
    FROM (VALUES ('book.written_work.author', 'book.author.works_written'),
                 ('book.book.editions', 'book.book_edition.book'),
                 ('type.object.type', 'type.type.instance')) AS pairs (a, b)
),
mirrored AS (
    SELECT object, opposite, subject, kind FROM rewritten JOIN opposites USING (predicate)
    WHERE kind = 'iri' AND (predicate <> 'type.object.type' OR object IN (
        SELECT subject FROM rewritten WHERE predicate = 'type.type.instance' AND kind = 'iri'))
    EXCEPT
    SELECT subject, predicate, object, kind FROM rewritten
)""",
    select="""
SELECT *, 'kept' AS origin FROM (FROM rewritten INTERSECT FROM triples)
UNION ALL SELECT *, 'redirected' FROM (FROM rewritten EXCEPT FROM triples)
UNION ALL SELECT *, NULL, NULL, 'completed' FROM mirrored""",
)

GENRE_HIERARCHY_ROLLUP = build_query(
    graph(),
    """
below (genre_id, node) AS (
    SELECT id, id FROM typed WHERE type = 'media_common.literary_genre'
    UNION
    SELECT genre_id, subject FROM below JOIN links ON object = node
    WHERE predicate = 'media_common.literary_genre.parent'
),
shelved AS (FROM links WHERE predicate = 'book.book.genre' AND subject IN (FROM books))""",
    select="""
SELECT genre_id, count(DISTINCT node) - 1 AS n_descendants,
       count(subject) FILTER (node = genre_id) AS n_direct, count(DISTINCT subject) AS n_total
FROM below LEFT JOIN shelved ON object = node GROUP BY genre_id""",
)

COAUTHOR_COMPONENTS = build_query(
    graph(),
    """
ties AS (
    SELECT DISTINCT x.object AS a, y.object AS b
    FROM links x JOIN links y USING (subject, predicate)
    WHERE predicate = 'book.written_work.author'
)""",
    _COMPONENTS_CTES,
    select="""
SELECT node AS author_id, component AS circle_id, size AS circle_size, count(*) - 1 AS n_coauthors
FROM components JOIN ties ON a = node GROUP BY ALL""",
)

SAME_WORK_CLUSTERS = build_query(
    graph(),
    f"""
marks AS (
    SELECT subject, ['edition', object] AS mark FROM links WHERE predicate = 'book.book.editions'
    UNION
    SELECT e.subject, ['isbn', regexp_replace(n.object, '[- ]', '', 'g')] AS mark
    FROM links e JOIN facts n ON n.subject = e.object
    WHERE e.predicate = 'book.book.editions'
      AND n.predicate = 'media_common.cataloged_instance.isbn13'
      AND regexp_full_match(mark[2], '97[89][0-9]{{10}}')
    UNION
    SELECT subject, ['title', a.object] || {terms("t.object")} AS mark
    FROM links a JOIN english t USING (subject)
    WHERE a.predicate = 'book.written_work.author' AND t.predicate = 'type.object.name'
      AND len(mark) > 2
    UNION
    SELECT id, ['itself', id] FROM books
),
ties AS (
    SELECT DISTINCT x.subject AS a, y.subject AS b FROM marks x JOIN marks y USING (mark)
    WHERE x.subject IN (FROM books) AND y.subject IN (FROM books)
)""",
    _COMPONENTS_CTES,
    select="SELECT node AS book_id, component AS work_id, size AS n_books FROM components",
)

AUTHOR_NEIGHBORHOOD = build_query(
    graph(),
    """
steps AS (
    SELECT unnest([subject, object]) AS a, unnest([object, subject]) AS b FROM links
    WHERE predicate IN ('book.written_work.author', 'book.author.works_written',
                        'influence.influence_node.influenced_by')
),
walks (entity_id, hops, start_id) AS (
    SELECT id, 0, id FROM typed JOIN english ON subject = id
    WHERE type = 'book.author' AND predicate = 'type.object.name' AND contains(object, 'Martha')
    UNION ALL
    SELECT b, hops + 1, min(start_id) FROM walks JOIN steps ON a = entity_id
    WHERE hops < 6 GROUP BY ALL
)""",
    select="""
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY hops, start_id) = 1""",
)


def _build_pagerank_step_cte(step: int) -> str:
    return f"""
ranks_{step + 1} AS MATERIALIZED (
    SELECT id, in_degree, out_degree, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0)
               + coalesce(sum(rank) FILTER (out_degree = 0) OVER (), 0) / n) AS rank
    FROM ranks_{step}
    LEFT JOIN (SELECT object AS id, sum(rank / out_degree) AS inflow
               FROM edges JOIN ranks_{step} ON id = subject GROUP BY object) USING (id)
)"""


ENTITY_PAGERANK = build_query(
    """
edges AS (SELECT DISTINCT subject, object FROM triples WHERE kind = 'iri' AND subject <> object),
ranks_0 AS MATERIALIZED (
    SELECT id, count(*) FILTER (is_target) AS in_degree,
           count(*) FILTER (NOT is_target) AS out_degree,
           (count(*) OVER ())::DOUBLE AS n, 1 / n AS rank
    FROM (SELECT unnest([subject, object]) AS id, unnest([false, true]) AS is_target FROM edges)
    GROUP BY id
)""",
    *map(_build_pagerank_step_cte, range(20)),
    select="SELECT id AS entity_id, rank AS importance, in_degree, out_degree FROM ranks_20",
)
