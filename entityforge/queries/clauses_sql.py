"""DuckDB SQL equivalents of the ``clauses`` queries."""

from entityforge.queries.shared_sql import (
    BM25,
    edit_distance,
    index,
    build_top_k_sql,
    build_query,
    valid_regex_or_null,
)

_CLAUSE_FORM_CTES = rf"""
wildcard_terms AS (
    SELECT clause_id, field, d.term FROM search_clauses c JOIN dictionary d USING (field)
    WHERE form = 'wildcard' AND NOT regexp_matches(c.term, '[%_]')
      AND d.term LIKE translate(lower(c.term), '*?', '%_')
),
regex_terms AS (
    SELECT clause_id, field, term
    FROM (SELECT clause_id, field, if(form = 'regex', {valid_regex_or_null("term")}, NULL) AS pattern
          FROM search_clauses WHERE form = 'regex')
    JOIN dictionary USING (field) WHERE regexp_full_match(term, pattern)
),
range_terms AS (
    SELECT clause_id, field, d.term FROM search_clauses c JOIN dictionary d USING (field)
    WHERE form = 'range' AND coalesce(d.term >= lower(c.term), true)
      AND coalesce(d.term <= lower(term2), true)
),
fuzzy_terms AS (
    SELECT clause_id, field, d.term, {edit_distance("d.term", "lower(c.term)")} AS edits
    FROM search_clauses c JOIN dictionary d USING (field)
    WHERE form = 'fuzzy' AND edits <= least(coalesce(distance, 2), 2)
),
near_books AS (
    SELECT clause_id, p.book_id, min(abs(q.position - p.position - 1)) AS min_slack
    FROM search_clauses c
    JOIN tokens p ON p.field = c.field AND p.term = lower(c.term)
    JOIN tokens q ON q.field = c.field AND q.term = lower(term2) AND q.book_id = p.book_id
    WHERE form = 'near' AND p.position <> q.position
      AND abs(q.position - p.position - 1) <= coalesce(distance, 0)
    GROUP BY ALL
)"""


def _build_query_hits_cte(query_filter: str) -> str:
    """Build the ``matches`` and ``query_hits`` CTEs, restricting hits with ``query_filter``."""
    return f"""
matches AS (
    SELECT clause_id, book_id, {BM25} AS score
    FROM (SELECT clause_id, field, lower(term) AS term FROM search_clauses WHERE form = 'term')
    JOIN postings USING (field, term) JOIN dictionary USING (field, term)
    JOIN lengths USING (field, book_id)
    UNION ALL
    SELECT clause_id, unnest((SELECT list(DISTINCT book_id) FROM stored)), 1
    FROM search_clauses WHERE form = 'all'
    UNION ALL
    SELECT clause_id, book_id, 1 FROM near_books
    UNION ALL
    SELECT DISTINCT clause_id, book_id, 1
    FROM (FROM wildcard_terms UNION ALL FROM regex_terms UNION ALL FROM range_terms
          UNION ALL SELECT clause_id, field, term FROM fuzzy_terms)
    JOIN postings USING (field, term)
),
query_hits AS (
    SELECT query_id, book_id, (count(*) FILTER (occur = 'should'))::INT AS n_should,
           list_sort(list(clause_id)) AS clause_ids, sum(coalesce(boost, 1) * score) AS score
    FROM (SELECT *, count(*) FILTER (occur = 'must') OVER (PARTITION BY query_id) AS n_must
          FROM search_clauses WHERE {query_filter})
    JOIN matches USING (clause_id)
    GROUP BY query_id, book_id, n_must
    HAVING count(*) FILTER (occur = 'must') = n_must AND count(*) FILTER (occur = 'must_not') = 0
       AND n_must + n_should > 0
)"""


_EXACT_QUERY_FILTER = "query_id NOT IN (SELECT query_id FROM search_clauses WHERE form NOT IN ('term', 'all'))"


def _build_per_book_query(terms_cte: str, agg_exprs: str) -> str:
    return build_query(
        index(),
        _CLAUSE_FORM_CTES,
        select=f"""
SELECT clause_id, book_id, {agg_exprs}
FROM {terms_cte} JOIN postings USING (field, term) GROUP BY clause_id, book_id""",
    )


SEARCH_WILDCARD = _build_per_book_query(
    "wildcard_terms", "list_sort(list(term)) AS matched"
)

SEARCH_REGEX = _build_per_book_query("regex_terms", "list_sort(list(term)) AS matched")

SEARCH_TERM_RANGE = _build_per_book_query(
    "range_terms", "count(*)::INT AS n_terms, min(term) AS first_term"
)

SEARCH_FUZZY = _build_per_book_query(
    "fuzzy_terms", "first(term ORDER BY edits, term) AS best_term, min(edits) AS edits"
)

SEARCH_PROXIMITY = build_query(
    index(), _CLAUSE_FORM_CTES, select="SELECT * FROM near_books"
)

SEARCH_BOOLEAN = build_query(
    index(),
    _CLAUSE_FORM_CTES,
    _build_query_hits_cte(_EXACT_QUERY_FILTER),
    select="SELECT query_id, book_id, n_should FROM query_hits",
)

SEARCH_BOOSTED_FIELDS = build_query(
    index(),
    _CLAUSE_FORM_CTES,
    _build_query_hits_cte(_EXACT_QUERY_FILTER),
    select=build_top_k_sql("query_hits", "query_id"),
)

SEARCH_MIXED_CLAUSES = build_query(
    index(),
    _CLAUSE_FORM_CTES,
    _build_query_hits_cte("true"),
    select="SELECT query_id, book_id, clause_ids FROM query_hits",
)
