"""DuckDB reference SQL used to independently verify the corpus query results."""

# Only valid for texts without ideographs, which the library tokenizes as one word each.
DOCUMENT_PERPLEXITIES = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM lists
), trigrams AS (
    SELECT *, lag(c, 2) OVER own AS a, lag(c) OVER own AS b
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
), scores AS (
    SELECT doc_id, ln(CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER own
        WHEN n2 > 0 THEN n2 / lag(n1) OVER own * pow(0.4, least(place, 3) - 2)
        WHEN n1 > 0 THEN n1 / n0 * pow(0.4, least(place, 3) - 1)
        ELSE pow(0.4, least(place, 3)) / (n0 + 1)
    END) AS score
    FROM elsewhere WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log_score,
    exp(-avg(score)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
