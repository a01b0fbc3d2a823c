"""Search suggestions: autocomplete, spelling corrections and similar books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
)

from entityforge.functions.scoring import score_desc_order, bm25_saturation
from entityforge.functions.text import terms
from entityforge.operators.index import TERM_KEY, TextIndex, with_idf
from entityforge.operators.keyword_search import rank_hits
from entityforge.operators.matching import MAX_EDITS, fuzzy_join_terms
from entityforge.plans.joins import skew_join
from entityforge.plans.partitioning import spread
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import DESCRIPTION, NAME


def suggest_completions(
    index: TextIndex, field: str = NAME, max_prefix_length: int = 6, limit: int = 10
) -> DataFrame:
    """Return the field's top terms by document frequency for each short prefix."""
    lengths = sequence(lit(1), least(length("term"), lit(max_prefix_length)))
    prefixes = (
        index.dictionary()
        .filter(col("field") == field)
        .select("term", "df", explode(lengths).alias("typed"))
        .withColumn("prefix", left("term", "typed"))
    )
    return top_per_group(
        prefixes, ["prefix"], [desc("df"), "term"], limit, "term_rank"
    ).select("prefix", "term_rank", "term", "df")


def suggest_corrections(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Suggest the nearest indexed term within two edits for each query term not in its field.

    Ties are broken by highest document frequency. Requests on unknown fields are excluded.
    """
    dictionary = materialize(index.dictionary())
    unmatched_terms = (
        requests.groupBy("field", "query_text")
        .agg(count_distinct("request_id").alias("n"))
        .select(
            "field", "n", explode(array_distinct(terms("query_text"))).alias("term")
        )
        .groupBy(*TERM_KEY)
        .agg(F.sum("n").alias("n_requests"))
        .join(dictionary, list(TERM_KEY), "left_anti")
    )
    terms_to_correct = materialize(
        skew_join(unmatched_terms, index.fields(), "field", "left_semi")
    )
    fuzzy_terms = terms_to_correct.selectExpr("field", "term AS word").withColumn(
        "max_edits", lit(MAX_EDITS)
    )
    sort_key = struct("edits", -col("df"), col("term").alias("suggestion"))
    best_matches = (
        fuzzy_join_terms(spread(dictionary.drop("total_tf"), "term"), fuzzy_terms)
        .groupBy("field", col("word").alias("term"))
        .agg(F.min(sort_key).alias("best"))
    )
    return terms_to_correct.join(best_matches, list(TERM_KEY), "left").select(
        *TERM_KEY, "n_requests", "best.suggestion", "best.edits"
    )


def find_similar_books(
    index: TextIndex,
    source_books: DataFrame,
    field: str = DESCRIPTION,
    max_query_terms: int = 25,
    limit: int = 10,
) -> DataFrame:
    """Find the other books most similar in ``field`` to each ``book_id`` in ``source_books``.

    A source book is represented by its top ``max_query_terms`` terms by tf-idf that also occur in
    another book. These terms run as a BM25 search, which avoids pairwise comparison of books.
    """
    postings = materialize(index.frequencies().filter(col("field") == field))
    source_postings = skew_join(
        postings, source_books.select("book_id"), "book_id", "left_semi"
    )
    shared_terms = (
        postings.groupBy(*TERM_KEY).agg(count("*").alias("df")).filter("df >= 2")
    )
    weighted_terms = with_idf(
        skew_join(source_postings, shared_terms, TERM_KEY), index.field_statistics()
    )
    order_by = score_desc_order(col("tf") * col("idf"), "term")
    query_terms = materialize(
        top_per_group(
            weighted_terms, ["book_id"], order_by, max_query_terms, "place"
        ).select(col("book_id").alias("source_id"), "term", "idf", "avg_len")
    )
    scored = (
        skew_join(postings, query_terms, "term")
        .filter("book_id != source_id")
        .groupBy("source_id", "book_id")
        .agg(F.sum(col("idf") * bm25_saturation(col("tf"))).alias("score"))
    )
    return rank_hits(scored, "source_id", limit)
