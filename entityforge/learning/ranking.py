"""Pointwise learning to rank from human relevance judgments."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    log1p,
    signum,
    size,
    when,
)

from entityforge import vocabulary as v
from entityforge.learning.training import fit_and_save, is_held_out
from entityforge.operators.index import TERM_KEY, TextIndex
from entityforge.operators.keyword_search import HIT_KEY, tokenize_searches
from entityforge.operators.results import compute_mean_grades
from entityforge.plans.joins import skew_join
from entityforge.plans.scratch import materialize

# Query terms are matched against these fields in addition to the field the search specifies.
MATCHED_FIELDS = {
    "title": v.NAME,
    "description": v.DESCRIPTION,
    "author": v.BOOK_AUTHOR,
}
# Value counts in these fields are proxies for a book's popularity and metadata completeness.
COUNTED_FIELDS = {
    "edition_values": v.BOOK_EDITIONS,
    "edition_dates": v.EDITION_DATE,
    "isbns": v.ISBN13,
    "authors": v.BOOK_AUTHOR,
    "genres": v.BOOK_GENRE,
    "descriptions": v.DESCRIPTION,
}


def build_pair_features(
    index: TextIndex, searches: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add numeric features to distinct ``(search_id, book_id)`` pairs, dropping unindexed books."""

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    fields = array_distinct(array("field", *map(lit, MATCHED_FIELDS.values())))
    query_terms = (
        tokenize_searches(searches)
        .withColumn("searched_field", col("field"))
        .withColumn("field", explode(fields))
    )
    field_conditions = {
        name: col("field") == field for name, field in MATCHED_FIELDS.items()
    }
    field_conditions["searched"] = col("field") == col("searched_field")
    match_features = []
    for name, in_field in field_conditions.items():
        term_frequency = sum_if(col("tf"), in_field)
        match_features += [
            sum_if(size("offsets") / col("n_words"), in_field).alias(
                f"{name}_coverage"
            ),
            signum(term_frequency).alias(f"{name}_hit"),
            log1p(term_frequency).alias(f"{name}_frequency"),
        ]
    matches = (
        skew_join(pairs, query_terms, "search_id")
        .join(index.postings_of(query_terms), [*TERM_KEY, "book_id"])
        .groupBy(*HIT_KEY)
        .agg(*match_features)
    )
    book_features = index.passages.groupBy("book_id").agg(
        *(
            log1p(sum_if(size("values"), col("field") == field)).alias(name)
            for name, field in COUNTED_FIELDS.items()
        )
    )
    return (
        skew_join(pairs, book_features, "book_id")
        .join(matches, list(HIT_KEY), "left")
        .fillna(0.0)
    )


def train_and_score(
    index: TextIndex, searches: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train a ranker and return ``(search_id, book_id, mean_grade, held_out, score)`` rows.

    Every graded pair is scored by a ridge regression on the mean grade, solved in one pass over
    the training split. If the training split is empty, no model is fitted and every score is 0.
    """
    pairs = compute_mean_grades(labels, searches).withColumn(
        "held_out", is_held_out("book_id")
    )
    examples = materialize(build_pair_features(index, searches, pairs))
    training = examples.filter("NOT held_out")
    if training.isEmpty():
        return examples.select(*pairs.columns, lit(0.0).alias("score"))
    stages = [
        VectorAssembler(
            inputCols=examples.drop(*pairs.columns).columns, outputCol="features"
        ),
        LinearRegression(
            labelCol="mean_grade", predictionCol="score", solver="normal", regParam=0.01
        ),
    ]
    model = fit_and_save(stages, training, model_path)
    return model.transform(examples).select(*pairs.columns, "score")
