"""Unsupervised topic modeling of book texts with latent Dirichlet allocation (LDA).

Terms are hashed into a fixed number of features, which bounds the model size without dropping any
term. Each feature is labeled with the term that has the highest document frequency in its bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    floor,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from entityforge.learning.lda import BatchedLDA
from entityforge.learning.training import fit_and_save
from entityforge.operators.index import TextIndex
from entityforge.plans.partitioning import repartition_for_fan_out
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import DESCRIPTION

N_FEATURES = 1 << 14
# Features in more than this fraction of books are less discriminative, so they are down-weighted.
MAX_DOC_FREQUENCY = 0.1
# A fixed uniform document-topic prior prevents one topic from dominating the early iterations.
_LDA_PARAMS = {
    "subsamplingRate": 1.0,
    "learningOffset": 0.1,
    "topicConcentration": 0.01,
    "docConcentration": [1.0],
    "optimizeDocConcentration": False,
}


def compute_topic_mixtures(
    index: TextIndex,
    model_path: str,
    field: str = DESCRIPTION,
    n_topics: int = 20,
    n_features: int = N_FEATURES,
    n_top_terms: int = 10,
    iterations: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return one row per book and topic with the topic's ``share``, rank and top terms.

    Every iteration trains on the full corpus, regardless of its size. Shares sum to 1 per book. A
    book whose text has no terms gets a single row with null topic columns.
    """
    books = materialize(_build_bags_of_words(index, field))
    empty_books = books.filter(size("tokens") == 0).selectExpr(
        "book_id",
        "int(NULL) AS topic_rank",
        "int(NULL) AS topic_id",
        "double(NULL) AS share",
        "CAST(NULL AS array<string>) AS top_terms",
    )
    # Training draws random numbers per row, so a deterministic order makes the model reproducible.
    books = repartition_for_fan_out(books.filter(size("tokens") > 0), "book_id")
    books = books.sortWithinPartitions("book_id")
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features
    )
    feature_names, weights = _compute_feature_names_and_weights(books, hashing_tf)
    if not feature_names:
        return empty_books

    stages = [
        hashing_tf,
        ElementwiseProduct(inputCol="counts", outputCol="features", scalingVec=weights),
        BatchedLDA(LDA(k=n_topics, maxIter=iterations, seed=seed, **_LDA_PARAMS)),
    ]
    model = fit_and_save(stages, books, model_path)
    topics = sorted(model.stages[-1].describeTopics(n_top_terms).take(n_topics))
    terms_by_topic = [
        [feature_names[i] for i in topic.termIndices if i in feature_names]
        for topic in topics
    ]
    top_terms = array(*(lit(terms).cast("array<string>") for terms in terms_by_topic))

    ranked_topics = sort_array(
        transform(
            vector_to_array("topicDistribution"),
            lambda share, topic_id: struct(share.alias("share"), topic_id.alias("id")),
        ),
        asc=False,
    )
    return (
        model.transform(books)
        .select("book_id", posexplode(ranked_topics).alias("place", "topic"))
        .select(
            "book_id",
            (col("place") + 1).alias("topic_rank"),
            col("topic.id").alias("topic_id"),
            "topic.share",
            top_terms[col("topic.id")].alias("top_terms"),
        )
        .unionByName(empty_books)
    )


def _build_bags_of_words(index: TextIndex, field: str) -> DataFrame:
    """Build ``tokens`` with log-scaled term frequencies for each book with a value in ``field``.

    Repeated terms still count, but a very long text neither dominates nor creates an oversized row.
    """
    term = explode_outer("terms").alias("term")
    repeated_terms = array_repeat("term", floor(log2("count") + 1).cast("int"))
    return (
        index.passages.filter((col("field") == field) & (size("values") > 0))
        .select("book_id", term)
        .groupBy("book_id", "term")
        .count()
        .groupBy("book_id")
        .agg(array_compact(flatten(collect_list(repeated_terms))).alias("tokens"))
    )


def _compute_feature_names_and_weights(
    books: DataFrame, hashing_tf: HashingTF
) -> tuple[dict[int, str], Vector]:
    """Return the names of the observed features by index, and the weight vector for all features."""
    terms = books.select(explode(array_distinct("tokens")).alias("term"))
    most_frequent_terms = (
        hashing_tf.transform(
            terms.groupBy("term").count().withColumn("tokens", array("term"))
        )
        .groupBy(unwrap_udt("counts")["indices"][0])
        .agg(F.max(struct("count", "term")))
        .collect()
    )
    doc_counts = np.zeros(hashing_tf.getNumFeatures())
    for feature_idx, (count, _) in most_frequent_terms:
        doc_counts[feature_idx] = count
    doc_frequencies = np.maximum(doc_counts / (books.count() + 1), MAX_DOC_FREQUENCY)
    weights = (np.log(doc_frequencies) / np.log(MAX_DOC_FREQUENCY)) ** 2
    # Rescale to preserve the mean document length, however many terms are down-weighted.
    scale = doc_counts.sum() / (doc_counts @ weights) if most_frequent_terms else 1
    return {
        feature_idx: term for feature_idx, (_, term) in most_frequent_terms
    }, Vectors.dense(weights * scale)
