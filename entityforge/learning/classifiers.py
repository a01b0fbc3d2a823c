"""Classifiers that predict missing book genres from text and missing entity types from links."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, Binarizer, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    floor,
    lit,
    log,
    size,
    when,
)

from entityforge import vocabulary as v
from entityforge.functions.arrays import empty_if_null
from entityforge.functions.triples import has_predicate, is_link, links_by, states_type
from entityforge.learning.training import collect_book_terms, fit_and_save, is_held_out
from entityforge.operators.index import TextIndex
from entityforge.plans.scratch import materialize

# Feature hashing avoids out-of-vocabulary tokens. The model has one weight per label and feature,
# so the feature count is reduced when there are many labels to stay within MAX_WEIGHTS.
MAX_FEATURES = 1 << 16
MAX_WEIGHTS = 1 << 24
# In priority order: an entity with several of these types is labeled with the first match.
KNOWN_TYPES = (v.BOOK, v.AUTHOR, v.EDITION)


def build_genre_examples(index: TextIndex) -> DataFrame:
    """Build an example from the title and description terms of each book that has a description.

    The label is the book's genre if it has exactly one, and null otherwise.
    """
    genres = when(col("field") == v.BOOK_GENRE, col("values"))
    min_genre = F.min(array_min(genres))
    max_genre = F.max(array_max(genres))
    labels = (
        index.passages.filter(col("field").isin(v.DESCRIPTION, v.BOOK_GENRE))
        .filter(size("values") > 0)
        .groupBy("book_id")
        .agg(
            when(min_genre == max_genre, min_genre).alias("label"),
            bool_or(col("field") == v.DESCRIPTION).alias("is_described"),
        )
        .filter("is_described")
    )
    return _build_examples(
        "book_id", labels, collect_book_terms(index, v.NAME, v.DESCRIPTION)
    )


def build_type_examples(triples: DataFrame) -> DataFrame:
    """Build an example from each entity's outgoing and incoming predicates.

    Each token encodes the direction, the predicate and its log-scaled count. The label is the
    entity's type, if it has one.
    """
    type_labels = [when(bool_or(states_type(name)), name) for name in KNOWN_TYPES]
    labels = (
        triples.filter(col("subject").startswith(v.ENTITY_ID_PREFIX))
        .groupBy(col("subject").alias("entity_id"))
        .agg(
            coalesce(*type_labels, when(bool_or(links_by(v.TYPE)), "other")).alias(
                "label"
            )
        )
    )
    endpoints = create_map(
        lit("has"), "subject", lit("is"), when(is_link(), col("object"))
    )
    token = concat_ws(" ", "direction", "predicate", floor(log(4.0, "count")))
    tokens = (
        triples.filter(~has_predicate(v.TYPE))
        .select(*v.TRIPLE_COLUMNS)
        .distinct()
        .select("predicate", explode(endpoints).alias("direction", "entity_id"))
        .filter(col("entity_id").startswith(v.ENTITY_ID_PREFIX))
        .groupBy("entity_id", "direction", "predicate")
        .count()
        .groupBy("entity_id")
        .agg(collect_list(token).alias("tokens"))
    )
    return _build_examples("entity_id", labels, tokens)


def train_classifier(
    examples: DataFrame, model_path: str, min_examples: int = 1, smoothing: float = 0.05
) -> PipelineModel | None:
    """Fit and save a naive Bayes model on the labeled training split, or return None if it's empty.

    Features that occur in fewer than ``min_examples`` examples are ignored. Complement naive Bayes
    estimates each class from the examples of all other classes, which mitigates class imbalance.
    Training only sums integer values, so partitioning has no effect on the model.
    """
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
    n_features = min(MAX_FEATURES, MAX_WEIGHTS // len(label_indexer.labels))
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="hashed", numFeatures=n_features, binary=True
        ),
        IDF(inputCol="hashed", outputCol="rarity", minDocFreq=min_examples),
        Binarizer(inputCol="rarity", outputCol="features"),
        NaiveBayes(labelCol="class", smoothing=smoothing, modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return fit_and_save(stages, label_indexer.transform(training), model_path)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Replace the ``tokens`` column with ``predicted``, which is null if ``model`` is None."""
    without_tokens = examples.drop("tokens")
    if model is None:
        return without_tokens.withColumn("predicted", lit(None).cast("string"))
    return model.transform(examples).select(*without_tokens.columns, "predicted")


def train_and_predict(
    examples: DataFrame, model_path: str, min_examples: int = 1
) -> DataFrame:
    """Train on the labeled training split and predict a label for every example."""
    examples = materialize(examples)
    return predict(train_classifier(examples, model_path, min_examples), examples)


def _build_examples(id_column: str, labels: DataFrame, tokens: DataFrame) -> DataFrame:
    return labels.join(tokens, id_column, "left").select(
        id_column,
        "label",
        is_held_out(id_column).alias("held_out"),
        empty_if_null("tokens").alias("tokens"),
    )
