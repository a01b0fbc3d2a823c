"""Queries that train and save a model, then reload it for inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.learning.classifiers import (
    train_and_predict,
    build_genre_examples,
    build_type_examples,
)
from entityforge.learning.ranking import train_and_score
from entityforge.learning.topics import compute_topic_mixtures
from entityforge.plans.scratch import new_scratch_path
from entityforge.queries.indexing import load_field_index
from entityforge.sources.tables import load_table


def genre_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a genre from title and description text for each book that has a description."""
    examples = build_genre_examples(load_field_index(spark, sf_dir))
    return train_and_predict(examples, new_scratch_path(spark, "model"), min_examples=3)


def entity_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each entity's type from its links to recover missing type triples."""
    examples = build_type_examples(load_table(spark, sf_dir, "triples"))
    return train_and_predict(examples, new_scratch_path(spark, "model"))


def learned_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a ranking model on relevance labels and score each labeled (search, book) pair."""
    return train_and_score(
        load_field_index(spark, sf_dir),
        load_table(spark, sf_dir, "saved_searches"),
        load_table(spark, sf_dir, "relevance_labels"),
        new_scratch_path(spark, "model"),
    )


def description_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return topic mixtures and top terms for books with descriptions, for catalog browsing."""
    return compute_topic_mixtures(
        load_field_index(spark, sf_dir), new_scratch_path(spark, "model")
    )
