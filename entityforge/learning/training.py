"""Shared training utilities: the holdout split, text features and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from entityforge.operators.index import TextIndex


def is_held_out(id_column: str) -> Column:
    """Return whether an id ends in a digit from 0 to 5. The split is stable as the data grows."""
    return col(id_column).rlike(r"[0-5]\z")


def collect_book_terms(index: TextIndex, *fields: str) -> DataFrame:
    """Collect each book's distinct terms in ``fields`` as ``tokens``, omitting books with none.

    Deduplicating terms prevents very long texts from dominating, and keeps each row small
    regardless of text length.
    """
    mentions = index.mentions().filter(col("field").isin(*fields))
    return mentions.groupBy("book_id").agg(collect_set("term").alias("tokens"))


def fit_and_save(
    stages: Sequence[Estimator | Transformer], training_data: DataFrame, model_path: str
) -> PipelineModel:
    """Fit a pipeline, save it to a new directory, and return the reloaded model."""
    Pipeline(stages=list(stages)).fit(training_data).save(model_path)
    return PipelineModel.load(model_path)
