"""Queries that compute low-cost approximate graph and index statistics with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.operators import sketches
from entityforge.plans.partitioning import spread
from entityforge.plans.scratch import new_scratch_path
from entityforge.queries.indexing import load_field_index
from entityforge.sources.outputs import write_records
from entityforge.sources.tables import load_table


def approx_predicate_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct subject and object counts per predicate and for the whole graph."""
    return sketches.estimate_predicate_cardinality(load_table(spark, sf_dir, "triples"))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each field's most frequent terms, which slow searches and are stop word candidates."""
    return sketches.find_frequent_terms(load_field_index(spark, sf_dir))


def approx_field_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate length quantiles per field to tune length normalization and detect outliers."""
    return sketches.estimate_length_quantiles(load_field_index(spark, sf_dir))


def approx_hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of books matching each term search using only stored sketches."""
    field_values = spread(
        load_table(spark, sf_dir, "field_values"), "book_id", "value_no"
    )
    path = new_scratch_path(spark, "summaries")
    term_sketches = write_records(
        sketches.build_term_sketches(field_values), path, "parquet"
    )
    return sketches.estimate_hit_counts(
        term_sketches, load_table(spark, sf_dir, "saved_searches")
    )
