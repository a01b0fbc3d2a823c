"""Queries that profile and audit a triples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.operators import audits
from entityforge.operators.triples import (
    count_triple_occurrences,
    parse_date_literals,
    labels,
    paginate_values,
)
from entityforge.sources.tables import load_table


def triple_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate triples and count the occurrences of each."""
    return count_triple_occurrences(load_table(spark, sf_dir, "triples"))


def typed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse date literals at year, month or day granularity and flag invalid dates."""
    return parse_date_literals(load_table(spark, sf_dir, "triples"))


def english_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one English label per named entity, along with the languages of its names."""
    return labels(load_table(spark, sf_dir, "triples"))


def property_value_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each property's sorted values in pages of 1,000 to limit array size."""
    return paginate_values(load_table(spark, sf_dir, "triples"))


def dangling_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find link targets that never appear as a subject, e.g. because the dump was truncated."""
    return audits.find_dangling_links(load_table(spark, sf_dir, "triples"))


def inverse_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links with a missing inverse, which make forward and reverse lookups inconsistent."""
    return audits.find_one_way_links(load_table(spark, sf_dir, "triples"))


def isbn_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each ISBN-13 and count the editions that share it."""
    return audits.validate_isbns(load_table(spark, sf_dir, "triples"))


def type_property_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the graph's schema by profiling property frequency for each entity type."""
    return audits.profile_types(load_table(spark, sf_dir, "triples"))
