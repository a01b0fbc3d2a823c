"""Numbering of duplicate rows, used as a salt to distribute skewed keys across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from entityforge.plans.joins import measured, skew_join
from entityforge.plans.ranking import number_within_groups
from entityforge.plans.scratch import (
    release_materialized,
    materialize,
    replace_materialized,
)


def number_duplicates(df: DataFrame, key: str, min_size: float = 0) -> DataFrame:
    """Add ``copy``, a zero-based row number among the rows that share a non-null ``key``.

    Hashing cannot separate identical rows, so they are numbered using range partitioning and then
    materialized, which keeps the numbers stable across reads and task retries. Rows with a unique
    key are not materialized. Neither are groups whose ``size`` column sums to less than
    ``min_size``: they fit in one task, and all their rows get 0.
    """
    is_hot_key = count("*") > 1
    if min_size:
        is_hot_key &= F.sum("size") >= min_size
    flagged_keys = df.groupBy(key).agg(is_hot_key.alias("is_crowded"))
    hot_keys = materialize(flagged_keys.filter("is_crowded").select(key))
    unnumbered = df.withColumn("copy", lit(0).cast("bigint"))
    if hot_keys.isEmpty():
        release_materialized(hot_keys)
        return unnumbered

    hot_keys = measured(hot_keys)
    duplicates = skew_join(df, hot_keys, key, "left_semi")
    duplicates = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    row_numbers = number_within_groups(
        duplicates.select(key, "serial"), [key], ["serial"]
    )
    row_numbers = materialize(row_numbers.select("serial", col("place").alias("copy")))
    numbered = replace_materialized(
        duplicates, duplicates.join(measured(row_numbers), "serial").drop("serial")
    )
    release_materialized(row_numbers)
    return skew_join(unnumbered, hot_keys, key, "left_anti").unionByName(numbered)
