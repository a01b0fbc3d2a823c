"""Ranking within groups, without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from entityforge.plans.joins import skew_join
from entityforge.plans.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so a large group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def number_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, each row's zero-based index within its group, and ``group_size``.

    Keys must be non-null. Rows are range-partitioned by ``group_by`` and ``order_by``, so a large
    group spans many partitions. Each partition numbers its own rows, and only the per-partition
    row counts are combined to compute the offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(count("*").alias("_size"))
        .select(
            *group_by,
            "_range",
            (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*group_by, "_range").orderBy(*order_by))
        - 1
    )
    return (
        skew_join(partitioned, offsets, [*group_by, "_range"])
        .withColumn("place", col("_offset") + local_index)
        .drop("_range", "_offset")
    )
