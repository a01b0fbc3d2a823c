"""Partitioning for backfills and for steps that are expensive relative to their input size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan of a few small files by ``keys`` to use all cores.

    A scan that has enough splits or files is returned unchanged, so large inputs are never
    shuffled here. Pass a plain scan: counting the partitions of a join would execute it.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > cores or len(scan.inputFiles()) >= cores:
        return scan
    return scan.repartition(cores, *keys)


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows before a step that multiplies the row count.

    An explicit partition count prevents adaptive execution from coalescing the partitions based
    on their small size before the fan-out.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_by_work(
    df: DataFrame, total_work: int, work_per_task: int, *keys: str
) -> DataFrame:
    """Hash-partition rows so that each task gets at most about ``work_per_task`` of ``total_work``.

    The task count scales with the data regardless of session settings, and uses all cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(ceil(total_work / (work_per_task * cores)), 1), *keys
    )


def iter_batches(
    df: DataFrame, order_by: Column, n_batches: int
) -> Iterator[DataFrame]:
    """Yield roughly equal batches by a non-null ``order_by``. Empty input gives one empty batch."""
    quantiles = [i / n_batches for i in range(n_batches + 1)]
    boundaries = df.agg(percentile_approx(order_by, quantiles)).first()[0] or [0, 0]
    for lower, upper in pairwise([None, *boundaries[1:-1], None]):
        batch = df if lower is None else df.filter(order_by > lower)
        yield batch if upper is None else batch.filter(order_by <= upper)
