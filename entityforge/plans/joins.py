"""Join utilities that handle skewed keys.

Nothing is broadcast without a size check. Usually that is Spark's own check of file and
shuffle sizes against ``spark.sql.autoBroadcastJoinThreshold``; ``measured`` covers the joins where
Spark's estimate would be far too low. Above the threshold, both sides are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, to_json

MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum file bytes per shuffle partition for the build side of a shuffle hash join.
MAX_HASHED_BYTES = 4 * 2**20


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive execution can always split a hot key of ``df`` across tasks.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and nothing downstream relies on that partitioning. Aggregating by the join key just before or
    after the join silently disables the split. Adding the key's hash to the join keys forces
    dedicated shuffles. In an inner join, hot keys of ``other`` are split too.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)})")
    left, right = (side.withColumn("_route", key_hash) for side in (df, other))
    # Put the hash first so that a sort-merge join sorts numerically and rarely compares strings.
    return left.join(right, ["_route", *keys], how).drop("_route")


def measured(side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a join side if its measured size fits ``max_bytes``, else hint a sort-merge join.

    Spark estimates an exploded table to be no larger than its input, and would broadcast either
    side of a join between such tables based on that estimate.
    """
    n_bytes = side.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(side) if n_bytes <= max_bytes else side.hint("merge")


def as_build_side(scan: DataFrame) -> DataFrame:
    """Use a scan as the build side of a join to avoid sorting the larger side.

    A scan that is too large to broadcast gets a shuffle hash join hint. Hash tables cannot
    spill, so a scan that is also too large for that falls back to a sort-merge join.
    """
    conf = scan.sparkSession._jconf
    n_bytes = int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    limit = MAX_HASHED_BYTES * conf.numShufflePartitions()
    use_shuffle_hash = conf.autoBroadcastJoinThreshold() < n_bytes <= limit
    return scan.hint("shuffle_hash") if use_shuffle_hash else scan


def null_safe_join_condition(keys: Iterable[str], left: str, right: str) -> Column:
    """Build a null-safe equality condition between two aliased DataFrames."""
    return reduce(
        and_, (col(f"{left}.{k}").eqNullSafe(col(f"{right}.{k}")) for k in keys)
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other``, using null-safe equality."""
    return df.alias("l").join(
        other.alias("r"), null_safe_join_condition(keys, "l", "r"), "left_semi"
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    return df.alias("l").join(
        other.alias("r"), null_safe_join_condition(keys, "l", "r"), "left_anti"
    )


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``null_safe_anti_join`` to a batch that is usually much smaller than ``existing``.

    Spark cannot broadcast the left side of an anti join. Filtering the table to the batch's keys
    first lets a small batch be checked in one scan, without shuffling the table.
    """
    return null_safe_anti_join(
        batch, null_safe_semi_join(existing.select(*keys), batch, keys), keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
