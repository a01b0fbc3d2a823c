"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, xxhash64


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Give all columns of ``df`` temporary positional names and append the working columns."""
    temp_names = (f"_carried{i}" for i in range(len(df.columns)))
    return df.select("*", *working_columns.values()).toDF(*temp_names, *working_columns)


def restore_columns(
    df: DataFrame, original_names: Sequence[str], *result_columns: str
) -> DataFrame:
    """Restore the stashed columns' names and keep the working columns in ``result_columns``."""
    restored_columns = (
        col(f"_carried{i}").alias(name)
        for i, name in enumerate(original_names)
        if name.lower() not in result_columns
    )
    return df.select(*restored_columns, *result_columns)


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to Spark in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
