"""Checksums for comparing the rows of two tables without shuffling either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType


def checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum that includes the row count."""
    values = (_to_hashable(df[column.name], column.dataType) for column in df.schema)
    # xxhash64 skips nulls, so hash null flags too to detect a null swapped with an adjacent value.
    row_hash = xxhash64(*map(isnull, df.columns), *values).cast("decimal(28)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def _to_hashable(value: Column, data_type: DataType) -> Column:
    """Return numbers and strings unchanged; serialize other types, keeping structure and nulls."""
    if isinstance(data_type, NumericType | StringType):
        return value
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return value.cast("string")
    return to_json(struct(value))
