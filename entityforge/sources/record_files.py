"""Read and write catalog record files, using ``record_no`` to order the versions of a book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    length,
    substring,
    substring_index,
    when,
)

from entityforge.sources.lines import read_lines, read_ordered_lines, write_named_files


def read_record_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    numbered: bool = False,
    offset: int = 0,
) -> DataFrame:
    """Read ``(record_no, file_name, line)`` rows from a path, glob or list of record files.

    Records in plain files are numbered from ``offset + 1`` by file path and then line order, so
    later records count as newer. In ``numbered`` files, each line starts with its record number
    and a tab. A line without this prefix gets a null ``record_no``, making the record invalid.
    """
    if not numbered:
        lines = read_ordered_lines(spark, paths)
        return lines.select(
            (col("line_no") + offset).alias("record_no"), "file_name", "line"
        )
    number_prefix = substring_index("line", "\t", 1)
    payload = substring("line", length(number_prefix) + 2, length("line"))
    return (
        read_lines(spark, paths)
        .withColumn("record_no", number_prefix.try_cast("bigint"))
        .select(
            "record_no",
            "file_name",
            when(isnull("record_no"), col("line")).otherwise(payload).alias("line"),
        )
    )


def write_numbered_records(lines: DataFrame, output_dir: str) -> None:
    """Write ``(record_no, file_name, line)`` rows as numbered record files."""
    write_named_files(
        lines.withColumn("line", concat_ws("\t", "record_no", "line")), output_dir
    )
