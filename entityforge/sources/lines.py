"""Read and write plain or compressed text files with one triple or record per line."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from entityforge.functions.paths import extract_file_name
from entityforge.plans.joins import skew_join
from entityforge.plans.scratch import materialize
from entityforge.sources.filesystem import SUCCESS_MARKER, HadoopPath

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    if not isinstance(paths, str):
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        return spark.read.text(escaped_paths, recursiveFileLookup=True)
    if HadoopPath(spark, paths).last_match():
        text_df = spark.read.text(paths, recursiveFileLookup=True)
        # A directory with a success marker but no rows is an empty dataset, not an invalid path.
        success_marker = HadoopPath(spark, f"{paths}/{SUCCESS_MARKER}").last_match()
        if success_marker or not text_df.isEmpty() or text_df.inputFiles():
            return text_df
    raise FileNotFoundError(f"No file matches {paths}")


def _line_columns() -> list[Column]:
    path = col("_metadata.file_path")
    return [
        path.alias("file_path"),
        extract_file_name(path).alias("file_name"),
        col("value").alias("line"),
    ]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, size, modified_at)`` for each non-empty file under a path or glob."""
    _scan(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "path file_path", "length size", "modificationTime modified_at"
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``(file_path, file_name, line)`` rows from a path, glob or list of files."""
    return _scan(spark, paths).select(*_line_columns())


def stream_lines(
    spark: SparkSession, folder: str, options: dict[str, str]
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as ``read_lines``."""
    text_df = spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    return text_df.select(*_line_columns())


def read_ordered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` across files in path order.

    Only the per-split line counts are sorted globally, so files of any size are still read in
    parallel. The lines are materialized first because a second scan could produce different input
    splits if executors have been added or removed.
    """
    split_key = ["file_path", "split_start"]
    lines = materialize(
        _scan(spark, paths).select(
            *_line_columns(),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    n_preceding_lines = F.sum("n_lines").over(Window.orderBy(*split_key)) - col(
        "n_lines"
    )
    split_offsets = materialize(
        lines.groupBy(*split_key)
        .agg(count("*").alias("n_lines"), F.min("row_id").alias("first_id"))
        .select(*split_key, (n_preceding_lines + 1 - col("first_id")).alias("shift"))
    )
    return skew_join(lines, split_offsets, split_key).select(
        (col("row_id") + col("shift")).alias("line_no"),
        "file_path",
        "file_name",
        "line",
    )


def write_lines(lines: DataFrame, folder: str, compression: str = "none") -> None:
    """Append the ``line`` column to ``folder`` as text files, one per task."""
    lines.select("line").write.mode("append").text(folder, compression=compression)


def write_named_files(lines: DataFrame, folder: str, compression: str = "none") -> None:
    """Append ``(file_name, line)`` rows to ``folder`` as text, partitioned by ``file_name``.

    Each ``file_name=X`` directory normally gets one file, but a partition too large for a single
    task can be written as several part files.
    """
    (
        lines.select("file_name", "line")
        .hint("rebalance", "file_name")
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder, compression=compression)
    )
