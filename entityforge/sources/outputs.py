"""Read and write job output and quarantine rejected rows."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entityforge.functions.text import UNLIMITED_STRING_OPTIONS
from entityforge.sources.filesystem import require_empty_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """A job's rejected input rows, read back from storage, and their count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, and its quarantined rows."""

    rows: DataFrame
    quarantine: Quarantine


def read_records(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "json"
) -> DataFrame:
    """Read records with an explicit schema. Malformed lines raise instead of producing nulls."""
    return spark.read.load(
        path, file_format, schema, mode="FAILFAST", **UNLIMITED_STRING_OPTIONS
    )


def write_records(
    df: DataFrame,
    path: str,
    file_format: str = "json",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new or empty directory and return the rows read back from it."""
    spark = df.sparkSession
    require_empty_path(spark, path)
    df.write.mode("append").format(file_format).partitionBy(*partition_by).save(path)
    return read_records(spark, path, df.schema, file_format)


def generate_run_id() -> str:
    """Return a unique, time-sortable run ID for use in directory names."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def get_quarantine_path(output_path: str) -> str:
    """Return the quarantine directory for a job that writes to ``output_path``."""
    return f"{output_path.rstrip('/')}-quarantine"


def write_quarantine(rejected: DataFrame, quarantine_path: str) -> Quarantine:
    """Write rejected rows to a per-run subdirectory and return them with their count."""
    run_path = f"{quarantine_path}/run={generate_run_id()}"
    quarantined = write_records(rejected, run_path, "parquet")
    count = quarantined.count()
    log.info("Set %d rows aside in %s", count, run_path)
    return Quarantine(quarantined, count)


def log_skipped_rows(df: DataFrame, description: str, sample_size: int = 20) -> int:
    """Log a warning with a sample of the skipped input rows, if any, and return their count."""
    sample = df.take(sample_size)
    count = len(sample) if len(sample) < sample_size else df.count()
    if count:
        log.warning(
            "Skipping %d %s: %s", count, description, [row.asDict() for row in sample]
        )
    return count
