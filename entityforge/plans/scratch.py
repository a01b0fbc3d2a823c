"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from entityforge.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    folder = _scope_folder.get()
    if folder is None:
        parent = get_shared_folder(spark)
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        folder = _application_folders[parent]
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new shared scratch path, valid until the application or ``scratch_scope`` ends."""
    return _get_current_folder(spark).new_child(purpose)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch files on exit, so that a long-running job doesn't accumulate them.

    Results must be written or collected inside the block.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to a shared Parquet table and return a scan of that table.

    The result survives executor loss and has no lineage. Downstream steps read only the columns
    they need, and Spark chooses join strategies from the table's actual size, not an estimate.
    The scan belongs to ``read_session``, which defaults to the session of ``df``.
    """
    spark = read_session or df.sparkSession
    path, cleanup = _get_current_folder(spark).new_child("table")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[table] = cleanup
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _cleanup_callbacks.pop(table)()


def replace_materialized(old_table: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as the next state of a loop, then release the previous state."""
    new_table = materialize(df)
    release_materialized(old_table)
    return new_table
