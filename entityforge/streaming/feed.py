"""File streaming source, and helpers to replay a stored table as a file stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from entityforge.plans.partitioning import iter_batches
from entityforge.plans.scratch import materialize, new_scratch_path, scratch_scope
from entityforge.sources.lines import stream_lines
from entityforge.sources.store import Store


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory and the settings used to stream from it.

    Attributes:
        checkpoint_path: Checkpoint root. A job restarted with the same path resumes from it.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes the
            available files and stops.
        max_files_per_batch: Limits the micro-batch size when catching up on a backlog.
    """

    spark: SparkSession
    folder: str
    checkpoint_path: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def lines(self) -> DataFrame:
        """Read the directory's text files as a stream of lines."""
        return stream_lines(self.spark, self.folder, self._options())

    def rows(self, schema: str) -> DataFrame:
        """Read the directory's Parquet files as a streaming DataFrame."""
        return (
            self.spark.readStream.schema(schema)
            .options(**self._options())
            .parquet(self.folder)
        )

    def append_to(self, name: str, rows: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends to a Parquet sink with exactly-once semantics."""
        return self._start(
            name, rows.writeStream.format("parquet").option("path", path)
        )

    def merge_into(
        self,
        name: str,
        rows: DataFrame,
        store: Store,
        merge_fn: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch into a store using ``merge_fn``.

        A batch may be replayed after a restart, so ``merge_fn`` must be idempotent. Each batch is
        materialized as a scratch table in the job's own session, so it can be read repeatedly.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(self.spark):
                merge_fn(materialize(batch_df, self.spark))
                store.compact_recent()

        return self._start(name, rows.writeStream.foreachBatch(process_batch))

    def _options(self) -> dict[str, str]:
        limit = self.max_files_per_batch
        return {"maxFilesPerTrigger": str(limit)} if limit else {}

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.checkpoint_path}/{name}"
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def land_parquet(rows: DataFrame, folder: str) -> None:
    """Append rows to a landing directory as Parquet files."""
    rows.write.mode("append").parquet(folder)


def replay_as_stream(
    rows: DataFrame,
    order_by: Column,
    start_job: Callable[[FileStreamSource], Sequence[StreamingQuery]],
    land: Callable[[DataFrame, str], None] = land_parquet,
    n_batches: int = 3,
) -> None:
    """Run a streaming job over a stored table, for example to backfill.

    Rows are split into roughly equal batches by ``order_by``. The job stops after each batch and
    restarts from its checkpoint for the next.
    """
    spark = rows.sparkSession
    source = FileStreamSource(
        spark, new_scratch_path(spark, "feed"), new_scratch_path(spark, "progress")
    )
    for batch_df in iter_batches(rows, order_by, n_batches):
        land(batch_df, source.folder)
        await_all(start_job(source))
