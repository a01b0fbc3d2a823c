"""A Parquet table store with atomic multi-table commits.

A commit writes new ``<table>/batch=<name>`` directories and then publishes a small JSON manifest
listing the active batches. Readers use the latest manifest, so they never see partial writes, and
a failed job leaves the previous snapshot readable. Updates and deletes are merge-on-read: a commit
writes tombstones to the ``retired`` table, and reads filter out older rows with matching keys.

A store supports one writer at a time. Files from superseded snapshots are retained for readers
that still use them; ``unused_paths`` lists them for the operator's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from entityforge.plans.joins import null_safe_join_condition, as_build_side
from entityforge.plans.partitioning import repartition_by_work
from entityforge.sources.filesystem import HadoopPath

RETIRED = "retired"
MAX_BUCKETS = 4096
ROWS_PER_SORT = 1_000_000
_PARTITIONS_PER_BUCKET = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, bucketing and in-file sort order, used to prune reads.

    ``bucket_by`` is the hash key that ``Store.read_near`` uses for bucket pruning. ``split_by`` is
    the key that compaction repartitions by to bound file sizes. A table's layout is fixed by its
    first commit.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    n_buckets: int = 1
    split_by: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return an expression that hashes the ``bucket_by`` columns to a bucket ID."""
        return pmod(xxhash64(*self.bucket_by), lit(self.n_buckets)).cast("int")


@dataclass
class Snapshot:
    """Metadata for one version of a store. ``progress`` tracks the writer's consumed input."""

    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    batches: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    layouts: dict[str, dict] = field(default_factory=dict)

    def layout(self, table: str) -> TableLayout:
        """Return the storage layout of ``table``."""
        return TableLayout(**self.layouts.get(table, {}))

    def written_by(self, versions: range) -> Snapshot:
        """Return a copy with only the batches from ``versions``, omitting tables with none."""
        filtered = {
            table: [name for name in names if int(name.partition("-")[0]) in versions]
            for table, names in self.batches.items()
        }
        return replace(
            self, batches={table: names for table, names in filtered.items() if names}
        )


class Store:
    """A set of tables under ``path``. A missing or empty directory is an empty store.

    New tables with a ``bucket_by`` key use ``n_buckets`` buckets. The default is derived from
    ``spark.sql.shuffle.partitions``, so it scales with the data volume the session is tuned for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, TableLayout] | None = None,
        n_buckets: int | None = None,
    ) -> None:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.n_buckets = min(
            n_buckets or n_partitions // _PARTITIONS_PER_BUCKET or 1, MAX_BUCKETS
        )
        self.spark = spark
        self.path = path.rstrip("/")
        self.layouts = layouts or {}

    def with_layouts(self, layouts: Mapping[str, TableLayout]) -> Store:
        """Return a store at the same path with ``layouts`` merged over the current layouts."""
        return Store(self.spark, self.path, {**self.layouts, **layouts}, self.n_buckets)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        latest_manifest = self._listings().last_match()
        if latest_manifest is None:
            return Snapshot()
        return Snapshot(
            **json.loads(HadoopPath(self.spark, latest_manifest).read_text())
        )

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._listings().last_match() is not None

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table's live rows. Later commits don't affect the returned DataFrame."""
        return self._live(table, snapshot or self.snapshot())

    def read_near(
        self, table: str, keys: DataFrame, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the live rows of the buckets that ``keys`` hash to, pruning all other buckets."""
        snapshot = snapshot or self.snapshot()
        layout = snapshot.layout(table)
        if layout.n_buckets == 1:
            return self._live(table, snapshot)
        bucket_rows = keys.select(layout.bucket()).distinct().collect()
        return self._live(table, snapshot, [bucket for (bucket,) in bucket_rows])

    @contextmanager
    def commit(self, replace: bool = False) -> Iterator[Commit]:
        """Commit the block's writes if it exits without error. ``replace`` drops all prior data."""
        base = self.snapshot()
        pending = Snapshot(base.version) if replace else base
        yield Commit(self, pending, base.version + 1)
        self._publish(pending)

    def compact(
        self, after: int = 0, verify: Callable[[Snapshot], None] | None = None
    ) -> None:
        """Compact live rows from versions after ``after`` (default: all) into one batch per table.

        This is a no-op if they are already compacted. ``verify`` is called with the new snapshot
        before it is published and can raise to abort the commit.
        """
        base = self.snapshot()
        pending = base.written_by(range(after + 1))
        to_compact = base.written_by(range(after + 1, base.version + 1))
        needs_tombstones = bool(pending.batches)
        is_single_batch = all(
            len(batches) == 1 for batches in to_compact.batches.values()
        )
        if is_single_batch and (needs_tombstones or RETIRED not in to_compact.batches):
            return
        commit = Commit(self, pending, base.version)
        for table in to_compact.batches:
            df = self.read(table, to_compact)
            if split_cols := to_compact.layout(table).split_by:
                n_rows = self._scan(table, to_compact).count()
                df = repartition_by_work(df, n_rows, ROWS_PER_SORT, *split_cols)
            if table != RETIRED:
                commit.append(table, df)
            elif needs_tombstones:
                commit.retire(df.distinct())
        if verify:
            verify(pending)
        self._publish(pending)

    def compact_recent(self, fan_in: int = 16) -> None:
        """Run tiered compaction after a commit to limit the number of batches per table.

        Compacts the last ``fan_in`` versions every ``fan_in`` versions, the last ``fan_in ** 2``
        every ``fan_in ** 2`` versions, and so on. Each row is rewritten only a logarithmic number
        of times, and the first batch, usually the bulk load, is never rewritten.
        """
        version, span = self.snapshot().version, 1
        while version and version % (span * fan_in) == 0:
            span *= fan_in
        if span > 1:
            self.compact(after=max(version - span, 1))

    def unused_paths(self) -> list[str]:
        """List old manifests and batch directories that the latest snapshot doesn't reference.

        These are left behind by superseded snapshots and aborted commits.
        """
        live_suffixes = tuple(
            f"/{table}/batch={batch}"
            for table, batches in self.snapshot().batches.items()
            for batch in batches
        )
        dirs = HadoopPath(self.spark, f"{self.path}/*/batch=*").matches()
        return self._listings().matches()[:-1] + [
            d for d in dirs if not d.endswith(live_suffixes)
        ]

    def _listings(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/*.json")

    def _publish(self, pending: Snapshot) -> None:
        pending.version += 1
        manifest = HadoopPath(
            self.spark, f"{self.path}/commits/{pending.version:010d}.json"
        )
        manifest.publish_text(json.dumps(asdict(pending)))

    def _live(
        self, table: str, snapshot: Snapshot, buckets: list[int] | None = None
    ) -> DataFrame:
        def scan_with_pruning(table_name: str) -> DataFrame:
            layout = snapshot.layout(table_name)
            target = snapshot.layout(table)
            can_prune = (layout.bucket_by, layout.n_buckets) == (
                target.bucket_by,
                target.n_buckets,
            )
            scanned = self._scan(table_name, snapshot)
            if buckets is None or not can_prune:
                return scanned
            return scanned.filter(col("bucket").isin(buckets))

        df = scan_with_pruning(table)
        columns = StructType.fromJson(snapshot.schemas[table]).names
        if table != RETIRED and RETIRED in snapshot.batches:
            key_cols = StructType.fromJson(snapshot.schemas[RETIRED]).names
            if set(key_cols) <= set(columns):
                tombstones = as_build_side(scan_with_pruning(RETIRED)).alias("retired")
                is_older = col("row.batch") < col("retired.batch")
                is_deleted = (
                    null_safe_join_condition(key_cols, "row", "retired") & is_older
                )
                df = df.alias("row").join(tombstones, is_deleted, "left_anti")
        return df.select(*columns)

    def _scan(self, table: str, snapshot: Snapshot) -> DataFrame:
        if table not in snapshot.batches:
            raise FileNotFoundError(f"{self.path} holds no table named {table}")
        schema = StructType.fromJson(snapshot.schemas[table]).add("batch", "string")
        if snapshot.layout(table).n_buckets > 1:
            schema.add("bucket", "integer")
        table_path = f"{self.path}/{table}"
        batch_paths = (
            f"{table_path}/batch={batch}" for batch in snapshot.batches[table]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*batch_paths)
        )


class Commit:
    """The staged writes of one ``Store.commit`` block. Each table can be written only once."""

    def __init__(self, store: Store, pending: Snapshot, version: int) -> None:
        self._store = store
        self._draft = pending
        self._batch = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        self.progress = pending.progress

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return only the new batch, read back from storage."""
        pending = self._draft
        if table not in pending.layouts:
            configured_layout = self._store.layouts.get(table, TableLayout())
            n_buckets = self._store.n_buckets if configured_layout.bucket_by else 1
            pending.layouts[table] = asdict(
                replace(configured_layout, n_buckets=n_buckets)
            )
            pending.schemas[table] = df.schema.jsonValue()
        layout = pending.layout(table)
        partition_cols = list(layout.partition_by)
        if layout.n_buckets > 1:
            df = df.withColumn("bucket", layout.bucket())
            partition_cols.append("bucket")
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        df.write.partitionBy(*partition_cols).parquet(
            f"{self._store.path}/{table}/batch={self._batch}"
        )
        pending.batches.setdefault(table, []).append(self._batch)
        return self._store.read(table, replace(pending, batches={table: [self._batch]}))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._draft.batches.pop(table, None)
        self.append(table, df)

    def retire(self, keys: DataFrame) -> None:
        """Tombstone earlier commits' rows matching ``keys`` in every table with those columns."""
        self.append(RETIRED, keys)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        table_exists = table in self._draft.batches
        written = self.append(table, df)
        if table_exists:
            self.retire(written.select(*key))
