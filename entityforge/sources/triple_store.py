"""A persistent triple store that supports bulk loading dumps and merging incremental changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when

from entityforge.operators.changes import change_sort_key, last_changes
from entityforge.plans.joins import (
    null_safe_join_condition,
    filter_new_rows,
    null_safe_semi_join,
)
from entityforge.plans.scratch import materialize
from entityforge.sources.store import RETIRED, TableLayout, Store
from entityforge.vocabulary import TRIPLE_COLUMNS

TABLE = "triples"
_LAYOUTS = {
    TABLE: TableLayout(["area"], ["predicate", "subject"], bucket_by=TRIPLE_COLUMNS),
    RETIRED: TableLayout(bucket_by=TRIPLE_COLUMNS),
}


def subject_area() -> Column:
    """Derive the area: the predicate up to its first dot, or ``external`` if it is a full IRI."""
    predicate = col("predicate")
    return when(predicate.contains("://"), "external").otherwise(
        substring_index(predicate, ".", 1)
    )


class TripleStore(Store):
    """A store of deduplicated triples, partitioned by area and sorted by predicate within files.

    Triples are soft-deleted by setting ``is_present`` to false, so neither a late-arriving older
    change nor a reload of an old dump can restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        super().__init__(spark, path, _LAYOUTS, n_buckets)

    def triples(self, area: str | None = None) -> DataFrame:
        """Return current triples with ``last_changed_at``. Pass ``area`` to prune partitions."""
        df = self.read(TABLE).filter("is_present")
        if area is not None:
            # Spark stores an empty partition value as null.
            df = df.filter(col("area").eqNullSafe(area or None))
        return df.select(*TRIPLE_COLUMNS, col("changed_at").alias("last_changed_at"))

    def edited(self) -> DataFrame:
        """Return the latest change for each edited triple, including soft-deleted triples."""
        return self.read(TABLE).filter(col("changed_at").isNotNull()).drop("area")

    def load(self, triples: DataFrame) -> None:
        """Deduplicate ``triples`` and insert those not already in the store."""
        inserts = triples.select(*TRIPLE_COLUMNS).distinct()
        if self.exists():
            inserts = materialize(
                filter_new_rows(inserts, self.read_near(TABLE, triples), TRIPLE_COLUMNS)
            )
            if inserts.isEmpty():
                return
        metadata_cols = {
            "is_present": lit(True),
            "change_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "area": subject_area(),
        }
        with self.commit() as commit:
            commit.append(TABLE, inserts.withColumns(metadata_cols))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest change per triple, skipping any not newer than the stored version."""
        upserts = last_changes(changes)
        if self.exists():
            stored_changes = self.read_near(TABLE, changes).filter(
                col("changed_at").isNotNull()
            )
            target = null_safe_semi_join(stored_changes, upserts, TRIPLE_COLUMNS)
            is_stale = null_safe_join_condition(TRIPLE_COLUMNS, "new", "held") & (
                col("new.order") <= col("held.order")
            )
            source, target = (
                df.withColumn("order", change_sort_key()) for df in (upserts, target)
            )
            upserts = materialize(
                source.alias("new")
                .join(target.alias("held"), is_stale, "left_anti")
                .drop("order")
            )
            if upserts.isEmpty():
                return
        with self.commit() as commit:
            commit.upsert(
                TABLE, upserts.withColumn("area", subject_area()), TRIPLE_COLUMNS
            )
