"""Apply change feeds of added and removed triples to the graph, and compute catalog diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from entityforge.functions.triples import links_by
from entityforge.operators.catalog import (
    ENTRY_COLUMNS,
    TEXT_COLUMNS,
    extract_book_subgraph,
)
from entityforge.operators.entities import BOOKS
from entityforge.plans.joins import skew_join, null_safe_anti_join
from entityforge.vocabulary import TRIPLE_COLUMNS


def is_valid_change_type() -> Column:
    """Return whether the change type is exactly ``add`` or ``remove``. Never null."""
    return coalesce(col("edit").isin("add", "remove"), lit(False))


def change_sort_key() -> Column:
    """Return the sort key for a triple's changes: time, then id, with removals last on ties."""
    return struct("changed_at", "change_id", (~col("is_present")).alias("is_removal"))


def last_changes(changes: DataFrame) -> DataFrame:
    """Return ``is_present``, ``change_id`` and ``changed_at`` for each triple's latest change.

    Aggregating with max makes the result independent of arrival order and duplicate deliveries.
    """
    return (
        changes.filter(is_valid_change_type())
        .withColumn("is_present", col("edit") == "add")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.max(change_sort_key()).alias("last"))
        .select(
            *TRIPLE_COLUMNS,
            (~col("last.is_removal")).alias("is_present"),
            "last.change_id",
            "last.changed_at",
        )
    )


def extract_updated_subgraph(
    triples: DataFrame, changes: DataFrame, book_ids: DataFrame
) -> DataFrame:
    """Return the subgraph needed to build records for ``book_ids``, with ``last_changes`` applied.

    Removals are applied last, so the anti join runs only on this subgraph.
    """
    added = changes.filter("is_present").select(*TRIPLE_COLUMNS)
    subgraph = extract_book_subgraph(
        triples.select(*TRIPLE_COLUMNS).union(added), book_ids
    )
    return null_safe_anti_join(
        subgraph, changes.filter("NOT is_present"), TRIPLE_COLUMNS
    )


def find_affected_subjects(triples: DataFrame, changes: DataFrame) -> DataFrame:
    """Find ids whose catalog record may change: changed subjects and those that link to them.

    ``triples`` can be the graph before or after the changes, since any subject that gained or
    lost a link is itself a changed subject.
    """
    changed_subjects = changes.select("subject").distinct()
    incoming_links = skew_join(
        triples.filter(links_by(*BOOKS.references)),
        changed_subjects.withColumnRenamed("subject", "object"),
        "object",
        "left_semi",
    )
    return changed_subjects.unionByName(incoming_links.select("subject")).distinct()


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(book_id, outcome, changed_columns, record)`` for each book whose record differs."""

    def pack_records(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.select("book_id", struct(*new.columns).alias(name))

    before = col("old_record")
    after = col("record")
    changed_columns = [
        when(before[column] != after[column], column)
        for column in sorted(TEXT_COLUMNS | ENTRY_COLUMNS)
    ]
    outcome = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    return (
        pack_records(old, "old_record")
        .join(pack_records(new, "record"), "book_id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "book_id",
            outcome.otherwise("updated").alias("outcome"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
            after,
        )
    )
