"""Streaming ingestion of dump files and graph change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from entityforge.operators.changes import is_valid_change_type
from entityforge.operators.dump import find_malformed_lines, parse_lines
from entityforge.sources.outputs import get_quarantine_path
from entityforge.sources.tables import SCHEMAS
from entityforge.sources.triple_store import TripleStore
from entityforge.streaming.feed import FileStreamSource
from entityforge.vocabulary import NAMESPACE, TRIPLE_COLUMNS

MALFORMED_SCHEMA = (
    "file_path string, file_name string, line string, n_fields int, reason string"
)


def ingest_dump(
    source: FileStreamSource, triples_path: str, namespace: str = NAMESPACE
) -> list[StreamingQuery]:
    """Append each incoming dump line exactly once to a triple table or its quarantine."""
    lines_df = source.lines()
    triples_df = parse_lines(lines_df, namespace).select(*TRIPLE_COLUMNS)
    return [
        source.append_to("triples", triples_df, triples_path),
        source.append_to(
            "quarantine",
            find_malformed_lines(lines_df),
            get_quarantine_path(triples_path),
        ),
    ]


def read_ingested(
    spark: SparkSession, triples_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the triples and malformed lines committed by ``ingest_dump``."""
    return (
        spark.read.schema(SCHEMAS["triples"]).parquet(triples_path),
        spark.read.schema(MALFORMED_SCHEMA).parquet(get_quarantine_path(triples_path)),
    )


def apply_changes(source: FileStreamSource, store: TripleStore) -> list[StreamingQuery]:
    """Merge change events into a triple store and quarantine those with an unknown change type.

    No watermark is used: every change is compared with the stored state regardless of age, so
    late changes are never dropped for lateness and never overwrite newer ones.
    """
    changes_df = source.rows(SCHEMAS["triple_changes"])
    invalid_df = changes_df.filter(~is_valid_change_type())
    return [
        source.merge_into("changes", changes_df, store, store.merge),
        source.append_to("quarantine", invalid_df, get_quarantine_path(store.path)),
    ]
