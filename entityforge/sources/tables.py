"""Schemas and loaders for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_TRIPLE = "subject string, predicate string, object string, kind string, lang string, datatype string"

SCHEMAS = {
    "dump_lines": "line_no bigint, file_name string, line string",
    "triples": _TRIPLE,
    "triple_changes": (
        f"change_id bigint, changed_at timestamp, received_at timestamp, edit string, {_TRIPLE}"
    ),
    "record_lines": "record_no bigint, file_name string, line string",
    "legacy_records": "record_no bigint, file_name string, line string",
    "field_values": "book_id string, field string, value_no int, value string",
    "saved_searches": "search_id bigint, field string, query_text string",
    "query_strings": "query_no bigint, field string, query_text string",
    "search_clauses": (
        "clause_id bigint, query_id bigint, occur string, form string, field string, "
        "term string, term2 string, distance int, boost double"
    ),
    "name_patterns": "pattern_id bigint, book_name string, author_name string",
    "search_log": (
        "request_id bigint, user_id bigint, requested_at timestamp, received_at timestamp, "
        "field string, query_text string, opened_id string"
    ),
    "relevance_labels": "label_id bigint, search_id bigint, book_id string, grade int",
    "documents": "doc_id bigint, text string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary SQL view under the given name."""
    for view_name, df in tables.items():
        df.createOrReplaceTempView(view_name)
