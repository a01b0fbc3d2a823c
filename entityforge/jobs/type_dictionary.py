"""Jobs that store the type dictionary and search it by book or author name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entityforge.jobs.dump import stage_triples
from entityforge.operators.type_dictionary import (
    IRI_PREFIX_PATTERN,
    build_dictionary_entries,
    require_pattern,
    search_entries,
)
from entityforge.plans.scratch import scratch_scope
from entityforge.sources.filesystem import require_empty_path
from entityforge.sources.outputs import (
    JobResult,
    get_quarantine_path,
    read_records,
    write_records,
)
from entityforge.vocabulary import AUTHOR, BOOK, NAMESPACE

DICTIONARY_SCHEMA = (
    "entity_id string, properties map<string,array<string>>, "
    "name string, description string, works array<string>, entity_type string"
)


def build_dictionary(
    dump: DataFrame,
    output_path: str,
    namespace: str = NAMESPACE,
    iri_prefix_pattern: str = IRI_PREFIX_PATTERN,
) -> JobResult:
    """Write the dictionary as JSON, partitioned by entity type, with one entity per line.

    ``dump`` has ``line_no`` and ``line`` columns, as ``read_ordered_lines`` returns for text files.
    ``iri_prefix_pattern`` is a regex for the prefix to strip from IRIs outside the namespace.
    """
    spark = dump.sparkSession
    require_empty_path(spark, output_path)
    with scratch_scope(spark):
        triples, quarantine = stage_triples(
            dump, get_quarantine_path(output_path), None, namespace
        )
        entries = build_dictionary_entries(triples, iri_start=iri_prefix_pattern)
        write_records(entries, output_path, partition_by=["entity_type"])
    return JobResult(read_dictionary(spark, output_path), quarantine)


def read_dictionary(spark: SparkSession, dictionary_path: str) -> DataFrame:
    """Read the dictionary entries for all entity types."""
    return read_records(spark, dictionary_path, DICTIONARY_SCHEMA)


def read_type(spark: SparkSession, dictionary_path: str, entity_type: str) -> DataFrame:
    """Read the entries for one entity type. Partition pruning skips the files of other types."""
    return read_dictionary(spark, dictionary_path).filter(
        col("entity_type") == entity_type
    )


def search_dictionary(
    spark: SparkSession,
    dictionary_path: str,
    book_name: str | None = None,
    author_name: str | None = None,
) -> DataFrame:
    """Search a stored dictionary with regular expressions for book and author names."""
    books, authors = (
        read_type(spark, dictionary_path, entity_type) for entity_type in (BOOK, AUTHOR)
    )
    return search_entries(books, authors, book_name, author_name)


def search_dump(
    dump: DataFrame,
    dictionary_path: str,
    book_name: str | None = None,
    author_name: str | None = None,
    namespace: str = NAMESPACE,
    iri_prefix_pattern: str = IRI_PREFIX_PATTERN,
) -> DataFrame:
    """Build a dump's dictionary and search it, failing fast if no search pattern is given."""
    require_pattern(book_name, author_name)
    build_dictionary(dump, dictionary_path, namespace, iri_prefix_pattern)
    return search_dictionary(dump.sparkSession, dictionary_path, book_name, author_name)
