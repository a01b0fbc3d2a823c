"""Queries that read, validate, store and export triple dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit, right

from entityforge.functions.triples import is_link
from entityforge.jobs.dump import (
    export_book_subgraph,
    load_dump,
    merge_changes,
    validate_dump,
)
from entityforge.operators.dump import compute_file_statistics, parse_lines
from entityforge.plans.scratch import new_scratch_path
from entityforge.sources.lines import read_lines, write_lines, write_named_files
from entityforge.sources.tables import load_table
from entityforge.sources.triple_store import TripleStore, subject_area


def split_files_round_robin(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into two groups by file, alternating consecutively numbered files."""
    is_even = F.ascii(right("file_name", lit(1))).bitwiseAND(1) == 0
    return lines.filter(is_even), lines.filter(~is_even)


def write_dump_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the ``dump_lines`` table as text files and return the output directory."""
    dump_path = new_scratch_path(spark, "dump")
    write_lines(load_table(spark, sf_dir, "dump_lines"), dump_path)
    return dump_path


def dump_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-file line statistics for a dump with both uncompressed and gzip files."""
    dump_path = new_scratch_path(spark, "dump")
    plain_lines, gzip_lines = split_files_round_robin(
        load_table(spark, sf_dir, "dump_lines")
    )
    write_named_files(plain_lines, dump_path)
    write_named_files(gzip_lines, dump_path, compression="gzip")
    return compute_file_statistics(read_lines(spark, dump_path))


def ntriples_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each well-formed dump line into a typed triple, preserving the full literal text."""
    return parse_lines(
        load_table(spark, sf_dir, "dump_lines").select("line_no", "line")
    )


def malformed_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the dump and return the quarantined lines with their rejection reasons."""
    lines = load_table(spark, sf_dir, "dump_lines")
    return validate_dump(lines, new_scratch_path(spark, "validated")).quarantined


def triple_store_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dump in two batches, replay the first and return counts per subject area."""
    first_path, second_path, store_path = (
        new_scratch_path(spark, name) for name in ("dump", "dump", "graph")
    )
    batches = split_files_round_robin(load_table(spark, sf_dir, "dump_lines"))
    for lines, batch_path in zip(batches, (first_path, second_path), strict=True):
        write_lines(lines, batch_path)
    for batch_path in (first_path, second_path, first_path):
        load_dump(spark, batch_path, store_path)
    return (
        TripleStore(spark, store_path)
        .triples()
        .groupBy(subject_area().alias("area"))
        .agg(
            count("*").alias("n_triples"),
            count_if(is_link()).alias("n_links"),
            count_distinct("subject").alias("n_subjects"),
            count_distinct("predicate").alias("n_predicates"),
        )
    )


def triple_changes_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the graph, merge inserts and deletes from the change feed and return the triples."""
    store = TripleStore(spark, new_scratch_path(spark, "graph"))
    store.load(load_table(spark, sf_dir, "triples"))
    merge_changes(load_table(spark, sf_dir, "triple_changes"), store.path)
    return store.triples()


def book_subgraph_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the book subgraph as a verified gzip dump and return its lines."""
    return export_book_subgraph(
        load_table(spark, sf_dir, "triples"), new_scratch_path(spark, "slice")
    )
