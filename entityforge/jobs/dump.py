"""Jobs that validate, load and export triple dumps."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from entityforge.functions import ntriples
from entityforge.functions.text import UNLIMITED_STRING_OPTIONS
from entityforge.functions.triples import is_link
from entityforge.operators.catalog import extract_book_subgraph
from entityforge.operators.changes import is_valid_change_type
from entityforge.operators.dump import (
    parse_lines,
    with_rejection_reason,
    with_triple_columns,
)
from entityforge.operators.entities import get_ids_by_type
from entityforge.operators.repair import repaired
from entityforge.plans.scratch import materialize, scratch_scope
from entityforge.sources.filesystem import HadoopPath, require_empty_path
from entityforge.sources.lines import read_lines, write_lines
from entityforge.sources.outputs import (
    Quarantine,
    get_quarantine_path,
    write_quarantine,
    write_records,
)
from entityforge.sources.triple_store import TripleStore
from entityforge.vocabulary import BOOK, NAMESPACE, TRIPLE_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and quarantined lines, read back from storage, and rejection counts by reason."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def stage_triples(
    lines: DataFrame,
    quarantine_path: str,
    condition: Column | None = None,
    namespace: str = NAMESPACE,
) -> tuple[DataFrame, Quarantine]:
    """Parse a dump into a scratch Parquet table and quarantine malformed lines.

    The text is read and parsed exactly once, however often downstream steps scan the triples. Only
    triples matching ``condition`` are staged. The ``line_no`` column is preserved if present.
    """
    is_malformed = ~ntriples.is_well_formed(col("line"))
    passthrough_columns = [column for column in lines.columns if column == "line_no"]
    parsed = with_triple_columns(lines, namespace)
    if condition is not None:
        parsed = parsed.filter(condition | is_malformed)
    staged = materialize(
        parsed.select(
            *passthrough_columns,
            *TRIPLE_COLUMNS,
            when(is_malformed, struct(*lines.columns)).alias("bad"),
        )
    )
    malformed = with_rejection_reason(
        staged.filter(col("bad.line").isNotNull()).select("bad.*")
    )
    triples = staged.filter(col("bad.line").isNull()).drop("bad")
    return triples, write_quarantine(malformed, quarantine_path)


def validate_dump(lines: DataFrame, output_path: str) -> ValidationResult:
    """Split a dump into ``outcome=accepted`` and ``outcome=quarantined`` partitions in one pass.

    The accepted partition is a clean dump that any job can read. The quarantined partition holds
    one JSON object per malformed line, including the rejection reason.
    """
    spark = lines.sparkSession
    require_empty_path(spark, output_path)
    annotated = with_rejection_reason(lines)
    outcome_expr = when(ntriples.is_well_formed(col("line")), "accepted").otherwise(
        "quarantined"
    )
    is_accepted = col("outcome") == "accepted"
    value = when(is_accepted, col("line")).otherwise(
        to_json(struct(*annotated.columns))
    )
    (
        annotated.withColumn("outcome", outcome_expr)
        .select("outcome", value.alias("value"))
        .write.mode("append")
        .partitionBy("outcome")
        .text(output_path)
    )

    def read_partition(outcome: str) -> DataFrame:
        # Spark does not create a directory for an empty partition.
        partition_path = f"{output_path}/outcome={outcome}"
        existing_paths = (
            [partition_path] if HadoopPath(spark, partition_path).exists() else []
        )
        return read_lines(spark, existing_paths).select("line")

    rejected_record = from_json("line", annotated.schema, UNLIMITED_STRING_OPTIONS)
    quarantined = (
        read_partition("quarantined")
        .select(rejected_record.alias("defect"))
        .select("defect.*")
    )
    counts = dict(quarantined.groupBy("reason").count().collect())
    log.info("Malformed lines by reason: %s", counts)
    return ValidationResult(read_partition("accepted"), quarantined, counts)


def load_dump(
    spark: SparkSession, dump_path: str, store_path: str, namespace: str = NAMESPACE
) -> Quarantine:
    """Load triples from dump files into a triple store. The load is idempotent."""
    with scratch_scope(spark):
        triples, quarantine = stage_triples(
            read_lines(spark, dump_path),
            get_quarantine_path(store_path),
            namespace=namespace,
        )
        TripleStore(spark, store_path).load(triples)
    return quarantine


def merge_changes(changes: DataFrame, store_path: str) -> Quarantine:
    """Merge a change feed into a triple store, quarantining rows with an invalid change type."""
    quarantine = write_quarantine(
        changes.filter(~is_valid_change_type()), get_quarantine_path(store_path)
    )
    store = TripleStore(changes.sparkSession, store_path)
    with scratch_scope(store.spark):
        store.merge(changes)
    store.compact_recent()
    return quarantine


def repair_graph(triples: DataFrame, output_path: str) -> DataFrame:
    """Write the ``repaired`` graph as a new Parquet table of triples, and read it back."""
    require_empty_path(triples.sparkSession, output_path)
    with scratch_scope(triples.sparkSession):
        return write_records(repaired(triples), output_path, "parquet")


def export_triples(
    triples: DataFrame, output_path: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Write triples as a deduplicated gzip dump, verify it and return its lines.

    Lines that cannot be serialized as valid N-Triples, e.g. because an id contains a space, are
    written as is and reported in a warning.
    """
    spark = triples.sparkSession
    require_empty_path(spark, output_path)
    with scratch_scope(spark):
        lines = materialize(
            triples.groupBy(ntriples.format_triple_line(namespace).alias("line")).agg(
                F.min(_hash_triple(namespace)).alias("fingerprint")
            )
        )
        write_lines(lines, output_path, compression="gzip")
        written = read_lines(spark, output_path).select("line")
        _verify_export(lines, written, output_path)
    return written


def export_book_subgraph(
    triples: DataFrame, output_path: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Export the subgraph the catalog needs: all books with their authors, genres and editions."""
    return export_triples(
        extract_book_subgraph(triples, get_ids_by_type(triples, BOOK)),
        output_path,
        namespace,
    )


def _verify_export(lines: DataFrame, written: DataFrame, path: str) -> None:
    """Verify that the triples round-trip, using an order-independent checksum to avoid a join."""
    valid_fingerprint = when(ntriples.is_well_formed(col("line")), col("fingerprint"))
    expected = lines.select(
        valid_fingerprint.alias("fingerprint"), lit(1).alias("sign")
    )
    actual = parse_lines(written, namespace="").select(
        _hash_triple(namespace=""), lit(-1)
    )
    checks = (bit_xor("fingerprint"), F.sum("sign"), count_if(isnull("fingerprint")))
    checksum_diff, n_missing, n_malformed = expected.union(actual).agg(*checks).first()
    if checksum_diff or (n_missing or 0) != n_malformed:
        raise OSError(f"The dump in {path} does not parse back to the exported triples")
    if n_malformed:
        log.warning("%d lines in %s have invalid ids or tags", n_malformed, path)


def _hash_triple(namespace: str) -> Column:
    """Hash the parts of a triple that are serialized in a dump line."""

    def expand_iri(column_name: str) -> Column:
        return ntriples.to_full_iri(col(column_name), namespace)

    literal = array(
        "object", coalesce(concat(lit("@"), "lang"), expand_iri("datatype"))
    )
    value = when(is_link(), array(expand_iri("object"))).otherwise(literal)
    return xxhash64(expand_iri("subject"), expand_iri("predicate"), is_link(), value)
