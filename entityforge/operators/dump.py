"""Validate raw N-Triples dump lines and parse the well-formed ones into triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    octet_length,
    regexp_extract,
    struct,
    when,
)

from entityforge.functions import ntriples
from entityforge.functions.paths import extract_file_name
from entityforge.functions.text import trim_bytes, unescaped, strip_delimiters
from entityforge.vocabulary import LINK, LITERAL, NAMESPACE


def with_triple_columns(lines: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Add the six triple columns. Malformed lines never raise, but don't yield a valid triple."""
    value = col("value")
    quoted = col("quoted")
    suffix = col("suffix")
    is_link = value.startswith("<")
    subject, predicate, raw_object = (
        ntriples.get_line_field(col("line"), n) for n in (1, 2, 3)
    )
    quoted_prefix = regexp_extract(raw_object, rf"\A{ntriples.QUOTED_TEXT}", 0)
    fields = struct(
        subject.alias("subject"),
        predicate.alias("predicate"),
        raw_object.alias("value"),
        when(raw_object.startswith('"'), quoted_prefix).alias("quoted"),
    )
    triple_columns = {
        "subject": ntriples.to_local_id(col("subject"), namespace),
        "predicate": ntriples.to_local_id(col("predicate"), namespace),
        "object": when(is_link, ntriples.to_local_id(value, namespace)).otherwise(
            unescaped(strip_delimiters(quoted))
        ),
        "kind": when(is_link, LINK).otherwise(LITERAL),
        "lang": when(suffix.startswith("@"), trim_bytes(suffix, len("@"))),
        "datatype": when(
            suffix.startswith("^^"),
            ntriples.to_local_id(trim_bytes(suffix, len("^^")), namespace),
        ),
    }
    # Predicate pushdown inlines a column's expression into every filter on it, but stops at a
    # generator. The one-row generator ensures each line is split once, whatever runs downstream.
    return (
        lines.withColumn("fields", fields)
        .select(*lines.columns, inline(array("fields")))
        .withColumn("suffix", trim_bytes(value, octet_length(quoted)))
        .select(
            *lines.columns,
            *(column.alias(name) for name, column in triple_columns.items()),
        )
    )


def parse_lines(lines: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Parse each well-formed ``line`` to a triple. Literals are unescaped but otherwise intact."""
    well_formed_lines = lines.filter(ntriples.is_well_formed(col("line")))
    return with_triple_columns(well_formed_lines, namespace).drop("line")


def with_rejection_reason(malformed_lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the rejection ``reason`` to each malformed line."""
    line = col("line")
    return malformed_lines.withColumns(
        {"n_fields": ntriples.field_count(line), "reason": ntriples.defect(line)}
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``parse_lines`` drops, with their rejection reasons."""
    return with_rejection_reason(lines.filter(~ntriples.is_well_formed(col("line"))))


def compute_file_statistics(lines: DataFrame) -> DataFrame:
    """Compute line, blank line and byte counts and max line length per file from ``read_lines``."""
    # Group by path first so the file name is extracted once per file instead of once per line.
    path_stats = lines.groupBy("file_path").agg(
        count("*").alias("n_lines"),
        count_if(col("line") == "").alias("n_blank"),
        F.sum(octet_length("line")).alias("n_bytes"),
        F.max(length("line")).alias("max_chars"),
    )
    return path_stats.groupBy(
        extract_file_name(col("file_path")).alias("file_name")
    ).agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "n_blank", "n_bytes")),
        F.max("max_chars").alias("max_chars"),
    )
