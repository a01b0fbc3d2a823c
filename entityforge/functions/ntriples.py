"""The dump's N-Triples line format: subject, predicate, object and a dot, separated by tabs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from entityforge.functions.text import trim_bytes, strip_delimiters
from entityforge.functions.triples import is_link

# Line grammar. The possessive quantifier keeps matching linear and avoids a stack overflow on
# long literals.
IRI = r"<[^<> \t]+>"
ESCAPE = r"""\\["'\\nrt]|\\u[0-9A-Fa-f]{4}"""
QUOTED_TEXT = rf'"(?:[^"\\\t]+|{ESCAPE})*+"'
OBJECT = rf"(?:{IRI}|{QUOTED_TEXT}(?:@[A-Za-z0-9-]+|\^\^{IRI})?)"
LINE = rf"{IRI}\t{IRI}\t{OBJECT}\t\."

# Characters to escape when serializing a literal. Backslash goes first to avoid double escaping.
ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_well_formed(line: Column) -> Column:
    """Check whether the entire untrimmed line matches the grammar."""
    return _is_full_match(line, LINE)


def get_line_field(line: Column, position: int) -> Column:
    """Return the field at the given 1-based position, or null if it is missing."""
    return get(split(line, "\t"), position - 1)


def field_count(line: Column) -> Column:
    """Count the tab-separated fields in a line."""
    return size(split(line, "\t"))


def defect(line: Column) -> Column:
    """Return the first validation rule that a malformed line fails."""
    return (
        when(field_count(line) != 4, "field_count")
        .when(get_line_field(line, 4) != ".", "terminator")
        .when(~_is_full_match(get_line_field(line, 1), IRI), "subject")
        .when(~_is_full_match(get_line_field(line, 2), IRI), "predicate")
        .otherwise("object")
    )


def to_local_id(iri_field: Column, namespace: str) -> Column:
    """Strip the angle brackets and, if present, the namespace prefix from an ``<IRI>``."""
    prefix = f"<{namespace}"
    return when(
        iri_field.startswith(prefix), trim_bytes(iri_field, len(prefix.encode()), 1)
    ).otherwise(strip_delimiters(iri_field))


def to_full_iri(name: Column, namespace: str) -> Column:
    """Expand a local id to a full IRI. Names containing ``://`` are returned unchanged."""
    return when(name.contains("://"), name).otherwise(concat(lit(namespace), name))


def format_triple_line(namespace: str) -> Column:
    """Serialize a triple table row as a dump line."""

    def to_iri(col_name: str) -> Column:
        return concat(lit("<"), to_full_iri(col(col_name), namespace), lit(">"))

    text = col("object")
    for character, escape in ESCAPES:
        text = replace(text, lit(character), lit(escape))
    suffix = coalesce(
        concat(lit("@"), "lang"), concat(lit("^^"), to_iri("datatype")), lit("")
    )
    literal = concat(lit('"'), text, lit('"'), suffix)
    object_field = when(is_link(), to_iri("object")).otherwise(literal)
    return concat_ws(
        "\t", to_iri("subject"), to_iri("predicate"), object_field, lit(".")
    )
