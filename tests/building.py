"""Helpers for building small test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entityforge import vocabulary as v
from entityforge.operators.index import ValueIndex
from entityforge.sources.tables import SCHEMAS


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def link_triple(subject: str, predicate: str, target: str) -> tuple:
    return (subject, predicate, target, v.LINK, None, None)


def text(subject: str, predicate: str, value: str, lang: str | None = "en") -> tuple:
    return (subject, predicate, value, v.LITERAL, lang, None)


def dump_line(triple: tuple, ascii_only: bool = False) -> str:
    """Serialize a triple as a dump line without using the library's serializer."""
    subject, predicate, value, kind, lang, datatype = triple

    def format_iri(name: str) -> str:
        return f"<{name}>" if "://" in name else f"<{v.NAMESPACE}{name}>"

    suffix = f"@{lang}" if lang else f"^^{format_iri(datatype)}" if datatype else ""
    object_term = (
        format_iri(value)
        if kind == v.LINK
        else json.dumps(value, ensure_ascii=ascii_only) + suffix
    )
    return "\t".join([format_iri(subject), format_iri(predicate), object_term, "."])


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def record(book_id: str, title: str) -> str:
    """Build a JSON record line for a book with only a title."""
    return json.dumps({book_id: {v.NAME: [f"{title}@en"]}})


def create_index(spark: SparkSession, **fields: dict[str, str]) -> ValueIndex:
    """Build an index from ``field={book_id: text}`` keyword arguments."""
    values = [
        (book_id, field, 0, value)
        for field, texts in fields.items()
        for book_id, value in texts.items()
    ]
    return ValueIndex(create_df(spark, values, "field_values"))
