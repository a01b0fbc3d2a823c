"""Tests for the JSON and legacy record formats. The malformed lines are synthetic."""

from __future__ import annotations

import ast
import json

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from entityforge import vocabulary as v
from entityforge.functions.legacy import quoted
from entityforge.jobs.indexing import rebuild_index
from entityforge.operators import records
from entityforge.operators.catalog import build_book_records
from entityforge.operators.index import BookIndex
from entityforge.operators.keyword_search import best_hits
from entityforge.queries.catalog import (
    book_catalog_build,
    catalog_record_export,
    legacy_record_export,
)
from entityforge.queries.indexing import legacy_record_import
from entityforge.queries.search import legacy_record_search
from entityforge.sources.index_store import IndexStore
from entityforge.sources.tables import load_table
from tests.building import create_df, collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.odd_tables import MALFORMED_RECORDS


def create_record_lines_df(spark, lines):
    return create_df(
        spark, [(n, "file", line) for n, line in enumerate(lines)], "record_lines"
    )


def try_parse_literal(source: str):
    try:
        return ast.literal_eval(source)
    except (SyntaxError, ValueError):
        return None


def parse_flat_edition(item: str) -> dict | None:
    value = try_parse_literal("{" + item[1:-1] + "}") if item.startswith("['") else None
    return value if isinstance(value, dict) else None


def test_malformed_records_and_duplicate_keys_are_invalid(spark):
    duplicate_key_lines = ['{"m.1": {}, "m.1": {}}', '{"m.1": {"p": [], "p": []}}']
    lines = create_record_lines_df(
        spark,
        [
            *MALFORMED_RECORDS,
            *duplicate_key_lines,
            '{"m.1": {"p": [{"q": [], "q": []}]}}',
        ],
    )
    assert collect_sorted_rows(
        records.find_invalid_records(lines)
    ) == collect_sorted_rows(lines)
    assert records.books_from_records(lines).isEmpty()


def test_flattens_edition_properties_and_strips_one_language_tag(spark):
    editions = [{v.NAME: ["a, b@en@en"]}, {}, []]
    line = json.dumps(
        {"m.1": {v.NAME: ["Maiden@en", '["x"]'], v.BOOK_EDITIONS: editions}}
    )
    (book,) = records.books_from_records(
        create_record_lines_df(spark, [line])
    ).collect()
    assert dict(book.fields) == {
        "id": ["m.1"],
        v.NAME: ["Maiden", '["x"]', "a, b@en"],
        v.BOOK_EDITIONS: ["a, b@en"],
    }


@pytest.mark.parametrize("odd", [False, True])
def test_legacy_import_matches_literal_eval(spark, samples, odd_dir, odd):
    data_dir = odd_dir if odd else str(samples / "sf0.1")
    expected = []
    for record_no, _, line in load_table(spark, data_dir, "legacy_records").collect():
        for book_id, properties in (try_parse_literal(line) or {}).items():
            for name, items in properties.items():
                for item_no, item in enumerate(items):
                    edition = (
                        name == v.BOOK_EDITIONS and parse_flat_edition(item)
                    ) or {}
                    values = [(key, value) for key in edition for value in edition[key]]
                    expected.append((record_no, book_id, name, item_no, item, values))
    assert sorted(
        map(tuple, legacy_record_import(spark, data_dir).collect())
    ) == sorted(expected)


def test_invalid_legacy_lines_are_rejected(spark):
    lines = create_record_lines_df(
        spark,
        [
            "__import__('os').getpid()",
            "{'m.1': {'p': [], \"p\": []}}",
            "{'m.1': {'p': ['\\q']}}",
            "{'m.1': {'p': [1]}}",
            "{'m.1': {}, 'm.2': {}}",
        ],
    )
    assert collect_sorted_rows(
        records.find_invalid_legacy_records(lines)
    ) == collect_sorted_rows(lines)
    assert records.parse_legacy_items(lines).isEmpty()


def test_legacy_record_search_matches_json_record_search(spark, samples):
    def unflatten_item(item: str):
        if item == "[]" or (item.startswith("[") and item.endswith("@en]")):
            return (
                item[1:-1].replace("@en, ", "@en\0").split("\0") if item != "[]" else []
            )
        return parse_flat_edition(item) or item

    data_dir = str(samples / "sf0.01")
    json_rows = [
        (
            record_no,
            name,
            json.dumps(
                {
                    book_id: {
                        p: [*map(unflatten_item, properties[p])] for p in properties
                    }
                }
            ),
        )
        for record_no, name, line in load_table(
            spark, data_dir, "legacy_records"
        ).collect()
        for book_id, properties in (try_parse_literal(line) or {}).items()
    ]
    books = records.books_from_records(create_df(spark, json_rows, "record_lines"))
    searches = load_table(spark, data_dir, "saved_searches")
    expected = best_hits(BookIndex(records.get_latest_versions(books)), searches)
    assert_same_rows(
        legacy_record_search(spark, data_dir).toArrow(), expected.toArrow()
    )


def test_record_export_round_trips_catalog_fields(spark, samples):
    data_dir = str(samples / "sf0.01")
    lines = catalog_record_export(spark, data_dir).selectExpr("0L AS record_no", "line")
    expected = records.books_from_catalog(
        build_book_records(load_table(spark, data_dir, "triples"))
    )
    actual = records.books_from_records(lines)
    assert collect_sorted_rows(actual.drop("record_no")) == collect_sorted_rows(
        expected.drop("record_no", "title")
    )


def test_record_parser_accepts_only_strict_json(spark):
    invalid_arrays = [
        '["a",]',
        '[,"a"]',
        '["a" "b"]',
        '["a",,"b"]',
        r'["\x"]',
        '["\t"]',
        "[[[]]]",
        "[{,}]",
    ]
    lines = create_record_lines_df(
        spark, [f'{{"m.1": {{"p": {items}}}}}' for items in invalid_arrays]
    )
    assert collect_sorted_rows(
        records.find_invalid_records(lines)
    ) == collect_sorted_rows(lines)

    edge_cases = ['"]}', "{", "\\", '": ["', "é\n\N{GRINNING FACE}"]
    line = json.dumps(
        {"[m]": {"p]": [edge_cases, {"{q}": edge_cases}]}}, indent="\t"
    ).replace("\n", " ")
    (book,) = records.books_from_records(
        create_record_lines_df(spark, [line])
    ).collect()
    assert dict(book.fields) == {
        "id": ["[m]"],
        "p]": sorted(edge_cases * 2),
        "{q}": sorted(edge_cases),
    }


def test_indexes_text_of_21_million_characters(spark, tmp_path):
    text = concat(lit(r"first\n"), expr("space(int(id) + 21000000)"), lit("last"))
    line = concat(lit('{"m": {"p": ["'), text, lit('"]}}')).alias("line")
    lines = spark.range(1, numPartitions=1).select(col("id").alias("record_no"), line)
    assert rebuild_index(lines, str(tmp_path / "index")).count == 0
    postings = (
        IndexStore(spark, str(tmp_path / "index"))
        .open()
        .postings()
        .filter("field = 'p'")
    )
    assert collect_sorted_rows(postings.select("term", "positions")) == [
        ("first", [0]),
        ("last", [1]),
    ]


def test_string_quoting_matches_python_repr(spark):
    texts = [
        "",
        "'",
        '"',
        "'\"",
        "\\'",
        "a\n\r\t b",
        "\0a\x7f\xa0\xad",
        "é\N{GRINNING FACE}",
    ]
    texts += ["\N{ZERO WIDTH SPACE}\N{LINE SEPARATOR}x\N{IDEOGRAPHIC SPACE}"]
    texts += [chr(0xFFFF) + chr(0x378)]
    actual = create_df(spark, zip(texts), "text string").select(
        "*", quoted(col("text"))
    )
    assert dict(actual.collect()) == {text: repr(text) for text in texts}


@pytest.mark.parametrize("odd", [False, True])
def test_legacy_export_writes_each_record_as_a_python_literal(
    spark, samples, odd_dir, odd
):
    def flatten_item(item: str | list | dict) -> str:
        if isinstance(item, dict):
            item = [
                f"{key!r}:{values!r}" for key, values in (item or {"None": []}).items()
            ]
        return item if isinstance(item, str) else f"[{', '.join(item)}]"

    data_dir = odd_dir if odd else str(samples / "sf0.01")
    json_rows = records.catalog_to_record_lines(
        book_catalog_build(spark, data_dir)
    ).collect()
    expected = {
        book_id: repr(
            {
                book_id: {
                    p: [*map(flatten_item, items)]
                    for p, items in json.loads(line)[book_id].items()
                }
            }
        )
        for book_id, line in json_rows
    }
    assert (
        expected and dict(legacy_record_export(spark, data_dir).collect()) == expected
    )
