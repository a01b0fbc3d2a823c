"""Tests for reading, decoding, validating and exporting dumps. Malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from entityforge import vocabulary as v
from entityforge.jobs import dump
from entityforge.operators.dump import find_malformed_lines, parse_lines
from entityforge.sources.lines import read_lines, read_ordered_lines, write_lines
from tests.building import (
    dump_line,
    create_df,
    link_triple,
    collect_sorted_rows,
    text,
    write_file,
)
from tests.odd_tables import TEXTS

S, P = f"<{v.NAMESPACE}m.1>", f"<{v.NAMESPACE}p>"


def test_objects_are_decoded_losslessly(spark):
    cases = {
        f"<{v.NAMESPACE}m.2>": ("m.2", "iri", None, None),
        f"<x:{v.NAMESPACE}é>": (f"x:{v.NAMESPACE}é", "iri", None, None),
        '""': ("", "lit", None, None),
        '"a@b.example. Bye"@en-GB': ("a@b.example. Bye", "lit", "en-GB", None),
        '"2^^8 <b>"^^<t:"odd">': ("2^^8 <b>", "lit", None, 't:"odd"'),
        r'"\"q\" \'s\' \\n \n \\\\"': ("\"q\" 's' \\n \n \\\\", "lit", None, None),
        r'"\ud83d\udcda \u00E9 \\u00e9"': ("📚 é \\u00e9", "lit", None, None),
        '"bell\x07\\t"': ("bell\x07\t", "lit", None, None),
    }
    rows = [(value, f"{S}\t{P}\t{value}\t.") for value in cases]
    lines = create_df(spark, rows, "written string, line string")
    assert {row[0]: row[3:] for row in parse_lines(lines).collect()} == cases


def test_malformed_lines_report_first_failed_check(spark):
    cases = {
        "": "field_count",
        f'{S}\t{P}\t"raw\ttab"\t.': "field_count",
        "x\ty\tz\t. ": "terminator",
        f"_:b\t{P}\t<>\t.": "subject",
        f"{S}\t<a b>\t{S}\t.": "predicate",
        f'{S}\t{P}\t"a"@\t.': "object",
        f'{S}\t{P}\t"\\u12"\t.': "object",
        f'{S}\t{P}\t"ends in \\"\t.': "object",
    }
    lines = create_df(spark, [(line,) for line in cases], "line string")
    assert dict(find_malformed_lines(lines).select("line", "reason").collect()) == cases
    assert parse_lines(lines).isEmpty()


def test_large_literal_with_many_escapes_is_parsed_intact(spark):
    long_text = 'wörd "quoted"\n' * 200_000
    lines = create_df(
        spark, [(dump_line(text("m.1", v.DESCRIPTION, long_text)),)], "line string"
    )
    assert parse_lines(lines).first().object == long_text


def test_namespace_is_configurable(spark):
    lines = create_df(spark, [("<é:a>\t<é:b>\t<other:c>\t.",)], "line string")
    assert parse_lines(lines, "é:").first()[:3] == ("a", "b", "other:c")


def test_line_numbers_are_consecutive_across_splits_and_compressed_files(
    spark, settings, tmp_path
):
    lines = [f"line {i}" * (i % 4) for i in range(3000)]
    write_file(tmp_path / "a.nt", lines[:2000])
    (tmp_path / "b.nt.gz").write_bytes(
        gzip.compress("\n".join(lines[2000:2990]).encode())
    )
    write_file(tmp_path / "c d+e", lines[2990:])
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "7000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    rows = read_ordered_lines(spark, str(tmp_path)).orderBy("line_no").collect()

    assert [(row.line_no, row.line) for row in rows] == list(enumerate(lines, start=1))
    assert {row.file_name for row in rows} == {"a", "b", "c d+e"}


@pytest.mark.parametrize("pattern", ["missing", "*.nt", ""])
def test_read_lines_raises_when_no_files_match(spark, tmp_path, pattern):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        read_lines(spark, str(tmp_path / pattern))


def test_validation_accounts_for_every_line(spark, tmp_path):
    valid_line = dump_line(link_triple("m.1", v.TYPE, v.BOOK))
    lines = create_df(
        spark, [(valid_line,), (valid_line,), ("",), (valid_line + " ",)], "line string"
    )
    result = dump.validate_dump(lines, str(tmp_path))
    assert collect_sorted_rows(result.accepted) == [(valid_line,), (valid_line,)]
    assert result.counts == {"field_count": 1, "terminator": 1}


def test_exported_triples_round_trip(spark, tmp_path):
    triples = create_df(
        spark, [text("m.1", v.NAME, value) for value in TEXTS], "triples"
    )
    lines = dump.export_triples(triples, str(tmp_path))
    assert collect_sorted_rows(parse_lines(lines)) == collect_sorted_rows(triples)
    assert list(tmp_path.glob("*.gz"))


def test_export_logs_count_of_lines_with_invalid_ids(spark, tmp_path, caplog):
    dump.export_triples(
        create_df(spark, [link_triple("m 1", v.TYPE, v.BOOK)], "triples"), str(tmp_path)
    )
    assert "1 lines" in caplog.text


def test_export_fails_round_trip_check_when_line_is_dropped(
    spark, tmp_path, monkeypatch
):
    def write_one_line(df, path, compression):
        write_lines(df.limit(1), path, compression)

    monkeypatch.setattr(dump, "write_lines", write_one_line)
    triples = create_df(
        spark,
        [link_triple("m.1", v.TYPE, v.BOOK), link_triple("m.2", v.TYPE, v.BOOK)],
        "triples",
    )
    with pytest.raises(OSError, match="does not parse back"):
        dump.export_triples(triples, str(tmp_path))
