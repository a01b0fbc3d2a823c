"""End-to-end CLI tests, from a dump file to printed search hits."""

from __future__ import annotations

import json

import pytest

from entityforge import cli
from entityforge import vocabulary as v
from entityforge.jobs.type_dictionary import read_dictionary
from tests.building import dump_line, link_triple, write_file
from tests.test_catalog import GRAPH


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_catalog_records_index_and_search(tmp_path, capsys):
    dump_path = write_file(tmp_path / "dump.nt", map(dump_line, GRAPH))
    catalog_path, records_path, index_path = (
        str(tmp_path / name) for name in ("catalog", "records", "index")
    )
    cli.main(["catalog", dump_path, catalog_path])
    cli.main(["records", catalog_path, records_path])
    cli.main(["index", records_path, index_path])
    cli.main(["search", index_path, v.NAME, f"ede* AND {v.ISBN13}:9780000000002"])

    hit = json.loads(capsys.readouterr().out)
    assert list(hit) == list(v.RETURNED_FIELDS)
    assert (hit["id"], hit[v.BOOK_AUTHOR]) == (["m.book"], ["Martha Vale", "m.author"])


def test_legacy_records_are_exported_indexed_compacted_and_searched(tmp_path, capsys):
    dump_path = write_file(tmp_path / "dump.nt", map(dump_line, GRAPH))
    records_path = str(tmp_path / "records")
    index_path = str(tmp_path / "index")
    cli.main(["legacy-records", dump_path, records_path])
    cli.main(["index-legacy", records_path, index_path])
    cli.main(["compact", index_path])
    cli.main(["search", index_path, v.BOOK_AUTHOR, "vale"])
    assert json.loads(capsys.readouterr().out)["id"] == ["m.book"]
    with pytest.raises(SystemExit):
        cli.main(["legacy-records", dump_path, records_path])


def test_dictionary_strips_given_prefix_from_external_iris(spark, tmp_path):
    triples = [
        link_triple("m.1", v.TYPE, v.BOOK),
        link_triple("m.1", "http://o.test/key/wiki", "m.2"),
    ]
    dump_path = write_file(tmp_path / "dump.nt", map(dump_line, triples))
    output_path = str(tmp_path / "out")
    cli.main(["dictionary", dump_path, output_path, "--iri-start", r"^http://o\.test/"])
    assert read_dictionary(spark, output_path).first().properties["key/wiki"] == ["m.2"]


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["catalog", str(tmp_path / "nothing"), str(tmp_path / "out")])
    assert "No file matches" in capsys.readouterr().err
