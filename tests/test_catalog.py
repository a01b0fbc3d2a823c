"""Tests for the catalog and dictionary jobs on a small graph. Names and ISBNs are fictional."""

from __future__ import annotations

import pytest

from entityforge import vocabulary as v
from entityforge.jobs import catalog, search, type_dictionary
from entityforge.operators.catalog import build_book_records
from entityforge.operators.entities import EntitySpec, assemble_entities
from entityforge.operators.name_search import find_invalid_patterns
from entityforge.queries.dumps import book_subgraph_export
from entityforge.sources import index_store
from entityforge.sources.lines import read_ordered_lines
from entityforge.sources.tables import load_table
from entityforge.sources.triple_store import TripleStore
from tests.building import (
    dump_line,
    get_file_mtimes,
    create_df,
    link_triple,
    collect_sorted_rows,
    text,
    write_file,
)
from tests.odd_tables import START

GRAPH = [
    link_triple("m.book", v.TYPE, v.BOOK),
    text("m.book", v.NAME, "Eden, again"),
    text("m.book", v.NAME, "Wieder Eden", "de"),
    text("m.book", v.DESCRIPTION, "British", "en-GB"),
    link_triple("m.book", v.BOOK_AUTHOR, "m.author"),
    text("m.book", v.BOOK_AUTHOR, "m.author", None),
    link_triple("m.book", v.BOOK_GENRE, "m.gone"),
    link_triple("m.book", v.BOOK_EDITIONS, "m.edition"),
    link_triple("m.author", v.TYPE, v.AUTHOR),
    link_triple("m.author", v.TYPE, v.EDITION),
    text("m.author", v.NAME, "Martha Vale"),
    text("m.author", v.ISBN13, "ignored", None),
    link_triple("m.author", v.WORKS_WRITTEN, "m.book"),
    link_triple("m.edition", v.TYPE, v.EDITION),
    text("m.edition", v.ISBN13, "9780000000002", None),
    link_triple("m.empty", v.TYPE, v.BOOK),
]


@pytest.fixture
def dump_path(tmp_path) -> str:
    return write_file(
        tmp_path / "dump.nt", [*map(dump_line, GRAPH + GRAPH), "not a triple"]
    )


def test_build_catalog_resolves_references_and_rejects_overwrite(
    spark, dump_path, tmp_path
):
    output_path = str(tmp_path / "catalog")
    result = catalog.build_catalog(spark, dump_path, output_path)

    authors = [
        ("m.author", "named", ["Martha Vale"], [], []),
        ("m.author", "raw", [], [], []),
    ]
    genres = [("m.gone", "raw", [], [], [])]
    editions = [("m.edition", "edition", [], ["9780000000002"], [])]
    expected = [("m.book", ["Eden, again"], [], [], authors, genres, editions)]
    assert collect_sorted_rows(catalog.read_catalog(spark, output_path)) == expected
    assert result.quarantine.count == 1
    assert collect_sorted_rows(result.quarantine.rows.select("file_name", "line")) == [
        ("dump", "not a triple")
    ]
    with pytest.raises(FileExistsError):
        catalog.build_catalog(spark, dump_path, output_path)


def test_display_catalog_writes_single_file_with_one_book_per_line(
    spark, dump_path, tmp_path
):
    output_path = str(tmp_path / "flat")
    result = catalog.export_display_catalog(
        spark, dump_path, output_path, single_file=True
    )
    (data_file,) = (tmp_path / "flat").glob("part-*")
    assert len(data_file.read_text().splitlines()) == 1
    assert result.rows.first().properties == {
        v.NAME: ["Eden, again@en"],
        v.BOOK_AUTHOR: ["[Martha Vale@en]", "m.author"],
        v.BOOK_GENRE: ["m.gone"],
        v.BOOK_EDITIONS: [f"['{v.ISBN13}':['9780000000002']]"],
    }


def test_display_catalog_writes_single_file_only_when_requested(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    book_ids = [f"m.{i}" for i in range(40)]
    graph = [
        row
        for b in book_ids
        for row in (link_triple(b, v.TYPE, v.BOOK), text(b, v.NAME, "Eden"))
    ]
    input_path = write_file(tmp_path / "books.nt", map(dump_line, graph))
    multi_file = catalog.export_display_catalog(
        spark, input_path, str(tmp_path / "many")
    )
    single_file = catalog.export_display_catalog(
        spark, input_path, str(tmp_path / "one"), single_file=True
    )
    assert len(multi_file.rows.inputFiles()) > len(single_file.rows.inputFiles()) == 1
    assert sorted(multi_file.rows.collect()) == sorted(single_file.rows.collect())
    assert multi_file.rows.count() == len(book_ids)


def test_assemble_entities_filters_by_spec_language(spark):
    spec = EntitySpec(
        "book", (v.BOOK,), (v.NAME,), references=(v.BOOK_AUTHOR,), language="de"
    )
    assert collect_sorted_rows(
        assemble_entities(create_df(spark, GRAPH, "triples"), spec)
    ) == [("m.book", [(v.NAME, ["Wieder Eden"])], [(v.BOOK_AUTHOR, "m.author", [])])]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    triples, changes = (
        load_table(spark, odd_dir, name) for name in ("triples", "triple_changes")
    )
    path = str(tmp_path / "catalog")
    catalog.store_catalog(triples, path)
    catalog.refresh_catalog(triples, changes, path)

    store = TripleStore(spark, str(tmp_path / "graph"))
    store.load(triples)
    store.merge(changes)
    assert collect_sorted_rows(
        catalog.read_stored_catalog(spark, path)
    ) == collect_sorted_rows(build_book_records(store.triples()))
    mtimes_before = get_file_mtimes(tmp_path)
    assert catalog.refresh_catalog(triples, changes, path).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_catalog_from_exported_subgraph_matches_full_graph(spark, samples, tmp_path):
    tables_dir = str(samples / "sf0.001")
    export_dir = (
        book_subgraph_export(spark, tables_dir).inputFiles()[0].rpartition("/")[0]
    )
    subgraph_catalog = catalog.build_catalog(
        spark, export_dir, str(tmp_path / "catalog")
    ).rows
    assert collect_sorted_rows(subgraph_catalog) == collect_sorted_rows(
        build_book_records(load_table(spark, tables_dir, "triples"))
    )


def test_dictionary_search_reads_only_book_and_author_partitions(
    spark, dump_path, tmp_path
):
    path = tmp_path / "dictionary"
    type_dictionary.build_dictionary(read_ordered_lines(spark, dump_path), str(path))
    write_file(path / f"entity_type={v.EDITION}" / "damaged.json", ["{"])

    matches = type_dictionary.search_dictionary(spark, str(path), "^Eden", "Vale$")

    assert collect_sorted_rows(matches) == [
        ("author_name", "m.author", "Martha Vale", "m.book", "Eden, again", None),
        ("book_name", None, None, "m.book", "Eden, again", None),
    ]
    with pytest.raises(ValueError, match="Give a pattern"):
        type_dictionary.search_dictionary(spark, str(path), book_name="")


def test_invalid_name_patterns_are_listed(spark):
    patterns = create_df(
        spark, [(1, "(a", "ok"), (2, "", None), (3, "a+", "[")], "name_patterns"
    )
    assert collect_sorted_rows(find_invalid_patterns(patterns, "book_name")) == [
        (1, "(a")
    ]


def test_pipeline_skips_completed_stages_after_failure(
    spark, dump_path, tmp_path, monkeypatch
):
    searches = create_df(spark, [(1, v.BOOK_AUTHOR, '"martha vale"')], "saved_searches")
    work_dir = tmp_path / "work"
    write_file(work_dir / "catalog" / "stopped-attempt" / "part-0.json", ["{"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(search, "best_hits", None)
        search.search_from_dump(spark, dump_path, searches, str(work_dir))
    completed_mtimes = get_file_mtimes(work_dir)

    monkeypatch.setattr(search, "build_catalog", None)
    hits = search.search_from_dump(spark, dump_path, searches, str(work_dir))

    assert collect_sorted_rows(hits.drop("score")) == [(1, 1, "m.book", "Eden, again")]
    assert get_file_mtimes(work_dir) == completed_mtimes | get_file_mtimes(
        work_dir / "hits"
    )


def test_pipeline_reuses_index_for_new_searches_and_rebuilds_when_dump_changes(
    spark, tmp_path
):
    work_dir = tmp_path / "work"

    def search_titles(term: str) -> list[str]:
        searches = create_df(spark, [(1, v.NAME, term)], "saved_searches")
        hits = search.search_from_dump(
            spark, str(tmp_path / "in"), searches, str(work_dir)
        )
        return sorted(hit.title for hit in hits.collect())

    def add_book(title: str) -> None:
        triples = [
            link_triple(f"m.{len(title)}", v.TYPE, v.BOOK),
            text(f"m.{len(title)}", v.NAME, title),
        ]
        write_file(tmp_path / "in" / title, map(dump_line, triples))

    add_book("red")
    add_book("blue")
    assert search_titles("red") == ["red"]
    index_mtimes = get_file_mtimes(work_dir / "index")
    assert search_titles("blue") == ["blue"]
    assert get_file_mtimes(work_dir / "index") == index_mtimes
    add_book("deep blue")
    assert search_titles("blue") == ["blue", "deep blue"]


def test_dictionary_search_uses_only_nonempty_entity_names_and_iri_links(
    spark, tmp_path
):
    triples = [
        text("m.1", "type.property.name", "wrong grade"),
        text("m.1", v.NAME, "Real title"),
        text("m.2", "type.property.name", "other"),
        text("m.2", v.NAME, ""),
        text("m.2", v.NAME, "First grade"),
        text("m.2", v.NAME, "A later grade"),
        *(link_triple(book_id, v.TYPE, v.BOOK) for book_id in ("m.1", "m.2")),
        link_triple("m.3", v.TYPE, v.AUTHOR),
        text("m.3", v.NAME, "Martha"),
        ("m.3", v.WORKS_WRITTEN, "m.1", v.LITERAL, None, "http://types.test/text"),
    ]
    lines = read_ordered_lines(
        spark, write_file(tmp_path / "dump", map(dump_line, triples))
    )
    matches = type_dictionary.search_dump(
        lines, str(tmp_path / "types"), "grade", "Martha"
    )
    assert collect_sorted_rows(matches) == [
        ("book_name", None, None, "m.2", "First grade", None)
    ]


def test_index_syncs_with_catalog_after_failed_update(spark, tmp_path, monkeypatch):
    graph = [
        link_triple(book_id, v.TYPE, v.BOOK) for book_id in ("m.1", "m.2", "m.3", "m.4")
    ]
    graph += [
        text("m.1", v.NAME, "kept"),
        text("m.2", v.NAME, "gone"),
        text("m.3", v.NAME, "old"),
    ]
    edits = [
        ("remove", "m.2", "gone"),
        ("add", "m.3", "revised"),
        ("add", "m.4", "new"),
    ]
    changes = [
        (1, START, START, op, *text(book_id, v.NAME, name))
        for op, book_id, name in edits
    ]
    triples = create_df(spark, graph, "triples")
    catalog_path = str(tmp_path / "catalog")
    index = index_store.IndexStore(spark, str(tmp_path / "index"))

    def refresh_and_index() -> None:
        catalog.refresh_catalog(
            triples, create_df(spark, changes, "triple_changes"), catalog_path
        )
        catalog.index_stored_catalog(spark, catalog_path, index.path)

    def get_term_origins() -> dict[str, str]:
        postings = index.open().postings().filter(f"field = '{v.NAME}'")
        return dict(postings.select("term", "origin").collect())

    catalog.store_catalog(triples, catalog_path)
    catalog.index_stored_catalog(spark, catalog_path, index.path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(index_store, "invert", None)
        refresh_and_index()
    assert get_term_origins().keys() == {"kept", "gone", "old"}

    refresh_and_index()
    updated_mtimes = get_file_mtimes(tmp_path)
    refresh_and_index()

    assert get_file_mtimes(tmp_path) == updated_mtimes
    assert get_term_origins() == {
        "kept": "kept",
        "old": "replaced",
        "revised": "replaced",
        "new": "added",
    }
    assert (v.NAME, 3, 4 / 3) in collect_sorted_rows(index.open().field_statistics())
