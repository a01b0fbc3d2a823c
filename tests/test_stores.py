"""Tests for commits, merges and restarts in the table, triple and index stores."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from entityforge import vocabulary as v
from entityforge.jobs import indexing
from entityforge.jobs.dump import merge_changes
from entityforge.operators.records import books_from_records
from entityforge.sources import index_store
from entityforge.sources.index_store import IndexStore
from entityforge.sources.store import Store
from entityforge.sources.triple_store import TripleStore
from tests.building import (
    get_file_mtimes,
    create_df,
    link_triple,
    record,
    collect_sorted_rows,
    text,
    write_file,
)
from tests.odd_tables import START

KEY_VALUE_SCHEMA = "key string, value int"


def upsert(store: Store, rows: list[tuple]) -> None:
    with store.commit() as commit:
        commit.upsert("pairs", create_df(store.spark, rows, KEY_VALUE_SCHEMA), ["key"])


def collect_title_postings(store: IndexStore) -> list[tuple]:
    postings = store.open().postings()
    return collect_sorted_rows(
        postings.filter(postings.field == v.NAME).select("book_id", "term")
    )


def batch(spark, *records: tuple[int, str, str]):
    lines = [
        (record_number, "file", record(book_id, title))
        for record_number, book_id, title in records
    ]
    return create_df(spark, [*lines, (99, "file", "made-up damage")], "record_lines")


def test_upserts_supersede_older_rows_and_compaction_preserves_data(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert(store, [("a", 1), ("b", 1), (None, 1)])
    initial_df = store.read("pairs")
    upsert(store, [("a", 2), (None, 2)])
    upsert(store, [("a", 3)])

    expected = [("a", 3), ("b", 1), (None, 2)]
    assert collect_sorted_rows(store.read("pairs")) == expected
    assert all(path.endswith(".json") for path in store.unused_paths())
    store.compact()
    assert collect_sorted_rows(store.read("pairs")) == expected
    assert [len(batches) for batches in store.snapshot().batches.values()] == [1]
    assert sum("/batch=" in path for path in store.unused_paths()) == 5
    assert collect_sorted_rows(initial_df) == [("a", 1), ("b", 1), (None, 1)]


def test_compact_recent_bounds_batch_count_and_preserves_base_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    expected = dict.fromkeys("abcdefgh", -1)
    upsert(store, list(expected.items()))
    (base_batch,) = store.snapshot().batches["pairs"]
    for value, key in enumerate("abacdaeba"):
        expected[key] = value
        upsert(store, [(key, value)])
        store.compact_recent(fan_in=3)
        assert collect_sorted_rows(store.read("pairs")) == sorted(expected.items())
    batches = store.snapshot().batches["pairs"]
    assert batches[0] == base_batch and len(batches) <= 4


def test_later_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit() as commit:
        commit.append("pairs", create_df(spark, [("slow", 1)], KEY_VALUE_SCHEMA))
        upsert(store, [("fast", 1)])
    assert collect_sorted_rows(store.read("pairs")) == [("fast", 1)]


def test_stale_changes_and_reloads_do_not_restore_removed_triple(spark, tmp_path):
    retained = link_triple("m.1", v.BOOK_GENRE, "m.2")
    removed = text("m.1", v.NAME, "Old")
    store = TripleStore(spark, str(tmp_path / "graph"))
    store.load(create_df(spark, [retained, removed], "triples"))
    changes = [
        (1, START, START, "remove", *removed),
        (2, START, START, "delete", *retained),
    ]
    assert (
        merge_changes(create_df(spark, changes, "triple_changes"), store.path).count
        == 1
    )
    mtimes_before = get_file_mtimes(tmp_path / "graph")

    stale_change = (9, START - timedelta(days=1), START, "add", *removed)
    store.merge(create_df(spark, [*changes, stale_change], "triple_changes"))
    store.load(create_df(spark, [retained, removed], "triples"))

    assert get_file_mtimes(tmp_path / "graph") == mtimes_before
    assert (
        collect_sorted_rows(store.triples())
        == collect_sorted_rows(store.triples("book"))
        == [(*retained, None)]
    )


def test_append_preserves_existing_books_and_files(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"))
    indexing.rebuild_index(batch(spark, (1, "m.1", "old")), store.path)
    mtimes_before = get_file_mtimes(tmp_path / "index")
    lines_df = batch(spark, (2, "m.1", "revised"), (3, "m.2", "new"))

    assert indexing.append_records(lines_df, store.path).count == 1
    mtimes_after_append = get_file_mtimes(tmp_path / "index")
    indexing.append_records(lines_df, store.path)

    assert collect_title_postings(store) == [("m.1", "old"), ("m.2", "new")]
    assert (
        mtimes_before.items()
        < mtimes_after_append.items()
        == get_file_mtimes(tmp_path / "index").items()
    )


def test_upsert_is_atomic_and_ignores_stale_versions(spark, tmp_path, monkeypatch):
    store = IndexStore(spark, str(tmp_path / "index"))
    indexing.rebuild_index(
        batch(spark, (1, "m.1", "old old"), (5, "m.2", "current")), store.path
    )
    lines_df = batch(
        spark, (2, "m.1", "revised"), (3, "m.2", "stale"), (4, "m.3", "new")
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(index_store, "invert", None)
        indexing.upsert_records(lines_df, store.path)
    assert collect_title_postings(store) == [("m.1", "old"), ("m.2", "current")]

    indexing.upsert_records(lines_df, store.path)
    mtimes_after_upsert = get_file_mtimes(tmp_path / "index")
    indexing.upsert_records(lines_df, store.path)
    assert get_file_mtimes(tmp_path / "index") == mtimes_after_upsert
    store.compact()

    index = store.open()
    assert collect_title_postings(store) == [
        ("m.1", "revised"),
        ("m.2", "current"),
        ("m.3", "new"),
    ]
    expected_versions = [
        ("m.1", 2, "replaced"),
        ("m.2", 5, "kept"),
        ("m.3", 4, "added"),
    ]
    assert collect_sorted_rows(index.versions()) == expected_versions
    assert (v.NAME, 3, 1.0) in collect_sorted_rows(index.field_statistics())
    names_df = index.with_stored_fields(index.books(), {"names": v.NAME})
    assert collect_sorted_rows(names_df)[0] == ("m.1", ["revised"])


def test_file_indexing_is_resumable_and_idempotent(spark, tmp_path):
    write_file(
        tmp_path / "in" / "part-0", [record("m.2", "kept"), record("m.1", "first")]
    )
    write_file(tmp_path / "in" / "part-1 [x]", [record("m.1", "second")])
    write_file(tmp_path / "in" / "part-2", ["made-up damage"])
    write_file(tmp_path / "in" / "other", [record("m.3", "unmatched")])
    (tmp_path / "index").mkdir()
    store = IndexStore(spark, str(tmp_path / "index"))

    def run_indexing(**limits) -> int:
        return indexing.index_record_files(
            spark, f"{tmp_path}/in/part-*", store.path, **limits
        )

    def get_indexed_files() -> list[str]:
        return [
            path.rpartition("/")[2]
            for (path,) in collect_sorted_rows(store.read(index_store.FILES))
        ]

    assert (run_indexing(max_files=1), get_indexed_files()) == (1, ["part-0"])
    assert (run_indexing(files_per_commit=1), get_indexed_files()) == (
        2,
        ["part-0", "part-1 [x]", "part-2"],
    )
    mtimes_after_indexing = get_file_mtimes(tmp_path)
    assert run_indexing() == 0
    assert get_file_mtimes(tmp_path) == mtimes_after_indexing
    assert collect_title_postings(store) == [("m.1", "second"), ("m.2", "kept")]


def test_field_statistics_are_exact_after_rebuild_append_and_upsert(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"))

    def get_title_stats() -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_rows(store.open().field_statistics())
            if row[0] == v.NAME
        ]

    indexing.rebuild_index(
        batch(spark, (1, "m.1", "a b c"), (2, "m.2", "a")), store.path
    )
    assert get_title_stats() == [(2, 2.0)]
    indexing.append_records(
        batch(spark, (3, "m.2", "no"), (4, "m.3", "a b c d e")), store.path
    )
    assert get_title_stats() == [(3, 3.0)]
    indexing.upsert_records(
        batch(spark, (5, "m.1", "..."), (0, "m.3", "stale")), store.path
    )
    assert get_title_stats() == [(2, 3.0)]
    indexing.upsert_records(batch(spark, (6, "m.2", ""), (7, "m.3", "")), store.path)
    assert get_title_stats() == []


def test_index_compaction_verifies_checksums_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store = IndexStore(spark, str(tmp_path / "index"))
    indexing.rebuild_index(
        batch(spark, (1, "m.1", "old"), (2, "m.2", "kept")), store.path
    )
    indexing.upsert_records(batch(spark, (3, "m.1", "new")), store.path)
    snapshot_before = store.snapshot()
    postings = collect_sorted_rows(store.open().postings())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="would change"):
        patch.setattr(indexing, "checksum", lambda df: object())
        indexing.compact_index(spark, store.path)
    assert store.snapshot() == snapshot_before

    indexing.compact_index(spark, store.path)
    mtimes_after_compaction = get_file_mtimes(tmp_path)
    indexing.compact_index(spark, store.path)

    assert get_file_mtimes(tmp_path) == mtimes_after_compaction
    assert collect_sorted_rows(store.open().postings()) == postings
    batch_counts = {
        table: len(batches) for table, batches in store.snapshot().batches.items()
    }
    assert batch_counts == {"passages": 1, "postings": 1, "statistics": 1}


def corrupt_other_buckets(store: Store, table: str, keys_df) -> int:
    """Corrupt every Parquet file outside the first key's bucket and return the file count."""
    (bucket,) = keys_df.select(store.snapshot().layout(table).bucket()).first()
    files = Path(store.path, table).rglob("*.parquet")
    other_files = [file for file in files if file.parent.name != f"bucket={bucket}"]
    for file in other_files:
        file.write_text("made-up damage")
    return len(other_files)


def test_single_book_upsert_reads_only_matching_bucket(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"), n_buckets=8)
    store.upsert(
        books_from_records(batch(spark, *((n, f"m.{n}", "old") for n in range(60))))
    )
    revised_df = books_from_records(batch(spark, (60, "m.7", "revised")))
    assert corrupt_other_buckets(store, index_store.PASSAGES, revised_df) == 7

    store.upsert(revised_df)

    assert [
        term for book_id, term in collect_title_postings(store) if book_id == "m.7"
    ] == ["revised"]
    names_df = store.open().with_stored_fields(
        revised_df.select("book_id"), {"names": v.NAME}
    )
    assert collect_sorted_rows(names_df) == [("m.7", ["revised"])]


def test_single_triple_merge_reads_only_matching_bucket(spark, tmp_path):
    store = TripleStore(spark, str(tmp_path / "graph"), n_buckets=8)
    store.load(
        create_df(spark, [text(f"m.{n}", v.NAME, "Old") for n in range(60)], "triples")
    )
    removal = (1, START, START, "remove", *text("m.7", v.NAME, "Old"))
    change_df = create_df(spark, [removal], "triple_changes")
    assert corrupt_other_buckets(store, "triples", change_df) == 7

    store.merge(change_df)

    tombstones_df = store.read_near("triples", change_df).filter("NOT is_present")
    assert collect_sorted_rows(tombstones_df.select("subject")) == [("m.7",)]
