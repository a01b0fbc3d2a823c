"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, lit, sequence

from entityforge import vocabulary as v
from entityforge.jobs import indexing
from entityforge.operators import graph, keyword_search, suggestions, word_scores
from entityforge.operators.catalog import build_book_records
from entityforge.operators.dump import parse_lines
from entityforge.operators.index import ValueIndex, build_document_postings
from entityforge.operators.keyword_search import best_hits
from entityforge.operators.query_strings import execute_query_strings
from entityforge.plans.checksums import checksum
from entityforge.plans.joins import measured, skew_join
from entityforge.plans.ranking import number_within_groups
from entityforge.plans.scratch import materialize, scratch_scope, get_shared_folder
from entityforge.queries.indexing import build_field_index_store, term_statistics
from entityforge.queries.search import search_ranked
from entityforge.sources import index_store, store
from entityforge.sources.record_files import read_record_lines
from entityforge.sources.tables import load_table
from tests.building import (
    create_df,
    create_index,
    link_triple,
    record,
    collect_sorted_rows,
    text,
    write_file,
)

# These settings make Spark plan a few thousand rows like a table too large to broadcast.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(capsys, settings):
    """Provide a helper that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings, final_plan):
    settings(LARGE_INPUT_CONFIG)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) value"
    )
    counts = df.groupBy("key").count()

    def aggregate_by_key(joined: DataFrame) -> DataFrame:
        return joined.groupBy("key").agg(F.max("value"), F.max("count"))

    assert "skew=true" not in final_plan(aggregate_by_key(df.join(counts, "key")))
    assert "skew=true" in final_plan(aggregate_by_key(skew_join(df, counts, "key")))


def test_catalog_build_splits_skewed_genre_partition(spark, settings, final_plan):
    settings(LARGE_INPUT_CONFIG)
    books = spark.range(20_000).selectExpr(
        "md5(string(id))",
        f"stack(2, '{v.TYPE}', '{v.BOOK}', '{v.BOOK_GENRE}', if(id % 3 = 0, 'm.hot', string(id)))",
        *("'iri'", "string(NULL)", "string(NULL) AS datatype"),
    )
    genre_triples = [
        link_triple("m.hot", v.TYPE, v.GENRE),
        text("m.hot", v.NAME, "Tales"),
    ]
    genre = create_df(spark, genre_triples, "triples")
    plan = final_plan(build_book_records(materialize(genre.union(books))))
    assert any(
        "skew=true" in line and "LeftOuter" in line for line in plan.splitlines()
    )
    assert f"EqualTo(predicate,{v.TYPE})" in plan


def test_exploded_join_side_is_broadcast_only_below_size_limit(spark, final_plan):
    exploded = spark.range(10).select(explode(sequence("id", lit(999))).alias("id"))
    for max_bytes, strategy in ((10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")):
        joined = skew_join(spark.range(5), measured(exploded, max_bytes), "id")
        assert strategy in final_plan(joined)


def test_row_numbering_spans_partitions_for_large_group(spark, settings):
    settings(LARGE_INPUT_CONFIG)
    df = spark.range(9000).selectExpr("if(id < 8000, 0, 1) AS key", "id").repartition(3)
    numbered = number_within_groups(df, ["key"], ["id"])
    correct_rows = numbered.filter(
        "place = id - 8000 * key AND group_size = 8000 - 7000 * key"
    )
    assert correct_rows.count() == 9000


def test_parsing_and_indexing_avoid_shuffles_and_python_udfs(
    spark, odd_dir, final_plan
):
    for df in (
        parse_lines(load_table(spark, odd_dir, "dump_lines")),
        build_document_postings(load_table(spark, odd_dir, "documents")),
    ):
        plan = final_plan(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_search_pushes_down_term_filter_and_limits_before_shuffle(
    spark, odd_dir, final_plan
):
    index = build_field_index_store(spark, odd_dir).open()
    query_terms = create_df(spark, [(v.NAME, "grade")], "field string, term string")
    assert "EqualTo(term,grade)" in final_plan(index.postings_of(query_terms))
    plan = final_plan(best_hits(index, load_table(spark, odd_dir, "saved_searches")))
    assert "row_number(), 50, Partial" in plan


@pytest.fixture
def written_plans(monkeypatch, capsys, settings):
    """Provide a helper that runs a job and returns the plans of all its Parquet writes."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    def capture_plans(job) -> str:
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            job()
        return capsys.readouterr().out

    return capture_plans


def test_ranking_scans_text_once_and_skips_it_with_stored_index(
    spark, samples, written_plans
):
    data_dir = str(samples / "sf0.001")
    derived_plans = written_plans(lambda: materialize(search_ranked(spark, data_dir)))
    assert derived_plans.count("/field_values.parquet") == 1

    index = build_field_index_store(spark, data_dir)
    searches = load_table(spark, data_dir, "saved_searches")
    stored_plans = written_plans(lambda: materialize(best_hits(index.open(), searches)))
    assert "/statistics/" in stored_plans and "/passages/" not in stored_plans


def test_record_files_are_read_once(spark, tmp_path, monkeypatch):
    file = Path(
        write_file(tmp_path / "in", [f"1\t{record('m.1', 'title')}", "made-up damage"])
    )

    def materialize_and_delete_source(df: DataFrame) -> DataFrame:
        staged = materialize(df)
        file.unlink()
        return staged

    monkeypatch.setattr(indexing, "materialize", materialize_and_delete_source)
    lines = read_record_lines(spark, str(file), numbered=True)
    assert indexing.rebuild_index(lines, str(tmp_path / "index")).count == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_pagerank_does_not_reshuffle_cached_edges(spark, settings, written_plans):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = spark.range(200).selectExpr("id AS source", "id * 7 % 50 AS target")
    plans = written_plans(lambda: graph.pagerank(edges, iterations=2))
    assert len(re.findall(r"Join .*LeftOuter.*\n.*InMemoryTableScan", plans)) == 2


def test_pagerank_propagates_hub_rank_across_all_edge_slices(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 7)
    star_edges = graph.symmetrize_edges(
        spark.range(1, 100).selectExpr("0L AS source", "id AS target")
    )
    hub_rank = leaf_rank = 0.01
    for _ in range(3):
        hub_rank, leaf_rank = (
            0.0015 + 0.85 * 99 * leaf_rank,
            0.0015 + 0.85 * hub_rank / 99,
        )
    ranks = dict(
        graph.pagerank(star_edges, iterations=3).select("node", "rank").collect()
    )
    assert ranks == pytest.approx(
        {0: hub_rank} | dict.fromkeys(range(1, 100), leaf_rank)
    )


@pytest.fixture
def seldom_together(spark):
    """Build an index where ``red`` and ``fox`` are frequent but co-occur in only one book."""
    texts = {
        f"{word}{n}": word + " pad" * (n % 4)
        for word in ("red", "fox")
        for n in range(40)
    }
    return create_index(spark, title=texts | {"both": "red fox"})


def test_phrase_prefilter_prunes_books_missing_a_term(
    spark, seldom_together, monkeypatch
):
    monkeypatch.setattr(keyword_search, "SCREEN_ABOVE", 0)
    searches = create_df(
        spark, [(n, "title", '"red fox"') for n in range(3)], "saved_searches"
    )
    query_terms, postings = keyword_search.fetch_postings(
        seldom_together, searches, weighted=False
    )
    candidates = keyword_search.find_phrase_candidates(query_terms, postings)
    assert collect_sorted_rows(candidates.select("book_id")) == [("both",)] * 6


def test_maxscore_upper_bound_excludes_absent_terms(
    spark, seldom_together, monkeypatch
):
    searches = create_df(spark, [(1, "title", "red fox")], "saved_searches")
    query_terms, postings = keyword_search.fetch_postings(
        seldom_together, searches, weighted=True
    )
    original_group_by = type(query_terms).groupBy
    row_counts = []

    def count_and_group(df: DataFrame, *keys: str):
        if {"search_id", "book_id"} <= set(keys):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(query_terms), "groupBy", count_and_group)
    assert word_scores.score_with_maxscore(query_terms, postings, limit=5).count() == 21
    assert row_counts == [22]


def test_term_positions_continue_across_passages_and_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    values = [
        ("a", "f", 0, "é b é"),
        ("a", "f", 1, "b"),
        ("a", "g", 0, "b"),
        ("c", "f", 0, None),
    ]
    index = ValueIndex(create_df(spark, values, "field_values"), passage_size=1)
    assert collect_sorted_rows(index.postings()) == [
        ("f", "b", "a", 2, [1, 3], 4),
        ("f", "é", "a", 2, [0, 2], 4),
        ("g", "b", "a", 1, [0], 1),
    ]


def groups_by_posting(plan: str) -> bool:
    return any(
        "book_id" in keys and "term#" in keys
        for keys in re.findall(r"keys=\[.*?\]", plan)
    )


def test_spelling_suggestions_do_not_group_by_posting(
    spark, seldom_together, written_plans
):
    search_log = create_df(
        spark, [(1, "title", "rex")], "request_id int, field string, query_text string"
    )
    plans = written_plans(
        lambda: suggestions.suggest_corrections(seldom_together, search_log)
    )
    assert "sum(tf" in plans
    assert not groups_by_posting(plans)


@pytest.mark.parametrize("passage_size", [1, 10])
def test_document_frequency_counts_each_book_once_across_passages(spark, passage_size):
    values = [
        ("a", "f", 0, "x y x"),
        ("a", "f", 1, "x"),
        ("b", "f", 0, "X x"),
        ("c", "f", 0, None),
    ]
    index = ValueIndex(create_df(spark, values * 2, "field_values"), passage_size)
    assert collect_sorted_rows(index.dictionary()) == [
        ("f", "x", 2, 5),
        ("f", "y", 1, 1),
    ]


def test_term_statistics_do_not_group_by_posting(spark, tmp_path, final_plan):
    values = create_df(
        spark, [("a", "f", 0, "x y x"), ("b", "f", 0, "x")], "field_values"
    )
    values.write.parquet(str(tmp_path / "field_values.parquet"))
    assert not groups_by_posting(final_plan(term_statistics(spark, str(tmp_path))))


@pytest.mark.parametrize("n_books", [400, 1200])
def test_term_statistics_limit_values_aggregated_per_task(
    spark, tmp_path, monkeypatch, final_plan, n_books
):
    monkeypatch.setattr(
        "entityforge.operators.index.VALUES_PER_TASK", 100, raising=False
    )
    values = [(f"m.{n}", "f", 0, "x y x") for n in range(n_books)] * 2
    create_df(spark, values, "field_values").write.parquet(
        str(tmp_path / "field_values.parquet")
    )
    statistics = term_statistics(spark, str(tmp_path))
    partition_counts = re.findall(
        r"hashpartitioning\(book_id[^)]* (\d+)\)", final_plan(statistics)
    )
    assert partition_counts.count(str(len(values) // 100)) == 2
    assert collect_sorted_rows(statistics.drop("idf")) == [
        ("f", "x", n_books, 2 * n_books, n_books, 3.0),
        ("f", "y", n_books, n_books, n_books, 3.0),
    ]


def test_query_group_evaluation_repartitions_by_search_and_book(
    spark, seldom_together, written_plans
):
    searches = create_df(
        spark, [(1, "title", 'pad (+red -"red fox"~1)')], "saved_searches"
    )
    plans = written_plans(lambda: execute_query_strings(seldom_together, searches))
    assert re.search(
        r"hashpartitioning\(search_id\S+ book_id\S+ \d+\), REPARTITION_BY_NUM", plans
    )


def measure_max_postings_per_file(spark, base_dir: Path, update_fn) -> int:
    """Add 200 books to an index with ``update_fn`` and return the maximum postings per file."""
    index = index_store.IndexStore(spark, str(base_dir / "index"))
    index.rebuild(create_index(spark, title={"first": "word"}))
    title = " ".join(f"word{n}" for n in range(18))
    lines = [(n, "file", record(f"m.{n}", title)) for n in range(200)]
    update_fn(create_df(spark, lines, "record_lines"), index.path)
    files = [
        file for file in index.open().postings().inputFiles() if "/postings/" in file
    ]
    rows_per_file = dict(
        spark.read.parquet(*files).groupBy(input_file_name()).count().collect()
    )
    assert sum(rows_per_file.values()) == 4001
    return max(rows_per_file.values())


def test_append_limits_postings_sorted_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_store, "TERMS_PER_TASK", 300)
    assert (
        measure_max_postings_per_file(spark, tmp_path, indexing.append_records) <= 600
    )


def test_upsert_limits_postings_sorted_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_store, "TERMS_PER_TASK", 300)
    assert (
        measure_max_postings_per_file(spark, tmp_path, indexing.upsert_records) <= 600
    )


def test_replaced_postings_are_filtered_without_sorting_index(
    spark, tmp_path, settings, monkeypatch, final_plan
):
    index = index_store.IndexStore(spark, str(tmp_path / "index"))
    index.rebuild(create_index(spark, **{v.NAME: {"m.1": "old", "m.2": "other"}}))
    updates = create_df(spark, [(1, "file", record("m.1", "new"))], "record_lines")
    indexing.upsert_records(updates, index.path)

    def check_titles_and_get_plan() -> str:
        titles = (
            index.open()
            .postings()
            .filter(col("field") == v.NAME)
            .select("term", "origin")
        )
        assert collect_sorted_rows(titles) == [("new", "replaced"), ("other", "kept")]
        return final_plan(titles)

    assert "BroadcastHashJoin" in check_titles_and_get_plan()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Sort" not in check_titles_and_get_plan()
    monkeypatch.setattr("entityforge.plans.joins.MAX_HASHED_BYTES", 1)
    assert "SortMergeJoin" in check_titles_and_get_plan()


def test_compaction_limits_postings_sorted_per_task(spark, tmp_path, monkeypatch):
    def upsert_and_compact(lines: DataFrame, path: str) -> None:
        indexing.upsert_records(lines, path)
        indexing.compact_index(spark, path)

    monkeypatch.setattr(store, "ROWS_PER_SORT", 300)
    assert measure_max_postings_per_file(spark, tmp_path, upsert_and_compact) <= 600


def test_checksum_detects_values_moved_between_columns(spark):
    rows = [
        ("x", None, [1], [2]),
        (None, "x", [1], [2]),
        ("x", None, [1, 2], []),
        ("x", None, [1, None], [2]),
    ]
    schema = "a string, b string, c array<int>, d array<int>"
    assert len({checksum(create_df(spark, [row], schema)) for row in rows}) == len(rows)


def test_sort_merge_join_on_string_keys_sorts_by_hash_first(
    spark, settings, final_plan
):
    settings(LARGE_INPUT_CONFIG)
    df = spark.range(100).selectExpr("concat('a.long.shared.start.', id) AS key")
    joined = skew_join(df.withColumn("a", lit(1)), df.withColumn("b", lit(2)), "key")
    assert joined.columns == ["key", "a", "b"]
    assert "SortMergeJoin [_route" in final_plan(joined)
