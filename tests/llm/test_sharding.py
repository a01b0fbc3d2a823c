"""Tests that histogram sort produces ordered shards with contiguous slots and balanced byte sizes."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from entityforge.llm.sharding import sort_into_shards, text_size, write_shards
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    with_clashing_columns,
)


def collect_ordered_shards(sharded_df) -> list[list]:
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one hot key, other keys cluster near zero, and sizes vary widely."""
    key_expr = "if(id % 3 = 0, 7, shiftright(xxhash64(id), int(id % 60))) AS key"
    return spark.range(6000).selectExpr(
        "id", key_expr, "if(id % 500 = 0, 3000, id % 17) AS bytes"
    )


@pytest.mark.parametrize(("tolerance", "part_bytes"), [(0, 10**9), (0.02, 2000)])
def test_shard_boundaries_are_within_tolerance_or_nearest_possible(
    skewed, tolerance, part_bytes
):
    sort_keys = [col("key"), col("id")]
    shards = collect_ordered_shards(
        sort_into_shards(skewed, sort_keys, col("bytes"), 7, tolerance, part_bytes)
    )
    rows = [row for shard in shards for row in shard]
    assert [row[:3] for row in rows] == sorted(
        skewed.collect(), key=lambda r: (r.key, r.id)
    )

    cumulative_bytes = list(accumulate(row.bytes for row in rows))
    target_bytes = cumulative_bytes[-1] / 7
    for i, boundary in enumerate(
        accumulate(sum(r.bytes for r in shard) for shard in shards), 1
    ):
        min_error = min(abs(offset - i * target_bytes) for offset in cumulative_bytes)
        assert abs(boundary - i * target_bytes) <= max(
            min_error, tolerance * target_bytes
        )


def test_rows_with_same_leading_key_share_a_shard_when_tolerance_allows(spark):
    df = spark.range(4000).selectExpr("id", "xxhash64(id % 401) AS key")
    sharded_df = sort_into_shards(
        df, [col("key"), col("id")], lit(1), 8, tolerance=0.02
    )
    assert sharded_df.select("key", "shard").distinct().count() == 401


def test_rows_are_shuffled_once_and_written_in_slot_order(skewed, tmp_path, capsys):
    sharded_df = sort_into_shards(
        skewed, [col("id")], col("bytes"), 3, part_bytes=10_000
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert len(files) > 3
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == list(range(6000))


def test_handles_nulls_duplicates_oversized_text_and_conflicting_columns(spark):
    docs = [(None, None), (1, "é"), (1, "é"), (2, ""), (3, "x" * 3_000_000)]
    docs = with_clashing_columns(create_df(spark, docs, DOCUMENTS_SCHEMA)).withColumn(
        "Shard", lit("old")
    )
    sharded_df = sort_into_shards(docs, [col("doc_id")], text_size(), 8, tolerance=0)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "shard",
        "slot",
    ]
    assert set(
        collect_sorted_rows(sharded_df.drop("doc_id", "text", "shard", "slot"))
    ) == {tuple(CONFLICTING_COLUMN_NAMES)}
    assert [
        [row.doc_id for row in shard] for shard in collect_ordered_shards(sharded_df)
    ] == [[None, 1, 1, 2], [3]]


def test_handles_empty_input_and_null_sizes(skewed):
    assert sort_into_shards(skewed.limit(0), [col("id")], col("bytes"), 8).isEmpty()
    (shard,) = collect_ordered_shards(
        sort_into_shards(skewed, [col("id")], lit(None), 8)
    )
    assert len(shard) == 6000


def test_heavily_duplicated_row_is_spread_across_shards_and_partitions(spark):
    df = spark.range(2400).selectExpr("if(id % 3 = 0, 1000, id) AS key")
    sharded_df = sort_into_shards(
        df, [col("key")], lit(1), 8, tolerance=0, part_bytes=100
    )
    shards = collect_ordered_shards(sharded_df.withColumn("task", spark_partition_id()))
    sharded_rows = [row for shard in shards for row in shard]
    assert [len(shard) for shard in shards] == [300] * 8
    assert [row.key for row in sharded_rows] == sorted(row.key for row in df.collect())
    assert max(Counter(row.task for row in sharded_rows).values()) <= 100
