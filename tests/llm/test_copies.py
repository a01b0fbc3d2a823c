"""Test that duplicate rows get consecutive numbers that are stable across reads."""

from __future__ import annotations

from functools import partial

import pytest

from entityforge.llm import copies
from entityforge.plans.joins import MAX_BROADCAST_BYTES, measured
from tests.building import create_df, collect_sorted_rows

ROWS_SCHEMA = "key bigint, size bigint"


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_numbers_duplicates_consecutively_with_and_without_broadcast(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(copies, "measured", partial(measured, max_bytes=max_bytes))
    counts = {1: 500, 2: 2, 3: 1}
    keys = [key for key, count in counts.items() for _ in range(count)]
    df = create_df(spark, enumerate(keys), "id bigint, key bigint").repartition(5)
    numbered_df = copies.number_duplicates(df, "key")
    actual = numbered_df.collect()
    expected = [
        (key, copy_index)
        for key, count in counts.items()
        for copy_index in range(count)
    ]
    assert sorted((row.key, row.copy) for row in actual) == expected
    assert sorted((row.id, row.key) for row in actual) == list(enumerate(keys))
    assert sorted(numbered_df.repartition(3).collect()) == sorted(actual)


def test_duplicate_groups_below_min_size_are_not_split(spark):
    df = create_df(spark, [(1, 5), (1, 5), (2, 4), (2, 4), (3, 99)], ROWS_SCHEMA)
    numbered_df = copies.number_duplicates(df, "key", min_size=10).select("key", "copy")
    assert collect_sorted_rows(numbered_df) == [(1, 0), (1, 1), (2, 0), (2, 0), (3, 0)]
    assert copies.number_duplicates(df.limit(0), "key").isEmpty()
