"""Count hashed n-grams and join the counts back, packing thousands of n-grams into each row.

A *chunk* is one row: the sorted distinct ``ngrams`` of length ``n`` from one ``block`` of text that
fall in the hash range of one ``shard``, with their ``counts``. Each n-gram thus costs six shuffle
bytes rather than a row, frequent n-grams cause no hot keys, and a task holds about one block's
worth of n-grams.

With millions of shards, chunks would shrink to single n-grams, so each task's fan-out is capped.
Beyond that cap, n-grams reach their shard over several shuffle stages with partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, lit, sequence

from entityforge.llm.packing import (
    pack_deltas,
    pack_numbers,
    unpack_deltas,
    unpack_numbers,
)

MAX_FAN_OUT = 4096

_PIECES = "block int, shard int, n int, ngrams binary, counts binary"
_SCHEMA = pa.schema(
    dict.fromkeys(["block", "shard", "n"], pa.int32())
    | dict.fromkeys(["ngrams", "counts"], pa.binary())
)

# Yields (n, sorted distinct n-grams, counts) for each n-gram length.
NgramCountIterator = Iterator[tuple[int, np.ndarray, np.ndarray]]


class ShuffleStage(NamedTuple):
    """Chunks (``pieces``) partitioned with one ``shard`` per partition.

    There are ``n_ranges`` hash ranges. If there are more blocks than ranges, each range has several
    shards and the blocks are distributed across them.
    """

    pieces: DataFrame
    n_ranges: int
    n_shards: int


def shuffle_to_shards(
    blocks: GroupedData,
    n_blocks: int,
    count_ngrams: Callable[[pa.Table], NgramCountIterator],
    n_ranges: int,
) -> list[ShuffleStage]:
    """Partition each block's ``count_ngrams`` output in stages, up to ``n_ranges`` hash ranges."""
    stages = [
        _build_shuffle_stage(
            blocks, count_ngrams, 1, min(n_ranges, MAX_FAN_OUT), n_blocks
        )
    ]
    while (n_input_ranges := stages[-1].n_ranges) < n_ranges:
        n_output_ranges = min(n_ranges, n_input_ranges * MAX_FAN_OUT)
        stages.append(
            _build_shuffle_stage(
                stages[-1].pieces.groupBy("shard"),
                _sum_counts,
                n_input_ranges,
                n_output_ranges,
                n_blocks,
            )
        )
    return stages


def build_count_table(stages: Sequence[ShuffleStage], min_count: int) -> DataFrame:
    """Return ``(shard, n, ngrams, counts)`` for n-grams with a total of at least ``min_count``."""

    def aggregate_shard(pieces: pa.Table) -> pa.Table:
        shard, rows = pieces["shard"][0].as_py(), []
        for n, ngrams, counts in _sum_counts(pieces):
            is_frequent = counts >= min_count
            rows.append(
                (
                    None,
                    shard,
                    n,
                    pack_deltas(ngrams[is_frequent]),
                    pack_numbers(counts[is_frequent]),
                )
            )
        return _to_arrow_table(rows)

    return (
        stages[-1]
        .pieces.groupBy("shard")
        .applyInArrow(aggregate_shard, _PIECES)
        .drop("block")
    )


def join_counts(stages: Sequence[ShuffleStage], table: DataFrame) -> DataFrame:
    """Join the counts in ``table`` to each block's chunks. N-grams are implied by count order."""

    def lookup_in_table(requests: pa.Table, count_table: pa.Table) -> pa.Table:
        return _lookup_counts(requests, _sum_counts(count_table))

    def lookup_in_next_stage(requests: pa.Table, results: pa.Table) -> pa.Table:
        forwarded = _sum_counts(requests)
        return _lookup_counts(
            requests,
            ((n, ngrams, unpack_counts(results, n)) for n, ngrams, _ in forwarded),
        )

    def join_stage(
        stage: ShuffleStage, counts: DataFrame, join_key: str, lookup_fn: Callable
    ) -> DataFrame:
        copartitioned = counts.repartitionById(stage.n_shards, join_key).groupBy(
            join_key
        )
        return (
            stage.pieces.groupBy("shard")
            .cogroup(copartitioned)
            .applyInArrow(lookup_fn, _PIECES)
        )

    *earlier_stages, last_stage = stages
    shards = sequence("shard", lit(last_stage.n_shards - 1), lit(last_stage.n_ranges))
    results = join_stage(
        last_stage, table.withColumn("shard", explode(shards)), "shard", lookup_in_table
    )
    for stage in reversed(earlier_stages):
        results = join_stage(stage, results, "block", lookup_in_next_stage)
    return results


def unpack_counts(pieces: pa.Table, n: int) -> np.ndarray:
    """Unpack and downcast the counts for length ``n``, in shard order (n-gram order for one block)."""
    unpacked = map(unpack_numbers, _get_cells(pieces, n, "counts"))
    downcast = (
        counts.astype(np.min_scalar_type(~counts.max(initial=0))) for counts in unpacked
    )
    return np.concatenate([np.zeros(0, np.int8), *downcast])


def sort_and_deduplicate(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams in place and return the distinct values and a mask of first occurrences."""
    ngrams.sort()
    is_first = np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)]
    return ngrams[is_first], is_first


def _to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, r, strict=True)) for r in rows], _SCHEMA
    )


def _get_cells(pieces: pa.Table, n: int, column: str) -> list[pa.Scalar]:
    order = np.argsort(pieces["shard"].to_numpy(), kind="stable")
    return [pieces[column][i] for i in order[pieces["n"].to_numpy()[order] == n]]


def _build_shuffle_stage(
    groups: GroupedData,
    count_ngrams: Callable[[pa.Table], NgramCountIterator],
    n_input_ranges: int,
    n_ranges: int,
    n_blocks: int,
) -> ShuffleStage:
    shards_per_range = math.ceil(n_blocks / n_ranges)

    def split_into_chunks(key: tuple, rows: pa.Table) -> pa.Table:
        group_id, chunks = key[0].as_py(), []
        first_shard = group_id // n_input_ranges % shards_per_range * n_ranges
        for n, ngrams, counts in count_ngrams(rows):
            for range_id, range_slice in _split_by_hash_range(ngrams, n_ranges):
                packed = pack_deltas(ngrams[range_slice]), pack_numbers(
                    counts[range_slice]
                )
                chunks.append((group_id, first_shard + range_id, n, *packed))
        return _to_arrow_table(chunks)

    n_shards = n_ranges * shards_per_range
    shuffled = groups.applyInArrow(split_into_chunks, _PIECES).repartitionById(
        n_shards, "shard"
    )
    return ShuffleStage(shuffled, n_ranges, n_shards)


def _split_by_hash_range(
    ngrams: np.ndarray, n_ranges: int
) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty equal-width hash range and its slice of the sorted n-grams."""
    start = 0
    while start < len(ngrams):
        range_id = int(ngrams[start]) * n_ranges >> 64
        max_hash = (((range_id + 1) << 64) - 1) // n_ranges
        end = np.searchsorted(ngrams, np.uint64(max_hash), side="right")
        yield range_id, slice(start, end)
        start = end


def _sum_counts(pieces: pa.Table) -> NgramCountIterator:
    def sum_for_length(n: int) -> tuple[int, np.ndarray, np.ndarray]:
        ngrams = np.concatenate(
            [unpack_deltas(cell) for cell in _get_cells(pieces, n, "ngrams")]
        )
        counts = unpack_counts(pieces, n)[np.argsort(ngrams)]
        ngrams, is_first = sort_and_deduplicate(ngrams)
        return (
            n,
            ngrams,
            np.add.reduceat(counts, np.flatnonzero(is_first), dtype=np.int64),
        )

    return map(sum_for_length, sorted(pieces["n"].unique().to_pylist(), reverse=True))


def _lookup_counts(requests: pa.Table, ngram_counts: NgramCountIterator) -> pa.Table:
    """Look up the count of each n-gram in the requested chunks, defaulting to 0."""
    lookup_tables = {
        n: (ngrams, counts) for n, ngrams, counts in ngram_counts if len(ngrams)
    }
    results = []
    key_columns = (requests[name].to_pylist() for name in ("block", "shard", "n"))
    for block, shard, n, cell in zip(*key_columns, requests["ngrams"], strict=True):
        ngrams, counts = lookup_tables.get(
            n, (np.zeros(1, np.uint64), np.zeros(1, np.int64))
        )
        lookup_keys = unpack_deltas(cell)
        indices = np.searchsorted(ngrams[:-1], lookup_keys)
        totals = np.where(ngrams[indices] == lookup_keys, counts[indices], 0).astype(
            np.int64
        )
        results.append((block, shard, n, None, pack_numbers(totals)))
    return _to_arrow_table(results)
