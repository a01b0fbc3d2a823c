"""Sort rows into shards of equal byte size using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed from exact counts rather than a sample, so very large rows and skewed keys
cannot unbalance the shards. Each pass sums the bytes between candidate boundaries (probes) over a
narrow table of keys and sizes, then adds probes to the ranges that are still too coarse. The full
rows are shuffled once, at the end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    substr,
    unhex,
    when,
)

from entityforge.llm.columns import stash_columns, literal_array, restore_columns
from entityforge.llm.copies import number_duplicates
from entityforge.plans.scratch import materialize, scratch_scope

PART_BYTES = 64 * 2**20
# Increase the partition size rather than exceed this count, which bounds the histogram size.
MAX_PARTS = 100_000
_PROBES_PER_PASS = 2048
_MIN_LONG = -(2**63)


class _KeyRange(NamedTuple):
    """A histogram bucket between two probes: min key, max key, row count and total bytes."""

    low: int
    high: int
    n_rows: int
    n_bytes: int


class _ShardPart(NamedTuple):
    """A shard partition sorted by one task: min key, shard ID and the slot of its first row."""

    low: int
    shard: int
    first_slot: int


class _PartitionPlan(NamedTuple):
    """The ordered partitions, and whether duplicate keys prevented a required split."""

    parts: list[_ShardPart]
    is_blocked: bool


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator. Null counts as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def sort_into_shards(
    df: DataFrame,
    keys: Sequence[Column],
    size: Column,
    n_shards: int,
    tolerance: float = 0.001,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add consecutive, zero-based ``shard`` and ``slot`` columns, ordered by the integer ``keys``.

    Each splitter is within ``tolerance`` times the shard size of its target byte offset, or else
    lies between the two keys nearest to that offset. Rows with the same first key are split only
    when the tolerance requires it. The same applies to rows that tie on all keys, whose relative
    order is nondeterministic. Null keys sort first, and null or negative sizes count as 0. Some
    shards stay empty if there are too few rows or a row is larger than a shard. Empty input returns
    no rows. All columns are preserved, except that existing ``shard`` and ``slot`` are replaced.

    Each shard is sorted by multiple tasks of about ``part_bytes`` each, and the output partitions
    are in key order. ``df`` is read more than once, so keys and sizes must be deterministic.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    keyed = stash_columns(
        df, key=_encode_sort_key(keys), size=greatest(size.cast("bigint"), lit(0))
    )
    key_bytes = 8 * len(keys)
    parts, needs_tiebreaker = _plan_partitions(
        keyed, key_bytes, n_shards, tolerance, part_bytes
    )
    if needs_tiebreaker:
        unique_key = concat("key", _encode_sort_key([col("copy")]))
        keyed = number_duplicates(keyed, "key").withColumn("key", unique_key)
        key_bytes = key_bytes + 8
        parts, _ = _plan_partitions(keyed, key_bytes, n_shards, tolerance, part_bytes)

    part_id = col("part")
    row_offset = row_number().over(Window.partitionBy(part_id).orderBy("key")) - 1
    sharded = (
        keyed.withColumn(
            "part", _find_range_index([p.low for p in parts[1:]], key_bytes)
        )
        .repartitionById(len(parts), part_id)
        .withColumn("shard", literal_array([p.shard for p in parts], "int")[part_id])
        .withColumn(
            "slot",
            literal_array([p.first_slot for p in parts], "bigint")[part_id]
            + row_offset,
        )
    )
    return restore_columns(sharded, df.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names following slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _encode_sort_key(keys: Sequence[Column]) -> Column:
    """Encode the keys as one order-preserving, big-endian unsigned binary value."""
    min_long = lit(_MIN_LONG)
    unsigned = (
        coalesce(key.cast("bigint"), min_long).bitwiseXOR(min_long) for key in keys
    )
    return unhex(concat(*(lpad(F.hex(key), 16, "0") for key in unsigned)))


def _find_range_index(boundaries: Sequence[int], key_bytes: int) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    packed_boundaries = lit(
        b"".join(boundary.to_bytes(key_bytes) for boundary in boundaries)
    )
    steps = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        boundary = substr(
            packed_boundaries, (next_index - 1) * key_bytes + 1, lit(key_bytes)
        )
        can_advance = (next_index <= len(boundaries)) & (boundary <= col("key"))
        return when(can_advance, next_index).otherwise(index)

    return aggregate(literal_array(steps, "int"), lit(0), advance)


def _compute_histogram(
    sizes: DataFrame, probes: Sequence[int], key_bytes: int
) -> list[_KeyRange]:
    range_stats = sizes.groupBy(
        _find_range_index(probes, key_bytes).alias("range")
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    return sorted(
        _KeyRange(int.from_bytes(low), int.from_bytes(high), n_rows, n_bytes)
        for _, low, high, n_rows, n_bytes in range_stats.collect()
    )


def _generate_probes(key_range: _KeyRange, count: int) -> set[int]:
    """Generate evenly spaced boundaries on the first sort key that varies within the range."""
    suffix_bits = ((key_range.low ^ key_range.high).bit_length() - 1) // 64 * 64
    low = key_range.low >> suffix_bits
    high = key_range.high >> suffix_bits
    return {
        (high - (high - low) * i // (count + 1)) << suffix_bits
        for i in range(1, count + 1)
    }


def _place_splitters(
    ranges: Sequence[_KeyRange], n_shards: int, tolerance: float
) -> tuple[list[int], set[_KeyRange]]:
    """Return the index of the range after each splitter, and ranges too coarse for the tolerance."""
    byte_offsets = [0, *accumulate(r.n_bytes for r in ranges)]
    shard_bytes = byte_offsets[-1] / n_shards
    splitters = []
    coarse_ranges = set()
    for target_offset in (
        shard * shard_bytes for shard in range(1, n_shards) if ranges
    ):
        index = min(bisect_right(byte_offsets, target_offset), len(ranges)) - 1
        error, nearest = min(
            (abs(byte_offsets[i] - target_offset), i) for i in (index, index + 1)
        )
        splitters.append(nearest)
        if error > tolerance * shard_bytes:
            coarse_ranges.add(ranges[index])
    return splitters, coarse_ranges


def _plan_partitions(
    keyed: DataFrame, key_bytes: int, n_shards: int, tolerance: float, part_bytes: int
) -> _PartitionPlan:
    """Plan partitions by refining a histogram until every overly coarse range has a single key."""
    with scratch_scope(keyed.sparkSession):
        sizes = materialize(keyed.select("key", "size"))
        ranges = _compute_histogram(sizes, [], key_bytes)
        part_bytes = max(part_bytes, sum(r.n_bytes for r in ranges) // MAX_PARTS)
        while True:
            splitters, coarse_ranges = _place_splitters(ranges, n_shards, tolerance)
            coarse_ranges |= {r for r in ranges if r.n_bytes > part_bytes}
            splittable = [r for r in coarse_ranges if r.low < r.high]
            if not splittable:
                needs_tiebreaker = any(r.n_rows > 1 for r in coarse_ranges)
                return _PartitionPlan(
                    _build_shard_parts(ranges, splitters, part_bytes), needs_tiebreaker
                )
            probes_per_range = max(_PROBES_PER_PASS // len(splittable), 3)
            probes = {r.low for r in ranges}.union(
                *(_generate_probes(r, probes_per_range) for r in splittable)
            )
            ranges = _compute_histogram(sizes, sorted(probes), key_bytes)


def _build_shard_parts(
    ranges: Sequence[_KeyRange], splitters: Sequence[int], part_bytes: int
) -> list[_ShardPart]:
    parts, slot, current_bytes = [], 0, 0
    for index, (low, _, n_rows, n_bytes) in enumerate(ranges):
        shard = bisect_right(splitters, index)
        if parts and parts[-1].shard != shard:
            slot = 0
        if slot == 0 or current_bytes + n_bytes > part_bytes:
            parts.append(_ShardPart(low, shard, slot))
            current_bytes = 0
        slot = slot + n_rows
        current_bytes = current_bytes + n_bytes
    return parts or [_ShardPart(0, 0, 0)]
