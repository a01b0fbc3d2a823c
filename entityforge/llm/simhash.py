"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pigeonhole blocking.

Two fingerprints that differ in at most ``k`` bits match on at least one of any ``k + 1`` disjoint
bit blocks. Candidate pairs are found by joining on these blocks, then verified by Hamming distance.
Oversized buckets are recursively split into ``k + 1`` blocks on the bits that still vary. This
loses no matches and avoids quadratic cost on large corpora and large near-duplicate clusters.
Identical fingerprints are deduplicated before the join.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from entityforge.llm.columns import stash_columns, document_key, restore_columns
from entityforge.llm.words import iter_utf8_values
from entityforge.operators.graph import connected_components
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize

SEED = 42
MAX_BUCKET_SIZE = 512
_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text shorter than a shingle forms one shingle, and null or blank text returns zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(t, shingle_words) for t in iter_utf8_values(texts)],
            pa.int64(),
        )

    return arrow_udf(compute, "bigint")(text)


def _build_block_masks(varying_mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``varying_mask`` round-robin across disjoint masks."""
    bits = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _split_buckets(
    members: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign each member to one new bucket per block. Oversized buckets get new ``blocks`` masks."""
    simhash = col("fingerprint")
    bucketed = members.select("*", posexplode("blocks").alias("place", "block")).select(
        simhash,
        xxhash64("bucket", "place", simhash.bitwiseAND(col("block"))).alias("bucket"),
        concat("passed", F.slice("blocks", 1, col("place"))).alias("passed"),
    )
    varying_mask = col("varying")
    needs_split = (col("size") > max_bucket_size) & (
        bit_count(varying_mask) > max_distance
    )
    candidate_buckets = (
        bucketed.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            bit_or(simhash).bitwiseXOR(bit_and(simhash)).alias("varying"),
        )
        .filter("size > 1")
        .select(
            "bucket",
            when(needs_split, _build_block_masks(varying_mask, max_distance + 1)).alias(
                "blocks"
            ),
        )
    )
    return materialize(skew_join(bucketed, candidate_buckets.hint("merge"), "bucket"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs of distinct fingerprints within a Hamming distance of ``max_distance``.

    Returns one ``(source, target, distance)`` row per pair. Buckets larger than ``max_bucket_size``
    are split again; this setting does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    n_blocks = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("bucket", lit(0))
        .withColumn("passed", array().cast("array<bigint>"))
        .withColumn("blocks", lit(np.array(masks, np.uint64).view(np.int64)))
    )
    joinable = []
    while not joinable or not members.isEmpty():
        bucketed = _split_buckets(members, max_distance, max_bucket_size)
        joinable.append(bucketed.filter("blocks IS NULL"))
        members = bucketed.filter("blocks IS NOT NULL")

    buckets = union_all(joinable)
    sources = buckets.select("bucket", "passed", col("fingerprint").alias("source"))
    targets = buckets.select("bucket", col("fingerprint").alias("target"))
    diff_bits = col("source").bitwiseXOR(col("target"))
    is_first_shared_block = forall(
        "passed", lambda block: diff_bits.bitwiseAND(block) != 0
    )
    return (
        sources.join(targets, "bucket")
        .withColumn("distance", bit_count(diff_bits))
        .filter((col("source") < col("target")) & (col("distance") <= max_distance))
        .filter(is_first_shared_block)
        .select("source", "target", "distance")
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(key, fingerprint, leader)`` for each row.

    ``leader`` is the smallest key in the row's connected component, with null IDs sorted last.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(document_key().alias("key"), simhash))
    edges = materialize(
        find_near_duplicate_pairs(fingerprints, max_distance).select("source", "target")
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    components = connected_components(nodes, edges).select(
        col("node").alias("fingerprint"), "component"
    )
    fingerprints = skew_join(fingerprints, components, "fingerprint", "left")
    fingerprints = materialize(
        fingerprints.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("leader")
    return skew_join(
        fingerprints, fingerprints.groupBy("component").agg(min_key), "component"
    ).drop("component")


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    ``component_id`` is the smallest ID in the row's connected component. Rows with a null ID are
    matched like any other, and ``component_id`` is null only if all IDs in the component are null.
    Null and blank texts have fingerprint zero, so they share a component. Tied bits resolve to 0.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_representatives(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, from each of the ``near_duplicate_components``."""
    representatives = _assign_representatives(
        documents, shingle_words, max_distance
    ).filter("key = leader")
    deduplicated = top_per_group(
        stash_columns(documents, key=document_key()), ["key"], ["key"], 1, "copy"
    )
    return restore_columns(
        deduplicated.join(representatives.select("key").distinct(), "key"),
        documents.columns,
    )
