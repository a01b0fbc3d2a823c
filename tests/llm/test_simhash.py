"""Tests that SimHash fingerprints, near-duplicate pairs and components match a brute-force reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from entityforge.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def simhash(text: str | None, shingle_size: int) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    start_indices = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_size]) for start in start_indices
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


@pytest.mark.parametrize(("length", "max_distance"), [(3, 2), (1, 4)])
def test_connected_components_include_transitive_near_duplicates(
    spark, length, max_distance
):
    texts = [
        f"{generate_text(seed % 3, 500)} {generate_text(seed, seed % 7)}"
        for seed in range(60)
    ]
    texts += [
        None,
        "",
        " \x0b",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a\tB",
        "a a a a a b",
    ]
    texts.append(generate_text(99, 70_000))
    fingerprints, labels = [simhash(text, length) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= max_distance:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    assert len(set(labels)) < len(set(fingerprints))
    result_df = near_duplicate_components(documents(spark, texts), length, max_distance)
    assert [row[1:] for row in sorted(result_df.collect())] == list(
        zip(fingerprints, labels, strict=True)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 1), (1, 1), (2, 8), (3, 512)]
)
def test_finds_each_near_duplicate_pair_once_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    rng = Random(1)
    fingerprints = [
        to_signed_int64(
            center
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        )
        for center in (rng.getrandbits(64) for _ in range(3))
        for flippable_bits in (range(64), range(57, 64), range(0, 64, 3))
        for _ in range(60)
    ]
    pairs = (
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    result_df = find_near_duplicate_pairs(df, max_distance, max_bucket)
    assert sorted(result_df.collect()) == [
        pair for pair in pairs if pair[2] <= max_distance
    ]


def test_deduplication_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    expected_rows = [(1, a), (1, b), (3, None), (9, c), (None, d)]
    duplicate_rows = [(1, a), (2, a.upper()), (4, ""), (None, c), (None, d)]
    df = with_clashing_columns(
        create_df(spark, duplicate_rows + expected_rows, DOCUMENTS_SCHEMA)
    )
    expected_df = with_clashing_columns(
        create_df(spark, expected_rows, DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(drop_near_duplicates(df)) == collect_sorted_rows(
        expected_df
    )
    null_id_df = (
        near_duplicate_components(df).filter("doc_id IS NULL").select("component_id")
    )
    assert collect_sorted_rows(null_id_df) == [(9,), (None,), (None,)]
    assert drop_near_duplicates(df.limit(0)).isEmpty()
