"""Detection of benchmark items in training documents, including edited copies.

Every word n-gram of an item is a seed. Documents are joined to items on seeds, nearby hits are
merged into a candidate passage, and Smith-Waterman alignment verifies it against the item. Case,
punctuation and whitespace are ignored; substitutions, insertions and deletions only lower the score.

Frequent seeds are not pruned, because a widely duplicated leak, or text shared by many items, has no
rare ones. To save work, passages are deduplicated and only aligned if their score upper bound meets
the threshold.

A bitmap of bounded size filters out most n-grams before the shuffle. The joins are exact, so a
benchmark too large for the bitmap increases shuffle volume but does not change the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    size,
    struct,
    substr,
)

from entityforge.llm.alignment import MATCH, best_alignment, alignment_score_upper_bound
from entityforge.llm.columns import stash_columns, document_key, restore_columns
from entityforge.llm.words import (
    group_values_by_text,
    map_texts,
    hash_ngrams,
    split_words,
)
from entityforge.plans.joins import measured, skew_join
from entityforge.plans.scratch import release_materialized, materialize

_BITMAP_BITS_PER_SEED = 512
_MAX_BITMAP_BITS = 2**28
_HITS_SCHEMA = "array<struct<seed: bigint, offset: int>>"


@dataclass(frozen=True, kw_only=True)
class LeakRules:
    """Thresholds for selecting candidate passages and classifying alignments as leaks.

    A passage is a candidate if it contains ``min_seeds`` distinct seeds of an item, or all of them.

    A leak must score at least as high as an exact match of a ``min_similarity`` fraction of the
    item's words. That word count has a floor of ``min_words`` (or the item's length, if shorter)
    and is capped at ``enough_words``.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 50


DEFAULT_RULES = LeakRules()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(doc_id, item_id, score, similarity, start, end)`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``similarity`` is 1 for an exact copy. The
    span is the zero-based, end-exclusive code point range of the best alignment, with ties broken
    by earliest position.

    Null texts and texts shorter than a seed never match. Items with identical text are reported
    under their smallest id, and duplicate documents are reported once. Null ids are preserved.
    Texts are never truncated, and other columns are ignored. If either input is empty, so is the
    result.
    """
    leaks = _detect_leaks(documents, benchmark, rules)
    return leaks.select("key.doc_id", *leaks.columns[1:])


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar leak for every row."""
    leaks = _detect_leaks(documents, benchmark, rules)
    sort_key = struct(-col("similarity"), "item_id", "start", "end", "score")
    best_match = min_by(struct(*leaks.columns[1:]), sort_key).alias("best")
    leak_summary = leaks.groupBy("key").agg(count("*").alias("n_items"), best_match)
    flagged = skew_join(
        documents.select(document_key().alias("key")), leak_summary, "key", "left"
    )
    return flagged.select(
        "key.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak. An empty benchmark keeps all rows."""
    contaminated_keys = materialize(
        _detect_leaks(documents, benchmark, rules).select("key").distinct()
    )
    clean = stash_columns(documents, key=document_key()).join(
        measured(contaminated_keys), "key", "left_anti"
    )
    return restore_columns(clean, documents.columns)


def _detect_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "text")
    items = _prepare_benchmark_items(benchmark, rules.seed_words)
    spans = materialize(_passages(texts, _extract_seeds(items), rules))
    items = measured(items.drop("seeds"))

    passage = substr("text", col("start") + 1, col("end") - col("start")).alias(
        "passage"
    )
    candidates = skew_join(texts, measured(spans), "key").select(
        "key", "item", "start", passage
    )
    passages = materialize(
        skew_join(candidates, items, "item")
        .filter(
            alignment_score_upper_bound(col("item_text"), col("passage"))
            >= _min_leak_score(rules)
        )
        .select(*candidates.columns, sha2("passage", 256).alias("wording"))
    )
    matches = _find_matching_passages(passages, items, rules)

    score = col("found.score")
    start, end = (col("start") + col(f"found.{name}") for name in ("start", "end"))
    leak = struct(score, "similarity", start.alias("start"), end.alias("end"))
    leaks = materialize(
        skew_join(passages.drop("passage"), measured(matches), ["item", "wording"])
        .groupBy("key", "item", "item_id")
        .agg(min_by(leak, struct(-score, start, end)).alias("leak"))
        .select("key", "item_id", "leak.*")
    )
    release_materialized(spans, passages)
    return leaks


def _min_leak_score(rules: LeakRules) -> Column:
    """Return the minimum score that counts as a leak, based on the item's ``n_words`` column."""
    n_words = col("n_words")
    required_words = greatest(
        n_words * rules.min_similarity, least(n_words, lit(rules.min_words))
    )
    return MATCH * least(required_words, lit(rules.enough_words))


def _find_matching_passages(
    passages: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Align each distinct item-passage pair once and return those that meet the leak threshold."""
    distinct_passages = passages.select("item", "wording", "passage").distinct()
    alignment = best_alignment(col("item_text"), col("passage")).alias("found")
    pairs = skew_join(distinct_passages, items, "item")
    aligned = materialize(
        pairs.select("item", "wording", "item_id", "n_words", alignment)
    )
    score = col("found.score")
    similarity = score / (MATCH * col("n_words"))
    return aligned.filter(score >= _min_leak_score(rules)).withColumn(
        "similarity", similarity
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items by text and add a surrogate key ``item``, word count and seed n-grams."""

    def extract_ngrams(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        hashes, start_indices = hash_ngrams(words.hashes, words.texts, seed_words)
        return group_values_by_text(
            words.texts[start_indices], pa.array(hashes.view(np.int64)), len(texts)
        )

    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    return materialize(
        distinct_items.withColumn(
            "seeds", map_texts("text", extract_ngrams, "array<bigint>")
        ).select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            col("text").alias("item_text"),
            (size("seeds") + seed_words - 1).alias("n_words"),
            array_distinct("seeds").alias("seeds"),
        )
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build an int64-backed bitmap with one bit set per seed, indexed by the seed's low bits."""
    n_bits = min(
        64 << (seeds.count() * _BITMAP_BITS_PER_SEED // 64).bit_length(),
        _MAX_BITMAP_BITS,
    )
    cell_idx = shiftright(col("seed").bitwiseAND(n_bits - 1), 6).alias("cell")
    bitmask = bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("bits")
    nonzero_cells = seeds.groupBy(cell_idx).agg(bitmask).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _with_seed_hits(texts: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Find all seed occurrences per document, plus a few false positives from bitmap collisions."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(seeds)
    )

    def find_hits(batch: list[str]) -> pa.Array:
        bitmap = broadcast_bitmap.value
        words = split_words(batch)
        hashes, start_indices = hash_ngrams(words.hashes, words.texts, seed_words)
        hashes = hashes.view(np.int64)
        hit_indices = np.flatnonzero(
            bitmap[hashes >> 6 & (len(bitmap) - 1)] >> (hashes & 63) & 1
        )
        hits = [hashes[hit_indices], words.starts[start_indices[hit_indices]]]
        hits = pa.StructArray.from_arrays(hits, ["seed", "offset"])
        return group_values_by_text(
            words.texts[start_indices[hit_indices]], hits, len(batch)
        )

    return texts.select("key", map_texts("text", find_hits, _HITS_SCHEMA).alias("hits"))


def _extract_seeds(items: DataFrame) -> DataFrame:
    """Return ``(seed, item, reach, n_seeds)``; ``reach`` is a hit's search radius in characters."""
    radius = (length("item_text") * 2).alias("reach")
    n_seeds = size("seeds").alias("n_seeds")
    item_seeds = items.select("seeds", "item", radius, n_seeds)
    return materialize(
        item_seeds.select(explode("seeds").alias("seed"), "item", "reach", "n_seeds")
    )


def _passages(texts: DataFrame, seeds: DataFrame, rules: LeakRules) -> DataFrame:
    """Merge nearby hits into ``(key, item, start, end)`` spans, keeping those with enough seeds."""
    hits = _with_seed_hits(texts, seeds, rules.seed_words).select("key", inline("hits"))
    offset, radius = col("offset"), col("reach")
    offset_window = Window.partitionBy("key", "item").orderBy("offset")
    return (
        skew_join(hits, measured(seeds), "seed")
        .distinct()
        .withColumn("is_apart", offset - lag("offset").over(offset_window) > radius)
        .withColumn("passage", count_if("is_apart").over(offset_window))
        .groupBy("key", "item", "passage", "n_seeds")
        .agg(
            greatest(F.min(offset - radius), lit(0)).alias("start"),
            F.max(offset + radius).alias("end"),
            size(collect_set("seed")).alias("n_found"),
        )
        .filter(col("n_found") >= least("n_seeds", lit(rules.min_seeds)))
        .select("key", "item", "start", "end")
    )
