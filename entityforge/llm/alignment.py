"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from entityforge.llm.words import Words, split_words, iter_text_slices

MATCH, MISMATCH, GAP = 2, -1, -1

# Each matrix cell packs the alignment's start index in the passage into this many low bits, and its
# score into the high bits.
_START_BITS = 32
_ALIGNMENT = pa.struct(dict.fromkeys(["score", "start", "end"], pa.int32()))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and the first passage span found with that score.

    Only one row of the matrix is kept. The gap penalty is linear, so gaps along a row reduce to a
    running maximum and each row takes a few vectorized operations.
    """
    match, mismatch, gap = (weight << _START_BITS for weight in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    row = initial_row.copy()
    gap_penalties = initial_row * gap
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + gap), initial_row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best[0]:
            best = (score, start, end)
    return best


def score_upper_bound(item: list[int], passage: list[int]) -> int:
    """Compute an upper bound on the alignment score in linear time.

    Only words present in the passage can match. Two consecutive matches either form a bigram that
    also occurs in the passage, or are separated by at least one mismatch or gap.
    """
    passage_words = set(passage)
    passage_bigrams = set(pairwise(passage))
    n_matches = sum(word in passage_words for word in item)
    n_shared_bigrams = sum(bigram in passage_bigrams for bigram in pairwise(item))
    return MATCH * n_matches + max(MISMATCH, GAP) * max(
        n_matches - 1 - n_shared_bigrams, 0
    )


def _iter_tokenized_texts(texts: pa.Array) -> Iterator[Words]:
    for text_slice in iter_text_slices(texts):
        words = split_words(text_slice)
        for start, end in pairwise(
            np.searchsorted(words.texts, np.arange(len(text_slice) + 1))
        ):
            yield Words(*(values[start:end] for values in words))


def best_alignment(item: Column, passage: Column) -> Column:
    """Align two text columns and return ``(score, start, end)``, with the span in passage code points."""

    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        results = []
        for item_words, passage_words in zip(
            _iter_tokenized_texts(items), _iter_tokenized_texts(passages), strict=True
        ):
            score, start, end = smith_waterman(item_words.hashes, passage_words.hashes)
            span = (
                (passage_words.starts[start], passage_words.ends[end - 1])
                if score
                else (0, 0)
            )
            results.append((score, *span))
        return pa.array(results, _ALIGNMENT)

    return arrow_udf(align_batch, "struct<score: int, start: int, end: int>")(
        item, passage
    )


def alignment_score_upper_bound(item: Column, passage: Column) -> Column:
    """Apply ``score_upper_bound`` to two text columns."""

    def compute_bounds(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(
            _iter_tokenized_texts(items), _iter_tokenized_texts(passages), strict=True
        )
        bounds = [
            score_upper_bound(query.hashes.tolist(), target.hashes.tolist())
            for query, target in pairs
        ]
        return pa.array(bounds, pa.int32())

    return arrow_udf(compute_bounds, "int")(item, passage)
