"""Stupid Backoff language model scoring (Brants et al., 2007) using aggregations and joins.

A word's score is ``count(context + word) / count(context)`` for its longest observed context,
multiplied by ``alpha`` for each word dropped from the context. An out-of-vocabulary word backs off
once more, to ``1 / (total word count + 1)``. Contexts never cross document boundaries.

1. Documents are hash-partitioned into blocks of bounded size, and each is exploded into n-grams.
2. The n-grams are sharded by their 64-bit hash and aggregated into the count table.
3. Each shard of the table is joined to the exploded n-grams of that shard.
4. The counts are shuffled back to their block, where word scores are summed per document.

No task ever holds more than one block or shard. Steps 2 and 3 are in ``ngram_tables``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from entityforge.llm.copies import number_duplicates
from entityforge.llm.ngram_tables import (
    ShuffleStage,
    NgramCountIterator,
    build_count_table,
    unpack_counts,
    join_counts,
    shuffle_to_shards,
    sort_and_deduplicate,
)
from entityforge.llm.packing import pack_rows, unpack_rows
from entityforge.llm.words import hash_ngrams, split_words, iter_text_slices

BLOCK_BYTES = 24 * 2**20
_ROW_BYTES = 32
# Duplicates of a row stay in one block while their total size is below this fraction of a block.
_DUPLICATE_FRACTION = 1 / 16

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log_score double"


class NgramCounts(NamedTuple):
    """A count table with one packed row per shard and n-gram length. It can be saved as Parquet."""

    table: DataFrame
    order: int
    n_shards: int


class _TokenizedSlice(NamedTuple):
    """Word hashes for a slice of complete documents, with the document index of each word."""

    hashes: np.ndarray
    texts: np.ndarray
    n_texts: int


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    min_count: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> NgramCounts:
    """Count the n-grams of up to ``order`` words that occur at least ``min_count`` times."""
    blocks, n_blocks = _partition_into_blocks(corpus, block_bytes)
    table = build_count_table(
        _shuffle_ngram_counts(blocks, n_blocks, order, n_blocks), min_count
    )
    return NgramCounts(table, order, n_blocks)


def score_with_counts(
    documents: DataFrame,
    counts: NgramCounts,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, log_score, perplexity)`` using counts from a reference corpus.

    ``log_score`` is a sum of natural logarithms. Every row is scored, including duplicates and rows
    with a null id. A text that is null or has no words scores 0 with null perplexity. Texts are
    never truncated, and other columns are ignored. Empty input gives empty output, and with an
    empty count table all words are out of vocabulary.
    """
    blocks, n_blocks = _partition_into_blocks(documents, block_bytes)
    joined_counts = join_counts(
        _shuffle_ngram_counts(blocks, n_blocks, counts.order, counts.n_shards),
        counts.table,
    )
    return _aggregate_document_scores(
        blocks, n_blocks, joined_counts, counts.order, alpha, leave_own_out=False
    )


def score_leave_one_out(
    documents: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document as in ``score_with_counts``, using counts from all other rows.

    A document's own n-grams are excluded because they would make any text look typical. Duplicates
    still count toward each other, so very low perplexity suggests duplicated text and very high
    perplexity suggests low-quality text.
    """
    blocks, n_blocks = _partition_into_blocks(documents, block_bytes)
    sharded_counts = _shuffle_ngram_counts(blocks, n_blocks, order, n_blocks)
    # A singleton n-gram occurs in no other document, so pruning it does not affect any score.
    joined_counts = join_counts(
        sharded_counts, build_count_table(sharded_counts, min_count=2)
    )
    return _aggregate_document_scores(
        blocks, n_blocks, joined_counts, order, alpha, leave_own_out=True
    )


def _partition_into_blocks(
    documents: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the compressed documents, with one block per partition, and the number of blocks."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
    total_bytes = documents.agg(F.sum(row_size)).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)

    def pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            sort_indices = np.argsort(block_ids)
            unique_ids, offsets = np.unique(block_ids[sort_indices], return_index=True)
            payloads = [
                pack_rows(batch.take(indices))
                for indices in np.split(sort_indices, offsets)[1:]
            ]
            yield pa.record_batch(
                {"block": unique_ids, "documents": pa.array(payloads, pa.binary())}
            )

    row_hash = xxhash64("doc_id", "text").alias("lot")
    df = documents.select(
        col("doc_id").cast("bigint"), "text", row_hash, row_size.alias("size")
    )
    block_id = pmod(xxhash64("lot", "copy"), lit(n_blocks)).cast("int").alias("block")
    df = number_duplicates(df, "lot", block_bytes * _DUPLICATE_FRACTION).select(
        block_id, "doc_id", "text"
    )
    packed = df.mapInArrow(pack_by_block, "block int, documents binary")
    return packed.repartitionById(n_blocks, "block"), n_blocks


def _tokenize_slices(documents: pa.Table) -> list[_TokenizedSlice]:
    return [
        _TokenizedSlice(*split_words(texts)[:2], len(texts))
        for texts in iter_text_slices(documents["text"])
    ]


def _hash_ngrams(words: _TokenizedSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and last word index. The empty n-gram occurs once per word."""
    if n == 0:
        return np.zeros_like(words.hashes), np.arange(len(words.hashes))
    hashes, start_indices = hash_ngrams(words.hashes, words.texts, n)
    return hashes, start_indices + n - 1


def _distinct_ngrams(
    slices: list[_TokenizedSlice], n: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.empty(sum(len(words.hashes) for words in slices), np.uint64)
    offset = 0
    for hashes, _ in (_hash_ngrams(words, n) for words in slices):
        ngrams[offset : offset + len(hashes)] = hashes
        offset += len(hashes)
    return sort_and_deduplicate(ngrams[:offset])


def _shuffle_ngram_counts(
    blocks: DataFrame, n_blocks: int, order: int, n_shards: int
) -> list[ShuffleStage]:
    """Count the n-grams within each block and partition the partial counts by n-gram hash."""
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")

    def count_block_ngrams(block: pa.Table) -> NgramCountIterator:
        slices = _tokenize_slices(unpack_rows(block["documents"]))
        for n in range(order + 1):
            ngrams, is_first = _distinct_ngrams(slices, n)
            yield n, ngrams, np.diff(np.flatnonzero(np.append(is_first, True)))

    return shuffle_to_shards(
        blocks.groupBy("block"), n_blocks, count_block_ngrams, n_shards
    )


def _compute_log_scores(
    words: _TokenizedSlice,
    counts_by_order: list[tuple[np.ndarray, np.ndarray]],
    alpha: float,
    leave_own_out: bool,
) -> np.ndarray:
    """Compute each word's log score from the sorted n-gram hashes and counts of each order."""

    def lookup_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
        (ngrams, last_indices), (sorted_ngrams, corpus_counts) = (
            _hash_ngrams(words, n),
            counts_by_order[n],
        )
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        counts = np.zeros(len(words.hashes), np.int64)
        counts[last_indices] = corpus_counts[
            np.searchsorted(sorted_ngrams, unique_ngrams)
        ][inverse]
        if leave_own_out:
            ngram_doc_keys = inverse * words.n_texts + words.texts[last_indices]
            _, inverse, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts[last_indices] -= in_doc_counts[inverse]
        return np.maximum(counts, 0), last_indices

    context_counts, _ = lookup_counts(0)
    scores = -np.log1p(context_counts)
    for n in range(1, len(counts_by_order)):
        ngram_counts, last_indices = lookup_counts(n)
        scores[last_indices] += math.log(alpha)
        matched_indices = np.flatnonzero(ngram_counts)
        scores[matched_indices] = np.log(
            ngram_counts[matched_indices] / context_counts[matched_indices]
        )
        context_counts = np.roll(ngram_counts, 1)
    return scores


def _aggregate_document_scores(
    blocks: DataFrame,
    n_blocks: int,
    joined_counts: DataFrame,
    order: int,
    alpha: float,
    leave_own_out: bool,
) -> DataFrame:
    def score_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        documents = unpack_rows(block["documents"])
        doc_ids = pa.concat_arrays(documents["doc_id"].chunks)
        slices = _tokenize_slices(documents)
        del documents
        ngrams_by_order = [_distinct_ngrams(slices, n)[0] for n in range(order + 1)]
        counts_by_order = [
            (ngrams, unpack_counts(packed_counts, n))
            for n, ngrams in enumerate(ngrams_by_order)
        ]
        n_words, doc_scores = [], []
        for words in slices:
            word_scores = _compute_log_scores(
                words, counts_by_order, alpha, leave_own_out
            )
            n_words.append(np.bincount(words.texts, minlength=words.n_texts))
            doc_scores.append(
                np.bincount(words.texts, word_scores, words.n_texts).astype(float)
            )
        columns = [doc_ids, np.concatenate(n_words), np.concatenate(doc_scores)]
        return pa.table(columns, names=["doc_id", "n_words", "log_score"])

    counts_by_block = joined_counts.repartitionById(n_blocks, "block").groupBy("block")
    scores = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))
