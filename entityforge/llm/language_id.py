"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. Each bit splits the languages into two classes and has its own naive
Bayes classifier over hashed character n-grams. A text is assigned the language whose codeword is
nearest to the classifiers' margins, which tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit is weighted by its accuracy on each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from entityforge.llm.words import (
    LETTER,
    MARK,
    group_values_by_text,
    map_texts,
    split_characters,
    iter_text_slices,
)
from entityforge.plans.scratch import release_materialized, materialize

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 10_000
# The model takes under 2 MB per language, so this limits the collect and broadcast sizes.
MAX_LANGUAGES = 256
MIN_SCORE_MARGIN = 0.5

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NO_FEATURE = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_EXHAUSTIVE_CODE = 6
# Smoothing weight of the all-language n-gram distribution, to allow for names and quotations.
_FOREIGN_FRACTION = 0.01
# Margins average a text's n-grams with this many neutral ones, lowering confidence on short texts.
_NEUTRAL_NGRAMS = 16
_LOSS_SLOPE = 8.0


class LanguageModel(NamedTuple):
    """Codewords and reliability (``trust``) by language and bit; n-gram weights by bit and feature."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one codeword of 1 and -1 per language. Any two differ in at least half of the bits.

    Uses an exhaustive code (one bit per possible split) for few languages, else a Hadamard code.
    """
    language_ids = np.arange(n_languages)
    labels = (
        (1 << language_ids) >> 1
        if n_languages <= _MAX_EXHAUSTIVE_CODE
        else language_ids
    )
    bits = np.arange(1, 1 << int(labels.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(labels[:, None] & bits) % 2, -1, 1)


def train_language_model(
    documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to about ``rows_per_language`` rows per language.

    Rows are sampled by hash and deduplicated. Rows with a null language or no letters are ignored.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    row_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(row_counts)
    codewords = build_codewords(len(row_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.ones(codewords.shape),
            np.zeros((0, _NO_FEATURE + 1)),
        )

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_key = pmod(
        xxhash64("doc_id", "text"), get(lit(list(row_counts.values())), language_id)
    )
    sampled = labelled.filter(sample_key < rows_per_language).select(
        language_id.alias("language"), "text"
    )
    examples = materialize(sampled.distinct())
    weights = _fit_bit_classifiers(_count_ngrams(examples, len(languages)), codewords)
    reliability = _compute_bit_reliability(examples, weights, codewords)
    release_materialized(examples)
    return LanguageModel(languages, codewords, reliability, weights)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)`` for each row, based only on its full text.

    Scores sum to 1 across languages. A text is ambiguous if the top two scores differ by less than
    ``min_score_margin``, as with mixed-language texts, very short texts and unknown scripts. Ties go
    to the first language in code-point order. A text that is null or has no letters is labelled
    ``und``, scores 0 and is ambiguous, as is every text if the model has no languages. Duplicate
    rows each get a result, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: list[str]) -> pa.Array:
        languages, codewords, reliability, weights = broadcast_model.value
        margins, has_letter = _compute_margins(texts, weights)
        scores = np.zeros((len(texts), len(languages) + 2))
        if languages:
            scores[has_letter, 2:] = decode(margins[has_letter], codewords, reliability)
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *languages]).take(
            scores.argmax(axis=1)
        )
        second_best, best = np.sort(scores)[:, -2:].T
        columns = [
            predictions,
            pa.array(best),
            pa.array(best - second_best < min_score_margin),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    result_schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    identified = documents.select(
        "doc_id", map_texts("text", predict, result_schema).alias("result")
    )
    return identified.select("doc_id", "result.*")


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return scores by text and language: the softmax of the negated weighted logistic losses."""
    losses = sum(
        np.logaddexp(0, -sign * _LOSS_SLOPE * margins)
        @ (reliability * (codewords == sign)).T
        for sign in (1, -1)
    ).round(9)
    likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _extract_ngram_features(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed n-grams, each text's start offset, and a mask of the texts with letters.

    An n-gram lies within one run of letters and marks, zero-padded at both ends.
    """
    code_points, char_classes, text_starts = split_characters(texts)
    in_word = char_classes >= MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    stream = np.append(
        (code_points * in_word)[keep_mask], np.zeros(_MAX_NGRAM_LENGTH, np.uint64)
    )
    length = len(stream) - _MAX_NGRAM_LENGTH
    is_letter = stream != 0

    features = np.empty((length, _MAX_NGRAM_LENGTH), np.intp)
    hashes = np.ones(length, np.uint64)
    is_contiguous = np.ones(length, bool)
    has_letter = np.zeros(length, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + stream[offset : offset + length]) * _HASH_MULTIPLIER
        has_letter |= is_letter[offset : offset + length]
        feature_ids = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        features[:, offset] = np.where(
            is_contiguous & has_letter, feature_ids, _NO_FEATURE
        )
        if offset:
            is_contiguous &= is_letter[offset : offset + length]
    starts = (np.cumsum(keep_mask)[text_starts] - 1) * _MAX_NGRAM_LENGTH
    return (
        features.ravel(),
        starts,
        np.logical_or.reduceat(char_classes >= LETTER, text_starts),
    )


def _compute_margins(
    texts: list[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, starts, has_letter = _extract_ngram_features(texts)
    sums = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        sums[:, bit] = np.add.reduceat(bit_weights.take(features), starts)
    n_ngrams = np.add.reduceat(features != _NO_FEATURE, starts)
    return sums / (n_ngrams[:, None] + _NEUTRAL_NGRAMS), has_letter


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts = sum(
                    np.bincount(
                        _extract_ngram_features(chunk)[0], minlength=_NO_FEATURE + 1
                    )
                    for chunk in iter_text_slices(texts)
                )
                feature_ids = np.flatnonzero(counts[:_NO_FEATURE])
                columns = [
                    pa.repeat(language, len(feature_ids)),
                    feature_ids,
                    counts[feature_ids],
                ]
                yield pa.record_batch(columns, names=["language", "feature", "n"])

    partial_counts = examples.mapInArrow(
        count_features, "language int, feature bigint, n bigint"
    )
    sums = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_languages, _NO_FEATURE + 1), np.float32)
    counts[sums["language"].to_numpy(), sums["feature"].to_numpy()] = sums[
        "n"
    ].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return each bit's log-likelihood ratios, scaled so that its two classes average 1 and -1."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_freq = frequencies.mean(axis=0, dtype=float)
    background = _FOREIGN_FRACTION * mean_freq + 1 / max(counts.sum(), 1)
    weights = np.zeros((codewords.shape[1], counts.shape[1]), np.float32)
    for bit, signs in enumerate(codewords.T):
        pos_freq = frequencies[signs > 0].mean(axis=0)
        neg_freq = frequencies[signs < 0].mean(axis=0)
        log_ratios = np.log((pos_freq + background) / (neg_freq + background))
        pos_mean = pos_freq @ log_ratios
        neg_mean = neg_freq @ log_ratios
        if pos_mean > neg_mean:
            weights[bit] = (
                (2 * log_ratios - pos_mean - neg_mean)
                / (pos_mean - neg_mean)
                * (mean_freq > 0)
            )
    return weights


def _compute_bit_reliability(
    examples: DataFrame, weights: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Return each bit's smoothed accuracy on each language, normalized to sum to 1 per language."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def predict_bits(texts: list[str]) -> pa.Array:
        margins, _ = _compute_margins(texts, broadcast_weights.value)
        text_idx = np.repeat(np.arange(len(texts)), margins.shape[1])
        return group_values_by_text(text_idx, pa.array(margins.ravel() > 0), len(texts))

    prediction = posexplode(map_texts("text", predict_bits, "array<boolean>")).alias(
        "bit", "is_set"
    )
    bit_counts = (
        examples.select("language", prediction)
        .groupBy("language", "bit", "is_set")
        .count()
        .collect()
    )
    broadcast_weights.destroy()
    n_correct = np.ones(codewords.shape)
    for language, bit, is_set, count in bit_counts:
        n_correct[language, bit] += count * (is_set == (codewords[language, bit] > 0))
    return n_correct / n_correct.sum(axis=1, keepdims=True)
