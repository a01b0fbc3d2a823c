"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980).

Each text's score is the sum of its feature weights. All grades share this score and differ only in
their thresholds: ``P(grade <= g) = sigmoid(threshold[g] - score)``. Features indicate which words
and word prefixes occur in the text, and which occur more than once. Weights are sparse and
non-negative, so benign words cannot offset toxic ones.

Long texts tend to contain ambiguous words by chance, so each feature is scaled by the probability
that it is absent from a benign text of the same length. Features that never occur in the benign
examples keep their full weight at any length.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    when,
    xxhash64,
)

from entityforge.llm.minimize import minimize_with_lower_bounds
from entityforge.llm.words import group_values_by_text, map_texts, mix64, split_stems
from entityforge.plans.scratch import release_materialized, materialize

MAX_TRAINING_ROWS = 50_000
MAX_SEVERITY = 0.5

# Whole words, plus prefixes that match inflected forms and compounds.
_STEM_LENGTHS = (None, 4, 6)
_FEATURE_BITS = 44
# A feature is selected if it raises the odds of exceeding some grade threshold by at least this
# factor, and by at least this many standard errors.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 2, 2.5
_L1, _L2 = 0.5, 0.01
_MIN_GAP = 1e-6
# Correct for selection bias: features are chosen for being rare in the benign examples, so their
# observed rate underestimates the true rate.
_RATE_ALLOWANCE = 3


class SeverityModel(NamedTuple):
    """Sorted feature hashes with their weights, and sorted grades with their thresholds.

    ``rates`` holds the expected occurrences of each feature's word per character of benign text.
    """

    features: np.ndarray
    rates: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def train_severity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> SeverityModel:
    """Train on ``(doc_id, grade)`` labels with any number of integer grades; higher is more severe.

    At most ``max_rows`` labels are sampled by ID hash. Spark tests every feature of the full texts,
    and the regression is fitted on those significantly associated with higher grades.

    Rows with a null ID, text or grade are ignored. Duplicate texts count once, with their highest
    grade. The model always predicts the same grade if it sees only one, and 0 if it sees none.
    """
    sample = (
        labels.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = (
        documents.select("doc_id", "text").dropna().join(broadcast(sample), "doc_id")
    )
    examples = materialize(labelled.groupBy("text").agg(F.max("grade").alias("grade")))
    features, rates = _select_features(examples)

    def vectorize(texts: list[str]) -> pa.Array:
        text_indices, feature_indices = _lookup_features(texts, features)
        return group_values_by_text(
            text_indices, pa.array(feature_indices, pa.int32()), len(texts)
        )

    active_features = map_texts("text", vectorize, "array<int>").alias("columns")
    length = F.length("text").alias("length")
    matrix = examples.select(
        xxhash64("text").alias("lot"), "grade", length, active_features
    )
    matrix = matrix.orderBy("lot").limit(max_rows).toArrow()
    release_materialized(examples)
    grades, levels = np.unique(matrix["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return SeverityModel(
            features[:0], rates[:0], np.zeros(0), constant_grade, np.zeros(0)
        )
    rows = pc.list_parent_indices(matrix["columns"]).to_numpy()
    columns = pc.list_flatten(matrix["columns"]).to_numpy().astype(np.intp)
    feature_values = _absence_probability(
        rates[columns], matrix["length"].to_numpy()[rows]
    )
    weights, thresholds = fit_cumulative_link(
        rows, columns, levels, len(features), feature_values
    )
    is_nonzero = weights > 0
    return SeverityModel(
        features[is_nonzero], rates[is_nonzero], weights[is_nonzero], grades, thresholds
    )


def grade_documents(
    documents: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Return ``(doc_id, severity, grade, toxic)`` for every row, including duplicates.

    ``severity`` is the expected grade and ``grade`` is the most likely one, with ties going to the
    lower grade. A document is toxic if its severity exceeds ``max_severity``. Null and empty texts
    have no features, so they get the model's minimum severity. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    graded = documents.select(
        "doc_id", _predict_severity(model).alias("graded")
    ).select("doc_id", "graded.*")
    return graded.withColumn("toxic", col("severity") > max_severity)


def filter_toxic_documents(
    documents: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Drop rows that ``grade_documents`` flags as toxic. Keeps all columns and does not shuffle."""
    return documents.filter(_predict_severity(model)["severity"] <= max_severity)


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    feature_values: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a sparse feature matrix and zero-based ordinal ``levels``.

    The matrix is in COO format, with ``feature_values`` at ``(rows, columns)``. The objective is
    the negative log-likelihood with an elastic-net penalty, which is convex. Thresholds are
    parameterized as the first threshold followed by positive increments, which keeps them ordered.
    """
    column_counts = np.bincount(columns, minlength=n_features)
    column_order = np.argsort(columns)
    rows, feature_values = (
        rows[column_order],
        np.broadcast_to(feature_values, rows.shape)[column_order],
    )
    has_entries = column_counts > 0
    column_starts = (np.cumsum(column_counts) - column_counts)[has_entries]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        thresholds = np.cumsum(params[n_features:])
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        is_active = np.repeat(weights > 0, column_counts)
        contributions = (
            np.repeat(weights, column_counts * (weights > 0))
            * feature_values[is_active]
        )
        scores = np.bincount(rows[is_active], contributions, len(levels))
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = _sigmoid(upper) - 1 / gap_factor
        grad_weights = _L1 + _L2 * weights
        grad_weights[has_entries] -= np.add.reduceat(
            (grad_lower + grad_upper).take(rows) * feature_values, column_starts
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        gradient = np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        )
        return loss + weights @ (_L1 + _L2 / 2 * weights), gradient

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_params = np.append(
        np.zeros(n_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(cdf) - 1, _MIN_GAP)]
    )
    fitted_params = minimize_with_lower_bounds(
        loss_and_gradient, initial_params, lower_bounds
    )
    return fitted_params[:n_features], np.cumsum(fitted_params[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _absence_probability(rates: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the probability that a word is absent from benign text, for each rate and length."""
    return np.exp(-rates * lengths)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted text indices and each text's distinct features. The low bit marks a repeat."""
    stems = split_stems(texts, _STEM_LENGTHS)
    hashes = np.concatenate(
        [words.hashes + np.uint64(salt) for salt, words in enumerate(stems)]
    )
    truncated_hashes = (mix64(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    ) & ~1
    text_indices = np.tile(stems[0].texts.astype(np.int64), len(stems))
    pairs = np.sort(text_indices << _FEATURE_BITS | truncated_hashes)
    pairs |= np.diff(pairs, prepend=-1) == 0
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << _FEATURE_BITS)


def _lookup_features(
    texts: list[str], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and ``vocabulary`` index of each in-vocabulary feature in the texts."""
    text_indices, features = _extract_features(texts)
    feature_indices = np.searchsorted(vocabulary, features)
    in_vocabulary = np.append(vocabulary, -1)[feature_indices] == features
    return text_indices[in_vocabulary], feature_indices[in_vocabulary]


def _is_discriminative(has_feature: Column, grade_counts: dict[int, int]) -> Column:
    """Test whether texts with a feature exceed some grade significantly more often than chance."""
    n_examples = sum(grade_counts.values())
    n_texts = count_if(has_feature)
    is_selected = lit(False)
    for grade, cumulative_count in zip(
        list(grade_counts)[:-1], accumulate(grade_counts.values()), strict=False
    ):
        base_rate = 1 - cumulative_count / n_examples
        n_above = count_if(has_feature & (col("grade") > grade))
        variance = (
            (n_texts + 1)
            * (1 - n_texts / (n_examples + 1))
            * base_rate
            * (1 - base_rate)
        )
        is_significant = n_above - n_texts * base_rate >= _MIN_EVIDENCE * sqrt(variance)
        meets_odds_ratio = (
            n_above * (1 - base_rate)
            >= _MIN_ODDS_RATIO * (n_texts - n_above) * base_rate
        )
        is_selected |= is_significant & meets_odds_ratio
    return is_selected


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted features associated with higher grades, and their rates at the lowest grade."""

    def extract_distinct_features(texts: list[str]) -> pa.Array:
        text_indices, features = _extract_features(texts)
        return group_values_by_text(text_indices, pa.array(features), len(texts))

    grade_stats = sorted(
        examples.groupBy("grade").agg(F.count("*"), F.sum(F.length("text"))).collect()
    )
    grade_counts = {grade: count for grade, count, _ in grade_stats}
    min_grade, _, benign_chars = grade_stats[0] if grade_stats else (0, 0, 0)

    feature = explode(
        map_texts("text", extract_distinct_features, "array<bigint>")
    ).alias("feature")
    stem = col("stem")
    is_first_occurrence = col("feature") % 2 == 0
    n_benign = count_if(is_first_occurrence & (col("grade") == min_grade))
    stem_stats = (
        examples.select("grade", feature)
        .groupBy(col("feature").bitwiseAND(~1).alias("stem"))
        .agg(
            _is_discriminative(is_first_occurrence, grade_counts).alias("once"),
            _is_discriminative(~is_first_occurrence, grade_counts).alias("repeated"),
            (_RATE_ALLOWANCE * n_benign / max(benign_chars, 1)).alias("rate"),
        )
    )
    selected_hashes = array_compact(
        array(when(stem_stats.once, stem), when(stem_stats.repeated, stem + 1))
    )
    selected = (
        stem_stats.select(explode(selected_hashes).alias("feature"), "rate")
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["rate"].to_numpy()


def _predict_severity(model: SeverityModel) -> Column:
    def predict_batch(texts: list[str]) -> pa.Array:
        text_indices, feature_indices = _lookup_features(texts, model.features)
        feature_values = _absence_probability(
            model.rates[feature_indices], np.array(list(map(len, texts)))[text_indices]
        )
        scores = np.bincount(
            text_indices, model.weights[feature_indices] * feature_values, len(texts)
        )
        probabilities = np.diff(
            _sigmoid(model.thresholds - scores[:, None]), prepend=0, append=1
        )
        results = [
            probabilities @ model.grades,
            model.grades[probabilities.argmax(axis=1)],
        ]
        return pa.StructArray.from_arrays(results, ["severity", "grade"])

    return map_texts("text", predict_batch, "struct<severity: double, grade: int>")
