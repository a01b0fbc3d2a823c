"""Online latent Dirichlet allocation (LDA) with a vectorized E-step.

MLlib spends nearly all of its training time inferring topic mixtures one document at a time. Here
each task infers them for blocks of documents with NumPy. The update rule, tolerance and random
sampling match MLlib's, so the same seed gives the same model, up to floating-point rounding.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt

from entityforge.plans.scratch import new_scratch_path, scratch_scope

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold for the mean absolute change in a document's topic mixture.
TOLERANCE = 1e-3
# Approximate number of (term, topic) pairs per block, which bounds a task's working memory.
BLOCK_CELLS = 1 << 19
_INIT_GAMMA_SHAPE = 100.0
_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


class BatchedLDA(Estimator):
    """Online ``LDA`` estimator for sparse feature vectors, with fixed, explicitly set priors."""

    def __init__(self, settings: LDA) -> None:
        super().__init__()
        if (
            settings.getOptimizer() != "online"
            or settings.getOptimizeDocConcentration()
        ):
            raise ValueError(
                "Only the online optimizer with a fixed docConcentration is supported"
            )
        if settings.getSubsamplingRate() != 1:
            raise ValueError(
                "Every iteration draws from all documents: set subsamplingRate to 1"
            )
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> LocalLDAModel:
        lda = self.settings
        # One row is enough: random topic initialization only needs the feature vector size.
        initial_model = lda.fit(dataset.limit(1), {lda.maxIter: 0})
        vector = unwrap_udt(lda.getFeaturesCol())
        documents = dataset.select(
            monotonically_increasing_id().alias("number"),
            vector["indices"].alias("features"),
            vector["values"].alias("counts"),
        ).persist()
        try:
            topics = self._trained_topics(documents, initial_model)
        finally:
            documents.unpersist()
        model = _replace_topics(dataset.sparkSession, initial_model, topics)
        return model.copy({model.maxIter: lda.getMaxIter()})

    def _trained_topics(
        self, documents: DataFrame, initial_model: LocalLDAModel
    ) -> np.ndarray:
        """Train the feature-by-topic weight matrix, running one Spark job per iteration."""
        lda, spark = self.settings, documents.sparkSession
        topics = initial_model.topicsMatrix().toArray()
        prior = initial_model.estimatedDocConcentration().toArray()
        n_partitions = documents.rdd.getNumPartitions()
        rng = spark._jvm.java.util.Random(lda.getSeed())
        # Skip the first seed, which MLlib used to initialize the topics.
        rng.nextLong()
        n_steps = 0
        for _ in range(lda.getMaxIter()):
            sampled = documents.sample(True, lda.getSubsamplingRate(), rng.nextLong())
            if sampled.isEmpty():
                continue
            initial_mixtures = _init_topic_mixtures(
                spark, rng.nextLong(), n_partitions, lda.getK()
            )
            counts = _compute_expected_counts(sampled, topics, prior, initial_mixtures)
            n_steps += 1
            learning_rate = (
                lda.getLearningOffset() + n_steps
            ) ** -lda.getLearningDecay()
            topics = (1 - learning_rate) * topics + learning_rate * (
                counts + lda.getTopicConcentration()
            )
        return topics


def _init_topic_mixtures(
    spark: SparkSession, seed: int, n_partitions: int, n_topics: int
) -> np.ndarray:
    """Sample one near-uniform initial topic mixture per partition, shared by its documents."""
    mersenne_twister = getattr(
        spark._jvm, "org.apache.commons.math3.random.MersenneTwister"
    )
    rand_basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")
    gamma = getattr(spark._jvm, "breeze.stats.distributions.Gamma")
    samples = (
        gamma(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed + partition_id)),
        ).sample(n_topics)
        for partition_id in range(n_partitions)
    )
    return np.array([mixture.mkString(" ").split() for mixture in samples], float)


def _compute_expected_counts(
    documents: DataFrame,
    topics: np.ndarray,
    prior: np.ndarray,
    initial_mixtures: np.ndarray,
) -> np.ndarray:
    """Compute the expected count per feature and topic across all documents (the E-step)."""
    exp_elog_beta = np.ascontiguousarray(
        _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0))
    )
    exp_elog_beta_bc = documents.sparkSession.sparkContext.broadcast(exp_elog_beta)
    topic_columns = [f"topic_{topic_id}" for topic_id in range(len(prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        sums = np.zeros(exp_elog_beta_bc.value.T.shape)
        for batch in batches:
            _accumulate_batch(
                sums, batch, exp_elog_beta_bc.value, prior, initial_mixture
            )
        seen_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_features, *sums[:, seen_features]], ["feature", *topic_columns]
        )

    schema = ", ".join(
        ["feature bigint", *(f"{name} double" for name in topic_columns)]
    )
    try:
        totals = (
            documents.mapInArrow(aggregate_partition, schema)
            .groupBy("feature")
            .sum(*topic_columns)
        )
        features, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    finally:
        exp_elog_beta_bc.destroy()
    counts = np.zeros_like(exp_elog_beta)
    counts[features] = np.column_stack(sums)
    return counts * exp_elog_beta


def _accumulate_batch(
    sums: np.ndarray,
    batch: pa.RecordBatch,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> None:
    """Add a batch's sufficient statistics to the topic-by-feature ``sums`` in place.

    Documents sampled more than once are fitted once and weighted by their sample count.
    """
    _, first_indices, sample_counts = np.unique(
        batch["number"], return_index=True, return_counts=True
    )
    batch = batch.take(first_indices)
    sizes = batch["features"].value_lengths().to_numpy()
    features, counts = (
        batch[name].flatten().to_numpy() for name in ("features", "counts")
    )
    offsets = np.cumsum(sizes) - sizes
    weights = np.zeros((len(prior), len(sizes)))
    ratios = np.zeros(len(counts))
    for rows in _group_rows_by_size(sizes, BLOCK_CELLS // len(prior)):
        positions = np.arange(sizes[rows].max())
        term_mask = positions < sizes[rows, None]
        indices = (offsets[rows, None] + positions) * term_mask
        block_weights, block_ratios = _fit_topic_mixtures(
            exp_elog_beta[features[indices]],
            counts[indices] * term_mask,
            prior,
            initial_mixture,
        )
        weights[:, rows] = block_weights.T * sample_counts[rows]
        ratios[indices[term_mask]] = block_ratios[term_mask]
    for total, weight in zip(sums, weights, strict=True):
        total += np.bincount(features, np.repeat(weight, sizes) * ratios, len(total))


def _group_rows_by_size(sizes: np.ndarray, max_terms: int) -> Iterator[np.ndarray]:
    """Yield the indices of non-empty rows, grouped into blocks of similar-sized rows.

    Each block holds as many rows as fit in ``max_terms`` after padding, and always at least one.
    """
    rows = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    while len(rows):
        n_rows = max(max_terms // sizes[rows[0]], 1)
        yield rows[:n_rows]
        rows = rows[n_rows:]


def _fit_topic_mixtures(
    exp_elog_beta: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's topic weights and each term's count-to-likelihood ratio under them.

    ``exp_elog_beta`` has shape (documents, terms, topics). Each document's result is taken at the
    iteration where its own mixture converges, so it does not depend on the rest of the block.
    """
    mixtures = np.tile(initial_mixture, (len(counts), 1))
    final_weights = np.empty_like(mixtures)
    final_ratios = np.empty_like(counts)
    rows, mean_change = np.arange(len(counts)), np.full(len(counts), np.inf)
    is_active = np.ones(len(counts), bool)
    while len(rows):
        weights = _exp_digamma(mixtures)
        ratios = counts / ((exp_elog_beta @ weights[:, :, None])[:, :, 0] + 1e-100)
        converged = np.flatnonzero(is_active & ~(mean_change > TOLERANCE))
        final_weights[rows[converged]] = weights[converged]
        final_ratios[rows[converged]] = ratios[converged]
        is_active[converged] = False
        previous, mixtures = (
            mixtures,
            weights * (ratios[:, None, :] @ exp_elog_beta)[:, 0, :] + prior,
        )
        mean_change = np.abs(mixtures - previous).mean(axis=1)
        # Dropping converged documents copies the block, so defer it until enough have converged.
        if np.count_nonzero(is_active) < 0.7 * len(rows):
            rows, exp_elog_beta, counts, mixtures, mean_change, is_active = (
                array[is_active]
                for array in (
                    rows,
                    exp_elog_beta,
                    counts,
                    mixtures,
                    mean_change,
                    is_active,
                )
            )
    return final_weights, final_ratios


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for x > 0 with the asymptotic series after shifting x above 5."""
    correction = np.zeros_like(x)
    series = np.zeros_like(x)
    while (is_small := x <= 5).any():
        step = is_small.astype(float)
        correction += step / x
        x = x + step
    inverse_square = 1 / (x * x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    return x * np.exp(series - correction - 0.5 / x)


def _replace_topics(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray
) -> LocalLDAModel:
    """Return a copy of the model with the given topics matrix.

    MLlib only accepts a topics matrix from a saved model, so the model is saved, patched and
    reloaded.
    """
    with scratch_scope(spark):
        old_path = new_scratch_path(spark, "model")
        new_path = new_scratch_path(spark, "model")
        model.save(old_path)
        data = spark.read.parquet(f"{old_path}/data")
        matrix = DenseMatrix(*topics.shape, topics.ravel(order="F"))
        updated_row = data.drop("topicsMatrix").first().asDict() | {
            "topicsMatrix": matrix
        }
        spark.createDataFrame([updated_row], data.schema).write.parquet(
            f"{new_path}/data"
        )
        spark.read.text(f"{old_path}/metadata").write.text(f"{new_path}/metadata")
        return LocalLDAModel.load(new_path)
