"""Tests that models are accurate on held-out rows and that those rows do not leak into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, expr, size, when

from entityforge import vocabulary as v
from entityforge.functions.text import terms
from entityforge.learning import classifiers
from entityforge.learning.classifiers import train_and_predict, build_genre_examples
from entityforge.learning.lda import BatchedLDA
from entityforge.learning.ranking import train_and_score
from entityforge.learning.topics import compute_topic_mixtures
from entityforge.learning.training import is_held_out
from entityforge.queries import learning
from entityforge.queries.indexing import load_field_index
from entityforge.sources.tables import load_table
from tests.building import create_df, create_index, collect_sorted_rows

EXAMPLES_SCHEMA = "id string, label string, held_out boolean, tokens array<string>"


def compute_accuracy_and_baseline(rows) -> tuple[float, float]:
    ((majority_label, _),) = Counter(
        r.label for r in rows if r.label and not r.held_out
    ).most_common(1)
    test_rows = [row for row in rows if row.label and row.held_out]
    return mean(r.predicted == r.label for r in test_rows), mean(
        r.label == majority_label for r in test_rows
    )


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.0), ("sf0.1", 0.2)])
def test_genre_prediction_meets_or_exceeds_majority_class_baseline(
    spark, samples, scale, margin
):
    rows = learning.genre_prediction(spark, str(samples / scale)).collect()
    accuracy, baseline = compute_accuracy_and_baseline(rows)
    assert accuracy >= baseline + margin
    assert {row.predicted for row in rows} <= {
        r.label for r in rows if r.label and not r.held_out
    }


def test_entity_types_are_inferred_from_links(spark, samples):
    rows = learning.entity_type_inference(spark, str(samples / "sf0.01")).collect()
    assert compute_accuracy_and_baseline(rows)[0] >= 0.85


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, samples, tmp_path
):
    examples = build_genre_examples(load_field_index(spark, str(samples / "sf0.001")))
    corrupted_examples = examples.withColumn(
        "label", expr("if(held_out, 'wrong', label)")
    )
    original_predictions, corrupted_predictions = (
        collect_sorted_rows(
            train_and_predict(df, str(tmp_path / name)).select("book_id", "predicted")
        )
        for name, df in (
            ("true", examples),
            ("false", corrupted_examples.repartition(3)),
        )
    )
    assert original_predictions == corrupted_predictions


@pytest.mark.parametrize(("label", "predicted"), [(None, None), ("only", "only")])
def test_returns_all_rows_with_zero_or_one_training_label(
    spark, tmp_path, label, predicted
):
    examples = create_df(
        spark, [("a", label, False, []), ("b", "hidden", True, ["x"])], EXAMPLES_SCHEMA
    )
    predictions = train_and_predict(examples, str(tmp_path / "model"), min_examples=3)
    assert collect_sorted_rows(predictions.select("id", "predicted")) == [
        ("a", predicted),
        ("b", predicted),
    ]


@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_learned_ranking_pairwise_accuracy_on_held_out_rows(
    spark, samples, scale, share
):
    rows_by_search = defaultdict(list)
    for row in (
        learning.learned_ranking(spark, str(samples / scale))
        .filter("held_out")
        .collect()
    ):
        rows_by_search[row.search_id].append(row)
    outcomes = [
        0.5 if better.score == worse.score else better.score > worse.score
        for rows in rows_by_search.values()
        for better, worse in permutations(rows, 2)
        if better.mean_grade - worse.mean_grade >= 1
    ]
    assert mean(outcomes) >= share


def test_scores_are_independent_of_held_out_grades(spark, odd_dir, tmp_path):
    index = load_field_index(spark, odd_dir)
    searches = load_table(spark, odd_dir, "saved_searches")
    labels = load_table(spark, odd_dir, "relevance_labels")
    grade = col("grade")
    reversed_grade = when(is_held_out("book_id"), 3 - grade).otherwise(grade)
    corrupted_labels = labels.withColumn("grade", reversed_grade)
    original_scores, corrupted_scores = (
        {
            r[:2]: r.score
            for r in train_and_score(index, searches, df, str(path)).collect()
        }
        for path, df in (
            (tmp_path / "true", labels),
            (tmp_path / "false", corrupted_labels),
        )
    )
    assert original_scores == pytest.approx(corrupted_scores)


def test_recovers_synthetic_topics(spark, tmp_path):
    rng = Random(5)
    words_by_topic = {
        topic: [f"{topic}{n}" for n in range(40)] for topic in ("sea", "war", "art")
    }
    texts = {
        f"{topic}-{i}": " the ".join(rng.choices(words, k=12))
        for topic, words in words_by_topic.items()
        for i in range(150)
    }
    index = create_index(spark, **{v.DESCRIPTION: texts})
    mixtures = compute_topic_mixtures(index, str(tmp_path / "model"), n_topics=3)
    dominant_topics = mixtures.filter("topic_rank = 1").collect()
    assert len(dominant_topics) == len(texts)
    assert (
        mean(
            term[:3] == row.book_id[:3]
            for row in dominant_topics
            for term in row.top_terms
        )
        > 0.95
    )


def test_topic_proportions_sum_to_one_per_book(spark, samples):
    mixtures = learning.description_topics(spark, str(samples / "sf0.001"))
    descriptions = load_table(spark, str(samples / "sf0.001"), "field_values").filter(
        (col("field") == v.DESCRIPTION) & col("value").isNotNull()
    )
    assert set(collect_sorted_rows(mixtures.select("book_id"))) == set(
        collect_sorted_rows(descriptions.select("book_id"))
    )
    mixtures = mixtures.join(
        descriptions.filter(size(terms("value")) > 0), "book_id", "left_semi"
    )
    totals = [total for _, total in mixtures.groupBy("book_id").sum("share").collect()]
    assert totals and totals == pytest.approx([1.0] * len(totals))


def test_recovers_topics_when_all_terms_are_frequent(spark, tmp_path):
    rng = Random(6)
    texts = {
        f"{topic}-{i}": " ".join(f"{topic}{rng.randrange(10)}" for _ in range(12))
        for topic in ("sea", "war")
        for i in range(100)
    }
    index = create_index(spark, **{v.DESCRIPTION: texts | {"wordless": "..."}})
    mixtures = compute_topic_mixtures(index, str(tmp_path / "model"), n_topics=2)
    dominant_topics = mixtures.filter("topic_rank = 1").collect()
    assert len(dominant_topics) == len(texts)
    assert all(
        term[:3] == row.book_id[:3] for row in dominant_topics for term in row.top_terms
    )
    assert collect_sorted_rows(mixtures.filter("book_id = 'wordless'")) == [
        ("wordless", None, None, None, None)
    ]


def test_topic_training_includes_all_books_and_rare_terms(spark, tmp_path):
    texts = {f"m.{i}": f"shared only{i}" for i in range(4000)}
    compute_topic_mixtures(
        create_index(spark, **{v.DESCRIPTION: texts}),
        str(tmp_path / "model"),
        n_topics=2,
    )
    hashing_tf, _, lda_model = PipelineModel.load(str(tmp_path / "model")).stages
    weights = lda_model.topicsMatrix().toArray().sum(axis=1)
    rare_term_indices = {hashing_tf.indexOf(text.split()[1]) for text in texts.values()}
    assert lda_model.getSubsamplingRate() == 1
    assert weights[list(rare_term_indices)].min() > median(weights)


def test_topic_training_runs_no_mllib_lda_iterations(spark, tmp_path, monkeypatch):
    original_fit, max_iters = LDA._fit, []

    def record_and_fit(lda: LDA, df):
        max_iters.append(lda.getMaxIter())
        return original_fit(lda, df)

    monkeypatch.setattr(LDA, "_fit", record_and_fit)
    index = create_index(
        spark, **{v.DESCRIPTION: {f"m.{n}": f"sea ship{n}" for n in range(20)}}
    )
    assert (
        compute_topic_mixtures(
            index, str(tmp_path / "model"), n_topics=2, iterations=2
        ).count()
        == 40
    )
    assert not any(max_iters)
    assert PipelineModel.load(str(tmp_path / "model")).stages[-1].getMaxIter() == 2


@pytest.mark.parametrize("n_texts", [1, 300])
def test_batched_lda_matches_mllib_topics(spark, settings, n_texts):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = Random(7)
    lengths = [2000, *(rng.randrange(30) for _ in range(n_texts - 1))]
    texts = [
        (n, [f"w{rng.randrange(900)}" for _ in range(k)]) for n, k in enumerate(lengths)
    ]
    df = create_df(spark, texts, "id int, tokens array<string>").repartition(3, "id")
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=512)
    df = hashing_tf.transform(df.sortWithinPartitions("id"))
    lda = LDA(k=4, maxIter=6, seed=1, subsamplingRate=1.0, learningOffset=0.1)
    lda.setParams(
        topicConcentration=0.01, docConcentration=[1.0], optimizeDocConcentration=False
    )
    batched_topics, mllib_topics = (
        estimator.fit(df).topicsMatrix().toArray()
        for estimator in (BatchedLDA(lda), lda)
    )
    assert batched_topics == pytest.approx(mllib_topics, rel=1e-6)


def test_model_size_is_bounded_with_many_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_WEIGHTS", 100_000)
    rows = [(f"g{i}", [f"a{i}", f"b{i}"]) for i in range(50)]
    examples = [
        ("m", label, held_out, tokens)
        for label, tokens in rows
        for held_out in (False, True)
    ]
    predictions = train_and_predict(
        create_df(spark, examples, EXAMPLES_SCHEMA), str(tmp_path / "model")
    )
    assert predictions.filter("predicted != label").isEmpty()
    assert (
        PipelineModel.load(str(tmp_path / "model")).stages[-2].theta.values.size
        == 100_000
    )
