"""Tests for ordinal regression of toxicity severity. Nonsense words stand in for toxic terms."""

from __future__ import annotations

import numpy as np
import pytest

from entityforge.llm.toxicity import (
    filter_toxic_documents,
    fit_cumulative_link,
    grade_documents,
    train_severity_model,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

GRADES_SCHEMA = "doc_id bigint, grade int"
TOXIC_WORD_BY_GRADE = {0: "", 1: "blorp", 2: "snarfle", 5: "grzznak"}


def generate_graded_texts(seeds: range) -> tuple[list[int], list[str]]:
    grades = [list(TOXIC_WORD_BY_GRADE)[seed % 4] for seed in seeds]
    return grades, [
        f"{generate_text(s, 30, 300)} {TOXIC_WORD_BY_GRADE[g]}"
        for s, g in zip(seeds, grades, strict=True)
    ]


@pytest.fixture(scope="module")
def model(spark):
    grades, texts = generate_graded_texts(range(400))
    labels = [*enumerate(grades), (1, 0), (2, None), (None, 9), (400, 9), (999, 9)]
    training_dfs = documents(spark, [*texts, None]), create_df(
        spark, labels, GRADES_SCHEMA
    )
    return train_severity_model(*map(with_clashing_columns, training_dfs))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 4)) < 0.3
    weights = [0, 1, 2, 3]
    thresholds = [0.5, 2, 4]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), levels, len(weights))
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades, texts = generate_graded_texts(range(1000, 1200))
    predictions = sorted(grade_documents(documents(spark, texts), model).collect())
    assert (
        model.grades.tolist() == list(TOXIC_WORD_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert [row.grade for row in predictions] == grades
    assert [row.severity for row in predictions] == pytest.approx(grades, abs=0.4)
    assert [row.toxic for row in predictions] == [grade > 0 for grade in grades]


def test_filter_removes_only_toxic_documents_regardless_of_length(spark, model):
    long_text = " ".join(f"calm{i}" for i in range(200_000))
    clean_rows = [(1, long_text), (2, ""), (2, ""), (None, None)]
    df = create_df(
        spark,
        [*clean_rows, (3, f"{long_text} GRZZNAKS!"), (None, "snarfle")],
        DOCUMENTS_SCHEMA,
    )
    expected_df = with_clashing_columns(create_df(spark, clean_rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(
        filter_toxic_documents(with_clashing_columns(df), model)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(grade_documents(df.limit(0), model)) == []


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(0, 3)], 3), ([(0, 0), (1, 2)], 2)]
)
def test_severity_is_constant_without_two_grades_on_distinct_texts(
    spark, labels, severity
):
    df = documents(spark, ["same", "same"])
    trained_model = train_severity_model(df, create_df(spark, labels, GRADES_SCHEMA))
    assert {row.severity for row in grade_documents(df, trained_model).collect()} == {
        severity
    }


def test_training_respects_max_rows(spark):
    df = documents(spark, [generate_text(seed, 5) for seed in range(50)])
    trained_model = train_severity_model(
        df, df.selectExpr("doc_id", "doc_id AS grade"), max_rows=6
    )
    assert len(trained_model.grades) == 6


def test_predicts_base_rate_without_word_features(spark):
    df = documents(spark, ["", "?", "!", "..."])
    trained_model = train_severity_model(
        df, create_df(spark, enumerate([0, 0, 0, 1]), GRADES_SCHEMA)
    )
    assert grade_documents(df, trained_model).first().severity == pytest.approx(
        0.25, abs=0.01
    )


def test_repeating_a_toxic_word_can_increase_the_grade(spark):
    def build_texts(seeds: range) -> list[str]:
        return [generate_text(seed, 30, 300) + " blorp" * (seed % 3) for seed in seeds]

    labels_df = create_df(
        spark, [(seed, seed % 3) for seed in range(300)], GRADES_SCHEMA
    )
    trained_model = train_severity_model(
        documents(spark, build_texts(range(300))), labels_df
    )
    predictions_df = grade_documents(
        documents(spark, build_texts(range(900, 930))), trained_model
    )
    assert [row.grade for row in sorted(predictions_df.collect())] == [0, 1, 2] * 10


def test_ambiguous_words_flag_short_text_but_do_not_accumulate_in_long_text(spark):
    def build_text(seed: int) -> str:
        ambiguous_words = (
            f"q{(seed + offset) % 9}" for offset in range(1 if seed % 4 else 5)
        )
        return " ".join([generate_text(seed, 30, 300), *ambiguous_words])

    labels_df = create_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(400)], GRADES_SCHEMA
    )
    trained_model = train_severity_model(
        documents(spark, map(build_text, range(400))), labels_df
    )
    long_text = " ".join(build_text(seed) for seed in range(1000, 1100) if seed % 4)
    predictions_df = grade_documents(
        documents(spark, [build_text(1000), build_text(1001), long_text]), trained_model
    )
    assert [row.toxic for row in sorted(predictions_df.collect())] == [
        True,
        False,
        False,
    ]
