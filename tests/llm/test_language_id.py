"""Test error-correcting output codes and language identification on synthetic languages."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from entityforge.llm.language_id import (
    build_codewords,
    decode,
    identify_languages,
    train_language_model,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_clashing_columns

LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
LANGUAGES = [f"l{i}" for i in range(9)]


def generate_language_text(language: str, seed: int, n_words: int = 30) -> str:
    """Generate text from language-specific syllables. All languages share one alphabet."""
    language_rng = Random(language)
    text_rng = Random(seed)
    syllables = ["".join(language_rng.choices(ascii_lowercase, k=2)) for _ in range(25)]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(60)
    ]
    rows += [(1, None, "none"), (2, "123", "digits"), (None, "text", None), *rows[:5]]
    labelled_df = with_clashing_columns(
        create_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    )
    return train_language_model(labelled_df, rows_per_language=30)


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_decode_corrects_bit_error_rate_below_one_quarter(n_languages):
    codewords = build_codewords(n_languages)
    n_bits = codewords.shape[1]
    assert (codewords @ codewords.T <= np.eye(n_languages) * n_bits).all()
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()
    corrupted = codewords * np.where(np.arange(n_bits) < (n_bits - 1) // 4, -1, 1)
    scores = decode(corrupted, codewords, np.full(codewords.shape, 1 / n_bits))
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_zero_weight_bit_does_not_penalize_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[0.5, -1.0]])
    assert decode(margins, codewords, np.full((2, 2), 0.5)).argmax() == 1
    assert decode(margins, codewords, np.array([[1, 0], [0.5, 0.5]])).argmax() == 0


def test_identifies_language_of_unseen_texts(spark, model):
    expected = LANGUAGES * 20
    texts = [
        generate_language_text(language, 1000 + seed, 10).title()
        for seed, language in enumerate(expected)
    ]
    predictions = sorted(identify_languages(documents(spark, texts), model).collect())
    assert model.languages == LANGUAGES
    assert [row.lang_pred for row in predictions] == expected
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_mixed_texts_and_unknown_scripts_are_ambiguous(spark, model):
    texts = [
        f"{generate_language_text('l1', 1, 200)} {generate_language_text('l2', 2, 200)}",
        "Привет",
    ]
    mixed, unknown = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    assert mixed.ambiguous and mixed.lang_pred in ("l1", "l2")
    assert unknown.ambiguous and unknown.lang_pred in LANGUAGES


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = f"{generate_language_text('l1', 1, 20_000)} {generate_language_text('l2', 2, 100_000)}"
    rows = [(1, long_text), *[(2, "12 + 3")] * 2, (3, ""), (None, None)]
    predictions = collect_sorted_rows(
        identify_languages(
            with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)), model
        )
    )
    assert predictions[0][:2] == (1, "l2")
    assert predictions[1:] == [(doc_id, "und", 0.0, True) for doc_id in (2, 2, 3, None)]
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("languages", "expected"),
    [("", ("und", 0.0, True)), ("a", ("a", 1.0, False)), ("ba", ("a", 0.5, True))],
)
def test_trains_on_empty_single_or_indistinguishable_languages(
    spark, languages, expected
):
    rows = [(1, "same", language) for language in languages]
    trained_model = train_language_model(
        create_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["same"]), trained_model)
    ) == [(0, *expected)]
