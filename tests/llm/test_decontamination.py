"""Test that leaks of synthetic benchmark items are detected without flagging clean documents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entityforge.llm.alignment import score_upper_bound, smith_waterman
from entityforge.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [generate_text(1000 + i, 40) for i in range(5)] + [
    generate_text(2000, 400)
]
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def edited(text: str, interval: int, template: str) -> str:
    words = enumerate(text.split(), 1)
    return " ".join(
        word if position % interval else template.format(word)
        for position, word in words
    )


def compute_local_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == compute_local_alignment_score(item, passage)
        == compute_local_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(item, passage) >= compute_local_alignment_score(
        item, passage
    )


def test_detects_exact_and_near_duplicates_but_not_fragments(spark):
    leaks = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n "),
        edited(BENCHMARK_ITEMS[2], 4, "other"),
        edited(BENCHMARK_ITEMS[3], 5, ""),
        edited(BENCHMARK_ITEMS[4], 3, "{} indeed"),
        " ".join(BENCHMARK_ITEMS[5].split()[100:160]),
    ]
    words = BENCHMARK_ITEMS[0].split()
    fragmented_text = f" {generate_text(3, 30)} ".join(
        " ".join(words[start : start + 4]) for start in range(0, 40, 4)
    )
    clean_passages = [
        " ".join(words[:12]),
        " ".join(reversed(words)),
        fragmented_text,
        "",
    ]
    texts = [
        f"é {generate_text(1, 300)} {passage} {generate_text(2, 300)}"
        for passage in leaks + clean_passages
    ]
    benchmark_df = create_df(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)
    actual = sorted(find_leaks(documents(spark, texts), benchmark_df).collect())
    assert [row[:2] for row in actual] == [(i, i) for i in range(len(leaks))]
    assert [texts[row.doc_id][row.start : row.end] for row in actual[:2]] == leaks[:2]
    # The third leak aligns with 30 matches and 9 mismatches.
    assert [row.similarity for row in actual[:3]] == pytest.approx(
        [1, 1, (60 - 9) / 80]
    )


def test_detects_leaks_despite_heavy_duplication_and_shared_question_prefix(spark):
    question = generate_text(4, 12)
    items = [(i, f"{question} {generate_text(3000 + i, 28)}") for i in range(30)]
    texts = [
        f"{generate_text(n, 9)} {edited(items[7][1], 5, 'other')}" for n in range(200)
    ]
    texts += [f"{question} {generate_text(i, 40)}" for i in range(200)]
    leaks_df = find_leaks(
        documents(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == [(i, 7) for i in range(200)]


@pytest.mark.parametrize("n_copies", [100, 101])
def test_detects_near_duplicates_and_excerpts_regardless_of_document_frequency(
    spark, n_copies
):
    items = [generate_text(5000, 18), BENCHMARK_ITEMS[5]]
    passages = [edited(items[0], 4, "other"), " ".join(items[1].split()[100:160])]
    # Vary the prefix length so identical passages appear at different offsets.
    texts = [
        f"{'intro ' * (n % 70)}{passage}"
        for passage in passages
        for n in range(n_copies)
    ]
    actual = find_leaks(
        documents(spark, texts), create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    ).collect()
    assert sorted(
        (*row[:3], texts[row.doc_id][row.start : row.end]) for row in actual
    ) == [
        (item_id * n_copies + n, item_id, score, passages[item_id])
        for item_id, score in enumerate([24, 120])
        for n in range(n_copies)
    ]


@pytest.mark.parametrize("n_items", [20, 21])
def test_reports_shared_text_as_leak_for_each_item(spark, n_items):
    passage, prefix, suffix, question = (
        generate_text(6000 + n, n) for n in (100, 15, 14, 12)
    )
    items = [f"{passage} {generate_text(7000 + n, 10)}" for n in range(n_items)]
    items += [f"{prefix} variant{n} {suffix}" for n in range(n_items)]
    items += [f"{question} {generate_text(8000 + n, 28)}" for n in range(n_items)]
    # The third document's only seed matches are in the shared question, which alone is not a leak.
    edited_text = f"{question} indeed {edited(generate_text(8000, 28), 3, 'other')}"
    texts = [passage, f"{prefix} other {suffix}", edited_text, question]
    leaks_df = find_leaks(
        documents(spark, texts), create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert sorted(row[:3] for row in leaks_df.collect()) == [
        *((0, n, 200) for n in range(n_items)),
        *((1, n_items + n, 57) for n in range(n_items)),
        (2, 2 * n_items, 52),
    ]


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    items = [
        (7, BENCHMARK_ITEMS[0]),
        (3, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (1, None),
        (2, "a b"),
    ]
    benchmark_df = with_clashing_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    clean_rows = [(3, "a b"), (3, "a b"), (4, ""), (None, None)]
    contaminated_rows = [
        (1, f"{generate_text(5, 200_000)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}"),
        *[(2, BENCHMARK_ITEMS[2])] * 2,
    ]
    docs_df = with_clashing_columns(
        create_df(
            spark,
            [*contaminated_rows, *clean_rows, (None, BENCHMARK_ITEMS[1])],
            DOCUMENTS_SCHEMA,
        )
    )

    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(
        flagged_df.select("doc_id", "contaminated", "n_items", "item_id")
    ) == [
        (1, True, 2, 3),
        *[(2, True, 1, None)] * 2,
        *((doc_id, False, 0, None) for doc_id, _ in clean_rows),
        (None, True, 1, 5),
    ]
    expected_df = with_clashing_columns(create_df(spark, clean_rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(expected_df)


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    docs_df = documents(spark, BENCHMARK_ITEMS)
    benchmark_df = create_df(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        BENCHMARK_ITEMS
    )
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
