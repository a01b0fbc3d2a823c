"""Tests that curriculum mixing meets per-source targets and follows the weight schedule."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from entityforge.llm.mixing import mix_by_curriculum
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    generate_text,
    with_clashing_columns,
)

SOURCE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"
WEIGHTS = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 4.0], None: [1.0], "tiny": [5.0]}
N_DOCUMENTS = {"fading": 600, "late": 300, None: 300, "tiny": 30, "unscheduled": 60}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, n in N_DOCUMENTS.items() for _ in range(n)]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 3 * 5), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)


def mix_with_weights(df, weights=WEIGHTS, **options):
    return mix_by_curriculum(
        df, create_df(df.sparkSession, weights.items(), SCHEDULE_SCHEMA), **options
    )


def test_targets_are_capped_by_max_epochs_and_positions_follow_inverse_cdf(corpus):
    rows = mix_with_weights(corpus, budget=1.5, max_epochs=2).collect()
    # "tiny" is capped at 600 words of the 19,350-word budget; the other sources split the rest 2:1:1.
    targets = {"fading": 9375, "late": 4687.5, None: 4687.5, "tiny": 600}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert [row.position for row in rows] == sorted(row.position for row in rows)

    def schedule_cdf(source: str | None, position: float) -> float:
        weights = WEIGHTS[source]
        grids = (np.linspace(0, end, 4001) for end in (position, 1))
        knots = np.linspace(0, 1, len(weights))
        return np.divide(
            *(np.trapezoid(np.interp(grid, knots, weights), grid) for grid in grids)
        )

    sampled_words, doc_counts = Counter(), Counter()
    for row in rows:
        midpoint = (sampled_words[row.source] + row.size / 2) / row.target
        assert schedule_cdf(row.source, row.position) == pytest.approx(
            midpoint, abs=1e-6
        )
        assert (
            row.epoch
            == doc_counts[row.doc_id]
            == sampled_words[row.source] // row.source_size
        )
        sampled_words[row.source] += row.size
        doc_counts[row.doc_id] += 1
    assert sampled_words == pytest.approx(targets, abs=7.5)


def test_order_depends_on_seed_but_not_on_partitioning(corpus, settings):
    baseline = mix_with_weights(corpus).collect()
    settings({"spark.sql.shuffle.partitions": "23"})
    assert (
        mix_with_weights(corpus.repartition(7)).collect()
        == baseline
        != mix_with_weights(corpus, seed=1).collect()
    )


def test_excess_budget_samples_every_scheduled_document_for_max_epochs(corpus, capsys):
    mixed_df = mix_with_weights(corpus, budget=9, max_epochs=3)
    expected = {source: 3 * N_DOCUMENTS[source] for source in WEIGHTS}
    assert Counter(row.source for row in mixed_df.collect()) == expected
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_nulls_duplicates_long_texts_and_degenerate_schedules(spark):
    docs = [
        (1, "a\x0bb", "s"),
        (1, "a\x0bb", "s"),
        (2, None, "s"),
        (3, " ", "wordless"),
    ]
    docs += [
        (4, "x", "null"),
        (5, "x", "empty"),
        (6, "x", "negative"),
        (None, "x " * 10**6, None),
    ]
    docs = with_clashing_columns(create_df(spark, docs, SOURCE_DOCUMENTS_SCHEMA))
    weights = {
        "s": [None, 1.0],
        "wordless": [1.0],
        None: [1.0],
        "null": None,
        "empty": [],
    }
    mixed_df = mix_with_weights(docs, weights | {"negative": [-1.0]}, keep_unused=True)
    result_df = mixed_df.select("doc_id", "size", "epoch", "target")
    assert collect_sorted_rows(result_df) == [
        *[(1, 2, 0, 4.0)] * 2,
        (2, 0, None, 4.0),
        (3, 0, None, 0.0),
        *((doc_id, 1, None, 0.0) for doc_id in (4, 5, 6)),
        (None, 10**6, 0, 1e6),
    ]
    assert all(
        row[name] == name
        for row in mixed_df.take(1)
        for name in CONFLICTING_COLUMN_NAMES
        if name != "size"
    )
    assert (
        mix_with_weights(docs.limit(0)).isEmpty()
        and mix_with_weights(docs, {}).isEmpty()
    )


def test_heavily_duplicated_row_is_spread_evenly_across_positions(spark):
    docs = [
        (i, generate_text(i, 4), "s") if i % 3 else (0, generate_text(0, 4), "s")
        for i in range(1800)
    ]
    docs = create_df(spark, docs, SOURCE_DOCUMENTS_SCHEMA)
    mixed_rows = mix_with_weights(docs, {"s": [1.0]}).collect()
    counts_by_quarter = Counter(
        int(row.position * 4) for row in mixed_rows if row.doc_id == 0
    )
    assert len(mixed_rows) == 1800
    assert counts_by_quarter == pytest.approx(dict.fromkeys(range(4), 150), abs=35)
    assert mix_with_weights(docs.repartition(7), {"s": [1.0]}).collect() == mixed_rows
