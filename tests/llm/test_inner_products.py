"""Test that pruned top-k inner product search exactly matches brute force."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from entityforge.llm import inner_products
from entityforge.llm.inner_products import top_inner_products
from tests.building import create_df
from tests.llm.corpora import with_clashing_columns


def search(spark, queries, vectors, element_type="bigint", **options) -> list[tuple]:
    input_dfs = (
        with_clashing_columns(
            create_df(spark, rows, f"{id_col} bigint, vector array<{element_type}>")
        )
        for id_col, rows in (("query_id", queries), ("vec_id", vectors))
    )
    return sorted(map(tuple, top_inner_products(*input_dfs, **options).collect()))


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def uneven(n_vectors: int) -> np.ndarray:
    """Generate vectors with skewed norms and most variance in a few non-axis-aligned directions."""
    rng = np.random.default_rng(1)
    latent = rng.normal(size=(n_vectors, 16)) * 0.6 ** np.arange(16)
    projected = latent @ rng.normal(size=(16, 16))
    return (projected * rng.lognormal(4, 1, (n_vectors, 1))).astype(np.int64)


@pytest.mark.parametrize(
    "matrix",
    [
        pytest.param(uneven(1500), id="uneven"),
        pytest.param(
            np.random.default_rng(2).integers(-1, 2, (1500, 3)), id="copies-and-ties"
        ),
        pytest.param(
            np.random.default_rng(3).integers(3, size=(600, 4)) + 2**30, id="huge"
        ),
    ],
)
def test_results_match_brute_force_across_blocks(spark, matrix):
    vectors = list(enumerate(matrix.tolist()))
    actual = search(
        spark, vectors[::5], vectors, k=7, skip_own_id=True, block_numbers=3000
    )
    assert actual == brute_force_top_k(vectors[::5], vectors, 7)


def test_pruning_skips_most_pairs(monkeypatch):
    matrix = uneven(20_000)
    pair_counts = []
    original_exact_scores = inner_products._exact_scores

    def spy_exact_scores(queries, left, vectors, right):
        pair_counts.append(len(left))
        return original_exact_scores(queries, left, vectors, right)

    monkeypatch.setattr(inner_products, "_exact_scores", spy_exact_scores)
    norms = np.linalg.norm(matrix, axis=1)
    vector_table = pa.table(
        {"id": range(len(matrix)), "vector": matrix.tolist(), "norm": norms}
    )
    rotation = np.linalg.svd(matrix, full_matrices=False).Vh.T
    queries = vector_table.slice(0, 100).append_column("floor", [[-inf] * 100])
    inner_products._scan_tile(
        queries, vector_table, inner_products._SearchContext(rotation, 4, 10, False)
    )
    assert sum(pair_counts) < 0.01 * len(queries) * len(vector_table)


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [nan, 1.0]),
        (4, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = [
        *invalid_rows,
        (5, [0.5]),
        (6, []),
        *[(7, [-1.0, -1.0])] * 2,
        (8, [0.0, 0.25]),
    ]
    actual = search(spark, [*invalid_rows, (0, [1.0, 2.0, 3.0])], vectors, "double")
    assert actual == [(0, 1, 5, 0.5), (0, 2, 8, 0.5), (0, 3, 6, 0.0), (0, 4, 7, -3.0)]


def test_returns_no_rows_without_candidates_and_raises_on_overflow(spark):
    vectors = [(1, [2**40])]
    assert search(spark, [], vectors) == search(spark, vectors, []) == []
    assert search(spark, [(1, [1])], vectors, skip_own_id=True) == []
    with pytest.raises(OverflowError):
        search(spark, vectors, vectors)
