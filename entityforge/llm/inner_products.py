"""Exact top-k inner product search that prunes most pairs without scoring them.

The pruning follows LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017):

- Vectors are scanned by descending norm. A query terminates early once even a parallel vector would
  score below its current k-th best.
- All vectors are rotated into their SVD basis, so the leading coordinates account for most of a
  score. A partial sum over them, plus the product of the residual norms, is an upper bound on the
  score by the Cauchy-Schwarz inequality. Only pairs whose bound reaches the k-th best are scored.

The vectors are range-partitioned by norm into blocks. Every query scans the first block, and then
only the blocks that can still improve its top k. Each task holds one block from each side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from entityforge.llm.columns import literal_array
from entityforge.plans.partitioning import repartition_for_fan_out
from entityforge.plans.ranking import top_per_group
from entityforge.plans.scratch import materialize

BLOCK_NUMBERS = 2**21
# Partial sums use the leading singular vectors that capture this fraction of the squared norms.
HEAD_ENERGY = 0.85
# Bounds are widened by far more than any rounding error, so no tie is ever pruned.
_SLACK = 1e-9
_QUERIES_AT_ONCE = 256
_FIRST_STRIP = 64
_WIDEST_STRIP = 4096
_TILE = ("query_block", "block")


class _SketchedVectors(NamedTuple):
    """Vectors and their sketches: the leading rotated coordinates followed by the residual norm."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    sketches: np.ndarray


class _SearchContext(NamedTuple):
    """Parameters shared by all tasks of a search."""

    rotation: np.ndarray
    n_head: int
    k: int
    skip_own_id: bool


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_numbers: int = BLOCK_NUMBERS,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``(query_id, rank, vec_id, score)``.

    The inputs are ``(query_id, vector)`` and ``(vec_id, vector)``. If there are fewer than ``k``
    vectors, all are returned; ties go to the smaller id. Scores are exact integers if both sides
    hold integers, and doubles otherwise. Raises ``OverflowError`` if an integer score might not fit
    in 64 bits.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are deduplicated by keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is. ``block_numbers`` limits the
    number of vector components per block and does not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    )
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    valid_queries = materialize(_clean_vectors(queries, "query_id", score_type))
    # Ties between duplicate vectors go to the smaller ids, so the rest can never reach the top k.
    capped_vectors = top_per_group(
        _clean_vectors(vectors, "vec_id", score_type), ["vector"], ["id"], k + 1, "n"
    )
    candidates = materialize(capped_vectors.drop("n"))

    stats = count("*").alias("n"), F.max(size("vector")).alias("width"), F.max("norm")
    n_queries, query_dim, max_query_norm = valid_queries.agg(*stats).first()
    n_candidates, dim, max_norm = candidates.agg(*stats).first()
    if not n_queries or not n_candidates:
        schema = f"query_id bigint, rank int, vec_id bigint, score {score_type}"
        return vectors.sparkSession.createDataFrame([], schema)
    if score_type == "bigint" and max_query_norm * max_norm * (1 + _SLACK) >= 2**63:
        raise OverflowError(
            "Scores might not fit in 64 bits; scale the vectors or pass doubles"
        )
    dim = max(dim, query_dim, 1)
    context = _SearchContext(
        *_compute_singular_vectors(candidates, dim), k, skip_own_id
    )

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_candidates * dim / block_numbers), parallelism)
    by_norm = candidates.repartitionByRange(n_blocks, desc("norm"), "id")
    blocks = materialize(by_norm.withColumn("block", spark_partition_id()))
    n_query_blocks = math.ceil(n_queries * dim / block_numbers)
    return _search_blocks(valid_queries, n_query_blocks, blocks, context, score_type)


def _clean_vectors(df: DataFrame, id_column: str, element_type: str) -> DataFrame:
    vector = col("vector")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(col(id_column).isNotNull() & is_finite)
        .groupBy(col(id_column).cast("bigint").alias("id"))
        .agg(F.max(vector.cast(f"array<{element_type}>")).alias("vector"))
        .withColumn("norm", sqrt(squared_norm))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _compute_singular_vectors(vectors: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors of all rows and the number to use in partial sums."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        nonzero_idx = np.flatnonzero(gram)
        yield pa.record_batch({"cell": nonzero_idx, "value": gram.flat[nonzero_idx]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_gram_matrix, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


def _search_blocks(
    queries: DataFrame,
    n_query_blocks: int,
    blocks: DataFrame,
    context: _SearchContext,
    score_type: str,
) -> DataFrame:
    def scan(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _scan_tile(queries, candidates, context)

    def probe_blocks(probes: DataFrame, target_blocks: DataFrame) -> DataFrame:
        query_blocks = sequence(lit(0).cast("bigint"), lit(n_query_blocks - 1))
        replicated = target_blocks.withColumn("query_block", explode(query_blocks))
        left, right = (
            repartition_for_fan_out(df, *_TILE).groupBy(*_TILE)
            for df in (probes, replicated)
        )
        schema = f"query_id bigint, vec_id bigint, score {score_type}"
        return left.cogroup(right).applyInArrow(scan, schema)

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], context.k, "rank"
        )

    block_ids, max_norms = zip(
        *sorted(blocks.groupBy("block").max("norm").collect()), strict=True
    )
    no_threshold = lit(-math.inf)
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("id"), lit(n_query_blocks))
    )
    initial_probes = queries.withColumns(
        {"block": lit(block_ids[0]), "floor": no_threshold}
    )
    initial_hits = materialize(
        select_top_k(
            probe_blocks(initial_probes, blocks.filter(col("block") == block_ids[0]))
        )
    )

    thresholds = initial_hits.filter(col("rank") == context.k).selectExpr(
        "query_id AS id", "score"
    )
    eligible_norms = F.filter(
        literal_array(max_norms[1:], "double"),
        lambda max_norm: max_norm * col("norm") * (1 + _SLACK) >= col("floor"),
    )
    eligible_blocks = F.slice(
        literal_array(block_ids[1:], "int"), 1, size(eligible_norms)
    )
    routed_queries = materialize(
        queries.join(thresholds, "id", "left")
        .withColumn("floor", coalesce(col("score").cast("double"), no_threshold))
        .select(*queries.columns, "floor", eligible_blocks.alias("block"))
    )
    last_block_id = routed_queries.agg(F.max(array_max("block"))).first()[0] or 0
    target_blocks = blocks.filter(col("block").between(block_ids[0] + 1, last_block_id))
    hits = probe_blocks(
        routed_queries.withColumn("block", explode("block")), target_blocks
    )
    hits = hits.unionByName(initial_hits.drop("rank"))
    return select_top_k(hits).select("query_id", "rank", "vec_id", "score")


def _sketch_vectors(table: pa.Table, context: _SearchContext) -> _SketchedVectors:
    values = _to_matrix(table["vector"], len(context.rotation))
    head, residual = np.hsplit(values @ context.rotation, [context.n_head])
    sketches = np.column_stack([head, np.linalg.norm(residual, axis=1)])
    return _SketchedVectors(
        table["id"].to_numpy(), values, table["norm"].to_numpy(), sketches
    )


def _scan_tile(
    queries: pa.Table, candidates: pa.Table, context: _SearchContext
) -> pa.Table:
    sorted_candidates = _sketch_vectors(
        candidates.sort_by([("norm", "descending")]), context
    )
    hits = []
    for offset in range(0, len(queries) or 1, _QUERIES_AT_ONCE):
        batch = queries.slice(offset, _QUERIES_AT_ONCE)
        thresholds = batch["floor"].to_numpy().copy()
        hits.append(
            _scan(
                _sketch_vectors(batch, context), thresholds, sorted_candidates, context
            )
        )
    return pa.concat_tables(hits)


def _scan(
    queries: _SketchedVectors,
    thresholds: np.ndarray,
    vectors: _SketchedVectors,
    context: _SearchContext,
) -> pa.Table:
    """Return each query's top-k hits that meet its threshold, which rises to the k-th best score."""
    rows, ids, scores = np.zeros(0, np.intp), vectors.ids[:0], vectors.values[:0, 0]
    start, chunk_size = 0, _FIRST_STRIP
    while start < len(vectors.ids):
        norm_bounds = queries.norms * vectors.norms[start]
        min_scores = thresholds - _SLACK * norm_bounds
        active = np.flatnonzero(norm_bounds >= min_scores)
        if not len(active):
            break
        sketch_bounds = (
            queries.sketches[active] @ vectors.sketches[start : start + chunk_size].T
        )
        query_idx, vector_idx = np.nonzero(sketch_bounds >= min_scores[active, None])
        query_idx = active[query_idx]
        vector_idx = vector_idx + start
        exact_scores = _exact_scores(
            queries.values, query_idx, vectors.values, vector_idx
        )
        is_hit = exact_scores >= min_scores[query_idx]
        if context.skip_own_id:
            is_hit &= queries.ids[query_idx] != vectors.ids[vector_idx]

        rows, scores = np.append(rows, query_idx[is_hit]), np.append(
            scores, exact_scores[is_hit]
        )
        ids = np.append(ids, vectors.ids[vector_idx[is_hit]])
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1
        kth_idx = order[ranks == context.k]
        thresholds[rows[kth_idx]] = np.maximum(
            thresholds[rows[kth_idx]], scores[kth_idx]
        )
        rows, ids, scores = (
            values[order[ranks <= context.k]] for values in (rows, ids, scores)
        )
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _WIDEST_STRIP)
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": scores})


def _exact_scores(
    queries: np.ndarray, left: np.ndarray, vectors: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = len(left) * queries.shape[1] // BLOCK_NUMBERS + 1
    chunks = zip(
        np.array_split(left, n_chunks), np.array_split(right, n_chunks), strict=True
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", queries[a], vectors[b]) for a, b in chunks]
    )
