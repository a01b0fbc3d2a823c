"""Invert term lists into per-term positions, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def invert_passages(passages: DataFrame) -> DataFrame:
    """Return one row per passage and distinct ``term``, with its ``positions`` in ascending order.

    Each passage has a ``field``, its ``terms`` and the position ``start`` of the first term. All
    columns except ``terms`` and ``start`` are passed through. Each output batch is sorted by field
    and term, so a downstream sort only has to merge sorted runs.
    """
    passthrough_cols = [
        name for name in passages.columns if name not in ("terms", "start")
    ]
    posting_cols = (expr("string(NULL) AS term"), expr("array(int(NULL)) AS positions"))

    def dense_rank(strings: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(strings, null_encoding="encode")
        return (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.int64)[encoded.indices.to_numpy()]
        )

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten()
            if not len(terms):
                continue
            lengths = batch["terms"].value_lengths().fill_null(0).to_numpy()
            row_ids = np.repeat(np.arange(len(lengths)), lengths)
            position_offsets = batch["start"].to_numpy() - (
                np.cumsum(lengths) - lengths
            )
            sort_keys = dense_rank(batch["field"])[row_ids] << 32 | dense_rank(terms)
            order = np.argsort(sort_keys, kind="stable")
            sort_keys = sort_keys[order]
            row_ids = row_ids[order]
            group_starts = np.flatnonzero(
                np.diff(sort_keys, prepend=-1) | np.diff(row_ids, prepend=-1)
            )
            positions = pa.ListArray.from_arrays(
                pa.array(np.append(group_starts, len(order)), pa.int32()),
                pa.array(order + position_offsets[row_ids], pa.int32()),
            )
            yield (
                batch.select(passthrough_cols)
                .take(row_ids[group_starts])
                .append_column("term", terms.take(order[group_starts]))
                .append_column("positions", positions)
            )

    return passages.mapInArrow(
        invert_batches, passages.select(*passthrough_cols, *posting_cols).schema
    )
