"""BM25 relevance scoring (Robertson and Zaragoza, 2009) and hit ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, log, rint

# Standard BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1 = 1.2
B = 0.75

RANKING_DECIMALS = 6


def idf() -> Column:
    """Compute inverse document frequency from the ``df`` and ``n_books`` columns."""
    return log(1 + (col("n_books") - col("df") + 0.5) / (col("df") + 0.5))


def bm25_saturation(term_freq: Column) -> Column:
    """Compute saturated term frequency (below 1) using the ``length`` and ``avg_len`` columns."""
    return term_freq / (term_freq + K1 * (1 - B + B * col("length") / col("avg_len")))


def round_score(score: Column) -> Column:
    """Scale and round a score so that floating-point summation order does not affect ranking."""
    return rint(score * 10**RANKING_DECIMALS)


def score_desc_order(
    score: Column | str = "score", tie_break: str = "book_id"
) -> list[Column]:
    """Return sort keys for rounded score descending, then ``tie_break`` ascending."""
    return [
        round_score(col(score) if isinstance(score, str) else score).desc(),
        col(tie_break),
    ]
