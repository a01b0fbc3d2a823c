"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key size part bucket lot origin offset copy hits result _carried0 _route a.b".split()


def generate_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate random text. Different seeds are unlikely to share long word sequences."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
