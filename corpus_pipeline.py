"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64

from entityforge.llm import queries
from entityforge.llm.columns import stash_columns, restore_columns
from entityforge.llm.decontamination import drop_contaminated
from entityforge.llm.mixing import mix_by_curriculum
from entityforge.llm.sharding import sort_into_shards, text_size
from entityforge.llm.simhash import drop_near_duplicates
from entityforge.llm.toxicity import filter_toxic_documents
from entityforge.plans.scratch import materialize, replace_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    return filter_toxic_documents(docs, queries.build_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Exact duplicate rows form a cluster, as do texts with no words.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an exact or edited copy of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per sample. Texts with no words are excluded."""
    stashed_df = stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    schedule = queries.build_source_schedule(docs)
    mixed_df = mix_by_curriculum(
        stashed_df, schedule, queries.MIX_BUDGET, queries.MAX_EPOCHS
    )
    return restore_columns(mixed_df, docs.columns)


def _get_row_order_keys(docs: DataFrame) -> list[Column]:
    """Return sort keys that reproduce Spark's write order, or no keys for non-Parquet input."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    partition_id = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    file_index = regexp_extract(metadata["file_name"], r"[-.]c(\d+)\.", 1).try_cast(
        "bigint"
    )
    return [partition_id, file_index, metadata["row_index"]]


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, splitting rows in write order into shards of equal byte size.

    Reading by shard and then by slot therefore preserves the curriculum order. Rows with no
    write order are shuffled by hash. A null text counts as one byte.
    """
    sort_keys = [*_get_row_order_keys(docs), xxhash64("doc_id", "text")]
    return sort_into_shards(docs, sort_keys, text_size(), queries.N_SHARDS, tolerance=0)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Each result is deleted once the next is written, so at most two are stored at a time.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
