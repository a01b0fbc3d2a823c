"""Queries that apply each corpus operator to a full table with production settings.

Every query takes the Spark session and a directory containing the Parquet tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    row_number,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from entityforge.llm.backoff import score_leave_one_out
from entityforge.llm.decontamination import flag_contaminated
from entityforge.llm.inner_products import top_inner_products
from entityforge.llm.language_id import identify_languages, train_language_model
from entityforge.llm.mixing import mix_by_curriculum
from entityforge.llm.sharding import sort_into_shards, text_size
from entityforge.llm.simhash import near_duplicate_components
from entityforge.llm.site_templates import extract_main_text
from entityforge.llm.toxicity import (
    SeverityModel,
    grade_documents,
    train_severity_model,
)
from entityforge.llm.url_filter import ALLOW, BLOCK, classify_pages
from entityforge.plans.partitioning import spread

N_SHARDS = 8
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
# Weights at the start, middle and end of a run. They average 5, 2 and 1, and always sum to 8:
# training starts mostly on the main sources and gradually shifts toward the others.
CURRICULA = ([6.0, 5.0, 4.0], [1.5, 2.0, 2.5], [0.5, 1.0, 1.5])
VECTOR_SCALE = 1024
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"), "doc_id")


def build_severity_model(spark: SparkSession, sf_dir: str) -> SeverityModel:
    """Train a severity model using the ``toxic`` column of the labels table as grades."""
    grades = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_severity_model(read_table(spark, sf_dir, "documents"), grades)


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    columns = [list(column) for column in zip(*URL_RULES, strict=True)]
    return spark.createDataFrame(pa.table(columns, names=["host", "path", "action"]))


def build_source_schedule(documents: DataFrame) -> DataFrame:
    """Assign ``CURRICULA`` to the sources round-robin, in code-point order with nulls last."""
    curriculum_idx = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(CURRICULA)
    weights = array(*map(lit, CURRICULA))[curriculum_idx]
    return documents.select("source").distinct().withColumn("weights", weights)


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_leave_one_out(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position and checksum across eight shards balanced by byte size.

    Documents are ordered by text hash, which shuffles them and keeps duplicate texts adjacent.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    sort_keys = [xxhash64("text"), col("doc_id")]
    return sort_into_shards(documents, sort_keys, text_size(), N_SHARDS).select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top ten others by fixed-point inner product."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * VECTOR_SCALE
        return when(F.abs(scaled) < math.inf, floor(scaled))

    vector = transform("embedding", to_fixed_point).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, vectors, k=10, skip_own_id=True)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether ``URL_RULES`` allow each page, matching its URL or one of its aliases."""
    return classify_pages(read_table(spark, sf_dir, "pages"), build_url_rules(spark))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(
        read_table(spark, sf_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_documents(spark, sf_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site template boilerplate."""
    texts = extract_main_text(spread(read_table(spark, sf_dir, "pages"), "page_id"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and locate the closest match."""
    return flag_contaminated(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def document_severities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity and the resulting toxicity flag."""
    return grade_documents(
        _read_documents(spark, sf_dir), build_severity_model(spark, sf_dir)
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first occurrence.

    Every input row gets its own result, including duplicates and rows with a null id.
    """
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "text"
    )
    schedule = build_source_schedule(documents)
    mix = mix_by_curriculum(
        documents, schedule, MIX_BUDGET, MAX_EPOCHS, keep_unused=True
    )
    return mix.filter(zeroifnull("epoch") == 0).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("n_readings") * col("size")).alias("taken"),
        col("position").alias("first_position"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components = near_duplicate_components(
        _read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
