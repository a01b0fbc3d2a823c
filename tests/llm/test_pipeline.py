"""Tests for each corpus pipeline stage. The corpus and its single toxic word are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.building import create_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, with_clashing_columns

BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40) for doc_id in range(90)} | {
    90: generate_text(90, 60_000),
    None: "a b",
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} snarfle" for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].upper(), 202: ""}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 40)} {BENCHMARK_ITEM}"}
EMPTY_DOCS = {150: None}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | EMPTY_DOCS
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = create_df(spark, rows + rows[:3], f"{DOCUMENTS_SCHEMA}, source string")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(0, 130, 2)]
    for name, df in {
        "documents": with_clashing_columns(docs_df).withColumn("position", lit("own")),
        "labels": create_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_stages_return_expected_documents_and_shards_preserve_curriculum_order(
    spark, tables, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = input_df = spark.read.parquet(f"{tables}/documents.parquet")
    doc_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids[name] = pq.read_table(tmp_path / name)["doc_id"].to_pylist()

    assert Counter(doc_ids["toxicity"]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *EMPTY_DOCS, 0, 1, 2]
    )
    assert Counter(doc_ids["near_duplicates"]) == Counter(
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, *EMPTY_DOCS]
    )
    assert Counter(doc_ids["decontamination"]) == Counter([*CLEAN_DOCS, *EMPTY_DOCS])
    assert (
        set(doc_ids["mixing"]) == set(CLEAN_DOCS)
        and max(Counter(doc_ids["mixing"]).values()) == 2
    )
    sharded_rows = docs_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in sharded_rows] == doc_ids["mixing"]
    assert (
        corpus_pipeline.run(spark, tables).orderBy("shard", "slot").collect()
        == sharded_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, tables, name):
    empty_df = create_df(spark, [], f"{DOCUMENTS_SCHEMA}, source string")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, tables).isEmpty()
