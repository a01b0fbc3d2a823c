"""Tests for the corpus queries, run against the sample tables."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from zlib import crc32

import pytest

from entityforge.llm import queries, queries_sql
from tests.building import create_df, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.llm.test_simhash import simhash


@pytest.fixture(scope="module")
def tables(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, tables) -> dict:
    return {
        row.doc_id: row
        for row in queries.read_table(spark, tables, "documents").collect()
    }


@pytest.mark.parametrize("name", ["document_perplexities", "nearest_embeddings"])
def test_query_matches_reference_sql(spark, tables, name):
    expected = run_sql(getattr(queries_sql, name.upper()), tables)
    assert_same_rows(getattr(queries, name)(spark, tables).toArrow(), expected)


def test_shards_contain_every_document_and_are_balanced_by_size(
    spark, tables, documents
):
    rows = queries.document_shards(spark, tables).collect()
    shard_sizes = Counter()
    texts = {doc_id: row.text.encode() for doc_id, row in documents.items()}
    expected = [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), shard_sizes.total() / 8), abs=max_doc_size
    )


def test_pages_without_aliases_get_verdict_from_matching_rule(spark, tables):
    actual = {
        (row.rule, row.verdict)
        for row in queries.page_verdicts(spark, tables).collect()
    }
    rule_verdicts = {(host + path, action) for host, path, action in queries.URL_RULES}
    assert actual == rule_verdicts | {(None, "allow")}


def test_predicts_language_of_held_out_documents(spark, tables, documents):
    rows = queries.document_languages(spark, tables).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in documents if crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(
        row.lang_pred == documents[row.doc_id].lang for row in rows
    ) >= 0.99 * len(rows)


def test_main_text_matches_article_element(spark, tables):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, tables, "pages").collect()
    rows = queries.page_main_texts(spark, tables).collect()
    assert {r.page_id: r.text for r in rows} == {
        p.page_id: extract_article_text(p.html) for p in pages
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, tables, documents
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize_text(item.text)
        for item in queries.read_table(spark, tables, "benchmark").collect()
    ]
    texts = {doc_id: normalize_text(row.text) for doc_id, row in documents.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, tables).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected


def test_detects_toxic_documents_in_held_out_set(spark, samples, tmp_path):
    source_dir = samples / "sf0.1"
    labels_df = spark.read.parquet(str(source_dir / "labels.parquet"))
    labels_df.filter("doc_id % 5 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    predictions_df = queries.document_severities(
        spark, str(tmp_path)
    ).withColumnRenamed("toxic", "flagged")
    held_out_rows = predictions_df.join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.flagged) for row in held_out_rows)
    assert confusion_matrix[1, True] >= 3 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_curriculum_mix_meets_per_source_targets(spark, tables, documents):
    rows = queries.curriculum_mix(spark, tables).collect()
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[documents[row.doc_id].source] += row.taken
    targets = {documents[row.doc_id].source: row.target for row in rows}
    assert len(rows) == len(documents)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert sampled_words == pytest.approx(
        targets, abs=max(row.size for row in rows) / 2
    )


def test_curriculum_mix_reports_duplicate_and_null_id_rows_separately(spark, tmp_path):
    rows = [(1, "a b", "s")] * 3 + [(None, "c", "s"), (None, "d", "s"), (2, None, "s")]
    rows += [(3, "e " * 20, "t")]
    create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.curriculum_mix(spark, str(tmp_path)).select(
        "doc_id", "size", "taken"
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 2, 4)] * 3,
        (2, 0, 0),
        (3, 20, 20),
        *[(None, 1, 2)] * 2,
    ]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, tables, documents):
    rows = queries.simhash_components(spark, tables).collect()
    expected = {
        doc_id: f"{simhash(row.text, 3) % 2**64:016x}"
        for doc_id, row in documents.items()
    }
    assert {row.doc_id: row.fingerprint for row in rows} == expected
