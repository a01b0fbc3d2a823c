"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import spark_partition_id

from entityforge.llm import ngram_tables
from entityforge.llm.backoff import count_ngrams, score_leave_one_out, score_with_counts
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

TEXTS = [generate_text(seed, seed % 40, n_distinct=12) for seed in range(60)]
TEXTS += [None, "", "unheard", TEXTS[30], "w1 unseen w1 w1 w1 w1"]


def counted(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in (tuple((text or "").split()) for text in texts):
        ends = range(1, len(words) + 1)
        counts.update(
            words[end - n : end] for end in ends for n in range(min(order, end) + 1)
        )
    return counts


def log_score(text: str | None, counts: Counter, order: int) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple((text or "").split())
    return sum(
        log(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def collect_log_scores(scored_df) -> list[float]:
    return [row.log_score for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 10**6), (4, 700)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    corpus_counts = counted(TEXTS, order)
    expected = [
        log_score(text, corpus_counts - counted([text], order), order) for text in TEXTS
    ]
    scored_df = score_leave_one_out(
        documents(spark, TEXTS), order, block_bytes=block_bytes
    )
    assert collect_log_scores(scored_df) == pytest.approx(expected)


@pytest.mark.parametrize(("n_texts", "min_count"), [(40, 1), (40, 3), (0, 1)])
def test_scores_larger_corpus_with_stored_counts(spark, tmp_path, n_texts, min_count):
    counts = count_ngrams(documents(spark, TEXTS[:n_texts]), min_count=min_count)
    counts.table.write.parquet(str(tmp_path / "counts"))
    stored_counts = counts._replace(table=spark.read.parquet(str(tmp_path / "counts")))
    pruned_counts = Counter(
        {k: n for k, n in counted(TEXTS[:n_texts], 3).items() if n >= min_count}
    )
    scored_df = score_with_counts(
        documents(spark, TEXTS), stored_counts, block_bytes=500
    )
    assert collect_log_scores(scored_df) == pytest.approx(
        [log_score(text, pruned_counts, 3) for text in TEXTS]
    )


def test_multi_stage_fan_out_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", 3)
    docs_df = documents(spark, TEXTS)
    corpus_counts = counted(TEXTS, 3)
    expected_leave_one_out = [
        log_score(text, corpus_counts - counted([text], 3), 3) for text in TEXTS
    ]
    assert collect_log_scores(
        score_leave_one_out(docs_df, block_bytes=500)
    ) == pytest.approx(expected_leave_one_out)
    scored_df = score_with_counts(docs_df, count_ngrams(docs_df), block_bytes=500)
    assert collect_log_scores(scored_df) == pytest.approx(
        [log_score(text, corpus_counts, 3) for text in TEXTS]
    )


def test_preserves_null_ids_duplicates_and_texts_without_tokens(spark):
    docs_df = create_df(
        spark, [(1, "A, b"), (1, "A, b"), (2, "?!"), (None, None)], DOCUMENTS_SCHEMA
    )
    duplicate_row = (1, 2, pytest.approx(log(0.5)), pytest.approx(2**0.5))
    expected = [duplicate_row, duplicate_row, (2, 0, 0.0, None), (None, 0, 0.0, None)]
    assert (
        collect_sorted_rows(score_leave_one_out(with_clashing_columns(docs_df)))
        == expected
    )
    assert collect_sorted_rows(score_leave_one_out(docs_df.filter("doc_id = 2"))) == [
        (2, 0, 0.0, None)
    ]
    assert collect_sorted_rows(score_leave_one_out(docs_df.limit(0))) == []


def test_scores_long_text_without_truncation(spark):
    long_text = generate_text(1, 200_000, 50) + " the very end"
    short_text = "w1 w2 the very end"
    expected = [
        log_score(a, counted([b], 3), 3)
        for a, b in ((long_text, short_text), (short_text, long_text))
    ]
    scored_df = score_leave_one_out(documents(spark, [long_text, short_text]))
    assert collect_log_scores(scored_df) == pytest.approx(expected)


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    rows = [
        (n, generate_text(n, 8, 12)) if n % 3 else (0, generate_text(0, 8, 12))
        for n in range(600)
    ]
    texts_by_id = dict(rows)
    corpus_counts = counted([text for _, text in rows], 3)
    scored_df = score_leave_one_out(
        create_df(spark, rows, DOCUMENTS_SCHEMA), block_bytes=3000
    )
    actual = scored_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.doc_id for row in actual) == sorted(doc_id for doc_id, _ in rows)
    assert max(Counter(row.task for row in actual).values()) < 100
    for row in actual:
        leave_one_out_counts = corpus_counts - counted([texts_by_id[row.doc_id]], 3)
        assert row.log_score == pytest.approx(
            log_score(texts_by_id[row.doc_id], leave_one_out_counts, 3)
        )
