"""Tests that streaming results are unaffected by replayed batches and out-of-order files."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from entityforge import vocabulary as v
from entityforge.sources.index_store import IndexStore
from entityforge.sources.outputs import get_quarantine_path
from entityforge.sources.store import Store
from entityforge.streaming import records, requests
from entityforge.streaming.feed import FileStreamSource, await_all, land_parquet
from tests.building import create_df, create_index, record, collect_sorted_rows
from tests.odd_tables import START


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes each batch, fails the job after its store commit, and restarts it."""
    source = FileStreamSource(spark, str(tmp_path / "feed"), str(tmp_path / "progress"))

    def run_with_restarts(start_job, table: str, *batches: list[tuple]) -> None:
        for rows in batches:
            land_parquet(create_df(spark, rows, table), source.folder)
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Store, "compact_recent", None)
                await_all(start_job(source))
            await_all(start_job(source))

    return run_with_restarts


def request(
    request_id: int, offset_minutes: float, delay: float = 0, text: str = "fox"
) -> tuple:
    event_time = START + timedelta(minutes=offset_minutes)
    return (
        request_id,
        7,
        event_time,
        event_time + timedelta(minutes=delay),
        v.NAME,
        text,
        None,
    )


def test_delayed_request_merges_two_open_sessions(spark, tmp_path, deliver):
    store = Store(spark, str(tmp_path / "store"))
    deliver(
        lambda source: requests.track_sessions(source, store),
        "search_log",
        [request(1, 0), request(2, 60)],
        [
            request(2, 60),
            request(3, 30, delay=60),
            request(4, 90.001),
            request(5, 75, delay=61),
        ],
    )
    sessions_df = store.read(requests.SESSIONS_TABLE).selectExpr(
        "ended_at - started_at", "n_requests"
    )
    assert set(collect_sorted_rows(sessions_df)) == {
        (timedelta(hours=1), 3),
        (timedelta(0), 1),
    }


def test_traffic_deduplicates_requests_and_writes_late_data_separately(
    spark, tmp_path, deliver
):
    store = Store(spark, str(tmp_path / "store"))
    late_path = str(tmp_path / "late")
    deliver(
        lambda source: requests.aggregate_traffic(source, store, late_path),
        "search_log",
        [request(1, 0), request(2, 60_000, delay=-60_000)],
        [request(1, 0), request(3, 59, text='"a"'), request(4, 1, delay=61)],
    )
    counts_df = (
        store.read(requests.TRAFFIC_TABLE)
        .orderBy("hour_start")
        .select("n_requests", "n_phrases")
    )
    assert counts_df.collect() == [(2, 1), (1, 0)]
    assert collect_sorted_rows(spark.read.parquet(late_path).select("request_id")) == [
        (4,)
    ]


@pytest.mark.parametrize("table", [requests.TRAFFIC_TABLE, requests.SESSIONS_TABLE])
def test_on_time_request_in_late_arriving_file_is_counted_once(spark, tmp_path, table):
    store = Store(spark, str(tmp_path / "store"))
    three_days = 3 * 24 * 60
    source = FileStreamSource(spark, str(tmp_path / "feed"), str(tmp_path / "progress"))
    jobs_by_table = {
        requests.TRAFFIC_TABLE: lambda: requests.aggregate_traffic(
            source, store, str(tmp_path / "late")
        ),
        requests.SESSIONS_TABLE: lambda: requests.track_sessions(source, store),
    }
    first, delayed = request(1, 0), request(2, 1)
    for rows in (
        [first, request(3, three_days)],
        [request(4, three_days)],
        [delayed, first] * 2,
    ):
        land_parquet(create_df(spark, rows, "search_log"), source.folder)
        await_all(jobs_by_table[table]())
    assert collect_sorted_rows(store.read(table).select("n_requests")) == [(2,), (2,)]


def test_each_request_is_answered_once(spark, tmp_path, deliver):
    store = Store(spark, str(tmp_path / "store"), n_buckets=4)
    index = create_index(spark, **{v.NAME: {"m.1": "red fox", "m.2": "fox"}})
    deliver(
        lambda source: requests.answer_requests(source, index, store),
        "search_log",
        [request(1, 0), request(1, 0), request(2, 0, text="hen")],
    )
    answers_df = store.read(requests.ANSWERS_TABLE).drop("top_score")
    assert collect_sorted_rows(answers_df) == [(1, 2, "m.2"), (2, 0, None)]


def test_late_arriving_stale_record_is_ignored(spark, tmp_path, deliver):
    store = IndexStore(spark, str(tmp_path / "store"))
    deliver(
        lambda source: records.update_index(source, store),
        "record_lines",
        [(5, "b", record("m.1", "newer")), (6, "b", "made-up damage")],
        [(1, "a", record("m.1", "older"))],
    )
    assert collect_sorted_rows(store.open().postings().select("term")) == [
        ("1",),
        ("m",),
        ("newer",),
    ]
    quarantine_df = spark.read.parquet(get_quarantine_path(store.path))
    assert collect_sorted_rows(quarantine_df) == [(6, "b", "made-up damage")]


def test_alert_is_emitted_once(spark, tmp_path, deliver):
    store = Store(spark, str(tmp_path / "store"), n_buckets=4)
    searches_df = create_df(spark, [(1, v.NAME, '"red fox"')], "saved_searches")
    title_versions = ["red", "fox", "red fox", "a red fox", "hen"]
    deliver(
        lambda source: records.emit_alerts(source, searches_df, store),
        "record_lines",
        [
            (record_number, "a", record("m.1", title))
            for record_number, title in enumerate(title_versions)
        ],
    )
    assert collect_sorted_rows(store.read(records.ALERTS_TABLE)) == [(1, "m.1", 2)]
