"""Tests for file-source streams: late duplicates, restart recovery and forecast retractions."""

import datetime
import re

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.operators.cleaning import drop_repeats
from kerbline.operators.model import TrainingSettings
from kerbline.plans import streams
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.workspace import Workspace
from kerbline.streaming import matching
from kerbline.streaming.feeds import read_file_stream
from tests.support import (
    NOON,
    assert_rows,
    event,
    make_df,
    read_input,
    records,
    write_input,
)

FIRST_EVENT = event(
    1, True, zone="Z", junction="J", start_datetime="2024-05-01 10:59:59"
)
LATE_EVENT = event(
    2,
    False,
    zone="Z",
    start_datetime="2001-01-01 00:30:00",
    logged_at=datetime.datetime(2001, 1, 1),
)


def make_forecast(forecast_id, event_id, probability):
    return (forecast_id, event_id, probability, "desk", NOON)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path), str(tmp_path / "out")


def test_stream_drops_late_duplicates_and_keeps_changed_rows(spark, tmp_path, folders):
    write_input(tmp_path, "road_events", [FIRST_EVENT, FIRST_EVENT], file="1.parquet")
    assert streams.stream_process_events(spark, *folders).count() == 1
    write_input(
        tmp_path,
        "road_events",
        [FIRST_EVENT, {**FIRST_EVENT, "description": ""}, LATE_EVENT],
        file="2.parquet",
    )
    assert_rows(
        streams.stream_process_events(spark, *folders).select("id", "hour"),
        [(1, 10), (1, 10), (2, 0)],
    )


def test_failure_between_upsert_and_commit_does_not_double_count(
    spark, tmp_path, folders, monkeypatch
):
    write_input(tmp_path, "road_events", [FIRST_EVENT], file="1.parquet")
    streams.stream_risk_scores(spark, *folders)
    write_input(tmp_path, "road_events", [FIRST_EVENT, LATE_EVENT], file="2.parquet")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        streams.stream_risk_scores(spark, *folders)
    scores_df = streams.stream_risk_scores(spark, *folders)
    assert_rows(scores_df, [("zone", "Z", 2, 1, 50.0), ("junction", "J", 1, 1, 100.0)])


def test_empty_source_directory_produces_empty_table(spark, tmp_path, folders):
    (tmp_path / "road_events").mkdir()
    assert streams.stream_hourly_zone_counts(spark, *folders).isEmpty()
    assert streams.stream_process_events(spark, *folders).isEmpty()


def test_backfill_is_idempotent(spark, tmp_path, folders):
    write_input(
        tmp_path,
        "road_events",
        [event(1, True, junction="J", latitude=0.0, longitude=0.0)],
    )
    write_input(
        tmp_path,
        "route_requests",
        [(1, "J", "J", 0.5, None, NOON), (2, "J", None, 0.5, None, NOON)],
    )
    for _ in range(2):
        assert_rows(
            streams.stream_diversion_plans(spark, *folders).select("route_id", "route"),
            [(1, "J"), (2, None)],
        )


def test_backfill_runs_in_multiple_micro_batches(spark, small_tables, tmp_path):
    streams.stream_process_events(spark, small_tables, str(tmp_path))
    assert len(list(tmp_path.glob("stream_checkpoints/*/commits/[0-9]*"))) == 3


def test_latest_forecast_supersedes_previous_regardless_of_arrival_order(
    spark, tmp_path, folders
):
    def ingest_batch(file_name, events, forecasts):
        write_input(tmp_path, "road_events", events, file=file_name)
        write_input(tmp_path, "closure_forecasts", forecasts, file=file_name)
        return streams.stream_forecast_feedback(spark, *folders)

    large_id = 2**62 + 1
    initial_df = ingest_batch(
        "1.parquet",
        [FIRST_EVENT],
        [make_forecast(5, 1, 0.25), make_forecast(large_id, -large_id, 0.5)],
    )
    assert_rows(initial_df, [("Z", 1, 1.0, 0.25, 0.0, 0.75)])
    updated_df = ingest_batch(
        "2.parquet",
        [
            FIRST_EVENT,
            {**FIRST_EVENT, "requires_road_closure": False},
            event(-large_id, True, zone=""),
        ],
        [make_forecast(6, 1, 0.75), make_forecast(large_id - 1, -large_id, 0.1)],
    )
    assert_rows(
        updated_df, [("Z", 2, 0.5, 0.75, 0.5, 0.5), ("", 1, 1.0, 0.5, 1.0, 0.5)]
    )
    assert_rows(
        ingest_batch("3.parquet", [], [make_forecast(7, 1, None)]),
        [("", 1, 1.0, 0.5, 1.0, 0.5)],
    )


def test_forecast_matching_counts_replayed_batch_once(spark, tmp_path, folders):
    workspace = Workspace(spark, *folders)
    forecasts_df = make_df(spark, "closure_forecasts", [make_forecast(1, 1, 0.25)])
    for batch_id in (0, 1, 1):
        matching.take_in(
            workspace,
            matching.union_feeds(
                make_df(spark, "road_events", [FIRST_EVENT]), forecasts_df
            ),
            batch_id,
        )
    assert_rows(matching.report(workspace), [("Z", 2, 1.0, 0.25, 0.0, 0.75)])


def test_streaming_deduplication_uses_no_python_udfs(spark, tmp_path, capsys):
    drop_repeats(read_file_stream(spark, str(tmp_path), "road_events")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_scoring_waits_for_initial_model_and_loads_new_versions(
    spark, small_tables, tmp_path, folders
):
    events = sorted(
        read_input(small_tables, "road_events"), key=lambda row: row["logged_at"]
    )
    for row in events[: len(events) // 2]:
        row["requires_road_closure"] = False
    write_input(tmp_path, "road_events", events)
    withdrawals = [
        {**row, "withdrawn": True}
        for row in read_input(small_tables, "event_revisions")
    ]
    write_input(tmp_path, "event_revisions", withdrawals)
    upcoming_events = read_input(small_tables, "upcoming_events")
    write_input(tmp_path, "upcoming_events", upcoming_events)

    for _ in range(2):
        recommendations = records(
            streams.stream_continuous_learning(
                spark, *folders, TrainingSettings(trees=2, depth=3)
            )
        )
        recommendations.sort(key=lambda row: row["upcoming_id"])
        assert [row["upcoming_id"] for row in recommendations] == sorted(
            row["upcoming_id"] for row in upcoming_events
        )
        model_versions = [row["model_version"] for row in recommendations]
        assert model_versions == sorted(model_versions) and set(model_versions) == {
            1,
            2,
        }
        assert all(
            0 <= row["probability"] <= 1 and row["police_required"] >= 2
            for row in recommendations
        )
    assert not spark.streams.active
