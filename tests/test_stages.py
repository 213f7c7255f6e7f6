"""Tests for pipeline orchestration and the CLI."""

import csv
import threading

import pytest

from kerbline import cli
from kerbline.operators.model import TrainingSettings
from kerbline.plans import network, routing, training
from kerbline.plans.network_sql import JUNCTION_EDGES, JUNCTION_NODES
from kerbline.plans.stages import run_all_stages, run_stages_from_exports
from kerbline.sources.keyed_table import KeyedTable
from tests.support import (
    assert_rows,
    read_csv_rows,
    event,
    read_input,
    run_sql,
    write_input,
)

SMALL_MODEL_SETTINGS = TrainingSettings(trees=2, depth=3)
INPUT_TABLES = ("road_events", "upcoming_events", "route_requests")
EXPECTED_ROWS_SQL = {
    "processed_events": "SELECT DISTINCT * FROM road_events",
    "resource_recommendations": "SELECT * FROM upcoming_events",
    "network_nodes": JUNCTION_NODES,
    "network_edges": JUNCTION_EDGES,
    "diversion_plans": "SELECT * FROM route_requests",
    "retraining_set": "SELECT DISTINCT * FROM road_events WHERE requires_road_closure IS NOT NULL",
    **{
        f"{location}_{report}": f"SELECT DISTINCT {location} FROM road_events WHERE {location} IS NOT NULL AND {condition}"
        for location in ("zone", "junction")
        for report, condition in {
            "learning_report": "requires_road_closure IS NOT NULL",
            "risk_scores": "true",
        }.items()
    },
}


def test_resumed_pipeline_reruns_only_incomplete_or_stale_stages(
    spark, small_tables, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    for table_name in INPUT_TABLES:
        write_input(tmp_path, table_name, read_input(small_tables, table_name))

    def run_pipeline():
        """Run all stages, verify row counts and return the names of the outputs written."""
        existing_files = set(output_dir.rglob("part-*"))
        counts_df = run_all_stages(
            spark, str(tmp_path), str(output_dir), SMALL_MODEL_SETTINGS
        )
        assert_rows(
            counts_df,
            [
                (name, run_sql(tmp_path, sql).num_rows)
                for name, sql in EXPECTED_ROWS_SQL.items()
            ],
        )
        return {
            path.relative_to(output_dir).parts[0]
            for path in set(output_dir.rglob("part-*")) - existing_files
        }

    def interrupt_after_partial_write(*_):
        spark.range(1).write.parquet(str(output_dir / "diversion_plans"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(routing, "plan_diversions", interrupt_after_partial_write)
        run_pipeline()
    resumed_outputs = run_pipeline()
    assert {"diversion_plans", "retraining_set"} <= resumed_outputs
    assert (
        not {"processed_events", "closure_model", "resource_recommendations"}
        & resumed_outputs
    )
    assert run_pipeline() == set()
    write_input(
        tmp_path, "upcoming_events", read_input(small_tables, "upcoming_events")[:7]
    )
    assert run_pipeline() == {"resource_recommendations"}


def test_pipeline_handles_dirty_csv_exports(spark, small_tables, tmp_path):
    events, output_dir = read_input(small_tables, "road_events"), tmp_path / "out"
    columns = [name for name in events[0] if name not in ("logged_at", "description")]
    events = list(
        {tuple(row[name] for name in columns): row for row in events}.values()
    )
    # Inject one invalid value and one timestamp in an alternative format.
    events[0]["latitude"], events[1]["start_datetime"] = "north", "2/3/1999"
    (tmp_path / "event_exports").mkdir()
    for file_index, column_order in enumerate([columns, columns[::-1]]):
        with open(
            tmp_path / f"event_exports/{file_index}.csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            rows = (
                [row[name] for name in column_order] for row in events[file_index::2]
            )
            csv.writer(file).writerows(
                [[f" {name.upper()}" for name in column_order], *rows]
            )
    for table_name in INPUT_TABLES[1:]:
        write_input(tmp_path, table_name, read_input(small_tables, table_name))

    counts = dict(
        run_all_stages(
            spark,
            str(tmp_path),
            str(output_dir),
            SMALL_MODEL_SETTINGS,
            ["d/M/yyyy[ HH:mm]"],
        ).collect()
    )
    assert counts["processed_events"] == len(events) - 1 and all(counts.values())
    quarantine_df = KeyedTable(spark, str(output_dir / "quarantine"), "file_id").read()
    assert_rows(quarantine_df.select("line_no", "reason"), [(2, "bad_value")])
    alt_format_df = spark.read.parquet(str(output_dir / "processed_events")).filter(
        "year(start_datetime) = 1999"
    )
    assert_rows(
        alt_format_df.select("hour", "day_name", "month"), [(0, "Tuesday", "March")]
    )


@pytest.fixture
def stop_once_training_and_routing_meet(monkeypatch):
    barrier = threading.Barrier(2, timeout=60)

    def wait_then_interrupt(*_, **__):
        barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(training, "train_closure_model", wait_then_interrupt)
    monkeypatch.setattr(network, "build_junction_network", wait_then_interrupt)


def test_routing_runs_concurrently_with_training(
    spark, tmp_path, stop_once_training_and_routing_meet
):
    for table_name in INPUT_TABLES:
        write_input(
            tmp_path,
            table_name,
            [event(1, True), event(2, False)] if table_name == "road_events" else [],
        )
    with pytest.raises(InterruptedError):
        run_all_stages(spark, str(tmp_path), str(tmp_path / "out"))


def test_routing_from_exports_runs_concurrently_with_training(
    spark, tmp_path, stop_once_training_and_routing_meet
):
    (tmp_path / "event_exports").mkdir()
    (tmp_path / "event_exports/0.csv").write_text(
        "id,junction,requires_road_closure\n1,A,true\n2,B,false\n"
    )
    for table_name in INPUT_TABLES[1:]:
        write_input(tmp_path, table_name, [])
    with pytest.raises(InterruptedError):
        run_stages_from_exports(spark, str(tmp_path), str(tmp_path / "out"))


def test_input_schemas_are_validated_before_any_stage_runs(spark, tmp_path):
    for table_name in INPUT_TABLES:
        write_input(
            tmp_path,
            table_name,
            [],
            without=["destination"] if table_name == "route_requests" else [],
        )
    with pytest.raises(ValueError, match="the table route_requests: destination"):
        run_all_stages(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_prints_result_or_writes_csv(spark, small_tables, tmp_path, capsys):
    cli.main(["events_by_weekday", small_tables])
    assert "Wednesday" in capsys.readouterr().out
    options = ["--role", "road=priority", "--csv", str(tmp_path / "result")]
    cli.main(["process_events", small_tables, str(tmp_path), *options])
    assert {row["impact_category"] for row in read_csv_rows(tmp_path / "result")} == {
        "Low",
        "Moderate",
    }


@pytest.mark.parametrize(
    "change", ["leaves=3", "trees=many", "oversample=maybe", "trees"]
)
def test_cli_rejects_invalid_setting_override(change, capsys):
    with pytest.raises(SystemExit):
        cli.main(["train_closure_model", "in", "out", "--set", change])
    assert "error:" in capsys.readouterr().err
