"""Tests for profiling, scoring and running pipeline stages on CSV exports. Files written here are synthetic."""

import itertools
from collections import Counter, defaultdict

from kerbline.functions.event_time import DAY_NAMES
from kerbline.operators.model import TrainingSettings
from kerbline.plans import exports
from kerbline.plans.stages import run_stages_from_exports
from tests.support import assert_rows, read_csv_rows, records

SMALL_MODEL_SETTINGS = TrainingSettings(trees=2, depth=3, oversample=False)


def top_value_counts(rows, column, limit=None):
    counts = Counter(str(row[column]) for row in rows if row[column] is not None)
    return dict(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit])


def test_each_export_is_profiled_separately(spark, medium_tables):
    rows_by_file, expected = defaultdict(list), []
    for row in records(exports.process_csv_exports(spark, medium_tables)):
        rows_by_file[row["file_id"]].append(row)
    files_with_time = {
        row["file_id"]
        for row in records(exports.detect_column_roles(spark, medium_tables))
        if row["time_column"]
    }
    for file_id, rows in rows_by_file.items():
        reports = {
            role: top_value_counts(rows, f"{role}_value", 15)
            for role in ("event", "zone", "junction")
        }
        for report, column in {
            "road": "road_value",
            "hour": "hour",
            "impact": "impact_category",
        }.items():
            reports[report] = top_value_counts(rows, column)
        reports["weekday"] = dict.fromkeys(
            DAY_NAMES if file_id in files_with_time else (), 0
        ) | top_value_counts(rows, "day_name")
        expected += [
            (file_id, name, value, "", n)
            for name, counts in reports.items()
            for value, n in counts.items()
        ]
        top_events = top_value_counts(rows, "event_value", 10)
        pairs = [(row["event_value"], row["zone_value"]) for row in rows]
        pairs = Counter(
            pair for pair in pairs if pair[0] in top_events and pair[1] is not None
        )
        grid = itertools.product(
            {event for event, _ in pairs}, {zone for _, zone in pairs}
        )
        expected += [(file_id, "event_zone", *pair, pairs[pair]) for pair in grid]
    assert_rows(exports.profile_csv_exports(spark, medium_tables), expected)


def test_scoring_accepts_any_file_name_but_requires_feature_columns(
    spark, small_tables, tmp_path
):
    header = "Event_Type,event_cause,zone,junction,priority,latitude,longitude,start_datetime,is_weekend,note\r\n"
    suffixes = [
        "1,2,2024-03-02,0,a",
        "1,2,2024-03-04T08:30,yes,b",
        "1,2,4/3/2024 7h,1,c",
        "north,2,,,d",
    ]
    (tmp_path / "mine.txt").write_text(
        "\ufeff"
        + header
        + "".join(f"planned,x,z,j,High,{suffix}\r\n" for suffix in suffixes)
    )
    output_dir = tmp_path / "out"
    job_args = small_tables, str(output_dir), SMALL_MODEL_SETTINGS
    scored_df = exports.score_csv_files(
        spark, *job_args, str(tmp_path / "mine.txt"), ["d/M/yyyy H'h'"]
    )
    actual_df = scored_df.selectExpr(
        "scored AND probability BETWEEN 0 AND 1", "hour", "is_weekend", "is_peak_hour"
    )
    assert_rows(actual_df, [(True, 0, 0, 0), (True, 8, None, 1), (True, 7, 1, 0)])
    assert sorted(
        row["note"]
        for row in read_csv_rows(output_dir / "scored_records")
        if row["alert_level"]
    ) == list("abc")

    (tmp_path / "poor.csv").write_text(header.replace("zone", "ward") + "planned\n")
    unscored_df = exports.score_csv_files(spark, *job_args, str(tmp_path / "poor.csv"))
    assert_rows(
        unscored_df.select("scored", "is_weekend", "probability"), [(False, None, None)]
    )
    assert [
        row["feature"] for row in read_csv_rows(output_dir / "missing_features")
    ] == ["zone"]


def test_stages_run_on_processed_exports_and_resume(spark, small_tables, tmp_path):
    rows = records(
        run_stages_from_exports(
            spark, small_tables, str(tmp_path), SMALL_MODEL_SETTINGS
        )
    )
    [overall], junctions = (
        [row for row in rows if row["level"] == level] for level in ("all", "junction")
    )
    history = records(
        exports.process_csv_exports(spark, small_tables, roles={"junction": "junction"})
    )
    assert overall["events"] == len(history) and 0 <= overall["holdout_roc_auc"] <= 1
    assert {row["name"]: row["events"] for row in junctions} == top_value_counts(
        history, "junction_value"
    )
    assert sum(row["edges"] for row in junctions) == 2 * overall["edges"] > 0
    assert (
        sum(row["routed_requests"] for row in junctions)
        == overall["routed_requests"]
        > 0
    )
    assert all(
        (row["risk_score"] is None) == (row["avg_predicted_probability"] is None)
        for row in rows
    )
    part_files = set(tmp_path.rglob("part-*"))
    assert_rows(
        run_stages_from_exports(
            spark, small_tables, str(tmp_path), SMALL_MODEL_SETTINGS
        ),
        map(dict.values, rows),
    )
    assert set(tmp_path.glob("from_exports/**/part-*")) == part_files
