"""Tests for CSV I/O, stored tables and workspaces."""

import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from kerbline.plans.events import process_events
from kerbline.plans.profile import top_zones
from kerbline.plans.risk import (
    junction_risk_scores,
    top_risk_junctions,
    zone_risk_scores,
)
from kerbline.sources.csv_files import read_csv, write_csv
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.scratch import ROW_GROUP_BYTES, get_scratch_root, spill
from kerbline.sources.tables import read_table
from kerbline.sources.workspace import Workspace
from tests.support import (
    assert_rows,
    read_csv_rows,
    event,
    make_df,
    collect_tuples,
    write_input,
)

# Synthetic strings that exercise CSV quoting, whitespace and encoding edge cases.
EDGE_CASE_STRINGS = [
    'x "q", y',
    '"',
    '""',
    "ends in \\",
    '\\"',
    " padded ",
    " ",
    "\t",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "ends in\r",
    "#not a comment",
    "Éclat 🚧",
    "nul \0 inside",
    "\ufeffmark",
    'long, "text"\n' * 20_000,
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamps = [
        datetime.datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime.datetime(1, 1, 1),
        None,
    ]
    doubles = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("inf"), None]
    rows = [
        (text, doubles[i % 5], timestamps[i % 3], i % 2 == 0, text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = make_df(
        spark,
        "a string, x double, t timestamp_ntz, b boolean, z string",
        [*rows, (None,) * 5],
    )
    write_csv(source_df.repartition(3), str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), dict(source_df.dtypes))
    assert sorted(collect_tuples(reloaded_df), key=repr) == sorted(
        collect_tuples(source_df), key=repr
    )


def test_csv_schema_is_inferred_after_null_normalization(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ' ID ,Size,Shut,Note,Blank\r\n1,2.5,TRUE,"a ""b""",NA\r\nNULL,3,n/a,None,\r\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,size:double,shut:boolean,note:string,blank:string>"
    )
    assert_rows(df, [(1, 2.5, True, 'a "b"', None), (None, 3.0, None, None, None)])


def test_read_csv_rejects_duplicate_normalized_column_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text("zone,Zone \na,b\n")
    with pytest.raises(ValueError, match="repeat once trimmed and lower-cased: zone"):
        read_csv(spark, str(tmp_path / "in.csv"))


def test_read_table_supports_csv_and_numeric_labels(spark, tmp_path):
    (tmp_path / "road_events.csv").write_text(
        "Id,Requires_Road_Closure\n1,1\n2.0,False\n3,\n"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "road_events"),
        [(1, True), (2, False), (3, None)],
    )
    make_df(spark, "ID bigint, requires_road_closure int", [(4, 1)]).write.parquet(
        f"{tmp_path}/road_events.parquet"
    )
    assert_rows(read_table(spark, str(tmp_path), "road_events"), [(4, True)])
    with pytest.raises(FileNotFoundError, match="route_requests"):
        read_table(spark, str(tmp_path), "route_requests")


def test_process_events_profiles_available_columns_and_overwrites_on_rerun(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    rows = [
        event(
            1, True, event_cause="rally", zone="A", start_datetime="2024-03-02 18:30:00"
        )
    ] * 2 + [event(2)]
    assert (
        process_events(
            spark, write_input(tmp_path, "road_events", rows), str(output_dir)
        ).count()
        == 2
    )
    assert read_csv_rows(output_dir / "input_shape")[0]["row_count"] == "3"
    assert {"column_name": "zone", "missing_values": "1"} in read_csv_rows(
        output_dir / "missing_values"
    )
    assert {
        "column_name": "day_name",
        "value": "Saturday",
        "events": "1",
    } in read_csv_rows(output_dir / "event_counts")

    write_input(
        tmp_path,
        "road_events",
        rows[:1],
        without=["zone", "start_datetime", "road_blocked"],
    )
    assert_rows(
        process_events(spark, str(tmp_path), str(output_dir)).select(
            "id", "impact_score"
        ),
        [(1, 5)],
    )
    profiled_columns = {
        row["column_name"] for row in read_csv_rows(output_dir / "event_counts")
    }
    assert profiled_columns == {
        "event_cause",
        "requires_road_closure",
        "impact_category",
    }


def test_saved_reports_preserve_sort_order_and_exact_values(
    spark, tmp_path, as_if_large
):
    junction_names = ["", "NA", "null", "\0", *EDGE_CASE_STRINGS[:-2]]
    events = [
        event(i, i % 3 == 0, zone=f"z{99 - i}", junction=name)
        for i, name in enumerate(junction_names)
    ]
    folders = write_input(tmp_path, "road_events", events), str(tmp_path / "out")
    ranking = collect_tuples(junction_risk_scores(spark, *folders))
    zone_risk_scores(spark, *folders)
    assert [
        int(row["rank"]) for row in read_csv_rows(tmp_path / "out/junction_risk_scores")
    ] == list(range(1, 21))
    assert [
        row["zone"] for row in read_csv_rows(tmp_path / "out/zone_risk_scores")
    ] == [f"z{i}" for i in range(80, 100)]
    write_input(tmp_path, "road_events", [])
    assert collect_tuples(top_risk_junctions(spark, *folders)) == ranking


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_kv_df(*rows):
        return make_df(spark, "k string, v int", rows)

    table = KeyedTable(spark, str(tmp_path / "event table"), "k", fold_after=3)
    assert not table.exists()
    table.upsert(make_kv_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    initial_snapshot_df = table.read()
    table.upsert(make_kv_df(("a", 5), ("d", 6)), cleared=make_kv_df(("a", 0), ("b", 0)))
    assert_rows(table.read(), [("a", 5), ("c", 4), ("d", 6)])
    table.upsert(make_kv_df(("b", 7), ("b", 7)), cleared=make_kv_df(("d", 0)))
    for _ in range(2):
        assert_rows(table.read(), [("a", 5), ("b", 7), ("b", 7), ("c", 4)])
        table.upsert(make_kv_df())
    assert len(list((tmp_path / "event table").glob("*-full"))) == 2
    assert initial_snapshot_df.count() == 4


def test_failed_upsert_preserves_last_committed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(5, 9, 1, 1).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS id"
            )
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.upsert(spark.range(5, 6))
    assert_rows(table.read(), [(0,), (1,), (5,)])


def test_cache_path_depends_on_input_files_and_settings(spark, tmp_path):
    def get_cache_path(*settings):
        return (
            Workspace(spark, str(tmp_path)).reusable_versions("graph", *settings).folder
        )

    write_input(tmp_path, "road_events", [event(1)])
    initial_path = get_cache_path()
    assert initial_path == get_cache_path() != get_cache_path("other settings")
    assert Path(initial_path).is_relative_to(get_scratch_root(spark))
    write_input(tmp_path, "road_events", [event(1), event(2)])
    assert get_cache_path() != initial_path


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/warehouse"},
        sparkContext=mock_context,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_csv_row_with_invalid_value_is_quarantined(spark, tmp_path):
    (tmp_path / "upcoming_events.csv").write_text(
        "upcoming_id,hour\n1,7\n2,noon\n3,NA\n"
    )
    assert_rows(
        Workspace(spark, str(tmp_path), str(tmp_path / "out")).table("upcoming_events"),
        [(1, 7), (3, None)],
    )
    assert read_csv_rows(tmp_path / "out/quarantine_upcoming_events") == [
        {"upcoming_id": "2", "hour": "noon"}
    ]


def test_reports_use_inferred_and_overridden_column_roles(spark, tmp_path):
    (tmp_path / "road_events.csv").write_text("Police Zone,Ward\nA,X\nA,Y\nB,Y\nB,Y\n")
    assert [row[:2] for row in collect_tuples(top_zones(spark, str(tmp_path)))] == [
        ("A", 2),
        ("B", 1),
    ]
    assert [
        row[:2]
        for row in collect_tuples(top_zones(spark, str(tmp_path), {"zone": "ward"}))
    ] == [("Y", 2), ("X", 1)]


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", fold_after=2)
    table.replace(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for i in range(1, 4):
        table.upsert(
            make_df(spark, "id bigint, value bigint", [(0, i)]),
            make_df(spark, "id bigint", [(i,)]),
        )
    assert_rows(table.read("id < 4"), [(0, 3)])
    assert table.read().count() == 49_997 and len(list(tmp_path.glob("*-full"))) == 1


def test_spill_limits_row_group_size_for_wide_rows(spark):
    text_expr = "concat_ws('', transform(sequence(1, 32), part -> sha2(concat(id, ' ', part), 512))) AS text"
    spilled_df = spill(spark.range(10_000, numPartitions=1).selectExpr("id", text_expr))
    (file_uri,) = spilled_df.inputFiles()
    metadata = pq.read_metadata(unquote(urlparse(file_uri).path))
    row_group_sizes = [
        metadata.row_group(i).column(1).total_compressed_size
        for i in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 10_000 and sum(row_group_sizes) > 2 * ROW_GROUP_BYTES
    assert max(row_group_sizes) <= 1.1 * ROW_GROUP_BYTES
