"""Tests for CSV export ingestion and processing against a character-by-character reference parser."""

import csv
import datetime
import re

import pytest

from kerbline.operators.exports import EXPORT_TYPES
from kerbline.plans import exports
from kerbline.session import temporary_settings
from kerbline.sources.export_files import read_export_records
from tests import brute_force
from tests.support import (
    assert_rows,
    read_csv_rows,
    read_input,
    collect_tuples,
    write_input,
)

# Synthetic exports that are deliberately malformed.
MALFORMED_FILES = [
    [
        '"ID",\tLatitude ,Requires_Road_Closure,Event_Cause,Start_Datetime',
        ' 7 ,-.5e1, TRUE ,"a ""b"", c\\",2024-03-02 18:30:00',
        '8,"NULL",0,"two\nlines"',
        '"8",,"0","two\nlines",NA',
        "9223372036854775808,1,1",
        "-9223372036854775808,5.,1",
        "1.0",
        "1,Infinity",
        "1,1d",
        "1,1,yes",
        "1, NA",
        "\t1",
        '"1\n"',
        ",,,,,",
        " ",
        "",
        '1,1,1,ab"c',
        '1,1,1,"a"b',
        '1,1,1, "a"',
        "1,1,1,a\rb",
        "1,1,1,a\n",
        '1,1,1,"' + 'many ""quotes"", ' * 30_000 + '"',
    ],
    ["", "1"],
    ['id,"zone', "1,a"],
    ["zone,ZONE ", "a,b"],
    ["ID,Remarks,ÉTAT"],
    ["id,,Hour,source_hour,timezone", "1,blank,5,6,2024-03-02T07:00:00Z"],
]
ROLE_PATTERNS = ["cause|event", "zone", "junction", "closure|road", "time|date"]


@pytest.fixture(scope="module", params=["sample", "broken"])
def folder(request, medium_tables, tmp_path_factory):
    if request.param == "sample":
        return medium_tables
    lines = [
        (file_id, max(n, 2), line)
        for file_id, lines in enumerate(MALFORMED_FILES)
        for n, line in enumerate(lines, 1)
    ]
    rows = [(record_id, *line) for record_id, line in enumerate(lines)]
    return write_input(
        tmp_path_factory.mktemp("exports"), "event_csv_records", rows[::-1]
    )


@pytest.fixture(scope="module")
def expected(folder):
    return brute_force.validate_exports(read_input(folder, "event_csv_records"))


def match_role_columns(columns):
    return [
        next(
            (name for name in reversed(columns or ()) if re.search(pattern, name)), None
        )
        for pattern in ROLE_PATTERNS
    ]


def cast_value(values, column):
    parsers = {
        "bigint": int,
        "double": float,
        "string": str,
        "boolean": lambda text: text.strip()[0] in "tT1",
    }
    return parsers[EXPORT_TYPES[column]](values[column]) if column in values else None


def extract_time_parts(raw_timestamp):
    try:
        timestamp = datetime.datetime.strptime(
            (raw_timestamp or "")[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return None, None, None
    return timestamp.hour, f"{timestamp:%A}", f"{timestamp:%B}"


def test_every_data_record_is_loaded_or_rejected(spark, folder, expected):
    _, validated = expected
    accepted = [r for r in validated if not r["reason"]]
    assert_rows(
        exports.ingest_event_csv(spark, folder),
        [
            (
                r["record_id"],
                r["file_id"],
                *(cast_value(r["values"], name) for name in EXPORT_TYPES),
            )
            for r in accepted
        ],
    )
    assert_rows(
        exports.rejected_csv_records(spark, folder),
        [
            (r["record_id"], r["file_id"], r["line_no"], r["reason"], r["line"])
            for r in validated
            if r["reason"]
        ],
    )


def test_detects_column_roles(spark, folder, expected):
    headers, _ = expected
    roles = [
        (file_id, *match_role_columns(columns)) for file_id, columns in headers.items()
    ]
    assert_rows(exports.detect_column_roles(spark, folder), roles)


def test_infers_schemas(spark, folder, expected):
    headers, validated = expected
    rows = []
    for file_id, columns in headers.items():
        if not columns or columns == [""] or len(set(columns)) < len(columns):
            continue
        parsed_rows = [
            r["values"]
            for r in validated
            if r["file_id"] == file_id and r["reason"] in (None, "bad_value")
        ]
        for position, name in enumerate(columns, 1):
            dtypes = [
                brute_force.infer_value_type(values[name])
                for values in parsed_rows
                if name in values
            ]
            widest_types = {
                (): "empty",
                ("bigint", "double"): "double",
                **{(dtype,): dtype for dtype in dtypes},
            }
            dtype = widest_types.get(tuple(sorted(set(dtypes))), "string")
            rows.append(
                (
                    file_id,
                    position,
                    name,
                    dtype,
                    len(parsed_rows) - len(dtypes),
                    len(dtypes),
                )
            )
    assert_rows(exports.infer_csv_schemas(spark, folder), rows)


def test_processing_deduplicates_enriches_and_saves_records(
    spark, folder, expected, tmp_path
):
    headers, validated = expected
    rows = []
    for file_id, items in {
        (r["file_id"], tuple(r["values"].items())) for r in validated if not r["reason"]
    }:
        values = dict(items)
        cause, zone, junction, road, time = (
            values.get(name) for name in match_role_columns(headers[file_id])
        )
        keyword_scores = {"rally": 5, "festival": 4, "vip": 3, "construction": 2, "": 0}
        score = next(
            points
            for keyword, points in keyword_scores.items()
            if keyword in (cause or "").lower()
        )
        score += 5 if "yes" in (road or "").lower() else 0
        category = ["Low", "Moderate", "High", "Critical"][score // 3]
        rows.append(
            (
                file_id,
                cast_value(values, "id"),
                cause,
                zone,
                junction,
                road,
                *extract_time_parts(time),
                score,
                category,
            )
        )
    assert_rows(exports.process_csv_exports(spark, folder, str(tmp_path)), rows)
    saved_rows = read_csv_rows(tmp_path / "processed_exports")
    assert (
        len(saved_rows) == len(rows)
        and {"remarks", "timezone", "hour", "impact_category"} <= saved_rows[0].keys()
    )


def test_multiline_records_are_reassembled_across_input_splits(
    spark, tmp_path, as_if_large
):
    # Synthetic multi-line and deliberately truncated records.
    templates = [
        "{},plain",
        '{},"two\nlines"',
        '{},"a\n\n""b""\nc","d\r\ne"',
        '{},"\n"',
        '{},"\n,x\n"',
    ]
    templates += ['{},"cut off', '{},"whole"', ""]
    csv_records = [
        "id,description,remarks",
        *(templates[n % len(templates)].format(n) for n in range(200)),
    ]
    (tmp_path / "unix.csv").write_text("\n".join(csv_records) + "\n", newline="")
    (tmp_path / "windows.CSV").write_text(
        "\r\n".join(csv_records) + "\r\n", newline="", encoding="utf-8-sig"
    )
    (tmp_path / "notes.txt").write_text("not an export")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_tuples(
            read_export_records(spark, str(tmp_path)).orderBy("file_id", "line_no")
        )
    assert [line for *_, line in actual] == csv_records * 2
    assert len({record_id for record_id, *_ in actual}) == len(actual)


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        exports.ingest_event_csv(spark, str(tmp_path))


def test_reingesting_a_file_overwrites_only_its_rows(spark, tmp_path):
    def ingest(dir_name, content):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / "export.csv").write_text(content)
        return exports.ingest_event_csv(
            spark, str(tmp_path / dir_name), str(tmp_path / "out")
        ).select("id")

    assert_rows(ingest("monday", "id\n1\n1\nx\n"), [(1,), (1,)])
    assert_rows(ingest("tuesday", "id\n2\n"), [(1,), (1,), (2,)])
    assert_rows(ingest("monday", "id\n1\n1\n3\n"), [(1,), (1,), (2,), (3,)])
    assert exports.rejected_csv_records(
        spark, str(tmp_path / "tuesday"), str(tmp_path / "out")
    ).isEmpty()


def test_role_can_be_overridden_and_conflicting_columns_are_preserved(spark, tmp_path):
    lines = ["id,start_time,updated_by,Hour", "1,2024-03-02 18:30:00,desk,late"]
    folder = write_input(
        tmp_path, "event_csv_records", [(n, 1, n, line) for n, line in enumerate(lines)]
    )
    output_dir = str(tmp_path / "out")
    assert_rows(
        exports.process_csv_exports(spark, folder, output_dir).select("hour"), [(None,)]
    )
    assert_rows(
        exports.process_csv_exports(
            spark, folder, output_dir, {"time": "start_time"}
        ).select("hour"),
        [(18,)],
    )
    [row] = read_csv_rows(tmp_path / "out/processed_exports")
    assert (row["updated_by"], row["source_hour"], row["hour"]) == (
        "desk",
        "late",
        "18",
    )


def test_exports_with_thousands_of_column_names_are_partitioned_by_layout(
    spark, tmp_path
):
    expected = [
        {f"f{file_id}c{column}": f'a "{column}",b' for column in range(800)}
        for file_id in range(3)
    ]
    for file_id, row in enumerate(expected):
        with open(tmp_path / f"{file_id}.csv", "w", newline="") as csv_file:
            csv.writer(csv_file).writerows(
                [[*row, "hour"], [*row.values(), 1], [*row.values(), 2]]
            )
    assert (
        exports.process_csv_exports(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 6
    )
    saved_rows = [
        row
        for part in tmp_path.glob("out/processed_exports/layout=*/part=*")
        for row in read_csv_rows(part)
    ]
    assert sorted(row["source_hour"] for row in saved_rows) == list("111222")
    assert all(
        sum(expected_row.items() <= row.items() for row in saved_rows) == 2
        for expected_row in expected
    )
