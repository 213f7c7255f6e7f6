"""Test helpers for building small input tables and comparing results."""

import csv
import datetime
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.operators import joins
from kerbline.schema import TABLES
from kerbline.session import temporary_settings

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime.datetime(2024, 3, 1, 12)


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths on small inputs: no partition coalescing, no broadcast joins, and salted keys."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with mock.patch.multiple(
        joins, BROADCAST_BYTES=-1, ROWS_PER_SALT=5
    ), temporary_settings(spark, settings):
        yield


def make_arrow_table(column_types, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is an input table name or a DDL string such as ``"zone string, events bigint"``."""
    column_types = TABLES.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    table = make_arrow_table(column_types, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_input(input_dir, table_name, rows, without=(), file=None):
    """Write an input table, or one ``file`` in its streaming source directory, and return the input directory."""
    path = (
        Path(input_dir, table_name, file)
        if file
        else Path(input_dir, f"{table_name}.parquet")
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows).drop_columns(list(without)), path
    )
    return str(input_dir)


def read_input(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def event(id, closed=None, **columns):
    return {"id": id, "requires_road_closure": closed, "logged_at": NOON, **columns}


def make_revision(revision_id, minute, id, closed=None, withdrawn=False, **columns):
    revised_at = NOON + datetime.timedelta(minutes=minute)
    return event(
        id,
        closed,
        revision_id=revision_id,
        revised_at=revised_at,
        withdrawn=withdrawn,
        **columns,
    )


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in records(df)]


def read_csv_rows(output_dir):
    """Read the rows of a CSV output directory as dicts, in part file order."""
    csv.field_size_limit(2**30)
    rows = []
    for part_path in sorted(Path(output_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def _sort_key(row):
    non_floats = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [round(value, 7) for value in floats], floats


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    _assert_same_rows(collect_tuples(df), expected)


def run_sql(input_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(actual, input_dir, sql):
    """Assert that an Arrow table has the same columns, types and rows as the SQL query result."""
    expected = run_sql(input_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    _assert_same_rows(
        map(dict.values, actual.to_pylist()), map(dict.values, expected.to_pylist())
    )
