"""Read a folder of CSV exports as a table of raw records, regardless of file layout or size."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from kerbline.functions.csv_fields import (
    ends_multiline_record,
    starts_multiline_record,
    continues_multiline_record,
)
from kerbline.functions.expressions import named, with_columns
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import with_running_sums
from kerbline.sources.folders import is_file
from kerbline.sources.scratch import materialize, spill

_FILE_ID_EXPR = "shiftrightunsigned(xxhash64(_metadata.file_path), 2) AS file_id"


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Build a reader for the CSV files in a folder, or for a single file with any name."""
    return spark.read.option(
        "pathGlobFilter", "*" if is_file(spark, path) else "*.[cC][sS][vV]"
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_id`` and ``path`` of each export. The ID is a hash of the path, so it is stable across runs."""
    return (
        _build_reader(spark, folder)
        .format("binaryFile")
        .load(folder)
        .selectExpr(_FILE_ID_EXPR, "path")
    )


def read_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every CSV file in the folder; ``line_no`` is the line on which a record starts.

    Files are read as splittable text, and multiline quoted fields are reassembled afterwards. An unterminated quote
    corrupts only its own line.
    """
    if list_exports(spark, folder).isEmpty():
        raise FileNotFoundError(f"There are no CSV files in {folder}.")
    lines_df = _read_numbered_lines(spark, folder)
    tagged_df = LookupTable.of(_find_multiline_record_lines(lines_df)).join(
        lines_df, ["file_id", "line_no"]
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(line_no, value))).value, '\\n')"
    )
    multiline_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file_id", "first_line")
        .agg(*named(value=concat_expr))
    )
    records_df = (
        tagged_df.filter("first_line IS NULL")
        .select("file_id", "line_no", "value")
        .union(multiline_df)
    )
    return records_df.selectExpr(
        "file_id + line_no AS record_id",
        "file_id",
        "CAST(line_no AS INT) AS line_no",
        r"regexp_replace(value, r'\r\z', '') AS line",
    )


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines and number them within each file.

    Lines are counted per split, so only the counts are shuffled. Files are read once, as splits may vary between reads.
    """
    raw_df = _build_reader(spark, folder).option("lineSep", "\n").text(folder)
    position_exprs = [
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS slot",
    ]
    lines_df = spill(raw_df.selectExpr(_FILE_ID_EXPR, *position_exprs, "value"))
    splits_df = lines_df.groupBy("file_id", "split").agg(
        *named(lines="count(1)", last_slot="max(slot)")
    )
    cumulative_df = with_running_sums(
        splits_df, ["file_id"], ["split"], last_line="lines"
    )
    offsets = LookupTable.of(
        cumulative_df.selectExpr("file_id", "split", "last_line - last_slot AS shift")
    )
    return offsets.join(lines_df, ["file_id", "split"]).selectExpr(
        "file_id", "slot + shift AS line_no", "value"
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    A boundary line (numbered by ``mark``) is one that cannot be entirely inside quotes. A multiline record runs from a
    boundary that opens a quote to the next boundary, if that one closes it. A boundary may appear to both open and
    close a quote; in a chain of such boundaries, every second one is treated as closing.
    """
    boundaries_df = lines_df.filter(
        f"NOT {continues_multiline_record('value')}"
    ).selectExpr(
        "file_id",
        "line_no",
        f"{starts_multiline_record('value')} AS opens",
        f"{ends_multiline_record('value')} AS closes",
    )
    boundaries_df = with_running_sums(
        materialize(boundaries_df), ["file_id"], ["line_no"], mark="1"
    )
    starts_df = boundaries_df.filter("opens").selectExpr(
        "file_id", "mark", "line_no AS first_line"
    )
    ends_df = boundaries_df.filter("closes").selectExpr(
        "file_id", "mark - 1 AS mark", "line_no AS last_line"
    )
    spans_df = with_running_sums(
        starts_df.join(ends_df, ["file_id", "mark"]), ["file_id"], ["mark"], span="1"
    )
    chains_df = with_running_sums(
        with_columns(spans_df, chain="mark - span"),
        ["file_id", "chain"],
        ["mark"],
        link="1",
    )
    valid_spans_df = chains_df.filter("link % 2 = 1")
    return valid_spans_df.selectExpr(
        "file_id", "explode(sequence(first_line, last_line)) AS line_no", "first_line"
    )
