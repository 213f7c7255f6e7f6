"""Read and write CSV tables in a single format: UTF-8, a header in every file, RFC 4180 quoting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.csv_fields import TYPE_PATTERNS, matches_type, null_if_missing
from kerbline.functions.expressions import case_when, named, quoted, text, with_columns

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names. Raise ``ValueError`` if the result has duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Column names repeat once trimmed and lower-cased: {', '.join(duplicates)}."
        )
    return df if names == df.columns else df.toDF(*names)


def infer_type_expr(value: str, if_empty: str) -> str:
    """Build an aggregate expression that returns the first type matching every non-null value."""
    type_cases = {
        f"bool_and({matches_type(value, dtype)})": text(dtype)
        for dtype in TYPE_PATTERNS
    }
    return case_when({f"count({value}) = 0": text(if_empty), **type_cases}, "'string'")


def write_csv(df: DataFrame, folder: str, replace: bool = False) -> None:
    """Write ``df`` losslessly as CSV. Sort order is preserved across part files."""
    df.write.options(**_CSV_OPTIONS).csv(
        folder, mode="overwrite" if replace else "errorifexists"
    )


def write_csv_by_layout(records_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with (``names``, ``fields``) records, using one subfolder of CSV files per distinct header.

    Each input partition produces its own file per layout, so that a common layout is written in parallel.
    """

    def csv_line_expr(values: str) -> str:
        return f"""array_join(transform({values}, value -> concat('"', replace(value, '"', '""'), '"')), ',', '')"""

    tagged_df = records_df.selectExpr(
        "*", "hex(xxhash64(names)) AS layout", "spark_partition_id() AS part"
    )
    is_first = "row_number() OVER (PARTITION BY layout, part ORDER BY fields) = 1"
    header = f"IF({is_first}, {csv_line_expr('names')}, NULL)"
    lines_df = tagged_df.selectExpr(
        "layout",
        "part",
        f"concat_ws('\\n', {header}, {csv_line_expr('fields')}) AS line",
    )
    lines_df.write.partitionBy("layout", "part").mode("overwrite").text(folder)


def read_written_csv(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields are null, so a junction named ``NA`` is preserved."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(folder, schema)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, dropping the rows that ``read_csv_with_rejects`` rejects."""
    return read_csv_with_rejects(spark, path, types, multiline)[0]


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or folder, returning the valid rows (typed) and the rows that fail a cast (as strings).

    Column names are normalised, and all missing-value markers become null. Columns not in ``types`` are inferred as the
    narrowest type that fits all their values, at the cost of an extra pass. Pass ``multiline=False`` if no field
    contains a line break: Spark can then split a large file across tasks.
    """
    raw_df = normalise_column_names(
        spark.read.options(
            **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
        ).csv(path)
    )
    cleaned_df = with_columns(
        raw_df, **{name: null_if_missing(quoted(name)) for name in raw_df.columns}
    )
    dtypes = dict(types or {})
    inference_exprs = {
        name: infer_type_expr(quoted(name), "string")
        for name in cleaned_df.columns
        if name not in dtypes
    }
    if inference_exprs:
        dtypes.update(cleaned_df.agg(*named(**inference_exprs)).first().asDict())
    casts = {
        name: _cast_expr(quoted(name), dtypes[name])
        for name in cleaned_df.columns
        if dtypes[name] != "string"
    }
    is_valid = (
        " AND ".join(
            f"({quoted(name)} IS NULL OR {expr} IS NOT NULL)"
            for name, expr in casts.items()
        )
        or "true"
    )
    return with_columns(cleaned_df.filter(is_valid), **casts), cleaned_df.filter(
        f"NOT ({is_valid})"
    )


def _cast_expr(value: str, dtype: str) -> str:
    """Build a ``try_cast`` that accepts integers like ``18.0``, written by tools that store nullable columns as floats."""
    if dtype in ("int", "bigint", "boolean"):
        value = rf"regexp_replace({value}, r'\.0+\z', '')"
    return f"try_cast({value} AS {dtype})"
