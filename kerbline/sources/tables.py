"""Locate and read tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import with_columns
from kerbline.schema import LABEL, TABLES
from kerbline.sources.csv_files import normalise_column_names, read_csv
from kerbline.sources.folders import exists


def find_table(spark: SparkSession, input_dir: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet``, else ``<name>.csv``, else ``None``. Either may be a file or a folder."""
    paths = (f"{input_dir}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if exists(spark, path)), None)


def require_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Like ``find_table``, but raise ``FileNotFoundError`` if the table is missing."""
    if path := find_table(spark, input_dir, name):
        return path
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {input_dir}.")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, normalising column names and casting a 0/1 label to boolean. Extra columns pass through.

    CSV rows with a value of the wrong type are dropped; jobs with outputs quarantine them (see ``Workspace.table``).
    """
    path = require_table_path(spark, input_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLES[name])
    df = normalise_column_names(spark.read.parquet(path))
    if dict(df.dtypes).get(LABEL, "boolean") != "boolean":
        return with_columns(df, **{LABEL: f"CAST({LABEL} AS BOOLEAN)"})
    return df
