"""Jobs that process raw CSV exports.

``input_dir`` contains the exports either as the table ``event_csv_records.parquet`` or as CSV files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import with_columns
from kerbline.operators import staffing
from kerbline.operators.exports import (
    DERIVED_COLUMNS,
    ExportViews,
    to_processed_events,
    to_text_records,
    count_missing_values,
    resolve_column_roles,
    profile_exports,
    widened,
)
from kerbline.operators.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from kerbline.plans import saved
from kerbline.schema import LABEL
from kerbline.sources.csv_files import write_csv_by_layout
from kerbline.sources.export_files import list_exports, read_export_records
from kerbline.sources.folders import exists
from kerbline.sources.scratch import spill
from kerbline.sources.tables import read_table
from kerbline.sources.workspace import INGESTED_EVENTS, Workspace

RECORDS_TABLE = "event_csv_records"
QUARANTINE = "quarantine"
# Files submitted for scoring may also contain timestamps without seconds, or date-only values.
SHORT_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm")


def _has_records_table(spark: SparkSession, input_dir: str) -> bool:
    return exists(spark, f"{input_dir}/{RECORDS_TABLE}.parquet")


def _records(spark: SparkSession, input_dir: str) -> DataFrame:
    if _has_records_table(spark, input_dir):
        return read_table(spark, input_dir, RECORDS_TABLE)
    return read_export_records(spark, input_dir)


def _upsert_by_file(
    workspace: Workspace, table_name: str, df: DataFrame, exports: ExportViews
) -> None:
    """Replace the table's rows for the files in ``exports``, leaving rows from other files unchanged."""
    workspace.keyed_table(table_name, "file_id").upsert(df, cleared=exports.files())


def _write_quarantine(workspace: Workspace, exports: ExportViews) -> None:
    _upsert_by_file(workspace, QUARANTINE, exports.rejected(), exports)
    if not _has_records_table(workspace.spark, workspace.input_dir):
        _upsert_by_file(
            workspace,
            "export_files",
            list_exports(workspace.spark, workspace.input_dir),
            exports,
        )


def _save_records(
    workspace: Workspace,
    name: str,
    exports: ExportViews,
    records: DataFrame,
    extra_columns: Sequence[str],
) -> None:
    """Save records as CSV with all their source columns.

    Writes a single table, or one directory per layout if there are too many columns.
    """
    if (column_names := exports.column_names()) is not None:
        workspace.save_csv(name, widened(records, column_names, extra_columns))
    else:
        write_csv_by_layout(
            to_text_records(records, extra_columns), workspace.path(name)
        )


def save_as_history(
    workspace: Workspace, roles: Mapping[str, str] | None, time_formats: Sequence[str]
) -> DataFrame:
    """Save the exports as the processed events table for downstream stages, and quarantine rejected records."""
    exports = ExportViews(_records(workspace.spark, workspace.input_dir))
    if not exports.any_has_column(LABEL):
        raise ValueError(f"No export has the column {LABEL}.")
    _write_quarantine(workspace, exports)
    return workspace.save_table(
        saved.PROCESSED_EVENTS,
        to_processed_events(exports.processed(roles, time_formats)),
    )


def ingest_event_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exports into one typed event table, and quarantine the records that can't be loaded.

    Re-ingesting a file replaces its rows. Returns the full stored table. Jobs that share the output directory fall
    back to this table when their input directory has no event history.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    exports = ExportViews(_records(spark, input_dir))
    _write_quarantine(workspace, exports)
    _upsert_by_file(workspace, INGESTED_EVENTS, exports.accepted(), exports)
    return workspace.keyed_table(INGESTED_EVENTS, "file_id").read()


def rejected_csv_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the exports, and return the quarantine table of rejected records and their rejection reasons.

    Only the first matching reason is reported, in this order: bad header, bad quoting, too many fields, bad value.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    _write_quarantine(workspace, ExportViews(_records(spark, input_dir)))
    return workspace.keyed_table(QUARANTINE, "file_id").read()


def process_csv_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    roles: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean each export independently: deduplicate it, detect its key columns, and add calendar and impact columns.

    ``roles`` overrides the detected columns, for example ``{"time": "start_datetime"}``, and ``time_formats`` lists
    additional Spark datetime patterns. The CSV output keeps all source columns; the returned DataFrame has the
    values of the role columns.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    exports = ExportViews(_records(spark, input_dir))
    processed = spill(exports.processed(roles, time_formats))
    _write_quarantine(workspace, exports)
    _save_records(workspace, "processed_exports", exports, processed, DERIVED_COLUMNS)
    return processed.drop("names", "fields")


def profile_csv_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    roles: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Profile each export by its key columns: top values, hours, weekdays, road values, impact and event by zone.

    Covers the same rows as ``process_csv_exports``, and skips a report for files that lack its column. Each file's
    column roles, shape and missing value counts are saved as CSV.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    records = _records(spark, input_dir)
    processed = spill(ExportViews(records).processed(roles, time_formats))
    workspace.save_csv("export_columns", count_missing_values(processed))
    return profile_exports(
        processed,
        workspace.save_csv("export_roles", spill(resolve_column_roles(records, roles))),
    )


def score_csv_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    files: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Score the exports, or the CSV file or directory ``files``, and save each record with its recommendation.

    Uses the saved model, training one first if none exists. Records from files that lack a feature column are
    returned unscored, and the missing features per file are saved as CSV.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    exports = ExportViews(_records(spark, files or input_dir))
    _write_quarantine(
        Workspace(spark, files or input_dir, workspace.output_dir), exports
    )
    records = spill(exports.with_features([*SHORT_TIME_FORMATS, *time_formats]))
    complete = records.filter("size(missing) = 0")
    incomplete = records.filter("size(missing) > 0")
    workspace.save_csv(
        "missing_features",
        incomplete.selectExpr("file_id", "explode(missing) AS feature").distinct(),
    )
    recommendations = spill(
        staffing.recommend(
            saved.scored(workspace, settings, complete),
            saved.load_zone_multipliers(workspace),
            "probability",
        )
    )
    extra_columns = ["probability", *staffing.RECOMMENDATION_TYPES]
    _save_records(workspace, "scored_records", exports, recommendations, extra_columns)
    output_columns = [
        "record_id",
        "file_id",
        "scored",
        "hour",
        "is_weekend",
        "is_peak_hour",
        *extra_columns,
    ]
    unscored = incomplete.selectExpr("record_id", "file_id", "false AS scored")
    return (
        with_columns(recommendations, scored="true")
        .select(output_columns)
        .unionByName(unscored, allowMissingColumns=True)
    )


def infer_csv_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each export's column types from all of its values, to check for schema drift before ingestion."""
    return ExportViews(_records(spark, input_dir)).schemas()


def detect_column_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the event, zone, junction, road and time columns of each export."""
    return resolve_column_roles(_records(spark, input_dir))


def preview_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five data records of each export."""
    return ExportViews(_records(spark, input_dir)).preview()
