"""Jobs that clean the event history and publish it for downstream use."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc

from kerbline.functions.expressions import unpivot, named
from kerbline.operators import profile
from kerbline.operators.cleaning import (
    drop_repeats,
    enrich,
    resolve_event_roles,
    time_features,
)
from kerbline.plans.saved import (
    PROCESSED_EVENTS,
    processed_events,
    materialize_processed_events,
)
from kerbline.schema import existing_columns
from kerbline.sources.csv_files import read_csv
from kerbline.sources.tables import read_table
from kerbline.sources.workspace import Workspace


def process_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    roles: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate events, add calendar and impact columns, and save the table for downstream jobs.

    Also writes three CSV reports: the input shape, null counts per column, and value counts for each key column
    present. ``roles`` maps roles to non-standard column names. ``time_formats`` are Spark datetime patterns, such as
    ``d/M/yyyy[ HH:mm]``, for timestamps that are not formatted as ``YYYY-MM-DD HH:MM:SS``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    raw = workspace.table("road_events")
    null_observation = Observation()
    deduplicated = drop_repeats(raw).observe(
        null_observation, *named(**profile.null_count_exprs(raw))
    )
    processed = workspace.save_table(
        PROCESSED_EVENTS, enrich(deduplicated, roles, time_formats)
    )

    null_counts_expr = unpivot(
        {name: f"{count}L" for name, count in null_observation.get.items()},
        value="missing_values",
    )
    key_columns = [
        name for role, name in resolve_event_roles(raw, roles).items() if role != "time"
    ]
    counts = profile.value_counts(
        processed,
        existing_columns(
            processed, [*key_columns, "hour", "day_name", "impact_category"]
        ),
    )
    workspace.save_csv(
        "input_shape",
        raw.selectExpr("count(1) AS row_count", *profile.schema_summary_exprs(raw)),
    )
    workspace.save_csv("missing_values", spark.sql(f"SELECT {null_counts_expr}"))
    workspace.save_csv(
        "event_counts", counts.orderBy("column_name", desc("events"), "value")
    )
    return processed


def reload_processed_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the processed events as CSV for other tools, and read them back.

    The round trip is lossless except for empty strings and null tokens such as ``N/A``, which are read back as null.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    processed = workspace.save_csv("processed_events_csv", processed_events(workspace))
    return read_csv(
        spark, workspace.path("processed_events_csv"), dict(processed.dtypes)
    )


def command_center_overview(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute city-wide summary metrics from the saved processed events, and save event counts per zone as CSV."""
    workspace = Workspace(spark, input_dir, output_dir)
    events = materialize_processed_events(workspace)
    workspace.save_csv("events_by_zone", profile.rank_by_frequency(events, "zone"))
    return profile.build_overview(events)


def event_time_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each event's start time, and derive its hour, weekday, month, weekend flag and both peak-hour flags."""
    return time_features(
        drop_repeats(
            read_table(spark, input_dir, "road_events"), "id", "start_datetime"
        )
    )
