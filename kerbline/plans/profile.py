"""Profiling reports on the event history. Exact duplicates are counted once unless a report says otherwise.

The cause, zone, junction, road and time columns are resolved by role: first from ``roles``, then by standard name,
then by inference from the column names. Results always use the standard names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import quoted
from kerbline.operators import profile
from kerbline.operators.cleaning import (
    STANDARD_ROLES,
    drop_repeats,
    resolve_event_roles,
    with_calendar,
    with_impact,
)
from kerbline.schema import LABEL, TEXT_FEATURES, require_columns
from kerbline.sources.tables import read_table

PROFILE_TOP_N = 15

ColumnRoles = Mapping[str, str] | None


def _load_raw_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "road_events")


def _load_distinct_events(
    spark: SparkSession, input_dir: str, roles: ColumnRoles, *columns: str
) -> DataFrame:
    events = _load_raw_events(spark, input_dir)
    standard_to_source = {
        STANDARD_ROLES[role]: name
        for role, name in resolve_event_roles(events, roles).items()
    }
    source_columns = {name: standard_to_source.get(name, name) for name in columns}
    require_columns(events, source_columns.values(), "the report")
    return drop_repeats(
        events,
        *(f"{quoted(source)} AS {name}" for name, source in source_columns.items()),
    )


def event_table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size, columns and exact duplicate count of the raw event table."""
    return profile.compute_table_shape(_load_raw_events(spark, input_dir))


def preview_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five raw events in order of arrival, including duplicates."""
    events = _load_raw_events(spark, input_dir)
    return events.orderBy("logged_at", *map(quoted, events.columns)).limit(5)


def missing_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls in each column, before timestamps are parsed."""
    events = _load_raw_events(spark, input_dir)
    presence_exprs = (
        f"IF({name} IS NULL, NULL, true) AS {name}"
        for name in map(quoted, events.columns)
    )
    return profile.missing_values(drop_repeats(events, *presence_exprs))


def events_by_hour(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Count events by the wall-clock hour of their start time."""
    return profile.count_by(
        with_calendar(_load_distinct_events(spark, input_dir, roles, "start_datetime")),
        "hour",
    )


def events_by_weekday(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Count events by day of the week, Monday to Sunday."""
    return profile.count_by_weekday(
        with_calendar(_load_distinct_events(spark, input_dir, roles, "start_datetime"))
    )


def closure_distribution(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Return value counts for the closure label and the free-text ``road_blocked`` column."""
    columns = (LABEL, "road_blocked")
    return profile.value_counts(
        _load_distinct_events(spark, input_dir, roles, *columns), columns
    )


def cause_zone_matrix(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Cross-tabulate the ten most frequent causes by zone, with one row per heat map cell."""
    return profile.build_cause_zone_matrix(
        _load_distinct_events(spark, input_dir, roles, "event_cause", "zone")
    )


def impact_distribution(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Count events by rule-based impact category."""
    columns = ("event_cause", "road_blocked")
    return profile.count_by(
        with_impact(_load_distinct_events(spark, input_dir, roles, *columns), *columns),
        "impact_category",
    )


def events_by_zone(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Rank all zones by event count."""
    return profile.rank_by_frequency(
        _load_distinct_events(spark, input_dir, roles, "zone"), "zone"
    )


def top_zones(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Return the top 15 zones by event count."""
    return profile.rank_by_frequency(
        _load_distinct_events(spark, input_dir, roles, "zone"), "zone", PROFILE_TOP_N
    )


def top_event_causes(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Return the top 15 causes by event count."""
    return profile.rank_by_frequency(
        _load_distinct_events(spark, input_dir, roles, "event_cause"),
        "event_cause",
        PROFILE_TOP_N,
    )


def top_junctions(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Return the top 15 junctions by event count."""
    return profile.rank_by_frequency(
        _load_distinct_events(spark, input_dir, roles, "junction"),
        "junction",
        PROFILE_TOP_N,
    )


def category_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the sorted values of each categorical feature, which planners choose from when describing an event."""
    return profile.list_category_values(
        with_calendar(_load_raw_events(spark, input_dir)), TEXT_FEATURES
    )


def mean_event_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean event coordinates, used as the default for events without a location."""
    return profile.compute_mean_location(
        _load_distinct_events(spark, input_dir, None, "latitude", "longitude")
    )


def recurring_hotspots(
    spark: SparkSession, input_dir: str, roles: ColumnRoles = None
) -> DataFrame:
    """Find the junctions where events recur in the same hour of the week."""
    events = _load_distinct_events(
        spark, input_dir, roles, "junction", "start_datetime", LABEL
    )
    return profile.find_recurring_hotspots(with_calendar(events))
