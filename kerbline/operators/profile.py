"""Profiling statistics for an event table. Counts by key exclude null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.event_time import DAY_NAMES, day_name
from kerbline.functions.expressions import unpivot, named, quoted, text, string_literals
from kerbline.functions.hashing import fingerprint_columns
from kerbline.operators.ordering import rank_rows, with_running_sums
from kerbline.schema import LABEL
from kerbline.sources.scratch import materialize


def schema_summary_exprs(df: DataFrame) -> list[str]:
    """Return expressions for the literal columns ``column_count`` and ``column_names``."""
    return [
        f"{len(df.columns)} AS column_count",
        f"{text(','.join(df.columns))} AS column_names",
    ]


def compute_table_shape(raw: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts, and the column count and names."""
    fingerprint_counts = raw.groupBy(*named(**fingerprint_columns(raw.columns))).count()
    totals = fingerprint_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count", "count(1) AS distinct_rows"
    )
    return totals.selectExpr(
        "*", "row_count - distinct_rows AS repeated_rows", *schema_summary_exprs(raw)
    )


def null_count_exprs(events: DataFrame) -> dict[str, str]:
    """Map each column to an aggregate expression that counts its nulls."""
    return {name: f"count_if({quoted(name)} IS NULL)" for name in events.columns}


def missing_values(events: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    totals = events.agg(*named(**null_count_exprs(events)))
    return totals.selectExpr(
        unpivot({name: quoted(name) for name in events.columns}, value="missing_values")
    )


def count_by(events: DataFrame, column: str) -> DataFrame:
    """Count the ``events`` for each value of a column."""
    return (
        events.groupBy(column)
        .agg(*named(events=f"count({quoted(column)})"))
        .filter("events > 0")
    )


def value_counts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values of several columns in one pass, as ``column_name``, ``value`` (cast to string) and ``events``."""
    unpivoted = events.selectExpr(
        unpivot({name: f"CAST({quoted(name)} AS STRING)" for name in columns})
    )
    return (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*named(events="count(1)"))
    )


def rank_by_frequency(
    events: DataFrame, column: str, limit: int | None = None
) -> DataFrame:
    """Rank a column's values by descending event count, then by value, keeping the top ``limit`` if given."""
    return rank_rows(count_by(events, column), [desc("events"), column], limit)


def count_by_weekday(events: DataFrame) -> DataFrame:
    """Count events for each day from Monday to Sunday, including days with no events."""
    totals = events.agg(
        *named(**{name: f"count_if(day_name = {text(name)})" for name in DAY_NAMES})
    )
    stack_args = ", ".join(
        f"{day_no}, {text(name)}, {name}" for day_no, name in enumerate(DAY_NAMES, 1)
    )
    return totals.selectExpr(
        f"stack({len(DAY_NAMES)}, {stack_args}) AS (day_no, day_name, events)"
    )


def build_cause_zone_matrix(events: DataFrame, max_causes: int = 10) -> DataFrame:
    """Count events by cause and zone for the most frequent causes, filling missing combinations with 0.

    Causes are ranked over all events, including those with a null zone.
    """
    pair_counts = materialize(
        events.filter("event_cause IS NOT NULL").groupBy("event_cause", "zone").count()
    )
    totals = pair_counts.groupBy("event_cause").agg(
        *named(events="sum(count)", zones="count(zone)")
    )
    top_causes = totals.orderBy(desc("events"), "event_cause").take(max_causes)
    causes_expr = f"CAST(array({string_literals(row.event_cause for row in top_causes if row.zones)}) AS ARRAY<STRING>)"
    filtered = pair_counts.filter(
        f"zone IS NOT NULL AND array_contains({causes_expr}, event_cause)"
    )
    exploded = filtered.selectExpr(
        "event_cause AS counted_cause",
        f"explode({causes_expr}) AS event_cause",
        "zone",
        "count",
    )
    return exploded.groupBy("event_cause", "zone").agg(
        *named(events="sum(IF(event_cause = counted_cause, count, 0))")
    )


def build_overview(events: DataFrame) -> DataFrame:
    """Return one row of summary counts: events, distinct junctions and zones, and road closures."""
    location_counts = events.groupBy("junction", "zone").agg(
        *named(events="count(1)", closures=f"count_if({LABEL})")
    )
    return location_counts.selectExpr(
        "coalesce(sum(events), 0) AS total_events",
        "count(DISTINCT junction) AS junctions",
        "count(DISTINCT zone) AS zones",
        "coalesce(sum(closures), 0) AS road_closures",
    )


def list_category_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, with their ``position`` in sorted order."""
    numbered = with_running_sums(
        value_counts(events, columns).drop("events"),
        ["column_name"],
        ["value"],
        position="1",
    )
    return numbered.selectExpr(
        "column_name", "value", "CAST(position AS INT) AS position"
    )


def compute_mean_location(events: DataFrame) -> DataFrame:
    """Return one row with the mean latitude and longitude, ignoring nulls in each column independently."""
    return events.selectExpr("avg(latitude) AS latitude", "avg(longitude) AS longitude")


def find_recurring_hotspots(events: DataFrame, min_dates: int = 2) -> DataFrame:
    """Find the (junction, day of week, hour) groups with events on at least ``min_dates`` dates.

    ``start_datetime`` must already be parsed.
    """
    time_bucket = named(
        date="CAST(start_datetime AS DATE)", hour="hour(start_datetime)"
    )
    per_date = (
        events.filter("junction IS NOT NULL")
        .groupBy("junction", *time_bucket)
        .agg(*named(events="count(start_datetime)", closures=f"count_if({LABEL})"))
        .filter("events > 0")
    )
    agg_exprs = named(
        dates="count(1)",
        events="sum(events)",
        closures="sum(closures)",
        first_date="min(date)",
        last_date="max(date)",
    )
    weekly = per_date.groupBy(
        "junction", *named(day_name=day_name("date")), "hour"
    ).agg(*agg_exprs)
    return weekly.filter(f"dates >= {min_dates}")
