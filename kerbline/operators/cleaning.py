"""Clean and enrich raw events into the processed table that downstream jobs read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kerbline.functions.event_time import (
    SCORING_PEAK_HOURS,
    TRAINING_PEAK_HOURS,
    calendar_columns,
    parse_time,
    peak_flag,
    weekend_flag,
)
from kerbline.functions.expressions import quoted, with_columns
from kerbline.functions.hashing import fingerprint_columns
from kerbline.functions.impact import impact_category, impact_score
from kerbline.functions.roles import infer_table_roles
from kerbline.schema import require_columns

# Column roles in the standard event schema. These override inference so that a new column can't take over a role.
STANDARD_ROLES = {
    "event": "event_cause",
    "zone": "zone",
    "junction": "junction",
    "road": "road_blocked",
    "time": "start_datetime",
}
DEDUP_SALT_BUCKETS = 256


def drop_repeats(events: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    If ``keep`` is given, only those columns are returned and rows are compared by fingerprint, so long text columns
    need not be shuffled. For streams, only the fingerprints are kept in state.
    """
    if not keep and not events.isStreaming:
        return events.distinct()
    fingerprints = fingerprint_columns(events.columns)
    fingerprinted = events.selectExpr(
        *(keep or ["*"]), *(f"{expr} AS {name}" for name, expr in fingerprints.items())
    )
    return deduplicate(fingerprinted, *fingerprints).drop(*fingerprints)


def deduplicate(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical.

    For streams, Spark would shuffle all duplicates of a row to one task. To limit skew, rows are first deduplicated
    within buckets of input partitions, leaving at most ``DEDUP_SALT_BUCKETS`` rows per key for that task.
    """
    if not df.isStreaming:
        return df.distinct()
    salted = df.selectExpr(
        "*", f"spark_partition_id() % {DEDUP_SALT_BUCKETS} AS _copy_group"
    )
    return (
        salted.dropDuplicates([*key_cols, "_copy_group"])
        .drop("_copy_group")
        .dropDuplicates(list(key_cols))
    )


def resolve_event_roles(
    events: DataFrame, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each role to a column, preferring overrides, then standard columns, then inference from column names."""
    standard = {
        role: name for role, name in STANDARD_ROLES.items() if name in events.columns
    }
    roles = infer_table_roles(events.columns, {**standard, **(overrides or {})})
    require_columns(events, roles.values(), "the chosen roles")
    return roles


def with_calendar(
    events: DataFrame, time_col: str = "start_datetime", formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the time column in place and add ``hour``, ``day_name`` and ``month``. Invalid timestamps become null."""
    parsed = with_columns(events, **{time_col: parse_time(quoted(time_col), formats)})
    return with_columns(parsed, **calendar_columns(quoted(time_col)))


def with_impact(
    events: DataFrame, cause_col: str | None, road_col: str | None
) -> DataFrame:
    """Add ``impact_score`` and ``impact_category``. A missing column contributes nothing to the score."""
    score = impact_score(
        *(quoted(name) if name else "NULL" for name in (cause_col, road_col))
    )
    return with_columns(
        with_columns(events, impact_score=score),
        impact_category=impact_category("impact_score"),
    )


def enrich(
    events: DataFrame,
    overrides: Mapping[str, str] | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add the impact columns and, if there is a time column, the calendar columns."""
    roles = resolve_event_roles(events, overrides)
    enriched = (
        with_calendar(events, roles["time"], formats) if "time" in roles else events
    )
    return with_impact(enriched, roles.get("event"), roles.get("road"))


def with_flags(events: DataFrame, peak_hours: tuple[int, ...]) -> DataFrame:
    """Recompute ``is_weekend`` and ``is_peak_hour``, skipping any flag whose source column is missing."""
    rules = {
        "day_name": ("is_weekend", weekend_flag("day_name")),
        "hour": ("is_peak_hour", peak_flag("hour", peak_hours)),
    }
    return with_columns(
        events,
        **dict(rule for source, rule in rules.items() if source in events.columns),
    )


def with_missing_flags(events: DataFrame) -> DataFrame:
    """Add any missing scoring flags, leaving existing flags unchanged."""
    columns, flags = events.columns, {}
    if "is_weekend" not in columns and "day_name" in columns:
        flags["is_weekend"] = weekend_flag("trim(day_name)")
    if "is_peak_hour" not in columns and "hour" in columns:
        flags["is_peak_hour"] = peak_flag("hour", SCORING_PEAK_HOURS)
    return with_columns(events, **flags)


def time_features(events: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``start_datetime``, calendar columns, and the weekend and both peak-hour flags."""
    return with_columns(
        with_calendar(with_columns(events, event_time="start_datetime"), "event_time"),
        is_weekend=weekend_flag("day_name"),
        is_peak_training=peak_flag("hour", TRAINING_PEAK_HOURS),
        is_peak_scoring=peak_flag("hour", SCORING_PEAK_HOURS),
    )
