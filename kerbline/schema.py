"""Input table schemas, model feature definitions, and column validation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

LABEL = "requires_road_closure"

FEATURE_TYPES = {
    "event_type": "string",
    "event_cause": "string",
    "zone": "string",
    "junction": "string",
    "priority": "string",
    "hour": "int",
    "day_name": "string",
    "month": "string",
    "latitude": "double",
    "longitude": "double",
    "is_weekend": "int",
    "is_peak_hour": "int",
}
FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype == "string"
)
NUMERIC_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype != "string"
)

EVENT_TYPES = {
    "id": "bigint",
    "event_type": "string",
    "event_cause": "string",
    "zone": "string",
    "junction": "string",
    "priority": "string",
    "latitude": "double",
    "longitude": "double",
    LABEL: "boolean",
    "road_blocked": "string",
    "start_datetime": "string",
    "description": "string",
    "logged_at": "timestamp_ntz",
}

TABLES = {
    "road_events": EVENT_TYPES,
    "event_csv_records": {
        "record_id": "bigint",
        "file_id": "bigint",
        "line_no": "int",
        "line": "string",
    },
    "event_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **EVENT_TYPES,
    },
    "closure_forecasts": {
        "forecast_id": "bigint",
        "event_id": "bigint",
        "probability": "double",
        "forecaster": "string",
        "issued_at": "timestamp_ntz",
    },
    "upcoming_events": {"upcoming_id": "bigint", **FEATURE_TYPES},
    "staffing_requests": {
        "staffing_id": "bigint",
        "event_type": "string",
        "zone": "string",
        "junction": "string",
        "priority": "string",
        "is_weekend": "int",
        "is_peak_hour": "int",
        "closure_probability": "double",
        "needed_at": "timestamp_ntz",
        "requested_at": "timestamp_ntz",
    },
    "route_requests": {
        "route_id": "bigint",
        "blocked_junction": "string",
        "destination": "string",
        "closure_probability": "double",
        "staffing_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Fail fast with a ``ValueError`` if any column required for ``purpose`` is missing."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(
            f"Missing columns for {purpose}: {', '.join(missing)}. Found: {', '.join(columns)}."
        )
