"""Streaming table definitions. Final results are independent of micro-batch boundaries and arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from kerbline.functions.event_time import parse_time, truncate_to_hour
from kerbline.functions.expressions import named, with_columns
from kerbline.operators import diversions, risk, staffing
from kerbline.operators.cleaning import drop_repeats, enrich
from kerbline.operators.joins import LookupTable
from kerbline.operators.network import Network
from kerbline.schema import LABEL, TABLES, to_ddl
from kerbline.sources.workspace import Workspace
from kerbline.streaming import matching
from kerbline.streaming.sinks import (
    LiveTable,
    create_append_sink,
    create_batch_append_sink,
    create_upsert_sink,
)


def processed_events(events: DataFrame, work: Workspace) -> LiveTable:
    """Deduplicate events and add calendar and impact columns."""
    return create_append_sink(
        enrich(drop_repeats(events)), work, "live_processed_events"
    )


def risk_scores(events: DataFrame, work: Workspace) -> LiveTable:
    """Compute the risk score for each zone and junction."""
    scores = risk.compute_risk_by_level(
        drop_repeats(events, *risk.LOCATION_LEVELS, LABEL)
    )
    return create_upsert_sink(scores, work, "live_risk_scores", "level", "name")


def hourly_zone_counts(events: DataFrame, work: Workspace) -> LiveTable:
    """Count events and closures per zone in hourly windows of event start time."""
    deduplicated = drop_repeats(
        events.filter("zone IS NOT NULL"),
        "zone",
        LABEL,
        f"{parse_time('start_datetime')} AS start",
    )
    windowed = with_columns(
        deduplicated.filter("start IS NOT NULL"), window_start=truncate_to_hour("start")
    )
    counts = windowed.groupBy("zone", "window_start").agg(
        *named(events="count(1)", closures=f"count_if({LABEL})")
    )
    return create_upsert_sink(
        counts, work, "live_hourly_zone_counts", "zone", "window_start"
    )


def resource_alerts(
    requests: DataFrame, work: Workspace, multipliers: LookupTable
) -> LiveTable:
    """Emit one alert for each staffing request that requires a diversion."""
    return create_append_sink(
        staffing.build_diversion_alerts(requests, multipliers),
        work,
        "live_resource_alerts",
    )


def recommendations(
    scored_events: DataFrame, work: Workspace, multipliers: LookupTable
) -> LiveTable:
    """Recommend staffing for each upcoming event scored by a closure model."""
    columns = ["upcoming_id", "probability", *staffing.RECOMMENDATION_TYPES]
    recommendations_df = staffing.recommend(
        scored_events, multipliers, "probability"
    ).select(*columns)
    return create_append_sink(recommendations_df, work, "live_recommendations")


def diversion_plans(
    requests: DataFrame, work: Workspace, network: Network
) -> LiveTable:
    """Build a diversion plan for each route request."""
    column_types = {**TABLES["route_requests"], **diversions.ROUTE_TYPES}
    schema = to_ddl({name: column_types[name] for name in diversions.PLAN_COLUMNS})

    def plan_diversions(batch: DataFrame) -> DataFrame:
        return diversions.plan(network, batch).select(*diversions.PLAN_COLUMNS)

    return create_batch_append_sink(
        requests, work, "live_diversion_plans", schema, plan_diversions
    )


def zone_feedback(
    events: DataFrame, forecasts: DataFrame, work: Workspace
) -> LiveTable:
    """Compare forecasts with outcomes per zone, using only events that have both."""
    outcomes = drop_repeats(
        events.filter(f"zone IS NOT NULL AND {LABEL} IS NOT NULL"), "id", "zone", LABEL
    )
    writer = matching.union_feeds(outcomes, forecasts).writeStream.foreachBatch(
        partial(matching.take_in, work)
    )
    return LiveTable(work, "live_zone_feedback", writer, partial(matching.report, work))
