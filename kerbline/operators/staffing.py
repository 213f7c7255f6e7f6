"""Batch recommendations of police, barricades and alert levels for events or staffing requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions import response
from kerbline.functions.expressions import named, quoted, text, with_columns
from kerbline.functions.rounding import to_percent, format_percent, round_cents
from kerbline.operators.cleaning import deduplicate
from kerbline.operators.joins import LookupTable
from kerbline.operators.risk import count_closures
from kerbline.schema import LABEL, existing_columns, require_columns

RULE_INPUTS = ("event_type", "zone", "priority", "is_weekend", "is_peak_hour")
RECOMMENDATION_TYPES = {
    "closure_probability": "double",
    "impact_level": "string",
    "alert_level": "string",
    "resource_multiplier": "double",
    "zone_multiplier": "double",
    "police_required": "int",
    "barricades_required": "int",
    "diversion_plan": "string",
}
ALERT_COLUMNS = (
    "alert_level",
    "diversion_plan",
    "police_required",
    "barricades_required",
)

_LOWEST_ALERT = text(response.SEVERITIES[0].alert_level)
_HIGHEST_ALERT = text(response.SEVERITIES[-1].alert_level)


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests by ``staffing_id``, keeping the id, the probability and the given columns.

    Rows that share an id are assumed to be identical.
    """
    return deduplicate(
        requests.select("staffing_id", "closure_probability", *columns), "staffing_id"
    )


def zone_multipliers(history: DataFrame) -> DataFrame:
    """Return one plus each zone's closure rate, or no rows if ``history`` has no zones or labels."""
    if len(existing_columns(history, ["zone", LABEL])) < 2:
        return history.sparkSession.createDataFrame(
            [], "zone string, zone_multiplier double"
        )
    counts = count_closures(history.filter(f"{LABEL} IS NOT NULL"), "zone")
    return counts.selectExpr(
        "zone", f"{round_cents('1 + closures / labelled')} AS zone_multiplier"
    )


def recommend(
    events: DataFrame, multipliers: LookupTable, probability_col: str
) -> DataFrame:
    """Add the full rule's recommendation columns, with ``closure_probability`` as a percentage.

    The rule uses each row's fields as provided. Zones missing from ``multipliers`` default to 1. If the probability is
    null or outside 0..1, only the multiplier columns are populated.
    """
    require_columns(events, [*RULE_INPUTS, probability_col], "staffing")
    with_multipliers = with_columns(
        multipliers.join(events, "zone"),
        _chance=response.valid_probability(probability_col),
        resource_multiplier=response.resource_multiplier(
            "priority", "is_peak_hour", "is_weekend", "event_type"
        ),
        zone_multiplier="coalesce(zone_multiplier, 1D)",
    )
    scaling_cols = ("_chance", "resource_multiplier", "zone_multiplier")
    recommendations = with_columns(
        with_multipliers,
        closure_probability=to_percent("_chance"),
        police_required=response.resource_count(response.POLICE, *scaling_cols),
        barricades_required=response.resource_count(response.BARRICADES, *scaling_cols),
        **{
            name: response.severity_label("_chance", name)
            for name in ("impact_level", "alert_level", "diversion_plan")
        },
    )
    passthrough_cols = [
        quoted(name) for name in events.columns if name not in RECOMMENDATION_TYPES
    ]
    return recommendations.select(*passthrough_cols, *RECOMMENDATION_TYPES)


def quick_recommend(events: DataFrame, probability_col: str) -> DataFrame:
    """Add the quick rule's resource counts, impact band and probability text; all null for an invalid probability."""
    probability = response.valid_probability(probability_col)
    return with_columns(
        events,
        police_required=response.quick_police(probability),
        barricades_required=response.quick_barricades(probability),
        impact_band=response.impact_band(probability),
        probability_text=format_percent(probability),
    )


def build_diversion_alerts(requests: DataFrame, multipliers: LookupTable) -> DataFrame:
    """Build one alert per request that needs a diversion, with its location, time and ``ALERT_COLUMNS``."""
    diversion_requests = requests.filter(
        response.needs_diversion("closure_probability")
    )
    deduplicated = deduplicate_requests(
        diversion_requests, *RULE_INPUTS, "junction", "needed_at"
    )
    recommendations = recommend(deduplicated, multipliers, "closure_probability")
    return recommendations.select(
        "staffing_id", "zone", "junction", "needed_at", *ALERT_COLUMNS
    )


def aggregate_demand_by_zone_day(recommendations: DataFrame) -> DataFrame:
    """Aggregate recommendations by zone and day, with the hour of peak police demand (the earliest on a tie)."""
    valid = recommendations.filter(
        "zone IS NOT NULL AND needed_at IS NOT NULL AND closure_probability IS NOT NULL"
    )
    hourly = valid.groupBy(
        "zone", *named(needed_date="CAST(needed_at AS DATE)", hour="hour(needed_at)")
    ).agg(
        *named(
            requests="count(1)",
            red_alerts=f"count_if(alert_level = {_HIGHEST_ALERT})",
            police="sum(police_required)",
            barricades="sum(barricades_required)",
        )
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("requests", "red_alerts", "police", "barricades")
    }
    return hourly.groupBy("zone", "needed_date").agg(
        *named(
            **sum_exprs,
            busiest_hour="max_by(hour, police * 24 - hour)",
            busiest_hour_police="max(police)",
        )
    )


def compare_rules(requests: DataFrame, multipliers: LookupTable) -> DataFrame:
    """Compare totals under the full and quick rules, grouped by impact level and impact band."""
    valid = requests.filter("closure_probability BETWEEN 0 AND 1")
    quick = quick_recommend(valid, "closure_probability").withColumnsRenamed(
        {"police_required": "quick_police", "barricades_required": "quick_barricades"}
    )
    agg_exprs = named(
        requests="count(1)",
        full_police="sum(police_required)",
        quick_police="sum(quick_police)",
        full_barricades="sum(barricades_required)",
        quick_barricades="sum(quick_barricades)",
        full_needs_more="count_if(police_required > quick_police)",
    )
    return (
        recommend(quick, multipliers, "closure_probability")
        .groupBy("impact_level", "impact_band")
        .agg(*agg_exprs)
    )


def backtest(scored: DataFrame, multipliers: LookupTable) -> DataFrame:
    """Backtest the full rule on scored historical events, returning resource totals and error metrics per zone."""
    agg_exprs = named(
        events="count(1)",
        police="sum(police_required)",
        barricades="sum(barricades_required)",
        police_without_closure="sum(IF(label = 0, police_required, 0))",
        missed_closures=f"count_if(label = 1 AND alert_level = {_LOWEST_ALERT})",
    )
    return (
        recommend(scored.filter("zone IS NOT NULL"), multipliers, "probability")
        .groupBy("zone")
        .agg(*agg_exprs)
    )
