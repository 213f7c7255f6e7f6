"""Compare forecasts with actual outcomes to build the retraining dataset and feedback reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.expressions import flag, named, text, with_columns
from kerbline.functions.response import SEVERITIES, severity_label
from kerbline.operators.evaluation import PROBABILITY_AT_LEAST_HALF
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import rank_rows
from kerbline.schema import LABEL, require_columns


def labelled(events: DataFrame) -> DataFrame:
    """Filter to events with a known outcome and add it as a 0/1 ``label``."""
    require_columns(events, [LABEL], "learning from outcomes")
    return with_columns(
        events.filter(f"{LABEL} IS NOT NULL"), label=f"CAST({LABEL} AS INT)"
    )


def with_latest_forecast(
    events: DataFrame, forecasts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join labelled events to the ``probability`` and any ``extra_columns`` of their latest forecast.

    Events whose latest probability is null or outside [0, 1] are dropped, with no fallback to an earlier forecast.
    """
    forecast_columns = ["probability", *extra_columns]
    latest_df = forecasts.groupBy(*named(id="event_id")).agg(
        *named(**{name: f"max_by({name}, forecast_id)" for name in forecast_columns})
    )
    labelled_df = labelled(events)
    forecast_lookup = LookupTable.of(latest_df.filter("probability BETWEEN 0 AND 1"))
    return forecast_lookup.join(labelled_df, "id", "inner").select(
        *labelled_df.columns, *forecast_columns
    )


def build_retraining_rows(scored_df: DataFrame) -> DataFrame:
    """Return scored events with their prediction, a correctness flag and the absolute error."""
    evaluated_df = with_columns(
        scored_df,
        predicted_probability="probability",
        predicted_label=flag(PROBABILITY_AT_LEAST_HALF),
        prediction_correct=f"{flag(PROBABILITY_AT_LEAST_HALF)} = label",
        prediction_error="abs(label - probability)",
    )
    return evaluated_df.drop("label", "probability")


def compute_location_metrics(scored_df: DataFrame, location_column: str) -> DataFrame:
    """Compute event count, closure rate, mean probability, accuracy and mean absolute error per zone or junction."""
    agg_exprs = named(
        events="count(1)",
        closure_rate="avg(label)",
        avg_predicted_probability="avg(probability)",
        prediction_accuracy=f"avg({flag(f'{flag(PROBABILITY_AT_LEAST_HALF)} = label')})",
        avg_prediction_error="avg(abs(label - probability))",
    )
    return (
        scored_df.filter(f"{location_column} IS NOT NULL")
        .groupBy(location_column)
        .agg(*agg_exprs)
    )


def build_zone_report(metrics_df: DataFrame) -> DataFrame:
    """Convert per-zone ``compute_location_metrics`` output to the published schema, ranked by closure rate."""
    report_df = metrics_df.drop("events").withColumnRenamed(
        "closure_rate", "actual_closure_rate"
    )
    return rank_rows(report_df, [desc("actual_closure_rate"), "zone"])


def build_junction_report(metrics_df: DataFrame) -> DataFrame:
    """Convert per-junction ``compute_location_metrics`` output to the published schema, ranked by closure rate."""
    return rank_rows(
        metrics_df.drop("events", "avg_predicted_probability"),
        [desc("closure_rate"), "junction"],
    )


def summarize_alert_outcomes(scored_df: DataFrame) -> DataFrame:
    """Compute the actual closure rate per alert level and the share of all closures at that level or above."""
    levels = [severity.alert_level for severity in SEVERITIES]
    agg_exprs = {}
    for level in levels:
        level_filter = f"FILTER (WHERE level = {text(level)})"
        agg_exprs[f"{level}_events"] = f"count(1) {level_filter}"
        agg_exprs[f"{level}_closures"] = f"count_if(label = 1) {level_filter}"
        agg_exprs[f"{level}_forecast"] = f"avg(probability) {level_filter}"
    closure_columns = [f"{level}_closures" for level in levels]
    stack_args = ", ".join(
        f"{text(level)}, {level}_events, {level}_closures, try_divide({level}_closures, {level}_events), {level}_forecast, "
        f"try_divide({' + '.join(closure_columns[index:])}, {' + '.join(closure_columns)})"
        for index, level in enumerate(levels)
    )
    output_columns = "alert_level, events, closures, closure_rate, avg_predicted_probability, closures_caught"
    alerts_df = with_columns(
        scored_df, level=severity_label("probability", "alert_level")
    )
    return alerts_df.agg(*named(**agg_exprs)).selectExpr(
        f"stack({len(levels)}, {stack_args}) AS ({output_columns})"
    )
