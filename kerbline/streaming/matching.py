"""Match outcomes to their latest forecasts, regardless of arrival order.

A stream-stream join would pair an event with all of its forecasts. Instead, a keyed table stores the latest forecast
and the outcome counts for each event ID. Each micro-batch reads and upserts only the affected IDs, and logs the
resulting deltas to the per-zone sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import named, with_columns
from kerbline.operators.joins import LookupTable
from kerbline.schema import LABEL
from kerbline.sources.scratch import spill
from kerbline.sources.workspace import Workspace

_MATCHES = "live_forecast_matches"
_CHANGES = "live_zone_feedback_changes"
_REPORT = "live_zone_feedback"
# Maps each report metric to the per-event expression that it averages.
_MEAN_METRICS = {
    "actual_closure_rate": "label",
    "avg_predicted_probability": "probability",
    "prediction_accuracy": "int((probability >= 0.5) = (label = 1))",
    "avg_prediction_error": "abs(label - probability)",
}
_SUMS_SCHEMA = "zone string, events long, " + ", ".join(
    f"{name} double" for name in _MEAN_METRICS
)


def union_feeds(outcomes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the two feeds. Outcome rows have a null ``forecast``; forecast rows have a null zone and label."""
    outcome_rows = outcomes.selectExpr(
        "id", "zone", f"int({LABEL}) AS label", "1L AS events"
    )
    forecast_rows = forecasts.selectExpr(
        "event_id AS id", "0L AS events", "struct(forecast_id, probability) AS forecast"
    )
    return outcome_rows.unionByName(forecast_rows, allowMissingColumns=True)


def take_in(work: Workspace, batch: DataFrame, number: int) -> None:
    """Update the report with one micro-batch from ``union_feeds``.

    Matches are upserted after the deltas are saved and carry the batch ID (``number``), so retries are idempotent.
    """
    matches = work.keyed_table(_MATCHES, "id")
    incoming = spill(_aggregate_by_event(batch, number))
    existing = incoming.limit(0)
    if matches.exists():
        existing = spill(
            LookupTable.of_stored(incoming.select("id")).join(
                matches.read(), "id", "semi"
            )
        )
    if existing.filter(f"batch = {number}").isEmpty():
        merged = spill(_aggregate_by_event(existing.union(incoming), number))
        work.save_table(
            f"{_CHANGES}/batch-{number}",
            _sum_metrics_by_zone(
                _signed_metrics(merged, +1).union(_signed_metrics(existing, -1))
            ),
        )
        matches.upsert(merged)
    sums = _sum_metrics_by_zone(work.load_parts(_CHANGES, _SUMS_SCHEMA)).filter(
        "events > 0"
    )
    work.keyed_table(_REPORT, "zone").replace(
        with_columns(sums, **{name: f"{name} / events" for name in _MEAN_METRICS})
    )


def report(work: Workspace) -> DataFrame:
    """Return the stored report, or an empty DataFrame before the first micro-batch."""
    report_table = work.keyed_table(_REPORT, "zone")
    return (
        report_table.read()
        if report_table.exists()
        else work.spark.createDataFrame([], _SUMS_SCHEMA)
    )


def _aggregate_by_event(df: DataFrame, number: int) -> DataFrame:
    aggregations = named(
        events="sum(events)", forecast="max(forecast)", batch=f"{number}L"
    )
    return df.groupBy("id", "zone", "label").agg(*aggregations)


def _signed_metrics(matches: DataFrame, sign: int) -> DataFrame:
    matched = with_columns(
        matches, probability="max(forecast.probability) OVER (PARTITION BY id)"
    )
    return matched.filter(
        "zone IS NOT NULL AND probability BETWEEN 0 AND 1"
    ).selectExpr(
        "zone",
        f"{sign} * events AS events",
        *(
            f"double({sign} * events * {expr}) AS {name}"
            for name, expr in _MEAN_METRICS.items()
        ),
    )


def _sum_metrics_by_zone(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("zone").agg(
        *named(**{name: f"sum({name})" for name in ("events", *_MEAN_METRICS)})
    )
