"""Reports that evaluate closure forecasts against actual outcomes.

They cover the *scored events*: distinct labelled events whose latest forecast is a probability from 0 to 1.
A probability of 0.5 or higher counts as a predicted closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.event_time import SCORING_PEAK_HOURS, year_month
from kerbline.functions.expressions import with_columns
from kerbline.operators import estimates, evaluation, feedback, staffing
from kerbline.operators.cleaning import (
    drop_repeats,
    with_calendar,
    with_flags,
    with_missing_flags,
)
from kerbline.operators.evaluation import PROBABILITY_AT_LEAST_HALF
from kerbline.operators.joins import LookupTable
from kerbline.plans import saved
from kerbline.schema import LABEL
from kerbline.sources.scratch import spill
from kerbline.sources.tables import read_table
from kerbline.sources.workspace import Workspace


def _load_outcomes(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return drop_repeats(
        read_table(spark, input_dir, "road_events"), "id", LABEL, *columns
    )


def _load_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "closure_forecasts")


def _load_scored_events(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    return feedback.with_latest_forecast(
        _load_outcomes(spark, input_dir, *columns), _load_forecasts(spark, input_dir)
    )


def forecast_accuracy_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy and exact ROC AUC of the forecasts."""
    metrics = evaluation.quality(
        evaluation.counts_by_threshold(_load_scored_events(spark, input_dir)),
        PROBABILITY_AT_LEAST_HALF,
    )
    return metrics.selectExpr(
        "events", "closures", "prediction_accuracy AS accuracy", "roc_auc"
    )


def forecast_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the confusion matrix as four rows of event counts by actual and predicted closure."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(
            _load_scored_events(spark, input_dir), PROBABILITY_AT_LEAST_HALF
        )
    )


def forecast_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with their macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion_counts(
            _load_scored_events(spark, input_dir), PROBABILITY_AT_LEAST_HALF
        )
    )


def forecast_roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the forecasts, for choosing an alert threshold."""
    return evaluation.roc_curve(
        evaluation.counts_by_threshold(_load_scored_events(spark, input_dir))
    )


def monthly_forecast_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute forecast quality metrics by forecaster and month of issue."""
    group_columns = ("forecaster", "year_month")
    scored = feedback.with_latest_forecast(
        _load_outcomes(spark, input_dir),
        _load_forecasts(spark, input_dir),
        "forecaster",
        "issued_at",
    )
    threshold_counts = evaluation.counts_by_threshold(
        with_columns(scored, year_month=year_month("issued_at")), *group_columns
    )
    return evaluation.quality(
        threshold_counts, PROBABILITY_AT_LEAST_HALF, *group_columns
    ).drop("closures", *evaluation.CONFUSION_CELLS)


def approx_zone_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROC AUC per zone from a histogram, to within 0.005."""
    return estimates.roc_auc_by_group(
        _load_scored_events(spark, input_dir, "zone"), "zone"
    )


def alert_level_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the actual closure rate with the mean predicted probability for each alert level."""
    return feedback.summarize_alert_outcomes(_load_scored_events(spark, input_dir))


def retraining_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the processed history to the latest forecasts, add the prediction error, and save the result as CSV."""
    workspace = Workspace(spark, input_dir, output_dir)
    history = with_missing_flags(saved.processed_events(workspace))
    scored = feedback.with_latest_forecast(history, _load_forecasts(spark, input_dir))
    return workspace.save_csv(
        "forecast_retraining_set", spill(feedback.build_retraining_rows(scored))
    )


def zone_learning_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare forecast and actual closures in each zone, and save the ranking as CSV."""
    report = feedback.build_zone_report(
        feedback.compute_location_metrics(
            _load_scored_events(spark, input_dir, "zone"), "zone"
        )
    )
    return Workspace(spark, input_dir, output_dir).save_csv(
        "forecast_zone_report", report
    )


def junction_learning_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare forecast and actual closures at each junction, and save the ranking as CSV."""
    report = feedback.build_junction_report(
        feedback.compute_location_metrics(
            _load_scored_events(spark, input_dir, "junction"), "junction"
        )
    )
    return Workspace(spark, input_dir, output_dir).save_csv(
        "forecast_junction_report", report
    )


def staffing_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the staffing rule on past forecasts.

    For each zone, reports missed closures and the police assigned to events that needed no closure.
    """
    events = spill(
        _load_outcomes(
            spark, input_dir, "event_type", "zone", "priority", "start_datetime"
        )
    )
    scored = feedback.with_latest_forecast(events, _load_forecasts(spark, input_dir))
    enriched = with_flags(with_calendar(scored), SCORING_PEAK_HOURS)
    return staffing.backtest(
        enriched, LookupTable.of(staffing.zone_multipliers(events))
    )
