"""Jobs that use the saved closure model. Each trains it first with ``settings`` if it does not exist."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.event_time import SCORING_PEAK_HOURS
from kerbline.functions.expressions import double, text, with_columns
from kerbline.functions.rounding import to_percent
from kerbline.operators import evaluation, feedback, risk, staffing
from kerbline.operators.cleaning import with_flags, with_missing_flags
from kerbline.operators.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from kerbline.operators.profile import compute_mean_location
from kerbline.plans import saved
from kerbline.schema import FEATURES, require_columns
from kerbline.sources.scratch import spill
from kerbline.sources.workspace import Workspace

TOP_RISK_LIMIT = 10


def score_upcoming_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Predict the closure probability of each upcoming event, using the input flags without recomputing them."""
    work = Workspace(spark, input_dir, output_dir)
    scored = saved.scored(work, settings, work.table("upcoming_events"))
    predictions = scored.select("upcoming_id", "event_cause", "probability")
    return evaluation.with_predicted_label(
        predictions, evaluation.PROBABILITY_ABOVE_HALF
    )


def calibrate_closure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Calibrate the model's overestimated closure probabilities for the hold-out set and upcoming events.

    The calibrator is an isotonic regression fitted to the hold-out labels. It interpolates linearly between boundaries
    and is constant outside them. It is saved as a separate MLlib model, leaving the closure model unchanged.
    """
    work = Workspace(spark, input_dir, output_dir)
    upcoming = work.table("upcoming_events")
    folder = saved.ensure_model_folder(work, settings, upcoming)
    holdout = spark.read.parquet(f"{folder}/holdout_predictions")
    calibrator = IsotonicRegression(
        featuresCol="probability", predictionCol="calibrated_probability"
    ).fit(holdout)
    with work.versions("closure_calibration").publish() as path:
        calibrator.save(path)
    scored = saved.load_model(spark, folder).score(upcoming)
    holdout_rows = holdout.selectExpr(
        "'holdout' AS source", "id", "label", "probability"
    )
    return calibrator.transform(
        holdout_rows.union(
            scored.selectExpr("'upcoming'", "upcoming_id", "NULL", "probability")
        )
    )


def recommend_upcoming_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Score upcoming events, recommend police, barricades, an alert level and a diversion strategy, and save as CSV."""
    work = Workspace(spark, input_dir, output_dir)
    upcoming = work.table("upcoming_events")
    require_columns(upcoming, staffing.RULE_INPUTS, "staffing")
    recommendations = staffing.recommend(
        saved.scored(work, settings, upcoming),
        saved.load_zone_multipliers(work),
        "probability",
    )
    return work.save_csv("resource_recommendations", spill(recommendations))


def predict_impact_bands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Predict the impact band of each upcoming event.

    Flags are derived from the event's day and hour, and missing coordinates are imputed with the historical mean.
    """
    work = Workspace(spark, input_dir, output_dir)
    upcoming = with_flags(work.table("upcoming_events"), SCORING_PEAK_HOURS)
    require_columns(upcoming, FEATURES, "impact prediction")
    means = (
        compute_mean_location(saved.load_distinct_events(work, "latitude", "longitude"))
        .first()
        .asDict()
    )
    imputed = with_columns(
        upcoming,
        **{name: f"coalesce({name}, {double(mean)})" for name, mean in means.items()},
    )
    predictions = staffing.quick_recommend(
        saved.scored(work, settings, imputed), "probability"
    )
    feature_columns = [*means, "is_weekend", "is_peak_hour"]
    return predictions.select(
        "upcoming_id",
        *feature_columns,
        "probability",
        "probability_text",
        "impact_band",
    )


def run_model_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Score the labelled history and compare predictions with actual outcomes per zone, per junction and overall.

    Saves as CSV the retraining set, confusion matrix and classification report, plus the learning report, risk scores
    and top 10 by risk for both zones and junctions. Most of these events were in the training set, so the metrics
    are optimistic; use the hold-out metrics for an unbiased estimate.
    """
    work = Workspace(spark, input_dir, output_dir)
    history = with_missing_flags(saved.materialize_processed_events(work))
    require_columns(history, FEATURES, "model feedback")
    scored = spill(saved.scored(work, settings, feedback.labelled(history)))
    overall_metrics = spill(
        evaluation.quality(
            evaluation.counts_by_threshold(scored), evaluation.PROBABILITY_AT_LEAST_HALF
        )
    )
    zone_metrics, junction_metrics = (
        spill(feedback.compute_location_metrics(scored, level))
        for level in risk.LOCATION_LEVELS
    )

    work.save_csv("retraining_set", feedback.build_retraining_rows(scored))
    work.save_csv("confusion_matrix", evaluation.confusion_matrix(overall_metrics))
    work.save_csv(
        "classification_report", evaluation.classification_report(overall_metrics)
    )
    work.save_csv("zone_learning_report", feedback.build_zone_report(zone_metrics))
    work.save_csv(
        "junction_learning_report", feedback.build_junction_report(junction_metrics)
    )
    work.save_csv(
        "riskiest_zones",
        risk.rank_by_risk(saved.publish_zone_risk(work), "zone", TOP_RISK_LIMIT),
    )
    work.save_csv(
        "riskiest_junctions",
        saved.publish_junction_risk(work).filter(f"rank <= {TOP_RISK_LIMIT}"),
    )

    def build_report(
        metrics: DataFrame, level: str, name_expr: str, roc_auc_expr: str
    ) -> DataFrame:
        return metrics.selectExpr(
            f"{text(level)} AS level",
            f"{name_expr} AS name",
            "events",
            "closure_rate",
            f"{to_percent('closure_rate')} AS risk_score",
            "avg_predicted_probability",
            "prediction_accuracy",
            "avg_prediction_error",
            f"double({roc_auc_expr}) AS roc_auc",
        )

    location_report = build_report(zone_metrics, "zone", "zone", "NULL").union(
        build_report(junction_metrics, "junction", "junction", "NULL")
    )
    return build_report(overall_metrics, "all", "'all'", "roc_auc").union(
        location_report
    )
