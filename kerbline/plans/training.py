"""Jobs that train and evaluate the closure model."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.event_time import year_month
from kerbline.functions.expressions import text
from kerbline.operators import evaluation, features
from kerbline.operators.cleaning import drop_repeats, enrich
from kerbline.operators.evaluation import (
    PROBABILITY_ABOVE_HALF,
    safe_divide,
    with_predicted_label,
)
from kerbline.operators.model import (
    DEFAULT_TRAINING_SETTINGS,
    TrainingSettings,
    fit,
    fit_variants,
    rank_feature_importance,
)
from kerbline.operators.revisions import apply_all_revisions
from kerbline.operators.training_data import TrainingData
from kerbline.plans import saved
from kerbline.schema import require_columns
from kerbline.sources.scratch import spill, spill_with_totals
from kerbline.sources.workspace import Workspace

TOP_FEATURES_LIMIT = 20


def _read_model_artifact(
    workspace: Workspace, settings: TrainingSettings, name: str
) -> DataFrame:
    return workspace.spark.read.parquet(
        f"{saved.ensure_model_folder(workspace, settings)}/{name}"
    )


def train_closure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train the closure model on 80% of the labelled history, publish it, and return its holdout metrics.

    Feature importance, per-class metrics and the ROC curve are saved alongside the model as CSV.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.reusable_versions(saved.CLOSURE_MODEL, settings)
    return spark.read.parquet(
        f"{saved.publish_model(store, saved.load_training_rows(workspace), settings)}/holdout_summary"
    )


def retrain_after_revisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Apply revisions to the event history, save the revised training set, and train a new model version on it."""
    workspace = Workspace(spark, input_dir, output_dir)
    revised_df = apply_all_revisions(
        drop_repeats(workspace.table("road_events")), workspace.table("event_revisions")
    )
    training_df = workspace.save_table(
        "revised_training_set", features.build_training_rows(enrich(revised_df))
    )
    model_dir = saved.publish_model(
        workspace.versions(saved.CLOSURE_MODEL), training_df, settings
    )
    return spark.read.parquet(f"{model_dir}/holdout_summary")


def holdout_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the saved model's prediction for each event in its holdout set."""
    workspace = Workspace(spark, input_dir, output_dir)
    return with_predicted_label(
        _read_model_artifact(workspace, settings, "holdout_predictions"),
        PROBABILITY_ABOVE_HALF,
    )


def holdout_classification_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the saved model's per-class precision, recall and F1 on its holdout set."""
    predictions_df = holdout_predictions(spark, input_dir, output_dir, settings)
    return evaluation.classification_report(
        evaluation.confusion_counts(predictions_df, PROBABILITY_ABOVE_HALF)
    )


def holdout_roc_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the saved model's ROC curve on its holdout set."""
    return evaluation.roc_curve(
        evaluation.counts_by_threshold(
            holdout_predictions(spark, input_dir, output_dir, settings)
        )
    )


def feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Rank the saved model's encoded features by importance, and save the full ranking and the top features."""
    workspace = Workspace(spark, input_dir, output_dir)
    ranking_df = workspace.save_csv(
        "feature_importance",
        rank_feature_importance(
            _read_model_artifact(workspace, settings, "encoded_features")
        ),
    )
    workspace.save_csv(
        "top_features", ranking_df.filter(f"rank <= {TOP_FEATURES_LIMIT}")
    )
    return ranking_df


def top_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the saved model's 20 most important encoded features."""
    workspace = Workspace(spark, input_dir, output_dir)
    return rank_feature_importance(
        _read_model_artifact(workspace, settings, "encoded_features"),
        TOP_FEATURES_LIMIT,
    )


def backtest_latest_month(
    spark: SparkSession,
    input_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Run an out-of-time backtest: score the latest month with a model trained on all earlier months."""
    df = saved.load_training_rows(Workspace(spark, input_dir))
    require_columns(df, ["id", "start_datetime"], "a backtest")
    month_expr = year_month("start_datetime")
    df, totals = spill_with_totals(df, latest=f"max({month_expr})")
    model = fit(
        TrainingData(
            df.filter(f"{month_expr} < {text(totals['latest'])}"), settings.seed
        ),
        settings,
    )
    scored_df = model.score(df.filter(f"{month_expr} = {text(totals['latest'])}"))
    predictions_df = scored_df.selectExpr(
        "id", "start_datetime AS event_time", "label", "probability"
    )
    return with_predicted_label(predictions_df, PROBABILITY_ABOVE_HALF)


def compare_imbalance_treatments(
    spark: SparkSession,
    input_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Fit with and without oversampling and class weighting, and compare the four models on the same holdout set.

    Reuses any model that ``train_closure_model`` has already saved for the same history and settings.
    """
    workspace = Workspace(spark, input_dir)
    split_df = features.stratified_split(
        saved.load_training_rows(workspace), settings.seed
    )
    variants = [
        replace(settings, oversample=a, weight_closures=b)
        for a, b in product((False, True), repeat=2)
    ]
    model_dirs = {
        variant: workspace.reusable_versions(saved.CLOSURE_MODEL, variant).latest()
        for variant in variants
    }
    models = {
        variant: saved.load_model(spark, model_dir)
        for variant, model_dir in model_dirs.items()
        if model_dir
    }
    if missing := [variant for variant in variants if variant not in models]:
        models.update(
            zip(
                missing,
                fit_variants(
                    TrainingData(split_df.filter("split = 'train'"), settings.seed),
                    missing,
                ),
            )
        )
    scored_df = split_df.filter("split = 'test'")
    stack_args = []
    for index, variant in enumerate(variants):
        scored_df = (
            models[variant]
            .score(scored_df)
            .withColumnRenamed("probability", f"probability_{index}")
        )
        stack_args.append(
            f"{variant.oversample}, {variant.weight_closures}, probability_{index}"
        )
    treatment_cols = ("oversampled", "weighted")
    stacked_df = scored_df.selectExpr(
        "label",
        f"stack(4, {', '.join(stack_args)}) AS (oversampled, weighted, probability)",
    )
    threshold_counts_df = evaluation.counts_by_threshold(
        spill(stacked_df), *treatment_cols
    )
    return evaluation.quality(
        threshold_counts_df, PROBABILITY_ABOVE_HALF, *treatment_cols
    ).selectExpr(
        *treatment_cols,
        "events AS test_rows",
        "closure_rate",
        "avg_predicted_probability AS mean_probability",
        f"{safe_divide('true_positives', 'true_positives + false_positives')} AS closure_precision",
        f"{safe_divide('true_positives', 'closures')} AS closure_recall",
        "roc_auc",
    )
