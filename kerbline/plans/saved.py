"""Artifacts shared between jobs: processed events, risk scores, the junction graph and the closure model."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from kerbline.functions.expressions import double
from kerbline.operators import evaluation, features, risk
from kerbline.operators.cleaning import drop_repeats, enrich
from kerbline.operators.joins import LookupTable
from kerbline.operators.model import (
    ClosureModel,
    TrainingSettings,
    fit,
    rank_feature_importance,
)
from kerbline.operators.network import LOCATION_COLUMNS, Network, build_network
from kerbline.operators.staffing import zone_multipliers
from kerbline.operators.training_data import TrainingData
from kerbline.schema import FEATURES, LABEL, existing_columns, require_columns
from kerbline.sources.csv_files import write_csv
from kerbline.sources.scratch import materialize, spill
from kerbline.sources.versions import VersionStore
from kerbline.sources.workspace import Workspace

PROCESSED_EVENTS = "processed_events"
CLOSURE_MODEL = "closure_model"
JUNCTION_NETWORK = "junction_network"
JUNCTION_RISK = "junction_risk_scores"
# Version tags for the junction graph.
AS_REPORTED, AS_REVISED = "reported", "revised"

# Published versions are immutable, so loaded models are safe to cache.
load_model = lru_cache(maxsize=2)(ClosureModel.load)


def processed_events(work: Workspace) -> DataFrame:
    """Load the saved processed events, or derive them from the reported events if none are saved."""
    if work.is_saved(PROCESSED_EVENTS):
        return work.load_table(PROCESSED_EVENTS)
    return enrich(drop_repeats(work.table("road_events")))


def materialize_processed_events(work: Workspace) -> DataFrame:
    """Return ``processed_events``, saving them first if needed so that repeated reads avoid recomputation."""
    events = processed_events(work)
    return (
        events
        if work.is_saved(PROCESSED_EVENTS)
        else work.save_table(PROCESSED_EVENTS, events)
    )


def load_distinct_events(work: Workspace, *columns: str) -> DataFrame:
    """Load the given source columns of the deduplicated events, skipping any that do not exist."""
    if work.is_saved(PROCESSED_EVENTS):
        events = work.load_table(PROCESSED_EVENTS)
        return events.select(*existing_columns(events, columns))
    events = work.table("road_events")
    return drop_repeats(events, *existing_columns(events, columns))


def load_training_rows(work: Workspace) -> DataFrame:
    """Build feature rows from the labelled ``processed_events``."""
    if work.is_saved(PROCESSED_EVENTS):
        return features.build_training_rows(work.load_table(PROCESSED_EVENTS))
    return features.build_training_rows(
        features.prepare_model_history(work.table("road_events"))
    )


def load_zone_multipliers(work: Workspace) -> LookupTable:
    """Build the zone multiplier lookup table from the event history."""
    return LookupTable.of(zone_multipliers(load_distinct_events(work, "zone", LABEL)))


def risk_scores(work: Workspace, place: str) -> DataFrame:
    """Compute the risk score of every zone or junction in the event history."""
    return risk.risk_scores(load_distinct_events(work, place, LABEL), place)


def publish_zone_risk(work: Workspace) -> DataFrame:
    """Save and return the zone risk scores, sorted by zone."""
    return work.save_csv(
        "zone_risk_scores", materialize(risk_scores(work, "zone").orderBy("zone"))
    )


def publish_junction_risk(work: Workspace) -> DataFrame:
    """Save and return the junction risk ranking."""
    return work.save_csv(
        JUNCTION_RISK, risk.build_junction_risk_report(risk_scores(work, "junction"))
    )


def junction_risk(work: Workspace) -> DataFrame:
    """Load the saved junction risk ranking, building it first if it does not exist."""
    if not work.is_saved(JUNCTION_RISK):
        publish_junction_risk(work)
    return work.load_csv(
        JUNCTION_RISK, f"junction string, {LABEL} double, rank int"
    ).fillna({"junction": ""})


def publish_network(
    store: VersionStore, events: DataFrame, tag: str = AS_REPORTED
) -> Network:
    """Build the junction graph from deduplicated events, publish it and return the saved version."""
    with store.publish(tag) as folder:
        build_network(events).save(folder)
    return Network.load(store.spark, folder)


def get_or_build_network(work: Workspace, as_reported: bool = False) -> Network:
    """Load the current junction graph, or the pre-revision graph if ``as_reported``, building it if missing.

    A revised graph is used only when there is an output folder. Jobs without one share a store and read only the
    as-reported graph from it, so their results never depend on which other jobs have run.
    """
    store = work.reusable_versions(JUNCTION_NETWORK)
    if folder := store.latest(
        "" if work.has_lasting_outputs and not as_reported else AS_REPORTED
    ):
        return Network.load(work.spark, folder)
    return publish_network(store, load_distinct_events(work, *LOCATION_COLUMNS))


def publish_model(
    store: VersionStore, rows: DataFrame, settings: TrainingSettings
) -> str:
    """Split the rows into train and test sets, then fit, evaluate and publish the model. Return its folder."""
    split = features.stratified_split(rows, settings.seed)
    train_data = TrainingData(split.filter("split = 'train'"), settings.seed)
    return publish_fitted_model(store, split, train_data, fit(train_data, settings))


def publish_fitted_model(
    store: VersionStore,
    split: DataFrame,
    train_data: TrainingData,
    model: ClosureModel,
    **extra_tables: DataFrame,
) -> str:
    """Evaluate a fitted model on the test split, publish it and return its folder.

    The folder also holds the hold-out metrics, so that every version can be audited later, and any
    ``extra_tables`` that must be published together with the model.
    """
    holdout = spill(
        model.score(split.filter("split = 'test'")).select(
            *existing_columns(split, ["id"]), "label", "probability"
        )
    )
    threshold_counts = materialize(evaluation.counts_by_threshold(holdout))
    metrics = materialize(
        evaluation.quality(threshold_counts, evaluation.PROBABILITY_ABOVE_HALF)
    )
    summary = metrics.selectExpr(
        f"{train_data.negatives + train_data.positives}L AS train_rows",
        "events AS test_rows",
        f"{double(train_data.positive_weight)} AS positive_weight",
        *evaluation.CONFUSION_CELLS,
        "double(format_number(prediction_accuracy, '0.0000')) AS accuracy",
        "double(format_number(roc_auc, '0.0000')) AS roc_auc",
    )
    with store.publish() as folder:
        model.save(folder)
        for name, table in {
            "holdout_summary": summary,
            "holdout_predictions": holdout,
            **extra_tables,
        }.items():
            table.write.parquet(f"{folder}/{name}")
        write_csv(
            evaluation.classification_report(metrics),
            f"{folder}/holdout_classification_report",
        )
        write_csv(
            evaluation.roc_curve(threshold_counts).orderBy("fpr", "tpr"),
            f"{folder}/holdout_roc_curve",
        )
        write_csv(
            rank_feature_importance(model.encoded_features),
            f"{folder}/feature_importance",
        )
    return folder


def ensure_model_folder(
    work: Workspace, settings: TrainingSettings, scoring_df: DataFrame | None = None
) -> str:
    """Return the folder of the current closure model, training one with ``settings`` if none exists.

    Fails before training if ``scoring_df`` lacks a feature that the model would need.
    """
    store = work.reusable_versions(CLOSURE_MODEL, settings)
    if folder := store.latest():
        return folder
    rows = load_training_rows(work)
    if scoring_df is not None:
        require_columns(scoring_df, existing_columns(rows, FEATURES), "scoring")
    return publish_model(store, rows, settings)


def scored(work: Workspace, settings: TrainingSettings, events: DataFrame) -> DataFrame:
    """Add a ``probability`` column to batch or streaming events, using the model from ``ensure_model_folder``."""
    return load_model(work.spark, ensure_model_folder(work, settings, events)).score(
        events
    )
