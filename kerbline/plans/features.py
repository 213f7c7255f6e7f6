"""Reports on each feature engineering step. In these reports, the steps are fitted on the full labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import features, oversampling
from kerbline.operators.oversampling import MinorityClass
from kerbline.operators.training_data import TrainingData
from kerbline.schema import (
    FEATURES,
    NUMERIC_FEATURES,
    existing_columns,
    require_columns,
)
from kerbline.sources.tables import read_table


def _load_training_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return features.build_training_rows(
        features.prepare_model_history(read_table(spark, input_dir, "road_events"))
    )


def _load_imputed_upcoming(
    spark: SparkSession, input_dir: str, training_data: TrainingData
) -> DataFrame:
    upcoming = read_table(spark, input_dir, "upcoming_events")
    require_columns(upcoming, ["upcoming_id", *training_data.fills], "filling gaps")
    return features.impute(
        upcoming.select("upcoming_id", *existing_columns(upcoming, FEATURES)),
        training_data.fills,
    )


def _with_ids(minority: MinorityClass, neighbours: DataFrame) -> DataFrame:
    pairs = minority.with_rows(neighbours)
    return pairs.selectExpr(
        "base.id", "neighbour_rank", "neighbour.id AS neighbour_id", "distance"
    )


def training_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the twelve model features and the label for each distinct labelled event."""
    return _load_training_rows(spark, input_dir).drop("start_datetime", "row_key")


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign events to a deterministic 80/20 train/test split, exactly stratified by label."""
    return features.stratified_split(
        _load_training_rows(spark, input_dir).select("id", "label", "row_key")
    ).drop("row_key")


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class balance of each split. The training split's ratio is the class weight for closures."""
    return features.compute_class_balance(_load_training_rows(spark, input_dir))


def impute_upcoming_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values in upcoming events with the modes and exact medians of the history."""
    return _load_imputed_upcoming(
        spark, input_dir, TrainingData(_load_training_rows(spark, input_dir))
    )


def feature_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the name and index of each encoded feature derived from the history."""
    history = _load_training_rows(spark, input_dir)
    return features.vocabulary(
        features.count_categories(history), existing_columns(history, NUMERIC_FEATURES)
    )


def encode_upcoming_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode upcoming events as a sparse feature matrix, with one row per non-zero entry."""
    training_data = TrainingData(_load_training_rows(spark, input_dir))
    entry_exprs = features.encoded_entry_exprs(list(training_data.fills))
    entries = features.build_matrix_entries(
        _load_imputed_upcoming(spark, input_dir, training_data),
        ["upcoming_id"],
        entry_exprs,
        training_data.vocabulary,
    )
    return entries.filter("value <> 0")


def unseen_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find categories in upcoming events that are absent from the labelled history, and so ignored by the model."""
    known_categories = features.count_categories(_load_training_rows(spark, input_dir))
    unseen = features.find_unseen_categories(
        read_table(spark, input_dir, "upcoming_events"), known_categories
    )
    return unseen.withColumnRenamed("events", "upcoming_rows")


def minority_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each minority-class event by exact search."""
    minority = TrainingData(_load_training_rows(spark, input_dir)).minority
    return _with_ids(minority, oversampling.find_nearest_neighbours(minority))


def approx_minority_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like ``minority_neighbours``, but use approximate neighbours for the few events that are costliest to search."""
    minority = TrainingData(_load_training_rows(spark, input_dir)).minority
    return _with_ids(
        minority, oversampling.find_nearest_neighbours(minority, exact_share=0.92)
    )


def oversample_minority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate synthetic events to balance the classes (SMOTE).

    Each is interpolated between a minority-class event and one of its neighbours.
    """
    training_data = TrainingData(_load_training_rows(spark, input_dir))
    return oversampling.encode_samples(training_data.samples, training_data.vocabulary)
