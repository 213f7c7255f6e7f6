"""Low-cost approximate aggregations over the event history, each with a documented error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import estimates, features
from kerbline.schema import NUMERIC_FEATURES
from kerbline.sources.tables import read_table


def approx_zone_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and estimate distinct events and junctions (within 5%), per zone and city-wide.

    Scans the raw table once.
    """
    return estimates.zone_overview(read_table(spark, input_dir, "road_events"))


def approx_fill_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the medians used to impute numeric features, with a rank error of at most 0.1%."""
    history = features.prepare_model_history(
        read_table(spark, input_dir, "road_events")
    )
    return estimates.approx_medians(
        features.build_training_rows(history), NUMERIC_FEATURES
    )


def approx_busy_junctions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find frequent junctions, including all with at least 0.5% of the reports and none with less than 0.3%."""
    return estimates.find_frequent_junctions(
        read_table(spark, input_dir, "road_events")
    )
