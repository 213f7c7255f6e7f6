"""Jobs that score zones and junctions by the percentage of their labelled events that required a road closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import risk
from kerbline.plans import saved
from kerbline.schema import LABEL
from kerbline.sources.workspace import Workspace


def zone_risk_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every zone and save the scores as CSV, sorted by zone."""
    return saved.publish_zone_risk(Workspace(spark, input_dir, output_dir))


def junction_risk_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank every junction and save the ranking as CSV. The score column is named after the label column."""
    return saved.publish_junction_risk(Workspace(spark, input_dir, output_dir))


def top_risk_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 10 zones with the highest road closure risk."""
    return risk.rank_by_risk(
        saved.risk_scores(Workspace(spark, input_dir), "zone"), "zone", 10
    )


def top_risk_junctions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 20 junctions with the highest road closure risk from the saved ranking, building it if missing."""
    ranking = saved.junction_risk(Workspace(spark, input_dir, output_dir))
    return ranking.orderBy("rank").limit(20).withColumnRenamed(LABEL, "risk_score")
