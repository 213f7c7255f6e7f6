"""Reports of police and barricade counts for planners' staffing requests. Retried requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import staffing
from kerbline.operators.cleaning import drop_repeats
from kerbline.operators.joins import LookupTable
from kerbline.operators.staffing import RULE_INPUTS
from kerbline.schema import LABEL
from kerbline.sources.tables import read_table


def _load_requests(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return staffing.deduplicate_requests(
        read_table(spark, input_dir, "staffing_requests"), *columns
    )


def _build_recommendations(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    requests = _load_requests(spark, input_dir, *RULE_INPUTS, *columns)
    return staffing.recommend(
        requests,
        LookupTable.of(zone_multipliers(spark, input_dir)),
        "closure_probability",
    )


def zone_multipliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's staffing multiplier as one plus its historical closure rate."""
    return staffing.zone_multipliers(
        drop_repeats(read_table(spark, input_dir, "road_events"), "zone", LABEL)
    )


def recommend_resources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend police, barricades, impact and alert levels and a diversion strategy per request with the full rule."""
    return _build_recommendations(spark, input_dir).drop(*RULE_INPUTS)


def quick_staffing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend police, barricades and an impact band per request with the quick (probability-only) rule."""
    return staffing.quick_recommend(
        _load_requests(spark, input_dir), "closure_probability"
    ).drop("closure_probability")


def staffing_demand_by_zone_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate recommended police and barricades by zone and day, with the busiest hour, for duty rosters."""
    return staffing.aggregate_demand_by_zone_day(
        _build_recommendations(spark, input_dir, "needed_at")
    )


def staffing_rule_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the full and quick staffing rules on the same requests."""
    requests = _load_requests(spark, input_dir, *RULE_INPUTS)
    return staffing.compare_rules(
        requests, LookupTable.of(zone_multipliers(spark, input_dir))
    )
