"""Risk scores: the percentage of a location's labelled events that required a road closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.expressions import unpivot, named, with_columns
from kerbline.functions.rounding import to_percent
from kerbline.operators.ordering import rank_rows
from kerbline.schema import LABEL

LOCATION_LEVELS = ("zone", "junction")


def count_closures(events: DataFrame, *location_cols: str) -> DataFrame:
    """Count ``events``, ``labelled`` events and ``closures`` for each non-null location."""
    located_events = events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in location_cols)
    )
    agg_exprs = named(
        events="count(1)", labelled=f"count({LABEL})", closures=f"count_if({LABEL})"
    )
    return located_events.groupBy(*location_cols).agg(*agg_exprs)


def with_risk_score(counts: DataFrame) -> DataFrame:
    """Add ``risk_score`` to the output of ``count_closures``. It is null for locations with no labelled events."""
    return with_columns(counts, risk_score=to_percent("try_divide(closures, labelled)"))


def risk_scores(events: DataFrame, location_col: str) -> DataFrame:
    """Compute the ``risk_score`` of every zone or junction, with no minimum event count."""
    return with_risk_score(count_closures(events, location_col)).select(
        location_col, "risk_score"
    )


def compute_risk_by_level(events: DataFrame) -> DataFrame:
    """Compute counts and scores for zones and junctions in one table, keyed by ``level`` and ``name``."""
    locations = events.selectExpr(
        unpivot({level: level for level in LOCATION_LEVELS}, "level", "name"), LABEL
    )
    return with_risk_score(count_closures(locations, "level", "name")).drop("events")


def rank_by_risk(
    scores: DataFrame, location_col: str, limit: int | None = None
) -> DataFrame:
    """Rank locations by descending rounded score (nulls last), then by name, keeping the top ``limit`` if given."""
    return rank_rows(scores, [desc("risk_score"), location_col], limit)


def build_junction_risk_report(scores: DataFrame) -> DataFrame:
    """Rank all junctions in the published report schema, where the score column is named after the label column."""
    return rank_by_risk(scores, "junction").withColumnRenamed("risk_score", LABEL)
