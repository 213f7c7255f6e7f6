"""Streaming jobs that incrementally update a table as files arrive.

Each job resumes from its checkpoint, processes all available data, and returns its table, so it can be run on a
schedule. An input table without a live inbox is backfilled in several batches (see ``kerbline.streaming.feeds``).
To run continuously, start the streams in ``kerbline.streaming.tables`` directly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from kerbline.operators.training_data import MissingClassError
from kerbline.plans import saved
from kerbline.sources.workspace import Workspace
from kerbline.streaming import learning, tables
from kerbline.streaming.feeds import NUM_REPLAY_BATCHES, Feed, estimate_state_partitions
from kerbline.streaming.sinks import LiveTable


def _drain_and_read(table: LiveTable, *feeds: Feed) -> DataFrame:
    table.start(most_partitions=estimate_state_partitions(*feeds)).awaitTermination()
    return table.read()


def stream_process_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich events as they arrive. Duplicate rows are dropped, however late they arrive."""
    workspace = Workspace(spark, input_dir, output_dir)
    events = Feed(workspace, "road_events")
    return _drain_and_read(tables.processed_events(events.stream(), workspace), events)


def stream_risk_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep zone and junction risk scores up to date as outcomes arrive."""
    workspace = Workspace(spark, input_dir, output_dir)
    events = Feed(workspace, "road_events")
    return _drain_and_read(tables.risk_scores(events.stream(), workspace), events)


def stream_hourly_zone_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events per zone and hourly window as they arrive. Late events count toward their event-time window."""
    workspace = Workspace(spark, input_dir, output_dir)
    events = Feed(workspace, "road_events")
    return _drain_and_read(
        tables.hourly_zone_counts(events.stream(), workspace), events
    )


def stream_resource_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert, with staffing levels, for each incoming request that requires a diversion."""
    workspace = Workspace(spark, input_dir, output_dir)
    requests = Feed(workspace, "staffing_requests")
    return _drain_and_read(
        tables.resource_alerts(
            requests.stream(), workspace, saved.load_zone_multipliers(workspace)
        ),
        requests,
    )


def stream_forecast_feedback(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join forecasts to outcomes as both arrive, and update the zone feedback report."""
    workspace = Workspace(spark, input_dir, output_dir)
    events = Feed(workspace, "road_events")
    forecasts = Feed(workspace, "closure_forecasts")
    report = tables.zone_feedback(events.stream(), forecasts.stream(), workspace)
    return _drain_and_read(report, events, forecasts)


def stream_score_upcoming_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Score upcoming events with the saved model as planners submit them, and recommend staffing."""
    workspace = Workspace(spark, input_dir, output_dir)
    upcoming = Feed(workspace, "upcoming_events")
    recommendations = tables.recommendations(
        saved.scored(workspace, settings, upcoming.stream()),
        workspace,
        saved.load_zone_multipliers(workspace),
    )
    return _drain_and_read(recommendations, upcoming)


def stream_diversion_plans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan diversions for incoming requests using the saved junction graph."""
    workspace = Workspace(spark, input_dir, output_dir)
    requests = Feed(workspace, "route_requests")
    return _drain_and_read(
        tables.diversion_plans(
            requests.stream(), workspace, saved.get_or_build_network(workspace)
        ),
        requests,
    )


def stream_continuous_learning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Retrain as outcomes and revisions arrive, while one long-running query scores upcoming events with the latest model.

    Returns a recommendation for each upcoming event and the ``model_version`` that produced it.
    ``learning.RefitScheduler`` decides when to retrain.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    events, revisions, upcoming = (
        Feed(workspace, name)
        for name in ("road_events", "event_revisions", "upcoming_events")
    )
    outcome_log = learning.build_outcome_log(
        events.stream_as_delivered(), revisions.stream_as_delivered(), workspace
    )
    recommendations = learning.recommend_with_latest_model(
        upcoming.stream_as_delivered(), workspace
    )
    scoring_query, publish_callbacks = None, []
    with ThreadPoolExecutor(
        learning.MAX_CONCURRENT_REFITS
    ) as pool, ExitStack() as stack:
        scheduler = learning.RefitScheduler(workspace, settings, pool)
        for batch_index in range(NUM_REPLAY_BATCHES):
            events.deliver(batch_index)
            revisions.deliver(batch_index)
            publish_callbacks.append(
                scheduler.start_if_due(_drain_and_read(outcome_log, events, revisions))
            )
        for batch_index, publish_model in enumerate(publish_callbacks):
            if publish_model:
                publish_model()
            upcoming.deliver(batch_index)
            if not scoring_query and workspace.versions(learning.LIVE_MODEL).latest():
                scoring_query = recommendations.start(every="1 second")
                stack.callback(scoring_query.stop)
            if scoring_query:
                scoring_query.processAllAvailable()
    if not scoring_query:
        raise MissingClassError("No model could be trained: the outcomes lack a class.")
    return recommendations.read()
