"""Compare every SQL-expressible job result with its reference query, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from kerbline.plans import (
    events,
    events_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    network,
    network_sql,
    profile,
    profile_sql,
    revisions,
    revisions_sql,
    risk,
    risk_sql,
    staffing,
    staffing_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, large_table_paths

EXPECTED_SQL_BY_JOB = {
    events.process_events: events_sql.PROCESSED_EVENTS,
    events.reload_processed_csv: events_sql.RELOADED_EVENTS,
    events.command_center_overview: events_sql.OVERVIEW,
    events.event_time_features: events_sql.TIME_FEATURES,
    exports.preview_csv_records: exports_sql.RECORD_PREVIEW,
    profile.event_table_shape: profile_sql.TABLE_SHAPE,
    profile.preview_events: profile_sql.EVENT_PREVIEW,
    profile.missing_value_counts: profile_sql.MISSING_VALUES,
    profile.events_by_hour: profile_sql.EVENTS_BY_HOUR,
    profile.events_by_weekday: profile_sql.EVENTS_BY_WEEKDAY,
    profile.closure_distribution: profile_sql.CLOSURE_DISTRIBUTION,
    profile.cause_zone_matrix: profile_sql.CAUSE_ZONE_MATRIX,
    profile.impact_distribution: profile_sql.IMPACT_DISTRIBUTION,
    profile.events_by_zone: profile_sql.EVENTS_BY_ZONE,
    profile.top_zones: profile_sql.TOP_ZONES,
    profile.top_event_causes: profile_sql.TOP_EVENT_CAUSES,
    profile.top_junctions: profile_sql.TOP_JUNCTIONS,
    profile.category_domains: profile_sql.CATEGORY_DOMAINS,
    profile.mean_event_location: profile_sql.MEAN_LOCATION,
    profile.recurring_hotspots: profile_sql.RECURRING_HOTSPOTS,
    risk.zone_risk_scores: risk_sql.ZONE_RISK_SCORES,
    risk.junction_risk_scores: risk_sql.JUNCTION_RISK_SCORES,
    risk.top_risk_zones: risk_sql.TOP_RISK_ZONES,
    risk.top_risk_junctions: risk_sql.TOP_RISK_JUNCTIONS,
    staffing.zone_multipliers: staffing_sql.ZONE_MULTIPLIERS,
    staffing.recommend_resources: staffing_sql.RECOMMENDED_RESOURCES,
    staffing.quick_staffing: staffing_sql.QUICK_STAFFING,
    staffing.staffing_demand_by_zone_day: staffing_sql.DEMAND_BY_ZONE_DAY,
    staffing.staffing_rule_comparison: staffing_sql.RULE_COMPARISON,
    forecasts.forecast_accuracy_auc: forecasts_sql.ACCURACY_AND_AUC,
    forecasts.forecast_confusion_matrix: forecasts_sql.CONFUSION_MATRIX,
    forecasts.forecast_classification_report: forecasts_sql.CLASSIFICATION_REPORT,
    forecasts.forecast_roc_curve: forecasts_sql.ROC_CURVE,
    forecasts.monthly_forecast_quality: forecasts_sql.MONTHLY_QUALITY,
    forecasts.alert_level_outcomes: forecasts_sql.ALERT_LEVEL_OUTCOMES,
    forecasts.retraining_dataset: forecasts_sql.RETRAINING_SET,
    forecasts.zone_learning_report: forecasts_sql.ZONE_LEARNING_REPORT,
    forecasts.junction_learning_report: forecasts_sql.JUNCTION_LEARNING_REPORT,
    forecasts.staffing_backtest: forecasts_sql.STAFFING_BACKTEST,
    features.training_feature_table: features_sql.TRAINING_FEATURES,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.impute_upcoming_events: features_sql.IMPUTED_UPCOMING_EVENTS,
    features.feature_vocabulary: features_sql.VOCABULARY,
    features.encode_upcoming_events: features_sql.ENCODED_UPCOMING_EVENTS,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    network.located_events: network_sql.LOCATED_EVENTS,
    network.junction_nodes: network_sql.JUNCTION_NODES,
    network.nearest_junctions: network_sql.NEAREST_JUNCTIONS,
    network.build_junction_network: network_sql.JUNCTION_EDGES,
    network.network_summary: network_sql.NETWORK_SUMMARY,
    network.junction_names: network_sql.JUNCTION_NAMES,
    network.network_components: network_sql.NETWORK_COMPONENTS,
    revisions.merge_event_revisions: revisions_sql.MERGED_EVENTS,
    revisions.refresh_junction_risk: revisions_sql.JUNCTION_RISK_CHANGES,
    revisions.refresh_junction_network: revisions_sql.EDGE_CHANGES,
    streams.stream_process_events: events_sql.PROCESSED_EVENTS,
    streams.stream_risk_scores: streams_sql.RISK_BY_LEVEL,
    streams.stream_hourly_zone_counts: streams_sql.HOURLY_ZONE_COUNTS,
    streams.stream_resource_alerts: streams_sql.RESOURCE_ALERTS,
    streams.stream_forecast_feedback: streams_sql.ZONE_FEEDBACK,
}


@pytest.fixture(
    scope="module", params=["medium_tables", "empty_tables", "awkward_tables"]
)
def outcome(request, spark):
    """Return the input directory and a completed future per job. Jobs run concurrently, as they may in production."""
    input_dir = request.getfixturevalue(request.param)

    def run_job(job):
        return job(spark, input_dir).toArrow()

    with (
        large_table_paths(spark) if request.param == "awkward_tables" else nullcontext()
    ):
        with ThreadPoolExecutor(4) as pool:
            return input_dir, {
                job: pool.submit(run_job, job) for job in EXPECTED_SQL_BY_JOB
            }


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(outcome, job):
    input_dir, futures = outcome
    assert_matches_sql(futures[job].result(), input_dir, EXPECTED_SQL_BY_JOB[job])
