"""Continuous training: log outcomes and refit models while a stream keeps scoring with the latest version."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Executor, Future

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from kerbline.operators import features, revisions, staffing
from kerbline.operators.cleaning import drop_repeats, with_calendar
from kerbline.operators.joins import LookupTable
from kerbline.operators.model import TrainingSettings, fit
from kerbline.operators.training_data import MissingClassError, TrainingData
from kerbline.plans import saved
from kerbline.schema import EVENT_TYPES, to_ddl
from kerbline.sources.versions import parse_version_number
from kerbline.sources.workspace import Workspace
from kerbline.streaming.sinks import (
    LiveTable,
    create_append_sink,
    create_batch_append_sink,
)

LIVE_MODEL = "live_closure_model"
REFIT_GROWTH_THRESHOLD = 0.1
MAX_CONCURRENT_REFITS = 2

_log = logging.getLogger(__name__)


def build_outcome_log(
    events: DataFrame, event_revisions: DataFrame, work: Workspace
) -> LiveTable:
    """Build an append-only log of deduplicated events and all revisions."""
    return create_append_sink(
        revisions.init_ledger(drop_repeats(events)).unionByName(event_revisions),
        work,
        "live_outcomes",
    )


class RefitScheduler:
    """Refits models on the revised history in the background, since training takes far longer than a micro-batch.

    A refit is due once the log has grown by more than ``REFIT_GROWTH_THRESHOLD`` since the last one started. It is
    deferred while ``MAX_CONCURRENT_REFITS`` others are in progress, and until the training data has both classes.
    """

    def __init__(
        self, work: Workspace, settings: TrainingSettings, thread_pool: Executor
    ) -> None:
        self._store = work.versions(LIVE_MODEL)
        self._settings = settings
        self._threads = thread_pool
        self._under_way: list[Future] = []
        model_dir = self._store.latest()
        self._logged_rows = (
            work.spark.read.parquet(f"{model_dir}/log_size").first().rows
            if model_dir
            else 0
        )

    def start_if_due(self, outcome_log: DataFrame) -> Callable[[], None] | None:
        """Start a refit if due. Return a callback that waits for the model and publishes it, or None if not started."""
        spark = outcome_log.sparkSession
        row_count = outcome_log.count()
        if (
            row_count <= (1 + REFIT_GROWTH_THRESHOLD) * self._logged_rows
            or len(self._under_way) >= MAX_CONCURRENT_REFITS
        ):
            return None
        original_events = outcome_log.filter(f"NOT {revisions.IS_REVISED}").select(
            *EVENT_TYPES
        )
        history = revisions.apply_all_revisions(
            original_events, outcome_log.filter(revisions.IS_REVISED)
        )
        split_df = features.stratified_split(
            features.build_training_rows(with_calendar(history)), self._settings.seed
        )
        data = TrainingData(split_df.filter("split = 'train'"), self._settings.seed)
        try:
            data.require_both_classes()
        except MissingClassError as exc:
            _log.warning("No new model after %d logged rows: %s", row_count, exc)
            return None
        future = self._threads.submit(
            inheritable_thread_target(spark)(fit), data, self._settings
        )
        self._under_way.append(future)
        self._logged_rows = row_count

        def publish_model() -> None:
            log_size = spark.sql(f"SELECT {row_count}L AS rows")
            multipliers = staffing.zone_multipliers(history)
            saved.publish_fitted_model(
                self._store,
                split_df,
                data,
                future.result(),
                log_size=log_size,
                zone_multipliers=multipliers,
            )
            self._under_way.remove(future)

        return publish_model


def recommend_with_latest_model(
    upcoming_events: DataFrame, work: Workspace
) -> LiveTable:
    """Score each micro-batch with the latest published model, recommend staffing and record the ``model_version``."""
    column_types = {
        "upcoming_id": "bigint",
        "model_version": "int",
        "probability": "double",
        **staffing.RECOMMENDATION_TYPES,
    }

    def recommend(batch: DataFrame) -> DataFrame:
        model_dir = work.versions(LIVE_MODEL).latest()
        if model_dir is None:
            raise MissingClassError(
                "No model has been trained yet: the outcomes so far lack a class."
            )
        multipliers = LookupTable.of_stored(
            work.spark.read.parquet(f"{model_dir}/zone_multipliers")
        )
        recommendations_df = staffing.recommend(
            saved.load_model(work.spark, model_dir).score(batch),
            multipliers,
            "probability",
        )
        return recommendations_df.selectExpr(
            "*", f"{parse_version_number(model_dir)} AS model_version"
        ).select(*column_types)

    return create_batch_append_sink(
        upcoming_events,
        work,
        "live_learned_recommendations",
        to_ddl(column_types),
        recommend,
    )
