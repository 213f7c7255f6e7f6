"""Orchestrate the five pipeline stages from a single entry point."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import double, named, text
from kerbline.functions.rounding import to_percent
from kerbline.operators.diversions import REQUEST_COLUMNS
from kerbline.operators.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from kerbline.operators.network import LOCATION_COLUMNS
from kerbline.plans import events, exports, network, routing, saved, scoring, training
from kerbline.plans.saved import (
    CLOSURE_MODEL,
    JUNCTION_NETWORK,
    JUNCTION_RISK,
    PROCESSED_EVENTS,
)
from kerbline.schema import FEATURES, LABEL, require_columns
from kerbline.sources import folders
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.tables import find_table
from kerbline.sources.workspace import INGESTED_EVENTS, Workspace, digest

EXPORTS_FOLDER = "event_exports"
INPUT_COLUMNS = {
    "road_events": (
        "event_type",
        "event_cause",
        "zone",
        "priority",
        "start_datetime",
        *LOCATION_COLUMNS,
    ),
    "upcoming_events": FEATURES,
    "route_requests": REQUEST_COLUMNS,
}
FEEDBACK_REPORTS = (
    "retraining_set",
    "zone_learning_report",
    "junction_learning_report",
    "zone_risk_scores",
    JUNCTION_RISK,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    jobs: tuple[Callable[[SparkSession, str, str], DataFrame], ...]
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    settings: object = None


def _ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return exports.ingest_event_csv(spark, f"{input_dir}/{EXPORTS_FOLDER}", output_dir)


def _build_stages(
    settings: TrainingSettings, time_formats: tuple[str, ...], from_exports: bool
) -> dict[str, _Stage]:
    return {
        **(
            {"ingest": _Stage((_ingest,), (EXPORTS_FOLDER,), (INGESTED_EVENTS,))}
            if from_exports
            else {}
        ),
        "process": _Stage(
            (partial(events.process_events, time_formats=time_formats),),
            (INGESTED_EVENTS if from_exports else "road_events",),
            (PROCESSED_EVENTS,),
            time_formats,
        ),
        "train": _Stage(
            (
                partial(training.train_closure_model, settings=settings),
                training.feature_importance,
            ),
            (PROCESSED_EVENTS,),
            (CLOSURE_MODEL, "feature_importance"),
            settings,
        ),
        "recommend": _Stage(
            (scoring.recommend_upcoming_events,),
            ("upcoming_events", PROCESSED_EVENTS, CLOSURE_MODEL),
            ("resource_recommendations",),
        ),
        "route": _Stage(
            (network.build_junction_network, routing.plan_diversions),
            ("route_requests", PROCESSED_EVENTS),
            (JUNCTION_NETWORK, "diversion_plans"),
        ),
        "feedback": _Stage(
            (scoring.run_model_feedback,),
            (PROCESSED_EVENTS, CLOSURE_MODEL),
            FEEDBACK_REPORTS,
        ),
    }


def _find_completed_path(work: Workspace, name: str) -> str | None:
    if name in (*INPUT_COLUMNS, exports.RECORDS_TABLE):
        return find_table(work.spark, work.input_dir, name)
    if name == EXPORTS_FOLDER:
        return (
            path
            if folders.exists(work.spark, path := f"{work.input_dir}/{name}")
            else None
        )
    return work.path(name) if work.is_saved(name) else work.versions(name).latest()


def _get_completion_marker(work: Workspace, name: str, stage: _Stage) -> str | None:
    """Return a marker path keyed by the stage's files and settings, or None if any input or output is incomplete."""
    paths = [
        _find_completed_path(work, dataset) for dataset in (*stage.reads, *stage.writes)
    ]
    if not all(paths):
        return None
    return work.path(
        f"finished_stages/{name}-{digest(folders.fingerprint_files(work.spark, *paths), stage.settings)}"
    )


def _run_stages(work: Workspace, stages: Mapping[str, _Stage]) -> None:
    """Run the stages. Routing needs no model, so it runs in parallel on cores that training's short jobs leave idle."""
    run_in_order = partial(_run_sequentially, work, stages)
    run_in_order("ingest", "process")
    with ThreadPoolExecutor(1) as pool:
        routing_future = pool.submit(
            inheritable_thread_target(work.spark)(run_in_order), "route"
        )
        run_in_order("train", "recommend")
        routing_future.result()
    run_in_order("feedback")


def _run_sequentially(
    work: Workspace, stages: Mapping[str, _Stage], *names: str
) -> None:
    for name, stage in ((name, stages[name]) for name in names if name in stages):
        marker = _get_completion_marker(work, name, stage)
        if marker and folders.exists(work.spark, marker):
            _log.info("Stage %s is up to date", name)
            continue
        _log.info("Running stage %s", name)
        for job in stage.jobs:
            job(work.spark, work.input_dir, work.output_dir)
        folders.touch(work.spark, _get_completion_marker(work, name, stage))


def run_all_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Run the process, train, recommend, route and feedback stages and return row counts for the ten main outputs.

    A completed stage is skipped if its inputs, outputs and settings are unchanged, so an interrupted run can
    resume. Each stage can also run as a standalone job that reads the saved outputs of upstream stages.

    Instead of ``road_events``, the input folder may hold raw CSV files in ``event_exports``. These are ingested
    first, and data that fails to load is quarantined. See ``process_events`` for ``time_formats``.
    """
    work = Workspace(spark, input_dir, output_dir or new_scratch_path(spark, "outputs"))
    from_exports = not _find_completed_path(work, "road_events") and bool(
        _find_completed_path(work, EXPORTS_FOLDER)
    )
    for table, columns in INPUT_COLUMNS.items():
        if table != "road_events" or not from_exports:
            require_columns(work.table(table), columns, f"the table {table}")
    _run_stages(work, _build_stages(settings, tuple(time_formats), from_exports))

    graph = saved.get_or_build_network(work)
    outputs = {
        **{
            name: work.load_table(name)
            for name in (PROCESSED_EVENTS, "diversion_plans")
        },
        **{
            name: work.load_csv(name)
            for name in ("resource_recommendations", *FEEDBACK_REPORTS)
        },
        "network_nodes": graph.nodes,
        "network_edges": graph.edges,
    }
    counts = (
        df.agg(*named(output_name=text(name), row_count="count(1)"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, counts)


def run_stages_from_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    roles: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Run the pipeline on exports, cleaning each file separately, and return a per-junction and overall summary.

    Exports are read from the ``event_csv_records`` table or the ``event_exports`` folder and form the event history, as
    in ``process_csv_exports``. Outputs are written to the ``from_exports`` subfolder. An interrupted run can resume.
    """
    work = Workspace(
        spark,
        input_dir,
        f"{output_dir or new_scratch_path(spark, 'outputs')}/from_exports",
    )
    for table in ("upcoming_events", "route_requests"):
        require_columns(work.table(table), INPUT_COLUMNS[table], f"the table {table}")
    source = (
        exports.RECORDS_TABLE
        if _find_completed_path(work, exports.RECORDS_TABLE)
        else EXPORTS_FOLDER
    )
    export_workspace = Workspace(
        spark,
        f"{input_dir}/{source}" if source == EXPORTS_FOLDER else input_dir,
        work.output_dir,
    )
    options = dict(roles or {}), tuple(time_formats)
    process_stage = _Stage(
        (lambda *_: exports.save_as_history(export_workspace, *options),),
        (source,),
        (PROCESSED_EVENTS,),
        options,
    )
    _run_stages(
        work,
        _build_stages(settings, (), from_exports=False) | {"process": process_stage},
    )
    return _build_junction_summary(work)


def _build_junction_summary(work: Workspace) -> DataFrame:
    routed_requests = work.load_table("diversion_plans").filter("route IS NOT NULL")
    fact_dfs = [
        work.load_table(PROCESSED_EVENTS).selectExpr(
            "junction", "true AS is_event", f"int({LABEL}) AS label"
        ),
        saved.get_or_build_network(work).edges.selectExpr(
            "explode(array(src, dst)) AS junction", "true AS is_edge_end"
        ),
        routed_requests.selectExpr("blocked_junction AS junction", "true AS is_route"),
        work.load_csv("retraining_set").selectExpr(
            "junction", "double(predicted_probability) AS probability"
        ),
    ]
    facts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
    roc_auc = (
        work.spark.read.parquet(
            f"{work.versions(CLOSURE_MODEL).latest()}/holdout_summary"
        )
        .first()
        .roc_auc
    )
    junction_aggs = {
        "events": "count(is_event)",
        "risk_score": to_percent("avg(label)"),
        "edges": "count(is_edge_end)",
        "routed_requests": "count(is_route)",
        "avg_predicted_probability": "avg(probability)",
        "holdout_roc_auc": double(None),
    }
    overall_aggs = junction_aggs | {
        "edges": "count(is_edge_end) DIV 2",
        "holdout_roc_auc": double(roc_auc),
    }
    junctions = (
        facts.filter("junction IS NOT NULL")
        .groupBy("junction")
        .agg(*named(**junction_aggs))
    )
    return facts.agg(*named(level="'all'", name="'all'", **overall_aggs)).union(
        junctions.selectExpr("'junction'", "*")
    )
