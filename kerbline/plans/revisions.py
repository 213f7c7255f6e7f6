"""Jobs that apply event revisions (corrections, new events and withdrawals) to stored results.

Only the latest revision of each event applies, so batching, ordering and duplicates do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import network, revisions, risk
from kerbline.operators.cleaning import drop_repeats
from kerbline.operators.joins import LookupTable
from kerbline.plans import saved
from kerbline.schema import LABEL
from kerbline.sources.batches import split_by_arrival
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.scratch import spill
from kerbline.sources.workspace import Workspace


def _compute_junction_risk(events: DataFrame) -> DataFrame:
    return risk.with_risk_score(risk.count_closures(events, "junction")).select(
        "junction", "events", "risk_score"
    )


def _rescore_affected_junctions(
    scores: KeyedTable, outcomes: KeyedTable, batch: DataFrame
) -> None:
    """Upsert the affected scores before the outcomes, so a failure between the two writes is safe to retry."""
    stored_outcomes = outcomes.read()
    changes = LookupTable.of(
        revisions.filter_newer_revisions(outcomes.read(revisions.IS_REVISED), batch)
    )
    old_and_new_rows = (
        changes.select("id")
        .join(stored_outcomes, "id", "semi")
        .unionByName(changes.table)
    )
    affected_keys = LookupTable.of(
        old_and_new_rows.select("junction").dropna().distinct()
    )
    revised = revisions.get_current_events(
        revisions.upsert_changes(stored_outcomes, changes)
    )
    scores.upsert(
        _compute_junction_risk(affected_keys.join(revised, "junction", "semi")),
        cleared=affected_keys.table,
    )
    outcomes.upsert(changes.table)


def merge_event_revisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert revisions into the stored event history in batches and return the current events.

    The history is initialised from the reported events if it does not exist. Withdrawals are kept as tombstones, so
    a late-arriving older revision cannot restore a withdrawn event.
    """
    work = Workspace(spark, input_dir, output_dir)
    history = work.keyed_table("event_history", "id")
    if not history.exists():
        history.replace(revisions.init_ledger(drop_repeats(work.table("road_events"))))
    for batch in split_by_arrival(
        work.table("event_revisions"), "event_revisions", batches
    ):
        history.upsert(
            revisions.filter_newer_revisions(history.read(revisions.IS_REVISED), batch)
        )
    return revisions.get_current_events(history.read())


def refresh_junction_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Rescore the junctions affected by revisions and return every junction's event count and risk before and after."""
    work = Workspace(spark, input_dir, output_dir)
    scores = work.keyed_table("junction_risk", "junction")
    outcomes = work.keyed_table("junction_outcomes", "id")
    reported = spill(saved.load_distinct_events(work, "id", "junction", LABEL))
    if not outcomes.exists():
        scores.replace(_compute_junction_risk(reported))
        outcomes.replace(revisions.init_ledger(reported))
    for batch in split_by_arrival(
        work.table("event_revisions"), "event_revisions", batches
    ):
        _rescore_affected_junctions(scores, outcomes, batch)
    before = _compute_junction_risk(reported).toDF(
        "junction", "events_before", "risk_before"
    )
    after = scores.read().toDF("junction", "events_after", "risk_after")
    comparison = before.join(after, "junction", "full").fillna(
        0, ["events_before", "events_after"]
    )
    return comparison.select(
        "junction", "events_before", "events_after", "risk_before", "risk_after"
    )


def refresh_junction_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the junction graph from the revised events, publish it and return the edge diff.

    Moving a junction can change the edges of junctions that have no revisions, so the whole graph is rebuilt.
    The graph of the reported events is retained and always used as the baseline, so a rerun returns the same rows.
    """
    work = Workspace(spark, input_dir, output_dir)
    before = saved.get_or_build_network(work, as_reported=True)
    reported = saved.load_distinct_events(work, "id", *network.LOCATION_COLUMNS)
    revised = revisions.apply_all_revisions(reported, work.table("event_revisions"))
    after = saved.publish_network(
        work.reusable_versions(saved.JUNCTION_NETWORK), revised, saved.AS_REVISED
    )
    return network.diff_edges(before, after)
