"""Event revisions. Each revision is either a full replacement row for an event or a tombstone that withdraws it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.expressions import with_columns
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import first_per_group
from kerbline.schema import require_columns

IS_REVISED = "revision_id IS NOT NULL"


def init_ledger(events: DataFrame) -> DataFrame:
    """Convert deduplicated events to a *ledger*, which also tracks each id's latest revision, including tombstones."""
    return with_columns(
        events,
        revision_id="bigint(NULL)",
        revised_at="CAST(NULL AS TIMESTAMP_NTZ)",
        withdrawn="false",
    )


def get_current_events(ledger: DataFrame) -> DataFrame:
    """Return the ledger's non-withdrawn events, each with its applied ``revision_id``, if any."""
    return ledger.filter("NOT withdrawn").drop("revised_at", "withdrawn")


def _get_latest_revisions(revisions: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest revision per id by ``revised_at``, breaking ties by highest ``revision_id`` (last received)."""
    require_columns(revisions, columns, "applying revisions")
    newest_first = [desc("revised_at"), desc("revision_id")]
    return first_per_group(
        revisions.select(*columns), ["id"], newest_first, 1, "_age"
    ).drop("_age")


def filter_newer_revisions(revised: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert from a batch, given the ledger's ``IS_REVISED`` rows. Stale revisions are dropped."""
    applied = revised.selectExpr("id", "struct(revised_at, revision_id) AS _applied")
    incoming = _get_latest_revisions(revisions, revised.columns).join(
        applied, "id", "left"
    )
    return incoming.filter(
        "_applied IS NULL OR struct(revised_at, revision_id) > _applied"
    ).select(*revised.columns)


def upsert_changes(ledger: DataFrame, changes: LookupTable) -> DataFrame:
    """Upsert changes into the ledger, replacing all rows for each changed id with its single new row."""
    return (
        changes.select("id")
        .join(ledger, "id", "anti")
        .unionByName(changes.table)
        .select(*ledger.columns)
    )


def apply_all_revisions(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply all revisions to deduplicated events in one batch, keeping the columns of ``events``."""
    ledger = init_ledger(events)
    changes = LookupTable.of(_get_latest_revisions(revisions, ledger.columns))
    return get_current_events(upsert_changes(ledger, changes)).drop("revision_id")
