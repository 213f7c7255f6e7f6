"""Tests for event revisions that arrive in separate runs, out of order or as duplicates."""

from kerbline.plans import revisions
from kerbline.plans.network import junction_names
from kerbline.sources.keyed_table import KeyedTable
from tests.support import assert_rows, event, make_revision, write_input

EVENTS = [
    event(1, True, junction="A"),
    event(1, False, junction="A"),
    event(2, True, junction="B"),
    event(3, False, junction="C"),
    event(3, False, junction="C"),
    event(3, None, junction="C"),
]
NEWER_REVISIONS = [
    make_revision(10, minute=5, id=1, closed=False, junction="C"),
    make_revision(11, minute=5, id=2, withdrawn=True),
    make_revision(12, minute=5, id=4, withdrawn=True),
]
OLDER_REVISIONS = [
    make_revision(9, minute=5, id=1, closed=True, junction="X"),
    make_revision(20, minute=4, id=2, closed=True, junction="B"),
    make_revision(21, minute=1, id=4, junction="X"),
]
LATEST_REVISIONS = [make_revision(1, minute=9, id=2, closed=True, junction="D")]


def test_stale_revision_does_not_overwrite_or_undelete_events(spark, tmp_path):
    def merge_batch(batch):
        input_dir = write_input(tmp_path, "event_revisions", batch)
        merged_df = revisions.merge_event_revisions(
            spark, input_dir, str(tmp_path / "out"), batches=1
        )
        return merged_df.select("id", "junction", "revision_id")

    write_input(tmp_path, "road_events", EVENTS)
    expected = [(1, "C", 10), (3, "C", None), (3, "C", None)]
    assert_rows(merge_batch(NEWER_REVISIONS * 2), expected)
    assert_rows(merge_batch(OLDER_REVISIONS), expected)
    assert_rows(
        merge_batch(NEWER_REVISIONS + LATEST_REVISIONS), [*expected, (2, "D", 1)]
    )


def test_risk_refresh_tracks_junction_changes_and_is_idempotent(spark, tmp_path):
    write_input(tmp_path, "road_events", EVENTS)
    risk_table = KeyedTable(spark, str(tmp_path / "out/junction_risk"), "junction")
    for batch in (NEWER_REVISIONS, OLDER_REVISIONS + NEWER_REVISIONS):
        input_dir = write_input(tmp_path, "event_revisions", batch)
        changes_df = revisions.refresh_junction_risk(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_rows(
            changes_df,
            [("A", 2, 0, 50.0, None), ("B", 1, 0, 100.0, None), ("C", 2, 3, 0.0, 0.0)],
        )
        assert_rows(risk_table.read(), [("C", 3, 0.0)])


def test_network_refresh_only_affects_its_own_output_dir(spark, tmp_path):
    location = {"latitude": 1.0, "longitude": 1.0}
    write_input(
        tmp_path,
        "road_events",
        [event(n, False, junction=name, **location) for n, name in enumerate("ABC")],
    )
    input_dir = write_input(
        tmp_path,
        "event_revisions",
        [make_revision(1, 1, 2, True, junction="0", **location)],
    )
    expected = [
        ("A", "B", "kept", 0.0, 0.0),
        ("0", "A", "added", None, 0.3),
        ("0", "B", "added", None, 0.3),
    ]
    expected += [("A", "C", "removed", 0.0, None), ("B", "C", "removed", 0.0, None)]
    for output_dir, names in {str(tmp_path / "out"): "0AB", None: "ABC"}.items():
        for _ in range(2):
            assert_rows(
                revisions.refresh_junction_network(spark, input_dir, output_dir),
                expected,
            )
        assert_rows(junction_names(spark, input_dir, output_dir), zip(names, (1, 2, 3)))
