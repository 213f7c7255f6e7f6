"""Tests for the cell-based nearest neighbour search against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from kerbline.operators import cell_search, oversampling
from kerbline.operators.oversampling import MinorityClass, find_nearest_neighbours
from tests.support import make_df, records, collect_tuples

COLUMNS = "row_key bigint, label int, junction string, zone string, month string, hour double, latitude double"


@pytest.fixture(scope="module")
def minority(spark):
    """Random events with one skewed junction, many duplicate feature vectors and a few outliers."""
    rng = random.Random(7)

    def make_random_row():
        junction = rng.choice(["busy", f"J{rng.randrange(90)}"])
        return (
            junction,
            rng.choice("abcdefgh"),
            rng.choice("xyz"),
            float(rng.randrange(6)),
            rng.random(),
        )

    rows = [make_random_row() for _ in range(700)] + [
        ("busy", "a", "x", 1.0, 0.5)
    ] * 200
    rows += [("far", "a", "x", 1.0, latitude) for latitude in (999.0, 998.0, -500.0)]
    return MinorityClass.of(
        make_df(spark, COLUMNS, [(key, 1, *row) for key, row in enumerate(rows)]),
        len(rows),
        len(rows),
    )


@pytest.fixture(scope="module")
def distances(minority):
    rows = sorted(records(minority.members.table), key=lambda row: row["member"])
    values = {name: np.array([row[name] for row in rows]) for name in rows[0]}
    squared = sum(
        2.0 * (values[name][:, None] != values[name])
        for name in ("junction", "zone", "month")
    )
    squared += sum(
        (values[name][:, None] - values[name]) ** 2 for name in ("hour", "latitude")
    )
    np.fill_diagonal(squared, np.inf)
    return np.sqrt(squared)


def validate_neighbour_distances(neighbours_df, distances):
    """Assert that each member has five distinct neighbours with correct distances, and return the distances by rank."""
    by_member = defaultdict(dict)
    for member, _, neighbour, distance in sorted(
        collect_tuples(
            neighbours_df.select("member", "neighbour_rank", "other_member", "distance")
        )
    ):
        assert (
            abs(distance - distances[member - 1, neighbour - 1]) <= 1e-9
            and neighbour not in by_member[member]
        )
        by_member[member][neighbour] = distance
    assert [len(neighbours) for neighbours in by_member.values()] == [5] * len(
        distances
    )
    return np.array([list(neighbours.values()) for neighbours in by_member.values()])


@pytest.mark.parametrize("points_per_cell", [4, 300])
def test_neighbours_across_cells_match_brute_force(
    minority, distances, monkeypatch, points_per_cell
):
    monkeypatch.setattr(cell_search, "POINTS_PER_CELL", points_per_cell)
    monkeypatch.setattr(cell_search, "VISITORS_PER_COPY", 100)
    monkeypatch.setattr(cell_search, "_GROUPS_PER_TASK", 1000)
    actual = validate_neighbour_distances(find_nearest_neighbours(minority), distances)
    assert np.allclose(actual, np.sort(distances)[:, :5], rtol=0, atol=1e-9)


def test_candidates_are_pruned_before_ranking(minority, monkeypatch):
    monkeypatch.setattr(oversampling, "first_per_group", lambda pairs_df, *_: pairs_df)
    assert (
        max(
            count
            for _, count in collect_tuples(
                find_nearest_neighbours(minority).groupBy("member").count()
            )
        )
        <= 2 * 5
    )


def test_approximate_search_meets_accuracy_target_with_bounded_candidates(
    minority, distances, monkeypatch
):
    monkeypatch.setattr(cell_search, "POINTS_PER_CELL", 150)
    actual = validate_neighbour_distances(
        find_nearest_neighbours(minority, exact_share=0.92), distances
    )
    assert (actual <= np.sort(distances)[:, 4:5] + 1e-9).all(axis=1).mean() >= 0.92

    monkeypatch.setattr(oversampling, "first_per_group", lambda pairs_df, *_: pairs_df)
    candidates_df = find_nearest_neighbours(minority, exact_share=0.92)
    assert (
        max(
            count
            for _, count in collect_tuples(candidates_df.groupBy("member").count())
        )
        <= 2 * 5
    )
