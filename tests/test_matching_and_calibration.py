"""Tests for nearest-junction matching against brute force, and calibration against pool adjacent violators (PAVA)."""

import itertools
from statistics import mean

import numpy as np

from kerbline.functions.geodesy import geodesic_km
from kerbline.operators.model import TrainingSettings
from kerbline.plans.network import junction_nodes, match_events_to_junctions
from kerbline.plans.scoring import calibrate_closure_model
from kerbline.sources.tables import read_table
from tests.support import (
    assert_rows,
    event,
    read_input,
    records,
    collect_tuples,
    write_input,
)


def test_junction_matching_agrees_with_brute_force(spark, medium_tables):
    predicate = "junction IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    events_df = (
        read_table(spark, medium_tables, "road_events").filter(predicate).distinct()
    )
    events_df = events_df.select("id", "latitude", "longitude")
    nodes_df = junction_nodes(spark, medium_tables).selectExpr(
        "junction", "latitude AS y", "longitude AS x"
    )
    km_expr = geodesic_km("latitude", "longitude", "y", "x")
    pairs = collect_tuples(
        events_df.crossJoin(nodes_df).selectExpr(
            f"{km_expr} AS km", "junction", "latitude", "longitude"
        )
    )
    nearest = {
        (y, x): (name, distance) for distance, name, y, x in sorted(pairs, reverse=True)
    }
    assert_rows(
        match_events_to_junctions(spark, medium_tables),
        [(*row, *nearest[row[1:]]) for row in collect_tuples(events_df)],
    )


def test_matching_breaks_ties_by_name_and_returns_nulls_without_junctions(
    spark, tmp_path
):
    unmatched_event = event(1, latitude=0.0, longitude=0.0)
    folder = write_input(tmp_path, "road_events", [unmatched_event, unmatched_event])
    assert_rows(match_events_to_junctions(spark, folder), [(1, 0.0, 0.0, None, None)])
    equidistant = [
        event(2, True, junction=name, latitude=0.0, longitude=x)
        for name, x in {"b": -1.0, "a": 1.0}.items()
    ]
    write_input(tmp_path, "road_events", [unmatched_event, *equidistant])
    assert_rows(
        match_events_to_junctions(spark, folder).select("id", "junction"), [(1, "a")]
    )


def test_calibration_matches_isotonic_regression_on_holdout(
    spark, small_tables, tmp_path
):
    settings = TrainingSettings(trees=3, depth=3, oversample=False)
    rows = records(
        calibrate_closure_model(spark, small_tables, str(tmp_path), settings)
    )
    holdout = sorted(
        (row["probability"], row["label"]) for row in rows if row["source"] == "holdout"
    )
    assert len(rows) == len(holdout) + len(read_input(small_tables, "upcoming_events"))

    def positive_rate(pool):
        return mean(label for _, label in pool)

    pools = []
    for _, tied_rows in itertools.groupby(holdout, key=lambda row: row[0]):
        pools.append(list(tied_rows))
        while len(pools) > 1 and positive_rate(pools[-2]) > positive_rate(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    points = {
        probability: positive_rate(pool) for pool in pools for probability, _ in pool
    }
    expected = np.interp(
        [row["probability"] for row in rows], list(points), list(points.values())
    )
    assert np.allclose([row["calibrated_probability"] for row in rows], expected)
