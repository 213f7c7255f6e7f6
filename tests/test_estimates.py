"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from kerbline.operators.estimates import roc_auc_by_group
from kerbline.plans import estimates
from kerbline.plans.features_sql import TRAINING_FEATURES
from kerbline.plans.forecasts import approx_zone_roc_auc
from kerbline.plans.forecasts_sql import EXACT_ZONE_AUC
from tests.support import (
    assert_rows,
    event,
    make_df,
    read_input,
    run_sql,
    collect_tuples,
    write_input,
)


@pytest.fixture(scope="module", params=["sample", "many junctions"])
def folder(request, medium_tables, tmp_path_factory):
    """Sample tables, or a table with more junctions than sketch counters and some counts near the busy threshold."""
    if request.param == "sample":
        return medium_tables
    names = (
        [f"rare {n}" for n in range(30_000)]
        + ["hot"] * 19_601
        + [""] * 250
        + ["nearly"] * 149
        + [None] * 500
    )
    zones = ["all", "", None]
    rows = [
        event(n, True, junction=name, zone=zones[n % 3], latitude=n / 1e3)
        for n, name in enumerate(names)
    ]
    return write_input(tmp_path_factory.mktemp("many"), "road_events", rows)


def approx_distinct_count(rows, column):
    return pytest.approx(len({row[column] for row in rows} - {None}), rel=0.05, abs=2)


def test_zone_overview(spark, folder):
    events = read_input(folder, "road_events")
    groups = {("zone", row["zone"]): [] for row in events if row["zone"] is not None}
    for row in events:
        groups.get(("zone", row["zone"]), []).append(row)
    groups["all", "all"] = events
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_zone_overview(spark, folder))
    }
    assert actual == {
        key: (
            len(rows),
            approx_distinct_count(rows, "id"),
            approx_distinct_count(rows, "junction"),
        )
        for key, rows in groups.items()
    }


def test_medians(spark, folder):
    history = run_sql(folder, TRAINING_FEATURES)
    actual = collect_tuples(estimates.approx_fill_medians(spark, folder))
    assert len(actual) == 5
    for name, count, median in actual:
        values = sorted(history[name].drop_null().to_pylist())
        allowed = values[
            max(1, math.floor(0.499 * count)) - 1 : math.ceil(0.501 * count) + 1
        ]
        assert count == len(values) and (
            allowed[0] <= median <= allowed[-1] if values else median is None
        )


def test_busy_junctions(spark, folder):
    counts = Counter(
        row["junction"]
        for row in read_input(folder, "road_events")
        if row["junction"] is not None
    )
    non_null_count = counts.total()
    actual = collect_tuples(estimates.approx_busy_junctions(spark, folder))
    required, allowed = (
        {name for name, count in counts.items() if count >= share * non_null_count}
        for share in (0.005, 0.003)
    )
    assert required <= {name for name, *_ in actual} <= allowed
    assert all(
        total == non_null_count and abs(estimate - counts[name]) <= 0.001 * total
        for name, estimate, total in actual
    )


def test_zone_auc(spark, medium_tables):
    exact = {
        row["zone"]: row for row in run_sql(medium_tables, EXACT_ZONE_AUC).to_pylist()
    }
    actual = {
        zone: metrics
        for zone, *metrics in collect_tuples(approx_zone_roc_auc(spark, medium_tables))
    }
    assert actual == {
        zone: [row["events"], row["closures"], pytest.approx(row["roc_auc"], abs=0.005)]
        for zone, row in exact.items()
    }


def test_auc_is_correct_when_probabilities_fall_in_one_bin(spark):
    rows = [("crowded", int(n >= 50), 0.5 + n * 1e-9) for n in range(100)]
    rows += [("tied", n % 2, 1.0) for n in range(4)] + [
        ("one class", 0, 0.2),
        (None, 1, 0.2),
    ]
    auc_df = roc_auc_by_group(
        make_df(spark, "zone string, label int, probability double", rows), "zone"
    )
    assert_rows(
        auc_df,
        [("crowded", 100, 50, 1.0), ("tied", 4, 2, 0.5), ("one class", 1, 0, None)],
    )
