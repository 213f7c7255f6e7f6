"""Tests for the nearest-neighbour search over nested bounding boxes."""

from unittest import mock

from kerbline.operators import joins, network
from tests.support import assert_rows, make_df


def test_nearest_junction_search_does_not_broadcast_all_junctions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    rows_with_increasing_gaps = [(f"J{n}", 0.0, n * n / 1000, 0.0) for n in range(40)]
    nodes_df = make_df(
        spark,
        "junction string, latitude double, longitude double, risk double",
        rows_with_increasing_gaps,
    )
    with mock.patch.object(
        joins.F, "broadcast", wraps=joins.F.broadcast
    ) as broadcast_spy:
        neighbours_df = network.find_nearest_junctions(nodes_df, 1)
    assert_rows(
        neighbours_df.select("src", "dst"),
        [(f"J{n}", f"J{abs(n - 1)}") for n in range(40)],
    )
    assert not any(
        "other_junction" in call.args[0].columns
        for call in broadcast_spy.call_args_list
    )
