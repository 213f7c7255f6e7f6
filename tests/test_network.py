"""Tests for the junction graph, checked against a brute-force all-pairs comparison."""

import itertools
import random
from unittest import mock

import pytest

from kerbline.functions.geodesy import geodesic_km
from kerbline.operators import joins, network
from kerbline.operators.components import connected_components
from kerbline.plans.network import build_junction_network, network_summary
from tests import brute_force
from tests.support import (
    assert_rows,
    read_csv_rows,
    event,
    make_df,
    records,
    collect_tuples,
    write_input,
)


def make_events_at_locations(locations, closed=()):
    return [
        event(1, name in closed, junction=name, latitude=lat, longitude=lon)
        for name, (lat, lon) in locations.items()
    ]


def make_edge_case_locations():
    """Return locations covering a cluster, duplicate points, a grid, both poles, the antimeridian and distant outliers."""
    rng = random.Random(3)
    points = [(-24 + rng.gauss(0, 0.02), 72 + rng.gauss(0, 0.02)) for _ in range(150)]
    points += [(-24.0, 72.0)] * 80
    points += [
        (10 + row / 64, 20 + column / 64) for row in range(5) for column in range(5)
    ]
    points += [
        (rng.uniform(-0.1, 0.1), sign * rng.uniform(179.9, 180)) for sign in (1, -1) * 7
    ]
    points += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(12)]
    points += [(-90.0, 0.0), (24.0, -108.0)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(8)]
    rng.shuffle(points)
    return {f"J{index}": point for index, point in enumerate(points)}


@pytest.mark.parametrize("size", ["small", "large"])
def test_nearest_junctions_match_brute_force(spark, request, size):
    locations = make_edge_case_locations()
    pairs = [
        (a, b, *locations[a], *locations[b])
        for a, b in itertools.permutations(locations, 2)
    ]
    pairs_df = make_df(
        spark, "src string, dst string, w double, x double, y double, z double", pairs
    ).repartition(8)
    distances = sorted(
        collect_tuples(
            pairs_df.selectExpr("src", f"{geodesic_km(*'wxyz')} AS km", "dst")
        )
    )
    expected = [
        (src, dst, rank, km)
        for _, neighbours in itertools.groupby(distances, key=lambda pair: pair[0])
        for rank, (src, km, dst) in zip(range(1, 11), neighbours)
    ]
    if size == "large":
        request.getfixturevalue("as_if_large")
    nodes_df = network.build_junction_nodes(
        make_df(spark, "road_events", make_events_at_locations(locations))
    )
    assert_rows(
        network.find_nearest_junctions(nodes_df).drop("risk", "weight"), expected
    )


def test_mutual_edge_uses_risk_of_lexicographically_smaller_endpoint(spark):
    locations = {
        "A": (0.0, 0.0),
        "B": (0.0, 0.01),
        "C": (0.0, 0.03),
        "D": (0.0, 1.0),
        "E": (0.0, 1.01),
    }
    graph = network.build_network(
        make_df(spark, "road_events", make_events_at_locations(locations, "ACE")),
        links_per_junction=1,
    )
    edges_df = graph.edges.selectExpr("src", "dst", "round(weight, 6)", "risk")
    assert_rows(
        edges_df,
        [
            ("A", "B", 1.079236, 1.0),
            ("B", "C", 1.558473, 0.0),
            ("D", "E", 0.779236, 0.0),
        ],
    )
    assert_rows(
        network.compute_component_sizes(graph), zip("ABCDE", "AAADD", [3, 3, 3, 2, 2])
    )


def test_region_size_is_bounded_around_hubs_and_components_span_regions(spark):
    locations = make_edge_case_locations()
    graph = network.build_network(
        make_df(spark, "road_events", make_events_at_locations(locations)),
        3,
        junctions_per_region=16,
    )
    region_sizes_df = (
        graph.edges.selectExpr("explode(regions) AS region").groupBy("region").count()
    )
    assert max(size for _, size in collect_tuples(region_sizes_df)) <= 3 * 16
    reference = brute_force.Graph(locations, records(graph.edges))
    assert_rows(
        graph.nodes.select("junction", "component"),
        [(name, min(reference.costs(name))) for name in locations],
    )


def test_long_chains_merge_into_one_component_each(spark):
    edges = [
        (f"{chain}{n:03}", f"{chain}{n + 1:03}") for chain in "ab" for n in range(60)
    ] + [("c000", "c000")]
    non_root_nodes = {
        name for edge in edges for name in edge if not name.endswith("000")
    }
    components = connected_components(make_df(spark, "a string, b string", edges))
    assert_rows(components.table, [(name, f"{name[0]}000") for name in non_root_nodes])


def test_connected_components_does_not_broadcast_parents_each_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    with mock.patch.object(
        joins.F, "broadcast", wraps=joins.F.broadcast
    ) as broadcast_spy:
        components = connected_components(
            make_df(spark, "a int, b int", [(n, n + 1) for n in range(12)])
        )
    assert_rows(components.table, [(n + 1, 0) for n in range(12)])
    assert components.size_bytes < joins.BROADCAST_BYTES and not broadcast_spy.called


def test_contracted_edges_are_deduplicated_between_iterations(spark):
    locations = {
        f"J{row}{column}": (row / 64, column / 64)
        for row in range(6)
        for column in range(6)
    }
    with mock.patch.object(
        joins.LookupTable,
        "join_in_loop",
        autospec=True,
        side_effect=joins.LookupTable.join_in_loop,
    ) as join_spy:
        graph = network.build_network(
            make_df(spark, "road_events", make_events_at_locations(locations))
        )
    assert_rows(
        graph.nodes.select("junction", "component"),
        [(name, "J00") for name in locations],
    )
    # The final iteration receives one edge per junction except the smallest, plus one extra edge that it drops.
    final_edges = collect_tuples(join_spy.call_args.args[1].select("high", "low"))
    assert len(final_edges) == len(set(final_edges)) == len(locations)


def test_rebuild_replaces_saved_graph(spark, tmp_path):
    output_dir = tmp_path / "out"
    input_dir = write_input(
        tmp_path,
        "road_events",
        make_events_at_locations({"b": (1.0, 1.0), "É": (1.0, 2.0), "Z": (2.0, 2.0)}),
    )
    assert build_junction_network(spark, input_dir, str(output_dir)).count() == 3
    assert read_csv_rows(output_dir / "network_size") == [{"nodes": "3", "edges": "3"}]

    write_input(
        tmp_path,
        "road_events",
        make_events_at_locations({"b": (1.0, 1.0), "lost": (999.0, 1.0)}),
    )
    assert network_summary(spark, input_dir, str(output_dir)).first().nodes == 3
    assert [
        row["junction"] for row in read_csv_rows(output_dir / "junction_names")
    ] == ["Z", "b", "É"]
    assert build_junction_network(spark, input_dir, str(output_dir)).isEmpty()
    assert_rows(
        network_summary(spark, input_dir, str(output_dir)), [(1, 0, 0, 0, 0.0, 1)]
    )
