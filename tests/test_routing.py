"""Tests for diversion routing, checked against a brute-force enumeration of shortest paths."""

import itertools
import random
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from kerbline.operators import joins, shortest_paths
from kerbline.operators.network import Network, build_network
from kerbline.operators.region_tasks import LABEL_SCHEMA
from kerbline.plans import routing, streams
from kerbline.plans.network_sql import JUNCTION_EDGES, JUNCTION_NODES
from kerbline.plans.streams_sql import RESOURCE_ALERTS
from tests.brute_force import Graph
from tests.support import assert_rows, event, make_df, read_input, records, run_sql


@pytest.fixture(scope="module")
def nodes(medium_tables):
    return {
        node["junction"]: node
        for node in run_sql(medium_tables, JUNCTION_NODES).to_pylist()
    }


@pytest.fixture(scope="module")
def graph(medium_tables, nodes):
    return Graph(nodes, run_sql(medium_tables, JUNCTION_EDGES).to_pylist())


@pytest.fixture(scope="module")
def requests(medium_tables, graph):
    """Return the sample route requests, each with its expected path and four expected plan fields."""
    rows = read_input(medium_tables, "route_requests")
    for row in rows:
        row["path"] = path = graph.route(row["blocked_junction"], row["destination"])
        row["plan"] = [None] * 4
        if path:
            km = round(graph.total(path, "distance"), 2)
            probability = row["closure_probability"]
            row["plan"][:3] = (
                " -> ".join(path),
                km,
                round(graph.total(path, "weight"), 2),
            )
            if probability is not None and 0 <= probability <= 1:
                gain = probability * 100 * 0.4 - km * 0.5
                row["plan"][3] = "5%" if gain < 5 else f"{round(gain, 2)}%"
    return rows


@pytest.mark.parametrize(
    "job", [routing.plan_diversions, streams.stream_diversion_plans]
)
def test_diversion_plans(spark, medium_tables, requests, job):
    expected = [
        (row["route_id"], row["blocked_junction"], row["destination"], *row["plan"])
        for row in requests
    ]
    assert_rows(job(spark, medium_tables), expected)


def test_route_summaries(spark, medium_tables, graph, requests):
    def build_summary(path):
        cost = graph.total(path, "weight")
        gain = (
            "0"
            if len(path) == 1
            else "50" if round(2 * cost, 2) >= 50 else round(2 * cost, 2)
        )
        return " → ".join(path), round(cost, 2), len(path), f"{gain}%"

    expected = [
        (row["route_id"], *(build_summary(row["path"]) if row["path"] else [None] * 4))
        for row in requests
    ]
    assert_rows(routing.route_summaries(spark, medium_tables), expected)


def test_route_legs(spark, medium_tables, graph, requests):
    expected = []
    for row in requests:
        for leg_number, edge in enumerate(graph.legs(row["path"] or []), 1):
            path_prefix = row["path"][: leg_number + 1]
            totals = graph.total(path_prefix, "distance"), graph.total(
                path_prefix, "weight"
            )
            expected.append(
                (
                    row["route_id"],
                    leg_number,
                    *path_prefix[-2:],
                    edge["distance"],
                    edge["weight"],
                    *totals,
                )
            )
    assert_rows(routing.route_legs(spark, medium_tables), expected)


def test_diversion_load(spark, medium_tables, nodes, requests):
    paths = [row["path"] for row in requests if row["path"]]
    path_slices = slice(1), slice(-1, None), slice(1, -1)
    counts = [
        Counter(name for path in paths for name in path[path_slice])
        for path_slice in path_slices
    ]
    assert_rows(
        routing.diversion_load(spark, medium_tables),
        [(name, *(n[name] for n in counts)) for name in nodes],
    )


def test_response_plans(spark, medium_tables, requests):
    expected = []
    for alert in (
        run_sql(medium_tables, RESOURCE_ALERTS)
        .drop_columns(["zone", "junction", "needed_at"])
        .to_pylist()
    ):
        alert_requests = [
            row for row in requests if row["staffing_id"] == alert["staffing_id"]
        ]
        plans = [
            [row["route_id"], *row["plan"]] for row in alert_requests if row["path"]
        ]
        cheapest = min(plans, key=lambda plan: (plan[3], plan[0]), default=[None] * 5)
        expected.append((*alert.values(), len(alert_requests), *cheapest))
    assert_rows(routing.response_plans(spark, medium_tables), expected)


def test_costs_from_busiest_junction(spark, medium_tables, nodes, graph):
    source = min(nodes, key=lambda name: (-nodes[name]["events"], name))
    costs = graph.costs(source)
    assert_rows(
        routing.costs_from_busiest_junction(spark, medium_tables),
        [(n, source, costs.get(n)) for n in nodes],
    )


@pytest.fixture(scope="module")
def horseshoe(spark, tmp_path_factory):
    """Return a U-shaped, multi-region network and its brute-force reference graph.

    The network has cost ties, zero-weight edges, a disconnected component, and two ends that are geographically
    close but far apart by road.
    """
    rng = random.Random(5)
    cells = [
        (row, column)
        for row in range(-12, 13)
        for column in range(12)
        if abs(row) > 10 or column < 2
    ]
    points = [
        (row / 128, column / 128) for row, column in cells + rng.sample(cells, 25)
    ]
    points += [(5.0, 5 + n / 128) for n in range(6)]
    names = rng.sample(
        [f"{letter}{n}" for letter in "aBÉ" for n in range(60)], len(points)
    )
    rows = [
        event(1, rng.random() < 0.1, junction=n, latitude=y, longitude=x)
        for n, (y, x) in zip(names, points)
    ]
    graph_dir = str(tmp_path_factory.mktemp("graph"))
    build_network(make_df(spark, "road_events", rows), 5, junctions_per_region=30).save(
        graph_dir
    )
    network = Network.load(spark, graph_dir)
    return network, Graph(names, records(network.edges))


def test_routes_across_regions_break_ties_by_length_then_names(spark, horseshoe):
    network, graph = horseshoe
    names, rng = sorted(graph.roads), random.Random(6)
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(150)]
    pairs += [
        *itertools.product(names[:1], names),
        *itertools.product(names, names[1:2]),
        ("a0", None),
        ("?", "?"),
    ]
    routes = shortest_paths.find_cheapest_routes(
        network, make_df(spark, "blocked_junction string, destination string", pairs)
    )
    paths = {pair: path for pair in pairs if (path := graph.route(*pair))}
    assert 0 < len(paths) < len(set(pairs)) - 2
    totals = {
        pair: [graph.total(path, metric) for metric in ("weight", "distance")]
        for pair, path in paths.items()
    }
    assert_rows(
        routes.table, [(*pair, path, *totals[pair]) for pair, path in paths.items()]
    )


def test_routing_does_not_broadcast_search_state_or_borders(spark, horseshoe):
    network, graph = horseshoe
    source = max(sorted(graph.roads), key=lambda name: len(graph.costs(name)))
    destination, _ = max(graph.costs(source).items(), key=lambda item: item[::-1])
    request_df = make_df(
        spark, "blocked_junction string, destination string", [(source, destination)]
    )
    with mock.patch.object(
        joins.F, "broadcast", wraps=joins.F.broadcast
    ) as broadcast_spy:
        routes = shortest_paths.find_cheapest_routes(network, request_df)
    assert routes.table.first().path == graph.route(source, destination)
    assert not {"origin", "regions"} & {
        name for call in broadcast_spy.call_args_list for name in call.args[0].columns
    }


def test_regions_are_replicated_only_to_fill_idle_cores(spark, monkeypatch):
    def emit_one_row_per_replica(key, labels, links):
        return pa.Table.from_pylist([{"region": key[0].as_py()}], LABEL_SCHEMA)

    monkeypatch.setattr(shortest_paths, "advance_searches", emit_one_row_per_replica)
    num_regions = 8 * spark.sparkContext.defaultParallelism
    links_df = spark.range(num_regions).toDF("region")
    labels_df = spark.range(400 * num_regions).selectExpr(
        f"id % {num_regions} AS region", "string(id) AS origin", "true AS is_new"
    )
    assert (
        len(records(shortest_paths._run_superstep(labels_df, links_df))) == num_regions
    )
    assert (
        len(
            records(
                shortest_paths._run_superstep(labels_df.filter("region = 0"), links_df)
            )
        )
        > 1
    )


def test_single_source_costs_across_regions(horseshoe):
    network, graph = horseshoe
    source = min(graph.roads)
    costs = graph.costs(source)
    assert_rows(
        shortest_paths.compute_single_source_costs(network, source),
        [(name, costs.get(name)) for name in graph.roads],
    )


def test_components_and_costs_do_not_load_graph_into_single_python_task(
    spark, monkeypatch
):
    for method_name in ("applyInArrow", "cogroup"):
        monkeypatch.setattr(
            GroupedData,
            method_name,
            lambda *_: pytest.fail("A whole region went to one task."),
        )
    longitudes = {"A": 0.0, "B": 0.01, "C": 0.03, "D": 1.0, "E": 1.01}
    rows = [
        event(1, False, junction=name, latitude=0.0, longitude=lon)
        for name, lon in longitudes.items()
    ]
    network = build_network(make_df(spark, "road_events", rows), links_per_junction=1)
    assert_rows(network.nodes.select("junction", "component"), zip("ABCDE", "AAADD"))
    costs = Graph(longitudes, records(network.edges)).costs("A")
    assert_rows(
        shortest_paths.compute_single_source_costs(network, "A"),
        [(name, costs.get(name)) for name in longitudes],
    )
    assert_rows(
        shortest_paths.compute_single_source_costs(network, None),
        [(name, None) for name in longitudes],
    )
