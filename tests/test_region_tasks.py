"""Tests for the per-region search on random graphs with many cost ties, simulating the supersteps in Python."""

import heapq
import itertools
import math
import random
from unittest import mock

import pyarrow as pa
import pytest

from kerbline.operators.region_tasks import (
    COST_TOLERANCE,
    LABEL_SCHEMA,
    advance_searches,
)
from tests.brute_force import Graph
from tests.support import make_arrow_table

# A route with two edges offset by 4e-10 still ties within COST_TOLERANCE; a route with three does not.
WEIGHTS = [0.0, 0.1, 0.2, 0.3, 1.0, 1.0 + 4e-10, 4e-10, 2.0]
LINK_TYPES = {
    "src": "string",
    "dst": "string",
    "weight": "double",
    "distance": "double",
}
LABELS = LABEL_SCHEMA.append(pa.field("is_new", pa.bool_()))
NAMES = "abcdefghiJKÉ"


def find_goal_labels(edges, start, goals):
    """Return the labels that reach the goals. Edges are partitioned by ``region``; a junction belongs to its lowest region."""
    regions = {
        name: {e["region"] for e in edges if name in (e["src"], e["dst"])} or {0}
        for name in NAMES
    }
    frontier, processed, goal_labels = (
        [{**start, "region": min(regions[start["origin"]]), "is_new": True}],
        [],
        [],
    )
    goal_markers = [
        {**start, "junction": goal, "cost": None, "region": min(regions[goal])}
        for goal in goals
    ]
    while frontier:
        reached = []
        for region in {label["region"] for label in frontier}:
            labels = [
                label
                for label in frontier + processed + goal_markers
                if label["region"] == region
            ]
            links = [edge for edge in edges if edge["region"] == region]
            links += [{"src": name} for name in NAMES if {region} < regions[name]]
            label_table = pa.Table.from_pylist(labels, LABELS)
            reached += advance_searches(
                (pa.scalar(region),), label_table, make_arrow_table(LINK_TYPES, links)
            ).to_pylist()
        goal_labels += [label for label in reached if label["at_goal"]]
        processed += [{**label, "is_new": False} for label in frontier]
        frontier = [
            {**label, "region": next_region, "is_new": True}
            for label in reached
            if label["at_border"]
            for next_region in regions[label["junction"]] - {label["region"]}
        ]
    return goal_labels


@pytest.mark.parametrize("mode", ["forwards", "backwards", "costs only"])
def test_searches_match_brute_force_shortest_paths(mode):
    rng = random.Random(mode)
    for _ in range(200):
        max_region = rng.randrange(4)
        edges = [
            dict(
                src=a,
                dst=b,
                weight=rng.choice(WEIGHTS),
                distance=1.0,
                region=rng.randint(0, max_region),
            )
            for a, b in rng.sample(
                list(itertools.combinations(NAMES, 2)), rng.randint(0, 30)
            )
        ]
        origin = rng.choice(NAMES)
        goals = rng.sample(NAMES, rng.randint(1, 6))
        start = dict(
            origin=origin,
            junction=origin,
            goals=len(goals),
            budget=math.inf,
            cost=0.0,
            distance=0.0,
        )
        start.update(
            backwards=mode == "backwards", path=[] if mode == "costs only" else [origin]
        )
        goal_labels, graph = find_goal_labels(edges, start, goals), Graph(NAMES, edges)
        for goal in goals:
            labels = [label for label in goal_labels if label["junction"] == goal]
            min_cost = min((label["cost"] for label in labels), default=None)
            assert min_cost == graph.costs(origin).get(goal)
            if labels and mode != "costs only":
                _, best_path = min(
                    (len(label["path"]), label["path"])
                    for label in labels
                    if label["cost"] <= min_cost + COST_TOLERANCE
                )
                assert best_path == (
                    graph.route(goal, origin)
                    if mode == "backwards"
                    else graph.route(origin, goal)
                )


def test_search_does_not_expand_every_colocated_junction():
    hubs = [f"a{n}" for n in range(10)]
    colocated = [f"b{n}" for n in range(1000)]
    edges = [
        dict(src=hub, dst=name, weight=0.0, distance=0.0)
        for hub in hubs
        for name in colocated
    ]
    search = dict(origin="b1", backwards=False, goals=1, budget=1.0)
    start = dict(
        search, junction="b1", cost=0.0, distance=0.0, path=["b1"], is_new=True
    )
    label_table = pa.Table.from_pylist([start, dict(search, junction="b9")], LABELS)
    with mock.patch.object(heapq, "heappush", wraps=heapq.heappush) as heappush_spy:
        reached = advance_searches(
            (pa.scalar(0),), label_table, make_arrow_table(LINK_TYPES, edges)
        )
    assert reached["path"].to_pylist() == [["b1", "a0", "b9"]]
    assert heappush_spy.call_count <= 2 * len(hubs)


def test_search_prunes_border_junctions_with_no_goal_within_budget():
    base_edge = dict(src="start", weight=1.0, distance=1.0, position=None, regions=None)
    links = [dict(base_edge, dst="east"), dict(base_edge, dst="west")]
    links += [
        dict(src="east", position=[1.0], regions=[0, 1]),
        dict(src="west", position=[-1.0], regions=[0, 2]),
    ]
    search = dict(
        origin="start", backwards=False, goals=1, budget=3.5, goal_box=[3.0, 3.0]
    )
    start = dict(
        search, junction="start", cost=0.0, distance=0.0, path=["start"], is_new=True
    )
    reached = advance_searches(
        (pa.scalar(0),),
        pa.Table.from_pylist([start], LABELS),
        pa.Table.from_pylist(links),
    )
    assert reached.select(["junction", "regions", "goal_box"]).to_pylist() == [
        {"junction": "east", "regions": [0, 1], "goal_box": [3.0, 3.0]}
    ]
