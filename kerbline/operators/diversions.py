"""Diversion plans and derived reports. Routes start at the blocked junction, which is not removed from the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import named, with_columns
from kerbline.functions.response import (
    delay_reduction,
    quick_delay_reduction,
    valid_probability,
)
from kerbline.functions.rounding import round_cents
from kerbline.operators.joins import LookupTable
from kerbline.operators.network import Network
from kerbline.operators.shortest_paths import find_cheapest_routes
from kerbline.operators.staffing import ALERT_COLUMNS
from kerbline.schema import require_columns

ENDPOINT_COLUMNS = ["blocked_junction", "destination"]
REQUEST_COLUMNS = ("route_id", *ENDPOINT_COLUMNS, "closure_probability")
ROUTE_TYPES = {
    "route": "string",
    "distance_km": "double",
    "route_cost": "double",
    "estimated_delay_reduction": "string",
}
PLAN_COLUMNS = ("route_id", *ENDPOINT_COLUMNS, *ROUTE_TYPES)


def plan(network: Network, requests: DataFrame) -> DataFrame:
    """Add each request's route, distance, cost and delay estimate; null if an endpoint is unknown or unreachable."""
    require_columns(requests, REQUEST_COLUMNS, "planning diversions")
    routes = find_cheapest_routes(network, requests).select(
        *ENDPOINT_COLUMNS,
        "array_join(path, ' -> ') AS route",
        f"{round_cents('distance')} AS distance_km",
        f"{round_cents('cost')} AS route_cost",
    )
    reduction_expr = delay_reduction(
        valid_probability("closure_probability"), "distance_km"
    )
    return with_columns(
        routes.join(requests, ENDPOINT_COLUMNS),
        estimated_delay_reduction=reduction_expr,
    )


def summarize_routes(network: Network, requests: DataFrame) -> DataFrame:
    """Return each request's route, cost, junction count and ``quick_delay_reduction`` estimate."""
    routed_df = find_cheapest_routes(network, requests).join(requests, ENDPOINT_COLUMNS)
    return routed_df.selectExpr(
        "route_id",
        "array_join(path, ' → ') AS route",
        f"{round_cents('cost')} AS route_cost",
        "array_size(path) AS junctions_crossed",
        f"{quick_delay_reduction('cost', 'array_size(path)')} AS estimated_delay_reduction",
    )


def legs(network: Network, requests: DataFrame) -> DataFrame:
    """Return one row per edge of each request's route. Legs are computed once per distinct endpoint pair."""
    legs_df = (
        find_cheapest_routes(network, requests)
        .table.selectExpr(
            *ENDPOINT_COLUMNS, "path", "posexplode(path) AS (leg_no, to_junction)"
        )
        .filter("leg_no > 0")
        .selectExpr(
            *ENDPOINT_COLUMNS,
            "leg_no",
            "get(path, leg_no - 1) AS from_junction",
            "to_junction",
        )
    )
    keyed_df = with_columns(
        legs_df,
        src="least(from_junction, to_junction)",
        dst="greatest(from_junction, to_junction)",
    )
    edge_lookup = LookupTable.of_stored(
        network.edges.select("src", "dst", "distance", "weight")
    )
    weighted_df = edge_lookup.join(keyed_df, ["src", "dst"], "inner")
    window = f"OVER (PARTITION BY {', '.join(ENDPOINT_COLUMNS)} ORDER BY leg_no)"
    cumulative_df = with_columns(
        weighted_df.drop("src", "dst"),
        running_distance=f"sum(distance) {window}",
        running_weight=f"sum(weight) {window}",
    )
    return (
        LookupTable.of(cumulative_df)
        .join(requests.select("route_id", *ENDPOINT_COLUMNS), ENDPOINT_COLUMNS, "inner")
        .drop(*ENDPOINT_COLUMNS)
    )


def junction_load(network: Network, requests: DataFrame) -> DataFrame:
    """Count the requested routes that start at, end at and pass through each junction."""
    request_counts = requests.groupBy(*ENDPOINT_COLUMNS).agg(
        *named(requests="count(1)")
    )
    routed_df = find_cheapest_routes(network, requests).join(
        request_counts, ENDPOINT_COLUMNS, "inner"
    )
    visits_df = routed_df.selectExpr(
        "posexplode(path) AS (place, junction)",
        "size(path) - 1 AS last_place",
        "requests",
    )
    zero_counts = network.nodes.selectExpr("0", "junction", "0", "0L")
    agg_exprs = named(
        routes_starting="sum(IF(place = 0, requests, 0))",
        routes_ending="sum(IF(place = last_place, requests, 0))",
        routes_through="sum(IF(place > 0 AND place < last_place, requests, 0))",
    )
    return visits_df.union(zero_counts).groupBy("junction").agg(*agg_exprs)


def build_response_plans(
    alerts: DataFrame, network: Network, requests: DataFrame
) -> DataFrame:
    """Join each diversion alert to its cheapest requested route, if any. Requests without an alert are not routed."""
    alert_lookup = LookupTable.of(alerts.select("staffing_id", *ALERT_COLUMNS))
    plans_df = plan(
        network,
        alert_lookup.select("staffing_id").join(requests, "staffing_id", "semi"),
    )
    route_columns = ["route_id", *ROUTE_TYPES]
    cheapest_expr = f"min_by(struct({', '.join(route_columns)}), IF(route IS NULL, NULL, struct(route_cost, route_id)))"
    best_routes_df = plans_df.groupBy("staffing_id").agg(
        *named(routes_requested="count(1)", best=cheapest_expr)
    )
    return alert_lookup.table.join(best_routes_df, "staffing_id", "left").selectExpr(
        "staffing_id",
        *ALERT_COLUMNS,
        "coalesce(routes_requested, 0) AS routes_requested",
        *(f"best.{name}" for name in route_columns),
    )
