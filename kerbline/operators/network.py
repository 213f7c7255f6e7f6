"""The k-nearest-neighbour graph of junctions, with positions derived from event coordinates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.expressions import double, case_when, named, with_columns
from kerbline.functions.geodesy import (
    cartesian_km,
    geodesic_km,
    squared_chord_upper_bound,
    z_order,
)
from kerbline.operators.components import connected_components
from kerbline.operators.joins import LookupTable
from kerbline.operators.nearest import (
    SearchSpace,
    find_candidate_pairs,
    find_probe_candidates,
)
from kerbline.operators.ordering import first_per_group, add_row_numbers
from kerbline.schema import LABEL, require_columns
from kerbline.sources.scratch import materialize

# Number of neighbours per junction, and the edge weight coefficients for distance and closure risk.
LINKS_PER_JUNCTION = 10
WEIGHT_PER_KM = 0.7
WEIGHT_PER_RISK = 0.3

# Distances within this tolerance are treated as ties.
DISTANCE_TOLERANCE_KM = 1e-9
JUNCTIONS_PER_REGION = 4_096
LOCATION_COLUMNS = ("junction", "latitude", "longitude", LABEL)
EDGE_COLUMNS = ("src", "dst", "weight", "distance", "risk")

_SAVED_SCHEMAS = {
    "nodes": (
        "junction string, events long, latitude double, longitude double, risk double, region long, component string"
    ),
    "edges": "src string, dst string, weight double, distance double, risk double, regions array<long>",
    "borders": "junction string, region long",
}


@dataclass(frozen=True)
class Network:
    """An undirected weighted graph, partitioned into regions for routing.

    A region is a Z-order range of junctions plus the edges to their nearest neighbours. This bounds its size even
    when one junction is a nearest neighbour of many others. ``borders`` lists the regions of each junction that
    belongs to more than one.
    """

    nodes: DataFrame
    edges: DataFrame
    borders: DataFrame

    def save(self, path: str) -> None:
        """Write the graph's tables to a new directory."""
        for name in _SAVED_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load a graph written by ``save``."""
        return cls(
            **{
                name: spark.read.schema(ddl).parquet(f"{path}/{name}")
                for name, ddl in _SAVED_SCHEMAS.items()
            }
        )


def filter_located_events(events_df: DataFrame) -> DataFrame:
    """Return events that have a junction name, a label and valid coordinates."""
    require_columns(events_df, LOCATION_COLUMNS, "placing junctions")
    is_valid = f"junction IS NOT NULL AND {LABEL} IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    return events_df.filter(is_valid).select(*LOCATION_COLUMNS)


def build_junction_nodes(events_df: DataFrame) -> DataFrame:
    """Aggregate valid events into one node per junction, with mean coordinates and the closure rate as ``risk``.

    Means are clamped to the observed range so that floating-point error can't separate co-located junctions.
    """
    means = {
        name: f"least(greatest(avg({name}), min({name})), max({name}))"
        for name in ("latitude", "longitude")
    }
    return (
        filter_located_events(events_df)
        .groupBy("junction")
        .agg(*named(events="count(1)", **means, risk=f"avg(int({LABEL}))"))
    )


def find_nearest_junctions(
    nodes_df: DataFrame, k: int = LINKS_PER_JUNCTION, *passthrough_cols: str
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each node ``src`` by geodesic km, breaking ties by the smaller name.

    ``nodes_df`` should be materialized. Candidates are found by Euclidean distance, and the expensive geodesic
    distance is computed only for those.
    """
    cartesian = cartesian_km("latitude", "longitude")
    points_df = with_columns(
        nodes_df.select("junction", "latitude", "longitude", "risk", *passthrough_cols),
        **cartesian,
    )
    space = SearchSpace(
        tuple(cartesian), (z_order("latitude", "longitude"), *cartesian)
    )
    candidates_df = find_candidate_pairs(
        points_df, "junction", space, k, squared_chord_upper_bound("_radius")
    ).selectExpr(
        "junction AS src",
        "other_junction AS dst",
        f"{geodesic_km('latitude', 'longitude', 'other_latitude', 'other_longitude')} AS distance",
        "other_risk AS risk",
        *passthrough_cols,
    )
    weight_expr = f"{double(WEIGHT_PER_KM)} * distance + {double(WEIGHT_PER_RISK)} * risk AS weight"
    neighbours_df = first_per_group(
        candidates_df, ["src"], ["distance", "dst"], k, "neighbour_rank"
    )
    return neighbours_df.selectExpr(
        "src",
        "dst",
        "neighbour_rank",
        "distance",
        "risk",
        weight_expr,
        *passthrough_cols,
    )


def with_nearest_junction(locations_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add the nearest ``junction`` and its ``distance`` to each row, or nulls if there is none.

    ``locations_df`` should be materialized and have valid coordinates.
    """
    cartesian = cartesian_km("latitude", "longitude")
    coord_cols = ["latitude", "longitude"]
    space = SearchSpace(tuple(cartesian), (z_order(*coord_cols), *cartesian))
    probes_df = with_columns(locations_df.select(coord_cols).distinct(), **cartesian)
    points_df = with_columns(nodes_df.select("junction", *coord_cols), **cartesian)
    bound_expr = squared_chord_upper_bound(
        f"pow(sqrt(_radius) + {double(10 * DISTANCE_TOLERANCE_KM)}, 2)"
    )
    distance_expr = geodesic_km(*coord_cols, "other_latitude", "other_longitude")
    pairs_df = find_probe_candidates(
        probes_df, points_df, "junction", space, bound_expr
    ).selectExpr(*coord_cols, "other_junction", f"{distance_expr} AS km")
    with_min_df = with_columns(
        pairs_df, least="min(km) OVER (PARTITION BY latitude, longitude)"
    )
    grouped_ties = with_min_df.filter(
        f"km <= least + {double(DISTANCE_TOLERANCE_KM)}"
    ).groupBy(coord_cols)
    nearest_df = grouped_ties.agg(
        *named(junction="min(other_junction)", distance="min_by(km, other_junction)")
    )
    return (
        LookupTable.of(nearest_df)
        .join(locations_df, coord_cols)
        .select(*locations_df.columns, "junction", "distance")
    )


def build_network(
    events_df: DataFrame,
    links_per_junction: int = LINKS_PER_JUNCTION,
    junctions_per_region: int = JUNCTIONS_PER_REGION,
) -> Network:
    """Build the junction graph from deduplicated events.

    Two junctions share one edge, with ``src < dst``, if either is among the other's nearest neighbours. The edge
    takes the neighbour's risk, or the risk of ``src`` if they are mutual neighbours.
    """
    order_by = [expr(z_order("latitude", "longitude")), "junction"]
    numbered_df, _ = add_row_numbers(
        build_junction_nodes(events_df), order_by, "region"
    )
    nodes_df = with_columns(
        numbered_df, region=f"(region - 1) DIV {junctions_per_region}"
    )
    neighbours_df = find_nearest_junctions(
        nodes_df, links_per_junction, "region"
    ).selectExpr(
        "least(src, dst) AS a",
        "greatest(src, dst) AS b",
        "src > dst AS wins",
        "weight",
        "distance",
        "risk",
        "region",
    )
    agg_exprs = {
        name: f"max_by({name}, wins)" for name in ("weight", "distance", "risk")
    }
    edges_df = materialize(
        neighbours_df.groupBy(*named(src="a", dst="b")).agg(
            *named(
                **agg_exprs, regions="array_distinct(array(min(region), max(region)))"
            )
        )
    )
    links_df = edges_df.selectExpr("src AS a", "dst AS b")
    components_df = connected_components(links_df, merge_links=True).select(
        "node AS junction", "component"
    )
    nodes_df = with_columns(
        components_df.join(nodes_df, "junction"),
        component="coalesce(component, junction)",
    )
    return Network(nodes_df, edges_df, _borders(edges_df))


def _borders(edges_df: DataFrame) -> DataFrame:
    """Return one row per ``junction`` and ``region`` for junctions whose edges span multiple regions."""
    endpoints_df = edges_df.selectExpr(
        "explode(array(src, dst)) AS junction", "regions"
    )
    junction_regions_df = endpoints_df.selectExpr(
        "junction", "explode(regions) AS region"
    )
    borders_df = (
        junction_regions_df.groupBy("junction")
        .agg(*named(regions="collect_set(region)"))
        .filter("size(regions) > 1")
    )
    return materialize(borders_df.selectExpr("junction", "explode(regions) AS region"))


def compute_component_sizes(network: Network) -> DataFrame:
    """Return each junction with its connected ``component`` and that component's junction count."""
    size_lookup = LookupTable.of(
        network.nodes.groupBy("component").agg(*named(component_size="count(1)"))
    )
    return size_lookup.join(network.nodes, "component").select(
        "junction", "component", "component_size"
    )


def summarize_network(network: Network, events_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the graph's node and edge counts, degree range and total length.

    The summary also counts the junctions in ``events_df`` that are missing from the graph.
    """
    combined_df = (
        network.edges.selectExpr(
            "stack(2, src, distance, dst, 0D) AS (junction, km)",
            "1 AS ends",
            "false AS is_node",
        )
        .union(network.nodes.selectExpr("junction", "0D", "0", "true"))
        .union(
            events_df.filter("junction IS NOT NULL").selectExpr(
                "junction", "0D", "0", "false"
            )
        )
    )
    junction_stats_df = combined_df.groupBy("junction").agg(
        *named(km="sum(km)", degree="sum(ends)", is_node="bool_or(is_node)")
    )
    return junction_stats_df.selectExpr(
        "count_if(is_node) AS nodes",
        "coalesce(sum(degree), 0) DIV 2 AS edges",
        "int(min(degree) FILTER (WHERE is_node)) AS min_degree",
        "int(max(degree) FILTER (WHERE is_node)) AS max_degree",
        "coalesce(sum(km), 0D) AS total_km",
        "count_if(NOT is_node) AS unplaced_junctions",
    )


def diff_edges(before: Network, after: Network) -> DataFrame:
    """Label each edge in either graph as ``added``, ``removed`` or ``kept``, with its weight before and after."""
    status_expr = case_when(
        {"weight_before IS NULL": "'added'", "weight_after IS NULL": "'removed'"},
        "'kept'",
    )
    before_df = before.edges.selectExpr("src", "dst", "weight AS weight_before")
    after_df = after.edges.selectExpr("src", "dst", "weight AS weight_after")
    joined_df = before_df.join(after_df, ["src", "dst"], "full")
    return joined_df.selectExpr(
        "src", "dst", f"{status_expr} AS status", "weight_before", "weight_after"
    )
