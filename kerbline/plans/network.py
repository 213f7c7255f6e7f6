"""Jobs that build and describe the junction graph. Jobs that read the saved graph build it first if it is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import network
from kerbline.operators.cleaning import drop_repeats
from kerbline.operators.network import EDGE_COLUMNS, LOCATION_COLUMNS
from kerbline.operators.ordering import rank_rows
from kerbline.plans import saved
from kerbline.sources.scratch import materialize, spill
from kerbline.sources.tables import read_table
from kerbline.sources.workspace import Workspace


def _rank_junction_names(graph: network.Network) -> DataFrame:
    return rank_rows(graph.nodes.select("junction"), ["junction"]).withColumnRenamed(
        "rank", "position"
    )


def located_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct events used to build the graph: those with a junction, a label and valid coordinates."""
    return network.filter_located_events(
        drop_repeats(read_table(spark, input_dir, "road_events"), *LOCATION_COLUMNS)
    )


def junction_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each junction's coordinates and closure risk from the events reported there."""
    return network.build_junction_nodes(located_events(spark, input_dir))


def nearest_junctions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each junction's ten nearest neighbours by geodesic distance, with the routing weight to each."""
    return network.find_nearest_junctions(materialize(junction_nodes(spark, input_dir)))


def match_events_to_junctions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match events that have valid coordinates but no junction to the nearest junction, with no distance limit.

    These events are excluded from all junction reports. Ties are broken by junction name in ascending order, and
    matched events never affect a junction's coordinates.
    """
    events = spill(
        drop_repeats(
            read_table(spark, input_dir, "road_events"), "id", *LOCATION_COLUMNS
        )
    )
    unmatched = events.filter(
        "junction IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    nodes = materialize(network.build_junction_nodes(events))
    return network.with_nearest_junction(
        unmatched.select("id", "latitude", "longitude"), nodes
    )


def build_junction_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weighted junction graph, publish it as the current version for routing, and return the saved edges."""
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.reusable_versions(saved.JUNCTION_NETWORK)
    graph = saved.publish_network(
        store, saved.load_distinct_events(workspace, *LOCATION_COLUMNS)
    )
    elements = graph.nodes.selectExpr("true AS is_node").union(
        graph.edges.selectExpr("false")
    )
    workspace.save_csv(
        "network_size",
        elements.selectExpr(
            "count_if(is_node) AS nodes", "count_if(NOT is_node) AS edges"
        ),
    )
    return graph.edges.select(*EDGE_COLUMNS)


def network_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the saved graph, count the junctions missing from it, and save its sorted junction names as CSV."""
    workspace = Workspace(spark, input_dir, output_dir)
    graph = saved.get_or_build_network(workspace)
    workspace.save_csv("junction_names", _rank_junction_names(graph))
    return network.summarize_network(graph, workspace.table("road_events"))


def junction_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sorted names of the saved graph's junctions, which are the ones valid in route requests."""
    return _rank_junction_names(
        saved.get_or_build_network(Workspace(spark, input_dir, output_dir))
    )


def network_components(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the junctions into connected components. No diversion route exists between different components."""
    return network.compute_component_sizes(
        saved.get_or_build_network(Workspace(spark, input_dir, output_dir))
    )
