"""Jobs that compute routes over the saved junction graph. Each builds the graph first if it does not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kerbline.functions.expressions import text
from kerbline.operators import diversions
from kerbline.operators.shortest_paths import compute_single_source_costs
from kerbline.operators.staffing import build_diversion_alerts
from kerbline.plans import saved
from kerbline.sources.workspace import Workspace


def plan_diversions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and save the lowest-cost route for every request, with its length, cost and estimated delay reduction.

    Requests with unknown or disconnected endpoints are kept, with null results.
    """
    work = Workspace(spark, input_dir, output_dir)
    plans = diversions.plan(
        saved.get_or_build_network(work), work.table("route_requests")
    )
    return work.save_table("diversion_plans", plans.select(*diversions.PLAN_COLUMNS))


def route_summaries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's route, cost, junctions crossed and quick-rule delay estimate."""
    work = Workspace(spark, input_dir, output_dir)
    return diversions.summarize_routes(
        saved.get_or_build_network(work), work.table("route_requests")
    )


def route_legs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split every diversion route into legs, with per-leg and cumulative distance and cost."""
    work = Workspace(spark, input_dir, output_dir)
    return diversions.legs(
        saved.get_or_build_network(work), work.table("route_requests")
    )


def diversion_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the planned diversions through each junction to identify bottlenecks for rerouted traffic."""
    work = Workspace(spark, input_dir, output_dir)
    return diversions.junction_load(
        saved.get_or_build_network(work), work.table("route_requests")
    )


def response_plans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a plan (staffing, alert and lowest-cost route) for each staffing request that needs a diversion."""
    work = Workspace(spark, input_dir, output_dir)
    alerts = build_diversion_alerts(
        work.table("staffing_requests"), saved.load_zone_multipliers(work)
    )
    return diversions.build_response_plans(
        alerts, saved.get_or_build_network(work), work.table("route_requests")
    )


def costs_from_busiest_junction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute shortest-path costs from the junction with the most events to every junction, for blockage planning."""
    graph = saved.get_or_build_network(Workspace(spark, input_dir, output_dir))
    busiest = graph.nodes.orderBy(desc("events"), "junction").first()
    source = busiest and busiest.junction
    return compute_single_source_costs(graph, source).selectExpr(
        "junction", f"{text(source)} AS source", "route_cost"
    )
