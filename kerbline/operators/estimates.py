"""Approximate aggregations with known error, for tables where an exact result would need too costly a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.expressions import double, named, text, with_columns
from kerbline.operators.evaluation import area_under_curve, counts_by_threshold
from kerbline.operators.joins import LookupTable
from kerbline.sources.scratch import materialize_with_totals

MAX_SKETCHES = 10_000


def prepare_sketch_input(df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns and cap the partition count, since each partition sends a sketch to a single merge task."""
    return df.select(*columns).coalesce(MAX_SKETCHES)


def zone_overview(raw_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return exact row counts and approximate distinct id and junction counts, per zone and overall.

    HyperLogLog sketches are built per zone in one pass, then merged for the overall counts. With 14 bits, a
    sketch takes 16 KB and has a standard error of 0.8%.
    """

    def hll_sketch_expr(column: str) -> str:
        return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {sketch_bits})"

    agg_exprs = named(
        row_count="count(1)",
        ids=hll_sketch_expr("id"),
        junctions=hll_sketch_expr("junction"),
    )
    sketches_df = (
        prepare_sketch_input(raw_df, "id", "zone", "junction")
        .groupBy("zone")
        .agg(*agg_exprs)
    )
    # Referencing an aggregate prevents predicate pushdown, so both branches of the union reuse the same shuffle.
    per_zone_df = sketches_df.filter("zone IS NOT NULL OR row_count = 0").selectExpr(
        "'zone' AS level",
        "zone AS name",
        "row_count",
        "hll_sketch_estimate(ids) AS approx_event_ids",
        "hll_sketch_estimate(junctions) AS approx_junctions",
    )
    overall_df = sketches_df.selectExpr(
        "'all'",
        "'all'",
        "coalesce(sum(row_count), 0)",
        "hll_sketch_estimate(hll_union_agg(ids))",
        "hll_sketch_estimate(hll_union_agg(junctions))",
    )
    return per_zone_df.union(overall_df)


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's non-null count and approximate median, with relative rank error at most ``rank_error``."""
    accuracy = math.ceil(1 / rank_error)
    agg_exprs = ", ".join(
        f"struct({text(name)} AS column_name, count({name}) AS filled_values, "
        f"percentile_approx(CAST({name} AS DOUBLE), 0.5D, {accuracy}) AS approx_median)"
        for name in columns
    )
    return (
        prepare_sketch_input(df, *columns)
        .selectExpr(f"array({agg_exprs}) AS figures")
        .selectExpr("inline(figures)")
    )


def find_frequent_junctions(
    raw_df: DataFrame, min_support: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Return junctions whose estimated share of the rows with a non-null junction is at least ``min_support``.

    Uses a fixed-size frequent-items sketch instead of a count per junction. Count errors are less than ``max_error``
    times the number of rows.
    """
    top_k = math.ceil(1 / (min_support - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    top_k_df = prepare_sketch_input(
        raw_df.filter("junction IS NOT NULL"), "junction"
    ).selectExpr(
        f"approx_top_k(junction, {top_k}, {max_items_tracked}) AS busiest",
        "count(1) AS total_rows",
    )
    candidates_df = top_k_df.selectExpr(
        "inline(busiest) AS (junction, approx_rows)", "total_rows"
    )
    return candidates_df.filter(f"approx_rows >= {double(min_support)} * total_rows")


def roc_auc_by_group(
    scored_df: DataFrame, group_key: str, num_bins: int = 1000, max_error: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC per non-null group from a probability histogram, within ``max_error`` of the exact value.

    Only pairs in the same bin with different probabilities can be misranked, so the histogram also gives an error
    bound. Groups whose bound exceeds ``max_error`` fall back to the exact computation.
    """
    non_null_df = scored_df.filter(f"{group_key} IS NOT NULL")
    histogram_df = non_null_df.groupBy(
        group_key, *named(bin=f"floor(probability * {num_bins})")
    ).agg(
        *named(
            positives="sum(label)",
            negatives="sum(1 - label)",
            mixed="min(probability) < max(probability)",
        )
    )
    window = f"OVER (PARTITION BY {group_key} ORDER BY bin DESC)"
    cumulative_df = with_columns(
        histogram_df, positives_from_here=f"sum(positives) {window}"
    )
    pair_error_bound = "sum(IF(mixed, CAST(positives AS DOUBLE) * negatives / 2, 0))"
    agg_exprs = named(
        events="sum(positives + negatives)",
        closures="sum(positives)",
        approx_roc_auc=area_under_curve(),
        too_coarse=f"{pair_error_bound} > {double(max_error)} * sum(positives) * sum(negatives)",
    )
    estimates_df, totals = materialize_with_totals(
        cumulative_df.groupBy(group_key).agg(*agg_exprs),
        too_coarse="count_if(too_coarse)",
    )
    within_tolerance_df = estimates_df.filter("NOT too_coarse").drop("too_coarse")
    if not totals["too_coarse"]:
        return within_tolerance_df
    fallback_df = LookupTable.of(
        estimates_df.filter("too_coarse").select(group_key)
    ).join(non_null_df, group_key, "semi")
    return within_tolerance_df.union(
        counts_by_threshold(fallback_df, group_key)
        .groupBy(group_key)
        .agg(*agg_exprs[:-1])
    )
