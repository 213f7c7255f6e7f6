"""Ranks and running totals that avoid moving a whole table or group into a single partition.

Rows are range-partitioned, each partition is processed independently, and its results are offset by the totals of
the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from kerbline.functions.expressions import named, quoted
from kerbline.sources.scratch import materialize_with_totals

SortOrder = Sequence[Column | str]


def add_row_numbers(
    rows: DataFrame, order_by: SortOrder, output_col: str, /, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Sort the rows and number them from 1. Also return the row count, keyed ``rows``, and any requested aggregates."""
    with_ids_df = rows.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _slot"
    )
    sorted_df, totals = materialize_with_totals(
        with_ids_df, rows="count(1)", _last_range="max(_range)", **agg_exprs
    )
    offsets = [1] * ((totals.pop("_last_range") or 0) + 1)
    if len(offsets) > 1:
        next_row_number = 1
        partition_stats_df = sorted_df.groupBy("_range").agg(
            *named(first_slot="min(_slot)", size="count(1)")
        )
        for partition_id, first_id, row_count in sorted(partition_stats_df.collect()):
            offsets[partition_id] = next_row_number - first_id
            next_row_number += row_count
    row_number_expr = f"_slot + coalesce(array({', '.join(f'{offset}L' for offset in offsets)})[_range], 0L)"
    return (
        sorted_df.selectExpr(
            *map(quoted, rows.columns), f"{row_number_expr} AS {output_col}"
        ),
        totals,
    )


def rank_rows(
    rows: DataFrame, order_by: SortOrder, limit: int | None = None
) -> DataFrame:
    """Sort the rows and add a 1-based ``rank``. With a ``limit``, each task emits at most that many rows."""
    if limit is not None:
        return (
            rows.orderBy(*order_by)
            .limit(limit)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
        )
    numbered_df, _ = add_row_numbers(rows, order_by, "_number")
    return numbered_df.selectExpr(
        *map(quoted, rows.columns), "CAST(_number AS INT) AS rank"
    )


def first_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(f"{output_col} <= {limit}")


def with_running_sums(
    rows: DataFrame, groups: Sequence[str], order_by: SortOrder, /, **value_exprs: str
) -> DataFrame:
    """Add the running sum of each expression within each group, up to and including the current row.

    ``order_by`` must be unique within a group. Only groups that span a partition boundary need an offset, so the
    broadcast offset table has at most one row per partition.
    """
    sum_exprs = {name: f"sum({expr})" for name, expr in value_exprs.items()}
    partitioned_df = rows.repartitionByRange(*groups, *order_by).selectExpr(
        "*",
        f"struct({', '.join([*groups, '0'])}) AS _group",
        "spark_partition_id() AS _range",
    )
    materialized_df, totals = materialize_with_totals(
        partitioned_df, several="max(_range) > min(_range)"
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = materialized_df.withColumns(
        {name: F.expr(expr).over(running_window) for name, expr in sum_exprs.items()}
    )
    if not totals["several"]:
        return local_sums_df.drop("_group", "_range")

    preceding_window = "OVER (PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    partition_sums_df = materialized_df.groupBy("_group", "_range").agg(
        *named(**sum_exprs)
    )
    offsets_df = partition_sums_df.selectExpr(
        "_group",
        "_range",
        f"count(1) {preceding_window} AS _earlier_ranges",
        *(f"sum({name}) {preceding_window} AS _carried_{name}" for name in sum_exprs),
    ).filter("_earlier_ranges > 0")
    return local_sums_df.join(
        broadcast(offsets_df), ["_group", "_range"], "left"
    ).selectExpr(
        *map(quoted, rows.columns),
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in sum_exprs),
    )
