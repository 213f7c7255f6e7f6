"""Split a stored table into batches for incremental processing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import double

# The column that defines each table's arrival order.
ARRIVAL_COLUMNS = {
    "road_events": "logged_at",
    "event_revisions": "revision_id",
    "closure_forecasts": "issued_at",
    "upcoming_events": "upcoming_id",
    "staffing_requests": "requested_at",
    "route_requests": "requested_at",
}


def split_by_arrival(
    df: DataFrame, table_name: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` deterministically into equal-width ranges of its arrival column. Each row is in exactly one batch."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    if num_batches == 1:
        return [df]
    column = ARRIVAL_COLUMNS[table_name]
    dtype = dict(df.dtypes)[column]
    range_expr = f"try_subtract(max({column}), min({column}))"
    bound_exprs = (
        f"string(try_cast(min({column}) + {range_expr} * {double(i / num_batches)} AS {dtype}))"
        for i in range(1, num_batches)
    )
    batches = []
    for upper_bound in df.selectExpr(*bound_exprs).first():
        exceeds_bound = (
            f"{column} > CAST('{upper_bound}' AS {dtype})" if upper_bound else "false"
        )
        batches.append(df.filter(f"{column} IS NULL OR NOT {exceeds_bound}"))
        df = df.filter(exceeds_bound)
    return [*batches, df]
