"""Feature engineering: derivation, train/test splitting, imputation and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kerbline.functions.event_time import TRAINING_PEAK_HOURS
from kerbline.functions.expressions import (
    double,
    named,
    text,
    string_literals,
    with_columns,
)
from kerbline.functions.hashing import row_hash
from kerbline.operators.cleaning import drop_repeats, with_calendar, with_flags
from kerbline.operators.estimates import prepare_sketch_input
from kerbline.operators.feedback import labelled
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import add_row_numbers, with_running_sums
from kerbline.operators.profile import value_counts
from kerbline.schema import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    existing_columns,
)
from kerbline.sources.scratch import spill_with_totals

SEED = 42
TEST_SPLIT_DIVISOR = 5

# Name prefixes for encoded features.
INDICATOR_PREFIX = "cat__"
NUMERIC_PREFIX = "num__"

FillValues = Mapping[str, str | float | None]

_IDENTITY_COLUMNS = ("id", "start_datetime", "logged_at")
_MEDIAN_ACCURACY = 2_000
_BUCKET_BITS = 10


def prepare_model_history(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw events and derive only the processed-event columns needed to build features."""
    deduplicated_df = drop_repeats(
        raw_df, *existing_columns(raw_df, [*_IDENTITY_COLUMNS, *FEATURES, LABEL])
    )
    return (
        with_calendar(deduplicated_df)
        if "start_datetime" in raw_df.columns
        else deduplicated_df
    )


def build_training_rows(history_df: DataFrame) -> DataFrame:
    """Select ``id``, the available features, ``label`` and two splitting columns from labelled processed events.

    The splitting columns are ``start_datetime`` and ``row_key``, a hash that gives a deterministic row order.
    """
    labelled_df = with_flags(labelled(history_df), TRAINING_PEAK_HOURS)
    key_expr = row_hash(
        existing_columns(labelled_df, [*_IDENTITY_COLUMNS, *FEATURES, "label"])
    )
    return labelled_df.selectExpr(
        *existing_columns(labelled_df, ["id", *FEATURES, "label", "start_datetime"]),
        f"{key_expr} AS row_key",
    )


def _test_count_exprs(row_count: str, positives: str) -> tuple[str, str]:
    """Return expressions for the positive and negative test counts, using overflow-safe integer arithmetic."""
    test_size = f"(({row_count} + {TEST_SPLIT_DIVISOR - 1}) DIV {TEST_SPLIT_DIVISOR})"
    test_positives = f"(2 * CAST({test_size} AS DECIMAL(18)) * {positives} + {row_count} - 1) DIV greatest(2 * {row_count}, 2)"
    return f"({test_positives})", f"({test_size} - {test_positives})"


def stratified_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column that assigns exactly a fifth of the rows, rounded up, to ``test``, stratified by label.

    Each class holds out the rows with the lowest seeded hashes. Rows are bucketed by the leading bits of their hash,
    and only the bucket containing the cutoff is sorted. The rest are not shuffled, so test rows stay spread across
    all partitions and scoring them uses all cores.
    """
    hash_expr = f"xxhash64({seed}L, row_key)"
    bucket = f"shiftright({hash_expr}, {64 - _BUCKET_BITS})"
    test_positives, test_negatives = _test_count_exprs(
        "count(1)", "count_if(label = 1)"
    )
    df, test_counts = spill_with_totals(
        df, positives=test_positives, negatives=test_negatives
    )
    bucket_counts = df.groupBy("label", *named(lot=bucket)).count().collect()
    positive_bucket, positive_quota = _find_cutoff_bucket(
        bucket_counts, 1, test_counts["positives"]
    )
    negative_bucket, negative_quota = _find_cutoff_bucket(
        bucket_counts, 0, test_counts["negatives"]
    )
    cutoff_bucket = f"IF(label = 1, {positive_bucket}, {negative_bucket})"
    full_buckets_df = with_columns(
        df.filter(f"{bucket} <> {cutoff_bucket}"),
        split=f"IF({bucket} < {cutoff_bucket}, 'test', 'train')",
    )

    sort_keys = [
        desc("label"),
        expr(hash_expr),
        *existing_columns(df, ["id", *FEATURES]),
    ]
    ranked_df, totals = add_row_numbers(
        df.filter(f"{bucket} = {cutoff_bucket}"),
        sort_keys,
        "_place",
        before="count_if(label = 1)",
    )
    is_test = f"_place <= IF(label = 1, {positive_quota}L, {totals['before'] + negative_quota}L)"
    return full_buckets_df.union(
        with_columns(ranked_df, split=f"IF({is_test}, 'test', 'train')").drop("_place")
    )


def _find_cutoff_bucket(
    bucket_counts: Sequence[tuple[int, int, int]], label: int, quota: int
) -> tuple[int, int]:
    """Return the bucket where a class reaches ``quota`` rows, and the number of rows to take from that bucket."""
    for bucket, size in sorted(
        (bucket, size)
        for bucket_label, bucket, size in bucket_counts
        if bucket_label == label
    ):
        if quota <= size:
            return bucket, quota
        quota -= size
    return 0, 0


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute the class counts and negative-to-positive ratio of each split that ``stratified_split`` produces."""
    test_positives, test_negatives = _test_count_exprs("total", "closures")
    splits_expr = (
        f"stack(2, 'train', total - closures - {test_negatives}, closures - {test_positives}, "
        f"'test', {test_negatives}, {test_positives}) AS (split, negatives, positives)"
    )
    counts_df = df.selectExpr(
        "count(1) AS total", "count_if(label = 1) AS closures"
    ).selectExpr(splits_expr)
    return with_columns(counts_df, ratio="try_divide(negatives, positives)")


def count_categories(df: DataFrame) -> DataFrame:
    """Return the ``value_counts`` of the categorical features."""
    columns = existing_columns(df, TEXT_FEATURES)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value string, events bigint"
        )
    return value_counts(df, columns)


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column with non-null values, averaging the middle two for an even count.

    Spark's ``median`` gathers all distinct values in one task. To avoid that, a sketch first bounds the median, values
    outside the bounds collapse into two tail buckets before the shuffle, and the rest are ranked in range partitions.
    """
    bounds = _find_median_bounds(df, columns) if columns else []
    if not bounds:
        return {}
    stack_args = ", ".join(
        f"{text(name)}, double({name}), {count}L, {double(low)}, {double(high)}"
        for name, count, low, high in bounds
    )
    values_df = df.selectExpr(
        f"stack({len(bounds)}, {stack_args}) AS (column_name, value, size, low, high)"
    )
    bucket = "CASE WHEN value < low THEN double('-inf') WHEN value > high THEN double('inf') ELSE value END"
    buckets_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("column_name", "size", *named(slot=bucket))
        .agg(*named(events="count(1)", least="min(value)", greatest="max(value)"))
    )
    cumulative_df = with_running_sums(
        buckets_df, ["column_name"], ["slot"], reached="events"
    )
    median_buckets_df = cumulative_df.filter(
        "2 * reached >= size AND 2 * (reached - events) <= size"
    )
    middle_value_expr = "IF(slot = double('-inf'), greatest, least)"
    return dict(
        median_buckets_df.groupBy("column_name")
        .agg(expr(f"avg({middle_value_expr})"))
        .collect()
    )


def _find_median_bounds(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, int, float, float]]:
    """Return each column's name, non-null count, and lower and upper median bounds, skipping all-null columns."""
    margin = 2 / _MEDIAN_ACCURACY
    percentile_args = (
        f"array({double(0.5 - margin)}, {double(0.5 + margin)}), {_MEDIAN_ACCURACY}"
    )
    agg_exprs = {
        name: f"struct(count({name}), percentile_approx(double({name}), {percentile_args}))"
        for name in columns
    }
    stats_row = prepare_sketch_input(df, *columns).agg(*named(**agg_exprs)).first()
    return [
        (name, count, *bounds)
        for name, (count, bounds) in stats_row.asDict().items()
        if count
    ]


def fill_values(df: DataFrame, category_counts: DataFrame) -> FillValues:
    """Compute each feature's imputation value: the mode if categorical (smallest on a tie), or the median if numeric."""
    modes_df = category_counts.groupBy("column_name").agg(
        expr("min_by(value, struct(-events, value))")
    )
    fills = {
        **dict(modes_df.collect()),
        **compute_exact_medians(df, existing_columns(df, NUMERIC_FEATURES)),
    }
    return {name: fills.get(name) for name in existing_columns(df, FEATURES)}


def fill_literal(name: str, fills: FillValues) -> str:
    """Return a feature's fill value as a SQL string or double literal."""
    return text(fills[name]) if name in TEXT_FEATURES else double(fills[name])


def filled(name: str, fills: FillValues) -> str:
    """Return an expression that imputes a feature's nulls. Numeric features become doubles."""
    return f"coalesce({name}, {fill_literal(name, fills)})"


def impute(events: DataFrame, fills: FillValues) -> DataFrame:
    """Replace the nulls of every feature in ``fills``."""
    return with_columns(events, **{name: filled(name, fills) for name in fills})


def indicator_name_expr(column_expr: str, value_expr: str) -> str:
    """Return an expression for the one-hot indicator name of a column value. Both arguments are SQL expressions."""
    return f"concat({text(INDICATOR_PREFIX)}, {column_expr}, '_', {value_expr})"


def numeric_feature_name(column: str) -> str:
    """Return the encoded feature name of a numeric column."""
    return NUMERIC_PREFIX + column


def vocabulary(category_counts: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Assign each encoded feature a ``feature_index``: indicators ordered by column and value, then numeric features.

    The vocabulary has a row per junction, so it stays distributed and is never collected to the driver.
    """
    indicators_df = category_counts.selectExpr(
        f"{indicator_name_expr('column_name', 'value')} AS feature",
        "column_name",
        "value",
    )
    numeric_df = category_counts.sparkSession.sql(
        f"SELECT explode(CAST(array({string_literals(numeric_columns)}) AS ARRAY<STRING>)) AS name"
    )
    entries_df = indicators_df.union(
        numeric_df.selectExpr(f"concat({text(NUMERIC_PREFIX)}, name)", "name", "NULL")
    )
    column_order = expr(
        f"array_position(array({string_literals([*TEXT_FEATURES, *NUMERIC_FEATURES])}), column_name)"
    )
    indexed_df, _ = add_row_numbers(entries_df, [column_order, "value"], "_place")
    return indexed_df.selectExpr(
        "CAST(_place - 1 AS INT) AS feature_index", "feature", "column_name", "value"
    )


def encoded_entry_exprs(
    features: Sequence[str], prefix: str = ""
) -> list[tuple[str, str]]:
    """Return one pair of encoded name and value expressions for each feature of an imputed row."""
    return [
        (
            (indicator_name_expr(text(name), prefix + name), "1D")
            if name in TEXT_FEATURES
            else (text(numeric_feature_name(name)), prefix + name)
        )
        for name in features
    ]


def build_matrix_entries(
    df: DataFrame,
    keep_columns: Sequence[str],
    entries: Sequence[tuple[str, str]],
    vocabulary_df: DataFrame,
) -> DataFrame:
    """Return one row per in-vocabulary entry, with ``keep_columns``, ``feature_index``, ``feature`` and ``value``."""
    stack_args = ", ".join(f"{name}, {value}" for name, value in entries)
    unpivoted_df = df.selectExpr(
        *keep_columns, f"stack({len(entries)}, {stack_args}) AS (feature, value)"
    )
    indexed_df = LookupTable.of_stored(
        vocabulary_df.select("feature", "feature_index")
    ).join(unpivoted_df, "feature", "inner")
    return indexed_df.select(*keep_columns, "feature_index", "feature", "value")


def find_unseen_categories(events: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Return the categorical values in ``events`` that are absent from ``known_categories``, with their row counts."""
    return count_categories(events).join(
        known_categories, ["column_name", "value"], "anti"
    )
