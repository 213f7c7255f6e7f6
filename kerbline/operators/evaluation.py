"""Binary classification metrics.

Metrics are computed from *scored* rows, which have a non-null 0/1 ``label`` and a non-null ``probability``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbline.functions.expressions import flag, named, text, with_columns
from kerbline.operators.ordering import with_running_sums

# Decision rules for predicting a closure. The model's own label excludes exactly 0.5; feedback reports include it.
PROBABILITY_ABOVE_HALF = "probability > 0.5D"
PROBABILITY_AT_LEAST_HALF = "probability >= 0.5D"

# The actual and predicted label of each cell of the confusion matrix.
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}


def with_predicted_label(scored_df: DataFrame, decision_rule: str) -> DataFrame:
    """Add the 0/1 ``predicted_label`` column."""
    return with_columns(scored_df, predicted_label=flag(decision_rule))


def confusion_counts(scored_df: DataFrame, decision_rule: str) -> DataFrame:
    """Return a single row with a count for each of the ``CONFUSION_CELLS``."""
    count_exprs = {
        name: f"count_if(label = {actual} AND {flag(decision_rule)} = {predicted})"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return scored_df.agg(*named(**count_exprs))


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot a row of ``CONFUSION_CELLS`` counts into four rows of ``actual``, ``predicted`` and ``events``."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        f"stack({len(CONFUSION_CELLS)}, {stack_args}) AS (actual, predicted, events)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that evaluates to 0 when the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, accuracy, and macro and weighted averages from confusion counts."""

    def class_metrics_expr(tp: str, fp: str, fn: str) -> str:
        precision = safe_divide(tp, f"{tp} + {fp}")
        recall = safe_divide(tp, f"{tp} + {fn}")
        f1_score = safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
        return f"struct({precision} AS precision, {recall} AS recall, {f1_score} AS f1_score, {tp} + {fn} AS n)"

    class_metrics_df = counts_df.selectExpr(
        f"{class_metrics_expr('true_negatives', 'false_negatives', 'false_positives')} AS open",
        f"{class_metrics_expr('true_positives', 'false_positives', 'false_negatives')} AS closed",
        "true_negatives + true_positives AS correct",
        f"{' + '.join(CONFUSION_CELLS)} AS total",
    )
    metric_names = ("precision", "recall", "f1_score")
    rows = {
        "0": [*(f"open.{name}" for name in metric_names), "open.n"],
        "1": [*(f"closed.{name}" for name in metric_names), "closed.n"],
        "accuracy": ["NULL", "NULL", safe_divide("correct", "total"), "total"],
        "macro avg": [
            *(f"(open.{name} + closed.{name}) / 2" for name in metric_names),
            "total",
        ],
        "weighted avg": [
            *(
                safe_divide(f"open.{name} * open.n + closed.{name} * closed.n", "total")
                for name in metric_names
            ),
            "total",
        ],
    }
    stack_args = ", ".join(
        ", ".join([text(name), *values]) for name, values in rows.items()
    )
    return class_metrics_df.selectExpr(
        f"stack({len(rows)}, {stack_args}) AS (row_name, {', '.join(metric_names)}, support)"
    )


def counts_by_threshold(scored_df: DataFrame, *group_keys: str) -> DataFrame:
    """Return class counts per group and distinct probability, with cumulative counts at or above that probability.

    Events are aggregated to one row per probability before sorting, so ties add no sorting cost.
    """
    counts_df = scored_df.groupBy(*group_keys, "probability").agg(
        *named(positives="sum(label)", negatives="sum(1 - label)")
    )
    running_sums = {
        "positives_from_here": "positives",
        "negatives_from_here": "negatives",
    }
    return with_running_sums(
        counts_df, group_keys, [desc("probability")], **running_sums
    )


def area_under_curve() -> str:
    """Return the ROC AUC aggregate over ``counts_by_threshold`` output. Ties count half; null if a class is empty."""
    concordant_pairs = "sum(negatives * (positives_from_here - positives / 2))"
    return f"try_divide({concordant_pairs}, CAST(sum(positives) AS DOUBLE) * sum(negatives))"


def quality(
    threshold_counts: DataFrame, decision_rule: str, *group_keys: str
) -> DataFrame:
    """Compute counts, means, accuracy and exact ROC AUC per group from ``counts_by_threshold`` output."""
    event_count = "sum(positives + negatives)"
    confusion_exprs = {
        name: f"coalesce(sum(IF({flag(decision_rule)} = {predicted}, {'positives' if actual else 'negatives'}, 0)), 0)"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    agg_exprs = named(
        events=f"coalesce({event_count}, 0)",
        closures="coalesce(sum(positives), 0)",
        closure_rate=f"sum(positives) / {event_count}",
        avg_predicted_probability=f"sum(probability * (positives + negatives)) / {event_count}",
        avg_prediction_error=f"sum((1 - probability) * positives + probability * negatives) / {event_count}",
        prediction_accuracy=f"sum(IF({decision_rule}, positives, negatives)) / {event_count}",
        roc_auc=area_under_curve(),
        **confusion_exprs,
    )
    return threshold_counts.groupBy(*group_keys).agg(*agg_exprs)


def roc_curve(threshold_counts: DataFrame) -> DataFrame:
    """Compute the ROC curve, starting at (0, 0), from ungrouped ``counts_by_threshold`` output.

    Intermediate points are dropped when their incoming and outgoing steps are equal.
    """
    positives, negatives = threshold_counts.selectExpr(
        "coalesce(sum(positives), 0)", "coalesce(sum(negatives), 0)"
    ).first()
    cumulative_count = "positives_from_here + negatives_from_here"
    next_steps_df = threshold_counts.selectExpr(
        f"{cumulative_count} - positives - negatives AS reached",
        "struct(positives, negatives) AS next_step",
    )
    points_df = (
        with_columns(threshold_counts, reached=cumulative_count)
        .join(next_steps_df.hint("merge"), "reached", "left")
        .filter(
            "reached = positives + negatives OR NOT struct(positives, negatives) <=> next_step"
        )
        .selectExpr("probability", "negatives_from_here", "positives_from_here")
    )
    origin_df = threshold_counts.sparkSession.sql(
        "SELECT double(NULL) AS threshold, 0L AS false_positives, 0L AS true_positives"
    )
    return with_columns(
        origin_df.union(points_df),
        fpr=f"try_divide(false_positives, {negatives}L)",
        tpr=f"try_divide(true_positives, {positives}L)",
    )
