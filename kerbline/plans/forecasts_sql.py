"""DuckDB reference queries for ``kerbline.plans.forecasts``."""

from kerbline.plans.shared_sql import LATEST_FORECASTS_CTE, PROCESSED_CTE, SCORED_CTE
from kerbline.plans.staffing_sql import staffed_cte

# Compute ROC AUC from the positive-class ranks, using the mean rank for ties (the Mann-Whitney statistic).
_AUC_FROM_RANKS = (
    "(sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"
)


def _mean_rank_sql(partition_by: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY p) + (count(*) OVER (PARTITION BY {partition_by}, p) - 1) / 2
        AS mean_rank
    FROM (SELECT *, strftime(issued_at, '%Y-%m') AS year_month FROM scored)
)"""


ACCURACY_AND_AUC = f"""
WITH {SCORED_CTE}
SELECT count(*) AS events, count(*) FILTER (y = 1) AS closures, avg((y = predicted)::INT) AS accuracy,
    {_AUC_FROM_RANKS} AS roc_auc
FROM {_mean_rank_sql("true")}"""

EXACT_ZONE_AUC = f"""
WITH {SCORED_CTE}
SELECT zone, count(*) AS events, count(*) FILTER (y = 1) AS closures, {_AUC_FROM_RANKS} AS roc_auc
FROM {_mean_rank_sql("zone")}
WHERE zone IS NOT NULL
GROUP BY zone"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE}
SELECT actual, cells.predicted, count(y) AS events
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN scored ON y = actual AND scored.predicted = cells.predicted
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED_CTE},
counts AS (
    SELECT class, count(*) FILTER (y = class AND predicted = class) AS hits,
        count(*) FILTER (predicted = class) AS claims, count(*) FILTER (y = class) AS support
    FROM (VALUES (0), (1)) AS classes(class) LEFT JOIN scored ON true
    GROUP BY class
),
classes AS (
    SELECT *, coalesce(hits / nullif(claims, 0), 0) AS "precision", coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts
)
SELECT class::VARCHAR AS row_name, "precision", recall, f1_score, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(weight * "precision"), sum(weight * recall), sum(weight * f1_score), sum(support)::BIGINT
FROM classes"""

ROC_CURVE = f"""
WITH {SCORED_CTE},
steps AS (SELECT p, [sum(1 - y), sum(y)] AS step FROM scored GROUP BY p),
points AS (
    SELECT p AS threshold, sum(step[1]) OVER down AS false_positives, sum(step[2]) OVER down AS true_positives
    FROM steps
    WINDOW down AS (ORDER BY p DESC)
    QUALIFY lag(p) OVER down IS NULL OR lead(step) OVER down IS DISTINCT FROM step
    UNION ALL
    SELECT NULL, 0, 0
)
SELECT threshold, false_positives::BIGINT AS false_positives, true_positives::BIGINT AS true_positives,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr
FROM points"""

MONTHLY_QUALITY = f"""
WITH {SCORED_CTE}
SELECT forecaster, year_month, count(*) AS events, avg(y) AS closure_rate, avg(p) AS avg_predicted_probability,
    avg(abs(y - p)) AS avg_prediction_error, avg((y = predicted)::INT) AS prediction_accuracy,
    {_AUC_FROM_RANKS} AS roc_auc
FROM {_mean_rank_sql("forecaster, year_month")}
GROUP BY forecaster, year_month"""

ALERT_LEVEL_OUTCOMES = f"""
WITH {SCORED_CTE}
SELECT alert_level, count(y) AS events, count(*) FILTER (y = 1) AS closures, avg(y) AS closure_rate,
    avg(p) AS avg_predicted_probability,
    sum(closures) OVER (ORDER BY low DESC) / nullif(sum(closures) OVER (), 0) AS closures_caught
FROM (VALUES ('GREEN', 0, 0.3), ('YELLOW', 0.3, 0.6), ('ORANGE', 0.6, 0.8), ('RED', 0.8, 2))
    AS levels(alert_level, low, high)
LEFT JOIN scored ON p >= low::DOUBLE AND p < high::DOUBLE
GROUP BY alert_level, low"""

RETRAINING_SET = f"""
WITH {PROCESSED_CTE}, {LATEST_FORECASTS_CTE}
SELECT processed.*, coalesce(day_name IN ('Saturday', 'Sunday'), false)::INT AS is_weekend,
    coalesce(hour BETWEEN 8 AND 10 OR hour BETWEEN 17 AND 20, false)::INT AS is_peak_hour,
    p AS predicted_probability, (p >= 0.5)::INT AS predicted_label,
    (p >= 0.5) = requires_road_closure AS prediction_correct, abs(requires_road_closure::INT - p) AS prediction_error
FROM processed JOIN latest_forecasts USING (id)
WHERE requires_road_closure IS NOT NULL"""

ZONE_LEARNING_REPORT = f"""
WITH {SCORED_CTE}
SELECT zone, sum(y)::DOUBLE / count(*) AS actual_closure_rate, avg(p) AS avg_predicted_probability,
    avg((y = predicted)::INT) AS prediction_accuracy, avg(abs(y - p)) AS avg_prediction_error,
    row_number() OVER (ORDER BY actual_closure_rate DESC, zone)::INT AS rank
FROM scored
WHERE zone IS NOT NULL
GROUP BY zone"""

JUNCTION_LEARNING_REPORT = f"""
WITH {SCORED_CTE}
SELECT junction, sum(y)::DOUBLE / count(*) AS closure_rate, avg((y = predicted)::INT) AS prediction_accuracy,
    avg(abs(y - p)) AS avg_prediction_error, row_number() OVER (ORDER BY closure_rate DESC, junction)::INT AS rank
FROM scored
WHERE junction IS NOT NULL
GROUP BY junction"""

STAFFING_BACKTEST = f"""
WITH {SCORED_CTE}, {staffed_cte("scored")}
SELECT zone, count(*) AS events, sum(police_required)::BIGINT AS police,
    sum(barricades_required)::BIGINT AS barricades, sum(police_required * (1 - y))::BIGINT AS police_without_closure,
    count(*) FILTER (y = 1 AND alert_level = 'GREEN') AS missed_closures
FROM staffed
WHERE zone IS NOT NULL
GROUP BY zone"""
