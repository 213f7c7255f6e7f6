"""DuckDB SQL for the expected contents of the ``kerbline.plans.streams`` tables once all input is processed."""

from kerbline.plans.shared_sql import EVENTS_CTE, RISK_SCORE_EXPR, SCORED_CTE
from kerbline.plans.staffing_sql import STAFFED_REQUESTS_CTE

RISK_BY_LEVEL = f"""
WITH {EVENTS_CTE}
SELECT level, name, count(requires_road_closure) AS labelled, count(*) FILTER (requires_road_closure) AS closures,
    {RISK_SCORE_EXPR} AS risk_score
FROM (UNPIVOT events ON zone, junction INTO NAME level VALUE name)
GROUP BY level, name"""

HOURLY_ZONE_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT zone, date_trunc('hour', event_time) AS window_start, count(*) AS events,
    count(*) FILTER (requires_road_closure) AS closures
FROM timed
WHERE zone IS NOT NULL AND event_time IS NOT NULL
GROUP BY zone, window_start"""

RESOURCE_ALERTS = f"""
WITH {STAFFED_REQUESTS_CTE}
SELECT staffing_id, zone, junction, needed_at, alert_level, diversion_plan, police_required, barricades_required
FROM staffed
WHERE alert_level IN ('ORANGE', 'RED')"""

ZONE_FEEDBACK = f"""
WITH {SCORED_CTE}
SELECT zone, count(*) AS events, avg(y) AS actual_closure_rate, avg(p) AS avg_predicted_probability,
    avg((y = predicted)::INT) AS prediction_accuracy, avg(abs(y - p)) AS avg_prediction_error
FROM scored
WHERE zone IS NOT NULL
GROUP BY zone"""
