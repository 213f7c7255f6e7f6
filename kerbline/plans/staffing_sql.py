"""DuckDB SQL equivalents of the jobs in ``kerbline.plans.staffing``."""

from kerbline.plans.shared_sql import lowercase_sql

ZONE_MULTIPLIERS = """
SELECT zone, printf('%.2f', 1 + count(*) FILTER (requires_road_closure)::DOUBLE / count(*))::DOUBLE AS zone_multiplier
FROM (SELECT DISTINCT * FROM road_events)
WHERE zone IS NOT NULL AND requires_road_closure IS NOT NULL
GROUP BY zone"""


def staffed_cte(source: str) -> str:
    """Build the ``staffed`` CTE, applying both staffing rules to ``source``, which needs a probability column ``p``."""
    return f"""
scaled AS (
    SELECT {source}.*, coalesce(zones.zone_multiplier, 1) AS zone_multiplier,
        printf(
            '%.2f',
            CASE {lowercase_sql("priority")} WHEN 'high' THEN 1.5 WHEN 'medium' THEN 1.2 ELSE 1 END::DOUBLE
            * CASE is_peak_hour WHEN 1 THEN 1.2 ELSE 1 END::DOUBLE
            * CASE is_weekend WHEN 1 THEN 1.1 ELSE 1 END::DOUBLE
            * CASE lower(event_type) WHEN 'planned' THEN 1.3 ELSE 1 END::DOUBLE
        )::DOUBLE AS resource_multiplier,
        1 + (p >= 0.3::DOUBLE)::INT + (p >= 0.6::DOUBLE)::INT + (p >= 0.8::DOUBLE)::INT AS step
    FROM {source} LEFT JOIN ({ZONE_MULTIPLIERS}) AS zones USING (zone)
),
staffed AS (
    SELECT *,
        ['LOW', 'MODERATE', 'HIGH', 'CRITICAL'][step] AS impact_level,
        ['GREEN', 'YELLOW', 'ORANGE', 'RED'][step] AS alert_level,
        ['NO DIVERSION REQUIRED', 'OPTIONAL DIVERSION', 'RECOMMENDED DIVERSION', 'MANDATORY DIVERSION'][step]
            AS diversion_plan,
        round_even(round_even(round_even(2 + 25 * p, 0) * resource_multiplier, 0) * zone_multiplier, 0)::INT
            AS police_required,
        round_even(round_even(round_even(1 + 12 * p, 0) * resource_multiplier, 0) * zone_multiplier, 0)::INT
            AS barricades_required,
        floor(20 + p * 50)::INT AS quick_police,
        quick_police // 2 AS quick_barricades,
        ['LOW IMPACT', 'HIGH IMPACT', 'CRITICAL IMPACT'][1 + (p >= 0.5)::INT + (p >= 0.75)::INT] AS impact_band
    FROM scaled
)"""


STAFFED_REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT *, CASE WHEN closure_probability BETWEEN 0 AND 1 THEN closure_probability END AS p
    FROM staffing_requests
), {staffed_cte("requests")}"""

RECOMMENDED_RESOURCES = f"""
WITH {STAFFED_REQUESTS_CTE}
SELECT staffing_id, round_even(p * 100 * 100, 0) / 100 AS closure_probability, impact_level, alert_level,
    resource_multiplier, zone_multiplier, police_required, barricades_required, diversion_plan
FROM staffed"""

QUICK_STAFFING = f"""
WITH {STAFFED_REQUESTS_CTE}
SELECT staffing_id, quick_police AS police_required, quick_barricades AS barricades_required, impact_band,
    printf('%.2f%%', p * 100) AS probability_text
FROM staffed"""

DEMAND_BY_ZONE_DAY = f"""
WITH {STAFFED_REQUESTS_CTE},
usable AS (
    SELECT *, needed_at::DATE AS needed_date, hour(needed_at)::INT AS hour,
        sum(police_required) OVER (PARTITION BY zone, date_trunc('hour', needed_at)) AS hour_police
    FROM staffed
    WHERE zone IS NOT NULL AND needed_at IS NOT NULL AND p IS NOT NULL
)
SELECT zone, needed_date, count(*) AS requests, count(*) FILTER (alert_level = 'RED') AS red_alerts,
    sum(police_required)::BIGINT AS police, sum(barricades_required)::BIGINT AS barricades,
    first(hour ORDER BY hour_police DESC, hour) AS busiest_hour, max(hour_police)::BIGINT AS busiest_hour_police
FROM usable
GROUP BY zone, needed_date"""

RULE_COMPARISON = f"""
WITH {STAFFED_REQUESTS_CTE}
SELECT impact_level, impact_band, count(*) AS requests,
    sum(police_required)::BIGINT AS full_police, sum(staffed.quick_police)::BIGINT AS quick_police,
    sum(barricades_required)::BIGINT AS full_barricades, sum(staffed.quick_barricades)::BIGINT AS quick_barricades,
    count(*) FILTER (police_required > staffed.quick_police) AS full_needs_more
FROM staffed
WHERE p IS NOT NULL
GROUP BY impact_level, impact_band"""
