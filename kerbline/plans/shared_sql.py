"""DuckDB CTEs shared by the ``_sql`` modules. Each ``*_CTE`` constant holds one or more ``WITH`` clause entries."""


def lowercase_sql(column: str) -> str:
    """Return SQL that lowercases with full Unicode case mapping. DuckDB's ``lower`` drops a capital dotted I's dot."""
    return f"lower(replace({column}, chr(304), 'i' || chr(775)))"


EVENTS_CTE = r"""
events AS (SELECT DISTINCT * FROM road_events),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                start_datetime,
                '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?'
            ) AND start_datetime >= '0001'
            THEN try_cast(regexp_extract(start_datetime, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
        END AS event_time,
        hour(event_time)::INT AS hour,
        dayname(event_time) AS day_name,
        monthname(event_time) AS month,
        coalesce(isodow(event_time) >= 6, false)::INT AS is_weekend,
        coalesce(hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 20, false)::INT AS is_peak_training,
        coalesce(hour BETWEEN 8 AND 10 OR hour BETWEEN 17 AND 20, false)::INT AS is_peak_scoring
    FROM events
)"""

PROCESSED_CTE = f"""{EVENTS_CTE},
processed AS (
    SELECT id, event_type, event_cause, zone, junction, priority, latitude, longitude, requires_road_closure,
        road_blocked, event_time AS start_datetime, description, logged_at, hour, day_name, month,
        CASE WHEN cause LIKE '%rally%' THEN 5 WHEN cause LIKE '%festival%' THEN 4
            WHEN cause LIKE '%vip%' THEN 3 WHEN cause LIKE '%construction%' THEN 2 ELSE 0
        END + CASE WHEN lower(road_blocked) LIKE '%yes%' THEN 5 ELSE 0 END AS impact_score,
        CASE WHEN impact_score > 8 THEN 'Critical' WHEN impact_score > 5 THEN 'High'
            WHEN impact_score > 2 THEN 'Moderate' ELSE 'Low'
        END AS impact_category
    FROM (SELECT *, {lowercase_sql("event_cause")} AS cause FROM timed)
)"""

LATEST_FORECASTS_CTE = """
latest_forecasts AS (
    SELECT event_id AS id, probability AS p, forecaster, issued_at
    FROM closure_forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY event_id) AND probability BETWEEN 0 AND 1
)"""

SCORED_CTE = f"""{EVENTS_CTE}, {LATEST_FORECASTS_CTE},
scored AS (
    SELECT *, is_peak_scoring AS is_peak_hour, requires_road_closure::INT AS y, (p >= 0.5)::INT AS predicted
    FROM timed JOIN latest_forecasts USING (id)
    WHERE requires_road_closure IS NOT NULL
)"""

REVISED_CTE = """
latest_revisions AS (
    SELECT * FROM event_revisions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT DISTINCT *, NULL::BIGINT AS revision_id FROM road_events WHERE id NOT IN (SELECT id FROM event_revisions)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, withdrawn) FROM latest_revisions WHERE NOT withdrawn
)"""

RISK_SCORE_EXPR = (
    "round_even(count(*) FILTER (requires_road_closure)::DOUBLE / nullif(count(requires_road_closure), 0)"
    " * 100 * 100, 0) / 100"
)
