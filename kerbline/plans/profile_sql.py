"""DuckDB SQL equivalents of the jobs in ``kerbline.plans.profile``."""

from kerbline.plans.shared_sql import EVENTS_CTE, PROCESSED_CTE

TABLE_SHAPE = f"""
WITH {EVENTS_CTE}, names AS (SELECT list(column_name) AS names FROM (DESCRIBE road_events))
SELECT (SELECT count(*) FROM road_events) AS row_count, (SELECT count(*) FROM events) AS distinct_rows,
    (SELECT count(*) FROM road_events) - (SELECT count(*) FROM events) AS repeated_rows,
    len(names)::INT AS column_count, array_to_string(names, ',') AS column_names
FROM names"""

EVENT_PREVIEW = (
    "SELECT * FROM road_events ORDER BY logged_at, COLUMNS(*) NULLS FIRST LIMIT 5"
)

MISSING_VALUES = f"""
WITH {EVENTS_CTE}, totals AS (SELECT count(*) - count(COLUMNS(*)) FROM events)
UNPIVOT totals ON COLUMNS(*) INTO NAME column_name VALUE missing_values"""

EVENTS_BY_HOUR = f"WITH {EVENTS_CTE} SELECT hour, count(*) AS events FROM timed WHERE hour IS NOT NULL GROUP BY hour"

EVENTS_BY_WEEKDAY = f"""
WITH {EVENTS_CTE}
SELECT day_no::INT AS day_no, dayname(DATE '2023-12-31' + day_no::INT) AS day_name, count(event_time) AS events
FROM range(1, 8) AS days(day_no) LEFT JOIN timed ON isodow(event_time) = day_no
GROUP BY day_no"""

CLOSURE_DISTRIBUTION = f"""
WITH {EVENTS_CTE}, roads AS (SELECT requires_road_closure::VARCHAR AS requires_road_closure, road_blocked FROM events)
SELECT column_name, value, count(*) AS events
FROM (UNPIVOT roads ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY ALL"""

CAUSE_ZONE_MATRIX = f"""
WITH {EVENTS_CTE},
commonest AS (
    SELECT event_cause FROM events WHERE event_cause IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
),
kept AS (SELECT id, event_cause, zone FROM events JOIN commonest USING (event_cause) WHERE zone IS NOT NULL),
cells AS (SELECT * FROM (SELECT DISTINCT event_cause FROM kept), (SELECT DISTINCT zone FROM kept))
SELECT event_cause, zone, count(id) AS events FROM cells LEFT JOIN kept USING (event_cause, zone) GROUP BY ALL"""

IMPACT_DISTRIBUTION = f"WITH {PROCESSED_CTE} SELECT impact_category, count(*) AS events FROM processed GROUP BY ALL"


def _ranked_counts_sql(column: str) -> str:
    return f"""
WITH {EVENTS_CTE}
SELECT {column}, count(*) AS events, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS rank
FROM events
WHERE {column} IS NOT NULL
GROUP BY {column}"""


EVENTS_BY_ZONE = _ranked_counts_sql("zone")
TOP_ZONES = f"{EVENTS_BY_ZONE} QUALIFY rank <= 15"
TOP_EVENT_CAUSES = f"{_ranked_counts_sql('event_cause')} QUALIFY rank <= 15"
TOP_JUNCTIONS = f"{_ranked_counts_sql('junction')} QUALIFY rank <= 15"

CATEGORY_DOMAINS = f"""
WITH {EVENTS_CTE},
texts AS (SELECT event_type, event_cause, zone, junction, priority, day_name, month FROM timed),
domains AS (SELECT DISTINCT * FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value))
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value)::INT AS position FROM domains"""

MEAN_LOCATION = f"WITH {EVENTS_CTE} SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM events"

RECURRING_HOTSPOTS = f"""
WITH {EVENTS_CTE}
SELECT junction, day_name, hour, count(DISTINCT event_time::DATE) AS dates, count(*) AS events,
    count(*) FILTER (requires_road_closure) AS closures,
    min(event_time)::DATE AS first_date, max(event_time)::DATE AS last_date
FROM timed
WHERE junction IS NOT NULL
GROUP BY junction, day_name, hour
HAVING dates >= 2"""
