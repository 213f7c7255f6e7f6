"""DuckDB reference queries for ``kerbline.plans.events``."""

from kerbline.plans.shared_sql import EVENTS_CTE, PROCESSED_CTE

PROCESSED_EVENTS = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

NULL_TOKENS = """(
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

_NULLIFIED_TEXT_COLUMNS = ", ".join(
    f"CASE WHEN {name} NOT IN {NULL_TOKENS} THEN {name} END AS {name}"
    for name in (
        "event_type",
        "event_cause",
        "zone",
        "junction",
        "priority",
        "road_blocked",
        "description",
    )
)

RELOADED_EVENTS = (
    f"WITH {PROCESSED_CTE} SELECT * REPLACE ({_NULLIFIED_TEXT_COLUMNS}) FROM processed"
)

OVERVIEW = f"""
WITH {EVENTS_CTE}
SELECT count(*) AS total_events, count(DISTINCT junction) AS junctions, count(DISTINCT zone) AS zones,
    count(*) FILTER (requires_road_closure) AS road_closures
FROM events"""

TIME_FEATURES = f"""
WITH {EVENTS_CTE}
SELECT id, start_datetime, event_time, hour, day_name, month, is_weekend, is_peak_training, is_peak_scoring
FROM timed"""
