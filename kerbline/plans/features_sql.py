"""DuckDB reference queries for the ``kerbline.plans.features`` results not affected by randomness or tie-breaking."""

from kerbline.plans.shared_sql import EVENTS_CTE

_TEXT_COLUMNS = "event_type, event_cause, zone, junction, priority, day_name, month"
_NUMERIC_COLUMNS = "hour, latitude, longitude, is_weekend, is_peak_hour"

_HISTORY_CTE = f"""{EVENTS_CTE},
history AS (
    SELECT id, event_type, event_cause, zone, junction, priority, hour, day_name, month, latitude, longitude,
        is_weekend, is_peak_training AS is_peak_hour, requires_road_closure::INT AS label
    FROM timed
    WHERE requires_road_closure IS NOT NULL
),
categories AS (
    SELECT DISTINCT column_name, value FROM (UNPIVOT history ON {_TEXT_COLUMNS} INTO NAME column_name VALUE value)
)"""

_IMPUTED_COLUMNS = [
    *(
        f"coalesce({name}, (SELECT {name} FROM history GROUP BY 1 ORDER BY count({name}) DESC, 1 LIMIT 1)) AS {name}"
        for name in _TEXT_COLUMNS.split(", ")
    ),
    *(
        f"coalesce({name}::DOUBLE, (SELECT median({name}::DOUBLE) FROM history)) AS {name}"
        for name in _NUMERIC_COLUMNS.split(", ")
    ),
]
_IMPUTED_CTE = (
    f"filled AS (SELECT * REPLACE ({', '.join(_IMPUTED_COLUMNS)}) FROM upcoming_events)"
)

_VOCABULARY_CTE = f"""
entries AS (
    SELECT 'cat__' || column_name || '_' || value AS feature, column_name, value FROM categories
    UNION ALL
    SELECT 'num__' || name, name, NULL FROM unnest(string_split('{_NUMERIC_COLUMNS}', ', ')) AS numbers(name)
),
vocabulary AS (
    SELECT row_number() OVER (
        ORDER BY list_position(string_split('{_TEXT_COLUMNS}, {_NUMERIC_COLUMNS}', ', '), column_name), value
    )::INT - 1 AS feature_index, *
    FROM entries
)"""

TRAINING_FEATURES = f"WITH {_HISTORY_CTE} SELECT * FROM history"

CLASS_BALANCE = f"""
WITH {_HISTORY_CTE},
sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS closures, ceil(n / 5) AS tested,
        coalesce(ceil(tested * closures / nullif(n, 0) - 0.5), 0) AS tested_closures
    FROM history
),
splits AS (
    SELECT 'test' AS split, tested AS size, tested_closures AS closures FROM sizes
    UNION ALL
    SELECT 'train', n - tested, closures - tested_closures FROM sizes
)
SELECT split, (size - closures)::BIGINT AS negatives, closures::BIGINT AS positives,
    negatives / nullif(positives, 0) AS ratio
FROM splits"""

IMPUTED_UPCOMING_EVENTS = f"WITH {_HISTORY_CTE}, {_IMPUTED_CTE} SELECT * FROM filled"

VOCABULARY = f"WITH {_HISTORY_CTE}, {_VOCABULARY_CTE} SELECT * FROM vocabulary"

ENCODED_UPCOMING_EVENTS = f"""
WITH {_HISTORY_CTE}, {_IMPUTED_CTE}, {_VOCABULARY_CTE}
SELECT upcoming_id, feature_index, feature, 1::DOUBLE AS value
FROM (UNPIVOT filled ON {_TEXT_COLUMNS} INTO NAME column_name VALUE value) JOIN vocabulary USING (column_name, value)
UNION ALL
SELECT upcoming_id, feature_index, feature, number
FROM (UNPIVOT filled ON {_NUMERIC_COLUMNS} INTO NAME column_name VALUE number) JOIN vocabulary USING (column_name)
WHERE number <> 0"""

UNSEEN_CATEGORIES = f"""
WITH {_HISTORY_CTE}
SELECT column_name, value, count(*) AS upcoming_rows
FROM (UNPIVOT upcoming_events ON {_TEXT_COLUMNS} INTO NAME column_name VALUE value)
ANTI JOIN categories USING (column_name, value)
GROUP BY ALL"""
