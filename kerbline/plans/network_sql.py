"""DuckDB reference queries for ``kerbline.plans.network``. They compare all pairs, so they only suit small tables."""

from kerbline.plans.shared_sql import EVENTS_CTE

_LOCATED_PREDICATE = (
    "junction IS NOT NULL AND requires_road_closure IS NOT NULL"
    " AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

# One iteration of Vincenty's inverse formula. ``turn`` is the longitude difference on the auxiliary sphere.
_GEODESIC_STEP = """
    SELECT src, dst, risk, f, u1, u2, gap,
        sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS sin_s,
        sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS cos_s,
        atan2(sin_s, cos_s) AS s,
        coalesce(cos(u1) * cos(u2) * sin(turn) / nullif(sin_s, 0), 0) AS sin_a,
        1 - sin_a ^ 2 AS cos2_a,
        coalesce(cos_s - 2 * sin(u1) * sin(u2) / nullif(cos2_a, 0), 0) AS cos_m,
        f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
        gap + (1 - c) * f * sin_a * (s + c * sin_s * (cos_m + c * cos_s * (2 * cos_m ^ 2 - 1))) AS next_turn"""

_GEODESIC_STEPS = ",\n".join(
    f"step{iteration + 1} AS ({_GEODESIC_STEP} FROM (SELECT src, dst, risk, f, u1, u2, gap, next_turn AS turn"
    f" FROM step{iteration}))"
    for iteration in range(7)
)


def _nodes_sql(events_table: str) -> str:
    return f"""
SELECT junction, count(*) AS events, avg(latitude) AS latitude, avg(longitude) AS longitude,
    avg(requires_road_closure::INT) AS risk
FROM {events_table}
WHERE {_LOCATED_PREDICATE}
GROUP BY junction"""


def _nearest(events_table: str) -> str:
    return f"""
WITH nodes AS ({_nodes_sql(events_table)}),
step0 AS (
    SELECT a.junction AS src, b.junction AS dst, b.risk, 1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(a.latitude))) AS u1, atan((1 - f) * tan(radians(b.latitude))) AS u2,
        radians(abs(b.longitude - a.longitude)) AS gap, gap AS next_turn
    FROM nodes AS a JOIN nodes AS b ON a.junction <> b.junction
),
{_GEODESIC_STEPS},
lengths AS (
    SELECT src, dst, risk, cos2_a * (1 / (1 - f) ^ 2 - 1) AS k,
        k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b,
        6378.137 * (1 - f) * (1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))) * (
            s - b * sin_s * (cos_m + b / 4 * (
                cos_s * (2 * cos_m ^ 2 - 1) - b / 6 * cos_m * (4 * sin_s ^ 2 - 3) * (4 * cos_m ^ 2 - 3)
            ))
        ) AS distance
    FROM step7
)
SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY distance, dst)::INT AS neighbour_rank, distance, risk,
    0.7 * distance + 0.3 * risk AS weight
FROM lengths
QUALIFY neighbour_rank <= 10"""


def edges_sql(events_table: str) -> str:
    """Return a query for the edges of the graph built from a table of deduplicated events."""
    return f"""
SELECT least(chooser, chosen) AS src, greatest(chooser, chosen) AS dst, weight, distance, risk
FROM ({_nearest(events_table)}) AS choices(chooser, chosen)
QUALIFY chosen = min(chosen) OVER (PARTITION BY src, dst)"""


LOCATED_EVENTS = f"WITH {EVENTS_CTE} SELECT junction, latitude, longitude, requires_road_closure FROM events WHERE {_LOCATED_PREDICATE}"
JUNCTION_NODES = f"WITH {EVENTS_CTE} {_nodes_sql('events')}"
NEAREST_JUNCTIONS = f"WITH {EVENTS_CTE} SELECT * FROM ({_nearest('events')})"
JUNCTION_EDGES = f"WITH {EVENTS_CTE} {edges_sql('events')}"

JUNCTION_NAMES = f"SELECT junction, row_number() OVER (ORDER BY junction)::INT AS position FROM ({JUNCTION_NODES})"

NETWORK_SUMMARY = f"""
WITH edges AS MATERIALIZED ({JUNCTION_EDGES}),
degrees AS (
    SELECT junction, count(src) AS degree FROM ({JUNCTION_NODES}) LEFT JOIN edges ON junction IN (src, dst) GROUP BY 1
)
SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges,
    min(degree)::INT AS min_degree, max(degree)::INT AS max_degree,
    (SELECT coalesce(sum(distance), 0) FROM edges) AS total_km,
    (SELECT count(DISTINCT junction) FROM road_events) - count(*) AS unplaced_junctions
FROM degrees"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({JUNCTION_EDGES}),
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
reached AS (
    SELECT junction, junction AS other FROM ({JUNCTION_NODES})
    UNION
    SELECT dst, other FROM reached JOIN arcs ON src = junction WHERE other < dst
)
SELECT junction, min(other) AS component, count(*) OVER (PARTITION BY min(other)) AS component_size
FROM reached
GROUP BY junction"""
