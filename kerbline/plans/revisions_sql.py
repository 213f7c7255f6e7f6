"""DuckDB SQL equivalents of the jobs in ``kerbline.plans.revisions``."""

from kerbline.plans.network_sql import edges_sql
from kerbline.plans.shared_sql import EVENTS_CTE, REVISED_CTE, RISK_SCORE_EXPR

MERGED_EVENTS = f"WITH {REVISED_CTE} SELECT * FROM revised"

JUNCTION_RISK_CHANGES = f"""
WITH {EVENTS_CTE}, {REVISED_CTE},
earlier AS (SELECT junction, count(*) AS n, {RISK_SCORE_EXPR} AS risk FROM events GROUP BY junction),
later AS (SELECT junction, count(*) AS n, {RISK_SCORE_EXPR} AS risk FROM revised GROUP BY junction)
SELECT junction, coalesce(earlier.n, 0) AS events_before, coalesce(later.n, 0) AS events_after,
    earlier.risk AS risk_before, later.risk AS risk_after
FROM earlier FULL JOIN later USING (junction)
WHERE junction IS NOT NULL"""

EDGE_CHANGES = f"""
WITH {EVENTS_CTE}, {REVISED_CTE}, earlier AS ({edges_sql("events")}), later AS ({edges_sql("revised")})
SELECT src, dst,
    CASE WHEN earlier.src IS NULL THEN 'added' WHEN later.src IS NULL THEN 'removed' ELSE 'kept' END AS status,
    earlier.weight AS weight_before, later.weight AS weight_after
FROM earlier FULL JOIN later USING (src, dst)"""
