"""DuckDB SQL equivalents of the jobs in ``kerbline.plans.risk``."""

from kerbline.plans.shared_sql import EVENTS_CTE, RISK_SCORE_EXPR


def _ranked_scores_sql(level: str) -> str:
    return f"""(
    WITH {EVENTS_CTE},
    scores AS (SELECT {level}, {RISK_SCORE_EXPR} AS risk_score FROM events WHERE {level} IS NOT NULL GROUP BY {level})
    SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, {level})::INT AS rank FROM scores
)"""


ZONE_RISK_SCORES = f"SELECT zone, risk_score FROM {_ranked_scores_sql('zone')}"
JUNCTION_RISK_SCORES = f"SELECT junction, risk_score AS requires_road_closure, rank FROM {_ranked_scores_sql('junction')}"
TOP_RISK_ZONES = f"SELECT * FROM {_ranked_scores_sql('zone')} WHERE rank <= 10"
TOP_RISK_JUNCTIONS = f"SELECT * FROM {_ranked_scores_sql('junction')} WHERE rank <= 20"
