"""Rule-based impact scoring that does not require a trained model."""

from __future__ import annotations

from kerbline.functions.expressions import case_when, has_word, text

# Points for the first keyword that matches an event's cause, and for the keyword that indicates a road closure.
CAUSE_POINTS = {"rally": 5, "festival": 4, "vip": 3, "construction": 2}
ROAD_POINTS = {"yes": 5}

# Inclusive upper bound of each impact category. Higher scores fall into the top category.
CATEGORY_UPPER_BOUNDS = {"Low": 2, "Moderate": 5, "High": 8}
TOP_CATEGORY = "Critical"


def _points(value: str, keyword_points: dict[str, int]) -> str:
    return case_when(
        {
            has_word(value, keyword): points
            for keyword, points in keyword_points.items()
        },
        0,
    )


def impact_score(cause: str, road: str) -> str:
    """Score an event from 0 to 10 using keywords in its cause and road fields. Null fields contribute 0."""
    return f"{_points(cause, CAUSE_POINTS)} + {_points(road, ROAD_POINTS)}"


def impact_category(score: str) -> str:
    """Map an impact score to its category."""
    cases = {
        f"{score} <= {upper_bound}": text(name)
        for name, upper_bound in CATEGORY_UPPER_BOUNDS.items()
    }
    return case_when(cases, text(TOP_CATEGORY))
