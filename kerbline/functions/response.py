"""Rules that map a closure probability to severity levels, resource counts and a diversion's expected delay reduction.

There are two rule sets. The full rule accounts for the event's attributes and zone; the quick rule uses only the
probability. Both return null for a null probability, so missing data never produces a recommendation.
"""

from __future__ import annotations

from typing import NamedTuple

from kerbline.functions.expressions import double, case_when, has_word, text
from kerbline.functions.rounding import round_cents, format_short_percent


class Severity(NamedTuple):
    """Severity labels that apply at or above a closure probability threshold."""

    from_probability: float
    impact_level: str
    alert_level: str
    diversion_plan: str


class ResourceRule(NamedTuple):
    """A resource count that grows linearly with the closure probability."""

    base: int
    if_certain: int

    def at(self, probability: str) -> str:
        return f"{self.base} + {probability} * {self.if_certain}"


# Full rule: severity thresholds, resource counts and resource multipliers.
SEVERITIES = (
    Severity(0.0, "LOW", "GREEN", "NO DIVERSION REQUIRED"),
    Severity(0.3, "MODERATE", "YELLOW", "OPTIONAL DIVERSION"),
    Severity(0.6, "HIGH", "ORANGE", "RECOMMENDED DIVERSION"),
    Severity(0.8, "CRITICAL", "RED", "MANDATORY DIVERSION"),
)
DIVERSION_THRESHOLD = 0.6
POLICE = ResourceRule(2, 25)
BARRICADES = ResourceRule(1, 12)
PRIORITY_FACTORS = {"high": 1.5, "medium": 1.2}
PEAK_HOUR_FACTOR = 1.2
WEEKEND_FACTOR = 1.1
EVENT_TYPE_FACTORS = {"planned": 1.3}

# Quick rule: the minimum probability of each band, and resource counts.
IMPACT_BANDS = {"LOW IMPACT": 0.0, "HIGH IMPACT": 0.5, "CRITICAL IMPACT": 0.75}
QUICK_POLICE = ResourceRule(20, 50)
QUICK_POLICE_PER_BARRICADE = 2

# Delay reduction in percent: the full rule's coefficients and floor, then the quick rule's coefficient and cap.
DELAY_REDUCTION_PER_CLOSURE_PERCENT = 0.4
DETOUR_PENALTY_PER_KM = 0.5
MIN_DELAY_REDUCTION = 5
QUICK_DELAY_REDUCTION_PER_COST = 2
QUICK_MAX_DELAY_REDUCTION = 50


def valid_probability(value: str) -> str:
    """Return the value if it is in [0, 1], else null."""
    return f"IF({value} >= 0 AND {value} <= 1, {value}, NULL)"


def needs_diversion(probability: str) -> str:
    """Check whether the probability is valid and meets the threshold for a recommended or mandatory diversion."""
    return f"{probability} >= {double(DIVERSION_THRESHOLD)} AND {probability} <= 1"


def _step(probability: str, thresholds: dict[str, float]) -> str:
    return case_when(
        {
            f"{probability} >= {double(bound)}": text(name)
            for name, bound in reversed(thresholds.items())
        }
    )


def severity_label(probability: str, label_field: str) -> str:
    """Map a probability to its label for ``label_field``: ``impact_level``, ``alert_level`` or ``diversion_plan``."""
    return _step(
        probability,
        {
            getattr(severity, label_field): severity.from_probability
            for severity in SEVERITIES
        },
    )


def impact_band(probability: str) -> str:
    """Map a probability to its impact band under the quick rule."""
    return _step(probability, IMPACT_BANDS)


def resource_multiplier(
    priority: str, is_peak_hour: str, is_weekend: str, event_type: str
) -> str:
    """Multiply the applicable factors. Order matters because floating-point error decides how ties round."""
    factors = (
        {
            has_word(priority, name, whole=True): double(factor)
            for name, factor in PRIORITY_FACTORS.items()
        },
        {f"{is_peak_hour} = 1": double(PEAK_HOUR_FACTOR)},
        {f"{is_weekend} = 1": double(WEEKEND_FACTOR)},
        {
            has_word(event_type, name, whole=True): double(factor)
            for name, factor in EVENT_TYPE_FACTORS.items()
        },
    )
    return round_cents(" * ".join(case_when(cases, double(1)) for cases in factors))


def resource_count(rule: ResourceRule, probability: str, *multipliers: str) -> str:
    """Evaluate the resource rule and apply each multiplier in order, rounding half to even at every step."""
    count = f"rint({rule.at(probability)})"
    for multiplier in multipliers:
        count = f"rint({count} * {multiplier})"
    return f"CAST({count} AS INT)"


def quick_police(probability: str) -> str:
    """Compute the police count under the quick rule, truncated to an integer."""
    return f"CAST({QUICK_POLICE.at(probability)} AS INT)"


def quick_barricades(probability: str) -> str:
    """Compute the barricade count under the quick rule, truncated to an integer."""
    return f"CAST({quick_police(probability)} DIV {QUICK_POLICE_PER_BARRICADE} AS INT)"


def delay_reduction(probability: str, distance_km: str) -> str:
    """Estimate the delay reduction under the full rule, as a percentage string.

    The estimate increases with closure probability and decreases with detour distance.
    """
    reduction = f"{probability} * 100 * {double(DELAY_REDUCTION_PER_CLOSURE_PERCENT)} - {distance_km} * {double(DETOUR_PENALTY_PER_KM)}"
    return f"IF({reduction} < {MIN_DELAY_REDUCTION}, '{MIN_DELAY_REDUCTION}%', {format_short_percent(reduction)})"


def quick_delay_reduction(cost: str, num_junctions: str) -> str:
    """Estimate the delay reduction under the quick rule, as a percentage string.

    Takes the route's unrounded cost and its number of junctions.
    """
    reduction = round_cents(f"{cost} * {QUICK_DELAY_REDUCTION_PER_COST}")
    edge_cases = {
        f"{num_junctions} = 1": "'0%'",
        f"{reduction} >= {QUICK_MAX_DELAY_REDUCTION}": f"'{QUICK_MAX_DELAY_REDUCTION}%'",
    }
    return case_when(edge_cases, format_short_percent(reduction))
