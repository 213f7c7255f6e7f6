"""Wall-clock timestamp parsing and derived calendar columns, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from kerbline.functions.expressions import flag, text, string_literals

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND_DAYS = ("Saturday", "Sunday")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Rush hours. The model is trained with a morning peak that starts an hour earlier than the one used in scoring.
TRAINING_PEAK_HOURS = (7, 8, 9, 10, 17, 18, 19, 20)
SCORING_PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)

_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
)
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def parse_time(value: str, formats: Iterable[str] = ()) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS``, ignoring any offset, and fall back to the Spark datetime patterns in ``formats``.

    Unparseable values become null. The patterns are parsed as UTC, which has no DST gaps, and must not include a zone.
    """
    local_text = rf"regexp_extract(CAST({value} AS STRING), r'\A({_LOCAL_TIMESTAMP_PATTERN})(?:{_UTC_OFFSET_PATTERN})?\z', 1)"
    instants = (
        f"try_to_timestamp(concat({value}, ' Z'), {text(f'{pattern} X')})"
        for pattern in formats
    )
    fallbacks = (
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({ts}) * INTERVAL '0.000001' SECOND"
        for ts in instants
    )
    return f"coalesce({', '.join([f'try_cast({local_text} AS TIMESTAMP_NTZ)', *fallbacks])})"


def iso_weekday(timestamp: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"weekday(CAST({timestamp} AS DATE)) + 1"


def day_name(timestamp: str) -> str:
    """Return the full English name of the weekday."""
    return f"elt({iso_weekday(timestamp)}, {string_literals(DAY_NAMES)})"


def calendar_columns(timestamp: str) -> dict[str, str]:
    """Return the ``hour``, ``day_name`` and ``month`` expressions for a timestamp."""
    return {
        "hour": f"hour({timestamp})",
        "day_name": day_name(timestamp),
        "month": f"elt(month(CAST({timestamp} AS DATE)), {string_literals(MONTH_NAMES)})",
    }


def year_month(timestamp: str) -> str:
    """Format a timestamp as ``YYYY-MM``."""
    return f"substring_index(CAST(CAST({timestamp} AS DATE) AS STRING), '-', 2)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift values in the session time zone's DST gap."""
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"


def weekend_flag(weekday_name: str) -> str:
    """Return 1 if the day name exactly matches one of ``WEEKEND_DAYS``, else 0."""
    return flag(f"{weekday_name} IN ({string_literals(WEEKEND_DAYS)})")


def peak_flag(hour: str, peak_hours: Iterable[int]) -> str:
    """Return 1 if ``hour`` is in ``peak_hours``, else 0."""
    return flag(f"{hour} IN ({', '.join(map(str, peak_hours))})")
