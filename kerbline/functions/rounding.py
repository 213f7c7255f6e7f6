"""Rounding and percentage formatting.

Resource counts are rounded three times in a row, so a 0.01 difference in a multiplier can change the result. Spark's
``round`` and ``bround`` use a double's shortest decimal representation and return 1.08 for 1.075, although that double
is slightly below 1.075. These functions round the exact binary value instead.
"""

from __future__ import annotations


def format_two_decimals(value: str) -> str:
    """Format a number with exactly two decimal places, rounding its exact binary value half to even."""
    return f"format_number({value}, '0.00')"


def round_cents(value: str) -> str:
    """Round to two decimal places with ``format_two_decimals`` and return a double."""
    return f"CAST({format_two_decimals(value)} AS DOUBLE)"


def to_percent(fraction: str) -> str:
    """Convert a fraction to a percentage with two decimal places, scaling first and then rounding half to even."""
    return f"rint(({fraction}) * 100 * 100) / 100"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage string such as ``80.30%``."""
    return f"concat({format_two_decimals(f'({fraction}) * 100')}, '%')"


def format_short_percent(value: str) -> str:
    """Format a percentage, dropping the second decimal if it is zero: ``29.15%``, ``5.0%``."""
    return f"concat(regexp_replace({format_two_decimals(value)}, '0$', ''), '%')"
