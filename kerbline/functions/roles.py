"""Infer the key columns of an event table from their names.

Each role maps to the last column whose name contains one of its keywords, and one column may fill several roles.
This can produce false matches (``updated_by`` contains ``date``), so callers can override the column for any role.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from kerbline.functions.expressions import text

# Column name keywords that identify each role.
ROLE_KEYWORDS = {
    "event": ("cause", "event"),
    "zone": ("zone",),
    "junction": ("junction",),
    "road": ("closure", "road"),
    "time": ("time", "date"),
}


def _resolve_overrides(overrides: Mapping[str, str] | None) -> dict[str, str]:
    resolved_overrides = {
        role: name.strip().lower() for role, name in (overrides or {}).items()
    }
    unknown_roles = sorted(resolved_overrides.keys() - ROLE_KEYWORDS.keys())
    if unknown_roles:
        raise ValueError(
            f"Unknown roles: {', '.join(unknown_roles)}. The roles are {', '.join(ROLE_KEYWORDS)}."
        )
    return resolved_overrides


def infer_table_roles(
    columns: Sequence[str], overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each role to a column of the table, omitting roles with no match or override."""
    inferred = {
        role: name
        for name in columns
        for role, keywords in ROLE_KEYWORDS.items()
        if any(kw in name for kw in keywords)
    }
    return {**inferred, **_resolve_overrides(overrides)}


def infer_header_roles(
    header: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build an expression per role that selects its column name from a header array, or null if none matches."""
    resolved_overrides = _resolve_overrides(overrides)

    def build_predicate(role: str) -> str:
        if role in resolved_overrides:
            return f"name = {text(resolved_overrides[role])}"
        return " OR ".join(
            f"contains(name, {text(keyword)})" for keyword in ROLE_KEYWORDS[role]
        )

    return {
        role: f"try_element_at(filter({header}, name -> {build_predicate(role)}), -1)"
        for role in ROLE_KEYWORDS
    }
