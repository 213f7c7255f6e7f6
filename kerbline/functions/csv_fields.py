"""Parsing and validation of CSV fields with RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting and applies one schema to all files. Exports that need
record-level auditing are therefore kept as text and validated with these patterns. The quantifiers are possessive, so
matching takes linear time and constant stack space on input of any length.
"""

from __future__ import annotations

import string

from kerbline.functions.expressions import string_literals

# Strings treated as null in CSV files.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The pattern a string must match to be parsed as each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
}

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'


def _matches(value: str, pattern: str) -> str:
    return rf"({value} RLIKE r'\A(?:{pattern})\z')"


def is_complete_record(line: str) -> str:
    """Check whether the text is exactly one complete record."""
    return _matches(line, f"{_FIELD}(?:,{_FIELD})*+")


def starts_multiline_record(line: str) -> str:
    """Check whether a physical line can start a record that continues on the next line."""
    return _matches(line, f'(?:{_FIELD},)*+"{_QUOTED_CONTENT}')


def continues_multiline_record(line: str) -> str:
    """Check whether a physical line that starts inside a quoted field also ends inside one."""
    return _matches(line, f'{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*+"{_QUOTED_CONTENT})?')


def ends_multiline_record(line: str) -> str:
    """Check whether a physical line that starts inside a quoted field completes its record."""
    return _matches(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?')


def null_if_missing(value: str) -> str:
    """Convert strings in ``NULL_VALUES`` to null, leaving other values unchanged."""
    return f"IF({value} IN ({string_literals(NULL_VALUES)}), NULL, {value})"


def _parse_fields(line: str) -> str:
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD})', 1)"
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"transform({raw_fields}, field -> {unquoted})"


def parse_record(line: str) -> str:
    """Parse a correctly quoted record into an array of values, with missing values as null."""
    return f"transform({_parse_fields(line)}, field -> {null_if_missing('field')})"


def parse_header(line: str) -> str:
    """Parse a correctly quoted header into trimmed, lowercase column names.

    ASCII headers use ``translate`` to avoid the slow first call to ``lower``.
    """
    ascii_lowered = (
        f"translate({line}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    lowered = (
        f"IF(length({line}) = octet_length({line}), {ascii_lowered}, lower({line}))"
    )
    return rf"transform({_parse_fields(lowered)}, field -> regexp_replace(field, r'(?U)\A\s+|\s+\z', ''))"


def matches_type(value: str, data_type: str) -> str:
    """Check whether the trimmed string is valid for a type in ``TYPE_PATTERNS``. Null input yields null."""
    is_match = _matches(f"trim({value})", TYPE_PATTERNS[data_type])
    return (
        f"IF({is_match}, try_cast({value} AS BIGINT) IS NOT NULL, {is_match})"
        if data_type == "bigint"
        else is_match
    )


def cast_value(value: str, data_type: str) -> str:
    """Cast text to ``string`` or a type in ``TYPE_PATTERNS``, or to null if invalid. Booleans also accept 1 and 0."""
    if data_type == "string":
        return value
    is_valid = matches_type(value, data_type) + (
        f" OR trim({value}) IN ('1', '0')" if data_type == "boolean" else ""
    )
    return f"IF({is_valid}, try_cast(trim({value}) AS {data_type}), NULL)"
