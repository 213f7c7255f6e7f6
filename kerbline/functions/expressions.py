"""SQL expression helpers: identifier quoting, safe literals and common expression builders."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal, hex-encoding values with special characters to bypass SQL unescaping and substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if re.fullmatch(r"[\w ,./#<>%-]*", value) and "__THIS__" not in value:
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals."""
    return ", ".join(map(text, values))


def double(value: float | None) -> str:
    """Build a double literal. A bare ``1.1`` would be parsed as a decimal and round differently."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def has_word(value: str, word: str, whole: bool = False) -> str:
    """Check case-insensitively whether a value contains an English word, or equals it if ``whole`` is set.

    Avoids ``lower``, whose first call in a JVM spends seconds building Unicode tables that these words don't need.
    """
    pattern = rf"\A{re.escape(word)}\z" if whole else re.escape(word)
    return f"CAST({value} AS STRING) RLIKE r'(?i){pattern}'"


def case_when(cases: Mapping[str, object], otherwise: object = "NULL") -> str:
    """Build a ``CASE WHEN`` expression that returns the result of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def let(bindings: Mapping[str, str], result: str) -> str:
    """Bind named values for use in ``result``. Each is evaluated once and can reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def named(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``agg`` and ``observe``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection, preserving the existing column order."""
    projection = {name: quoted(name) for name in rows.columns}
    projection.update(
        {
            name: f"{expression} AS {quoted(name)}"
            for name, expression in expressions.items()
        }
    )
    return rows.selectExpr(*projection.values())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def unpivot(
    values: Mapping[str, str], name: str = "column_name", value: str = "value"
) -> str:
    """Build a ``stack`` expression that expands each row into one (name, value) row per entry of ``values``."""
    pairs = ", ".join(
        f"{text(label)}, {expression}" for label, expression in values.items()
    )
    return f"stack({len(values)}, {pairs}) AS ({name}, {value})"
