"""Helpers for safely rendering identifiers, literals and arrays in Spark SQL expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

NULL_DOUBLE = "cast(NULL AS double)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, as required for feature names such as `use_-1`."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as a SQL literal that round-trips exactly. None becomes a null double."""
    if value is None:
        return NULL_DOUBLE
    if isinstance(value, str):
        # Escape '$' too, because Spark substitutes `${...}` even inside a literal.
        return (
            "'"
            + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"({int(value)})"
    if math.isfinite(value):
        return f"({float(value)!r}D)"
    return f"double('{float(value)}')"


def array_of(elements: Iterable[str], element_type: str = "double") -> str:
    """Build an array expression; `element_type` is used only when the array is empty."""
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"cast(array() AS array<{element_type}>)"
    )


def case_by_value(
    expr: str, branches: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up `expr` in `branches`, defaulting to `otherwise`."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return (
        f"(CASE {expr} {when_clauses} ELSE {otherwise} END)"
        if when_clauses
        else otherwise
    )
