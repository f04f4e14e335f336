"""Render Python values as Spark SQL literals, for expressions built from settings, fees or models."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping


def sql_text(value: str) -> str:
    """Return an escaped string literal. Braces are escaped too, to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"


def sql_double(value: float) -> str:
    """Return a full-precision double literal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_array(expressions: Iterable[str], element_type: str) -> str:
    """Return an array of expressions, cast to ``array<element_type>`` if it is empty."""
    elements = ", ".join(expressions)
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )


def sql_doubles(values: Iterable[float]) -> str:
    """Return an array of one or more full-precision doubles. Uses a single literal for fast parsing and planning."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def sql_texts(values: Iterable[str]) -> str:
    """Return an array of string literals."""
    return sql_array(map(sql_text, values), "string")


def sql_element_at(array: str, index: int | str) -> str:
    """Return the element at a zero-based index, or null if the array or index is null.

    ``array[index]`` mishandles these nulls in ANSI mode.
    """
    return f"get({array}, {index})"


def sql_lookup(key_column: str, mapping: Mapping[str, object], result_type: str) -> str:
    """Return the expression in ``mapping`` whose key exactly matches ``key_column``, or null if none does."""
    branches = " ".join(
        f"WHEN {sql_text(key)} THEN {result}" for key, result in mapping.items()
    )
    return (
        f"CASE {key_column} {branches} END"
        if branches
        else f"CAST(NULL AS {result_type})"
    )


def sql_position(key_column: str, values: Iterable[str]) -> str:
    """Return the zero-based index of ``key_column`` in ``values``, or null if it is not found."""
    return sql_lookup(
        key_column, {value: index for index, value in enumerate(values)}, "int"
    )
