"""Build Spark SQL literals and expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


def literal(value: str | int | float | date | None) -> str:
    """Format `value` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Check whether `column` equals any of `values`."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def case_when(
    column: str, branches: Mapping[str | int, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that selects an expression from `branches` by the value of `column`."""
    if not branches:
        return default
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {branch}" for key, branch in branches.items()
    )
    return f"CASE {column} {when_clauses} ELSE {default} END"


def translate(
    column: str,
    mapping: Mapping[str | int, str | int],
    default: str | int | None = None,
) -> str:
    """Map the value of `column` to a literal using `mapping`."""
    return case_when(
        column,
        {key: literal(value) for key, value in mapping.items()},
        literal(default),
    )


def stack(rows: Sequence[str], columns: str) -> str:
    """Build a generator that expands each input row into `rows`, each a comma-separated list of expressions."""
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
