"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int) -> str:
    """Format a constant as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, which evaluates to null when the column is null."""
    return f"({column} IN ({comma_separated(map(literal, values))}))"


def case_when(column: str, cases: Mapping[str | int, str | int]) -> str:
    """Build a CASE expression that maps column values to the expressions in `cases`. Unmapped values yield null."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {column} {branches} END"


def matches(column: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return rf"({column} RLIKE r'\A(?:{pattern})\z')"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within the expression `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
