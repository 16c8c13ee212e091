"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``agg`` or ``select``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def expr_map(**expressions: str) -> dict[str, Column]:
    """Convert ``name="expression"`` pairs to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"


def evaluate_once(expression: str) -> str:
    """Wrap an expression in a single-row generator. Use at most one per projection.

    The optimizer inlines a plain expression into the filters and lambdas that reference its column,
    which repeats expensive parsing. A generator acts as an optimization barrier.
    """
    return f"explode(array({expression}))"


def double(value: float) -> str:
    """Return a SQL double literal; a bare ``1.5`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def string_array_literal(constants: Sequence[str]) -> str:
    """Return a SQL array literal of string constants."""
    return f"cast(array({', '.join(map(repr, constants))}) AS ARRAY<STRING>)"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
