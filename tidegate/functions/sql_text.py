"""Helpers for building expressions as SQL strings.

The parser and quality gates contain hundreds of expression nodes and are used by nearly every job.
Building them with the `Column` API adds a second of Py4J overhead per query; SQL takes one call.
"""

from collections.abc import Iterable

# A Spark SQL expression, for `F.expr`, `selectExpr` or `where`.
Sql = str


def quote_literal(value: str) -> Sql:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_literals(values: Iterable[str]) -> Sql:
    """Return comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(quote_literal(value) for value in values)


def evaluate_once(expr: Sql) -> Sql:
    """Wrap `expr` so it is evaluated exactly once per row, regardless of downstream filters.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    reparse the payload for every predicate. Generators block predicate pushdown, so a one-element
    `explode` prevents this. Use the result as a top-level column in a `select`.
    """
    return f"explode(array({expr}))"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
