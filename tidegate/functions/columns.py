"""Small general-purpose column helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.sql_text import Sql

# Salt key for merging sketches in two stages, so no single task merges a sketch from every task.
MERGE_GROUP: Sql = "spark_partition_id() % 256 AS merge_group"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def global_aggregate(df: DataFrame, agg_expr: Sql) -> Column:
    """Return an aggregate over all rows of `df` as a scalar subquery."""
    return df.selectExpr(agg_expr).scalar()


def aliased_columns(**expressions: Sql) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select`, `groupBy` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
