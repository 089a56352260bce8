"""Format alerts and notifications with a common schema for downstream delivery tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.defaults import CRITICAL_RATE, WARNING_RATE
from tidegate.functions.clock import utc_now
from tidegate.functions.sql_text import Sql, quote_literal


def severity_level(
    value: Sql, warning: float = WARNING_RATE, critical: float = CRITICAL_RATE
) -> Sql:
    """Classify a value as green, yellow (`warning`) or red (`critical`). Thresholds are inclusive."""
    return f"""CASE WHEN {value} >= {critical}D THEN 'red'
        WHEN {value} >= {warning}D THEN 'yellow' ELSE 'green' END"""


def to_notifications(
    findings: DataFrame, source: str, severity: str, text: Sql, fields: Sequence[str]
) -> DataFrame:
    """Build one notification per finding with its timestamp, source, severity, text and fields."""
    map_entries = ", ".join(f"'{field}', string({field})" for field in fields)
    return findings.selectExpr(
        f"{utc_now()} AS raised_at",
        f"{quote_literal(source)} AS source",
        f"{quote_literal(severity)} AS severity",
        f"{text} AS text",
        f"map({map_entries}) AS fields",
    )
