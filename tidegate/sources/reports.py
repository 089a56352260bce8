"""Text reports, written by Spark so that their size is not limited by a single machine."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tidegate.functions.sql_text import Sql


def new_timestamped_path(folder: str) -> str:
    """Return a unique path under `folder`, timestamped so that runs sort chronologically."""
    return f"{folder}/{datetime.now(UTC):%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_report(
    df: DataFrame, text_expr: Sql, order_by: list[str], folder: str
) -> str:
    """Write `text_expr` for each row, in order, to a new timestamped subfolder; return its path."""
    path = new_timestamped_path(folder)
    df.orderBy(order_by).selectExpr(text_expr).write.text(path)
    return path
