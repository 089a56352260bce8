"""Identify late messages that a per-partition watermark, advancing in offset order, would drop."""

from pyspark.sql import DataFrame

from tidegate.defaults import WATERMARK_DELAY_MS, WINDOW_MS
from tidegate.functions.sql_text import Sql
from tidegate.operators.ordered import OFFSET_ORDER, with_running_aggregates
from tidegate.operators.windows import WINDOW_START_MS


def with_max_event_time(messages: DataFrame, **time_exprs: Sql) -> DataFrame:
    """Add the maximum event time over earlier offsets in each message's partition.

    Defaults to `newest_ms`, computed from `timestamp_ms`. Pass `name=expr` to use other timestamps.
    """
    time_exprs = time_exprs or {"newest_ms": "timestamp_ms"}
    aggregates = {name: ("max", expr) for name, expr in time_exprs.items()}
    return with_running_aggregates(messages, OFFSET_ORDER, **aggregates)


def overdue_ms(max_event_time: Sql = "newest_ms") -> Sql:
    """Return how far event time had advanced past the message's window end when it arrived."""
    return f"try_subtract({max_event_time}, {WINDOW_START_MS} + {WINDOW_MS})"


def is_dropped(
    max_event_time: Sql = "newest_ms", delay_ms: int = WATERMARK_DELAY_MS
) -> Sql:
    """Return whether the message arrived after its window closed; never null."""
    return f"coalesce({overdue_ms(max_event_time)} >= {delay_ms}, false)"
