"""Flag a table's most recent day or hour for time-based holdout splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.defaults import HOUR_MS
from tidegate.functions.clock import period_start
from tidegate.functions.columns import global_aggregate


def with_last_day_flag(events: DataFrame) -> DataFrame:
    """Add `is_last_day`: whether the event was ingested on the same UTC day as the latest one."""
    last_day = global_aggregate(events, "date(max(ingested_at))")
    return events.withColumn("is_last_day", F.expr("date(ingested_at)") == last_day)


def with_last_hour_flag(messages: DataFrame) -> DataFrame:
    """Add `is_last_hour`: whether the message arrived in the same UTC hour as the latest one."""
    hours = messages.selectExpr(f"{period_start('arrived_at', HOUR_MS)} AS hour")
    return messages.withColumn(
        "is_last_hour", F.col("arrived_at") >= global_aggregate(hours, "max(hour)")
    )
