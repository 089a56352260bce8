"""Five-minute counts of events and exact distinct users, per event type and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.defaults import WATERMARK_DELAY_MS, WINDOW_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.schemas import AGGREGATE_COLUMNS

# GROUP_KEY identifies a row during aggregation; WINDOW_KEY identifies it in the stored table.
GROUP_KEY = ("window_ms", "event_type", "country_code")
WINDOW_KEY = ("window_start", "event_type", "country_code")

WINDOW_START_MS: Sql = clock.floor_to("timestamp_ms", WINDOW_MS)
EVENT_DATE: Sql = f"date({clock.from_epoch_millis('timestamp_ms')})"


def select_countable_events(
    validation_results: DataFrame, *extra_exprs: Sql
) -> DataFrame:
    """Select the grouping key, user key and `extra_exprs` from valid `records.verdicts` rows."""
    return validation_results.where("passed").selectExpr(
        f"{WINDOW_START_MS} AS window_ms",
        "event_type",
        "country_code",
        "user_key",
        *extra_exprs,
    )


def count_per_user(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by group and user. Keying by user spreads hot groups across tasks."""
    return events.groupBy(*GROUP_KEY, "user_key").agg(
        *aliased_columns(events="count(*)")
    )


def sum_user_counts(user_counts: DataFrame) -> DataFrame:
    """Roll up one row per group and user into each group's `event_count` and `unique_users`."""
    return user_counts.groupBy(*GROUP_KEY).agg(*_totals())


def count_windows(events: DataFrame) -> DataFrame:
    """Compute windowed event and distinct user counts for a batch of countable events."""
    return sum_user_counts(count_per_user(events))


def count_closed_windows(
    events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Compute streaming counts, emitting each window once, when the watermark reaches its end.

    Streaming does not support distinct aggregates, so the two batch aggregation steps run as
    chained stateful aggregations. State is one small row per open window and user, rather than a
    set of users per group.
    """
    return (
        with_event_time_window(events, delay_ms)
        .groupBy("window", "event_type", "country_code", "user_key")
        .agg(*aliased_columns(events="count(*)"))
        .groupBy("window", "event_type", "country_code")
        .agg(*_totals())
        .transform(with_window_ms)
    )


def with_event_time_window(events: DataFrame, delay_ms: int) -> DataFrame:
    """Add a watermark and an event-time `window` column.

    Spark evicts a window's state once valid events are `delay_ms` past its end.
    """
    return (
        events.selectExpr("*", "timestamp_millis(timestamp_ms) AS event_time")
        .withWatermark("event_time", clock.format_duration(delay_ms))
        .withColumn("window", F.window("event_time", clock.format_duration(WINDOW_MS)))
    )


def with_window_ms(counts: DataFrame) -> DataFrame:
    """Replace the streaming `window` struct with `window_ms`, its start in epoch milliseconds."""
    return counts.selectExpr(
        "unix_millis(window.start) AS window_ms", "* EXCEPT (window)"
    )


def with_window_times(counts: DataFrame) -> DataFrame:
    """Replace `window_ms` with `window_start`, `window_end` and `event_date` in UTC."""
    window_start = clock.from_epoch_millis("window_ms")
    return counts.selectExpr(
        f"{window_start} AS window_start",
        f"{window_start} + {clock.interval(WINDOW_MS)} AS window_end",
        "* EXCEPT (window_ms)",
        f"date({window_start}) AS event_date",
    )


def as_aggregate_rows(counts: DataFrame) -> DataFrame:
    """Convert counts to the aggregate table schema, adding a `processed_at` timestamp."""
    timestamped_df = with_window_times(counts).selectExpr(
        "*", f"{clock.utc_now()} AS processed_at"
    )
    return timestamped_df.selectExpr(*AGGREGATE_COLUMNS)


def _totals() -> list[Column]:
    return aliased_columns(event_count="sum(events)", unique_users="count(user_key)")
