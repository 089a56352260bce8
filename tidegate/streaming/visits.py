"""Sessionize each user's valid events into visits that end after thirty minutes of inactivity.

Event time is bucketed into slots the length of the inactivity gap, so a user's events in one slot
belong to one session. The stream keeps one summary per user and slot. Summaries merge in any order,
so late events are never dropped, and an event that bridges a gap merges the two adjacent sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import HOUR_MS, MINUTE_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.sources.snapshot_table import SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.streaming.period_state import PeriodState
from tidegate.streaming.runtime import (
    build_foreach_batch_writer,
    await_queries,
    read_validated_stream,
    start_query,
)

INACTIVITY_GAP_MS = 30 * MINUTE_MS


def start_visits(
    validated_df: DataFrame,
    output: str,
    gap_ms: int = INACTIVITY_GAP_MS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that maintains the per-user slot summaries in `visit_slots`."""
    events = validated_df.where("passed").selectExpr(
        "user_id",
        f"{clock.floor_to('timestamp_ms', gap_ms)} AS slot_ms",
        f"slot_ms div {HOUR_MS} AS period",
        "timestamp_ms AS first_ms",
        "timestamp_ms AS last_ms",
        "1L AS event_count",
        "bigint(event_type = 'error') AS error_count",
    )
    slot_state = PeriodState(events, f"{output}/visit_slots", fold=_merge_slots)
    writer = build_foreach_batch_writer(
        events,
        lambda batch_df, batch_id: slot_state.add(_merge_slots(batch_df), batch_id),
    )
    checkpoint = f"{output}/checkpoints/visits"
    return start_query(validated_df.sparkSession, writer, checkpoint, interval_seconds)


def read_visits(
    spark: SparkSession, output: str, gap_ms: int = INACTIVITY_GAP_MS
) -> DataFrame:
    """Return all sessions so far, open or closed. Safe to call while the stream is running."""
    user_window = "OVER (PARTITION BY user_id ORDER BY slot_ms)"
    is_same_session = f"first_ms - lag(last_ms) {user_window} <= {gap_ms}"
    sessionized_df = (
        _merge_slots(SnapshotTable(spark, f"{output}/visit_slots").read())
        .selectExpr("*", f"if({is_same_session}, 0, 1) AS begins")
        .selectExpr("*", f"sum(begins) {user_window} AS visit_no")
    )
    return _merge(sessionized_df, "visit_no").selectExpr(
        "user_id",
        f"{clock.from_epoch_millis('first_ms')} AS started_at",
        f"{clock.from_epoch_millis('last_ms')} AS ended_at",
        "event_count",
        "error_count",
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_ms: int = INACTIVITY_GAP_MS,
) -> DataFrame:
    """Stream the topic into user sessions and return all of them, open or closed."""
    output = resolve_output_folder(spark, "stream_user_sessions", output)
    await_queries(
        start_visits(
            read_validated_stream(spark, data_dir, in_steps=True), output, gap_ms
        )
    )
    return read_visits(spark, output, gap_ms)


def _merge_slots(summaries: DataFrame) -> DataFrame:
    return _merge(summaries, "slot_ms", "period")


def _merge(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy("user_id", *keys).agg(
        *aliased_columns(
            first_ms="min(first_ms)",
            last_ms="max(last_ms)",
            event_count="sum(event_count)",
            error_count="sum(error_count)",
        )
    )
