"""Near-real-time alerts when the reject rate of incoming messages exceeds a threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import CRITICAL_RATE, MINUTE_MS, WARNING_RATE, WINDOW_MS
from tidegate.functions.clock import format_duration
from tidegate.functions.columns import aliased_columns
from tidegate.operators.alerts import severity_level
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.streaming.runtime import (
    await_queries,
    build_idempotent_writer,
    read_validated_stream,
    start_query,
)


def sliding_reject_rates(
    validated_df: DataFrame, threshold: float = WARNING_RATE
) -> DataFrame:
    """Compute the reject rate over five-minute arrival-time windows that slide every minute."""
    window = F.window(
        "arrived_at", format_duration(WINDOW_MS), format_duration(MINUTE_MS)
    )
    return (
        validated_df.groupBy(window)
        .agg(*aliased_columns(messages="count(*)", rejected="count_if(NOT passed)"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "messages",
            "rejected",
            "rejected / messages AS reject_rate",
            f"{severity_level('rejected / messages', threshold, CRITICAL_RATE)} AS severity",
            "date(window.start) AS alert_date",
        )
    )


def start_rate_alerts(
    validated_df: DataFrame,
    output: str,
    threshold: float = WARNING_RATE,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that upserts one row into `rate_alerts` per window above the threshold.

    The row is deleted if the rate no longer exceeds the threshold. There is no watermark, so
    messages may arrive in any order. State grows by two counters per minute.
    """
    rates = sliding_reject_rates(validated_df, threshold)
    table = SnapshotTable.like(rates, f"{output}/rate_alerts", ["alert_date"])

    def upsert_alerts(updates_df: DataFrame, batch: BatchId) -> None:
        table.upsert(
            updates_df,
            ["window_start", "alert_date"],
            batch,
            f"reject_rate > {threshold}D",
        )

    writer = build_idempotent_writer(rates, table, upsert_alerts, "update")
    return start_query(
        table.spark, writer, f"{output}/checkpoints/rate_alerts", interval_seconds
    )


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = WARNING_RATE,
) -> DataFrame:
    """Stream the topic, compute sliding-window reject rates and return the active alerts."""
    output = resolve_output_folder(spark, "stream_reject_rate_alerts", output)
    await_queries(
        start_rate_alerts(
            read_validated_stream(spark, data_dir, in_steps=True), output, threshold
        )
    )
    return SnapshotTable(spark, f"{output}/rate_alerts").read().drop("alert_date")
