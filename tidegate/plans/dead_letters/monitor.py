"""Monitoring of DLQ volume relative to the main topic, by consumer lag and by byte throughput."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import (
    CONSUMER_GROUP,
    CRITICAL_RATE,
    HOUR_MS,
    SECOND_MS,
    WARNING_RATE,
    WINDOW_MS,
)
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.operators import offsets
from tidegate.operators.alerts import to_notifications, severity_level
from tidegate.plans.dead_letters.reasons import count_reasons, get_latest_dead_letters
from tidegate.schemas import DEAD_LETTER_TOPIC, MAIN_TOPIC
from tidegate.sources import tables
from tidegate.sources.snapshot_table import append_to
from tidegate.sources.storage import materialize, resolve_output_folder

TOP_REASONS = 3

_LAG_SHARE = "dlq_lag / greatest(dlq_lag + main_lag, 1)"


def check_dead_letters(
    messages: DataFrame,
    commits: DataFrame,
    threshold: float = WARNING_RATE,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Return one row with the DLQ's share of a group's lag and the top recent failure reasons."""
    latest_dead_letters = get_latest_dead_letters(
        messages.where(f"topic = '{DEAD_LETTER_TOPIC}'")
    )
    # The sample has at most 200 dead letters, which bounds the size of the collect_list result.
    ranked_reasons = (
        "array_sort(collect_list(struct(-letters AS order, reason_prefix, letters)))"
    )
    format_reason = "reason -> reason.reason_prefix || '=' || reason.letters"
    top_reasons = f"array_join(transform(slice({ranked_reasons}, 1, {TOP_REASONS}), {format_reason}), ',')"
    sample_summary = global_aggregate(
        count_reasons(latest_dead_letters),
        f"struct(coalesce(sum(letters), 0) AS sample_size, {top_reasons} AS top_reasons)",
    )
    return (
        offsets.compute_group_lag(messages, commits, group)
        .agg(*aliased_columns(**offsets.TOPIC_LAGS))
        .withColumn("sample", sample_summary)
        .selectExpr(
            "dlq_lag",
            "main_lag",
            f"{_LAG_SHARE} AS dlq_rate",
            f"{threshold}D AS threshold",
            f"{_LAG_SHARE} > {threshold}D AS exceeded",
            "sample.*",
        )
    )


def alert_if_exceeded(check_result: DataFrame, output: str) -> DataFrame:
    """Materialize and return a check result, appending to `alerts` if its threshold is exceeded."""
    check_result = materialize(check_result)
    if check_result.first().exceeded:
        message_expr = """format_string(
            'Dead-letter rate %.1f%% exceeds %.1f%%; top reasons: %s',
            100 * dlq_rate, 100 * threshold, top_reasons)"""
        detail_columns = ["dlq_rate", "threshold", "top_reasons"]
        append_to(
            to_notifications(
                check_result, "dlq_monitor", "error", message_expr, detail_columns
            ),
            f"{output}/alerts",
        )
    return check_result


def dlq_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = WARNING_RATE,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Run the hourly DLQ check and append a row to `alerts` if the threshold is exceeded."""
    messages = tables.read_both_topics(spark, data_dir)
    commits = tables.offset_commits(spark, data_dir)
    output = resolve_output_folder(spark, "dlq_monitor", output)
    return alert_if_exceeded(
        check_dead_letters(messages, commits, threshold, group), output
    )


def compute_hourly_checks(
    messages: DataFrame,
    commits: DataFrame,
    threshold: float = WARNING_RATE,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Evaluate the DLQ check as of the end of each hour with traffic."""
    return (
        offsets.compute_lag_over_time(messages, commits, group, HOUR_MS)
        .groupBy(*aliased_columns(checked_at=f"period + {clock.interval(HOUR_MS)}"))
        .agg(*aliased_columns(**offsets.TOPIC_LAGS))
        .selectExpr(
            "*", f"{_LAG_SHARE} AS dlq_rate", f"{_LAG_SHARE} > {threshold}D AS exceeded"
        )
    )


def dlq_rate_by_lag_hourly(
    spark: SparkSession, data_dir: str, threshold: float = WARNING_RATE
) -> DataFrame:
    """Backfill the hourly DLQ check over the full history of both topics."""
    commits = tables.offset_commits(spark, data_dir)
    return compute_hourly_checks(
        tables.read_both_topics(spark, data_dir), commits, threshold
    )


def compare_throughput(messages: DataFrame) -> DataFrame:
    """Compute DLQ byte throughput as a percentage of the main topic's, per five-minute window."""
    throughput_exprs = {
        f"{prefix}_bytes_per_second": (
            f"coalesce(sum(bytes) FILTER (WHERE topic = '{topic}'), 0) / {WINDOW_MS // SECOND_MS}"
        )
        for prefix, topic in (("main", MAIN_TOPIC), ("dlq", DEAD_LETTER_TOPIC))
    }
    percent_expr = "100 * dlq_bytes_per_second / greatest(main_bytes_per_second, 1)"
    severity_expr = severity_level(
        "dlq_percent", 100 * WARNING_RATE, 100 * CRITICAL_RATE
    )
    return (
        messages.selectExpr("topic", "arrived_at", "octet_length(payload) AS bytes")
        .groupBy(
            *aliased_columns(window_start=clock.period_start("arrived_at", WINDOW_MS))
        )
        .agg(*aliased_columns(**throughput_exprs))
        .selectExpr("*", f"{percent_expr} AS dlq_percent")
        .selectExpr("*", f"{severity_expr} AS colour")
    )


def dlq_rate_by_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput-based DLQ rate and its severity colour for the dashboard gauge."""
    return compare_throughput(tables.read_both_topics(spark, data_dir))
