"""Commit latency: the time from a message's arrival until a consumer group commits past it."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators.offsets import PARTITION_KEY, CONSUMER_PARTITION_KEY
from tidegate.operators.ordered import Ordering, with_running_aggregates
from tidegate.schemas import MAIN_TOPIC
from tidegate.sources import tables
from tidegate.sources.storage import materialize

_REPORT_KEY = ["consumer_group", "hour_start"]


def compute_message_latencies(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute `latency_ms` per message and consumer group on its topic, or null if uncommitted.

    Messages and commits are unioned and ordered by descending offset, so the earliest commit past
    a message is a running minimum. This avoids a range join between messages and later commits.
    """
    group_topics = commits.select("consumer_group", "topic").distinct()
    # Materialize so Spark has size statistics and broadcasts this table only if it is small.
    group_partitions = materialize(
        messages.select(*PARTITION_KEY).distinct().join(group_topics, "topic")
    )
    message_rows = messages.join(group_partitions, list(PARTITION_KEY)).selectExpr(
        *CONSUMER_PARTITION_KEY,
        "msg_offset AS position",
        "arrived_at",
        "true AS is_message",
    )
    commit_rows = commits.groupBy(
        *CONSUMER_PARTITION_KEY, *aliased_columns(position="committed_offset")
    ).agg(*aliased_columns(committed_at="min(committed_at)", is_message="false"))
    offset_order = Ordering.by_counter(CONSUMER_PARTITION_KEY, "position", "is_message")
    combined_df = message_rows.unionByName(commit_rows, allowMissingColumns=True)
    latency_expr = (
        f"greatest({clock.micros_between('arrived_at', 'covered_at')} div 1000, 0)"
    )
    return (
        with_running_aggregates(
            combined_df, offset_order.reversed(), covered_at=("min", "committed_at")
        )
        .where("is_message")
        .selectExpr(
            "consumer_group",
            "arrived_at",
            f"if(covered_at IS NULL, NULL, {latency_expr}) AS latency_ms",
        )
    )


def summarize_latencies(latencies: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per consumer group and hour from a cumulative histogram."""
    hour_columns = aliased_columns(hour_start=clock.period_start("arrived_at", HOUR_MS))
    histogram = materialize(
        latencies.groupBy("consumer_group", *hour_columns, "latency_ms").agg(
            *aliased_columns(n="count(*)", covered="count(latency_ms)")
        )
    )
    totals = histogram.groupBy(*_REPORT_KEY).agg(
        *aliased_columns(all_covered="sum(covered)")
    )
    latency_order = Ordering.by_counter(_REPORT_KEY, "latency_ms")
    return (
        with_running_aggregates(histogram, latency_order, quicker=("sum", "covered"))
        .join(totals, _REPORT_KEY)
        .groupBy(*_REPORT_KEY)
        .agg(
            *aliased_columns(
                messages="sum(n)",
                uncommitted="sum(n - covered)",
                p50_ms=_percentile(50),
                p95_ms=_percentile(95),
                max_ms="max(latency_ms)",
            )
        )
    )


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly commit latency statistics for each consumer group on the main topic."""
    commits = tables.offset_commits(spark, data_dir).where(f"topic = '{MAIN_TOPIC}'")
    messages = tables.read_both_topics(spark, data_dir).where(f"topic = '{MAIN_TOPIC}'")
    return summarize_latencies(compute_message_latencies(messages, commits))


def _percentile(percent: int) -> Sql:
    reaches_rank = f"100 * (coalesce(quicker, 0) + covered) >= {percent} * all_covered"
    return f"min(latency_ms) FILTER (WHERE {reaches_rank})"
