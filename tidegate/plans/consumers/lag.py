"""Offset ranges and consumer group lag for each topic partition."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import CONSUMER_GROUP, MINUTE_MS
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literal
from tidegate.operators import offsets
from tidegate.operators.offsets import (
    EXPLODE_TOPICS,
    PARTITION_KEY,
    CONSUMER_PARTITION_KEY,
)
from tidegate.operators.ordered import OFFSET_ORDER
from tidegate.schemas import MAIN_TOPIC
from tidegate.sources import tables


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Compute each partition's offset range, offset gaps, size and load relative to the topic mean.

    Gaps are detected first within blocks of offsets and then between blocks, so no task has to
    sort an entire topic partition.
    """
    partition_by = ", ".join(PARTITION_KEY)
    previous_offset = (
        f"lag(msg_offset) OVER (PARTITION BY {partition_by}, block ORDER BY msg_offset)"
    )
    block_stats = (
        messages.selectExpr(
            *PARTITION_KEY,
            "msg_offset",
            f"{OFFSET_ORDER.block} AS block",
            "coalesce(octet_length(payload), 0) AS bytes",
        )
        .selectExpr("*", f"coalesce(msg_offset - {previous_offset} - 1, 0) AS hole")
        .groupBy(*PARTITION_KEY, "block")
        .agg(
            *aliased_columns(
                low="min(msg_offset)",
                high="max(msg_offset) + 1",
                held="count(*)",
                bytes="sum(bytes)",
                inner_holes="count_if(hole > 0)",
                largest_inner="max(hole)",
            )
        )
    )
    previous_high_offset = (
        f"lag(high) OVER (PARTITION BY {partition_by} ORDER BY block)"
    )
    return (
        block_stats.selectExpr("*", f"low - {previous_high_offset} AS hole_before")
        .groupBy(*PARTITION_KEY)
        .agg(
            *aliased_columns(
                low_offset="min(low)",
                high_offset="max(high)",
                messages="sum(held)",
                missing_offsets="max(high) - min(low) - sum(held)",
                holes="sum(inner_holes) + count_if(hole_before > 0)",
                largest_hole="greatest(max(largest_inner), max(hole_before))",
                payload_bytes="sum(bytes)",
            )
        )
        .selectExpr(
            "*", "messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio"
        )
    )


def topic_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range, gaps, size and relative load of each partition in both topics."""
    return describe_partitions(tables.read_both_topics(spark, data_dir))


def compute_all_group_lags(
    messages: DataFrame, commits: DataFrame, pipeline_group: str = CONSUMER_GROUP
) -> DataFrame:
    """Compute each consumer group's lag on every partition, including ones it never consumed.

    `pipeline_group` is always included, even if it has no commits.
    """
    pipeline_group_df = commits.sparkSession.range(1).selectExpr(
        f"{quote_literal(pipeline_group)} AS consumer_group"
    )
    group_topics = (
        commits.select("consumer_group")
        .union(pipeline_group_df)
        .distinct()
        .selectExpr("*", EXPLODE_TOPICS)
    )
    return (
        group_topics.join(offsets.get_offset_bounds(messages), "topic")
        .join(offsets.get_latest_commits(commits), list(CONSUMER_PARTITION_KEY), "left")
        .selectExpr("*", f"{offsets.LAG} AS lag")
        .selectExpr(
            "*", "sum(lag) OVER (PARTITION BY consumer_group, topic) AS topic_lag"
        )
    )


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition and per topic."""
    commits = tables.offset_commits(spark, data_dir)
    return compute_all_group_lags(tables.read_both_topics(spark, data_dir), commits)


def main_topic_lag_by_minute(
    messages: DataFrame, commits: DataFrame, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Compute a group's lag per main topic partition at the end of each minute with traffic."""
    main_messages = messages.where(f"topic = '{MAIN_TOPIC}'")
    return offsets.compute_lag_over_time(
        main_messages, commits, group, MINUTE_MS
    ).selectExpr(
        "partition_id",
        "period AS minute_start",
        "high_offset",
        "committed_offset",
        "lag",
    )


def consumer_lag_series(
    spark: SparkSession, data_dir: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Return a per-minute time series of the streaming job's lag on each input partition."""
    commits = tables.offset_commits(spark, data_dir)
    return main_topic_lag_by_minute(
        tables.read_both_topics(spark, data_dir), commits, group
    )
