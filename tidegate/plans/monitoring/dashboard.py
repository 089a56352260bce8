"""Time series for the overview dashboard's five panels, in one table for any charting tool."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.defaults import HOUR_MS, MINUTE_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators.letters import read_dead_letters
from tidegate.operators.offsets import get_latest_commits
from tidegate.plans.consumers.lag import main_topic_lag_by_minute
from tidegate.plans.dead_letters.monitor import compare_throughput
from tidegate.plans.dead_letters.reasons import count_reasons_by_hour
from tidegate.plans.monitoring.job_metrics import (
    summarize_checkpoint_durations,
    compute_counter_rates,
    get_latest_samples,
)
from tidegate.schemas import DEAD_LETTER_TOPIC, MAIN_TOPIC
from tidegate.sources import tables
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import resolve_output_folder


def compute_panel_points(
    messages: DataFrame, commits: DataFrame, samples: DataFrame, hour: datetime | None
) -> DataFrame:
    """Compute every panel's data points for the hour starting at `hour`.

    Only the counter and lag panels read earlier data, and they aggregate it to one row per series
    before sorting.
    """
    start = clock.timestamp_literal(hour)
    end = f"{start} + {clock.interval(HOUR_MS)}"

    def filter_to_hour(df: DataFrame, time_column: str) -> DataFrame:
        return df.where(f"{time_column} >= {start} AND {time_column} < {end}")

    def build_panel(
        name: str, df: DataFrame, series: Sql, time_column: str, value_column: str
    ) -> DataFrame:
        return filter_to_hour(df, time_column).selectExpr(
            f"'{name}' AS panel",
            f"string({series}) AS series",
            f"{time_column} AS point_time",
            f"double({value_column}) AS point_value",
        )

    hour_messages = filter_to_hour(messages, "arrived_at")
    prior_samples = get_latest_samples(samples.where(f"scraped_at < {start}"))
    rates = compute_counter_rates(
        filter_to_hour(samples, "scraped_at").unionByName(prior_samples)
    )
    throughput = rates.groupBy("minute_start").agg(
        *aliased_columns(per_second="sum(per_second)")
    )
    prior_minute = F.expr(f"{start} - {clock.interval(MINUTE_MS)}")
    prior_commits = get_latest_commits(commits.where(f"committed_at < {start}"))
    prior_commits = prior_commits.withColumn("committed_at", prior_minute)
    lag = main_topic_lag_by_minute(
        messages.withColumn("arrived_at", F.greatest("arrived_at", prior_minute)),
        filter_to_hour(commits, "committed_at").unionByName(prior_commits),
    )
    checkpoints = summarize_checkpoint_durations(filter_to_hour(samples, "scraped_at"))
    reasons = count_reasons_by_hour(
        read_dead_letters(hour_messages.where(f"topic = '{DEAD_LETTER_TOPIC}'"))
    )
    panels = [
        build_panel("throughput", throughput, "'all'", "minute_start", "per_second"),
        build_panel(
            "dlq_rate",
            compare_throughput(hour_messages),
            "'all'",
            "window_start",
            "dlq_percent",
        ),
        build_panel("consumer_lag", lag, "partition_id", "minute_start", "lag"),
        build_panel("checkpoint_ms", checkpoints, "job_id", "minute_start", "last_ms"),
        build_panel(
            "dlq_reasons", reasons, "reason_prefix", "hour_start", "per_second"
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `dashboard_series` table with panel data for the latest message's hour."""
    latest_arrival = (
        tables.read_table(spark, data_dir, MAIN_TOPIC)
        .selectExpr("max(arrived_at)")
        .first()[0]
    )
    points = compute_panel_points(
        tables.read_both_topics(spark, data_dir),
        tables.offset_commits(spark, data_dir),
        tables.read_table(spark, data_dir, "metric_samples"),
        hour=latest_arrival
        and latest_arrival.replace(minute=0, second=0, microsecond=0),
    )
    return save(
        points,
        f"{resolve_output_folder(spark, 'dashboard_refresh', output)}/dashboard_series",
    )
