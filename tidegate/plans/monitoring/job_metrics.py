"""Summaries of scraped metrics and checkpoint history for streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import CHECKPOINT_TIMEOUT_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literal
from tidegate.operators.ordered import (
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from tidegate.sources.tables import read_table

# Aggregate function that rolls each metric up from subtask level to job level.
METRICS = {
    "records_in": "sum",
    "records_out": "sum",
    "failed_checkpoints": "sum",
    "last_checkpoint_ms": "max",
    "input_watermark": "min",
}

# Spark treats NaN as greater than infinity, so this also excludes NaN.
_IS_FINITE = "abs(sample_value) < double('inf')"
_MINUTE = {"minute_start": clock.period_start("scraped_at", MINUTE_MS)}


def compute_counter_rates(samples: DataFrame, metric: str = "records_out") -> DataFrame:
    """Compute a counter's per-second rate by job and minute. A decrease means a reset to zero."""
    by_time = Ordering(
        ["job_id", "subtask"],
        ["scraped_at"],
        clock.period_number("scraped_at", HOUR_MS),
    )
    is_reset = "sample_value < previous.sample_value"
    increase = f"if({is_reset}, sample_value, sample_value - previous.sample_value)"
    return (
        with_previous_row(
            _select_valid_samples(samples, metric), by_time, "previous", "sample_value"
        )
        .where("previous IS NOT NULL")
        .groupBy("job_id", *aliased_columns(**_MINUTE))
        .agg(
            *aliased_columns(
                per_second=f"sum({increase}) / {MINUTE_MS // SECOND_MS}",
                resets=f"count_if({is_reset})",
            )
        )
    )


def get_latest_samples(samples: DataFrame, metric: str = "records_out") -> DataFrame:
    """Return each series' latest finite sample, the only history `compute_counter_rates` needs."""
    return (
        samples.where(f"metric_name = {quote_literal(metric)} AND {_IS_FINITE}")
        .groupBy("job_id", "metric_name", "subtask")
        .agg(
            *aliased_columns(
                scraped_at="max(scraped_at)",
                sample_value="max_by(sample_value, scraped_at)",
            )
        )
    )


def events_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output throughput in records per second, by job and minute."""
    return compute_counter_rates(read_table(spark, data_dir, "metric_samples"))


def get_latest_metrics(samples: DataFrame) -> DataFrame:
    """Aggregate each subtask's latest finite samples by job, and include the last scrape time."""
    latest_per_series = samples.groupBy("job_id", "metric_name", "subtask").agg(
        *aliased_columns(
            latest=f"max_by(sample_value, scraped_at) FILTER (WHERE {_IS_FINITE})",
            scraped_at="max(scraped_at)",
        )
    )
    metric_aggs = {
        metric: f"{agg_func}(latest) FILTER (WHERE metric_name = '{metric}')"
        for metric, agg_func in METRICS.items()
    }
    return latest_per_series.groupBy("job_id").agg(
        *aliased_columns(**metric_aggs, last_scraped_at="max(scraped_at)")
    )


def job_metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest record counts, checkpoint failures and duration, and watermark."""
    return get_latest_metrics(read_table(spark, data_dir, "metric_samples"))


def summarize_checkpoint_durations(
    samples: DataFrame, timeout_ms: int = CHECKPOINT_TIMEOUT_MS
) -> DataFrame:
    """Return the latest and maximum reported checkpoint duration per job and minute."""
    return (
        _select_valid_samples(samples, "last_checkpoint_ms")
        .groupBy("job_id", *aliased_columns(**_MINUTE))
        .agg(
            *aliased_columns(
                samples="count(*)",
                last_ms="max(struct(scraped_at, sample_value)).sample_value",
                max_ms="max(sample_value)",
                at_timeout=f"max(sample_value) >= {timeout_ms}",
            )
        )
    )


def checkpoint_duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkpoint durations per job and minute, flagging those that reached the timeout."""
    return summarize_checkpoint_durations(read_table(spark, data_dir, "metric_samples"))


def summarize_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return each job's checkpoint counts by status and its latest completed checkpoint."""
    completed_filter = "FILTER (WHERE status = 'COMPLETED')"
    return checkpoints.groupBy("job_id").agg(
        *aliased_columns(
            total="count(*)",
            completed=f"count(*) {completed_filter}",
            failed="count_if(status = 'FAILED')",
            in_progress="count_if(status = 'IN_PROGRESS')",
            latest_completed_id=f"max(checkpoint_id) {completed_filter}",
            latest_duration_ms=f"max_by(duration_ms, checkpoint_id) {completed_filter}",
            latest_size_bytes=f"max_by(state_bytes, checkpoint_id) {completed_filter}",
            mean_duration_ms=f"avg(duration_ms) {completed_filter}",
        )
    )


def find_longest_failure_streaks(checkpoints: DataFrame) -> DataFrame:
    """Return the maximum number of consecutive failed checkpoints per job.

    Each streak is keyed by the id of the preceding non-failed checkpoint.
    """
    by_id = Ordering.by_counter(["job_id"], "checkpoint_id")
    streak_key = ("max", "if(status = 'FAILED', NULL, checkpoint_id)")
    return (
        with_running_aggregates(checkpoints, by_id, run=streak_key)
        .groupBy("job_id", "run")
        .agg(*aliased_columns(failures="count_if(status = 'FAILED')"))
        .groupBy("job_id")
        .agg(*aliased_columns(longest_failure_run="max(failures)"))
    )


def checkpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's checkpoint history in one row."""
    checkpoints = read_table(spark, data_dir, "job_checkpoints")
    return summarize_checkpoints(checkpoints).join(
        find_longest_failure_streaks(checkpoints), "job_id"
    )


def _select_valid_samples(samples: DataFrame, metric: str) -> DataFrame:
    valid_samples = samples.where(
        f"metric_name = {quote_literal(metric)} AND {_IS_FINITE}"
    )
    return valid_samples.drop("metric_name").distinct()
