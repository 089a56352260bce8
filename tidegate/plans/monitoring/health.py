"""Daily per-table health report: job status, consumer lag, row count and data freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import CONSUMER_GROUP, HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql, quote_literal
from tidegate.operators import offsets
from tidegate.operators.job_state import get_latest_polls
from tidegate.plans.monitoring.job_metrics import (
    get_latest_metrics,
    summarize_checkpoints,
)
from tidegate.sources import tables
from tidegate.sources.lake import Lake
from tidegate.sources.reports import write_report
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import resolve_output_folder

# Report layout: section title -> {line label: SQL expression}.
_SECTIONS = {
    "Job": {
        "status": "status",
        "id": "nullif(job_id, '')",
        "records in": "format_number(records_in, 0)",
        "records out": "format_number(records_out, 0)",
        "failed checkpoints": "format_number(failed_checkpoints, 0)",
        "last checkpoint": "checkpoint_id",
        "its duration (ms)": "format_number(last_checkpoint_ms, 0)",
    },
    "Topics": {
        "page_events lag": "format_number(page_events_lag, 0)",
        "dlq_events lag": "format_number(dlq_events_lag, 0)",
    },
    "Table": {
        "rows": "format_number(row_count, 0)",
        "latest snapshot": "snapshot_id",
        "its age (hours)": "snapshot_age_hours",
    },
}


def describe_jobs(
    polls: DataFrame, samples: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return the job status, latest metrics and last completed checkpoint per polled table."""
    latest_checkpoints = summarize_checkpoints(checkpoints).selectExpr(
        "job_id", "latest_completed_id AS checkpoint_id"
    )
    jobs = get_latest_polls(polls).join(get_latest_metrics(samples), "job_id", "left")
    return jobs.join(latest_checkpoints, "job_id", "left")


def summarize_health(
    lake: Lake, jobs: DataFrame, partition_lags: DataFrame
) -> DataFrame:
    """Return one health summary row per polled or stored table. Unknown values remain null."""
    topic_lags = global_aggregate(
        partition_lags.agg(*aliased_columns(**offsets.TOPIC_LAGS)), "struct(*)"
    )
    # Round half up to hundredths of an hour. Integer arithmetic keeps boundary cases exact.
    unit_micros = HOUR_MS * 10
    age = f"(({clock.micros_between('committed_at', 'now')} + {unit_micros // 2}) div {unit_micros})"
    return (
        lake.latest_snapshots()
        .join(lake.current_row_counts(), "table_id", "left")
        .join(jobs, "table_id", "full")
        .withColumns({"now": lake.now(), "lags": topic_lags})
        .selectExpr(
            "table_id",
            "date(now) AS report_date",
            "job_id",
            "coalesce(job_status, 'no_job') AS status",
            "records_in",
            "records_out",
            "failed_checkpoints",
            "last_checkpoint_ms",
            "checkpoint_id",
            "lags.main_lag AS page_events_lag",
            "lags.dlq_lag AS dlq_events_lag",
            "coalesce(row_count, 0) AS row_count",
            "snapshot_id",
            f"{age} / 100 AS snapshot_age_hours",
        )
    )


def report_text() -> Sql:
    """Build a SQL expression that formats a summary row as text, showing nulls as n/a."""
    lines, values = ["Health of table %s on %s"], ["table_id", "report_date"]
    for section, entries in _SECTIONS.items():
        lines += [f"  {section}", *(f"    {label:<20}%s" for label in entries)]
        values += entries.values()
    format_args = ", ".join(f"coalesce(string({value}), 'n/a')" for value in values)
    template = "".join(f"{line}\n" for line in lines)
    return f"format_string({quote_literal(template)}, {format_args})"


def write_health_report(summary: DataFrame, output: str) -> DataFrame:
    """Save the summary as the `health` table and as text under `health_reports`, and return it."""
    saved = save(summary, f"{output}/health")
    write_report(saved, report_text(), ["table_id"], f"{output}/health_reports")
    return saved


def daily_health_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = CONSUMER_GROUP,
    now: datetime | None = None,
) -> DataFrame:
    """Write each table's daily summary of job status, consumer lag, row count and freshness."""
    output = resolve_output_folder(spark, "daily_health_report", output)
    job_tables = ("job_polls", "metric_samples", "job_checkpoints")
    jobs = describe_jobs(
        *(tables.read_table(spark, data_dir, name) for name in job_tables)
    )
    commits = tables.offset_commits(spark, data_dir)
    lags = offsets.compute_group_lag(
        tables.read_both_topics(spark, data_dir), commits, group
    )
    lake = Lake.in_folder(spark, data_dir, now)
    return write_health_report(summarize_health(lake, jobs, lags), output)
