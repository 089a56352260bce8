"""Entry points for running the main job as a service, and for scheduled checks and maintenance.

Each function identifies the job by its `output` folder, so they can run in separate applications.
`table` is a catalog table name or a folder path, and defaults to the job's aggregate table.
"""

import logging
import signal
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import (
    COMMIT_INTERVAL_SECONDS,
    CONSUMER_GROUP,
    HOUR_MS,
    RETENTION_DAYS,
    TARGET_FILE_BYTES,
    WARNING_RATE,
    WATERMARK_DELAY_MS,
)
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.operators import offsets
from tidegate.operators.job_state import RUNNING
from tidegate.plans.dead_letters.monitor import alert_if_exceeded, check_dead_letters
from tidegate.plans.lake.time_travel import write_time_travel_report
from tidegate.plans.monitoring.health import write_health_report
from tidegate.plans.monitoring.job_metrics import get_latest_metrics
from tidegate.plans.upkeep import nightly, own_tables
from tidegate.schemas import AGGREGATE_TABLE
from tidegate.sources.catalog_table import open_table
from tidegate.sources.literals import from_records
from tidegate.sources.snapshot_table import SnapshotTable, append_to
from tidegate.sources.storage import materialize
from tidegate.sources.tables import union_topics
from tidegate.sources.topics import EARLIEST, FileTopic, KafkaTopic, RecordFolder
from tidegate.streaming import progress
from tidegate.streaming.controller import JobController
from tidegate.streaming.quality_job import QualityJob
from tidegate.streaming.registry import JobRegistry

log = logging.getLogger(__name__)

_TABLE_STATS_SCHEMA = "row_count bigint, snapshot_id bigint, committed_at timestamp_ntz"
_MAINTENANCE_SCHEMA = (
    "table_id bigint, snapshot_id bigint, row_count bigint, committed_at timestamp_ntz, "
    "too_large boolean, stale boolean, status string"
)


def run_job(
    spark: SparkSession,
    topic: str,
    output: str,
    kafka_servers: str | None = None,
    dead_letters_to: str | None = None,
    catalog_table: str | None = None,
    table_format: str | None = None,
    start_position: str = EARLIEST,
    commit_interval_seconds: float = COMMIT_INTERVAL_SECONDS,
    delay_ms: int = WATERMARK_DELAY_MS,
    wait_seconds: float = 0,
    take_over: bool = False,
    once: bool = False,
) -> DataFrame:
    """Run the main job until stopped, unless it is already running; return its recorded state."""
    job = replace(
        _build_job(spark, topic, output, kafka_servers, dead_letters_to),
        start_position=start_position,
        watermark_delay_ms=delay_ms,
        catalog_table=catalog_table,
        table_format=table_format,
    )
    controller = JobController(job, wait_seconds, take_over)
    if once:
        controller.drain()
    else:
        with _handle_stop_signals() as stop_event:
            log.info("%s", controller.ensure_running(commit_interval_seconds))
            controller.wait(stop_event)
    return controller.registry.latest()


def job_status(spark: SparkSession, output: str) -> DataFrame:
    """Return the ID, state and latest metrics of the job that writes to `output`."""
    metrics = get_latest_metrics(
        progress.as_metric_samples(progress.read_progress_log(spark, output))
    )
    status = JobRegistry(spark, output).latest()
    return status.join(metrics.drop("failed_checkpoints"), "job_id", "left")


def job_dlq_monitor(
    spark: SparkSession,
    topic: str,
    output: str,
    kafka_servers: str | None = None,
    dead_letters_to: str | None = None,
    threshold: float = WARNING_RATE,
) -> DataFrame:
    """Run the hourly DLQ check on the main job's dead letters and committed offsets."""
    job = _build_job(spark, topic, output, kafka_servers, dead_letters_to)
    commits = job.outputs.offset_commits()
    check_result = check_dead_letters(_read_job_topics(job), commits, threshold)
    partition_count = global_aggregate(commits, "count(DISTINCT partition_id)")
    return alert_if_exceeded(
        check_result.withColumn("committed_partitions", partition_count), output
    )


def job_health(
    spark: SparkSession,
    topic: str,
    output: str,
    kafka_servers: str | None = None,
    dead_letters_to: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the main job's health report from its recorded state and metrics, across restarts.

    Values show as n/a when no job has run or the table is missing or unreadable.
    """
    job = _build_job(spark, topic, output, kafka_servers, dead_letters_to)
    lags = offsets.compute_group_lag(
        _read_job_topics(job), job.outputs.offset_commits(), CONSUMER_GROUP
    )
    completed_filter = (
        f"FILTER (WHERE stage = 'windows' AND status = '{progress.COMPLETED}')"
    )
    commit_stats_expr = f"""struct(
        count_if(status = '{progress.FAILED}') AS failed,
        max(struct(batch_id, duration_ms)) {completed_filter} AS last)"""
    sections = {
        "job": global_aggregate(
            JobRegistry(spark, output).latest(), "struct(job_id, job_state)"
        ),
        "totals": global_aggregate(
            job.outputs.totals(), "struct(sum(messages) AS n, sum(letters) AS bad)"
        ),
        "commits": global_aggregate(
            progress.read_progress_log(spark, output), commit_stats_expr
        ),
        "lags": global_aggregate(
            lags.agg(*aliased_columns(**offsets.TOPIC_LAGS)), "struct(*)"
        ),
    }
    table_stats = _get_table_stats(spark, table or f"{output}/{AGGREGATE_TABLE}")
    summary = from_records(spark, [table_stats], _TABLE_STATS_SCHEMA).withColumns(
        sections
    )
    age_hours = clock.elapsed("committed_at", clock.utc_now(), HOUR_MS)
    report = summary.selectExpr(
        "0L AS table_id",
        f"date({clock.utc_now()}) AS report_date",
        "job.job_id",
        "coalesce(job.job_state, 'no_job') AS status",
        "nvl2(job, coalesce(totals.n, 0), NULL) AS records_in",
        "nvl2(job, coalesce(totals.n - totals.bad, 0), NULL) AS records_out",
        "nvl2(job, commits.failed, NULL) AS failed_checkpoints",
        "commits.last.duration_ms AS last_checkpoint_ms",
        "commits.last.batch_id AS checkpoint_id",
        "lags.main_lag AS page_events_lag",
        "lags.dlq_lag AS dlq_events_lag",
        "row_count",
        "snapshot_id",
        f"round({age_hours}, 2) AS snapshot_age_hours",
    )
    return write_health_report(report, output)


def job_history(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame:
    """Write the time-travel report for the main job's aggregate table."""
    lake = own_tables.as_lake(_open_snapshot_table(spark, output, table))
    return write_time_travel_report(lake, output)


def job_upkeep(
    spark: SparkSession,
    output: str,
    table: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    retention_days: int = RETENTION_DAYS,
    even_if_stopped: bool = False,
) -> DataFrame:
    """Compact the main job's aggregate table, expire old snapshots and validate the result.

    Skipped when the job is not running, unless `even_if_stopped` is set. Folders left unreferenced
    by snapshot expiration are appended to the `deletion_list` table but are not deleted.
    """
    running_df = JobRegistry(spark, output).latest().where(f"job_state = '{RUNNING}'")
    if not even_if_stopped and running_df.isEmpty():
        return from_records(spark, [{"status": "skipped"}], _MAINTENANCE_SCHEMA)
    aggregate_table = _open_snapshot_table(spark, output, table)
    own_tables.compact(aggregate_table, target_bytes)
    unreferenced_folders = own_tables.expire_snapshots(
        aggregate_table, datetime.now(UTC) - timedelta(days=retention_days)
    )
    append_to(unreferenced_folders, f"{output}/deletion_list")
    # Exclude maintenance commits so that a stalled job cannot pass the freshness check.
    data_commits = aggregate_table.commits().where(
        "operation IN ('create', 'append', 'overwrite')"
    )
    table_stats = (
        aggregate_table.read()
        .selectExpr(
            "0L AS table_id",
            f"{aggregate_table.snapshot().snapshot_id}L AS snapshot_id",
            "count(*) AS row_count",
            f"{clock.utc_now()} AS now",
        )
        .withColumn("committed_at", global_aggregate(data_commits, "max(committed_at)"))
    )
    summary = materialize(nightly.validate(table_stats).drop("now"))
    nightly.write_notifications(summary, "job_upkeep", output)
    return summary


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so the job can record its terminal state."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signums = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_job(
    spark: SparkSession,
    topic: str,
    output: str,
    servers: str | None,
    dlq_target: str | None,
) -> QualityJob:
    if servers:
        source = KafkaTopic(servers, topic)
        dlq_sink = dlq_target and KafkaTopic(servers, dlq_target)
    else:
        source = FileTopic(topic)
        dlq_sink = dlq_target and RecordFolder(dlq_target)
    return QualityJob(spark, source, output, dead_letters_to=dlq_sink or None)


def _read_job_topics(job: QualityJob) -> DataFrame:
    return union_topics(job.source.read(job.spark), job.outputs.dead_letters())


def _open_snapshot_table(
    spark: SparkSession, output: str, name: str | None
) -> SnapshotTable:
    table = open_table(spark, name or f"{output}/{AGGREGATE_TABLE}")
    if not isinstance(table, SnapshotTable):
        raise ValueError(
            f"{name} is a {table.provider} table; use that format's own procedures"
        )
    return table


def _get_table_stats(spark: SparkSession, name: str) -> dict:
    """Return a table's row count and latest snapshot (if any), or an empty dict if unreadable."""
    try:
        table = open_table(spark, name)
        stats = {"row_count": table.read().count()}
        if isinstance(table, SnapshotTable) and (
            snapshot_id := table.snapshot().snapshot_id
        ):
            stats |= (
                table.history().where(f"snapshot_id = {snapshot_id}").first().asDict()
            )
    except (OSError, Py4JJavaError, PySparkException) as error:
        log.warning(
            "The table %s cannot be read: %s", name, str(error).partition("\n")[0]
        )
        return {}
    return stats
