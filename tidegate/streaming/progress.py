"""Per-commit progress logging for the main job, used by the health report and the dashboard."""

import json
import logging
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from tidegate.functions import clock
from tidegate.sources.storage import Location

log = logging.getLogger(__name__)

COMPLETED = "COMPLETED"
FAILED = "FAILED"

_DELIVERY_TIMEOUT_SECONDS = 60

# The fields read from Spark's streaming progress report.
_REPORT_SCHEMA = """
    job_id string, stage string, status string,
    batchId bigint, timestamp timestamp_ltz, numInputRows bigint,
    durationMs struct<triggerExecution: bigint>,
    eventTime struct<watermark: timestamp_ltz>,
    observedMetrics struct<output: struct<records: bigint>>,
    stateOperators array<struct<
        numRowsTotal: bigint, memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>"""


class CommitRecorder(StreamingQueryListener):
    """Appends each completed or failed commit of the queries under `output` to the progress log."""

    def __init__(self, spark: SparkSession, output: str, job_id: str) -> None:
        self._streams = spark.streams
        self._job_id = job_id
        self._log = Location(spark, f"{output}/progress")
        self._prefix = f"{output}/checkpoints/"
        self._stages: dict[str, str] = {}
        self._ended: dict[str, Event] = {}
        self._stopped: set[str] = set()
        self._streams.addListener(self)

    def expect_stop(self, query: StreamingQuery) -> None:
        """Mark a query's stop as intentional, so an interrupted commit is not logged as failed."""
        self._stopped.add(str(query.runId))

    def close(self) -> None:
        """Wait for the final events and remove the listener. The queries must have stopped."""
        if not all(
            terminated.wait(_DELIVERY_TIMEOUT_SECONDS)
            for terminated in list(self._ended.values())
        ):
            log.warning(
                "The last commits of job %s may be missing from its log", self._job_id
            )
        self._streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._prefix):
            self._ended[str(event.runId)] = Event()
            self._stages[str(event.runId)] = event.name.removeprefix(self._prefix)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if "addBatch" in event.progress.durationMs:
            self._record(
                str(event.progress.runId), COMPLETED, json.loads(event.progress.json)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        try:
            if event.exception and str(event.runId) not in self._stopped:
                self._record(
                    str(event.runId),
                    FAILED,
                    {"timestamp": datetime.now(UTC).isoformat()},
                )
        finally:
            self._ended.get(str(event.runId), Event()).set()

    def _record(self, run_id: str, status: str, report: dict) -> None:
        if stage := self._stages.get(run_id):
            metadata = {"job_id": self._job_id, "stage": stage, "status": status}
            self._log.add_record(report | metadata)


def read_progress_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per stage and commit (completed or failed) for all job runs under `output`."""
    state_sum_template = (
        "coalesce(aggregate(stateOperators.{}, 0L, (sum, part) -> sum + part), 0)"
    )
    watermark = clock.from_instant("nullif(eventTime.watermark, timestamp_millis(0))")
    reports = Location(spark, f"{output}/progress").rows("json", _REPORT_SCHEMA)
    return reports.selectExpr(
        "job_id",
        "stage",
        "batchId AS batch_id",
        "status",
        f"{clock.from_instant('timestamp')} AS triggered_at",
        "coalesce(numInputRows, 0) AS records_in",
        "coalesce(observedMetrics.output.records, 0) AS records_out",
        f"{watermark} AS watermark",
        "durationMs.triggerExecution AS duration_ms",
        f"{state_sum_template.format('numRowsTotal')} AS state_rows",
        f"{state_sum_template.format('memoryUsedBytes')} AS state_bytes",
        f"{state_sum_template.format('numRowsDroppedByWatermark')} AS dropped_late",
    )


def as_metric_samples(progress_df: DataFrame) -> DataFrame:
    """Convert the progress log to the `metric_samples` schema used by metric queries and panels."""
    cumulative_window = "OVER (PARTITION BY job_id, stage ORDER BY batch_id)"
    unpivot_expr = f"""stack(4,
        'journal', 'records_in', total_in,
        'journal', 'records_out', total_out,
        'windows', 'last_checkpoint_ms', duration_ms,
        'windows', 'input_watermark', {clock.epoch_millis("watermark")}
        ) AS (measured_at, metric_name, value)"""
    return (
        progress_df.where(f"status = '{COMPLETED}'")
        .selectExpr(
            "*",
            f"sum(records_in) {cumulative_window} AS total_in",
            f"sum(records_out) {cumulative_window} AS total_out",
        )
        .selectExpr("*", unpivot_expr)
        .where("stage = measured_at AND value IS NOT NULL")
        .selectExpr(
            "job_id",
            "metric_name",
            "0 AS subtask",
            "triggered_at AS scraped_at",
            "double(value) AS sample_value",
        )
    )
