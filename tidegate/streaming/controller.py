"""Lifecycle management for the main job, with its state recorded for other jobs to read."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from tidegate.defaults import COMMIT_INTERVAL_SECONDS
from tidegate.functions.columns import global_aggregate
from tidegate.operators.job_state import CANCELED, FAILED, FINISHED, RUNNING
from tidegate.schemas import NAMESPACE
from tidegate.sources.literals import from_records
from tidegate.sources.storage import Location, resolve_output_folder
from tidegate.sources.topics import FileTopic
from tidegate.streaming.quality_job import QualityJob, JobRun, new_job_id
from tidegate.streaming.registry import JobRegistry
from tidegate.streaming.runtime import await_queries

_POLL_INTERVAL_SECONDS = 1
_DRILL_INTERVAL_SECONDS = 0.1
_ATTEMPT_SCHEMA = (
    "attempt int, namespace_created boolean, table_created boolean, submitted boolean, "
    "job_id string, table_rows bigint, dead_letters bigint"
)


class UnavailableError(RuntimeError):
    """Raised when the job's input or output is unavailable, or the job fails to start."""


@dataclass(frozen=True)
class StartupResult:
    """The actions taken by one startup attempt, and the ID of the running job."""

    namespace_created: bool
    table_created: bool
    submitted: bool
    job_id: str


class JobController:
    """Starts and stops a job, recording its state changes in `registry`.

    Waits up to `wait_seconds` for the source to become available, e.g. when all services start at
    once. No job is submitted if another application has recorded one as running. Set `take_over`
    if that application was killed before it could record a terminal state.
    """

    def __init__(
        self, job: QualityJob, wait_seconds: float = 0, take_over: bool = False
    ) -> None:
        self.job = job
        self.wait_seconds = wait_seconds
        self.take_over = take_over
        self.registry = JobRegistry(job.spark, job.output)
        self.run: JobRun | None = None

    def ensure_running(
        self, interval_seconds: float = COMMIT_INTERVAL_SECONDS
    ) -> StartupResult:
        """Create missing outputs and start the job from its checkpoints if it is not running."""
        created_flags = self._prepare()
        if self.run and not self.run.is_active:
            self.stop()
        if running_job := self._running_job():
            return StartupResult(
                *created_flags, submitted=False, job_id=running_job.job_id
            )
        with self._recorded_start() as job_id:
            self.run = self.job.start(job_id, interval_seconds)
        if not self.run.is_active:
            errors = [query.exception() for query in self.run.queries]
            self.stop()
            raise UnavailableError(f"the job ended at once: {errors}")
        return StartupResult(*created_flags, submitted=True, job_id=job_id)

    def drain(self) -> None:
        """Create missing outputs, process the backlog and stop. Raise if the job is running."""
        self._prepare()
        if running_job := self._running_job():
            raise UnavailableError(
                f"job {running_job.job_id} is writing to {self.job.output}"
            )
        with self._recorded_start() as job_id:
            self.job.drain(job_id)
        self.registry.record(job_id, FINISHED)

    def wait(self, stop_event: Event) -> None:
        """Run the job until `stop_event` is set. If a stage fails, stop the others and raise."""
        if run := self.run:
            try:
                while run.is_active and not stop_event.is_set():
                    stop_event.wait(_POLL_INTERVAL_SECONDS)
                await_queries(*(query for query in run.queries if not query.isActive))
            finally:
                self.stop()

    def stop(self) -> None:
        """Stop the job if this controller started it."""
        if run := self.run:
            self.run, has_failed = None, any(query.exception() for query in run.queries)
            run.stop()
            self.registry.record(run.job_id, FAILED if has_failed else CANCELED)

    def _prepare(self) -> tuple[bool, bool]:
        """Wait for the source, create missing outputs, return (namespace_created, table_created)."""
        deadline = time.monotonic() + self.wait_seconds
        while not self.job.source.is_available(self.job.spark):
            if time.monotonic() >= deadline:
                raise UnavailableError(f"the input is unavailable: {self.job.source}")
            time.sleep(_POLL_INTERVAL_SECONDS)
        try:
            return (
                Location(self.job.spark, self.job.output).make_folder(),
                self.job.create_table(),
            )
        except (OSError, Py4JJavaError) as error:
            raise UnavailableError(
                f"the output is unavailable: {self.job.output}"
            ) from error

    def _running_job(self) -> Row | None:
        record = self.registry.latest().first()
        is_running_elsewhere = (
            self.registry.runs_elsewhere(record) and not self.take_over
        )
        return record if is_running_elsewhere or self.job.active_queries() else None

    @contextmanager
    def _recorded_start(self) -> Iterator[str]:
        """Yield a new job ID, recorded as RUNNING before any work starts and as FAILED on error."""
        job_id = new_job_id()
        self.registry.record(job_id, RUNNING)
        try:
            yield job_id
        except BaseException:
            self.registry.record(job_id, FAILED)
            raise


def controller_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise idempotent startup: on a new folder, while the job is running, and after a stop.

    Return one row per attempt with the actions taken and the output row counts, which show that
    no data was lost or duplicated.
    """
    namespace_path = (
        f"{resolve_output_folder(spark, 'controller_start', output)}/{NAMESPACE}"
    )
    job = QualityJob(spark, FileTopic.in_folder(data_dir), namespace_path)
    controller = JobController(job)

    def run_attempt(attempt_number: int) -> dict:
        startup = controller.ensure_running(_DRILL_INTERVAL_SECONDS)
        if controller.run is None:
            raise UnavailableError(f"job {startup.job_id} was started by somebody else")
        controller.run.wait_until_caught_up()
        dlq_count = global_aggregate(job.outputs.dead_letters(), "count(*)").alias(
            "dead_letters"
        )
        counts = (
            job.table.read()
            .selectExpr("count(*) AS table_rows")
            .select("*", dlq_count)
            .first()
        )
        return {"attempt": attempt_number} | asdict(startup) | counts.asDict()

    try:
        attempts = [run_attempt(1), run_attempt(2)]
        controller.stop()
        attempts.append(run_attempt(3))
    finally:
        controller.stop()
    return from_records(spark, attempts, _ATTEMPT_SCHEMA)
