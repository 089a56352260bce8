"""The main job: validate messages, route failures to the DLQ and append closed-window counts.

                                 +--> dead letters, gate metrics, then offsets
    topic --> gates --> journal -+
                                 +--> watermark --> windows --> aggregate table

A Spark query has one sink, so validation results go to a narrow Parquet journal that two downstream
queries read. Each payload is parsed and validated once, and every stage is exactly-once. The
watermark is applied after the quality gates, so a rejected message can never close a window early.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import COMMIT_INTERVAL_SECONDS, WATERMARK_DELAY_MS
from tidegate.operators import windows
from tidegate.operators.gates import STANDARD_GATES, Gate, validate_messages
from tidegate.operators.records import verdicts
from tidegate.plans.windowing.backfill import add_closed_windows
from tidegate.schemas import AGGREGATE_PARTITIONS, AGGREGATE_SCHEMA, AGGREGATE_TABLE
from tidegate.sources.catalog_table import CatalogTable, register
from tidegate.sources.snapshot_table import SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.topics import EARLIEST, Destination, FileTopic, Source
from tidegate.streaming.job_outputs import JobOutputs
from tidegate.streaming.progress import CommitRecorder, read_progress_log
from tidegate.streaming.runtime import (
    counted,
    build_foreach_batch_writer,
    await_queries,
    build_idempotent_writer,
    start_query,
)

STAGES = ("journal", "outputs", "windows")


@dataclass(frozen=True)
class JobRun:
    """A single run of the job: its queries, upstream first, and their commit recorder."""

    job_id: str
    queries: Sequence[StreamingQuery]
    recorder: CommitRecorder

    @property
    def is_active(self) -> bool:
        """Whether all queries are active."""
        return all(query.isActive for query in self.queries)

    def wait_until_caught_up(self) -> None:
        """Block until every stage has processed all messages currently in the topic."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. The next run resumes from their checkpoints."""
        for query in self.queries:
            if query.isActive:
                self.recorder.expect_stop(query)
                query.stop()
        self.recorder.close()


@dataclass(frozen=True)
class QualityJob:
    """The job's configuration. Checkpoints and, by default, all outputs are stored under `output`.

    If `catalog_table` is set, the aggregate table is registered in the catalog under that name. If
    `table_format` is also set, the table uses that format, which then manages its snapshots.
    """

    spark: SparkSession
    source: Source
    output: str
    start_position: str = EARLIEST
    gates: Sequence[Gate] = STANDARD_GATES
    watermark_delay_ms: int = WATERMARK_DELAY_MS
    dead_letters_to: Destination | None = None
    gate_metrics_to: Destination | None = None
    catalog_table: str | None = None
    table_format: str | None = None

    @property
    def table(self) -> SnapshotTable | CatalogTable:
        """The aggregate table. Each commit that closes a window adds a snapshot."""
        if self.catalog_table and self.table_format:
            return CatalogTable(self.spark, self.catalog_table, self.table_format)
        return SnapshotTable(self.spark, f"{self.output}/{AGGREGATE_TABLE}")

    @property
    def outputs(self) -> JobOutputs:
        """The side outputs: dead letters, gate metrics and offsets."""
        return JobOutputs(
            self.spark, self.output, self.dead_letters_to, self.gate_metrics_to
        )

    def create_table(self) -> bool:
        """Create the aggregate table if it does not exist, and return whether it was created."""
        table = self.table
        was_created = table.create_if_absent(AGGREGATE_SCHEMA, AGGREGATE_PARTITIONS)
        if self.catalog_table and isinstance(table, SnapshotTable):
            register(table, self.catalog_table)
        return was_created

    def start(
        self, job_id: str, interval_seconds: float | None = COMMIT_INTERVAL_SECONDS
    ) -> JobRun:
        """Write the backlog to the journal, then run in the background at the trigger interval.

        The backlog is written in bounded micro-batches, so a failure replays only one. Window
        aggregation starts afterwards and reads the whole backlog at once, so none of it is late.
        """
        if self.active_queries():
            raise RuntimeError(f"a job that writes to {self.output} is running already")
        self.create_table()
        recorder = CommitRecorder(self.spark, self.output, job_id)
        try:
            return JobRun(job_id, self._start_queries(interval_seconds), recorder)
        except BaseException:
            JobRun(job_id, self.active_queries(), recorder).stop()
            raise

    def drain(self, job_id: str | None = None) -> None:
        """Process the backlog and stop."""
        run = self.start(job_id or new_job_id(), interval_seconds=None)
        try:
            for query in run.queries:
                query.awaitTermination()
        finally:
            run.stop()

    def active_queries(self) -> list[StreamingQuery]:
        """Return the job's active queries in this application, upstream first."""
        active_by_name = {query.name: query for query in self.spark.streams.active}
        return [
            active_by_name[name]
            for name in map(self._checkpoint, STAGES)
            if name in active_by_name
        ]

    def _start_queries(self, interval_seconds: float | None) -> list[StreamingQuery]:
        spark = self.spark
        journal_path = f"{self.output}/journal"
        source = self.source.in_steps(spark)
        messages = source.stream(spark, self.start_position, self._checkpoint("source"))
        validated_df = verdicts(validate_messages(messages, self.gates))
        writer = (
            counted(validated_df, "passed")
            .writeStream.format("parquet")
            .options(path=journal_path)
        )
        journal_query = start_query(spark, writer, self._checkpoint("journal"))
        await_queries(journal_query)
        if interval_seconds is not None:
            journal_query = start_query(
                spark, writer, self._checkpoint("journal"), interval_seconds
            )
        journal_df = spark.readStream.schema(validated_df.schema).parquet(journal_path)
        windows_query = self._start_counting(journal_df, interval_seconds)
        rate_limited_df = (
            FileTopic(journal_path, validated_df.schema.toDDL())
            .in_steps(spark)
            .stream(spark)
        )
        writer = build_foreach_batch_writer(
            counted(rate_limited_df), self.outputs.write
        )
        outputs_query = start_query(
            spark, writer, self._checkpoint("outputs"), interval_seconds
        )
        return [journal_query, outputs_query, windows_query]

    def _start_counting(
        self, journal_df: DataFrame, interval_seconds: float | None
    ) -> StreamingQuery:
        events = windows.select_countable_events(journal_df, "timestamp_ms")
        counts = windows.count_closed_windows(events, self.watermark_delay_ms)
        aggregates = counted(windows.as_aggregate_rows(counts))
        table = self.table
        if isinstance(table, CatalogTable):
            writer = aggregates.writeStream.format(table.provider).partitionBy(
                *AGGREGATE_PARTITIONS
            )
            table_name = table.name
        else:
            writer = build_idempotent_writer(
                aggregates, table, partial(add_closed_windows, table)
            )
            table_name = None
        checkpoint = self._checkpoint("windows")
        return start_query(
            self.spark,
            writer,
            checkpoint,
            interval_seconds,
            closes_windows=True,
            catalog_table=table_name,
        )

    def _checkpoint(self, name: str) -> str:
        return f"{self.output}/checkpoints/{name}"


def new_job_id() -> str:
    """Generate a unique ID for a job run."""
    return str(uuid.uuid4())


def quality_window_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job over the topic's backlog, and return the aggregate table."""
    output = resolve_output_folder(spark, "quality_window_stream", output)
    job = QualityJob(spark, FileTopic.in_folder(data_dir), output)
    job.drain()
    return job.table.read()


def stream_progress_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job over the topic's backlog, and return its full progress log."""
    output = resolve_output_folder(spark, "stream_progress_log", output)
    QualityJob(spark, FileTopic.in_folder(data_dir), output).drain()
    return read_progress_log(spark, output)
