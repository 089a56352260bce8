"""Window counts under a strict watermark, with late events written to a side output.

Spark's built-in watermark is global and only advances between micro-batches, so the events it drops
depend on batch boundaries. Here each partition has a watermark that advances with every message, so
the same messages are late regardless of batching or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.functions.columns import aliased_columns
from tidegate.operators import windows
from tidegate.operators.lateness import is_dropped, with_max_event_time
from tidegate.operators.records import verdicts
from tidegate.schemas import POSITION_COLUMNS
from tidegate.session import cached
from tidegate.sources.snapshot_table import BatchId, SnapshotTable, append_to
from tidegate.sources.storage import resolve_output_folder
from tidegate.streaming.running_counts import ExactCounts, read_counts
from tidegate.streaming.runtime import (
    build_foreach_batch_writer,
    await_queries,
    read_validated_stream,
    start_query,
)


class LateCutoffJob:
    """Maintains `on_time_counts`, `late_events` and the job's state under `output`.

    Two state tables hold the maximum event time per partition and the on-time users per window.
    Open windows are also written and later updated, so all counts are final when the input ends.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self._newest = SnapshotTable(spark, f"{output}/state/newest_times")
        self._newest.create_if_absent("partition_id bigint, timestamp_ms bigint")

    def start(
        self, validated_df: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query. The validated stream must deliver each partition in offset order."""
        events = windows.select_countable_events(
            verdicts(validated_df), *POSITION_COLUMNS, "arrived_at", "timestamp_ms"
        )
        counts = ExactCounts(events, f"{self.output}/on_time_counts", measures={})
        writer = build_foreach_batch_writer(events, partial(self._process, counts))
        checkpoint = f"{self.output}/checkpoints/late_cutoff"
        return start_query(self.spark, writer, checkpoint, interval_seconds)

    def counts(self) -> DataFrame:
        """Return the current window counts of on-time events."""
        return read_counts(
            self.spark, f"{self.output}/on_time_counts", "unique_users bigint"
        )

    def _process(self, counts: ExactCounts, events: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch. Watermarks commit last, so a replay drops the same messages."""
        if self._newest.has_batch(batch):
            return
        watermark_state = self._newest.scan(self._newest.folders())
        with cached(events):
            event_times = watermark_state.unionByName(
                events.select(*watermark_state.columns)
            )
            max_event_times = event_times.groupBy("partition_id").agg(
                *aliased_columns(timestamp_ms="max(timestamp_ms)")
            )
            staged = self._newest.stage(max_event_times)
            with cached(_with_watermarks(events, watermark_state)) as watermarked_df:
                late_events = watermarked_df.where(is_dropped()).drop(
                    "window_ms", "user_key"
                )
                append_to(late_events, f"{self.output}/late_events", batch)
                counts.add(watermarked_df.where(f"NOT {is_dropped()}"), batch)
        self._newest.commit("overwrite", staged, self._newest.folders(), batch)


def stream_late_drop_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic and return five-minute window counts, excluding late events."""
    job = LateCutoffJob(
        spark, resolve_output_folder(spark, "stream_late_drop_windows", output)
    )
    await_queries(job.start(read_validated_stream(spark, data_dir)))
    return job.counts()


def _with_watermarks(events: DataFrame, watermark_state: DataFrame) -> DataFrame:
    """Add `newest_ms`, the partition's maximum preceding event time, including previous batches."""
    return (
        with_max_event_time(events)
        .join(
            watermark_state.toDF("partition_id", "carried_ms"), "partition_id", "left"
        )
        .selectExpr(*events.columns, "greatest(newest_ms, carried_ms) AS newest_ms")
    )
