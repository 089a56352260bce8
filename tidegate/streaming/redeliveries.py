"""Streaming deduplication of redelivered events, and detection of dead letters that were resent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import HOUR_MS, SECOND_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.letters import read_dead_letters, with_event_id
from tidegate.schemas import DEAD_LETTER_TOPIC, POSITION_COLUMNS
from tidegate.session import cached
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.topics import FileTopic
from tidegate.streaming import runtime
from tidegate.streaming.period_state import PeriodState

RESEND_WINDOW_MS = HOUR_MS

_RETAINED_COLUMNS = (
    *POSITION_COLUMNS,
    "arrived_at",
    "user_id",
    "event_type",
    "page_url",
    "timestamp_ms",
)


def get_first_delivery_positions(deliveries: DataFrame) -> DataFrame:
    """Return the partition and offset of each event id's first delivery.

    Requires update mode. Each position is emitted in the micro-batch where its id first appears.

    `dropDuplicates` would shuffle all of a batch's duplicates and keep an arbitrary one. An
    aggregation picks the earliest and combines hot ids on the map side. Its state per id is a
    hash and a few numbers, regardless of the size of the id or the event.
    """
    earliest = f"min(struct(arrived_at, {', '.join(POSITION_COLUMNS)}))"
    return (
        deliveries.selectExpr("*", runtime.BATCH_TIME)
        .groupBy(*aliased_columns(digest="unhex(sha2(event_id, 256))"))
        .agg(*aliased_columns(first=earliest, is_new=runtime.IS_NEW_KEY))
        .where("is_new")
        .select(*(f"first.{column}" for column in POSITION_COLUMNS))
    )


def start_deduplication(
    validated_df: DataFrame, output: str, interval_seconds: float | None = None
) -> StreamingQuery:
    """Append valid events to `unique_events`, deduplicated by event id. State never expires."""
    deliveries = validated_df.where("passed").select("event_id", *_RETAINED_COLUMNS)
    table = SnapshotTable.like(deliveries, f"{output}/unique_events")

    def append_first_deliveries(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            first_positions = batch_df.where("event_id IS NULL").select(
                *POSITION_COLUMNS
            )
            events = batch_df.where("event_id IS NOT NULL")
            table.append(
                events.join(first_positions, list(POSITION_COLUMNS), "left_semi"),
                batch_id,
            )

    # Full events bypass the state store and are joined to the same batch's first-delivery positions.
    combined_df = deliveries.unionByName(
        get_first_delivery_positions(deliveries), allowMissingColumns=True
    )
    writer = runtime.build_idempotent_writer(
        combined_df, table, append_first_deliveries, "update"
    )
    checkpoint = f"{output}/checkpoints/unique_events"
    return runtime.start_query(table.spark, writer, checkpoint, interval_seconds)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's valid events into a deduplicated table and return its contents."""
    output = resolve_output_folder(spark, "stream_dedup_events", output)
    runtime.await_queries(
        start_deduplication(runtime.read_validated_stream(spark, data_dir), output)
    )
    return SnapshotTable(spark, f"{output}/unique_events").read()


def match_resends(
    dead_letters: DataFrame, messages: DataFrame, within_ms: int = RESEND_WINDOW_MS
) -> DataFrame:
    """Join each dead letter to messages with the same event id that arrive up to `within_ms` later.

    Both sides have a `period` column that buckets time by `within_ms`. It is part of the join key,
    so a hot id only joins dead letters close in time. Spark splits any remaining skew across tasks.
    """
    failures = dead_letters.selectExpr(
        "partition_id AS dlq_partition_id",
        "msg_offset AS dlq_offset",
        "event_id",
        "reason_prefix",
        "arrived_at AS failed_at",
        "explode(array(period, period + 1)) AS period",
    )
    return (
        failures.join(messages.drop("reason_prefix"), ["event_id", "period"])
        .where(
            f"arrived_at BETWEEN failed_at AND failed_at + {clock.interval(within_ms)}"
        )
        .selectExpr(
            "dlq_partition_id",
            "dlq_offset",
            *POSITION_COLUMNS,
            "event_id",
            "reason_prefix",
            f"{clock.elapsed('failed_at', 'arrived_at', SECOND_MS)} AS wait_seconds",
        )
    )


def start_resend_join(
    dead_letters: DataFrame,
    validated_df: DataFrame,
    output: str,
    within_ms: int = RESEND_WINDOW_MS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append each (dead letter, resend) pair to `resent_events` as soon as both have been read.

    Both sides are stored by period, so the two topics may be read in any order and with any lag.
    """
    common_columns = ("event_id", *POSITION_COLUMNS, "arrived_at")
    combined_df = (
        with_event_id(dead_letters)
        .where("event_id IS NOT NULL")
        .select(*common_columns, "reason_prefix")
        .unionByName(
            validated_df.where("passed").select(*common_columns),
            allowMissingColumns=True,
        )
        .withColumn("period", F.expr(clock.period_number("arrived_at", within_ms)))
    )
    join_state = PeriodState(combined_df, f"{output}/sightings")

    def find_matches(failed_df: DataFrame, resent_df: DataFrame) -> DataFrame:
        is_dead_letter = F.isnotnull("reason_prefix")
        return match_resends(
            failed_df.where(is_dead_letter), resent_df.where(~is_dead_letter), within_ms
        )

    table = SnapshotTable.like(
        find_matches(combined_df, combined_df), f"{output}/resent_events"
    )

    def join_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            nearby_periods = batch_df.selectExpr(
                "explode(sequence(period - 1, period + 1)) AS period"
            )
            state_df = join_state.of_periods(nearby_periods)
            table.append(
                find_matches(batch_df, batch_df.unionByName(state_df)).union(
                    find_matches(state_df, batch_df)
                ),
                batch_id,
            )
            join_state.add(batch_df, batch_id)

    writer = runtime.build_idempotent_writer(combined_df, join_state.table, join_batch)
    checkpoint = f"{output}/checkpoints/resent_events"
    return runtime.start_query(table.spark, writer, checkpoint, interval_seconds)


def stream_dlq_resend_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the dead-letter and main topic streams into `resent_events` and return the matches."""
    output = resolve_output_folder(spark, "stream_dlq_resend_join", output)
    dlq_df = (
        FileTopic.in_folder(data_dir, DEAD_LETTER_TOPIC).in_steps(spark).stream(spark)
    )
    validated_df = runtime.read_validated_stream(spark, data_dir, in_steps=True)
    runtime.await_queries(
        start_resend_join(read_dead_letters(dlq_df), validated_df, output)
    )
    return SnapshotTable(spark, f"{output}/resent_events").read()
