"""Ingestion of the topic into the typed event table, partitioned by ingestion day and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.operators import raw_events
from tidegate.operators.parsing import parse_messages
from tidegate.schemas import (
    NAMESPACE,
    RAW_EVENT_SCHEMA,
    RAW_PARTITIONS,
    RAW_TABLE,
    TYPED_FIELDS,
)
from tidegate.session import cached
from tidegate.sources.snapshot_table import BatchId, SnapshotTable, append_to
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.topics import FileTopic
from tidegate.streaming.runtime import (
    build_foreach_batch_writer,
    await_queries,
    start_query,
)


def get_or_create_raw_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the event table under `output`, creating it and its namespace folder if needed."""
    table = SnapshotTable(spark, f"{output}/{NAMESPACE}/{RAW_TABLE}")
    table.create_if_absent(f"{RAW_EVENT_SCHEMA}, ingested_day date", RAW_PARTITIONS)
    return table


def start_raw_ingest(
    messages: DataFrame, output: str, interval_seconds: float | None = None
) -> StreamingQuery:
    """Append loadable messages to the event table, and the rest to `quarantined_events`."""
    table = get_or_create_raw_table(messages.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            table.append(
                raw_events.as_raw_rows(raw_events.select_loadable(batch_df)), batch
            )
            append_to(
                raw_events.select_quarantined(batch_df),
                f"{output}/quarantined_events",
                batch,
            )

    writer = build_foreach_batch_writer(
        raw_events.prepare_load(parse_messages(messages)), write_batch
    )
    return start_query(
        table.spark, writer, f"{output}/checkpoints/raw_ingest", interval_seconds
    )


def raw_events_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest new messages, and return the event table with `extra` summarized."""
    output = resolve_output_folder(spark, "raw_events_ingest", output)
    await_queries(
        start_raw_ingest(
            FileTopic.in_folder(data_dir).in_steps(spark).stream(spark), output
        )
    )
    summary_exprs = ("size(extra) AS extra_keys", "extra['ua'] AS ua")
    events = get_or_create_raw_table(spark, output).read()
    return events.selectExpr(
        *TYPED_FIELDS, *summary_exprs, "ingested_at", "ingested_day"
    )
