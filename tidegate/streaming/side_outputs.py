"""Stateless side outputs of validation: dead letters and pass/fail metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.operators import records
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.topics import Destination, RecordFolder
from tidegate.streaming.runtime import (
    counted,
    await_queries,
    read_validated_stream,
    start_query,
)


def start_dead_letters(
    validated_df: DataFrame,
    destination: Destination,
    output: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Write a dead-letter record for every rejected message in a validated stream."""
    writer = destination.writer(counted(records.to_dead_letter_records(validated_df)))
    checkpoint = f"{output}/checkpoints/dead_letters"
    return start_query(validated_df.sparkSession, writer, checkpoint, interval_seconds)


def start_gate_metrics(
    validated_df: DataFrame,
    destination: Destination,
    output: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Write a metric record for every message in a validated stream."""
    writer = destination.writer(counted(records.to_metric_records(validated_df)))
    checkpoint = f"{output}/checkpoints/gate_metrics"
    return start_query(validated_df.sparkSession, writer, checkpoint, interval_seconds)


def dead_letter_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route the topic's rejected messages to `dead_letters` and return the decoded records."""
    output = resolve_output_folder(spark, "dead_letter_stream", output)
    destination = RecordFolder(f"{output}/dead_letters")
    await_queries(
        start_dead_letters(
            read_validated_stream(spark, data_dir, in_steps=True), destination, output
        )
    )
    return records.decode_dead_letters(destination.read(spark))


def stream_gate_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one metric per message to `gate_metrics` and return the decoded records."""
    output = resolve_output_folder(spark, "stream_gate_metrics", output)
    destination = RecordFolder(f"{output}/gate_metrics")
    await_queries(
        start_gate_metrics(
            read_validated_stream(spark, data_dir, in_steps=True), destination, output
        )
    )
    return records.decode_metrics(destination.read(spark))
