"""Shared helpers for configuring, starting and awaiting streaming queries."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators.gates import validate_messages
from tidegate.session import use_default_settings, forced_settings, runs_locally
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.topics import FileTopic

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Keep state off-heap, and merge a hot user's sessions locally before the shuffle.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Each micro-batch has a single timestamp, which Spark logs and reuses on replay. In an update-mode
# aggregation, a key whose rows all share one timestamp is therefore new in the current batch.
BATCH_TIME: Sql = "current_timestamp() AS batch_time"
IS_NEW_KEY: Sql = "min(batch_time) = max(batch_time)"

BatchHandler = Callable[[DataFrame, BatchId], None]

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def read_validated_stream(
    spark: SparkSession, data_dir: str, in_steps: bool = False
) -> DataFrame:
    """Read a data folder's main topic as a stream, parsed and validated by the standard gates."""
    topic = FileTopic.in_folder(data_dir)
    return validate_messages(
        (topic.in_steps(spark) if in_steps else topic).stream(spark)
    )


def counted(stream: DataFrame, condition: Sql = "true") -> DataFrame:
    """Report each batch's count of rows matching `condition` as the `output.records` progress metric."""
    return stream.observe(
        "output", *aliased_columns(records=f"count(if({condition}, 1, NULL))")
    )


def build_foreach_batch_writer(
    stream: DataFrame, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch and an id that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Spark disables AQE for stateful queries. The stateful part is already planned here, and
        # the handler's own joins and writes need AQE to handle skew and size their output files.
        with forced_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, BatchId(query_id, batch_number))

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def build_idempotent_writer(
    stream: DataFrame, table: SnapshotTable, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Build a stateful stream's writer that calls `handler` for batches not yet committed to `table`."""

    def write_once(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch_id)

    return build_foreach_batch_writer(stream, write_once, mode)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval_seconds: float | None = None,
    closes_windows: bool = False,
    catalog_table: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval_seconds` or, if None, drains the backlog and stops.

    The query is named after its checkpoint. `closes_windows` enables no-data micro-batches, which
    run when the watermark has advanced but no new data has arrived.
    """
    required_settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(closes_windows)
    }
    defaults = _DEFAULTS | (_local_defaults(spark) if runs_locally(spark) else {})
    writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )
    with _QUERY_START_LOCK, use_default_settings(spark, defaults), forced_settings(
        spark, required_settings
    ):
        return writer.toTable(catalog_table) if catalog_table else writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait until the queries have drained their backlog. If one fails, stop them all and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    # On a local disk, the default checkpoint manager starts a shell process for every rename.
    manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": manager,
    }
