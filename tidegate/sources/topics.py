"""Streaming sources for topic messages and sinks for JSON records.

A topic is backed by either files on shared storage or Kafka. Kafka requires Spark's
`spark-sql-kafka-0-10` package on the classpath.
"""

import json
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidegate.defaults import CONSUMER_GROUP
from tidegate.functions.clock import from_instant
from tidegate.schemas import (
    DEAD_LETTER_TOPIC,
    MAIN_TOPIC,
    POSITION_COLUMNS,
    TABLE_SCHEMAS,
)
from tidegate.sources.storage import Location
from tidegate.sources.tables import table_path

EARLIEST = "earliest"
LATEST = "latest"

RECORD_SCHEMA = "partition_id bigint, msg_offset bigint, value string"

_STEP_BYTES_PER_CORE = 2**29
_BATCH_MESSAGES_PER_CORE = 2**22


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file, or by a folder that continually receives new files."""

    path: str
    schema: str = TABLE_SCHEMAS[MAIN_TOPIC]
    max_bytes_per_batch: int | None = None

    @classmethod
    def in_folder(cls, data_dir: str, name: str = MAIN_TOPIC) -> "FileTopic":
        """Return the named topic in a data folder."""
        return cls(table_path(data_dir, name), TABLE_SCHEMAS[name])

    def in_steps(self, spark: SparkSession) -> "FileTopic":
        """Return a rate-limited copy that reads a backlog in batches that fit in cluster memory.

        Files are then read by modification time, so use this only if message order does not matter.
        """
        num_cores = spark.sparkContext.defaultParallelism
        return replace(self, max_bytes_per_batch=num_cores * _STEP_BYTES_PER_CORE)

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether the topic exists."""
        return Location(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(self.schema).parquet(self.path)

    def stream(
        self, spark: SparkSession, start: str = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Read the messages as a stream.

        Starting at `latest` skips files that exist when the job first starts. That timestamp is
        persisted under `checkpoint`, so files that arrive while the job is down are still read.
        """
        reader = spark.readStream.schema(self.schema)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        parent_dir, _, name = self.path.rpartition("/")
        # The file stream source accepts a single file only as a glob pattern.
        is_file = Location(spark, self.path).is_file()
        messages_df = reader.parquet(
            f"{parent_dir or '.'}/{{{name}}}" if is_file else self.path
        )
        if _validate_starting_offsets(start) == LATEST:
            start_time = _get_initial_start(spark, checkpoint)
            messages_df = messages_df.where(
                f"_metadata.file_modification_time > TIMESTAMP '{start_time}'"
            )
        return messages_df.drop("batch")


@dataclass(frozen=True)
class RecordFolder:
    """A file sink that stores each JSON record with its source message's partition and offset."""

    path: str

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer for a stream of records."""
        return records.writeStream.format("parquet").option("path", self.path)

    def write_batch(self, records: DataFrame, number: int) -> None:
        """Write a numbered batch of records atomically and idempotently."""
        Location(records.sparkSession, self.path).publish_folder(
            f"batch={number}", records
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records from all committed batches."""
        return Location(spark, self.path).rows("parquet", RECORD_SCHEMA)

    def as_topic(self, spark: SparkSession) -> DataFrame:
        """Read records that were written with the dead-letter topic schema."""
        return Location(spark, self.path).rows(
            "parquet", TABLE_SCHEMAS[DEAD_LETTER_TOPIC]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, used as a message source or as an at-least-once sink for records."""

    bootstrap_servers: str
    name: str
    consumer_group: str = CONSUMER_GROUP
    max_messages_per_batch: int | None = None

    def in_steps(self, spark: SparkSession) -> "KafkaTopic":
        """Return a rate-limited copy that reads a backlog in batches that fit in cluster memory."""
        num_cores = spark.sparkContext.defaultParallelism
        return replace(
            self, max_messages_per_batch=num_cores * _BATCH_MESSAGES_PER_CORE
        )

    def source_options(self, start: str) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        max_offsets = self.max_messages_per_batch
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "groupIdPrefix": self.consumer_group,
            "startingOffsets": _validate_starting_offsets(start),
        } | ({"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {})

    def sink_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name}

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether the connector is installed and the topic can be read from the brokers."""
        try:
            self.read(spark).isEmpty()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        reader = spark.read.format("kafka").options(**self.source_options(EARLIEST))
        return from_kafka_rows(reader.load())

    def stream(
        self, spark: SparkSession, start: str = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """The messages as a stream. The connector keeps its own start position."""
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return from_kafka_rows(reader.load())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of records."""
        return (
            to_kafka_rows(records)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def write_batch(self, records: DataFrame, number: int) -> None:
        """Write a batch of records. A replayed batch is sent again with the same keys."""
        to_kafka_rows(records).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def as_topic(self, spark: SparkSession) -> DataFrame:
        """Read the written records back as topic messages."""
        return self.read(spark)


Source = FileTopic | KafkaTopic
Destination = RecordFolder | KafkaTopic


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic table schema."""
    return rows.selectExpr(
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        f"{from_instant('`timestamp`')} AS arrived_at",
        "string(key) AS msg_key",
        "value AS payload",
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows, keyed by partition and offset for deduplication."""
    value_expr = "value" if "value" in records.columns else "payload AS value"
    return records.selectExpr(
        f"concat_ws(':', {', '.join(POSITION_COLUMNS)}) AS key", value_expr
    )


def _validate_starting_offsets(start: str) -> str:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start position must be {EARLIEST} or {LATEST}, not {start!r}"
        )
    return start


def _get_initial_start(spark: SparkSession, checkpoint: str | None) -> str:
    if checkpoint is None:
        raise ValueError(
            "starting at the latest message needs a checkpoint to remember it in"
        )
    location = Location(spark, f"{checkpoint}/first_start")
    if not location.exists("0.json"):
        location.publish(
            "0.json", json.dumps({"at": datetime.now(UTC).isoformat()}).encode()
        )
    return location.rows("json", "at string").first().at
