"""Resume validating a topic from a consumer group's committed offsets, and commit new offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import CONSUMER_GROUP
from tidegate.functions.clock import utc_now
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literal
from tidegate.operators import offsets, records
from tidegate.operators.gates import validate_messages
from tidegate.schemas import MAIN_TOPIC, POSITION_COLUMNS, TABLE_SCHEMAS
from tidegate.session import cached
from tidegate.sources import tables
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import materialize, resolve_output_folder
from tidegate.sources.topics import RECORD_SCHEMA, FileTopic
from tidegate.streaming.runtime import (
    build_foreach_batch_writer,
    await_queries,
    start_query,
)


class GatingConsumer:
    """Writes `valid_events` and `dead_letters` under `output`, then commits to `consumer_offsets`."""

    def __init__(
        self, spark: SparkSession, output: str, group: str = CONSUMER_GROUP
    ) -> None:
        self.spark = spark
        self.output = output
        self.group = group
        self.valid = SnapshotTable(spark, f"{output}/valid_events")
        self.dead_letters = SnapshotTable(spark, f"{output}/dead_letters")
        self.commits = SnapshotTable(spark, f"{output}/consumer_offsets")
        self.valid.create_if_absent(RECORD_SCHEMA)
        self.dead_letters.create_if_absent(RECORD_SCHEMA)
        self.commits.create_if_absent(TABLE_SCHEMAS["consumer_offsets"])

    def start_offsets(self, messages: DataFrame, group_commits: DataFrame) -> DataFrame:
        """Return each partition's `start_offset`: this consumer's last commit, else the group's."""
        topic_messages = messages.selectExpr("*", f"'{MAIN_TOPIC}' AS topic")
        own_offsets = (
            self.commits.read()
            .groupBy("partition_id")
            .agg(*aliased_columns(own="max(committed_offset)"))
        )
        return (
            offsets.compute_group_lag(topic_messages, group_commits, self.group)
            .join(own_offsets, "partition_id", "left")
            .selectExpr(
                "partition_id", f"coalesce(own, {offsets.START_OFFSET}) AS start_offset"
            )
        )

    def start(
        self,
        messages: DataFrame,
        start_offsets: DataFrame,
        interval_seconds: float | None = None,
    ) -> StreamingQuery:
        """Validate and route a stream from `start_offsets`. Earlier messages are never parsed."""
        unread_df = messages.join(start_offsets, "partition_id", "left").where(
            "start_offset IS NULL OR msg_offset >= start_offset"
        )
        value_expr = f"if(passed, {records.event_json()}, {records.dead_letter_json()})"
        routed_df = validate_messages(unread_df).selectExpr(
            *POSITION_COLUMNS, "passed", f"{value_expr} AS value"
        )
        checkpoint = f"{self.output}/checkpoints/gating"
        return start_query(
            self.spark,
            build_foreach_batch_writer(routed_df, self.store),
            checkpoint,
            interval_seconds,
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. A replay after a restart skips tables that already committed it."""
        with cached(batch_df):
            self.valid.append(batch_df.where("passed").drop("passed"), batch_id)
            self.dead_letters.append(
                batch_df.where("NOT passed").drop("passed"), batch_id
            )
            next_offsets = batch_df.groupBy("partition_id").agg(
                *aliased_columns(
                    consumer_group=quote_literal(self.group),
                    topic=quote_literal(MAIN_TOPIC),
                    committed_offset="max(msg_offset) + 1",
                    committed_at=utc_now(),
                )
            )
            self.commits.append(next_offsets, batch_id)

    def progress_since(self, start_offsets: DataFrame) -> DataFrame:
        """Return valid and rejected counts since `start_offsets` and the next offset, per partition."""
        stored_df = self.valid.read().selectExpr(*POSITION_COLUMNS, "true AS passed")
        stored_df = stored_df.union(
            self.dead_letters.read().selectExpr(*POSITION_COLUMNS, "false")
        )
        progress_df = (
            stored_df.join(start_offsets, "partition_id")
            .where("msg_offset >= start_offset")
            .groupBy("partition_id")
            .agg(
                *aliased_columns(
                    n="count(*)", valid="count_if(passed)", end="max(msg_offset) + 1"
                )
            )
        )
        return start_offsets.join(progress_df, "partition_id", "left").selectExpr(
            "partition_id",
            "start_offset",
            "coalesce(valid, 0) AS valid",
            "coalesce(n - valid, 0) AS rejected",
            "coalesce(end, start_offset) AS next_offset",
        )


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Validate only the messages the group has not consumed, and return progress per partition."""
    output = resolve_output_folder(spark, "resume_from_committed_offsets", output)
    consumer = GatingConsumer(spark, output, group)
    messages = tables.read_table(spark, data_dir, MAIN_TOPIC)
    start_offsets = materialize(
        consumer.start_offsets(messages, tables.offset_commits(spark, data_dir))
    )
    await_queries(
        consumer.start(FileTopic.in_folder(data_dir).stream(spark), start_offsets)
    )
    return consumer.progress_since(start_offsets)
