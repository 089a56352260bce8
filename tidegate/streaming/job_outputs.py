"""Side outputs of the main job: dead letters, gate metrics and committed offsets.

Dead letters and offsets are stored as the `dlq_events` and `consumer_offsets` tables in the job's
output folder, so the dead-letter and lag jobs can read it like any other data folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import CONSUMER_GROUP
from tidegate.functions.clock import utc_now
from tidegate.functions.columns import aliased_columns
from tidegate.operators import records
from tidegate.operators.ordered import OFFSET_ORDER, with_running_aggregates
from tidegate.schemas import (
    DEAD_LETTER_TOPIC,
    MAIN_TOPIC,
    POSITION_COLUMNS,
    TABLE_SCHEMAS,
)
from tidegate.session import cached
from tidegate.sources.snapshot_table import BatchId
from tidegate.sources.storage import Location
from tidegate.sources.tables import table_path
from tidegate.sources.topics import Destination, RecordFolder

_TOTALS_SCHEMA = (
    "partition_id bigint, next_offset bigint, messages bigint, letters bigint"
)


@dataclass(frozen=True)
class JobOutputs:
    """Side outputs under `output`. The dead-letter and metric destinations can be overridden."""

    spark: SparkSession
    output: str
    dead_letters_to: Destination | None = None
    gate_metrics_to: Destination | None = None

    @property
    def letter_destination(self) -> Destination:
        """The destination for dead letters."""
        return self.dead_letters_to or RecordFolder(
            table_path(self.output, DEAD_LETTER_TOPIC)
        )

    @property
    def gate_metrics(self) -> Destination:
        """The destination for gate metric records."""
        return self.gate_metrics_to or RecordFolder(f"{self.output}/gate_metrics")

    def dead_letters(self) -> DataFrame:
        """Read the dead letters as a topic. In a folder, offsets start at 0 for each partition."""
        return self.letter_destination.as_topic(self.spark)

    def offset_commits(self) -> DataFrame:
        """Return each partition's next offset after every commit."""
        return self._offset_log.rows("parquet", TABLE_SCHEMAS["consumer_offsets"])

    def totals(self) -> DataFrame:
        """Return cumulative message and dead-letter counts per partition as of the last commit."""
        commits = self._offset_log.rows("parquet", "partition_id bigint, batch bigint")
        return self._totals_after(commits.selectExpr("max(batch)").first()[0])

    def write(self, validated_df: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch, committing offsets last. A replay skips completed writes."""
        previous_totals = self._totals_after(batch.number - 1)
        with cached(validated_df):
            increments = validated_df.selectExpr(
                "partition_id", "msg_offset + 1", "1L", "bigint(NOT passed)"
            )
            aggs = aliased_columns(
                next_offset="max(next_offset)",
                messages="sum(messages)",
                letters="sum(letters)",
            )
            totals = (
                increments.toDF(*previous_totals.columns)
                .union(previous_totals)
                .groupBy("partition_id")
                .agg(*aggs)
            )
            RecordFolder(f"{self.output}/totals").write_batch(totals, batch.number)
            self.letter_destination.write_batch(
                _assign_dead_letter_offsets(validated_df, previous_totals), batch.number
            )
            self.gate_metrics.write_batch(
                records.to_metric_records(validated_df), batch.number
            )
        commits = self._totals_after(batch.number).selectExpr(
            f"'{CONSUMER_GROUP}' AS consumer_group",
            f"'{MAIN_TOPIC}' AS topic",
            "partition_id",
            "next_offset AS committed_offset",
            f"{utc_now()} AS committed_at",
        )
        RecordFolder(self._offset_log.path).write_batch(commits, batch.number)

    @property
    def _offset_log(self) -> Location:
        return Location(self.spark, table_path(self.output, "consumer_offsets"))

    def _totals_after(self, batch_number: int | None) -> DataFrame:
        folder = Location(self.spark, f"{self.output}/totals/batch={batch_number}")
        return folder.rows("parquet", _TOTALS_SCHEMA)


def _assign_dead_letter_offsets(
    validated_df: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Give the batch's dead letters contiguous offsets per partition, so lag equals their count."""
    rejected_df = validated_df.where("NOT passed").selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        f"binary({records.dead_letter_json()}) AS payload",
    )
    return (
        with_running_aggregates(rejected_df, OFFSET_ORDER, earlier=("sum", "1L"))
        .join(previous_totals, "partition_id", "left")
        .selectExpr(
            "partition_id",
            "coalesce(letters, 0) + coalesce(earlier, 0) AS msg_offset",
            "arrived_at",
            "payload",
            "msg_offset AS source_offset",
        )
    )
