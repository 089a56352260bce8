"""Compaction of small files into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import TARGET_FILE_BYTES
from tidegate.functions.columns import aliased_columns
from tidegate.operators.compaction import plan_compaction
from tidegate.operators.raw_events import with_ingested_day
from tidegate.plans.upkeep.own_tables import compact
from tidegate.schemas import AGGREGATE_PARTITIONS, RAW_PARTITIONS, RAW_TABLE
from tidegate.sources.lake import Lake
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.tables import read_raw_events

LAKE_PARTITION = ("table_id", *AGGREGATE_PARTITIONS)

# The backfill simulates a scheduled loader, with one append per time-of-day range of this length.
LOAD_EVERY_HOURS = 8


def compaction_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return live and projected post-compaction file counts per aggregate table partition."""
    files = Lake.in_folder(spark, data_dir).current_files()
    return plan_compaction(files, LAKE_PARTITION, target_bytes)


def describe_compaction(table: SnapshotTable, before_snapshot_id: int) -> DataFrame:
    """Return per-partition event statistics and file counts before and after compaction."""
    before, after = (
        table.read(snapshot_id, "_metadata.file_path")
        for snapshot_id in (before_snapshot_id, None)
    )
    partition_stats = after.groupBy(*RAW_PARTITIONS).agg(
        *aliased_columns(
            row_count="count(*)",
            distinct_events="count(DISTINCT event_id)",
            extra_entries="sum(greatest(size(extra), 0))",
            duration_sum="coalesce(sum(duration_ms), 0)",
        )
    )
    for name, df in (("files_before", before), ("files_after", after)):
        file_counts = df.groupBy(*RAW_PARTITIONS).agg(
            *aliased_columns(**{name: "count(DISTINCT file_path)"})
        )
        partition_stats = partition_stats.join(file_counts, list(RAW_PARTITIONS))
    return partition_stats


def compact_raw_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Backfill missing history batches into the event table under `output`, then compact it."""
    events = with_ingested_day(read_raw_events(spark, data_dir))
    path = f"{resolve_output_folder(spark, 'compact_raw_table', output)}/{RAW_TABLE}"
    table = SnapshotTable.like(events, path, RAW_PARTITIONS)
    for hour in range(0, 24, LOAD_EVERY_HOURS):
        batch = events.where(
            f"hour(ingested_at) BETWEEN {hour} AND {hour + LOAD_EVERY_HOURS - 1}"
        )
        table.append(batch, BatchId("history", hour))
    before_snapshot_id = table.snapshot().snapshot_id
    compact(table, target_bytes)
    return describe_compaction(table, before_snapshot_id)
