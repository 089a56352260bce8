"""Maintenance of the snapshot tables this library writes. Safe to run during concurrent appends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tidegate.defaults import TARGET_FILE_BYTES
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import quote_literal
from tidegate.operators.compaction import repartition_for_write, plan_compaction
from tidegate.sources.lake import Lake
from tidegate.sources.snapshot_table import (
    FOLDER_PARTITION,
    SnapshotTable,
    file_id,
    partition_name_expr,
)
from tidegate.sources.storage import scratch_tables


def compact(table: SnapshotTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions where doing so reduces the file count, in a single `replace` snapshot.

    Returns the number of partitions rewritten. Readers see no change until the snapshot commits.
    """
    snapshot = table.snapshot()
    files_df = table.files(table.folders(snapshot)).selectExpr(
        "*", f"{FOLDER_PARTITION} AS partition"
    )
    with scratch_tables(table.spark) as write_scratch:
        plan_df = write_scratch(
            plan_compaction(files_df, ["partition"], target_bytes).where("rewrite")
        )
        if partition_count := plan_df.count():
            folders_df = write_scratch(
                files_df.join(plan_df, "partition", "left_semi")
                .select("folder")
                .distinct()
            )
            rewrite_rows_df = (
                table.scan(
                    folders_df,
                    "hash(_metadata.file_name, _metadata.row_index) AS spread",
                )
                .selectExpr("*", f"{partition_name_expr(snapshot)} AS partition")
                .join(plan_df.select("partition", "files_after"), "partition")
            )
            repartitioned_df = repartition_for_write(
                rewrite_rows_df, ["partition"], plan_df, target_bytes
            ).drop("partition")
            table.commit("replace", table.stage(repartitioned_df), folders_df)
    return partition_count


def expire_snapshots(table: SnapshotTable, older_than: datetime) -> DataFrame:
    """Expire snapshots committed before `older_than` (UTC), always retaining the latest.

    Returns each `folder` referenced only by those snapshots. Deletion is left to the table's owner.
    """
    latest_snapshot = table.snapshot()
    recent_df = table.history().where(
        f"committed_at >= {clock.timestamp_literal(older_than)}"
    )
    oldest_retained_id = recent_df.selectExpr(
        f"least(min(snapshot_id), {latest_snapshot.snapshot_id})"
    ).first()[0]
    if oldest_retained_id > latest_snapshot.oldest_kept_id:
        table.commit("expire", oldest_kept_id=oldest_retained_id)
    return (
        table.commits()
        .where(
            f"folder IS NOT NULL AND snapshot_id >= {latest_snapshot.oldest_kept_id}"
        )
        .groupBy("folder")
        .agg(*aliased_columns(last_use="max(snapshot_id)"))
        .where(f"last_use < {oldest_retained_id}")
        .selectExpr(f"{quote_literal(table.data_path)} || '/' || folder AS folder")
    )


def restore_snapshot(table: SnapshotTable, snapshot_id: int) -> None:
    """Publish a new snapshot with the rows of an earlier one. No data is rewritten."""
    table.commit(
        "rollback", table.folders(table.snapshot(snapshot_id)), table.folders()
    )


def as_lake(table: SnapshotTable, table_id: int = 0) -> Lake:
    """Expose an aggregate table as a `Lake` so that all lake reports and audits can run on it."""
    latest_snapshot = table.snapshot()
    is_retained = f"snapshot_id BETWEEN {latest_snapshot.oldest_kept_id} AND {latest_snapshot.snapshot_id}"
    snapshots_df = (
        table.history()
        .where(is_retained)
        .selectExpr(
            "snapshot_id",
            f"{table_id}L AS table_id",
            "snapshot_id AS seq_no",
            "nullif(snapshot_id, 0) - 1 AS parent_id",
            "committed_at",
            "operation",
        )
    )
    # Gaps and islands: ID minus row number is constant within a run of consecutive snapshots.
    run_id_expr = (
        "snapshot_id - row_number() OVER (PARTITION BY folder ORDER BY snapshot_id)"
    )
    lifetimes_df = (
        table.commits()
        .where(f"folder IS NOT NULL AND {is_retained}")
        .selectExpr("folder", "snapshot_id", f"{run_id_expr} AS run")
        .groupBy("folder", "run")
        .agg(
            *aliased_columns(
                added_seq="min(snapshot_id)",
                removed_seq=f"nullif(max(snapshot_id), {latest_snapshot.snapshot_id}) + 1",
            )
        )
    )
    folders_df = lifetimes_df.select("folder")
    rows_df = table.scan(folders_df, f"{file_id('_metadata.file_path')} AS file_id")
    files_df = (
        table.files(folders_df)
        .selectExpr(
            "*", f"{file_id('file_path')} AS file_id", f"{table_id}L AS table_id"
        )
        .join(
            rows_df.select("file_id", "event_type", "event_date").distinct(), "file_id"
        )
        .join(lifetimes_df, "folder")
        .drop("folder", "run")
    )
    return Lake(snapshots_df, files_df, rows_df, present=datetime.now(UTC))
