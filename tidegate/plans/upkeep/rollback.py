"""Rollback of recent commits by publishing a snapshot that restores an earlier one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.commits import (
    set_live_files,
    build_snapshot_rows,
    prepare_next_commits,
)
from tidegate.sources.lake import Lake, is_live, get_latest_snapshots
from tidegate.sources.storage import materialize, resolve_output_folder

ROLLBACK_HOURS = 24


def select_rollback_targets(lake: Lake, undo_hours: int = ROLLBACK_HOURS) -> DataFrame:
    """Select each table's newest snapshot at least `undo_hours` older than its latest, if any."""
    rollback_interval = clock.interval(undo_hours * HOUR_MS)
    cutoffs_df = lake.latest_snapshots().selectExpr(
        "table_id", f"committed_at - {rollback_interval} AS limit"
    )
    candidates_df = lake.snapshots.join(cutoffs_df, "table_id").where(
        "committed_at <= limit"
    )
    targets_df = get_latest_snapshots(candidates_df).selectExpr(
        "table_id", "snapshot_id AS target_id", "seq_no AS target_seq"
    )
    return prepare_next_commits(lake).join(targets_df, "table_id")


def roll_back(lake: Lake, targets_df: DataFrame) -> Lake:
    """Return the lake with a new snapshot per target, containing exactly that target's files."""
    updated_files_df = set_live_files(
        lake.files.join(targets_df, "table_id", "left"), is_live("target_seq")
    )
    new_snapshots_df = build_snapshot_rows(targets_df, "overwrite", parent="target_id")
    return replace(
        lake,
        snapshots=lake.snapshots.unionByName(new_snapshots_df),
        files=updated_files_df.select(*lake.files.columns),
    )


def describe_rollback(
    lake_before: Lake, lake_after: Lake, targets_df: DataFrame
) -> DataFrame:
    """Summarize the file and row count changes for each rolled-back table."""
    files_before_df, files_after_df = (
        lake.current_files().select("table_id", "file_id")
        for lake in (lake_before, lake_after)
    )
    file_stats_df = lake_after.rows.groupBy("file_id").agg(
        *aliased_columns(rows="count(*)", events="sum(event_count)")
    )
    changes_df = (
        files_before_df.selectExpr("*", "true AS was")
        .join(
            files_after_df.selectExpr("*", "true AS is_now"),
            ["table_id", "file_id"],
            "full",
        )
        .join(file_stats_df, "file_id", "left")
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                files_restored="count_if(was IS NULL)",
                files_dropped="count_if(is_now IS NULL)",
                rows_before="sum(rows) FILTER (WHERE was)",
                rows_after="sum(rows) FILTER (WHERE is_now)",
                events_after="sum(events) FILTER (WHERE is_now)",
            )
        )
    )
    snapshot_ids_df = targets_df.selectExpr(
        "table_id", "snapshot_id AS from_snapshot_id", "target_id AS to_snapshot_id"
    )
    return snapshot_ids_df.join(changes_df, "table_id", "left").fillna(0)


def snapshot_rollback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    undo_hours: int = ROLLBACK_HOURS,
) -> DataFrame:
    """Roll back each table's last `undo_hours` of commits, writing only snapshot and file lists."""
    lake = Lake.in_folder(spark, data_dir)
    targets_df = materialize(select_rollback_targets(lake, undo_hours))
    output = resolve_output_folder(spark, "snapshot_rollback", output)
    return describe_rollback(
        lake, roll_back(lake, targets_df).publish(output), targets_df
    )
