"""Snapshot expiry and detection of unreachable data files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import DAY_MS, RETENTION_DAYS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.ordered import Ordering, with_running_aggregates
from tidegate.sources.lake import Lake, is_live
from tidegate.sources.snapshot_table import save
from tidegate.sources.storage import materialize, resolve_output_folder

IS_EXPIRED = "decision = 'expire'"


def plan_snapshot_expiry(lake: Lake, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Add `age_days` and an expiry `decision` to each snapshot. A table's latest never expires."""
    decision_expr = f"""CASE WHEN is_latest THEN 'keep_latest'
        WHEN committed_at < now - {clock.interval(retention_days * DAY_MS)} THEN 'expire'
        ELSE 'keep_recent' END"""
    return (
        lake.with_is_latest(lake.snapshots)
        .withColumn("now", lake.now())
        .selectExpr(
            *lake.snapshots.columns,
            f"{decision_expr} AS decision",
            f"{clock.elapsed('committed_at', 'now', DAY_MS)} AS age_days",
        )
    )


def get_retained_snapshots(expiry_plan_df: DataFrame) -> DataFrame:
    """Return the snapshots that are not marked for expiry."""
    return expiry_plan_df.where(f"NOT {IS_EXPIRED}").drop("decision", "age_days")


def count_expired(expiry_plan_df: DataFrame) -> DataFrame:
    """Return the `expired_snapshots` count for each table."""
    return expiry_plan_df.groupBy("table_id").agg(
        *aliased_columns(expired_snapshots=f"count_if({IS_EXPIRED})")
    )


def snapshot_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Write the retained snapshots and per-table expired counts, and return the expiry plan."""
    output = resolve_output_folder(spark, "snapshot_expiry", output)
    expiry_plan_df = materialize(
        plan_snapshot_expiry(Lake.in_folder(spark, data_dir, now), retention_days)
    )
    save(get_retained_snapshots(expiry_plan_df), f"{output}/table_snapshots")
    save(count_expired(expiry_plan_df), f"{output}/expired_per_table")
    return expiry_plan_df.selectExpr(
        "snapshot_id", "table_id", "committed_at", "decision", "age_days"
    )


def find_unreachable_files(lake: Lake, retained_df: DataFrame) -> DataFrame:
    """Return files that are not live in any retained snapshot, plus orphans that no commit lists.

    A file entry is reachable if and only if it is live in the first retained snapshot at or after
    the commit that added it. A running minimum finds that snapshot without joining each file to all
    of its table's snapshots. A file restored by a rollback has multiple entries and is retained if
    any of them is reachable.
    """
    commits_df = materialize(
        lake.files.selectExpr("table_id", "added_seq", "NULL AS kept_seq")
        .union(retained_df.selectExpr("table_id", "seq_no", "seq_no"))
        .groupBy("table_id", "added_seq")
        .agg(*aliased_columns(kept_seq="max(kept_seq)"))
    )
    descending_order = Ordering.by_counter(["table_id"], "added_seq").reversed()
    next_retained_df = with_running_aggregates(
        commits_df, descending_order, later_seq=("min", "kept_seq")
    )
    metadata_aggs = {
        name: f"max({name})" for name in ("table_id", "file_path", "size_bytes")
    }
    return (
        lake.files.join(next_retained_df, ["table_id", "added_seq"])
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                is_needed=f"any({is_live('coalesce(kept_seq, later_seq)')})",
                **metadata_aggs,
            )
        )
        .join(lake.rows_per_file(), "file_id", "full")
        .where("is_needed IS NOT TRUE")
        .selectExpr(
            "file_id",
            "if(table_id IS NULL, 'orphan', 'unreferenced') AS cause",
            "table_id",
            "file_path",
            "size_bytes",
            "coalesce(row_count, 0) AS row_count",
        )
    )


def unreachable_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Write and return the list of files eligible for deletion after expiry. Nothing is deleted."""
    lake = Lake.in_folder(spark, data_dir, now)
    unreachable_df = find_unreachable_files(
        lake, get_retained_snapshots(plan_snapshot_expiry(lake, retention_days))
    )
    return save(
        unreachable_df,
        f"{resolve_output_folder(spark, 'unreachable_files', output)}/deletion_list",
    )
