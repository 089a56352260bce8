"""Nightly maintenance of all aggregate tables: compaction, expiry, validation and reporting."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import (
    HOUR_MS,
    MAX_SNAPSHOT_AGE_MS,
    MAX_TABLE_ROWS,
    RETENTION_DAYS,
    TARGET_FILE_BYTES,
)
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.alerts import to_notifications
from tidegate.operators.commits import (
    set_live_files,
    build_snapshot_rows,
    prepare_next_commits,
)
from tidegate.operators.compaction import repartition_for_write, plan_compaction
from tidegate.operators.job_state import RUNNING, get_latest_polls
from tidegate.plans.upkeep.retention import (
    IS_EXPIRED,
    count_expired,
    plan_snapshot_expiry,
)
from tidegate.schemas import AGGREGATE_COLUMNS
from tidegate.sources.lake import COMPACTED_ROWS, Lake, is_live
from tidegate.sources.snapshot_table import SnapshotTable, append_to, file_id
from tidegate.sources.storage import materialize, resolve_output_folder

# Rows stay in their file's partition and keep their own type and date, even where those differ.
_PARTITION_COLUMNS = ["table_id", "file_event_type", "file_event_date"]
_COUNTS = ("files_before", "files_planned", "expired_snapshots", "row_count")


def validate(
    tables_df: DataFrame,
    max_rows: int = MAX_TABLE_ROWS,
    max_age_ms: int = MAX_SNAPSHOT_AGE_MS,
) -> DataFrame:
    """Add `too_large`, `stale` and `status` based on `row_count`, `committed_at` and `now`."""
    return tables_df.selectExpr(
        "*",
        f"row_count > {max_rows} AS too_large",
        f"coalesce(now - committed_at > {clock.interval(max_age_ms)}, false) AS stale",
    ).selectExpr("*", "if(too_large OR stale, 'fail', 'pass') AS status")


def validate_lake(
    lake: Lake, max_rows: int = MAX_TABLE_ROWS, max_age_ms: int = MAX_SNAPSHOT_AGE_MS
) -> DataFrame:
    """Check each table's row count and freshness, including tables with no snapshot yet."""
    table_stats_df = (
        lake.table_ids()
        .join(lake.latest_snapshots(), "table_id", "left")
        .join(lake.current_row_counts(), "table_id", "left")
        .fillna({"row_count": 0})
    )
    return validate(
        table_stats_df.withColumn("now", lake.now()), max_rows, max_age_ms
    ).selectExpr(
        "table_id",
        "snapshot_id",
        "row_count",
        f"{clock.elapsed('committed_at', 'now', HOUR_MS)} AS age_hours",
        "too_large",
        "stale",
        "status",
    )


def validate_snapshot(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_TABLE_ROWS,
    max_age_ms: int = MAX_SNAPSHOT_AGE_MS,
    now: datetime | None = None,
) -> DataFrame:
    """Run the nightly validation on every table as a standalone, read-only job."""
    return validate_lake(Lake.in_folder(spark, data_dir, now), max_rows, max_age_ms)


def compact_tables(
    lake: Lake,
    commits_df: DataFrame,
    output: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> tuple[DataFrame, Lake]:
    """Compact partitions of the tables in `commits_df` where doing so reduces the file count.

    Returns the compaction plan for all their partitions, and the lake with a `replace` snapshot for
    each changed table. The new snapshot has the same rows as the previous one and reuses its commit
    time, so compaction never makes a stale table look fresh.
    """
    files_df = lake.files_at(commits_df).selectExpr(
        "file_id",
        "size_bytes",
        "struct(table_id, event_type AS file_event_type, event_date AS file_event_date) AS folder",
    )
    plan_df = materialize(
        plan_compaction(files_df, ["folder"], target_bytes).select("folder.*", "*")
    )
    rewrite_plan_df = plan_df.where("rewrite")
    replaced_files_df = files_df.join(rewrite_plan_df, "folder")
    rewrite_rows_df = lake.rows.join(replaced_files_df, "file_id").selectExpr(
        *_PARTITION_COLUMNS,
        *AGGREGATE_COLUMNS,
        "files_after",
        "hash(file_id, window_start, country_code) AS spread",
    )
    repartitioned_df = repartition_for_write(
        rewrite_rows_df, _PARTITION_COLUMNS, rewrite_plan_df, target_bytes
    )
    table = SnapshotTable.like(
        repartitioned_df, f"{output}/{COMPACTED_ROWS}", _PARTITION_COLUMNS
    )
    staged_folders_df = table.stage(repartitioned_df)
    table.commit("append", staged_folders_df)

    changed_tables_df = commits_df.join(rewrite_plan_df, "table_id", "left_semi")
    seq_numbers_df = changed_tables_df.select("table_id", "seq_no", "next_seq")
    flagged_files_df = lake.files.join(seq_numbers_df, "table_id", "left").join(
        replaced_files_df.selectExpr("file_id", "true AS is_replaced"),
        "file_id",
        "left",
    )
    added_files_df = _describe_files(table, staged_folders_df).join(
        seq_numbers_df.selectExpr("table_id", "next_seq AS added_seq"), "table_id"
    )
    updated_files_df = set_live_files(
        flagged_files_df, f"({is_live()} AND is_replaced IS NULL)"
    )
    new_snapshots_df = build_snapshot_rows(
        changed_tables_df, "replace", time="committed_at"
    )
    return plan_df, replace(
        lake,
        snapshots=lake.snapshots.unionByName(new_snapshots_df),
        files=updated_files_df.unionByName(
            added_files_df, allowMissingColumns=True
        ).select(*lake.files.columns),
    )


def maintain(
    lake: Lake,
    output: str,
    target_bytes: int = TARGET_FILE_BYTES,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compact tables with a running job, expire old snapshots and validate the published result."""
    tables_df = materialize(
        prepare_next_commits(lake)
        .join(get_latest_polls(lake.polls()), "table_id", "full")
        .selectExpr("*", f"job_status <=> '{RUNNING}' AS is_running")
    )
    commits_df = tables_df.where("is_running AND snapshot_id IS NOT NULL")
    plan_df, compacted_lake = compact_tables(lake, commits_df, output, target_bytes)

    expiry_plan_df = plan_snapshot_expiry(lake, retention_days).join(
        commits_df, "table_id", "left_semi"
    )
    expired_df = materialize(expiry_plan_df.where(IS_EXPIRED))
    retained_df = compacted_lake.snapshots.join(expired_df, "snapshot_id", "left_anti")
    row_counts_df = (
        replace(compacted_lake, snapshots=retained_df)
        .publish(output)
        .current_row_counts()
    )

    file_counts_df = plan_df.groupBy("table_id").agg(
        *aliased_columns(
            files_before="sum(files_before)", files_planned="sum(files_after)"
        )
    )
    for counts_df in (file_counts_df, count_expired(expired_df), row_counts_df):
        tables_df = tables_df.join(counts_df, "table_id", "left")
    return validate(tables_df.fillna(0, list(_COUNTS))).selectExpr(
        "table_id",
        "if(is_running, status, 'skipped') AS status",
        *[
            f"if(is_running, {name}, NULL) AS {name}"
            for name in (*_COUNTS, "snapshot_id")
        ],
    )


def write_notifications(summary_df: DataFrame, job_name: str, output: str) -> None:
    """Append a row to `alerts` for each failed table and to `notes` for each maintained table."""
    detail_columns = ["table_id", "row_count", "snapshot_id"]
    for table_name, severity, condition, outcome in (
        ("alerts", "warning", "status = 'fail'", "failed validation"),
        ("notes", "info", "status != 'skipped'", "was maintained"),
    ):
        message_expr = (
            f"format_string('Table %d {outcome} (rows=%d)', table_id, row_count)"
        )
        notifications_df = to_notifications(
            summary_df.where(condition),
            job_name,
            severity,
            message_expr,
            detail_columns,
        )
        append_to(notifications_df, f"{output}/{table_name}")


def nightly_maintenance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    retention_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Run table maintenance and write the resulting lake, alerts and notes to `output`.

    Validation failures never stop the job, and the inputs are not modified. The output lake can be
    read by any table job, including this one.
    """
    job_name = "nightly_maintenance"
    output = resolve_output_folder(spark, job_name, output)
    lake = Lake.in_folder(spark, data_dir, now)
    summary_df = materialize(maintain(lake, output, target_bytes, retention_days))
    write_notifications(summary_df, job_name, output)
    return summary_df


def _describe_files(table: SnapshotTable, folders_df: DataFrame) -> DataFrame:
    return (
        table.scan(folders_df, "_metadata.file_path", "_metadata.file_size")
        .selectExpr(
            f"{file_id('file_path')} AS file_id",
            "table_id",
            "file_path",
            "file_event_type AS event_type",
            "file_event_date AS event_date",
            "file_size AS size_bytes",
        )
        .distinct()
    )
