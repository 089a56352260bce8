"""Snapshot history of the aggregate tables: per-commit changes and lineage."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import (
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from tidegate.operators.trees import Forest
from tidegate.sources.lake import COMMIT_ORDER, Lake, is_live
from tidegate.sources.storage import materialize


def count_changes(lake: Lake) -> DataFrame:
    """Count the added, removed and resulting live rows per table and `seq_no`.

    The total is a running sum of changes, which avoids joining each snapshot to its table's files.
    """
    live_row_count = "if(removed_seq <= added_seq, 0, row_count)"
    changes = lake.files.join(lake.rows_per_file(), "file_id").selectExpr(
        "table_id",
        f"""stack(2,
            added_seq, row_count, 0L, {live_row_count},
            removed_seq, 0L, row_count, -{live_row_count}) AS (seq_no, added, removed, net)""",
    )
    zero_counts = lake.snapshots.selectExpr("table_id", "seq_no", "0L", "0L", "0L")
    commit_changes = materialize(
        changes.where("seq_no IS NOT NULL")
        .union(zero_counts)
        .groupBy("table_id", "seq_no")
        .agg(
            *aliased_columns(
                added_records="sum(added)",
                removed_records="sum(removed)",
                net="sum(net)",
            )
        )
    )
    seq_order = Ordering.by_counter(["table_id"], "seq_no")
    return with_running_aggregates(
        commit_changes, seq_order, earlier=("sum", "net")
    ).selectExpr(
        "* EXCEPT (net, earlier)", "coalesce(earlier, 0) + net AS total_records"
    )


def describe_snapshots(lake: Lake) -> DataFrame:
    """Return every snapshot with its age, added, removed and total row counts, and net change."""
    snapshot_counts = materialize(
        lake.snapshots.join(count_changes(lake), ["table_id", "seq_no"])
    )
    with_previous = with_previous_row(
        snapshot_counts, COMMIT_ORDER, "previous", "total_records"
    )
    return (
        lake.with_is_latest(with_previous)
        .withColumn("now", lake.now())
        .selectExpr(
            "snapshot_id",
            "table_id",
            "committed_at",
            "operation",
            "previous.snapshot_id AS previous_id",
            "is_latest",
            "added_records",
            "removed_records",
            "total_records",
            "total_records - previous.total_records AS delta",
            f"{clock.elapsed('committed_at', 'now', HOUR_MS)} AS age_hours",
        )
    )


def snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of every aggregate table."""
    return describe_snapshots(Lake.in_folder(spark, data_dir))


def describe_latest(lake: Lake) -> DataFrame:
    """Return each table's latest snapshot with added and total row counts; nulls if it has none."""
    latest = lake.snapshots.join(lake.latest_snapshots(), "snapshot_id", "left_semi")
    file_row_counts = lake.files.join(lake.rows_per_file(), "file_id")
    totals = (
        join_summary(file_row_counts, lake.latest_snapshots(), "table_id")
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                added="sum(row_count) FILTER (WHERE added_seq = seq_no)",
                total=f"sum(row_count) FILTER (WHERE {is_live()})",
            )
        )
    )
    summaries = latest.join(totals, "table_id", "left").selectExpr(
        "table_id",
        "snapshot_id",
        "committed_at",
        "operation",
        "coalesce(added, 0) AS added_records",
        "coalesce(total, 0) AS total_records",
    )
    return lake.table_ids().join(summaries, "table_id", "left")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest commit of every aggregate table."""
    return describe_latest(Lake.in_folder(spark, data_dir))


def trace_ancestry(lake: Lake) -> DataFrame:
    """Find each snapshot's root, depth and fork point, and whether it is in the current lineage.

    To prevent cycles, a parent is ignored unless it is an earlier commit of the same table.
    """
    parents = lake.snapshots.selectExpr(
        "snapshot_id AS parent_id", "table_id", "seq_no AS parent_seq"
    )
    edges = lake.snapshots.join(parents, ["parent_id", "table_id"], "left").selectExpr(
        "snapshot_id AS node", "if(parent_seq < seq_no, parent_id, NULL) AS parent"
    )
    forest = Forest(edges)
    heads = lake.latest_snapshots().selectExpr("snapshot_id AS node")
    lineage = forest.with_ancestors(heads).selectExpr("node", "true AS current")
    flagged_edges = materialize(
        edges.join(lineage, "node", "left").fillna({"current": False})
    )
    # Remove the current lineage's edges so that each abandoned branch is rooted at its fork point.
    branch_roots = Forest(
        flagged_edges.selectExpr("node", "if(current, NULL, parent) AS parent")
    ).roots()
    fork_points = flagged_edges.where("current").selectExpr("node AS root")
    forks = branch_roots.where("depth > 0").join(fork_points, "root", "left_semi")
    return (
        lake.snapshots.selectExpr("snapshot_id AS node", "table_id")
        .join(forest.roots(), "node")
        .join(flagged_edges, "node")
        .join(forks.selectExpr("node", "root AS fork_id"), "node", "left")
        .selectExpr(
            "node AS snapshot_id",
            "table_id",
            "root AS root_id",
            "depth",
            "current AS in_current_lineage",
            "fork_id",
        )
    )


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots are in each table's current lineage and which were rolled back."""
    return trace_ancestry(Lake.in_folder(spark, data_dir))
