"""Build the metadata changes that commit one new snapshot to each of several lake tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql, quote_literal
from tidegate.sources.lake import Lake


def prepare_next_commits(lake: Lake) -> DataFrame:
    """Return each table's latest snapshot with `next_seq` and `now` for its next commit.

    `next_seq` is greater than every sequence number in the table's snapshots and files.
    """
    used_seqs = lake.files.selectExpr(
        "table_id", "greatest(added_seq, removed_seq) AS seq_no"
    ).union(lake.snapshots.selectExpr("table_id", "seq_no"))
    next_seqs = used_seqs.groupBy("table_id").agg(
        *aliased_columns(next_seq="max(seq_no) + 1")
    )
    return (
        lake.latest_snapshots()
        .join(next_seqs, "table_id")
        .withColumn("now", lake.now())
    )


def build_snapshot_rows(
    commits: DataFrame,
    operation: str,
    parent: str = "snapshot_id",
    time: Sql = "greatest(now, committed_at)",
) -> DataFrame:
    """Build snapshot rows for commits selected from the output of `prepare_next_commits`."""
    return commits.selectExpr(
        "shiftrightunsigned(xxhash64(table_id, next_seq, snapshot_id), 1) AS snapshot_id",
        "table_id",
        "next_seq AS seq_no",
        f"{parent} AS parent_id",
        f"{time} AS committed_at",
        f"{quote_literal(operation)} AS operation",
    )


def set_live_files(files: DataFrame, live_condition: Sql) -> DataFrame:
    """Update a file list so exactly the files matching `live_condition` are live at `next_seq`.

    Files with a null `next_seq` are unchanged and must not match the condition. A matching file
    that was previously removed gets a new entry, so earlier snapshots are unaffected.
    """
    removed_seq = f"coalesce(removed_seq, if({live_condition}, NULL, next_seq))"
    restored = files.where(f"{live_condition} AND removed_seq IS NOT NULL").withColumns(
        {"added_seq": F.col("next_seq"), "removed_seq": F.lit(None).cast("bigint")}
    )
    return files.withColumn("removed_seq", F.expr(removed_seq)).unionByName(restored)
