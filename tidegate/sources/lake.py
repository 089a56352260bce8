"""Versioned aggregate tables, represented by three DataFrames: snapshots, files and rows.

A table's snapshots are ordered by commit time, then by `seq_no`. A file and its rows are *live*
from the commit that added the file until the one that removed it.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import Ordering
from tidegate.schemas import AGGREGATE_COLUMNS, AGGREGATE_TABLE
from tidegate.sources.snapshot_table import SnapshotTable, file_id, save
from tidegate.sources.storage import Location
from tidegate.sources.tables import read_table

COMPACTED_ROWS = "compacted_rows"
_METADATA_TABLES = ("table_snapshots", "data_files")

COMMIT_ORDER = Ordering(
    keys=["table_id"],
    order=["committed_at", "seq_no", "snapshot_id"],
    block=clock.period_number("committed_at", HOUR_MS),
)


def is_live(seq_no: Sql = "seq_no") -> Sql:
    """Build a predicate for files that are live at commit `seq_no`; false if `seq_no` is null."""
    return f"coalesce(added_seq <= {seq_no} AND coalesce(removed_seq > {seq_no}, true), false)"


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the `committed_at`, `seq_no` and `snapshot_id` of each table's latest snapshot."""
    latest_expr = f"max(struct({', '.join(COMMIT_ORDER.order)}))"
    return (
        snapshots_df.groupBy("table_id")
        .agg(*aliased_columns(last=latest_expr))
        .selectExpr("table_id", "last.*")
    )


@dataclass(frozen=True)
class Lake:
    """A collection of tables. Ages are relative to `present`, by default the latest commit time.

    `folders` hold the rows: a data folder, followed by the outputs of maintenance jobs run on it.
    """

    snapshots: DataFrame
    files: DataFrame
    rows: DataFrame
    present: datetime | None = None
    folders: tuple[str, ...] = ()

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, now: datetime | None = None
    ) -> "Lake":
        """Load a lake from a data folder or from the published output of a maintenance job."""
        origin = Location(spark, f"{data_dir}/origin")
        if origin.exists():
            origin_df = origin.rows(
                "json", "published_ns bigint, folders array<string>"
            )
            folders = origin_df.selectExpr("max_by(folders, published_ns)").first()[0]
            metadata_dfs = (
                SnapshotTable(spark, f"{data_dir}/{name}").read()
                for name in _METADATA_TABLES
            )
        else:
            folders = [data_dir]
            metadata_dfs = (
                read_table(spark, data_dir, name) for name in _METADATA_TABLES
            )
        return cls(
            *metadata_dfs, _read_aggregate_rows(spark, folders), now, tuple(folders)
        )

    def publish(self, output_dir: str) -> "Lake":
        """Write the metadata tables and return the lake as `in_folder(output_dir)` would load it.

        Row data is not moved. File metadata is written before snapshot metadata. Earlier snapshots
        cannot see the file changes, so a failure between the two writes is harmless.
        """
        spark = self.files.sparkSession
        absolute_paths = (
            Location(spark, folder).absolute() for folder in (*self.folders, output_dir)
        )
        folders = tuple(dict.fromkeys(absolute_paths))
        files_df = save(self.files, f"{output_dir}/data_files")
        snapshots_df = save(self.snapshots, f"{output_dir}/table_snapshots")
        origin = {"published_ns": time.time_ns(), "folders": folders}
        Location(spark, f"{output_dir}/origin").add_record(origin)
        return Lake(
            snapshots_df,
            files_df,
            _read_aggregate_rows(spark, folders),
            self.present,
            folders,
        )

    def polls(self) -> DataFrame:
        """Read the controller's status polls of the jobs that write the tables."""
        return read_table(self.files.sparkSession, self.folders[0], "job_polls")

    def table_ids(self) -> DataFrame:
        """Return the distinct IDs of tables that are polled or have a snapshot."""
        return (
            self.polls()
            .select("table_id")
            .union(self.snapshots.select("table_id"))
            .distinct()
        )

    def now(self) -> Column:
        """Return the reference time as a column: `present`, or the latest commit time if unset."""
        if self.present is None:
            return global_aggregate(self.snapshots, "max(committed_at)")
        return F.expr(clock.timestamp_literal(self.present))

    def latest_snapshots(self) -> DataFrame:
        """Return the latest snapshot of each table that has one."""
        return get_latest_snapshots(self.snapshots)

    def with_is_latest(self, snapshots_df: DataFrame) -> DataFrame:
        """Add an `is_latest` column to a subset of the lake's snapshots."""
        latest_df = self.latest_snapshots().selectExpr("snapshot_id", "true AS found")
        return snapshots_df.join(latest_df, "snapshot_id", "left").selectExpr(
            "* EXCEPT (found)", "found IS NOT NULL AS is_latest"
        )

    def files_at(self, snapshots_df: DataFrame) -> DataFrame:
        """Return live files with `snapshot_id`, given at most one snapshot per table."""
        commits_df = snapshots_df.selectExpr("table_id", "snapshot_id", "seq_no")
        return (
            join_summary(self.files, commits_df, "table_id")
            .where(is_live())
            .drop("seq_no")
        )

    def rows_at(self, snapshots_df: DataFrame) -> DataFrame:
        """Return the rows live at the given snapshots, with their `table_id` and `snapshot_id`."""
        files_df = self.files_at(snapshots_df).selectExpr(
            "file_id", "table_id", "snapshot_id"
        )
        return self.rows.join(files_df, "file_id")

    def current_files(self) -> DataFrame:
        """Return the files live at each table's latest snapshot."""
        return self.files_at(self.latest_snapshots())

    def current_rows(self) -> DataFrame:
        """Return the rows live at each table's latest snapshot."""
        return self.rows_at(self.latest_snapshots())

    def rows_per_file(self) -> DataFrame:
        """Return the `row_count` of each non-empty file, whether or not a commit references it."""
        return self.rows.groupBy("file_id").agg(*aliased_columns(row_count="count(*)"))

    def current_row_counts(self) -> DataFrame:
        """Return the current `row_count` of each non-empty table."""
        file_row_counts_df = self.current_files().join(self.rows_per_file(), "file_id")
        return file_row_counts_df.groupBy("table_id").agg(
            *aliased_columns(row_count="sum(row_count)")
        )


def _read_aggregate_rows(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    compacted_tables = (
        SnapshotTable(spark, f"{folder}/{COMPACTED_ROWS}") for folder in folders
    )
    file_id_expr = f"{file_id('_metadata.file_path')} AS file_id"
    compacted_dfs = (
        table.read(None, file_id_expr).select("file_id", *AGGREGATE_COLUMNS)
        for table in compacted_tables
        if table.exists()
    )
    return reduce(
        DataFrame.unionByName,
        compacted_dfs,
        read_table(spark, folders[0], AGGREGATE_TABLE),
    )
