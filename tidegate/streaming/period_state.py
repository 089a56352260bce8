"""Non-expiring streaming state, stored in a table partitioned by time period.

Spark's state store can only evict old state using a watermark, which also drops late data. Here
each micro-batch reads only the periods it affects and appends new rows, so its cost does not grow
with the history and no message is dropped as late.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidegate.sources.snapshot_table import FOLDER_PARTITION, BatchId, SnapshotTable

COMPACTION_INTERVAL_BATCHES = 16


class PeriodState:
    """A state table with the schema of `rows`, which must include a `period` column.

    The optional `fold` function merges the rows of each period during compaction.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.table = SnapshotTable.like(rows, path, ["period"])
        self._fold = fold

    def of_periods(self, rows: DataFrame) -> DataFrame:
        """Read the stored state for the periods present in `rows`."""
        return self.table.scan(self.table.folders_with(rows, ["period"]))

    def add(self, rows: DataFrame, batch: BatchId) -> None:
        """Append a batch idempotently, and regularly compact each period's folders into one."""
        self.table.append(rows, batch)
        if (batch.number + 1) % COMPACTION_INTERVAL_BATCHES:
            return
        folder_count_expr = (
            f"count(*) OVER (PARTITION BY {FOLDER_PARTITION}) AS siblings"
        )
        folders_to_compact = (
            self.table.folders()
            .selectExpr("*", folder_count_expr)
            .where("siblings > 1")
        )
        folders_to_compact = folders_to_compact.select("folder")
        state_df = self.table.scan(folders_to_compact)
        compacted_df = self.table.clustered(
            self._fold(state_df) if self._fold else state_df
        )
        self.table.commit("replace", self.table.stage(compacted_df), folders_to_compact)
