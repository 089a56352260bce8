"""Catalog tables backed by an installed table format, and snapshot table registration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.sql_text import quote_literal
from tidegate.sources.snapshot_table import (
    COMMIT_SCHEMA,
    SnapshotTable,
    logical_column_exprs,
    data_folder_expr,
    data_table_schema,
)

_PATH_PROPERTY = "tidegate.path"

# Built-in file formats whose partitions must be recovered before the catalog can see them.
_FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class CatalogTable:
    """A table named `[catalog.]namespace.table`. Its format (`provider`) manages any snapshots."""

    spark: SparkSession
    name: str
    provider: str

    def __post_init__(self) -> None:
        if "." not in self.name:
            raise ValueError(f"the table name {self.name!r} must include its namespace")

    def create_if_absent(self, schema: str, partition_by: Sequence[str] = ()) -> bool:
        """Create the namespace and an empty table if missing. Return False if the table exists."""
        if self.spark.catalog.tableExists(self.name):
            return False
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {self.provider} {partition_clause}"
        )
        return True

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read the current rows, or a given snapshot if the format supports time travel."""
        if snapshot_id is not None:
            return self.spark.sql(
                f"SELECT * FROM {self.name} VERSION AS OF {snapshot_id:d}"
            )
        if self.provider in _FILE_FORMATS and self._is_partitioned():
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _is_partitioned(self) -> bool:
        return any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        )


def register(table: SnapshotTable, name: str) -> None:
    """Register a snapshot table in the catalog as a view of its latest snapshot.

    The view joins the external tables `<name>_data` and `<name>_commits`. As with any Parquet
    table, a SQL session must run `REFRESH TABLE` on both to see later commits.
    """
    spark, snapshot = table.spark, table.snapshot()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    for subdir, schema in (
        ("data", data_table_schema(snapshot)),
        ("commits", COMMIT_SCHEMA),
    ):
        location = quote_literal(f"{table.path}/{subdir}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_{subdir} ({schema}) USING parquet LOCATION {location}"
        )
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {name}
        TBLPROPERTIES ('{_PATH_PROPERTY}' = {quote_literal(table.path)}) AS
        SELECT {", ".join(logical_column_exprs(snapshot))} FROM {name}_data
        WHERE {data_folder_expr(snapshot)} IN (
            SELECT folder FROM {name}_commits
            WHERE snapshot_id = (SELECT max(snapshot_id) FROM {name}_commits))""")
    if _get_registered_path(spark, name) != table.path:
        raise ValueError(f"the name {name} belongs to another table")


def open_table(spark: SparkSession, name_or_path: str) -> SnapshotTable | CatalogTable:
    """Open a table by catalog name or by path."""
    path = (
        name_or_path
        if "/" in name_or_path
        else _get_registered_path(spark, name_or_path)
    )
    if path:
        return SnapshotTable(spark, path)
    details_df = spark.sql(f"DESCRIBE EXTENDED {name_or_path}")
    provider_row = details_df.where("col_name = 'Provider'").first()
    return CatalogTable(
        spark, name_or_path, provider_row.data_type if provider_row else "view"
    )


def _get_registered_path(spark: SparkSession, name: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_PATH_PROPERTY)
