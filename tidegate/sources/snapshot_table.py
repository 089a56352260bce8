"""A partitioned Parquet table with atomic commits and time travel.

It consists of two plain Parquet tables. Each change writes new folders under `data`, then adds one
file to `commits` listing all folders that are live in the new snapshot. A snapshot is read by
semi-joining the data with that list, so a job that fails before committing leaves the table
unchanged, and no file is ever overwritten or deleted.

    <table>/data/commit=<id>/event_type=click/event_date=2025-03-10/part-*.parquet
    <table>/commits/<snapshot id>.parquet

Only one job at a time may replace rows. Another may append concurrently.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions.clock import utc_now
from tidegate.functions.sql_text import Sql, quote_literal, quote_literals
from tidegate.schemas import EVENT_TYPES
from tidegate.session import cached, use_default_settings
from tidegate.sources.literals import from_records
from tidegate.sources.storage import Location

# Each commit has one row of snapshot metadata, plus one row per live `folder`.
COMMIT_SCHEMA = (
    "snapshot_id bigint, folder string, operation string, committed_at timestamp_ntz, "
    "schema string, partition_by array<string>, marks map<string, bigint>, oldest_kept_id bigint"
)

# The partition path within a `folder`, such as `event_type=click/event_date=2025-03-10`.
FOLDER_PARTITION: Sql = "regexp_extract(folder, '/(.*)', 1)"

# String partition columns hold event types. Known types get their own folder. Others are hashed
# into buckets so bad data cannot inflate the partition count; the data files keep the exact values.
_NUM_HASH_BUCKETS = 8
_HASH_BUCKET_PREFIX = "~"
_NULL_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"

# Load up to this many folders by explicit path, so small changes avoid listing the whole table.
_MAX_NAMED_FOLDERS = 1000

# The cost of a small partitioned write depends on file count, not size, so avoid coalescing tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class SchemaConflictError(ValueError):
    """The input columns conflict with the table's schema."""


class UnknownSnapshotError(LookupError):
    """The requested snapshot does not exist or has expired."""


class BatchId(NamedTuple):
    """An idempotency key for a writer's numbered batch, such as a streaming micro-batch."""

    writer: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. `marks` maps each writer to its last batch number."""

    schema: str
    partition_by: list[str]
    snapshot_id: int = 0
    operation: str = "create"
    marks: dict[str, int] = field(default_factory=dict)
    oldest_kept_id: int = 0

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column names to data types."""
        return dict(column.split(" ", 1) for column in self.schema.split(", "))


class SnapshotTable:
    """A handle to the table at `path`. Folder lists are DataFrames with a `folder` column."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.data_path = f"{path}/data"
        self.commits_path = f"{path}/commits"
        self._last_seen: Snapshot | None = None

    @classmethod
    def like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> "SnapshotTable":
        """Open the table at `path`, creating it with the schema of `df` if it does not exist."""
        table = cls(df.sparkSession, path)
        table.create_if_absent(df.schema, partition_by)
        return table

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._has_commit(0)

    def create_if_absent(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> bool:
        """Create an empty table as snapshot 0. Return False if the table already exists."""
        if self.exists():
            return False
        Location(self.spark, self.data_path).make_folder()
        return self._publish(
            Snapshot(_to_ddl(_column_types(schema)), list(partition_by)), None
        )

    def snapshot(self, snapshot_id: int | None = None) -> Snapshot:
        """Return the snapshot with the given ID, by default the latest."""
        latest = self._last_seen = self._described(self._latest_id())
        if snapshot_id is None:
            return latest
        if not latest.oldest_kept_id <= snapshot_id <= latest.snapshot_id:
            raise UnknownSnapshotError(f"{self.path} has no snapshot {snapshot_id}")
        return self._described(snapshot_id)

    def commits(self) -> DataFrame:
        """Read the commits table, including expired snapshots."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def history(self) -> DataFrame:
        """Return the ID, operation and UTC commit time of each retained snapshot."""
        is_retained = (
            f"folder IS NULL AND snapshot_id >= {self.snapshot().oldest_kept_id}"
        )
        return (
            self.commits()
            .where(is_retained)
            .select("snapshot_id", "operation", "committed_at")
        )

    def folders(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the folders that are live at a snapshot, by default the latest."""
        snapshot_id = (snapshot or self.snapshot()).snapshot_id
        folders_df = (
            self._commit(snapshot_id)
            .where("startswith(folder, 'commit=')")
            .select("folder")
        )
        return folders_df if snapshot_id else folders_df.limit(0)

    def has_batch(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and self.snapshot().marks.get(batch.writer, -1) >= batch.number
        )

    def read(self, snapshot_id: int | None = None, *extra_exprs: Sql) -> DataFrame:
        """Read a snapshot, by default the latest, using that snapshot's schema."""
        snapshot = self.snapshot(snapshot_id)
        return self._rows(
            snapshot, self.folders(snapshot), [self.data_path], extra_exprs
        )

    def scan(self, folders_df: DataFrame, *extra_exprs: Sql) -> DataFrame:
        """Read the given folders. `extra_exprs` may reference Spark's `_metadata` column."""
        return self._rows(
            self.snapshot(), folders_df, self._paths_to_list(folders_df), extra_exprs
        )

    def files(self, folders_df: DataFrame) -> DataFrame:
        """List the data files in the given folders and their sizes, without reading the files."""
        return self._listing(self._paths_to_list(folders_df)).join(
            folders_df, "folder", "left_semi"
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows. Nothing is committed if `df` is empty."""
        if self.has_batch(batch):
            return
        path = self._write(self.clustered(df))
        if not self.spark.read.schema("_ int").parquet(path).isEmpty():
            self.commit("append", self._listing([path]).select("folder"), batch=batch)

    def overwrite(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Replace all rows."""
        if not self.has_batch(batch):
            old_folders_df = self.folders()
            self.commit(
                "overwrite", self.stage(self.clustered(df)), old_folders_df, batch
            )

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        batch: BatchId | None = None,
        insert_condition: Sql = "true",
    ) -> None:
        """Delete rows with a key in `source_df` and insert source rows meeting the condition."""

        def merge(target_df: DataFrame) -> DataFrame:
            unmatched_df = target_df.join(
                source_df.select(*keys), list(keys), "left_anti"
            )
            return source_df.where(insert_condition).unionByName(unmatched_df)

        self.rewrite_matching(source_df, keys, merge, batch)

    def rewrite_matching(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Rewrite the folders that may contain a key in `source_df` by applying `merge_fn`.

        All other folders are left unchanged. Keys must not be null.
        """
        if self.has_batch(batch):
            return
        if self.snapshot().snapshot_id == 0:
            self.append(merge_fn(self.read()), batch)
            return
        with cached(source_df), cached(
            self.folders_with(source_df, keys)
        ) as affected_folders_df:
            if affected_folders_df.isEmpty():
                self.append(merge_fn(self.scan(affected_folders_df)), batch)
            else:
                merged_df = self.clustered(merge_fn(self.scan(affected_folders_df)))
                self.commit(
                    "overwrite", self.stage(merged_df), affected_folders_df, batch
                )

    def folders_with(self, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the live folders that may contain a key in `source_df`."""
        snapshot = self.snapshot()
        if set(snapshot.partition_by) <= set(keys):
            partitions_df = source_df.selectExpr(
                f"{partition_name_expr(snapshot)} AS partition"
            ).distinct()
            join_condition = F.expr(f"{FOLDER_PARTITION} = partition")
            return self.folders(snapshot).join(
                partitions_df, join_condition, "left_semi"
            )
        target_df = self.read(snapshot.snapshot_id, "_folder AS folder")
        return (
            target_df.join(source_df.select(*keys), list(keys), "left_semi")
            .select("folder")
            .distinct()
        )

    def add_columns(self, schema: str) -> None:
        """Add nullable columns without rewriting files. They read as null for existing rows."""
        existing_columns = self.snapshot().columns
        new_columns = _column_types(schema)
        if conflicts := new_columns.keys() & existing_columns.keys():
            raise SchemaConflictError(
                f"{self.path} already has {', '.join(sorted(conflicts))}"
            )
        self.commit("add_columns", schema=_to_ddl(existing_columns | new_columns))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition to reduce file count, splitting skewed partitions."""
        snapshot = self.snapshot()
        if not snapshot.partition_by:
            return df
        keyed_df = df.selectExpr("*", f"{partition_name_expr(snapshot)} AS _partition")
        return keyed_df.hint("rebalance", "_partition").drop("_partition")

    def stage(self, df: DataFrame) -> DataFrame:
        """Write rows to new, uncommitted folders and return those folders."""
        return self._listing([self._write(df)]).select("folder")

    def commit(
        self,
        operation: str,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
        batch: BatchId | None = None,
        **snapshot_updates: str | int,
    ) -> None:
        """Commit the staged `added` folders in place of `removed`, with any `snapshot_updates`."""
        while True:
            latest = self.snapshot()
            live_folders_df = self.folders(latest)
            live_folders_df = (
                live_folders_df
                if removed is None
                else live_folders_df.join(removed, "folder", "left_anti")
            )
            next_snapshot = replace(
                latest,
                snapshot_id=latest.snapshot_id + 1,
                operation=operation,
                marks=latest.marks | dict([batch] if batch else []),
                **snapshot_updates,
            )
            if self._publish(
                next_snapshot,
                live_folders_df if added is None else live_folders_df.union(added),
            ):
                return

    def _publish(self, snapshot: Snapshot, folders_df: DataFrame | None) -> bool:
        """Write a snapshot's commit file. Return False if a concurrent commit took its ID."""
        commit_df = from_records(self.spark, [asdict(snapshot)], COMMIT_SCHEMA)
        if folders_df is not None:
            distinct_folders_df = folders_df.coalesce(1).distinct()
            commit_df = commit_df.unionByName(
                distinct_folders_df, allowMissingColumns=True
            )
        metadata_exprs = {
            "snapshot_id": f"{snapshot.snapshot_id}L",
            "committed_at": utc_now(),
        }
        commit_df = commit_df.withColumns(
            {name: F.expr(expr) for name, expr in metadata_exprs.items()}
        )
        commits_location = Location(self.spark, self.commits_path)
        if is_published := commits_location.publish_file(
            f"{snapshot.snapshot_id}.parquet", commit_df
        ):
            self._last_seen = snapshot
        return is_published

    def _has_commit(self, snapshot_id: int) -> bool:
        return Location(self.spark, self.commits_path).exists(f"{snapshot_id}.parquet")

    def _latest_id(self) -> int:
        if not self._last_seen and not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        # Use exponential search to avoid listing the ever-growing commits folder.
        latest_id = self._last_seen.snapshot_id if self._last_seen else 0
        step = 1
        while (commit_exists := self._has_commit(latest_id + step)) or step > 1:
            latest_id, step = (
                (latest_id + step, 2 * step) if commit_exists else (latest_id, 1)
            )
        return latest_id

    def _commit(self, snapshot_id: int) -> DataFrame:
        path = f"{self.commits_path}/{snapshot_id}.parquet"
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def _described(self, snapshot_id: int) -> Snapshot:
        if self._last_seen and self._last_seen.snapshot_id == snapshot_id:
            return self._last_seen
        metadata_df = (
            self._commit(snapshot_id)
            .where("folder IS NULL")
            .drop("folder", "committed_at")
        )
        return Snapshot(**metadata_df.first().asDict())

    def _write(self, df: DataFrame) -> str:
        snapshot = self.snapshot()
        input_types = _column_types(df.schema)
        if conflicts := [
            name
            for name in input_types
            if snapshot.columns.get(name) != input_types[name]
        ]:
            conflicting_ddl = _to_ddl({name: input_types[name] for name in conflicts})
            raise SchemaConflictError(
                f"{self.path} has {snapshot.schema} and not {conflicting_ddl}"
            )
        output_df = df.selectExpr(
            *[f"`{name}`" for name in input_types if name not in snapshot.partition_by],
            *[
                f"{name} AS exact_{name}"
                for name in _string_partition_columns(snapshot)
            ],
            *[
                f"{_partition_value_expr(snapshot, name)} AS {name}"
                for name in snapshot.partition_by
            ],
        )
        path = f"{self.data_path}/commit={uuid.uuid4().hex}"
        settings = _SMALL_PARTITION_SETTINGS if snapshot.partition_by else {}
        with use_default_settings(df.sparkSession, settings):
            output_df.write.partitionBy(*snapshot.partition_by).parquet(path)
        return path

    def _rows(
        self,
        snapshot: Snapshot,
        folders_df: DataFrame,
        paths: Sequence[str],
        extra_exprs: Sequence[Sql],
    ) -> DataFrame:
        reader = self.spark.read.format("parquet").schema(data_table_schema(snapshot))
        data_df = self._load(reader.option("basePath", self.data_path), paths)
        data_df = data_df.selectExpr(
            "*", "_metadata", f"{data_folder_expr(snapshot)} AS _folder"
        )
        live_df = data_df.join(folders_df.toDF("_folder"), "_folder", "left_semi")
        quoted_columns = [f"`{name}`" for name in snapshot.columns]
        if not _string_partition_columns(snapshot):
            return live_df.selectExpr(*quoted_columns, *extra_exprs)
        # Scan hash buckets separately so that partition pruning still works on the other folders.
        is_hashed = f"contains(_folder, '={_HASH_BUCKET_PREFIX}')"
        hashed_df = live_df.where(is_hashed).selectExpr(
            *logical_column_exprs(snapshot), *extra_exprs
        )
        return (
            live_df.where(f"NOT {is_hashed}")
            .selectExpr(*quoted_columns, *extra_exprs)
            .union(hashed_df)
        )

    def _listing(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return self._load(reader, paths).selectExpr(
            "path AS file_path",
            "length AS size_bytes",
            "regexp_extract(path, '.*/(commit=[0-9a-f]+.*)/', 1) AS folder",
        )

    def _paths_to_list(self, folders_df: DataFrame) -> list[str]:
        folder_rows = folders_df.coalesce(1).take(_MAX_NAMED_FOLDERS + 1)
        if len(folder_rows) > _MAX_NAMED_FOLDERS:
            return [self.data_path]
        return sorted({f"{self.data_path}/{row.folder}" for row in folder_rows})

    def _load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        # Spark runs a job to list a large set of folders, by default with one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with use_default_settings(self.spark, settings):
            return reader.load(list(paths))


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or overwrite the table at `path` with `df`, then read it back."""
    table = SnapshotTable.like(df, path, partition_by)
    table.overwrite(df)
    return table.read()


def append_to(df: DataFrame, path: str, batch: BatchId | None = None) -> None:
    """Append `df` to the table at `path`, creating the table if it does not exist."""
    SnapshotTable.like(df, path).append(df, batch)


def partition_name_expr(snapshot: Snapshot) -> Sql:
    """Build an expression for the name of the partition that a row belongs to."""
    return _partition_path_expr(
        {name: _partition_value_expr(snapshot, name) for name in snapshot.partition_by}
    )


def data_table_schema(snapshot: Snapshot) -> str:
    """Return the physical schema of the `data` table as a DDL string."""
    table_columns = {
        f"`{name}`": data_type for name, data_type in snapshot.columns.items()
    }
    exact_columns = {
        f"exact_{name}": "string" for name in _string_partition_columns(snapshot)
    }
    return _to_ddl(table_columns | exact_columns | {"commit": "string"})


def data_folder_expr(snapshot: Snapshot) -> Sql:
    """Build an expression for the folder that contains a row of the `data` table."""
    return _partition_path_expr(
        {name: name for name in ("commit", *snapshot.partition_by)}
    )


def logical_column_exprs(snapshot: Snapshot) -> list[Sql]:
    """Build expressions that project any row of the `data` table to the logical schema."""
    string_partition_cols = _string_partition_columns(snapshot)
    return [
        f"exact_{c} AS {c}" if c in string_partition_cols else f"`{c}`"
        for c in snapshot.columns
    ]


def file_id(path: Sql) -> Sql:
    """Build an expression for a numeric file ID that is independent of the table's location."""
    return f"shiftrightunsigned(xxhash64(substring_index({path}, '/commit=', -1)), 1)"


def _partition_path_expr(value_exprs: Mapping[str, Sql]) -> Sql:
    segments = [
        f"'{name}=' || coalesce(string({expr}), '{_NULL_FOLDER_NAME}')"
        for name, expr in value_exprs.items()
    ]
    return f"concat_ws({', '.join([quote_literal('/'), *segments])})"


def _partition_value_expr(snapshot: Snapshot, name: str) -> Sql:
    if name not in _string_partition_columns(snapshot):
        return name
    bucket_expr = f"'{_HASH_BUCKET_PREFIX}' || crc32({name}) % {_NUM_HASH_BUCKETS}"
    return f"if({name} IN ({quote_literals(EVENT_TYPES)}), {name}, {bucket_expr})"


def _string_partition_columns(snapshot: Snapshot) -> list[str]:
    return [
        name for name in snapshot.partition_by if snapshot.columns[name] == "string"
    ]


def _column_types(schema: StructType | str) -> dict[str, str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {column.name: column.dataType.simpleString() for column in fields}


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
