"""Utilities for folders and small files on any file system the Spark session can access."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.session import use_default_settings, runs_locally

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


class Location:
    """A path on a Hadoop-compatible file system. It deletes only its own scratch folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, child: str = ".") -> bool:
        """Return whether the path, or its named child, exists."""
        return self._system.exists(self._child(child))

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> bool:
        """Create the folder if it is missing. Return whether it was created."""
        was_missing = not self.exists()
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.path}")
        return was_missing

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._system.isFile(self._path)

    def rows(self, file_format: str, schema: str) -> DataFrame:
        """Read only the columns in `schema`. Return an empty DataFrame if the folder is missing."""
        reader = self.spark.read.format(file_format).schema(schema)
        df = reader.load([self.path] if self.exists() else [])
        return df.select(StructType.fromDDL(schema).names)

    def publish(self, child: str, content: bytes) -> bool:
        """Write a small file atomically. Return False if it already exists."""
        staging_path = self._child(_new_staging_name())
        stream = self._system.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._move(staging_path, child)

    def add_record(self, record: dict) -> None:
        """Append a record to the folder as a new JSON file."""
        self.publish(f"{uuid.uuid4().hex}.json", json.dumps(record).encode())

    def publish_file(self, child: str, df: DataFrame) -> bool:
        """Write a small DataFrame as one Parquet file, with the same semantics as `publish`."""
        with self.passing_scratch_folder(".draft") as staging_dir:
            df.coalesce(1).write.mode("append").parquet(staging_dir)
            pattern = self._child(f"{staging_dir.rpartition('/')[2]}/part-*")
            return self._move(self._system.globStatus(pattern)[0].getPath(), child)

    def publish_folder(self, child: str, df: DataFrame) -> None:
        """Write a Parquet folder atomically, unless it already exists."""
        if not self.exists(child):
            staging_name = _new_staging_name()
            df.write.parquet(f"{self.path}/{staging_name}")
            self._move(self._child(staging_name), child)

    def new_scratch_folder(self, prefix: str = "scratch") -> str:
        """Create a scratch subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_scratch_folder(self, prefix: str = "scratch") -> Iterator[str]:
        """Yield the path of a new scratch subfolder that is deleted when the context exits."""
        path = self.new_scratch_folder(prefix)
        try:
            yield path
        finally:
            hadoop_path = self._child(path.rpartition("/")[2])
            self._system.delete(hadoop_path, True)
            self._system.cancelDeleteOnExit(hadoop_path)

    def _move(self, staging_path: Any, child: str) -> bool:
        if not self.exists(child) and self._system.rename(
            staging_path, self._child(child)
        ):
            return True
        if not self.exists(child):
            raise OSError(f"cannot write {self.path}/{child}")
        return False

    def _child(self, name: str) -> Any:
        return self._path.suffix(f"/{name}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_mode_folder()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return `output_dir` if set, otherwise a unique path for the job under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once, write it to shared storage and return a plain scan of the result.

    This truncates the lineage, survives executor loss and gives downstream steps accurate size
    statistics.
    """
    spark = frame.sparkSession
    return _materialize_to_parquet(
        frame, Location(spark, get_shared_folder(spark)).new_scratch_folder()
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `materialize` whose tables are deleted when the context exits.

    Any result needed afterwards must be written or passed to `materialize` inside the context.
    """
    with Location(
        spark, get_shared_folder(spark)
    ).passing_scratch_folder() as scratch_dir:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


def _new_staging_name() -> str:
    """Return a unique hidden name that Spark's file readers ignore."""
    return f".draft-{uuid.uuid4().hex}"


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    with use_default_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@cache
def _local_mode_folder() -> str:
    """Return a local temp folder. In local mode, all tasks run on this machine and can share it."""
    return tempfile.mkdtemp(prefix="tidegate-")
