"""Helpers for running this package's array code in Spark tasks, on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidegate
from tidegate.sources.storage import Location, get_shared_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns in `schema` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    by: str = "text",
    max_bytes: int = 2**20,
    max_rows: int = 2048,
) -> DataFrame:
    """Apply `func` to batch slices that contain about `max_bytes` of data in the column `by`."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_slices(batch[by], max_bytes, max_rows):
                yield func(batch[row_slice])

    return map_batches(df, process_partition, schema)


def iter_slices(values: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def batches_to_rows(batches: Batches, step: int = 1024) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples, converting `step` rows at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, step).columns)
            )


def rows_to_columns(rows: Iterable[tuple], step: int = 4096) -> Iterator[Columns]:
    """Convert rows to columnar batches of at most `step` rows. The inverse of `batches_to_rows`."""
    for batch in batched(rows, step):
        yield list(zip(*batch))


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a file to shared storage, readable by all executors for the application's lifetime."""
    folder = Location(spark, get_shared_folder(spark)).new_scratch_folder()
    name = f"tidegate-{uuid.uuid4().hex}{suffix}"
    Location(spark, folder).publish(name, content)
    return f"{folder}/{name}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(tidegate.__file__).parent
    # If the package is not a directory, it came from an archive already distributed by `--py-files`.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    sc.addPyFile(distribute_file(spark, ".zip", buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)
