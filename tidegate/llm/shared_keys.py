"""Find the first document containing each hash key, across a very large number of small records.

A text produces about one record per word, so per-row overhead would far exceed the few bytes of
payload. Records are therefore shuffled as packed arrays. Each chunk of texts is pre-aggregated to
one record per key and hash-partitioned into buckets, and each bucket returns results for the keys
that occur in multiple documents. Even a hot key present in every text adds only one record per
chunk to its bucket. Results are regrouped by chunk, so a text's records are processed together.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate.llm.ragged import Ragged
from tidegate.llm.tasks import Batches, Columns, map_batches, iter_slices

_SLICE_BYTES, _SLICE_ROWS = 2**19, 2048
_CHUNK_RECORDS = 2**19
# Bytes of input text per bucket, used to derive the bucket count.
_BUCKET_BYTES = 2**21
_AGGREGATE_FIELDS = [("last_doc", "i8"), ("count", "u4"), ("is_marked", "?")]
_PACKED_RECORDS_SCHEMA = "bucket long, chunk long, records binary"


def build_keyed_records(
    key: np.ndarray,
    doc_id: np.ndarray,
    is_marked: np.ndarray | bool = False,
    **fields: np.ndarray,
) -> np.ndarray:
    """Build a structured array of records from the given columns.

    A key's first record is its minimum, ordered by `doc_id` and then by `fields`.
    """
    records = np.empty(
        len(key), _record_dtype({name: column.dtype for name, column in fields.items()})
    )
    aggregates = {"last_doc": doc_id, "count": 1, "is_marked": is_marked}
    for name, values in ({"key": key, "doc_id": doc_id} | fields | aggregates).items():
        records[name] = values
    return records


def map_shared_keys(
    texts_df: DataFrame,
    keyed: Callable[[pa.RecordBatch], np.ndarray],
    fields: dict[str, str],
    function: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    *,
    by: str = "text",
    size: int | None = None,
) -> DataFrame:
    """Apply `function` to records whose key occurs in multiple documents.

    `keyed` converts rows of `texts_df` to records (see `build_keyed_records`) with the extra field
    types given in `fields`. `function` receives the records and, for each, its key's first record.
    The first record also carries the key's aggregates: `last_doc`, the record `count` (capped at
    2^32 - 1), and whether any record `is_marked`.

    All records from one row are passed to the same call. `size` is the precomputed `total_bytes`
    of column `by`, if available.
    """
    size = total_bytes(texts_df, by) if size is None else size
    # Sort so that chunks are deterministic across task retries.
    requests_df = map_batches(
        texts_df.sortWithinPartitions(*texts_df.columns),
        partial(_scatter_to_buckets, keyed, by, size // _BUCKET_BYTES + 1),
        _PACKED_RECORDS_SCHEMA,
    )
    resolved_df = _map_groups(
        requests_df,
        "bucket",
        partial(_resolve_shared_keys, _record_dtype(fields)),
        _PACKED_RECORDS_SCHEMA,
    )
    return _map_groups(
        resolved_df,
        "chunk",
        partial(_apply_to_shared_records, _record_dtype(fields), function),
        schema,
    )


def total_bytes(texts_df: DataFrame, column: str = "text") -> int:
    """Return the total size in bytes of a string or binary column."""
    return texts_df.selectExpr(f"sum(octet_length({column}))").first()[0] or 0


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _record_dtype(fields: dict) -> np.dtype:
    return np.dtype(
        [("key", "u8"), ("doc_id", "i8"), *fields.items(), *_AGGREGATE_FIELDS]
    )


def _map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], Columns | None], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        if (columns := function(group)) is None:
            return arrow_schema.empty_table()
        return pa.table(list(columns), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def _iter_chunks(keyed: Callable, by: str, batches: Batches) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch[by], _SLICE_BYTES, _SLICE_ROWS):
            buffer.append(keyed(batch[row_slice]))
            num_records += len(buffer[-1])
            if num_records >= _CHUNK_RECORDS:
                yield _concat_records(buffer)
                buffer, num_records = [], 0
    if num_records:
        yield _concat_records(buffer)


def _scatter_to_buckets(
    keyed: Callable, by: str, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Hash-partition each chunk's first record per key into buckets.

    The chunk's remaining records are deferred to a passthrough bucket with a negative ID.
    """
    for chunk_index, records in enumerate(_iter_chunks(keyed, by, batches)):
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        order = np.argsort(records["key"])
        first_records, first_indices = _aggregate_groups(
            records, order, group_starts(records["key"][order])
        )
        bucket_ids = ((first_records["key"] >> 32) * buckets >> 32).astype(np.int64)
        starts = group_starts(bucket_ids)
        yield bucket_ids[starts], np.full(len(starts), chunk_id), _serialize_records(
            first_records, starts
        )
        deferred = records.take(np.delete(np.arange(len(records)), first_indices))
        if len(deferred):
            yield [~chunk_id], [chunk_id], [deferred.tobytes()]


def _resolve_shared_keys(layout: np.dtype, parcels: pa.Table) -> Columns | None:
    """Emit each record whose key occurs in multiple documents, then that key's first record."""
    bucket_id = parcels["bucket"][0].as_py()
    if bucket_id < 0:
        return parcels.columns
    requests = _deserialize_records(parcels, layout)
    order = np.argsort(requests.values["key"])
    starts = group_starts(requests.values["key"][order])
    first_records, _ = _aggregate_groups(requests.values, order, starts)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    shared_indices = np.flatnonzero(
        (first_records["last_doc"] > first_records["doc_id"])[group_ids]
    )
    if not len(shared_indices):
        return None
    sides = requests.values.take(shared_indices), first_records.take(
        group_ids[shared_indices]
    )
    pairs = np.hstack(
        [side.view(np.uint8).reshape(len(shared_indices), -1) for side in sides]
    )
    chunk_ids = np.repeat(parcels["chunk"].to_numpy(), requests.lengths)[shared_indices]
    starts = group_starts(chunk_ids)
    serialized_pairs = _serialize_records(pairs.ravel().view(layout), 2 * starts)
    return np.full(len(starts), bucket_id), chunk_ids[starts], serialized_pairs


def _apply_to_shared_records(
    layout: np.dtype, function: Callable, parcels: pa.Table
) -> Columns | None:
    """Join a chunk's deferred records to its resolved keys and apply `function` to all matches."""
    is_resolved = parcels["bucket"].to_numpy() >= 0
    if not is_resolved.any():
        return None
    pairs = _deserialize_records(parcels.filter(is_resolved), layout).values
    deferred = _deserialize_records(parcels.filter(~is_resolved), layout).values
    order = 2 * np.argsort(pairs["key"][::2])
    keys = pairs["key"][order]
    key_indices = np.minimum(np.searchsorted(keys, deferred["key"]), len(keys) - 1)
    matched_indices = np.flatnonzero(keys[key_indices] == deferred["key"])
    records = _concat_records([pairs.take(order), deferred.take(matched_indices)])
    return function(
        records,
        pairs.take(np.concatenate([order, order[key_indices[matched_indices]]]) + 1),
    )


def _aggregate_groups(
    records: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first record of each group in `order`, with group aggregates, and its index."""
    groups = Ragged(order, np.append(starts, len(order)))
    first_indices = order[starts]
    multi_record_groups = np.flatnonzero(groups.lengths > 1)
    candidates = members = groups.take(multi_record_groups)
    for name in records.dtype.names[1 : -len(_AGGREGATE_FIELDS)]:
        values = records[name][candidates.values]
        minima = np.minimum.reduceat(values, candidates.starts)
        candidates = candidates.where(values == np.repeat(minima, candidates.lengths))
    first_indices[multi_record_groups] = candidates.values[candidates.starts]
    first_records = records.take(first_indices)
    member_records = records.take(members.values)
    for name in ("last_doc", "is_marked"):
        first_records[name][multi_record_groups] = np.maximum.reduceat(
            member_records[name], members.starts
        )
    counts = np.add.reduceat(member_records["count"], members.starts, dtype=np.int64)
    first_records["count"][multi_record_groups] = np.minimum(
        counts, np.iinfo(np.uint32).max
    )
    return first_records, first_indices


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid a field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _serialize_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    return Ragged(records, np.append(starts, len(records))).to_binary()


def _deserialize_records(parcels: pa.Table, layout: np.dtype) -> Ragged:
    return Ragged.from_binary(parcels["records"].combine_chunks(), layout)
