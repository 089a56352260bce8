"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tidegate import crosscheck
from tidegate.schemas import MAIN_TOPIC, TABLE_SCHEMAS
from tidegate.sources.snapshot_table import SnapshotTable

NOW = datetime(2025, 3, 10, 12)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel: pass as a field value to `make_payload` to omit that key.
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map": pa.map_(pa.string(), pa.string()),
}


def to_epoch_millis(time):
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_event(time=NOW, **overrides):
    """Build a synthetic event from valid defaults and the given field overrides."""
    defaults = {
        "event_id": "event-1",
        "user_id": "ada",
        "session_id": "visit-1",
        "event_type": "play",
        "page_url": "https://media.example.test/watch",
        "country_code": "NZ",
        "device_type": "tv",
        "timestamp_ms": to_epoch_millis(time),
        "duration_ms": 250,
        "extra": {"ua": "Viewer/2.0"},
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def make_payload(time=NOW, **overrides):
    return json.dumps(make_event(time, **overrides), ensure_ascii=False).encode()


def make_message(offset, payload, arrived_at=NOW, partition=0, key=None):
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": arrived_at,
        "msg_key": key,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_dead_letter(event, reason, failed_at="2025-03-10T12:00:00+00:00"):
    text = event.decode() if isinstance(event, bytes) else event
    return json.dumps(
        {"event": text, "reason": reason, "failed_at": failed_at}
    ).encode()


def make_stored_event(time=NOW, **overrides):
    return make_event(time, **{"ingested_at": time} | overrides)


def create_arrow_table(name, rows):
    ddl = TABLE_SCHEMAS[name].replace("map<string, string>", "map")
    columns = (column.split() for column in ddl.split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, name, rows):
    """Create a DataFrame from dicts or tuples, using the named table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def create_topic_df(spark, payloads):
    """Create a topic DataFrame with one message per payload, starting at offset 0."""
    return create_df(
        spark, MAIN_TOPIC, [make_message(*pair) for pair in enumerate(payloads)]
    )


def add_rows(folder, name, rows):
    """Append one Parquet file to a table in `folder` atomically, as streaming reads require."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(create_arrow_table(name, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def write_tables(folder, **tables):
    """Write every input table to `folder`. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted_by_offset(rows):
    return sorted(rows.collect(), key=lambda row: row.msg_offset)


def read_snapshot_table(spark, path):
    return SnapshotTable(spark, path).read()


def measure_shuffle_write(spark, action):
    """Run `action` and return the shuffle records and bytes written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return (
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def read_report_text(folder):
    return "".join(part.read_text() for part in sorted(Path(folder).glob("*/part-*")))


def assert_same_rows(actual, expected):
    """Assert that DataFrames or Arrow tables match on the expected columns, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    actual_counts, expected_counts = (
        _row_counts(table, expected.column_names) for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected!r:.900}\nmissing {missing!r:.900}"


class SqlResults:
    """DuckDB reference results for a data directory. Shared SQL steps are computed once."""

    def __init__(self, folder):
        self.database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self.database.sql(f"CREATE VIEW {name} AS FROM '{files}'")

    def __getitem__(self, name):
        for step, query in crosscheck.load_sql_steps(name).items():
            self.database.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.database.table(name).to_arrow_table()


@contextmanager
def side_by_side(request, run):
    """Yield a dict of `run(job)` futures, one per `job` value in the module's selected tests.

    Query planning dominates runtime on small inputs, so several jobs can run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    callspecs = (getattr(item, "callspec", None) for item in tests)
    jobs = dict.fromkeys(
        spec.params["job"] for spec in callspecs if spec and "job" in spec.params
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


def _row_counts(table, columns):
    rows = zip(*(table[column].to_pylist() for column in columns))
    return Counter(tuple(map(_comparable, row)) for row in rows)


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value * (1 + 1e-13):.10g}")
    return tuple(sorted(value, key=repr)) if isinstance(value, list) else value
