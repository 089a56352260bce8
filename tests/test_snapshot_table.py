"""Tests that snapshot table commits are atomic and idempotent, and preserve time travel."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import DAY
from tidegate.plans.upkeep import own_tables
from tidegate.sources.catalog_table import open_table, register
from tidegate.sources.snapshot_table import (
    BatchId,
    SchemaConflictError,
    SnapshotTable,
    UnknownSnapshotError,
)
from tidegate.sources.storage import materialize, scratch_tables

SCHEMA = "kind string, id int, value int"


@pytest.fixture
def table(spark, output):
    table = SnapshotTable(spark, output)
    table.create_if_absent(SCHEMA, ["kind"])
    return table


def rows(table, *values, schema=SCHEMA):
    return table.spark.createDataFrame(values, schema).coalesce(1)


def read_sorted_rows(table, snapshot_id=None):
    return sorted(map(tuple, table.read(snapshot_id).collect()), key=lambda row: row[1])


def folders(table, snapshot_id=None):
    return {row.folder for row in table.folders(table.snapshot(snapshot_id)).collect()}


def test_create_if_absent_is_idempotent(table):
    table.append(rows(table, ("play", 1, 10)))
    assert not table.create_if_absent(SCHEMA, ["kind"])
    assert read_sorted_rows(table) == [("play", 1, 10)]


def test_arbitrary_partition_values_round_trip(table):
    kinds = [
        "play",
        "~0",
        "A",
        "",
        " a ",
        "a/b=c%20",
        "é😀",
        "007",
        "x" * 5000,
        "a\n",
        None,
    ]
    values = [
        (kind, index, 0)
        for index, kind in enumerate([*kinds, "__HIVE_DEFAULT_PARTITION__"])
    ]
    table.append(rows(table, *values))
    assert read_sorted_rows(table) == values


def test_upsert_rewrites_only_affected_partitions_and_preserves_history(table):
    table.append(rows(table, ("play", 1, 10), ("play", 2, 20), ("seek", 3, 30)))
    before = table.snapshot()
    table.upsert(rows(table, ("click", 2, 21), ("play", 4, 40)), ["id"])
    assert read_sorted_rows(table) == [
        ("play", 1, 10),
        ("click", 2, 21),
        ("seek", 3, 30),
        ("play", 4, 40),
    ]
    assert read_sorted_rows(table, before.snapshot_id) == [
        ("play", 1, 10),
        ("play", 2, 20),
        ("seek", 3, 30),
    ]
    (unchanged_folder,) = folders(table, before.snapshot_id) & folders(table)
    assert unchanged_folder.endswith("kind=seek")


def test_append_is_idempotent_per_batch_id(table):
    for batch_id in (BatchId("one", 0), BatchId("one", 0), BatchId("other", 0)):
        table.append(rows(table, ("play", 1, 10)), batch_id)
    assert table.read().count() == 2


def test_staged_rows_are_not_visible_before_commit(table):
    table.append(rows(table, ("play", 1, 10)))
    table.stage(rows(table, ("play", 2, 20)))
    assert read_sorted_rows(table) == [("play", 1, 10)]


def test_rewrite_preserves_concurrent_append(table):
    table.append(rows(table, ("play", 1, 10)))
    old_folders_df = table.folders()
    staged_folders_df = table.stage(rows(table, ("play", 1, 11)))
    SnapshotTable(table.spark, table.path).append(rows(table, ("play", 2, 20)))
    table.commit("replace", staged_folders_df, old_folders_df)
    assert read_sorted_rows(table) == [("play", 1, 11), ("play", 2, 20)]


def test_added_column_is_null_in_existing_rows_and_absent_from_old_snapshots(table):
    table.append(rows(table, ("play", 1, 10)))
    before = table.snapshot()
    table.add_columns("note string")
    table.append(rows(table, ("play", 2, 20, "new"), schema=f"{SCHEMA}, note string"))
    assert read_sorted_rows(table) == [("play", 1, 10, None), ("play", 2, 20, "new")]
    assert read_sorted_rows(table, before.snapshot_id) == [("play", 1, 10)]
    assert folders(table, before.snapshot_id) < folders(table)


def test_rejects_schema_conflicts(table):
    with pytest.raises(SchemaConflictError, match="value string"):
        table.append(
            rows(table, ("play", 1, "ten"), schema="kind string, id int, value string")
        )
    with pytest.raises(SchemaConflictError, match="already has value"):
        table.add_columns("value string")


def test_compaction_rewrites_only_fragmented_partitions(table):
    table.append(rows(table, ("play", 1, 10), ("seek", 2, 20), ("É", 3, 30)))
    table.append(rows(table, ("play", 4, 40), ("É", 5, 50)))
    before = table.snapshot()
    assert own_tables.compact(table) == 2
    after = table.snapshot()
    assert (after.operation, after.snapshot_id) == ("replace", before.snapshot_id + 1)
    assert table.files(table.folders()).count() == 3
    assert read_sorted_rows(table) == read_sorted_rows(table, before.snapshot_id)
    assert own_tables.compact(table) == 0


def test_large_partition_is_compacted_into_multiple_files(table):
    ids_df = table.spark.range(6000, numPartitions=6)
    table.commit(
        "append", table.stage(ids_df.selectExpr("'play' AS kind", "int(id) AS id"))
    )
    total_bytes = table.files(table.folders()).selectExpr("sum(size_bytes)").first()[0]
    own_tables.compact(table, target_bytes=total_bytes // 3 + 1)
    assert table.files(table.folders()).count() == 3
    assert table.read().distinct().count() == 6000


def test_snapshot_expiration_returns_unreferenced_folders(table):
    table.append(rows(table, ("play", 1, 10)))
    first = table.snapshot()
    table.overwrite(rows(table, ("play", 2, 20)))
    second = table.snapshot()
    own_tables.restore_snapshot(table, first.snapshot_id)
    now = datetime.now(UTC).replace(tzinfo=None)
    assert own_tables.expire_snapshots(table, now - DAY).isEmpty()
    (replaced_folder,) = folders(table, second.snapshot_id)
    assert own_tables.expire_snapshots(table, now + DAY).collect() == [
        (f"{table.data_path}/{replaced_folder}",)
    ]
    assert read_sorted_rows(table) == [("play", 1, 10)]
    with pytest.raises(UnknownSnapshotError):
        table.read(second.snapshot_id)


def test_history_is_consistent_across_table_instances(table):
    live_folders = []
    expected_states = [set()]
    existing_reader = SnapshotTable(table.spark, table.path)
    for i in range(7):
        removed_df = table.folders().where(f"folder <= 'commit={i - 3}'")
        table.commit(
            "overwrite", table.spark.sql(f"SELECT 'commit={i}' AS folder"), removed_df
        )
        live_folders = [*live_folders[-2:], f"commit={i}"]
        expected_states.append(set(live_folders))
        if i % 3 == 0:
            assert folders(existing_reader) == expected_states[-1]
    new_reader = SnapshotTable(table.spark, table.path)
    assert [
        folders(new_reader, snapshot_id) for snapshot_id in range(len(expected_states))
    ] == expected_states


def test_irregular_partition_values_are_bucketed_and_round_trip(table):
    values = [(f"junk {i}", i, 0) for i in range(10_000)]
    table.append(rows(table, *values))
    assert len(folders(table)) == 8
    assert read_sorted_rows(table) == values


def test_reads_are_correct_above_named_folder_limit(table, monkeypatch):
    monkeypatch.setattr("tidegate.sources.snapshot_table._MAX_NAMED_FOLDERS", 1)
    table.append(rows(table, ("play", 1, 10), ("seek", 2, 20), ("click", 3, 30)))
    table.stage(rows(table, ("play", 9, 90)))
    table.upsert(rows(table, ("play", 1, 11), ("seek", 4, 40)), ["kind", "id"])
    assert read_sorted_rows(table) == [
        ("play", 1, 11),
        ("seek", 2, 20),
        ("click", 3, 30),
        ("seek", 4, 40),
    ]
    assert table.files(table.folders()).count() == 3


def test_registered_table_can_be_queried_in_sql_and_opened_by_name(spark, table):
    register(table, "named.kinds")
    assert spark.table("named.kinds").isEmpty()
    table.append(rows(table, ("play", 1, 10)))
    table.overwrite(rows(table, ("play", 2, 20), ("Odd/Kind", 3, 30)))
    for suffix in ("data", "commits"):
        spark.sql(f"REFRESH TABLE named.kinds_{suffix}")
    assert spark.sql(
        "SELECT * FROM named.kinds ORDER BY id"
    ).collect() == read_sorted_rows(table)
    assert read_sorted_rows(open_table(spark, "named.kinds"), 1) == [("play", 1, 10)]
    with pytest.raises(ValueError, match="another table"):
        register(SnapshotTable.like(table.read(), f"{table.path}_other"), "named.kinds")


def test_reading_missing_table_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="no table"):
        SnapshotTable(spark, output).read()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(
        Path(urlparse(path).path).exists() for path in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
