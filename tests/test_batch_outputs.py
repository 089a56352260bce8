"""What the batch jobs leave behind besides their result, and what a second run does to it.

The broken payloads here are made up for the tests.
"""

import json

import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SqlResults,
    add_rows,
    assert_same_rows,
    make_dead_letter,
    make_message,
    make_payload,
    read_report_text,
    side_by_side,
    read_snapshot_table,
    make_stored_event,
    create_topic_df,
    write_tables,
)
from tidegate.operators import raw_events, records
from tidegate.operators.gates import validate_messages
from tidegate.plans.dead_letters import archive, monitor, reasons, recovery
from tidegate.plans.lake import time_travel
from tidegate.plans.monitoring import dashboard, health
from tidegate.plans.payloads import reading
from tidegate.plans.upkeep import (
    compaction,
    evolution,
    merges,
    nightly,
    retention,
    rollback,
)
from tidegate.plans.windowing import backfill
from tidegate.schemas import (
    AGGREGATE_COLUMNS,
    AGGREGATE_TABLE,
    DEAD_LETTER_TOPIC,
    RAW_TABLE,
)
from tidegate.sources import tables
from tidegate.sources.lake import COMPACTED_ROWS, Lake
from tidegate.sources.snapshot_table import SnapshotTable, UnknownSnapshotError

# The tables that each job must leave as they are when it runs again.
STABLE_TABLES = {
    merges.raw_events_merge: (RAW_TABLE, "quarantined_events"),
    backfill.late_event_correction: (AGGREGATE_TABLE,),
    backfill.quality_window_backfill: (AGGREGATE_TABLE, "dead_letters"),
    dashboard.dashboard_refresh: ("dashboard_series",),
    merges.aggregate_dedup_merge: ("merged_windows", "quarantined_windows"),
    evolution.schema_evolution_append: ("device_counts",),
    archive.dlq_archive_load: ("dlq_archive", "quarantine"),
    recovery.dlq_repair_replay: ("replay", "still_dead"),
}

FRESH, STALE, STOPPED = 1, 2, 3


@pytest.fixture(scope="module")
def reruns(request, spark, odd_dir, tmp_path_factory):
    scratch = tmp_path_factory.mktemp("reruns")

    def contents_after(job):
        output = str(scratch / job.__name__)
        job(spark, odd_dir, output)
        written = (
            read_snapshot_table(spark, f"{output}/{name}")
            for name in STABLE_TABLES[job]
        )
        return [rows.drop("processed_at").toArrow() for rows in written]

    with side_by_side(
        request, lambda job: (contents_after(job), contents_after(job))
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def lake_dir(tmp_path_factory):
    """Three alike tables: a file from nine days ago, one from two days ago, and its replacement."""
    snapshots, files, rows = [], [], []
    for table, last_age in ((FRESH, 0 * HOUR), (STALE, 3 * HOUR), (STOPPED, 0 * HOUR)):
        for seq_no, age in enumerate((9 * DAY, 2 * DAY, last_age), start=1):
            number = 10 * table + seq_no
            removed = 3 if seq_no == 2 else None
            snapshots.append((number, table, seq_no, number - 1, NOW - age, "append"))
            files.append(
                (number, table, f"f{number}", "play", NOW.date(), 100, seq_no, removed)
            )
            rows.append(
                (
                    number,
                    NOW,
                    NOW + 5 * MINUTE,
                    "play",
                    "NZ",
                    seq_no,
                    1,
                    NOW,
                    NOW.date(),
                )
            )
    states = {FRESH: "RUNNING", STALE: "RUNNING", STOPPED: "FAILED"}
    return write_tables(
        tmp_path_factory.mktemp("lake"),
        table_snapshots=snapshots,
        data_files=files,
        page_events_aggregated=rows,
        job_polls=[
            (table, f"job{table}", state, NOW) for table, state in states.items()
        ],
    )


def event_counts(lake, snapshot_id):
    rows = lake.rows_at(time_travel.resolve_snapshots(lake, snapshot_id=snapshot_id))
    return sorted(row.event_count for row in rows.collect())


@pytest.mark.parametrize("job", STABLE_TABLES, ids=lambda job: job.__name__)
def test_a_second_run_changes_nothing(job, reruns):
    for first, second in zip(*reruns[job].result()):
        assert first.num_rows > 0
        assert_same_rows(second, first)


def test_nightly_maintenance_compacts_expires_and_reports(spark, lake_dir, output):
    assert sorted(nightly.nightly_maintenance(spark, lake_dir, output).collect()) == [
        (FRESH, "pass", 2, 1, 1, 2, 13),
        (STALE, "fail", 2, 1, 1, 2, 23),
        (STOPPED, "skipped", None, None, None, None, None),
    ]
    snapshots = (
        read_snapshot_table(spark, f"{output}/table_snapshots")
        .orderBy("seq_no")
        .collect()
    )
    assert [
        (row.seq_no, row.operation) for row in snapshots if row.table_id == FRESH
    ] == [
        (2, "append"),
        (3, "append"),
        (4, "replace"),
    ]
    assert [row.seq_no for row in snapshots if row.table_id == STOPPED] == [1, 2, 3]
    current = (
        Lake.in_folder(spark, lake_dir).current_rows().where(f"table_id != {STOPPED}")
    )
    compacted = read_snapshot_table(spark, f"{output}/{COMPACTED_ROWS}")
    assert_same_rows(compacted, current.select("table_id", *AGGREGATE_COLUMNS))
    assert [
        row.text for row in read_snapshot_table(spark, f"{output}/alerts").collect()
    ] == ["Table 2 failed validation (rows=2)"]
    assert read_snapshot_table(spark, f"{output}/notes").count() == 2

    published = Lake.in_folder(spark, output)
    shown = [
        event_counts(published, row.snapshot_id)
        for row in snapshots
        if row.table_id == FRESH
    ]
    assert shown == [[1, 2], [1, 3], [1, 3]]
    second_night = sorted(nightly.nightly_maintenance(spark, output, output).collect())
    assert [row[1:6] for row in second_night[:2]] == [
        ("pass", 1, 1, 0, 2),
        ("fail", 1, 1, 0, 2),
    ]
    assert_same_rows(Lake.in_folder(spark, output).files, published.files)
    assert_same_rows(
        Lake.in_folder(spark, output).current_rows(), published.current_rows()
    )


def test_maintenance_keeps_the_current_rows_of_odd_tables(spark, odd_dir, output):
    nightly.nightly_maintenance(spark, odd_dir, output)
    after, before = (
        Lake.in_folder(spark, folder).current_rows() for folder in (output, odd_dir)
    )
    assert_same_rows(after, before.select("table_id", *AGGREGATE_COLUMNS))


def test_expiry_writes_the_kept_snapshots_and_counts_the_rest(spark, lake_dir, output):
    retention.snapshot_expiry(spark, lake_dir, output, now=NOW + 100 * DAY)
    kept = read_snapshot_table(spark, f"{output}/table_snapshots").collect()
    assert sorted(row.snapshot_id for row in kept) == [13, 23, 33]
    assert dict(
        read_snapshot_table(spark, f"{output}/expired_per_table").collect()
    ) == {1: 2, 2: 2, 3: 2}


def test_a_rollback_leaves_every_earlier_snapshot_as_it_was(spark, lake_dir, output):
    rollback.snapshot_rollback(spark, lake_dir, output)
    after = Lake.in_folder(spark, output)
    newest = after.latest_snapshots().where(f"table_id = {FRESH}").first().snapshot_id
    shown = [event_counts(after, snapshot_id) for snapshot_id in (11, 12, 13, newest)]
    assert shown == [[1], [1, 2], [1, 3], [1, 2]]
    unreachable = retention.unreachable_files(
        spark, output, now=NOW + 100 * DAY
    ).collect()
    assert sorted(row.file_id for row in unreachable) == [13, 23, 33]


def test_time_travel_takes_a_time_or_a_snapshot(spark, lake_dir):
    then = time_travel.table_as_of_read(spark, lake_dir, as_of=NOW - 2 * DAY)
    assert {row.snapshot_id for row in then.collect()} == {12, 22, 32}
    assert time_travel.table_as_of_read(spark, lake_dir, snapshot_id=11).count() == 1
    with pytest.raises(UnknownSnapshotError, match="99"):
        time_travel.table_as_of_read(spark, lake_dir, snapshot_id=99)
    with pytest.raises(ValueError, match="not both"):
        time_travel.table_as_of_read(spark, lake_dir, as_of=NOW, snapshot_id=11)


def test_the_time_travel_report_warns_about_a_table_without_a_past(
    spark, odd_dir, output, caplog
):
    time_travel.time_travel_report(spark, odd_dir, output)
    text = read_report_text(f"{output}/time_travel_reports")
    for title in ("Last snapshots", "Row counts", "Top event types"):
        assert text.count(title) == 4
    assert text.count("Warning") == 1
    assert "1 table(s) have fewer than two snapshots" in caplog.text


def test_the_health_report_shows_what_is_missing_as_not_available(
    spark, lake_dir, output
):
    health.daily_health_report(spark, lake_dir, output)
    lines = [
        line.split()
        for line in read_report_text(f"{output}/health_reports").splitlines()
    ]
    assert " ".join(lines[0]) == "Health of table 1 on 2025-03-10"
    for line in (
        ["Job"],
        ["Topics"],
        ["Table"],
        ["records", "in", "n/a"],
        ["rows", "2"],
    ):
        assert lines.count(line) == 3


def test_the_dead_letter_check_alerts_only_above_its_threshold(spark, tmp_path, output):
    folder = write_tables(
        tmp_path / "input",
        page_events=[make_message(offset, make_payload()) for offset in range(8)],
        dlq_events=[
            make_message(0, make_dead_letter("{}", "check_schema:x")),
            make_message(1, b"\xff"),
        ],
    )
    assert (
        not monitor.dlq_monitor(spark, folder, output, threshold=0.2).first().exceeded
    )
    assert monitor.dlq_monitor(spark, folder, output).first().exceeded
    (alert,) = read_snapshot_table(spark, f"{output}/alerts").collect()
    assert alert.fields == {
        "dlq_rate": "0.2",
        "threshold": "0.05",
        "top_reasons": "check_schema=1",
    }


def test_the_newest_letters_are_found_behind_any_number_of_malformed_ones(
    spark, tmp_path
):
    contents = (
        [make_dead_letter("{}", "check_schema:x")] * 4
        + [b"{"] * 100
        + [make_dead_letter("{}", "last")]
    )
    messages = [
        make_message(n, content, NOW + n * MINUTE) for n, content in enumerate(contents)
    ]
    sample = reasons.dlq_latest_sample(
        spark, write_tables(tmp_path, dlq_events=messages), size=3
    )
    assert [row.msg_offset for row in sorted(sample.collect())] == [104, 3, 2]


def test_the_archive_accounts_for_every_message(spark, odd_dir, output):
    copies = (
        archive.dlq_archive_load(spark, odd_dir, output)
        .selectExpr("sum(copies)")
        .first()[0]
    )
    received = tables.read_table(spark, odd_dir, DEAD_LETTER_TOPIC).count()
    assert (
        copies + read_snapshot_table(spark, f"{output}/quarantine").count() == received
    )


def test_mended_events_are_republished_and_the_rest_get_a_new_reason(
    spark, tmp_path, output
):
    enclosed = [
        make_payload(event_type=" PLAY ", device_type="Tv", duration_ms="long"),
        make_payload(duration_ms=-1),
        make_payload(event_type="\tplay"),
        make_payload(NOW - 2 * DAY),
        "{",
        None,
    ]
    letters = [
        make_message(offset, make_dead_letter(sent, "old:why"))
        for offset, sent in enumerate(enclosed)
    ]
    folder = write_tables(tmp_path / "input", dlq_events=letters)
    outcomes = sorted(recovery.dlq_repair_replay(spark, folder, output).collect())
    assert [row[2:] for row in outcomes] == [
        ("old", "all", True, "event-1", "play", "tv", None),
        ("old", "all", True, "event-1", "play", "tv", None),
        ("old", "check_event_type", False, "event-1", "\tplay", "tv", 250),
        ("old", "check_freshness", False, "event-1", "play", "tv", 250),
        ("old", "deserialize", False, None, None, None, None),
    ]
    replayed = create_topic_df(
        spark,
        [row.value for row in read_snapshot_table(spark, f"{output}/replay").collect()],
    )
    assert [row.passed for row in validate_messages(replayed).collect()] == [True, True]
    dead = records.decode_dead_letters(
        read_snapshot_table(spark, f"{output}/still_dead")
    ).collect()
    new_gates = [row.reason.partition(":")[0] for row in sorted(dead)]
    assert new_gates == [row.new_gate for row in outcomes[2:]]


def reference_repair_payload(text):
    try:
        sent = json.loads(text)
    except ValueError:
        return text
    if not isinstance(sent, dict):
        return text
    for name in ("event_type", "device_type"):
        if name in sent and not isinstance(sent[name], list):
            sent[name] = str(sent[name]).strip(" ").encode().lower().decode()
    if not isinstance(sent.get("duration_ms"), int) or sent["duration_ms"] < 0:
        sent["duration_ms"] = None
    return json.dumps(sent)


def test_repair_agrees_with_mending_by_hand_and_judging_afresh(
    spark, odd_dir, tmp_path
):
    mended = [
        make_message(
            row["msg_offset"],
            reference_repair_payload(text),
            row["arrived_at"],
            row["partition_id"],
        )
        for row in SqlResults(odd_dir)["readable_letters"].to_pylist()
        if (text := row["event"]) is not None
    ]
    judged = SqlResults(write_tables(tmp_path, page_events=mended))["judged_messages"]
    outcomes = recovery.dlq_repair_replay(spark, odd_dir).drop("old_prefix")
    outcomes = outcomes.withColumnsRenamed({"new_gate": "gate", "recovered": "passed"})
    assert_same_rows(outcomes, judged.select(outcomes.columns))


def test_exported_events_read_back_as_the_same_events(spark, odd_dir, output):
    exported = reading.serialize_valid_events(spark, odd_dir, output).drop("event_json")
    assert_same_rows(
        exported, SqlResults(odd_dir)["valid_messages"].select(exported.columns)
    )


def test_a_backfill_that_loses_messages_is_not_published(spark, output, monkeypatch):
    monkeypatch.setattr(
        backfill, "verdicts", lambda judged: records.verdicts(judged).limit(1)
    )
    with pytest.raises(backfill.ReconciliationError, match="of 2"):
        backfill.rebuild_outputs(
            create_topic_df(spark, [make_payload(), make_payload()]), output
        )
    assert read_snapshot_table(spark, f"{output}/{AGGREGATE_TABLE}").isEmpty()


def test_compacting_the_event_table_keeps_its_rows(spark, odd_dir, output):
    partitions = compaction.compact_raw_table(spark, odd_dir, output).toArrow()
    assert set(partitions["files_after"].to_pylist()) == {1}
    assert max(partitions["files_before"].to_pylist()) > 1
    table = SnapshotTable(spark, f"{output}/{RAW_TABLE}")
    assert_same_rows(table.read(), tables.read_raw_events(spark, odd_dir))
    assert_same_rows(table.read(), table.read(table.snapshot().snapshot_id - 1))


@pytest.mark.parametrize("failing_commit", [2, 4])
def test_a_stop_at_a_commit_leaves_the_event_table_to_be_completed(
    spark, tmp_path, output, monkeypatch, failing_commit
):
    events = [make_stored_event(NOW + hours * HOUR) for hours in range(-12, 12)]
    folder = write_tables(tmp_path / "input", page_events_raw=events)
    commit = SnapshotTable.commit

    def commit_or_stop(table, *arguments, **options):
        if table.snapshot().snapshot_id + 1 == failing_commit:
            raise OSError("storage is gone")
        commit(table, *arguments, **options)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(SnapshotTable, "commit", commit_or_stop)
        compaction.compact_raw_table(spark, folder, output)
    (partition,) = compaction.compact_raw_table(spark, folder, output).collect()
    assert (partition.row_count, partition.files_after) == (24, 1)


def test_a_correction_takes_in_what_the_topic_gained_since(spark, tmp_path, output):
    def corrected(first_offset, *minutes):
        sent = (make_payload(NOW + minute * MINUTE) for minute in minutes)
        arrivals = [
            make_message(*pair, NOW + HOUR) for pair in enumerate(sent, first_offset)
        ]
        add_rows(tmp_path, "page_events", arrivals)
        rows = backfill.late_event_correction(spark, str(tmp_path), output).collect()
        return [row.event_count for row in sorted(rows)]

    assert corrected(0, 0, 20, 1) == [2, 1]
    assert corrected(3, 21, 40) == [2, 2, 1]


def test_a_null_in_a_required_column_stops_a_load(spark, tmp_path):
    folder = write_tables(
        tmp_path, page_events_raw=[make_stored_event(session_id=None)]
    )
    with pytest.raises(Exception, match="session_id must not be null"):
        raw_events.as_raw_rows(tables.read_raw_events(spark, folder)).collect()
