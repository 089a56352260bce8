"""Tests for the main streaming job, its controller, and monitoring of its outputs."""

import json
from dataclasses import replace
from threading import Event, Timer

import pytest

from tests.support import (
    MINUTE,
    NOW,
    add_rows,
    make_message,
    make_payload,
    read_report_text,
    read_snapshot_table,
    write_tables,
)
from tidegate.operators.gates import Gate
from tidegate.plans.consumers.lag import partition_lag
from tidegate.plans.dead_letters.monitor import dlq_monitor
from tidegate.plans.dead_letters.reasons import dlq_reason_counts
from tidegate.plans.windowing.backfill import quality_window_backfill
from tidegate.schemas import MAIN_TOPIC
from tidegate.sources.snapshot_table import SnapshotTable
from tidegate.sources.topics import (
    LATEST,
    FileTopic,
    KafkaTopic,
    RecordFolder,
    from_kafka_rows,
    to_kafka_rows,
)
from tidegate.streaming import operations, resume
from tidegate.streaming.controller import (
    JobController,
    UnavailableError,
    controller_start,
)
from tidegate.streaming.progress import read_progress_log
from tidegate.streaming.quality_job import QualityJob, stream_progress_log
from tidegate.streaming.registry import JobRegistry
from tidegate.streaming.visits import stream_user_sessions

ARRIVAL = NOW + 120 * MINUTE


def make_message_at_minute(offset, minute, **overrides):
    return make_message(
        offset, make_payload(NOW + minute * MINUTE, **overrides), ARRIVAL
    )


# Two users in the first window, one invalid message, and a minute-7 event that closes the window.
BACKLOG = [
    make_message_at_minute(0, 0, user_id="ada"),
    make_message_at_minute(1, 1, user_id="ada"),
    make_message_at_minute(2, 4, user_id="bo"),
    make_message_at_minute(3, 60, user_id=None),
    make_message_at_minute(4, 7),
]


def counts(df):
    return {
        (row.window_start - NOW) // MINUTE: (row.event_count, row.unique_users)
        for row in df.collect()
    }


@pytest.fixture
def job(spark, tmp_path, output):
    return QualityJob(spark, FileTopic(add_rows(tmp_path, MAIN_TOPIC, BACKLOG)), output)


def test_windows_are_emitted_exactly_once_across_restarts(spark, job, tmp_path):
    job.drain()
    first_snapshot_id = job.table.snapshot().snapshot_id
    assert counts(job.table.read()) == {0: (3, 2)}

    late_message = make_message_at_minute(5, 2, user_id="cy")
    same_user_message = make_message_at_minute(6, 8)
    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [late_message, same_user_message, make_message_at_minute(7, 12)],
    )
    job.drain()
    assert counts(job.table.read()) == {0: (3, 2), 5: (2, 1)}
    assert counts(job.table.read(first_snapshot_id)) == {0: (3, 2)}
    assert [row.operation for row in sorted(job.table.history().collect())][1:] == [
        "append"
    ] * 2
    dead_letters = spark.read.parquet(job.outputs.letter_destination.path).collect()
    assert [(row.msg_offset, row.source_offset) for row in dead_letters] == [(0, 3)]
    metrics = job.outputs.gate_metrics.read(spark).collect()
    assert sorted(row.msg_offset for row in metrics) == [*range(8)]


def test_commit_writes_one_file_per_partition(job, tmp_path):
    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [make_message_at_minute(9 + n, 0, country_code=f"C{n}") for n in range(40)],
    )
    job.drain()
    (file,) = job.table.files(job.table.folders()).collect()
    assert file.folder.endswith("/event_type=play/event_date=2025-03-10")


def test_latest_start_position_skips_backlog_only_on_first_run(spark, job, tmp_path):
    job_from_latest = QualityJob(spark, job.source, job.output, start_position=LATEST)
    job_from_latest.drain()
    add_rows(tmp_path, MAIN_TOPIC, [make_message_at_minute(5, 8)])
    job_from_latest.drain()
    assert [
        row.msg_offset for row in job.outputs.gate_metrics.read(spark).collect()
    ] == [5]


def test_multi_file_backlog_is_journaled_in_batches_without_late_drops(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("tidegate.sources.topics._STEP_BYTES_PER_CORE", 1)
    for chunk in (BACKLOG[4:], BACKLOG[2:4], BACKLOG[:2]):
        add_rows(tmp_path, MAIN_TOPIC, chunk)
    progress_df = stream_progress_log(spark, str(tmp_path), output)
    assert progress_df.where("stage = 'journal'").count() == 3
    assert counts(read_snapshot_table(spark, f"{output}/page_events_aggregated")) == {
        0: (3, 2)
    }


def test_stream_replaces_open_windows_from_backfill(spark, job, tmp_path, output):
    job.drain()
    quality_window_backfill(spark, str(tmp_path), output)
    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [make_message_at_minute(5, 8), make_message_at_minute(6, 12)],
    )
    job.drain()
    assert counts(job.table.read()) == {0: (3, 2), 5: (2, 1)}
    assert job.table.read().count() == 2


def test_writes_counts_to_catalog_table_in_another_format(spark, job):
    table_name = "clicks.window_counts"
    catalog_job = replace(job, catalog_table=table_name, table_format="orc")
    assert [catalog_job.create_table(), catalog_job.create_table()] == [True, False]
    catalog_job.drain()
    assert counts(catalog_job.table.read()) == {0: (3, 2)}
    health = operations.job_health(
        spark, job.source.path, job.output, table=table_name
    ).first()
    assert (health.row_count, health.snapshot_id) == (1, None)


def test_controller_starts_job_only_if_not_running(spark, job, tmp_path, output):
    first, second, third = controller_start(spark, str(tmp_path), output).collect()
    assert [row[1:4] for row in (first, second, third)] == [
        (True, True, True),
        (False, False, False),
        (False, False, True),
    ]
    assert first.job_id == second.job_id != third.job_id
    assert {(row.table_rows, row.dead_letters) for row in (first, second, third)} == {
        (1, 1)
    }
    assert spark.streams.active == []


def test_stage_failure_stops_job_and_records_failed_state(spark, job, tmp_path):
    faulty_gate = Gate(
        "check_faulty", "if(msg_offset = 5, string(raise_error('gate broke')), NULL)"
    )
    controller = JobController(
        QualityJob(spark, job.source, job.output, gates=[faulty_gate])
    )
    controller.ensure_running(interval_seconds=0.2)
    add_rows(tmp_path, MAIN_TOPIC, [make_message_at_minute(5, 8)])
    with pytest.raises(Exception, match="gate broke"):
        controller.wait(Event())
    assert controller.registry.latest().first().job_state == "FAILED"
    assert spark.streams.active == []


def test_controller_raises_when_input_or_output_is_unavailable(spark, job, tmp_path):
    (tmp_path / "a_file").touch()
    with pytest.raises(UnavailableError, match="input"):
        JobController(
            QualityJob(spark, FileTopic(f"{tmp_path}/absent"), job.output)
        ).ensure_running()
    with pytest.raises(UnavailableError, match="output"):
        JobController(
            QualityJob(spark, job.source, f"{tmp_path}/a_file/below")
        ).ensure_running()


def test_controller_waits_for_input(spark, tmp_path, output):
    job = QualityJob(spark, FileTopic.in_folder(str(tmp_path)), output)
    Timer(1, add_rows, [tmp_path, MAIN_TOPIC, []]).start()
    controller = JobController(job, wait_seconds=60)
    assert controller.ensure_running().submitted
    controller.stop()


def test_progress_log_reports_record_counts_per_stage(spark, job, tmp_path, output):
    progress_df = stream_progress_log(spark, str(tmp_path), output)
    totals = progress_df.groupBy("stage").sum("records_in", "records_out").collect()
    assert sorted(totals) == [("journal", 5, 4), ("outputs", 5, 5), ("windows", 5, 1)]
    last_batch = (
        progress_df.where("stage = 'windows'").orderBy("batch_id").collect()[-1]
    )
    assert (last_batch.watermark, last_batch.state_rows) == (NOW + 5 * MINUTE, 1)


def test_job_running_in_another_application_requires_takeover(spark, job):
    JobRegistry(spark, job.output, "another-application").record("other", "RUNNING")
    startup = JobController(job).ensure_running()
    assert (startup.submitted, startup.job_id, job.active_queries()) == (
        False,
        "other",
        [],
    )
    with pytest.raises(UnavailableError, match="other"):
        JobController(job).drain()

    JobController(job, take_over=True).drain()
    polls_df = (
        JobRegistry(spark, job.output)
        .polls()
        .where("job_id != 'other'")
        .orderBy("polled_at")
    )
    assert [row.job_state for row in polls_df.collect()] == ["RUNNING", "FINISHED"]


def test_monitors_read_job_dead_letters_and_offsets_after_failed_commit(
    spark, output, monkeypatch
):
    def publish_events(indices):
        """Append events to the topic, giving every tenth one an invalid device type."""
        rows = [
            make_message_at_minute(3 * n, n, device_type="tv" if n % 10 else "car")
            for n in indices
        ]
        return add_rows(output, MAIN_TOPIC, rows)

    topic = publish_events(range(20))
    table_name = "monitored.counts"
    original_write_batch = RecordFolder.write_batch

    def fail_on_offsets(folder, *args):
        if "consumer_offsets" in folder.path:
            raise OSError("storage is gone")
        original_write_batch(folder, *args)

    operations.run_job(spark, topic, output, catalog_table=table_name, once=True)
    publish_events(range(20, 30))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is gone"
    ):
        patch.setattr(RecordFolder, "write_batch", fail_on_offsets)
        operations.run_job(spark, topic, output, catalog_table=table_name, once=True)
    operations.run_job(spark, topic, output, catalog_table=table_name, once=True)
    publish_events([38])

    expected_row = (3, 27, 0.1, 0.05, True, 3, "check_device_type=3")
    assert dlq_monitor(spark, output).collect() == [expected_row]
    assert operations.job_dlq_monitor(spark, topic, output).collect() == [
        (*expected_row, 1)
    ]
    assert read_snapshot_table(spark, f"{output}/alerts").count() == 1
    assert dlq_reason_counts(spark, output).collect() == [
        ("check_device_type", 3, 1, 1)
    ]
    assert sorted(row.lag for row in partition_lag(spark, output).collect()) == [3, 27]
    health = operations.job_health(spark, topic, output, table=table_name).first()
    assert (health.records_in, health.records_out, health.failed_checkpoints) == (
        30,
        27,
        1,
    )
    assert (health.page_events_lag, health.dlq_events_lag, health.row_count) == (
        27,
        3,
        5,
    )
    assert (
        operations.job_upkeep(spark, output, table_name, even_if_stopped=True)
        .first()
        .row_count
        == 5
    )


def test_reports_and_maintenance_use_job_outputs(spark, job, tmp_path, output):
    operations.run_job(spark, job.source.path, output, once=True)
    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [make_message_at_minute(5, 12), make_message_at_minute(6, 13)],
    )
    status = operations.run_job(spark, job.source.path, output, once=True).first()
    add_rows(tmp_path, MAIN_TOPIC, [make_message_at_minute(7, 14)])

    journal_batches = (
        read_progress_log(spark, output)
        .where("stage = 'journal'")
        .orderBy("batch_id")
        .collect()
    )
    assert [(row.records_in, row.records_out) for row in journal_batches] == [
        (5, 4),
        (2, 2),
    ]
    assert operations.job_status(spark, output).first().records_in == 2

    health = operations.job_health(spark, job.source.path, output).first()
    assert (health.job_id, health.status) == (status.job_id, "FINISHED")
    assert (health.records_in, health.records_out) == (7, 6)
    assert (health.page_events_lag, health.row_count) == (1, 2)

    operations.job_history(spark, output)
    assert "+1" in read_report_text(f"{output}/time_travel_reports")

    assert operations.job_upkeep(spark, output).first().status == "skipped"
    maintenance = operations.job_upkeep(
        spark, output, retention_days=0, even_if_stopped=True
    ).first()
    assert (maintenance.status, maintenance.row_count) == ("pass", 2)
    assert job.table.folders().count() == 1
    assert read_snapshot_table(spark, f"{output}/deletion_list").count() == 2


def test_health_report_handles_job_with_no_output(spark, tmp_path, output):
    topic = add_rows(tmp_path, MAIN_TOPIC, [])
    health = operations.job_health(spark, topic, output, table="no.such_table").first()
    assert (health.status, health.records_in, health.row_count) == (
        "no_job",
        None,
        None,
    )
    assert ["rows", "n/a"] in map(
        str.split, read_report_text(f"{output}/health_reports").splitlines()
    )
    operations.run_job(spark, topic, output, once=True)
    health = operations.job_health(spark, topic, output).first()
    assert (health.row_count, health.page_events_lag) == (0, 0)


def test_failure_between_write_and_offset_commit_creates_no_duplicates(
    spark, tmp_path, output, monkeypatch
):
    rewound_offsets = [
        ("quality-job", MAIN_TOPIC, 0, 4, NOW),
        ("quality-job", MAIN_TOPIC, 0, 2, ARRIVAL),
    ]
    input_dir = write_tables(
        tmp_path / "input", page_events=BACKLOG, consumer_offsets=rewound_offsets
    )
    original_append = SnapshotTable.append

    def fail_on_offsets(table, *args):
        if table.path.endswith("consumer_offsets"):
            raise OSError("storage is gone")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is gone"
    ):
        patch.setattr(SnapshotTable, "append", fail_on_offsets)
        resume.resume_from_committed_offsets(spark, input_dir, output)

    for expected_progress in ((0, 2, 2, 1, 5), (0, 5, 0, 0, 5)):
        assert resume.resume_from_committed_offsets(
            spark, input_dir, output
        ).collect() == [expected_progress]
    valid_events = read_snapshot_table(spark, f"{output}/valid_events").collect()
    assert sorted(json.loads(row.value)["user_id"] for row in valid_events) == [
        "ada",
        "bo",
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    def compute_sessions():
        rows = stream_user_sessions(spark, str(tmp_path), output).collect()
        return sorted(
            ((row.started_at - NOW) // MINUTE, row.event_count) for row in rows
        )

    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [
            make_message_at_minute(0, 0),
            make_message_at_minute(1, 30),
            make_message_at_minute(2, 61),
        ],
    )
    assert compute_sessions() == [(0, 2), (61, 1)]
    add_rows(tmp_path, MAIN_TOPIC, [make_message_at_minute(3, 45)])
    assert compute_sessions() == [(0, 4)]


def test_converts_kafka_rows_to_messages_and_back(spark):
    kafka_df = spark.sql(
        """SELECT binary('ada') AS key, binary('{}') AS value, 2 AS partition, 9L AS offset,
        TIMESTAMP '2025-03-10 12:00:00Z' AS timestamp"""
    )
    messages_df = from_kafka_rows(kafka_df)
    assert messages_df.collect() == [(2, 9, NOW, "ada", b"{}")]
    records_df = messages_df.selectExpr("*", "string(payload) AS value")
    assert to_kafka_rows(records_df).collect() == [("2:9", "{}")]


def test_kafka_servers_topic_and_starting_offsets_are_configurable(spark):
    dlq_topic = KafkaTopic("broker.example.test:9092", "rejects")
    server_options = {"kafka.bootstrap.servers": "broker.example.test:9092"}
    assert dlq_topic.sink_options() == server_options | {"topic": "rejects"}
    assert dlq_topic.source_options(LATEST)["startingOffsets"] == "latest"
    assert "maxOffsetsPerTrigger" in dlq_topic.in_steps(spark).source_options(LATEST)
    with pytest.raises(ValueError, match="start position"):
        dlq_topic.source_options("yesterday")
