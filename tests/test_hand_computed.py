"""Tests that check jobs against hand-computed results on small inputs."""

from tests.support import HOUR, MINUTE, NOW, make_message, make_payload, write_tables
from tidegate.plans.consumers.rewinds import offset_rewinds
from tidegate.plans.lake.audits import window_publish_delay
from tidegate.plans.lake.history import latest_snapshot
from tidegate.plans.monitoring.availability import job_outages
from tidegate.plans.upkeep.nightly import validate_snapshot
from tidegate.plans.windowing.reconciliation import aggregate_source_reconciliation


def make_window_row(
    owner_id, start_minute, event_count=1, unique_users=1, country="NZ"
):
    start = NOW + start_minute * MINUTE
    return (
        owner_id,
        start,
        start + 5 * MINUTE,
        "play",
        country,
        event_count,
        unique_users,
        NOW,
        NOW.date(),
    )


def write_small_lake(lake_dir):
    """Write a data lake with two tables.

    Table 1's first snapshot has expired, and its third rewrote the file that the first added.
    Table 2 has no snapshots.
    """
    sequence_ranges = {10: (1, 3), 20: (2, None), 30: (3, None)}
    return write_tables(
        lake_dir,
        table_snapshots=[
            (102, 1, 2, 101, NOW + 12 * MINUTE, "append"),
            (103, 1, 3, 102, NOW + 9 * HOUR, "replace"),
        ],
        data_files=[
            (file_id, 1, f"f{file_id}", "play", NOW.date(), 9, *sequence_range)
            for file_id, sequence_range in sequence_ranges.items()
        ],
        page_events_aggregated=[
            make_window_row(10, 0),
            make_window_row(30, 0),
            *[make_window_row(20, 5)] * 2,
        ],
        job_polls=[(2, "new", "RUNNING", NOW)],
    )


def test_publish_delay_is_unknown_not_overdue_when_first_snapshot_expired(
    spark, tmp_path
):
    delays = window_publish_delay(spark, write_small_lake(tmp_path)).collect()
    assert delays == [(1, NOW.date(), 2, 1, 0, 120, 120)]


def test_latest_snapshot_is_null_for_table_without_snapshots(spark, tmp_path):
    assert sorted(latest_snapshot(spark, write_small_lake(tmp_path)).collect()) == [
        (1, 103, NOW + 9 * HOUR, "replace", 1, 3),
        (2, None, None, None, None, None),
    ]


def test_snapshot_validation_checks_row_count_and_age_for_every_table(spark, tmp_path):
    input_dir = write_small_lake(tmp_path)

    def run_validation(**kwargs):
        return sorted(validate_snapshot(spark, input_dir, **kwargs).collect())

    assert run_validation(max_rows=3, now=NOW + 11 * HOUR) == [
        (1, 103, 3, 2, False, False, "pass"),
        (2, None, 0, None, False, False, "pass"),
    ]
    assert run_validation(max_rows=2, now=NOW + 12 * HOUR)[0] == (
        1,
        103,
        3,
        3,
        True,
        True,
        "fail",
    )


def test_detects_rewind_when_committed_offset_decreases(spark, tmp_path):
    offsets = [(0, 50), (1, 20), (1, 80), (2, -1), (3, 30), (4, 30), (5, 90)]
    commits = [
        ("readers", "page_events", 0, offset, NOW + hour * HOUR)
        for hour, offset in offsets
    ]
    rewinds_df = offset_rewinds(spark, write_tables(tmp_path, consumer_offsets=commits))
    assert rewinds_df.collect() == [
        ("readers", "page_events", 0, NOW + 3 * HOUR, 80, 30, 50)
    ]


def test_outage_ends_at_next_running_poll(spark, tmp_path):
    states = ["RUNNING", "FAILED", "RESTARTING", "RUNNING", None]
    polls = [(1, "job", state, NOW + 10 * i * MINUTE) for i, state in enumerate(states)]
    outages_df = job_outages(spark, write_tables(tmp_path, job_polls=polls + polls[:2]))
    assert sorted(outages_df.collect()) == [
        (1, NOW + 10 * MINUTE, NOW + 30 * MINUTE, 20, "FAILED", 2),
        (1, NOW + 40 * MINUTE, None, None, "UNKNOWN", 1),
    ]


def test_reconciliation_reports_every_discrepancy_type(spark, tmp_path):
    events = [
        (0, "ada"),
        (1, "ada"),
        (5, "ada"),
        (10, "ada"),
        (15, "ada"),
        (22, "bo"),
        (90, None),
    ]
    messages = [
        make_message(
            offset, make_payload(NOW + minute * MINUTE, user_id=user), NOW + 2 * HOUR
        )
        | {"site_id": 1}
        for offset, (minute, user) in enumerate(events)
    ]
    stored_counts = [
        make_window_row(1, 0, 2),
        make_window_row(1, 5, None),
        *[make_window_row(1, 10)] * 2,
    ]
    stored_counts += [make_window_row(2, 0, country=None)] * 2
    input_dir = write_tables(
        tmp_path, site_events=messages, site_window_counts=stored_counts
    )
    reconciliation_df = aggregate_source_reconciliation(spark, input_dir).orderBy(
        "site_id", "window_start"
    )
    assert [row[4:] for row in reconciliation_df.collect()] == [
        (2, 1, 1, 2, 1, "match"),
        (1, 1, 1, 0, 1, "mismatch"),
        (1, 1, 2, 2, 1, "duplicated"),
        (1, 1, 0, None, None, "missing"),
        (1, 1, 0, None, None, "open"),
        (None, None, 2, 2, 1, "unexpected"),
    ]
