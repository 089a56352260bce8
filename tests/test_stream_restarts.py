"""How a stream is cut into batches, stops and crashes must not change what the jobs write."""

from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import SqlResults, add_rows, assert_same_rows, side_by_side
from tidegate.schemas import DEAD_LETTER_TOPIC, MAIN_TOPIC
from tidegate.sources import topics
from tidegate.streaming import (
    late_cutoff,
    rate_alerts,
    raw_ingest,
    redeliveries,
    running_counts,
    runtime,
    side_outputs,
    visits,
)

STREAMING_JOBS = (
    late_cutoff.stream_late_drop_windows,
    running_counts.stream_window_upsert,
    redeliveries.stream_dlq_resend_join,
    visits.stream_user_sessions,
    raw_ingest.raw_events_ingest,
    rate_alerts.stream_reject_rate_alerts,
    redeliveries.stream_dedup_events,
    side_outputs.dead_letter_stream,
    side_outputs.stream_gate_metrics,
)


def delete_last_checkpoint_commits(output):
    """Leave the checkpoints as a crash would that came just after the outputs were written."""
    for commits in Path(output).glob("checkpoints/*/commits"):
        last = max(
            int(entry.name) for entry in commits.iterdir() if entry.name.isdigit()
        )
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return SqlResults(odd_dir)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    tables = odd_tables.build_tables()
    scratch = tmp_path_factory.mktemp("restarts")
    middle = tables[MAIN_TOPIC][300]["arrived_at"]

    def run(job):
        folder, output = (
            str(scratch / job.__name__ / name) for name in ("input", "output")
        )
        for is_later in (False, True):
            for name in (MAIN_TOPIC, DEAD_LETTER_TOPIC):
                part = [
                    row
                    for row in tables[name]
                    if (row["arrived_at"] > middle) == is_later
                ]
                add_rows(folder, name, part)
            job(spark, folder, output)
        delete_last_checkpoint_commits(output)
        return job(spark, folder, output).toArrow()

    # Restarts are tested with the checkpoint settings of a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "runs_locally", lambda _: False)
        with side_by_side(request, run) as futures:
            yield futures


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_a_restart_and_a_replayed_batch_change_nothing(job, runs, expected):
    assert_same_rows(runs[job].result(), expected[job.__name__])


def test_a_large_backlog_is_loaded_in_steps(
    spark, tmp_path, output, expected, monkeypatch
):
    monkeypatch.setattr(topics, "_STEP_BYTES_PER_CORE", 1)
    messages = odd_tables.build_tables()[MAIN_TOPIC]
    for part in (messages[500:], messages[:500]):
        add_rows(tmp_path, MAIN_TOPIC, part)
    loaded = raw_ingest.raw_events_ingest(spark, str(tmp_path), output)
    assert_same_rows(loaded, expected["raw_events_ingest"])
    assert raw_ingest.get_or_create_raw_table(spark, output).snapshot().snapshot_id == 2
