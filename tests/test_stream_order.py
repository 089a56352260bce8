"""Streams that promise to lose nothing keep it up, at the same cost, however batches come."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    add_rows,
    make_dead_letter,
    make_message,
    make_payload,
    side_by_side,
)
from tidegate.schemas import DEAD_LETTER_TOPIC, MAIN_TOPIC
from tidegate.sources import topics
from tidegate.sources.snapshot_table import BatchId
from tidegate.streaming import late_cutoff, redeliveries, running_counts, visits
from tidegate.streaming.period_state import COMPACTION_INTERVAL_BATCHES, PeriodState

NUM_BATCHES = 20
NUM_USERS = 10

# Each job's gap from one batch to the next, and the column that adds up to its input.
FEEDS = {
    visits.stream_user_sessions: (-2 * DAY, "event_count"),
    redeliveries.stream_dlq_resend_join: (-2 * DAY, "wait_seconds"),
    running_counts.approx_window_users: (-2 * DAY, "approx_users"),
    running_counts.stream_window_upsert: (-HOUR, "unique_users"),
    late_cutoff.stream_late_drop_windows: (HOUR, "unique_users"),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Every file is a batch of its own. Each event's letter comes in the opposite order."""
    scratch = tmp_path_factory.mktemp("order")

    def run(job):
        folder, output = (
            str(scratch / job.__name__ / name) for name in ("input", "output")
        )
        messages, letters = [], []
        for offset in range(NUM_BATCHES * NUM_USERS):
            time = NOW + offset // NUM_USERS * FEEDS[job][0]
            sent = make_payload(
                time, event_id=f"e{offset}", user_id=f"u{offset % NUM_USERS}"
            )
            messages.append(make_message(offset, sent, time))
            letters.insert(
                0,
                make_message(
                    offset, make_dead_letter(sent, "old:why"), time - MINUTE / 60
                ),
            )
        for first in range(0, len(messages), NUM_USERS):
            add_rows(folder, MAIN_TOPIC, messages[first : first + NUM_USERS])
            add_rows(folder, DEAD_LETTER_TOPIC, letters[first : first + NUM_USERS])
            # This job needs offset order, so it takes whatever is waiting as one batch.
            if job is late_cutoff.stream_late_drop_windows:
                job(spark, folder, output)
        return job(spark, folder, output).toArrow(), Path(output)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topics, "_STEP_BYTES_PER_CORE", 1)
        with side_by_side(request, run) as futures:
            yield futures


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_nothing_is_lost(job, runs):
    rows, output = runs[job].result()
    assert len(list(output.glob("checkpoints/*/commits/[0-9]*"))) == NUM_BATCHES
    assert sum(rows[FEEDS[job][1]].to_pylist()) == NUM_BATCHES * NUM_USERS


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_a_commit_writes_no_more_rows_than_its_batch_brought(job, runs):
    written = Counter()
    for folder in runs[job].result()[1].rglob("commit=*"):
        written[folder] = sum(
            pq.read_metadata(part).num_rows for part in folder.rglob("part-*")
        )
    assert max(written.values()) <= 2 * NUM_USERS
    assert all(
        rows <= 1 for folder, rows in written.items() if "_counts/" in str(folder)
    )


def test_the_folders_of_a_period_are_folded_from_time_to_time(spark, output):
    def ones(*periods):
        return spark.range(1).selectExpr(
            f"explode(array{periods}) AS period", "1L AS n"
        )

    def add_up(rows):
        return rows.groupBy("period").sum("n").toDF("period", "n")

    state = PeriodState(ones(1, 2), output, add_up)
    state.add(ones(1, 2), BatchId("job", 0))
    for _ in range(2):
        state.add(ones(2, 3), BatchId("job", COMPACTION_INTERVAL_BATCHES - 1))
    assert sorted(state.table.read().collect()) == [(1, 1), (2, 2), (3, 1)]
    assert state.table.folders().count() == 3
    assert state.of_periods(ones(2, 9)).collect() == [(2, 2)]
