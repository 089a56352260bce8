"""Tests for upserting events by ID. All IDs and page URLs are synthetic."""

import random

import pytest

from tests.support import (
    DAY,
    NOW,
    make_message,
    make_payload,
    measure_shuffle_write,
    make_stored_event,
    write_tables,
)
from tidegate.operators import key_filter
from tidegate.plans.upkeep.merges import raw_events_merge
from tidegate.session import forced_settings


def test_full_event_rows_are_shuffled_once(spark, tmp_path, output):
    rng = random.Random(0)
    events = [
        {"event_id": f"e{i}", "page_url": rng.randbytes(2000).hex()}
        for i in range(1000)
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        page_events=[
            make_message(i, make_payload(**event))
            for i, event in enumerate(events[:510])
        ],
        page_events_raw=[make_stored_event(**event) for event in events[500:]],
    )
    with forced_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, shuffle_bytes = measure_shuffle_write(
            spark, lambda: raw_events_merge(spark, input_dir, output).collect()
        )
    assert shuffle_bytes < 1.5 * sum(len(event["page_url"]) for event in events)


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_saturated_key_filter_does_not_change_merge_actions(
    spark, tmp_path, output, monkeypatch, filter_words
):
    monkeypatch.setattr(key_filter, "_WORDS", filter_words)
    source_ids = [*range(300), *range(50, 250)]
    input_dir = write_tables(
        tmp_path / "tables",
        page_events=[
            make_message(offset, make_payload(event_id=f"e{i}", duration_ms=offset))
            for offset, i in enumerate(source_ids)
        ],
        page_events_raw=[
            make_stored_event(NOW - DAY, event_id=f"e{i}") for i in range(200, 400)
        ]
        * 2,
    )
    latest_offsets = {i: offset for offset, i in enumerate(source_ids)}
    unchanged_rows = [(f"e{i}", 250, "kept") for i in range(300, 400)] * 2
    for insert_count in (200, 0):
        merged_df = raw_events_merge(spark, input_dir, output).select(
            "event_id", "duration_ms", "action"
        )
        upserted_rows = [
            (f"e{i}", offset, "inserted" if i < insert_count else "updated")
            for i, offset in latest_offsets.items()
        ]
        assert sorted(merged_df.collect()) == sorted(upserted_rows + unchanged_rows)
