"""Small synthetic test tables with a high proportion of edge cases."""

import random
from datetime import datetime, timedelta
from itertools import product

from tests.support import (
    ABSENT,
    DAY,
    HOUR,
    MINUTE,
    make_dead_letter,
    make_message,
    to_epoch_millis,
    make_payload,
    make_stored_event,
)
from tidegate.schemas import DEVICE_TYPES, EVENT_TYPES

START = datetime(2025, 3, 10, 22, 30)

# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"not json",
    b"{}",
    b"[]",
    b"[1, 2, 3]",
    b"null",
    b"true",
    b"7",
    b"7.5",
    b'"text"',
    b"{'event_id': 'x'}",
    b'{"event_id": "x"}',
    b'{"event_id": NaN}',
    b"\xff\xfe",
    b"[" + make_payload() + b"]",
    make_payload()[:-9],
    make_payload() + b" tail",
    make_payload() + make_payload(),
    make_payload() + b"," + make_payload(),
    make_payload()[:-1] + b",}",
)

EDGE_CASE_VALUES = {
    "event_id": (None, 7, True, "", "é", ABSENT),
    "user_id": (
        None,
        "",
        " ",
        "0",
        "false",
        0,
        7,
        "7",
        False,
        True,
        [],
        {},
        [1],
        {"a": 1},
        ABSENT,
    ),
    "session_id": (None, "", ABSENT),
    "event_type": (
        None,
        "",
        "Click",
        " play ",
        "a:b",
        "a/b=c",
        "ü",
        "it's",
        5,
        ["play"],
        ABSENT,
    ),
    "page_url": (
        "",
        "/a?b#c",
        'say "hi"\\',
        "line\nbreak\ttab",
        "😀",
        "x" * 30_000,
        ABSENT,
    ),
    "country_code": (None, "", "NA", "nz", "NZL", "😀😀", 64, ABSENT),
    "device_type": (None, "", "TV", "watch", ABSENT),
    "timestamp_ms": (
        None,
        0,
        -1,
        True,
        "soon",
        " 12 ",
        "1.5",
        2**63 - 1,
        2**63,
        [],
        ABSENT,
    ),
    "duration_ms": (None, 0, -1, True, 1.0, 2.5, "250", [], {}, 2**31, 2**63, ABSENT),
    "extra": (
        None,
        {},
        [],
        0,
        "",
        "text",
        [1],
        {"ua": None},
        {"ua": 3, "UA": [1]},
        ABSENT,
    ),
    "unknown_key": (1, "x", None, {"deep": {"er": []}}),
}

_LAGS_MS = (
    0,
    900,
    30_000,
    200_000,
    500_000,
    7_200_000,
    86_400_000,
    86_400_001,
    -60_000,
    -60_001,
)


def build_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_main_topic(rng)
    dead_letters = _generate_dead_letter_topic(rng)
    return {
        "page_events": messages,
        "dlq_events": dead_letters,
        "consumer_offsets": _generate_commits(
            rng, page_events=messages, dlq_events=dead_letters
        ),
        "page_events_raw": _generate_history(rng),
        **_generate_lake_tables(rng),
        **_generate_job_tables(rng),
        "site_events": [row | {"site_id": rng.randrange(3)} for row in messages],
        "site_window_counts": [
            _generate_window_row(rng, rng.randrange(4)) for _ in range(200)
        ],
    }


def _generate_arrivals(rng, count, start_offsets):
    """Yield (partition, offset, arrival time) with offset gaps, tied times and long idle periods.

    The data is skewed: at least half of the messages are expected in partition 0.
    """
    offsets, arrived_at = list(start_offsets), START
    for _ in range(count):
        partition = rng.choice([0, rng.randrange(len(offsets))])
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 9, 40_000])
        arrived_at += timedelta(
            microseconds=rng.choice([0, 1, 999, 3_000_000, 20_000_000])
        )
        arrived_at += 7 * MINUTE * (rng.random() < 0.02)
        yield partition, offsets[partition], arrived_at


def _generate_payload(rng, arrived_at):
    fields = {
        "event_id": rng.choice(["hot", *(f"e{rng.randrange(250)}" for _ in range(4))]),
        "user_id": rng.choice(["hot", f"u{rng.randrange(25)}"]),
        "event_type": rng.choice(EVENT_TYPES[-3:]),
        "country_code": rng.choice(["NZ", "NA"]),
        "device_type": rng.choice(DEVICE_TYPES),
        "timestamp_ms": to_epoch_millis(arrived_at)
        - rng.choice([500, 500, rng.choice(_LAGS_MS)]),
    }
    for name in rng.sample(sorted(EDGE_CASE_VALUES), rng.choice([0, 0, 0, 1, 1, 2])):
        fields[name] = rng.choice(EDGE_CASE_VALUES[name])
    return make_payload(**fields)


def _maybe_corrupt(rng, payload):
    return rng.choice(
        [payload] * 20
        + [
            rng.choice(MALFORMED_PAYLOADS),
            rng.choice(MALFORMED_PAYLOADS),
            b" \n" + payload + b"\t",
            b'{"event_type": 1, "reason": "first:x", ' + payload[1:],
            payload.replace(b"watch", b"w\xe2\x82t\xef\xbf\xbdc\xc0h"),
        ]
    )


def _generate_main_topic(rng):
    return [
        make_message(
            offset,
            _maybe_corrupt(rng, _generate_payload(rng, arrived_at)),
            arrived_at,
            partition,
            key,
        )
        for partition, offset, arrived_at in _generate_arrivals(
            rng, 900, [0, 65_500, 2**40]
        )
        for key in [rng.choice([None, "", "hot", f"u{rng.randrange(25)}"])]
    ]


def _generate_dead_letter_topic(rng):
    reasons = (
        "check_schema:a:b",
        "deserialize:x",
        "Check_schema:x",
        "bare",
        ":x",
        "",
        5,
        None,
    )
    failure_times = (
        "2025-03-10T23:59:59.999999+00:00",
        "2025-03-11T01:00:00+05:30",
        "2025-03-10T22:00:00.5-03:30",
        "2025-03-10T22:00:00Z",
        "2025-02-30T22:00:00Z",
        "2025-03-10 22:00:00",
        None,
        17,
    )
    rows = []
    for partition, offset, arrived_at in _generate_arrivals(rng, 400, [10, 0]):
        event = rng.choice(
            [_generate_payload(rng, arrived_at)] * 6 + ["", "[]", "{", None, {"a": 1}]
        )
        dead_letter = make_dead_letter(
            event, rng.choice(reasons[:1] * 3 + reasons), rng.choice(failure_times)
        )
        is_duplicate = rows and rng.random() < 0.15
        payload = (
            rng.choice(rows)["payload"]
            if is_duplicate
            else _maybe_corrupt(rng, dead_letter)
        )
        rows.append(make_message(offset, payload, arrived_at, partition))
    return rows


def _generate_commits(rng, **topics):
    rows = [
        ("archiver", "gone", 0, 5, START),
        ("quality-job", "page_events", 99, 5, START),
    ]
    for topic, messages in topics.items():
        for message in rng.sample(messages[: len(messages) * 3 // 4], 60):
            consumer_group = rng.choice(
                ["quality-job", "quality-job", "Quality-Job", "search"]
            )
            offset = rng.choice(
                [message["msg_offset"] + 1] * 6 + [message["msg_offset"], -1, 0]
            )
            committed_at = (
                message["arrived_at"] + rng.choice([0, 1, 9]) * MINUTE
            ).replace(second=0)
            if message["partition_id"] != 2:
                commit = (
                    consumer_group,
                    topic,
                    message["partition_id"],
                    offset,
                    committed_at.replace(microsecond=0),
                )
                rows += [commit] * rng.choice([1, 1, 2])
    return rows


def _generate_history(rng):
    rows = []
    for _ in range(600):
        ingested_at = START - timedelta(seconds=rng.randrange(9 * 86_400))
        session_id = rng.choice(["", "None", "hot", *[f"s{rng.randrange(300)}"] * 30])
        row = make_stored_event(
            ingested_at,
            event_id=rng.choice(["hot", "None", *[f"e{rng.randrange(900)}"] * 6]),
            user_id=rng.choice([None, "", " ", "é", *[f"u{rng.randrange(300)}"] * 20]),
            session_id=session_id,
            event_type=rng.choice([*EVENT_TYPES[-2:] * 40, "", "Play", "a/b ü"]),
            page_url=rng.choice(
                ["", "?q", "/A", "/a#x?y", f"/p{rng.randrange(40)}?q=1"]
            ),
            country_code=rng.choice(["NZ", "NA", ""]),
            device_type=rng.choice([*DEVICE_TYPES * 5, "TV"]),
            timestamp_ms=to_epoch_millis(ingested_at)
            - rng.choice([0, rng.choice([*_LAGS_MS, 2**62])]),
            duration_ms=rng.choice(
                [None, None, -1, 0, 2**31 - 1, *range(100, 900, 100)]
            ),
            extra=rng.choice(
                [None, {}, {"ua": None}, {"ua": "", "UA": "😀"}, {"ua": "x"}]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_lake_tables(rng):
    snapshots, files, rows = [], [], []
    id_pool = iter(rng.sample(range(10**6), 1000))
    histories = [(90, 0 * HOUR), (30, 2 * HOUR), (20, 9 * DAY), (1, HOUR)]
    for table_id, (num_snapshots, latest_age) in enumerate(histories):
        commit_intervals = [
            rng.choice([0, 5, 120, 121, 600]) * MINUTE for _ in range(num_snapshots - 1)
        ]
        snapshot_ids = []
        for seq_no in range(1, num_snapshots + 1):
            parent_id = (
                rng.choice(
                    [snapshot_ids[-1]] * 12 + [rng.choice(snapshot_ids), None, 5]
                )
                if snapshot_ids
                else None
            )
            snapshot_ids.append(next(id_pool))
            committed_at = (
                START - latest_age - sum(commit_intervals[seq_no - 1 :], timedelta())
            )
            operation = rng.choice(["append", "replace", None])
            snapshots.append(
                (
                    snapshot_ids[-1],
                    table_id,
                    2 * seq_no,
                    parent_id,
                    committed_at,
                    operation,
                )
            )
    for file_id in range(150):
        table_id = rng.choice([0, 0, 0, 1, 1, 2, 3, 4])
        added_seq = rng.randrange(1, (182, 62, 42, 4, 4)[table_id])
        removed_seq = rng.choice([None, None, added_seq + rng.randrange(-1, 60)])
        event_type = rng.choice(["play", "Play", "", None])
        partition_date = rng.choice([START.date(), None])
        size_bytes = rng.choice([0, 1000, 2**28 - 1, 2**28, 2**30])
        if file_id % 15:
            files.append(
                (
                    file_id,
                    table_id,
                    f"f{file_id}",
                    event_type,
                    partition_date,
                    size_bytes,
                    added_seq,
                    removed_seq,
                )
            )
        for _ in range(rng.randrange(7)):
            rows += [_generate_window_row(rng, file_id)] * rng.choice([1, 1, 2])
    return {
        "table_snapshots": snapshots,
        "data_files": files,
        "page_events_aggregated": rows,
    }


def _generate_window_row(rng, file_id):
    window_start = (
        START + rng.randrange(30) * 5 * MINUTE + MINUTE * (rng.random() < 0.1)
    )
    values = (
        window_start,
        window_start + rng.choice([5, 5, 5, 4]) * MINUTE,
        rng.choice([*EVENT_TYPES, "play", "play", "Play"]),
        rng.choice(["NA", "na"]),
        rng.randrange(-1, 9),
        rng.randrange(-1, 4),
        window_start + rng.choice([4, 7, 7]) * MINUTE,
        (window_start - DAY * (rng.random() < 0.1)).date(),
    )
    return (file_id, *(None if rng.random() < 0.04 else value for value in values))


def _generate_job_tables(rng):
    states = ("RUNNING", "RUNNING", "RUNNING", "running", "FAILED", None)
    polls = [(table_id, f"job{table_id}", "RUNNING", START) for table_id in (0, 2, 5)]
    for table_id in (0, 1, 2, 5):
        for hours in range(1, 120, 2):
            job_id = rng.choice([f"job{table_id}"] * 6 + ["", None])
            poll = (table_id, job_id, rng.choice(states), START - hours * HOUR)
            polls += [poll] * rng.choice([1, 1, 2])
    checkpoint_statuses = ("COMPLETED", "FAILED", "FAILED", "IN_PROGRESS", "failed")
    checkpoints = [
        (
            job_id,
            checkpoint_id,
            START,
            status,
            rng.choice([None, 10, 75]),
            rng.choice([None, 4096]),
        )
        for job_id in ("job0", "job1", "never")
        for checkpoint_id in rng.sample(range(65_500, 65_570), 50)
        for status in [rng.choice(checkpoint_statuses[job_id == "never" :])]
    ]
    edge_values = (None, float("nan"), float("inf"), -(2.0**63), 0.0, 60_000.0)
    metrics = (
        "records_in",
        "records_out",
        "last_checkpoint_ms",
        "input_watermark",
        "Records_out",
    )
    samples = [("silent", "records_out", 0, START, None)]
    for series in product(("job0", "job1"), metrics, (0, 1)):
        for step in rng.sample(range(1000), 60):
            edge_value = rng.choice(
                edge_values
                if "watermark" in series[1]
                else edge_values[:3] + edge_values[4:]
            )
            value = rng.choice([edge_value, 10.0 * step, 10.0 * step])
            samples += [(*series, START + step * MINUTE / 4, value)] * rng.choice(
                [1, 1, 2]
            )
    return {
        "job_polls": polls,
        "job_checkpoints": checkpoints,
        "metric_samples": samples,
    }
