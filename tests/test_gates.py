"""Tests for the quality gates, their order, and their output records. All payloads are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.support import (
    ABSENT,
    NOW,
    collect_sorted_by_offset,
    make_event,
    create_df,
    to_epoch_millis,
    make_payload,
    make_stored_event,
    create_topic_df,
)
from tidegate.operators import gates, records, windows
from tidegate.operators.gates import Gate, validate_events, validate_messages
from tidegate.operators.strict_schema import strict_schema_gate
from tidegate.plans.gating.outcomes import summarize_gates
from tidegate.schemas import EVENT_FIELDS, RAW_TABLE

NULL_USER_REASON = "check_null_fields:user_id is null/empty"

# Each case is (field overrides applied to a valid event, expected reason).
CASES = [
    ({}, "ok"),
    ({"user_id": None}, NULL_USER_REASON),
    ({"user_id": ABSENT}, NULL_USER_REASON),
    ({"user_id": 0}, NULL_USER_REASON),
    ({"user_id": "false"}, "ok"),
    ({"event_type": ""}, "check_null_fields:event_type is null/empty"),
    ({"duration_ms": None}, "ok"),
    ({"duration_ms": True}, "ok"),
    ({"duration_ms": 10**30}, "ok"),
    ({"duration_ms": "250"}, "check_schema:duration_ms must be int, got str"),
    ({"duration_ms": 1.0}, "check_schema:duration_ms must be int, got float"),
    ({"duration_ms": []}, "check_schema:duration_ms must be int, got list"),
    ({"duration_ms": {}}, "check_schema:duration_ms must be int, got dict"),
    ({"duration_ms": -1}, "check_schema:duration_ms must be >= 0, got -1"),
    ({"event_type": "Play"}, "check_event_type:'Play' not in allowed set"),
    ({"event_type": None}, "check_event_type:'None' not in allowed set"),
    ({"device_type": "100%s"}, "check_device_type:'100%s' not in allowed set"),
    ({"timestamp_ms": to_epoch_millis(NOW) - 5_000}, "ok"),
    ({"timestamp_ms": to_epoch_millis(NOW) - 86_400_000}, "ok"),
    (
        {"timestamp_ms": to_epoch_millis(NOW) - 86_400_001},
        "check_freshness:lag_ms=86400001 > 86400000",
    ),
    ({"timestamp_ms": to_epoch_millis(NOW) + 60_000}, "ok"),
    (
        {"timestamp_ms": to_epoch_millis(NOW) + 60_001},
        "check_freshness:timestamp in future by 60001ms",
    ),
    (
        {"timestamp_ms": -(2**63)},
        f"check_freshness:lag_ms={to_epoch_millis(NOW) + 2**63} > 86400000",
    ),
    ({"user_id": None, "event_type": "swipe"}, NULL_USER_REASON),
    (
        {"event_type": "swipe", "device_type": "car"},
        "check_event_type:'swipe' not in allowed set",
    ),
    ({"user_id": None, "page_url": ABSENT}, "deserialize:missing required fields"),
]


def validate_payloads(spark, payloads, gate_chain=gates.STANDARD_GATES):
    return validate_messages(create_topic_df(spark, payloads), gate_chain)


@pytest.fixture(scope="module")
def outcomes(spark):
    validated_df = validate_payloads(
        spark, [make_payload(**overrides) for overrides, _ in CASES]
    )
    return collect_sorted_by_offset(
        validated_df.select("msg_offset", "reason", "gate", "passed")
    )


@pytest.mark.parametrize("place", range(len(CASES)))
def test_reports_reason_from_first_failing_gate(outcomes, place):
    reason = CASES[place][1]
    gate = "all" if reason == "ok" else reason.partition(":")[0]
    assert outcomes[place][1:] == (reason, gate, reason == "ok")


def test_typed_events_with_nulls_fail_validation(spark):
    fields = ("event_type", "timestamp_ms", "device_type")
    events = [make_stored_event(**{name: None}) for name in fields]
    assert [
        row.reason
        for row in validate_events(create_df(spark, RAW_TABLE, events)).collect()
    ] == [
        "check_null_fields:event_type is null/empty",
        "check_null_fields:timestamp_ms is null",
        "check_device_type:'None' not in allowed set",
    ]


def test_caller_can_add_drop_and_reorder_gates(spark):
    https_gate = Gate(
        "check_https", "if(startswith(page_url, 'https:'), NULL, 'not secure')"
    )
    payloads = [
        make_payload(page_url="ftp://x", country_code="X"),
        make_payload(user_id=None),
    ]
    gate_chain = [https_gate, strict_schema_gate()]
    rows = collect_sorted_by_offset(
        validate_payloads(spark, [*payloads, make_payload(event_id=7)], gate_chain)
    )
    assert [row.reason for row in rows] == [
        "check_https:not secure",
        "ok",
        "check_strict_schema:event_id breaks the rule type",
    ]


@pytest.mark.parametrize("name", ["", "all", "a:b"])
def test_gate_rejects_invalid_name(name):
    with pytest.raises(ValueError, match="gate's name"):
        Gate(name, "NULL")


def test_gate_summary_reports_counts_and_dlq_share(spark):
    payloads = [make_payload(user_id=f"u{n}" if n % 10 else None) for n in range(100)]
    summary = summarize_gates(validate_payloads(spark, payloads)).collect()
    assert [row.messages for row in summary] == [0, 10, 0, 0, 0, 0, 90]
    assert summary[-1].dlq_share == 0.1


def test_dead_letter_preserves_original_payload(spark):
    payloads = ['{"foo": 1}', ' "é😀"\n\\', "", None]
    dead_letters = collect_sorted_by_offset(
        records.to_dead_letter_records(validate_payloads(spark, payloads))
    )
    assert [json.loads(row.value)["event"] for row in dead_letters] == payloads
    assert dead_letters[0].value == (
        '{"event":"{\\"foo\\": 1}","reason":"deserialize:missing required fields",'
        '"failed_at":"2025-03-10T12:00:00.000000+00:00"}'
    )


def test_emits_one_metric_per_message(spark):
    metrics = collect_sorted_by_offset(
        records.to_metric_records(
            validate_payloads(spark, [make_payload(), make_payload(user_id="")])
        )
    )
    assert [json.loads(row.value) for row in metrics] == [
        {"gate_result": "pass", "reason": "all", "ts": to_epoch_millis(NOW)},
        {"gate_result": "fail", "reason": NULL_USER_REASON, "ts": to_epoch_millis(NOW)},
    ]


def test_clean_event_preserves_values_as_compact_json(spark):
    cases = [
        {},
        {"user_id": 7, "duration_ms": True},
        {
            "user_id": '[é"😀]',
            "duration_ms": 10**30,
            "event_id": "{}",
            "page_url": "\t\n}",
        },
        {
            "user_id": ["😀"],
            "duration_ms": None,
            "extra": {"😀": {"a": [1, None, '" \\uD83D']}},
        },
    ]
    payloads = [
        json.dumps(make_event(**overrides) | {"unknown": 1}, sort_keys=True)
        for overrides in cases
    ]
    for overrides, row in zip(
        cases,
        collect_sorted_by_offset(
            records.to_clean_events(validate_payloads(spark, payloads))
        ),
    ):
        assert row.value == json.dumps(
            make_event(**overrides), ensure_ascii=False, separators=",:"
        )
        assert tuple(json.loads(row.value)) == EVENT_FIELDS


def test_counts_distinct_users_by_json_value(spark):
    payloads = [
        make_payload(user_id=user) for user in (7, 7.0, "7", 7.5, [7], {"id": 7})
    ]
    events_df = windows.select_countable_events(
        records.verdicts(validate_payloads(spark, payloads))
    )
    (row,) = windows.count_windows(events_df).collect()
    assert (row.event_count, row.unique_users) == (6, 3)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    lags = (0, 1, 300_000, 300_001)
    payloads = [make_payload(NOW - timedelta(milliseconds=lag)) for lag in lags]
    events_df = windows.select_countable_events(
        records.verdicts(validate_payloads(spark, payloads))
    )
    counts = windows.count_windows(events_df).collect()
    assert {
        to_epoch_millis(NOW) - row.window_ms: row.event_count for row in counts
    } == {
        0: 1,
        300_000: 2,
        600_000: 1,
    }
