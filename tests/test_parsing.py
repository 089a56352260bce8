"""Tests for strict JSON parsing of payloads into typed events. All payloads are synthetic."""

import json
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import (
    ABSENT,
    collect_sorted_by_offset,
    make_event,
    make_payload,
    create_topic_df,
)
from tidegate.functions.json_tokens import explode_members
from tidegate.operators import parsing
from tidegate.operators.parsing import parse_messages
from tidegate.operators.raw_events import prepare_load
from tidegate.plans.payloads.reading import repair_encoding
from tidegate.schemas import EVENT_FIELDS, REQUIRED_FIELDS, TEXT_FIELDS, TYPED_FIELDS

# Each example is a whole batch of payloads, because a Spark job per payload would be slow.
BATCH_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

TEXT_FRAGMENTS = [
    '"',
    '" ',
    "\\",
    " ",
    "u0022",
    "uD83D",
    "\n",
    "é",
    "😀",
    "7",
    "{",
    "true",
    "end",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([0.0, 1.0, -2.5])
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=2),
    max_leaves=3,
)


@st.composite
def payloads(draw):
    overrides = draw(
        st.dictionaries(st.sampled_from(EVENT_FIELDS), JSON_VALUES, max_size=2)
    )
    text = json.dumps(make_event(**overrides), ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 3)) == 0:
        position = draw(st.sampled_from([0, 1, 11, 12, len(text) - 1, len(text)]))
        text = (
            text[:position]
            + draw(st.sampled_from(list('"{}[],:\\ x')))
            + text[position:]
        )
    return text.encode()


def parse_and_collect(spark, raw_payloads):
    parsed_df = parse_messages(create_topic_df(spark, raw_payloads)).select(
        "msg_offset", "error", *TYPED_FIELDS
    )
    return collect_sorted_by_offset(parsed_df)


def parse_field_values(spark, field_name, values):
    rows = parse_and_collect(
        spark, [make_payload(**{field_name: value}) for value in values]
    )
    return [row.error or row[field_name] for row in rows]


def as_text(value):
    if isinstance(value, (list, dict)):
        return json.dumps(value, ensure_ascii=False, separators=",:")
    return str(value)


def as_bigint(value):
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def reference_parse(payload):
    """Parse a payload with Python's json module and return the expected error or typed fields."""
    try:
        event = json.loads(payload)
    except ValueError:
        return parsing.INVALID_JSON
    timestamp = event.get("timestamp_ms")
    is_integer_string = isinstance(timestamp, str) and re.fullmatch(
        " *[+-]?[0-9]+ *", timestamp
    )
    is_valid_timestamp = (
        is_integer_string or isinstance(timestamp, (int, float))
    ) and as_bigint(timestamp) is not None
    if any(name not in event for name in REQUIRED_FIELDS):
        return parsing.MISSING_FIELDS
    if not is_valid_timestamp or not isinstance(event["extra"] or {}, dict):
        return parsing.COERCION_FAILED
    duration = event["duration_ms"]
    return {name: as_text(event[name]) for name in TEXT_FIELDS} | {
        "user_id": as_text(event["user_id"]) if event["user_id"] else None,
        "timestamp_ms": as_bigint(timestamp),
        "duration_ms": as_bigint(duration) if isinstance(duration, int) else None,
    }


def test_valid_payload_returns_all_fields(spark):
    (row,) = parse_and_collect(spark, [make_payload(unknown_key=1)])
    assert row.error is None
    assert [row[name] for name in TYPED_FIELDS] == [
        make_event()[name] for name in TYPED_FIELDS
    ]


def test_malformed_payload_returns_error_and_null_fields(spark):
    for row in parse_and_collect(spark, MALFORMED_PAYLOADS):
        assert row.error is not None
        assert {row[name] for name in TYPED_FIELDS} == {None}


def test_reports_first_parse_error(spark):
    expected_errors = {
        b"not json": parsing.INVALID_JSON,
        make_payload() + b"]}": parsing.INVALID_JSON,
        make_payload() + b',{"end":""}]}': parsing.INVALID_JSON,
        b"\xef\xbb\xbf" + make_payload(): parsing.INVALID_JSON,
        b"[1, 2, 3]": parsing.NOT_AN_OBJECT,
        make_payload(page_url=ABSENT, timestamp_ms="soon"): parsing.MISSING_FIELDS,
        make_payload(timestamp_ms=None): parsing.COERCION_FAILED,
        make_payload(extra=[["a", 1]]): parsing.COERCION_FAILED,
    }
    assert [row.error for row in parse_and_collect(spark, expected_errors)] == list(
        expected_errors.values()
    )


def test_timestamp_accepts_numbers_booleans_and_integer_strings(spark):
    valid_values = [1.9, -1.9, True, " +12 ", "007", 2**63 - 1, -(2**63)]
    assert parse_field_values(spark, "timestamp_ms", valid_values) == [
        1,
        -1,
        1,
        12,
        7,
        2**63 - 1,
        -(2**63),
    ]
    invalid_values = ["1.5", "", "1_0", "１２", 2**63, 1e19, [], {}]
    assert set(parse_field_values(spark, "timestamp_ms", invalid_values)) == {
        parsing.COERCION_FAILED
    }


def test_falsy_user_id_is_null_but_nonempty_strings_are_preserved(spark):
    assert set(
        parse_field_values(spark, "user_id", [ABSENT, None, "", 0, 0.0, False, [], {}])
    ) == {None}
    string_values = ["0", "false", "[]", " ", "null"]
    assert parse_field_values(spark, "user_id", string_values) == string_values


def test_duplicate_key_keeps_last_value(spark):
    raw_payloads = [
        make_payload()[:-1] + b', "event_type": "seek"}',
        make_payload()[:-1] + b', "event_type": null}',
        make_payload()[:-1] + b', "event_typ\\u0065": "\\u0022\\\\u0022"}',
    ]
    assert [row.event_type for row in parse_and_collect(spark, raw_payloads)] == [
        "seek",
        "None",
        '"\\u0022',
    ]


def test_long_string_is_not_truncated(spark):
    url = '/"é\\' * 500_000
    assert parse_field_values(spark, "page_url", [url]) == [url]


def make_payload_with_literals(**literals):
    """Build a payload with the given fields set to raw JSON literals, inserted verbatim."""
    members = "".join(
        f', "{key}": {text}' for key, text in literals.items() if text is not ABSENT
    )
    return (
        make_payload(**dict.fromkeys(literals, ABSENT))[:-1] + members.encode() + b"}"
    )


def test_huge_numbers_and_deep_nesting_parse_without_masking_missing_fields(spark):
    for large_literal in ("9" * 1001, "9" * 70_000, "[" * 1100 + "]" * 1100):
        raw_payloads = [
            make_payload_with_literals(big=large_literal, page_url=url)
            for url in ('"/"', "null", ABSENT)
        ]
        errors = [row.error for row in parse_and_collect(spark, raw_payloads)]
        assert errors == [None, None, parsing.MISSING_FIELDS]


def test_long_keys_parse_without_masking_errors(spark):
    key = "k" * 60_000
    expected_errors = {
        make_payload(**{key: 1.5}): None,
        make_payload(**{"k" * 20_000: 1, "k" * 20_001: 2, "😀" * 30_000: 3}): None,
        make_payload(**{key: 1}, page_url=None): None,
        make_payload(**{key: 1}, page_url=ABSENT): parsing.MISSING_FIELDS,
        make_payload_with_literals(page_url=f'["{key}": 1]'): parsing.INVALID_JSON,
        make_payload_with_literals(page_url=f'"{key}": 1'): parsing.INVALID_JSON,
        make_payload_with_literals(page_url=f'{{"{key}"\f: 1}}'): parsing.INVALID_JSON,
        make_payload_with_literals(page_url=f'{{"{key}"}}'): parsing.INVALID_JSON,
    }
    assert [row.error for row in parse_and_collect(spark, expected_errors)] == list(
        expected_errors.values()
    )


def test_long_keys_are_preserved(spark):
    key, other_key = '"é\\:' * 20_000, "k" * 60_000
    nested = {
        key: [1.5, {other_key: None}],
        "long_key": other_key,
        "its_value": 7,
        other_key: None,
        "ua": "x",
    }
    parsed_df = parse_messages(
        create_topic_df(
            spark, [make_payload(**{key: 1}, page_url=nested, extra=nested)]
        )
    )
    row = prepare_load(parsed_df).first()
    assert row.page_url == as_text(nested)
    assert row.extra == {
        name: value and as_text(value) for name, value in nested.items()
    }
    assert parsed_df.selectExpr(parsing.client()).first()[0] == "x"
    members_df = explode_members(parsed_df.select("text"), "text").select(
        "key", "closes_object"
    )
    keys, closes_object_flags = zip(*members_df.collect())
    assert (sorted(keys), sum(closes_object_flags)) == (sorted([*make_event(), key]), 1)


def test_duplicate_key_in_extra_keeps_last_value(spark):
    keys = ("ua", "k" * 60_000)
    raw_payloads = [
        make_payload_with_literals(extra=f'{{"{key}": 1, "b": 2.50, "{key}": "last"}}')
        for key in keys
    ]
    rows = collect_sorted_by_offset(
        prepare_load(parse_messages(create_topic_df(spark, raw_payloads)))
    )
    assert [row.extra for row in rows] == [{key: "last", "b": "2.50"} for key in keys]


def test_rejects_field_nested_beyond_spark_write_limit(spark):
    (row,) = parse_and_collect(
        spark, [make_payload_with_literals(extra="[" * 1100 + "]" * 1100)]
    )
    assert row.error == parsing.INVALID_JSON


def test_float_literal_in_text_field_is_preserved_verbatim(spark):
    literals = ["1e400", "12345678.5", "-0.10", '[1.50,{"a":2E+3},"x:1.5,","\\"7\\""]']
    rows = parse_and_collect(
        spark, [make_payload_with_literals(page_url=literal) for literal in literals]
    )
    assert [row.page_url for row in rows] == literals
    malformed = [
        make_payload_with_literals(page_url=text)
        for text in ("01.5", "1.", "1.5.2", "1e", "{1.5: 2}")
    ]
    assert {row.error for row in parse_and_collect(spark, malformed)} == {
        parsing.INVALID_JSON
    }


def test_float_timestamp_is_truncated_without_rounding_error(spark):
    expected_timestamps = {
        "9007199254740993.5": 9007199254740993,
        "-9223372036854775808.9": -(2**63),
        "0." + "9" * 50: 0,
        "9.007199254740993e15": 9007199254740993,
        "1e-999999999": 0,
        "1e400": None,
        "9223372036854775808.0": None,
    }
    rows = parse_and_collect(
        spark,
        [
            make_payload_with_literals(timestamp_ms=literal)
            for literal in expected_timestamps
        ],
    )
    assert [row.timestamp_ms for row in rows] == list(expected_timestamps.values())


@BATCH_SETTINGS
@given(st.lists(payloads(), min_size=40, max_size=40))
def test_parsing_matches_reference_parser(spark, raw_payloads):
    for payload, row in zip(
        raw_payloads, parse_and_collect(spark, raw_payloads), strict=True
    ):
        fields = {name: row[name] for name in TYPED_FIELDS}
        assert (row.error or fields) == reference_parse(payload), payload


def test_invalid_utf8_repair_matches_python_decoder(spark):
    boundary_bytes = b"A\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    raw_payloads = [
        bytes([a, b, c, d])
        for a in boundary_bytes
        for b in boundary_bytes
        for c in boundary_bytes
        for d in b"A\x80"
    ]
    messages_df = create_topic_df(spark, raw_payloads).selectExpr(
        "*", "'page_events' AS topic"
    )
    repaired = {
        row.msg_offset: row.repaired for row in repair_encoding(messages_df).collect()
    }
    decoded = enumerate(payload.decode(errors="replace") for payload in raw_payloads)
    assert repaired == {
        offset: text
        for offset, text in decoded
        if text.encode() != raw_payloads[offset]
    }
