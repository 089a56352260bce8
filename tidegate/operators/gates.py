"""Ordered data quality gates. The first failing gate determines an event's outcome.

A gate is a named SQL expression over the event's columns and the reference time `now_ms`. To add,
remove or tighten a gate, pass a custom list to `validate_messages` or `validate_events`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidegate.defaults import MAX_LAG_MS, MAX_LEAD_MS
from tidegate.functions import json_tokens as json
from tidegate.functions.clock import epoch_millis
from tidegate.functions.sql_text import (
    Sql,
    evaluate_once,
    quote_literal,
    quote_literals,
)
from tidegate.operators.parsing import parse_messages, type_name
from tidegate.schemas import DEVICE_TYPES, EVENT_TYPES

# Gate and reason values for events that pass every gate.
PASSED_GATE = "all"
PASSED_REASON = "ok"


@dataclass(frozen=True)
class Gate:
    """A named check. `objection` evaluates to an error message, or null if the event passes."""

    name: str
    objection: Sql

    def __post_init__(self) -> None:
        if ":" in self.name or self.name in ("", PASSED_GATE):
            raise ValueError(
                f"{self.name!r} cannot be told apart as a gate's name in a reason"
            )

    @property
    def fails(self) -> Sql:
        """Whether the event fails this gate; never null."""
        return f"({self.objection}) IS NOT NULL"

    @property
    def reason(self) -> Sql:
        """The failure reason as `name:objection`, or null if the event passes."""
        return f"concat({quote_literal(self.name + ':')}, {self.objection})"


def allowed_values_gate(field: str, allowed: Sequence[str]) -> Gate:
    """Build a gate that requires the field to exactly match one of the allowed values."""
    error_template = quote_literal("'%s' not in allowed set")
    error_message = f"format_string({error_template}, coalesce({field}, 'None'))"
    return Gate(
        f"check_{field}",
        f"if({field} IN ({quote_literals(allowed)}), NULL, {error_message})",
    )


def freshness_gate(
    max_lag_ms: int = MAX_LAG_MS, max_lead_ms: int = MAX_LEAD_MS
) -> Gate:
    """Build a gate that requires the event time to be within the inclusive lag and lead limits."""
    # Use decimal because the lag can overflow for timestamps near the 64-bit limits.
    lag = "(cast(now_ms AS decimal(20, 0)) - timestamp_ms)"
    return Gate(
        "check_freshness",
        f"""CASE
            WHEN timestamp_ms < now_ms - {max_lag_ms}
                THEN concat('lag_ms=', {lag}, ' > {max_lag_ms}')
            WHEN timestamp_ms > now_ms + {max_lead_ms}
                THEN concat('timestamp in future by ', -{lag}, 'ms') END""",
    )


# Rejects payloads that failed to parse. Runs before all other gates when validating messages.
READABLE = Gate("deserialize", "error")

NULL_FIELDS = Gate(
    "check_null_fields",
    """CASE
        WHEN coalesce(user_id, '') = '' THEN 'user_id is null/empty'
        WHEN coalesce(event_type, '') = '' THEN 'event_type is null/empty'
        WHEN timestamp_ms IS NULL THEN 'timestamp_ms is null' END""",
)

SCHEMA = Gate(
    "check_schema",
    f"""CASE
        WHEN NOT ({json.is_integer("duration_token")} OR duration_token IN ('true', 'false'))
            THEN 'duration_ms must be int, got ' || {type_name(json.json_type("duration_token"))}
        WHEN startswith(duration_token, '-')
            THEN 'duration_ms must be >= 0, got ' || duration_token END""",
)

EVENT_TYPE = allowed_values_gate("event_type", EVENT_TYPES)
DEVICE_TYPE = allowed_values_gate("device_type", DEVICE_TYPES)
FRESHNESS = freshness_gate()

STANDARD_GATES = (NULL_FIELDS, SCHEMA, EVENT_TYPE, DEVICE_TYPE, FRESHNESS)

# Not applied by default.
COUNTRY = Gate(
    "check_country", "if(length(country_code) = 2, NULL, 'not two characters long')"
)


def first_failure_reason(gates: Sequence[Gate]) -> Sql:
    """Return the reason from the first failing gate, or `ok` if all pass."""
    return f"coalesce({', '.join([*(gate.reason for gate in gates), quote_literal(PASSED_REASON)])})"


def gate_from_reason(reason: Sql) -> Sql:
    """Extract the gate name from a reason, or return `all` if the event passed."""
    return f"if({reason} = '{PASSED_REASON}', '{PASSED_GATE}', substring_index({reason}, ':', 1))"


def apply_gates(events: DataFrame, gates: Sequence[Gate], clock: str) -> DataFrame:
    """Add `now_ms`, `reason`, `gate` and `passed`, using column `clock` as the reference time.

    Using a stored timestamp instead of the wall clock keeps routing deterministic across replays.
    """
    return (
        events.selectExpr("*", f"{epoch_millis(clock)} AS now_ms")
        .selectExpr("*", f"{evaluate_once(first_failure_reason(gates))} AS reason")
        .selectExpr(
            "*",
            f"{gate_from_reason('reason')} AS gate",
            f"reason = '{PASSED_REASON}' AS passed",
        )
    )


def validate_parsed(
    parsed: DataFrame, gates: Sequence[Gate] = STANDARD_GATES
) -> DataFrame:
    """Validate the output of `parse_messages` as of each message's arrival time."""
    return apply_gates(parsed, [READABLE, *gates], clock="arrived_at")


def validate_messages(
    messages: DataFrame, gates: Sequence[Gate] = STANDARD_GATES
) -> DataFrame:
    """Parse and validate a topic's messages from a batch or streaming DataFrame."""
    return validate_parsed(parse_messages(messages), gates)


def validate_events(
    events: DataFrame, gates: Sequence[Gate] = STANDARD_GATES
) -> DataFrame:
    """Validate stored, typed events as of their ingestion time."""
    with_token = events.selectExpr("*", "string(duration_ms) AS duration_token")
    return apply_gates(with_token, gates, clock="ingested_at")
