"""Parse the dead-letter topic. Each record is a JSON object with `event`, `reason` and `failed_at`."""

from pyspark.sql import DataFrame

from tidegate.functions import json_tokens as json
from tidegate.functions.utf8 import decode_strictly

UNKNOWN_REASON = "unknown"


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Add `is_letter` and the parsed fields to each message from the dead-letter topic.

    `is_letter` is true if the payload is exactly one JSON object in valid UTF-8. `event`, `reason`
    and `failed_at_text` are null unless they are JSON strings. `reason_prefix` is the gate name.
    """
    decoded = messages.selectExpr("*", f"{decode_strictly('payload')} AS text")
    reason = json.string_value("members.reason")
    return json.parse_object(
        decoded, "text", ("event", "reason", "failed_at")
    ).selectExpr(
        *messages.columns,
        "members IS NOT NULL AS is_letter",
        f"{json.string_value('members.event')} AS event",
        f"{reason} AS reason",
        f"{json.string_value('members.failed_at')} AS failed_at_text",
        f"coalesce(substring_index({reason}, ':', 1), '{UNKNOWN_REASON}') AS reason_prefix",
    )


def read_dead_letters(messages: DataFrame) -> DataFrame:
    """Return parsed dead-letter records, skipping malformed messages."""
    return parse_dead_letters(messages).where("is_letter").drop("is_letter")


def with_event_id(dead_letters: DataFrame) -> DataFrame:
    """Add the embedded event's `event_id`, or null unless it is an object with a string ID."""
    return json.parse_object(dead_letters, "event", ["event_id"]).selectExpr(
        *dead_letters.columns, f"{json.string_value('members.event_id')} AS event_id"
    )
