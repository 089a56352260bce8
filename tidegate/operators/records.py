"""JSON output records for validated messages: clean events, dead letters and pass/fail metrics.

Each record is a compact JSON object in a `value` column, alongside its source message's position.
"""

from pyspark.sql import DataFrame

from tidegate.functions import json_tokens as json
from tidegate.functions.clock import from_instant
from tidegate.functions.sql_text import Sql, quote_literal
from tidegate.operators.parsing import extra_json, user_key
from tidegate.schemas import POSITION_COLUMNS

_ISO_8601_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def verdicts(validated_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project validated messages to the columns needed for dead letters, metrics and counts.

    Jobs with multiple outputs materialize this once to avoid re-parsing the topic for each output.
    """
    return validated_df.selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "now_ms",
        "passed",
        "gate",
        "reason",
        "if(passed, NULL, text) AS text",
        "timestamp_ms",
        "event_type",
        "country_code",
        f"if(passed, {user_key()}, NULL) AS user_key",
        *extra_exprs,
    )


def event_json() -> Sql:
    """Build SQL that serializes a parsed event's declared fields to JSON, in schema order.

    `user_id` and `duration_ms` keep their original JSON types.
    """
    typed_columns = (
        "session_id, event_type, page_url, country_code, device_type, timestamp_ms"
    )
    return f"""concat(
        '{{', {_json_members("event_id")},
        ',"user_id":', {json.json_text("members.user_id")},
        ',', {_json_members(typed_columns)},
        ',"duration_ms":', {json.json_text("duration_token")},
        ',"extra":', {extra_json()}, '}}')"""


def to_clean_events(validated_df: DataFrame) -> DataFrame:
    """Return one clean event record per valid message."""
    return validated_df.where("passed").selectExpr(
        *POSITION_COLUMNS, f"{event_json()} AS value"
    )


def dead_letter_json() -> Sql:
    """Build SQL for a dead letter's JSON: raw payload, failure reason and validation time."""
    return f"""to_json(
        struct(text AS event, reason, arrived_at AS failed_at),
        map('ignoreNullFields', 'false', 'timestampNTZFormat', {quote_literal(_ISO_8601_UTC)}))"""


def to_dead_letter_records(validated_df: DataFrame) -> DataFrame:
    """Return one dead-letter record per rejected message."""
    return validated_df.where("NOT passed").selectExpr(
        *POSITION_COLUMNS, f"{dead_letter_json()} AS value"
    )


def to_metric_records(validated_df: DataFrame) -> DataFrame:
    """Return one metric per message: `pass` with reason `all`, or `fail` with the full reason."""
    metric_json = """to_json(struct(
        if(passed, 'pass', 'fail') AS gate_result,
        if(passed, gate, reason) AS reason,
        now_ms AS ts))"""
    return validated_df.selectExpr(*POSITION_COLUMNS, f"{metric_json} AS value")


def decode_dead_letters(records: DataFrame) -> DataFrame:
    """Parse the JSON records produced by `to_dead_letter_records` into columns."""
    return _decode(
        records, "event string, reason string, failed_at timestamp_ltz"
    ).selectExpr(
        *POSITION_COLUMNS,
        "event",
        "reason",
        f"{from_instant('failed_at')} AS failed_at",
    )


def decode_metrics(records: DataFrame) -> DataFrame:
    """Parse JSON metric records into columns."""
    return _decode(records, "gate_result string, reason string, ts bigint")


def _decode(records: DataFrame, schema: str) -> DataFrame:
    return records.selectExpr(
        *POSITION_COLUMNS, f"{json.from_json('value', schema)} AS record"
    ).select(*POSITION_COLUMNS, "record.*")


def _json_members(columns: str) -> Sql:
    """Build SQL that serializes the columns to a JSON object without the enclosing braces."""
    return f"btrim(to_json(struct({columns})), '{{}}')"
