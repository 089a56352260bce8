"""Parse raw payloads into typed events and report parse errors.

Uses only built-in expressions and works on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from tidegate.functions import json_tokens as json
from tidegate.functions.clock import epoch_millis
from tidegate.functions.sql_text import Sql, evaluate_once, let, quote_literals
from tidegate.functions.utf8 import decode_leniently
from tidegate.schemas import EVENT_FIELDS, REQUIRED_FIELDS, TEXT_FIELDS

# Parse errors, in the order they are checked.
INVALID_JSON = "invalid JSON"
NOT_AN_OBJECT = "payload must be a JSON object"
MISSING_FIELDS = "missing required fields"
COERCION_FAILED = "type coercion failed"

# The name used for each JSON type in failure reasons.
TYPE_NAMES = {
    "null": "NoneType",
    "string": "str",
    "object": "dict",
    "array": "list",
    "boolean": "bool",
    "float": "float",
    "integer": "int",
}

NO_CLIENT = "(none)"


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed event columns, or a parse `error`, to each message.

    The event columns (all fields except `extra`) are null when parsing fails. These additional
    columns describe the original payload, and Spark prunes any that are unused:

    - `text`: the decoded payload, along with its `json_type` and the tokens of its `members`.
    - `sent_time_ms`: the timestamp if it can be parsed, regardless of other errors.
    - `duration_token`: the duration with its JSON type preserved.
    """
    user_token = "members.user_id"
    event_exprs = {field: _as_text(f"members.{field}") for field in TEXT_FIELDS} | {
        "user_id": f"if({json.is_empty(user_token)}, NULL, {_as_text(user_token)})",
        "timestamp_ms": "sent_time_ms",
        "duration_ms": _as_integer("members.duration_ms"),
        "duration_token": "members.duration_ms",
    }
    decoded = messages.selectExpr("*", f"{decode_leniently(payload)} AS text")
    return (
        json.parse_object(decoded, "text", EVENT_FIELDS)
        .selectExpr("*", f"{_as_epoch_millis('members.timestamp_ms')} AS sent_time_ms")
        .selectExpr("*", f"{evaluate_once(_parse_error())} AS error")
        .selectExpr(
            "*",
            *[
                f"if(error IS NULL, {expr}, NULL) AS {name}"
                for name, expr in event_exprs.items()
            ],
        )
    )


def type_name(json_type: Sql) -> Sql:
    """Map a JSON type to the name used in failure reasons."""
    return f"map({quote_literals(text for pair in TYPE_NAMES.items() for text in pair)})[{json_type}]"


def missing_fields() -> Sql:
    """Return a parsed message's missing required keys, sorted. Null values count as present."""
    return json.missing_members("text", sorted(REQUIRED_FIELDS))


def user_key() -> Sql:
    """Return a normalized user key for valid events, based on JSON value equality.

    7 equals 7.0 but not "7". Arrays and objects do not identify a user and yield null.
    """
    token = "members.user_id"
    number = json.number_value(token)
    return f"""CASE
        WHEN {json.is_string(token)} OR {json.is_integer(token)} OR {token} = 'true' THEN {token}
        WHEN {_truncate_to_bigint(number)} = {number} THEN string({_truncate_to_bigint(number)})
        ELSE string({number}) END"""


def client() -> Sql:
    """Extract a parsed message's client from the `ua` string in its extra attributes."""
    client_name = f"coalesce({json.string_value('ua')}, '{NO_CLIENT}')"
    return let("ua", json.get_member("members.extra", "ua"), client_name)


def extra_json() -> Sql:
    """Return a parsed message's extra attributes as a compact JSON object."""
    return f"if({json.is_object('members.extra')}, {json.json_text('members.extra')}, '{{}}')"


def unvalidated_time_ms() -> Sql:
    """Return a parsed message's unvalidated event time, falling back to its arrival time."""
    return f"coalesce(sent_time_ms, {epoch_millis('arrived_at')})"


def _parse_error() -> Sql:
    # A null token can mean either a JSON null or a missing key, so only those rows are reparsed.
    has_null_field = " OR ".join(
        f"members.{field} IS NULL" for field in REQUIRED_FIELDS
    )
    is_extra_valid = (
        f"{json.is_object('members.extra')} OR {json.is_empty('members.extra')}"
    )
    return f"""CASE
        WHEN json_type IS NULL THEN '{INVALID_JSON}'
        WHEN members IS NULL THEN '{NOT_AN_OBJECT}'
        WHEN ({has_null_field}) AND size({missing_fields()}) > 0 THEN '{MISSING_FIELDS}'
        WHEN sent_time_ms IS NULL OR NOT ({is_extra_valid}) THEN '{COERCION_FAILED}' END"""


def _as_text(token: Sql) -> Sql:
    return f"""CASE
        WHEN {json.is_string(token)} THEN {json.decode_string(token)}
        WHEN {token} IS NULL THEN 'None'
        WHEN {token} = 'true' THEN 'True'
        WHEN {token} = 'false' THEN 'False'
        ELSE {json.non_string_json(token)} END"""


def _as_integer(token: Sql) -> Sql:
    """Coerce integer literals that fit in 64 bits, and booleans (as 1 or 0), to bigint."""
    return f"""CASE
        WHEN {json.is_integer(token)} THEN try_cast({token} AS bigint)
        WHEN {token} = 'true' THEN 1
        WHEN {token} = 'false' THEN 0 END"""


def _as_epoch_millis(token: Sql) -> Sql:
    """Coerce integers, booleans, digit strings and truncated floats to bigint; null on overflow."""
    # Use a double only for range checks; it lacks the precision to truncate exactly.
    magnitude = f"abs({json.number_value(token)})"
    return rf"""CASE
        WHEN {json.is_integer(token)} OR {token} RLIKE r'\A +[+-]?[0-9]+ *\z'
            THEN try_cast({token} AS bigint)
        WHEN {token} = 'true' THEN 1
        WHEN {token} = 'false' THEN 0
        WHEN {token} RLIKE r'\A-?[0-9]+\.[0-9]+\z'
            THEN try_cast(substring_index({token}, '.', 1) AS bigint)
        WHEN {magnitude} < 0.5 THEN 0
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({token} AS decimal(38, 19)) AS bigint) END"""


def _truncate_to_bigint(number: Sql) -> Sql:
    return f"if({number} < {2**63}D, try_cast({number} AS bigint), NULL)"
