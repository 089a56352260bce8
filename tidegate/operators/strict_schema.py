"""Strict validation of raw payloads against the event schema, without type coercion."""

from pyspark.sql import DataFrame

from tidegate.functions import json_tokens as json
from tidegate.functions.sql_text import Sql, quote_literals
from tidegate.operators.gates import Gate
from tidegate.schemas import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES, REQUIRED_FIELDS

_INTEGER_FIELDS = ("timestamp_ms", "duration_ms")
_NULLABLE_FIELDS = ("user_id", "duration_ms")
ALLOWED_VALUES = {"event_type": EVENT_TYPES, "device_type": DEVICE_TYPES}

# Reported as the field name when the payload itself is not a JSON object.
ROOT_PATH = "$"


def explode_violations(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed message and invalid `field_name`, with the violated `rule_name`."""
    field_checks = ", ".join(
        f"struct('{field}', {first_violated_rule(field)})" for field in EVENT_FIELDS
    )
    check_results = f"if(members IS NULL, array(struct('{ROOT_PATH}', 'type')), array({field_checks}))"
    return parsed_df.selectExpr(
        "*", f"inline({check_results}) AS (field_name, rule_name)"
    ).where("rule_name IS NOT NULL")


def strict_schema_gate() -> Gate:
    """Build an optional validation gate that rejects payloads violating the event schema."""
    reason_exprs = [
        f"'{field} breaks the rule ' || {first_violated_rule(field)}"
        for field in EVENT_FIELDS
    ]
    return Gate("check_strict_schema", f"coalesce({', '.join(reason_exprs)})")


def first_violated_rule(field: str) -> Sql:
    """Build SQL for the name of the first rule a field violates, or null if it is valid.

    Rules are checked in order: required, type, enum, length, minimum.
    """
    token = f"members.{field}"
    when_clauses = " ".join(
        f"WHEN {is_violated} THEN '{rule}'"
        for rule, is_violated in _value_rules(field, token)
    )
    return f"CASE WHEN {token} IS NULL THEN {_missing_value_rule(field)} {when_clauses} END"


def _missing_value_rule(field: str) -> Sql:
    if field in _NULLABLE_FIELDS:
        return "NULL"
    rule_if_missing = "'required'" if field in REQUIRED_FIELDS else "NULL"
    return f"if(size({json.missing_members('text', [field])}) = 0, 'type', {rule_if_missing})"


def _value_rules(field: str, token: Sql) -> list[tuple[str, Sql]]:
    if field in _INTEGER_FIELDS:
        number = json.number_value(token)
        is_integral = (
            f"{json.is_integer(token)} OR coalesce(rint({number}) = {number}, false)"
        )
        is_negative = f"startswith({token}, '-') AND {number} < 0"
        return [("type", f"NOT ({is_integral})"), ("minimum", is_negative)]
    if field == "extra":
        return [("type", f"NOT {json.is_object(token)}")]
    rules = [("type", f"NOT {json.is_string(token)}")]
    text = json.decode_string(token)
    if field in ALLOWED_VALUES:
        rules.append(
            ("enum", f"{text} NOT IN ({quote_literals(ALLOWED_VALUES[field])})")
        )
    if field == "country_code":
        rules.append(("length", f"length({text}) != 2"))
    return rules
