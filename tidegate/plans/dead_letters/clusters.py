"""Clustering of dead letters so that each cluster points to a single producer bug.

A dead letter's *failure signature* combines its reason, with variable parts masked, and its
payload's schema violations. A client gets its own cluster when it produces a signature far more
often than expected from its share of all dead letters. The remaining clients are pooled, since a
bug that affects them all equally is in shared code.
"""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions import json_tokens as json
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql, quote_literal, quote_literals
from tidegate.operators.parsing import client, parse_messages
from tidegate.operators.strict_schema import ALLOWED_VALUES, first_violated_rule
from tidegate.schemas import EVENT_FIELDS, POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.storage import materialize

ANY_CLIENT = "(any)"

# Minimum lift and standard deviations above the expected count to flag a client as an outlier.
MIN_LIFT = 1.5
MIN_DEVIATIONS = 3.0

# (pattern, placeholder) pairs for the variable parts of a reason: lists, quoted values and numbers.
_MASKS = (
    (r"(?s)\[.*\]", "<list>"),
    (r"(?s)'.*'", "<value>"),
    (r"-?\d+(\.\d+)?", "<number>"),
)

_SIGNATURE_COLUMNS = ["reason_template", "payload_shape"]


def extract_failure_signatures(dead_letters: DataFrame) -> DataFrame:
    """Derive each record's `reason_template`, `payload_shape` and `client` (product, version)."""
    template_expr = "coalesce(reason, reason_prefix)"
    for pattern, placeholder in _MASKS:
        template_expr = f"regexp_replace({template_expr}, {quote_literal(pattern)}, '{placeholder}')"
    violations_expr = f"array_distinct(array({', '.join(_describe_violation(field) for field in EVENT_FIELDS)}))"
    shape_expr = """CASE
        WHEN event IS NULL THEN 'no payload'
        WHEN members IS NULL THEN coalesce('bare ' || json_type, 'not JSON')
        WHEN departures = '' THEN 'as declared'
        ELSE departures END"""
    parsed_df = parse_messages(dead_letters, payload="event")
    return parsed_df.selectExpr(
        "*", f"array_join({violations_expr}, ', ') AS departures"
    ).selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "reason",
        f"{template_expr} AS reason_template",
        f"{shape_expr} AS payload_shape",
        f"substring_index({client()}, ' ', 1) AS client",
    )


def cluster_failures(dead_letters: DataFrame) -> DataFrame:
    """Return one row per cluster with its size, time range and earliest record as an example."""
    example_expr = f"min(struct(arrived_at, {', '.join(POSITION_COLUMNS)}, reason))"
    signature_counts = materialize(
        extract_failure_signatures(dead_letters)
        .groupBy(*_SIGNATURE_COLUMNS, "client")
        .agg(
            *aliased_columns(
                n="count(*)", example=example_expr, last_seen="max(arrived_at)"
            )
        )
    )
    is_client_specific = f"""n = of_symptom
        OR n >= greatest({MIN_LIFT} * expected, expected + {MIN_DEVIATIONS} * sqrt(expected + 1))"""
    return (
        signature_counts.join(
            signature_counts.groupBy(*_SIGNATURE_COLUMNS).agg(
                *aliased_columns(of_symptom="sum(n)")
            ),
            _SIGNATURE_COLUMNS,
        )
        .join(
            signature_counts.groupBy("client").agg(
                *aliased_columns(of_client="sum(n)")
            ),
            "client",
        )
        .withColumn("total", global_aggregate(signature_counts, "sum(n)"))
        .selectExpr("*", "of_symptom * (of_client / total) AS expected")
        .groupBy(
            *_SIGNATURE_COLUMNS,
            *aliased_columns(
                suspect=f"if({is_client_specific}, client, '{ANY_CLIENT}')"
            ),
        )
        .agg(
            *aliased_columns(
                letters="sum(n)",
                share="sum(n) / max(total)",
                clients="count(*)",
                lift="sum(n) / sum(expected)",
                example="min(example)",
                last_seen="max(last_seen)",
            )
        )
        .selectExpr(
            f"left(sha2(to_json(array({', '.join(_SIGNATURE_COLUMNS)}, suspect)), 256), 16) AS cluster_id",
            *_SIGNATURE_COLUMNS,
            "suspect AS client",
            "letters",
            "share",
            "clients",
            "lift",
            "example.arrived_at AS first_seen",
            "last_seen",
            *[
                f"example.{column} AS example_{column}"
                for column in (*POSITION_COLUMNS, "reason")
            ],
        )
    )


def dlq_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dead letters by reason template, payload shape and client."""
    return cluster_failures(tables.dead_letters(spark, data_dir))


def _describe_violation(field: str) -> Sql:
    token = f"members.{field}"
    return f"""CASE {first_violated_rule(field)}
        WHEN 'required' THEN 'required keys absent'
        WHEN 'type' THEN '{field} is ' || {json.json_type(token)}
        WHEN 'length' THEN '{field} has the wrong length'
        WHEN 'minimum' THEN '{field} is negative'
        WHEN 'enum' THEN '{field} is ' || {_classify_enum_mismatch(field)} END"""


def _classify_enum_mismatch(field: str) -> Sql:
    if field not in ALLOWED_VALUES:
        return "NULL"
    text = json.decode_string(f"members.{field}")
    allowed_values = quote_literals(ALLOWED_VALUES[field])
    return f"""CASE WHEN trim({text}) IN ({allowed_values}) THEN 'padded'
        WHEN lower(trim({text})) IN ({allowed_values}) THEN 'wrongly cased' ELSE 'unknown' END"""
