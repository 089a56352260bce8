"""Validation outcomes per message, per gate, and under an alternative gate chain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions.clock import epoch_millis
from tidegate.functions.columns import aliased_columns, global_aggregate, safe_divide
from tidegate.functions.sql_text import quote_literal
from tidegate.operators import gates
from tidegate.operators.gates import STANDARD_GATES, Gate
from tidegate.schemas import POSITION_COLUMNS
from tidegate.sources import tables

# Candidate chain to compare with the standard gates: checks the country and limits lag to one hour.
STRICT_GATES = (
    gates.NULL_FIELDS,
    gates.COUNTRY,
    gates.SCHEMA,
    gates.EVENT_TYPE,
    gates.DEVICE_TYPE,
    gates.freshness_gate(max_lag_ms=HOUR_MS),
)


def gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first failed gate and reason, or `all` and `ok` if it is valid."""
    return tables.judged_messages(spark, data_dir).selectExpr(
        *POSITION_COLUMNS, "gate", "reason"
    )


def typed_event_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's first failed gate, validated as of its ingestion time."""
    validated = gates.validate_events(tables.read_raw_events(spark, data_dir))
    return validated.selectExpr("event_id", "ingested_at", "gate", "passed")


def summarize_gates(
    validated: DataFrame, chain: Sequence[Gate] = STANDARD_GATES
) -> DataFrame:
    """Build a funnel: one row per gate, even without rejections, then one for valid messages."""
    stages = [gates.READABLE.name, *(gate.name for gate in chain), gates.PASSED_GATE]
    counts = ", ".join(
        f"{quote_literal(stage)}, count_if(gate = {quote_literal(stage)})"
        for stage in stages
    )
    rejected_upstream = (
        "aggregate(slice(map_values(counts), 1, place), 0L, (sum, n) -> sum + n)"
    )
    cumulative_rejected = (
        f"total - reached + if(gate = '{gates.PASSED_GATE}', 0, messages)"
    )
    return (
        validated.selectExpr("count(*) AS total", f"map({counts}) AS counts")
        .selectExpr("*", "posexplode(counts) AS (place, gate, messages)")
        .selectExpr("*", f"total - {rejected_upstream} AS reached")
        .selectExpr(
            "place + 1 AS stage_no",
            "gate",
            "reached",
            "messages",
            "messages / greatest(total, 1) AS share",
            f"({cumulative_rejected}) / greatest(total, 1) AS dlq_share",
        )
    )


def gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that reach and fail each gate, with the cumulative dead-letter share."""
    return summarize_gates(tables.judged_messages(spark, data_dir))


def count_failure_overlaps(
    parsed: DataFrame, chain: Sequence[Gate] = STANDARD_GATES
) -> DataFrame:
    """Count parseable messages per combination of failed gates, evaluating gates independently."""
    failure_flags = {
        f"fails_{gate.name.removeprefix('check_')}": gate.fails for gate in chain
    }
    counts = (
        parsed.where("error IS NULL")
        .selectExpr("*", f"{epoch_millis('arrived_at')} AS now_ms")
        .groupBy(*aliased_columns(**failure_flags))
        .agg(*aliased_columns(messages="count(*)"))
    )
    return counts.withColumn(
        "share", safe_divide("messages", global_aggregate(counts, "sum(messages)"))
    )


def gate_failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping gate failures, including those masked by an earlier gate."""
    return count_failure_overlaps(tables.read_parsed_messages(spark, data_dir))


def compare_gates(validated: DataFrame, candidate: Sequence[Gate]) -> DataFrame:
    """Count messages by their first failed gate under the current and `candidate` chains."""
    new_reason = gates.first_failure_reason([gates.READABLE, *candidate])
    return (
        validated.selectExpr("gate AS old_gate", f"{new_reason} AS new_reason")
        .groupBy(
            "old_gate", *aliased_columns(new_gate=gates.gate_from_reason("new_reason"))
        )
        .agg(*aliased_columns(messages="count(*)"))
    )


def custom_gate_chain(
    spark: SparkSession, data_dir: str, candidate: Sequence[Gate] = STRICT_GATES
) -> DataFrame:
    """Report how message routing would change under a candidate gate chain."""
    return compare_gates(tables.judged_messages(spark, data_dir), candidate)
