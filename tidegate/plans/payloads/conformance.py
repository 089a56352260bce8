"""Producer conformance checks: schema violations, key profiles and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions import clock
from tidegate.functions import json_tokens as json
from tidegate.functions.columns import aliased_columns, global_aggregate, safe_divide
from tidegate.functions.sql_text import quote_literals
from tidegate.functions.utf8 import decode_leniently
from tidegate.operators.strict_schema import explode_violations
from tidegate.schemas import EVENT_FIELDS, EVENT_TYPES, POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.storage import materialize

LATE_EVENT_MS = 2 * HOUR_MS

# Known producer defects, as SQL predicates on a parsed message.
DEFECTS = {
    "null_user_id": "user_id IS NULL",
    "schema_drift": f"{json.json_type('duration_token')} NOT IN ('integer', 'null', 'boolean')",
    "late_event": f"timestamp_ms <= {clock.epoch_millis('arrived_at')} - {LATE_EVENT_MS}",
    "bad_event_type": f"event_type NOT IN ({quote_literals(EVENT_TYPES)})",
}


def strict_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field-level schema violation and whether its message passed validation."""
    return explode_violations(tables.judged_messages(spark, data_dir)).selectExpr(
        *POSITION_COLUMNS, "field_name", "rule_name", "passed AS passes_gates"
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Count object payloads per top-level key and JSON type, with first and last seen times."""
    decoded = messages.selectExpr(
        "arrived_at", f"{decode_leniently('payload')} AS text"
    )
    counts = materialize(
        json.explode_members(decoded, "text")
        .groupBy(*aliased_columns(field_name="key", json_type=json.json_type("token")))
        .agg(
            *aliased_columns(
                messages="count(*)",
                objects="count_if(closes_object)",
                first_seen="min(arrived_at)",
                last_seen="max(arrived_at)",
            )
        )
    )
    return counts.where("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "messages",
        safe_divide("messages", global_aggregate(counts, "sum(objects)")).alias(
            "share"
        ),
        "first_seen",
        "last_seen",
        *aliased_columns(declared=f"field_name IN ({quote_literals(EVENT_FIELDS)})"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed on the main topic."""
    return profile_payload_keys(tables.read_main_topic(spark, data_dir))


def count_defects(parsed: DataFrame) -> DataFrame:
    """Count messages with each defect per arrival hour, whether or not they pass validation."""
    flagged = parsed.selectExpr(
        "arrived_at",
        "error",
        *[
            f"error IS NULL AND {condition} AS {name}"
            for name, condition in DEFECTS.items()
        ],
    )
    return flagged.groupBy(
        *aliased_columns(hour_start=clock.period_start("arrived_at", HOUR_MS))
    ).agg(
        *aliased_columns(
            messages="count(*)",
            unparsed="count(error)",
            **{name: f"count_if({name})" for name in DEFECTS},
            any_defect=f"count_if({' OR '.join(DEFECTS)})",
        )
    )


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of known producer defects on the main topic."""
    return count_defects(tables.read_parsed_messages(spark, data_dir))


def find_redeliveries(validated: DataFrame) -> DataFrame:
    """Return event ids delivered more than once, with the number of valid duplicates of each."""
    # Compare payloads by digest to avoid shuffling the raw bytes.
    deliveries = validated.where("error IS NULL").selectExpr(
        "event_id",
        "partition_id",
        "arrived_at",
        "passed",
        "unhex(sha2(payload, 256)) AS digest",
    )
    return (
        deliveries.groupBy("event_id")
        .agg(
            *aliased_columns(
                deliveries="count(*)",
                distinct_payloads="count(DISTINCT digest)",
                partition_count="count(DISTINCT partition_id)",
                first_arrived="min(arrived_at)",
                last_arrived="max(arrived_at)",
                overcount="greatest(count_if(passed) - 1, 0)",
            )
        )
        .where("deliveries > 1")
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events on the main topic."""
    return find_redeliveries(tables.judged_messages(spark, data_dir))


def profile_extra_keys(events: DataFrame) -> DataFrame:
    """Compute frequency and value statistics per event type and `extra` key."""
    value_counts = (
        events.selectExpr("event_type", "explode(extra) AS (extra_key, value)")
        .groupBy("event_type", "extra_key", "value")
        .agg(*aliased_columns(uses="count(*)"))
    )
    key_stats = value_counts.groupBy("event_type", "extra_key").agg(
        *aliased_columns(
            entries="sum(uses)",
            null_values="sum(if(value IS NULL, uses, 0))",
            distinct_values="count(value)",
            max_length="max(length(value))",
            top_value="min_by(value, struct(-uses, value)) FILTER (WHERE value IS NOT NULL)",
        )
    )
    type_totals = events.groupBy("event_type").agg(*aliased_columns(events="count(*)"))
    return key_stats.join(type_totals, "event_type").selectExpr(
        "event_type",
        "extra_key",
        "entries",
        "null_values",
        "entries / events AS coverage",
        "distinct_values",
        "max_length",
        "top_value",
    )


def extra_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored events' free-form attributes to find keys worth promoting to columns."""
    return profile_extra_keys(tables.read_raw_events(spark, data_dir))
