"""Payload parsing: typed events, parse failure causes and export of valid events."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions import utf8
from tidegate.functions.columns import aliased_columns
from tidegate.functions.json_tokens import parse_object
from tidegate.operators import parsing
from tidegate.operators.records import to_clean_events
from tidegate.schemas import POSITION_COLUMNS, TYPED_FIELDS
from tidegate.sources import tables
from tidegate.sources.reports import new_timestamped_path
from tidegate.sources.storage import resolve_output_folder

_EXPORT_SCHEMA = "partition_id bigint, msg_offset bigint, event_json string"


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed event or a parse error for each message on the main topic."""
    return tables.read_parsed_messages(spark, data_dir).selectExpr(
        *POSITION_COLUMNS, "error", *TYPED_FIELDS
    )


def count_failure_causes(parsed: DataFrame) -> DataFrame:
    """Count parse failures by error and detail, such as the type, missing keys or invalid field."""
    detail = f"""CASE error
        WHEN '{parsing.INVALID_JSON}' THEN if(coalesce(text, '') = '', 'empty', 'malformed')
        WHEN '{parsing.NOT_AN_OBJECT}' THEN {parsing.type_name("json_type")}
        WHEN '{parsing.MISSING_FIELDS}' THEN array_join({parsing.missing_fields()}, ',')
        ELSE if(sent_time_ms IS NULL, 'timestamp_ms', 'extra') END"""
    return (
        parsed.where("error IS NOT NULL")
        .groupBy("error", *aliased_columns(detail=detail))
        .agg(
            *aliased_columns(
                messages="count(*)",
                first_seen="min(arrived_at)",
                last_seen="max(arrived_at)",
            )
        )
    )


def parse_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parse failures on the main topic by cause, with first and last seen times."""
    return count_failure_causes(tables.read_parsed_messages(spark, data_dir))


def repair_encoding(messages: DataFrame) -> DataFrame:
    """Repair messages with invalid UTF-8 and flag whether each result parses as a JSON object."""
    repaired = messages.where("NOT is_valid_utf8(string(payload))").selectExpr(
        "topic",
        *POSITION_COLUMNS,
        f"{utf8.decode_leniently('payload')} AS repaired",
        f"{utf8.count_decode_errors('payload')} AS replacements",
        "octet_length(payload) AS payload_bytes",
    )
    return parse_object(repaired, "repaired", fields=()).selectExpr(
        *repaired.columns, "json_type <=> 'object' AS is_json_object"
    )


def utf8_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and repair messages with invalid UTF-8 from both topics."""
    return repair_encoding(tables.read_both_topics(spark, data_dir))


def export_events(validated: DataFrame, path: str) -> None:
    """Write valid events to a new folder as tab-separated lines of partition, offset and JSON."""
    line = f"concat_ws('\\t', {', '.join(POSITION_COLUMNS)}, value)"
    to_clean_events(validated).selectExpr(line).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an event export. Quoting is disabled because JSON escapes tabs and line breaks."""
    return spark.read.csv(
        path, schema=_EXPORT_SCHEMA, sep="\t", quote="", mode="FAILFAST"
    )


def serialize_valid_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export valid events as compact JSON, then read back and parse the export.

    Each run writes to a new timestamped folder under `exports`.
    """
    path = new_timestamped_path(
        f"{resolve_output_folder(spark, 'serialize_valid_events', output)}/exports"
    )
    export_events(tables.judged_messages(spark, data_dir), path)
    return parsing.parse_messages(
        read_export(spark, path), payload="event_json"
    ).selectExpr(
        *POSITION_COLUMNS,
        "event_json",
        "event_id",
        "user_id",
        "page_url",
        "timestamp_ms",
        "duration_ms",
    )
