"""Five-minute counts over a full topic, used to backfill, correct or verify the aggregate table."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import WINDOW_MS
from tidegate.functions import json_tokens as json
from tidegate.functions.clock import epoch_millis, floor_to
from tidegate.functions.columns import aliased_columns, global_aggregate
from tidegate.operators import windows
from tidegate.operators.gates import validate_messages
from tidegate.operators.lateness import is_dropped, with_max_event_time
from tidegate.operators.parsing import unvalidated_time_ms
from tidegate.operators.records import to_dead_letter_records, verdicts
from tidegate.schemas import (
    AGGREGATE_PARTITIONS,
    AGGREGATE_SCHEMA,
    AGGREGATE_TABLE,
    POSITION_COLUMNS,
)
from tidegate.session import cached
from tidegate.sources import tables
from tidegate.sources.snapshot_table import BatchId, SnapshotTable, save
from tidegate.sources.storage import materialize, resolve_output_folder

# Fallback grouping keys for messages whose event type or country is missing or not a string.
UNKNOWN_TYPE = "unknown"
UNKNOWN_COUNTRY = "??"

# Key of the commit marker in which a backfill records the start of the latest window it wrote.
_BACKFILLED_UNTIL = "backfill"
_TABLE_KEY = [*windows.WINDOW_KEY, "event_date"]


class ReconciliationError(RuntimeError):
    """Raised when the outputs do not account for every input message."""


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events and exact distinct users per window, event type and country. Read-only."""
    events_df = windows.select_countable_events(
        verdicts(tables.judged_messages(spark, data_dir))
    )
    return windows.with_window_times(windows.count_windows(events_df))


def rebuild_outputs(messages: DataFrame, output: str) -> SnapshotTable:
    """Rebuild the dead-letter and aggregate tables under `output` from `messages`.

    The new counts are committed only if counted events plus dead letters equal the input count.
    """
    validated_df = materialize(verdicts(validate_messages(messages)))
    dead_letters_df = save(
        to_dead_letter_records(validated_df), f"{output}/dead_letters"
    )

    table = SnapshotTable(messages.sparkSession, f"{output}/{AGGREGATE_TABLE}")
    table.create_if_absent(AGGREGATE_SCHEMA, AGGREGATE_PARTITIONS)
    existing_folders_df = table.folders()
    aggregates_df = windows.as_aggregate_rows(
        windows.count_windows(windows.select_countable_events(validated_df))
    )
    staged_folders_df = table.stage(table.clustered(aggregates_df))

    event_count, latest_window_ms, rejected_count, input_count = (
        table.scan(staged_folders_df)
        .selectExpr("coalesce(sum(event_count), 0)", epoch_millis("max(window_start)"))
        .select(
            "*",
            global_aggregate(dead_letters_df, "count(*)"),
            global_aggregate(messages, "count(*)"),
        )
        .first()
    )
    if event_count + rejected_count != input_count:
        raise ReconciliationError(
            f"{event_count} counted and {rejected_count} rejected of {input_count}"
        )
    table.commit(
        "overwrite",
        staged_folders_df,
        existing_folders_df,
        BatchId(_BACKFILLED_UNTIL, latest_window_ms or 0),
    )
    return table


def add_closed_windows(table: SnapshotTable, rows: DataFrame, batch: BatchId) -> None:
    """Append a stream's closed windows, upserting to replace any backfilled while still open."""
    backfilled_until_ms = table.snapshot().marks.get(_BACKFILLED_UNTIL)
    if backfilled_until_ms is None:
        table.append(rows, batch)
        return
    with cached(rows):
        if rows.where(
            f"{epoch_millis('window_start')} <= {backfilled_until_ms}"
        ).count():
            table.upsert(rows, _TABLE_KEY, batch)
        else:
            table.append(rows, batch)


def quality_window_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the full topic through validation and window aggregation; return the rebuilt table."""
    output = resolve_output_folder(spark, "quality_window_backfill", output)
    return rebuild_outputs(tables.read_main_topic(spark, data_dir), output).read()


def count_unvalidated(parsed_df: DataFrame) -> DataFrame:
    """Count all messages per window and key, using fallbacks for a missing event time or key."""
    event_type_expr = json.string_value("members.event_type")
    country_expr = f"if({event_type_expr} IS NULL, NULL, {json.string_value('members.country_code')})"
    return (
        parsed_df.selectExpr("*", f"{unvalidated_time_ms()} AS time_ms")
        .groupBy(
            *aliased_columns(
                window_start_ms=floor_to("time_ms", WINDOW_MS),
                event_type=f"coalesce({event_type_expr}, '{UNKNOWN_TYPE}')",
                country_code=f"coalesce({country_expr}, '{UNKNOWN_COUNTRY}')",
            )
        )
        .agg(
            *aliased_columns(
                messages="count(*)", fallback_times="count_if(sent_time_ms IS NULL)"
            )
        )
    )


def ungated_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main topic's messages per window and key before validation."""
    return count_unvalidated(tables.read_parsed_messages(spark, data_dir))


def upsert_undercounted_groups(table: SnapshotTable, counts_df: DataFrame) -> None:
    """Upsert on-time counts for groups that are missing or undercounted in the table."""
    on_time_df = counts_df.where("on_time_events > 0").selectExpr(
        *windows.GROUP_KEY,
        "on_time_events AS event_count",
        "on_time_users AS unique_users",
    )
    stored_df = table.read().selectExpr(*_TABLE_KEY, "event_count AS stored_count")
    joined_df = windows.as_aggregate_rows(on_time_df).join(
        stored_df, _TABLE_KEY, "left"
    )
    undercounted_df = joined_df.where("coalesce(stored_count, 0) < event_count").drop(
        "stored_count"
    )
    table.upsert(undercounted_df, _TABLE_KEY)


def correct_late_groups(table: SnapshotTable, counts_df: DataFrame) -> None:
    """Upsert complete counts only for groups that had events dropped by the watermark."""
    late_groups_df = counts_df.where("event_count > on_time_events")
    table.upsert(windows.as_aggregate_rows(late_groups_df), _TABLE_KEY)


def count_with_and_without_late(validated_df: DataFrame) -> DataFrame:
    """Return each group's complete counts along with `on_time_events` and `on_time_users`."""
    events_df = materialize(
        windows.select_countable_events(
            verdicts(validated_df), *POSITION_COLUMNS, "timestamp_ms"
        )
    )
    return (
        with_max_event_time(events_df)
        .groupBy(*windows.GROUP_KEY, "user_key")
        .agg(
            *aliased_columns(events="count(*)", on_time=f"count_if(NOT {is_dropped()})")
        )
        .groupBy(*windows.GROUP_KEY)
        .agg(
            *aliased_columns(
                event_count="sum(events)",
                unique_users="count(user_key)",
                on_time_events="sum(on_time)",
                on_time_users="count(user_key) FILTER (WHERE on_time > 0)",
            )
        )
    )


def late_event_correction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge events dropped by the watermark into the table and report the change for each group.

    The table under `output` is first updated to include all on-time events.
    """
    table_path = f"{resolve_output_folder(spark, 'late_event_correction', output)}/{AGGREGATE_TABLE}"
    counts_df = materialize(
        count_with_and_without_late(tables.judged_messages(spark, data_dir))
    )
    table = SnapshotTable(spark, table_path)
    table.create_if_absent(AGGREGATE_SCHEMA, AGGREGATE_PARTITIONS)
    upsert_undercounted_groups(table, counts_df)
    old_counts_df = table.read().selectExpr(
        *windows.WINDOW_KEY,
        "event_count AS old_event_count",
        "unique_users AS old_unique_users",
    )
    correct_late_groups(table, counts_df)
    action_expr = """CASE WHEN old_event_count IS NULL THEN 'inserted'
        WHEN old_event_count != event_count THEN 'updated' ELSE 'kept' END"""
    return (
        table.read()
        .selectExpr(*windows.WINDOW_KEY, "event_count", "unique_users")
        .join(old_counts_df, list(windows.WINDOW_KEY), "left")
        .selectExpr("*", f"{action_expr} AS action")
    )
