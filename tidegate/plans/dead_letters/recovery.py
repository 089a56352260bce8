"""Recovery of dead-lettered events through repair and replay, or through producer retries."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.defaults import SECOND_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators import gates
from tidegate.operators.joins import join_summary
from tidegate.operators.letters import with_event_id
from tidegate.operators.ordered import Ordering, with_running_aggregates
from tidegate.operators.parsing import parse_messages
from tidegate.operators.records import dead_letter_json, event_json
from tidegate.schemas import POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.snapshot_table import SnapshotTable
from tidegate.sources.storage import materialize, resolve_output_folder


def repair_events(parsed: DataFrame) -> DataFrame:
    """Trim and lowercase event and device types; null out durations that fail the schema gate."""
    type_exprs = {
        field: f"translate(trim({field}), '{ascii_uppercase}', '{ascii_lowercase}')"
        for field in ("event_type", "device_type")
    }
    duration_exprs = {
        field: f"if({gates.SCHEMA.fails}, NULL, {field})"
        for field in ("duration_ms", "duration_token")
    }
    return parsed.withColumns(
        {name: F.expr(expr) for name, expr in (type_exprs | duration_exprs).items()}
    )


def revalidate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Repair and revalidate each dead letter's event as of the dead letter's arrival time.

    `value` is the record to publish: the repaired event if `recovered`, else a new dead letter.
    """
    payloads = dead_letters.where("event IS NOT NULL").selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "reason_prefix AS old_prefix",
        "event AS payload",
    )
    return gates.validate_parsed(repair_events(parse_messages(payloads))).selectExpr(
        *POSITION_COLUMNS,
        "old_prefix",
        "gate AS new_gate",
        "passed AS recovered",
        "event_id",
        "event_type",
        "device_type",
        "duration_ms",
        f"if(passed, {event_json()}, {dead_letter_json()}) AS value",
    )


def dlq_repair_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair dead-lettered events; append valid ones to `replay` and the rest to `still_dead`.

    Reruns are idempotent: each table stores topic positions, and those already written are skipped.
    """
    output = resolve_output_folder(spark, "dlq_repair_replay", output)
    outcomes = materialize(
        revalidate_dead_letters(tables.dead_letters(spark, data_dir))
    )
    for table_name, condition in (
        ("replay", "recovered"),
        ("still_dead", "NOT recovered"),
    ):
        records = outcomes.where(condition).select(*POSITION_COLUMNS, "value")
        table = SnapshotTable.like(records, f"{output}/{table_name}")
        table.append(records.join(table.read(), list(POSITION_COLUMNS), "left_anti"))
    return outcomes.drop("value")


def audit_recovery(dead_letters: DataFrame, validated: DataFrame) -> DataFrame:
    """Count dead letters per reason prefix: in total, with an event ID, and successfully resent.

    Each event's dead letters and valid messages are unioned and ordered newest first, so a running
    minimum gives the next valid message. This avoids a many-to-many join on frequently repeated IDs.
    """
    failures = materialize(
        with_event_id(dead_letters).select("reason_prefix", "event_id", "arrived_at")
    )
    valid = validated.where("passed").select("event_id", "arrived_at")
    failed_ids = failures.select("event_id")
    resent = materialize(
        join_summary(valid, failed_ids.distinct(), "event_id", "left_semi")
    )
    timeline = failures.unionByName(resent, allowMissingColumns=True).selectExpr(
        "*", "reason_prefix IS NULL AS is_message"
    )
    arrival_second = clock.period_number("arrived_at", SECOND_MS)
    newest_first = Ordering(
        ["event_id"], ["arrived_at", "is_message"], arrival_second, levels=2
    ).reversed()
    return (
        with_running_aggregates(
            timeline,
            newest_first,
            resent_at=("min", "if(is_message, arrived_at, NULL)"),
        )
        .where("NOT is_message")
        .selectExpr(
            "*", f"{clock.elapsed('arrived_at', 'resent_at', SECOND_MS)} AS wait"
        )
        .groupBy("reason_prefix")
        .agg(
            *aliased_columns(
                letters="count(*)",
                identified="count(event_id)",
                recovered="count(wait)",
                mean_wait_seconds="avg(wait)",
                max_wait_seconds="max(wait)",
            )
        )
    )


def dlq_recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many dead-lettered events were validly resent to the main topic, and how soon."""
    dead_letters = tables.dead_letters(spark, data_dir)
    return audit_recovery(dead_letters, tables.judged_messages(spark, data_dir))
