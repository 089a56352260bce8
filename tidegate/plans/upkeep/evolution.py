"""Schema evolution: adding a column to a populated aggregate table."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.columns import aliased_columns
from tidegate.operators import windows
from tidegate.operators.gates import validate_events
from tidegate.operators.holdout import with_last_day_flag
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.sources.tables import read_raw_events


def count_stored_events(
    events: DataFrame, commit_no: int, *extra_group_columns: str
) -> DataFrame:
    """Count typed events in five-minute windows, optionally grouping by additional columns."""
    counts = events.groupBy(
        *aliased_columns(window_ms=windows.WINDOW_START_MS),
        "event_type",
        "country_code",
        *extra_group_columns,
    ).agg(
        *aliased_columns(event_count="count(*)", unique_users="count(DISTINCT user_id)")
    )
    return windows.with_window_times(counts).selectExpr(
        f"{commit_no} AS commit_no", "*"
    )


def schema_evolution_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write counts for earlier days, add `device_type`, then append the last day grouped by it.

    The first commit's files are not rewritten. Reruns are idempotent and skip completed steps.
    """
    job_name = "schema_evolution_append"
    events = validate_events(
        with_last_day_flag(read_raw_events(spark, data_dir))
    ).where("passed")
    historical_counts = count_stored_events(events.where("NOT is_last_day"), 1)
    last_day_counts = count_stored_events(events.where("is_last_day"), 2, "device_type")

    path = f"{resolve_output_folder(spark, job_name, output)}/device_counts"
    table = SnapshotTable.like(historical_counts, path, ["event_date"])
    table.append(historical_counts, BatchId(job_name, 1))
    if "device_type" not in table.snapshot().columns:
        table.add_columns("device_type string")
    table.append(last_day_counts, BatchId(job_name, 2))
    return table.read().selectExpr(
        "commit_no", *windows.WINDOW_KEY, "device_type", "event_count", "unique_users"
    )
