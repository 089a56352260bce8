"""Spark SQL views of the tables and validated events, and a SQL function for the validation gates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.gates import (
    STANDARD_GATES,
    Gate,
    first_failure_reason,
    validate_events,
)
from tidegate.schemas import (
    AGGREGATE_TABLE,
    DEAD_LETTER_TOPIC,
    MAIN_TOPIC,
    RAW_TABLE,
    TABLE_SCHEMAS,
)
from tidegate.sources import tables
from tidegate.sources.lake import Lake
from tidegate.sources.storage import Location


def create_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create a temporary view of each table in the data folder, and return the view names.

    Also creates `judged_messages`, `dead_letters`, `judged_events` and `current_windows`
    when their source tables exist.
    """
    views = {
        name: tables.read_table(spark, data_dir, name)
        for name in TABLE_SCHEMAS
        if Location(spark, tables.table_path(data_dir, name)).exists()
    }
    if MAIN_TOPIC in views:
        views["judged_messages"] = tables.judged_messages(spark, data_dir)
    if DEAD_LETTER_TOPIC in views:
        views["dead_letters"] = tables.dead_letters(spark, data_dir)
    if RAW_TABLE in views:
        views["judged_events"] = validate_events(views[RAW_TABLE])
    if views.keys() >= {"table_snapshots", "data_files", AGGREGATE_TABLE}:
        views["current_windows"] = Lake.in_folder(spark, data_dir).current_rows()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def create_gate_function(
    spark: SparkSession,
    name: str = "gate_reason",
    gates: Sequence[Gate] = STANDARD_GATES,
) -> None:
    """Create `name(user_id, event_type, device_type, timestamp_ms, duration_ms, now_ms)`.

    This SQL function returns a typed event's first failure reason, or `ok`. Spark inlines it.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            user_id string, event_type string, device_type string,
            timestamp_ms bigint, duration_token string, now_ms bigint)
        RETURNS string RETURN {first_failure_reason(gates)}""")


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the data folder's views and the `gate_reason` function, then run a SQL statement."""
    create_views(spark, data_dir)
    create_gate_function(spark)
    return spark.sql(statement)
