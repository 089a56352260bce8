"""Outage detection for each table's writer job, based on the controller's status polls."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import DAY_MS, MINUTE_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.job_state import JOB_STATUS, RUNNING
from tidegate.operators.ordered import Ordering, with_running_aggregates
from tidegate.sources.tables import read_table


def find_outages(polls: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive polls in which a table's job was not running.

    Each outage is keyed by the time of the next running poll, which is null for an ongoing outage.
    """
    statuses = polls.selectExpr(
        "table_id", "polled_at", f"{JOB_STATUS} AS status"
    ).distinct()
    by_time = Ordering(
        ["table_id"], ["polled_at"], clock.period_number("polled_at", DAY_MS)
    )
    next_running = ("min", f"if(status = '{RUNNING}', polled_at, NULL)")
    return (
        with_running_aggregates(statuses, by_time.reversed(), recovered_at=next_running)
        .where(f"status != '{RUNNING}'")
        .groupBy("table_id", "recovered_at")
        .agg(
            *aliased_columns(
                noticed_at="min(polled_at)",
                first_status="min_by(status, polled_at)",
                polls="count(*)",
            )
        )
        .selectExpr(
            "table_id",
            "noticed_at",
            "recovered_at",
            f"{clock.elapsed('noticed_at', 'recovered_at', MINUTE_MS)} AS down_minutes",
            "first_status",
            "polls",
        )
    )


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's job outages and their time to recovery."""
    return find_outages(read_table(spark, data_dir, "job_polls"))
