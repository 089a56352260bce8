"""Derive the status of each table's writer job from controller polls."""

from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql

RUNNING = "RUNNING"
FINISHED = "FINISHED"
CANCELED = "CANCELED"
FAILED = "FAILED"

# The job status reported by a poll; never null.
JOB_STATUS: Sql = (
    "if(coalesce(job_id, '') = '', 'no_job', coalesce(job_state, 'UNKNOWN'))"
)


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return `job_id` and `job_status` from the latest poll for each table."""
    return (
        polls.groupBy("table_id")
        .agg(*aliased_columns(poll="max(struct(polled_at, job_id, job_state))"))
        .select("table_id", "poll.*")
        .selectExpr("table_id", "job_id", f"{JOB_STATUS} AS job_status")
    )
