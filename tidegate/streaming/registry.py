"""Registry of the id and state of the job writing to a folder, readable by any application."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from tidegate.operators.job_state import RUNNING
from tidegate.schemas import TABLE_SCHEMAS
from tidegate.sources.storage import Location


class JobRegistry:
    """A table of JSON rows under `<output>/job_registry`, one for each start and end of the job."""

    def __init__(
        self, spark: SparkSession, output: str, application: str | None = None
    ) -> None:
        self._spark = spark
        self._path = f"{output}/job_registry"
        self._application = application or spark.sparkContext.applicationId

    def record(self, job_id: str, state: str) -> None:
        """Record the state of a job in this application."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        poll = {"table_id": 0, "job_id": job_id, "job_state": state, "polled_at": now}
        Location(self._spark, self._path).add_record(
            poll | {"application": self._application}
        )

    def polls(self) -> DataFrame:
        """Return all records, with the `job_polls` columns and the `application` that wrote each."""
        schema = f"{TABLE_SCHEMAS['job_polls']}, application string"
        return Location(self._spark, self._path).rows("json", schema)

    def latest(self) -> DataFrame:
        """Return the latest record, or an empty DataFrame if no job was ever started."""
        return self.polls().orderBy("polled_at", ascending=False).limit(1)

    def runs_elsewhere(self, record: Row | None) -> bool:
        """Return whether the record shows the job running in another application."""
        is_running = record is not None and record.job_state == RUNNING
        return is_running and record.application != self._application
