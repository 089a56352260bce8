"""Spark session creation for the CLI, and context managers for temporary settings and caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "tidegate", master: str | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. Leave `master` unset under `spark-submit`."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous session values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the `settings` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return forced_settings(spark, missing_settings)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    # Without this, the shuffle partitions of a cached plan are never coalesced, however small.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with use_default_settings(frame.sparkSession, coalesce_settings):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
