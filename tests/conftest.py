import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_tables

# Test inputs are tiny, so tune the JVM for startup time rather than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Results must not depend on the session time zone, so use one with an unusual offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the sample dataset: 10,000 realistic messages plus all other tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Temporary output path for a job."""
    return str(tmp_path / "output")
