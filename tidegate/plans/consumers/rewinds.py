"""Offset rewinds: commits that move a consumer group backward and cause message reprocessing."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions.clock import period_number
from tidegate.functions.columns import aliased_columns
from tidegate.operators.offsets import CONSUMER_PARTITION_KEY
from tidegate.operators.ordered import Ordering, with_previous_row
from tidegate.sources.tables import offset_commits


def find_rewinds(commits: DataFrame) -> DataFrame:
    """Return one row per commit below the group's previous committed offset on that partition.

    When commits share a timestamp, the highest offset is used. Negative offsets are ignored.
    """
    committed_offsets = (
        commits.where("committed_offset >= 0")
        .groupBy(*CONSUMER_PARTITION_KEY, "committed_at")
        .agg(*aliased_columns(position="max(committed_offset)"))
    )
    commit_order = Ordering(
        CONSUMER_PARTITION_KEY, ["committed_at"], period_number("committed_at", HOUR_MS)
    )
    return (
        with_previous_row(committed_offsets, commit_order, "previous", "position")
        .where("position < previous.position")
        .selectExpr(
            *CONSUMER_PARTITION_KEY,
            "committed_at AS rewound_at",
            "previous.position AS from_offset",
            "position AS to_offset",
            "previous.position - position AS offsets_repeated",
        )
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every consumer group rewind with the number of offsets reprocessed."""
    return find_rewinds(offset_commits(spark, data_dir))
