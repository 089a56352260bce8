"""Consumer lag: the number of messages between a group's committed offset and the end offset.

In this module, `messages` must have a `topic` column and `commits` are rows of the offset log.
"""

from pyspark.sql import DataFrame

from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql, quote_literal, quote_literals
from tidegate.schemas import DEAD_LETTER_TOPIC, MAIN_TOPIC
from tidegate.sources.storage import materialize

PARTITION_KEY = ("topic", "partition_id")
CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)
EXPLODE_TOPICS: Sql = (
    f"explode(array({quote_literals([MAIN_TOPIC, DEAD_LETTER_TOPIC])})) AS topic"
)

# A group with no committed offset (null or negative) starts from the earliest offset.
START_OFFSET: Sql = "if(committed_offset >= 0, committed_offset, low_offset)"
LAG: Sql = f"greatest(high_offset - {START_OFFSET}, 0)"

# Aggregate expressions that sum the `lag` column for each topic.
TOPIC_LAGS = {
    "dlq_lag": f"coalesce(sum(lag) FILTER (WHERE topic = '{DEAD_LETTER_TOPIC}'), 0)",
    "main_lag": f"coalesce(sum(lag) FILTER (WHERE topic = '{MAIN_TOPIC}'), 0)",
}

_OFFSET_BOUNDS = {"low_offset": "min(msg_offset)", "high_offset": "max(msg_offset) + 1"}
_LATEST_OFFSET = "max(struct(committed_at, committed_offset)).committed_offset"


def get_offset_bounds(messages: DataFrame) -> DataFrame:
    """Return each partition's earliest offset and exclusive end offset."""
    return messages.groupBy(*PARTITION_KEY).agg(*aliased_columns(**_OFFSET_BOUNDS))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest offset per partition by commit time, so rewinds are respected."""
    return commits.groupBy(*CONSUMER_PARTITION_KEY).agg(
        *aliased_columns(committed_offset=_LATEST_OFFSET)
    )


def compute_group_lag(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Compute a consumer group's offsets and `lag` for each non-empty partition."""
    committed = get_latest_commits(_filter_by_group(commits, group)).drop(
        "consumer_group"
    )
    positions = get_offset_bounds(messages).join(committed, list(PARTITION_KEY), "left")
    return positions.selectExpr("*", f"{LAG} AS lag")


def compute_lag_over_time(
    messages: DataFrame, commits: DataFrame, group: str, step_ms: int
) -> DataFrame:
    """Compute a group's offsets and `lag` per partition at the end of each `period` with arrivals.

    Messages and commits are aggregated to one row per partition and period before sorting.
    """
    arrivals = materialize(
        messages.groupBy(
            *PARTITION_KEY,
            *aliased_columns(period=clock.period_start("arrived_at", step_ms)),
        ).agg(*aliased_columns(**_OFFSET_BOUNDS))
    )
    committed = (
        _filter_by_group(commits, group)
        .groupBy(
            *PARTITION_KEY,
            *aliased_columns(period=clock.period_start("committed_at", step_ms)),
        )
        .agg(*aliased_columns(committed_offset=_LATEST_OFFSET))
    )
    periods = (
        arrivals.select("period")
        .distinct()
        .selectExpr("*", "true AS is_point", EXPLODE_TOPICS)
    )
    time_spine = periods.join(arrivals.select(*PARTITION_KEY).distinct(), "topic")
    running_window = f"OVER (PARTITION BY {', '.join(PARTITION_KEY)} ORDER BY period)"
    return (
        time_spine.unionByName(arrivals, allowMissingColumns=True)
        .unionByName(committed, allowMissingColumns=True)
        .selectExpr(
            *PARTITION_KEY,
            "period",
            "is_point",
            f"min(low_offset) {running_window} AS low_offset",
            f"max(high_offset) {running_window} AS high_offset",
            f"last(committed_offset, true) {running_window} AS committed_offset",
        )
        .where("is_point")
        .selectExpr("* EXCEPT (is_point)", f"{LAG} AS lag")
    )


def _filter_by_group(commits: DataFrame, group: str) -> DataFrame:
    return commits.where(f"consumer_group = {quote_literal(group)}")
