"""Detection of idle partitions, which stall any watermark that waits for its slowest input."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import SECOND_MS, WATERMARK_DELAY_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import (
    OFFSET_ORDER,
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from tidegate.schemas import MAIN_TOPIC, POSITION_COLUMNS
from tidegate.sources.storage import materialize
from tidegate.sources.tables import read_table

_SECOND = clock.floor_to("micros", 1_000_000)


def find_idle_periods(
    messages_df: DataFrame, min_idle_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Find each partition's idle periods and count other partitions' messages during them."""
    arrivals_df = messages_df.select(*POSITION_COLUMNS, "arrived_at")
    idle_periods_df = materialize(
        with_previous_row(arrivals_df, OFFSET_ORDER, "previous", "arrived_at")
        .where(f"arrived_at > previous.arrived_at + {clock.interval(min_idle_ms)}")
        .selectExpr(
            "partition_id",
            "previous.msg_offset AS after_offset",
            "previous.arrived_at AS idle_from",
            "arrived_at AS idle_until",
            f"{clock.elapsed('previous.arrived_at', 'arrived_at', SECOND_MS)} AS idle_seconds",
        )
    )
    return _with_other_partition_counts(idle_periods_df, arrivals_df)


def idle_partition_spells(
    spark: SparkSession, data_dir: str, min_idle_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Report idle periods in the main topic's partitions and the backlog built up during each."""
    return find_idle_periods(read_table(spark, data_dir, MAIN_TOPIC), min_idle_ms)


def _with_other_partition_counts(
    idle_periods_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Count arrivals on other partitions during each idle period without a range join.

    Look up the cumulative arrival count at both period boundaries, once for all partitions (null
    `scope`) and once for the idle partition. The result is the signed sum of these four values.
    """
    start_micros = f"{clock.epoch_micros('idle_from')} + 1"
    end_micros = clock.epoch_micros("idle_until")
    boundaries_df = idle_periods_df.selectExpr(
        "struct(*) AS spell",
        f"""stack(4,
            NULL, {end_micros}, 1, NULL, {start_micros}, -1,
            partition_id, {end_micros}, -1, partition_id, {start_micros}, 1) AS (scope, micros, sign)""",
    )
    # Exact times matter only in seconds that contain a boundary; pre-aggregate the rest per second.
    boundary_seconds_df = boundaries_df.selectExpr(
        f"{_SECOND} AS second", "true AS is_read"
    ).distinct()
    arrival_times_df = arrivals_df.selectExpr(
        "partition_id", f"{clock.epoch_micros('arrived_at')} AS micros"
    )
    counts_df = (
        join_summary(
            arrival_times_df.selectExpr("*", f"{_SECOND} AS second"),
            boundary_seconds_df,
            "second",
            "left",
        )
        .selectExpr(
            "explode(array(NULL, partition_id)) AS scope",
            "if(is_read, micros, second) AS micros",
        )
        .groupBy("scope", "micros")
        .agg(*aliased_columns(arrivals="count(*)"))
    )
    timeline_df = boundaries_df.unionByName(
        counts_df, allowMissingColumns=True
    ).selectExpr("*", "spell IS NULL AS is_arrival")
    ordering = Ordering(["scope"], ["micros", "is_arrival"], _SECOND, levels=2)
    return (
        with_running_aggregates(timeline_df, ordering, earlier=("sum", "arrivals"))
        .where("NOT is_arrival")
        .groupBy("spell")
        .agg(*aliased_columns(other_messages="coalesce(sum(sign * earlier), 0)"))
        .select("spell.*", "other_messages")
    )
